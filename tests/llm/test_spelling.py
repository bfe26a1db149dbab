"""Near words equal those of a comparison of every word with every other."""

import random
from collections import Counter

import pytest

from tachyard.llm import spelling


def _is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _by_hand(occurrences: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if _is_near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None
    return rows


def _forms(spark, occurrences):
    rows = spelling.spelling_forms(spark.createDataFrame([(w,) for w in occurrences], "word string")).collect()
    return {r.word: tuple(r)[1:] for r in rows}


def _variants(rng: random.Random) -> list[str]:
    """Made-up words over few letters, with many near and repeated letters."""
    words = ["".join(rng.choice("aabé") for _ in range(rng.randrange(6, 11))) for _ in range(60)]
    for word in list(words):
        for _ in range(5):
            k = rng.randrange(len(word) + 1)
            words.append(word[:k] + rng.choice(["", "a", "b", "ÿ"]) + word[k + rng.randrange(2):])
    return [w for w in words for _ in range(rng.choice([1, 2, 2, 3, 30, 400]))]


@pytest.mark.parametrize("seed", range(3))
def test_forms_equal_brute_force(spark, seed):
    occurrences = _variants(random.Random(seed))
    assert _forms(spark, occurrences) == _by_hand(occurrences)


def test_halves_shared_by_many_words_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 20)
    monkeypatch.setattr(spelling, "BATCH_WORDS", 7)
    occurrences = _variants(random.Random(9))
    assert _forms(spark, occurrences) == _by_hand(occurrences)


def test_roots_follow_forms_to_the_last(spark):
    occurrences = ["abcdefg"] * 2 + ["abcdefgh"] * 20 + ["abcdefghi"] * 200 + ["abcdefghij"] * 2000
    assert _forms(spark, occurrences)["abcdefg"] == ("abcdefgh", "abcdefghij", 2, 1, 20)


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (None, "Émigrés ABCDEFGé1abcdefgé"), (3, "x" * 50_000 + " " + "x" * 50_001)] * 2,
        "doc_id long, text string")
    words = spelling.long_words(docs)
    assert {r.word[:9] for r in words.collect()} == {"Émigrés", "abcdefgé", "x" * 9}
    forms = {r.word[:9] + str(len(r.word)): r.n_near for r in spelling.spelling_forms(words).collect()}
    assert forms == {"Émigrés7": 0, "abcdefgé8": 0, "xxxxxxxxx50000": 1, "xxxxxxxxx50001": 1}
    assert spelling.spelling_forms(words.limit(0)).count() == 0
