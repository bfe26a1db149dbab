"""Near duplicates, repeated passages and repeated line runs against brute force."""

import glob
import random
import re

import pytest

from tachyard.llm import components as graphs
from tachyard.llm import repeated_passages as P
from tachyard.llm.components import components
from tachyard.llm.line_runs import drop_repeated_runs
from tachyard.llm.shingle_join import near_duplicates
from tachyard.llm.tables import stored
from tachyard.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "naïve", "A"]
    fresh = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    base, passage = fresh(200), fresh(45)
    texts = [" ".join(base)] * 3
    for edits in (1, 2, 3, 8, 30):
        copy = list(base)
        for _ in range(edits):
            copy[rnd.randrange(200)] = "edited" + str(rnd.random())
        texts.append(" ".join(copy))
    texts += [" ".join(fresh(30) + passage + fresh(30)) for _ in range(6)]
    return texts + [None, "", " \n ", "one", "One", "two words", "x " * 90, " ".join(passage * 3)]


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs_of, length, percent):
    texts = _texts()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_duplicates(docs_of(texts), percent, length).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == parent


def _without_repeats(texts):
    seen, kept = set(), []
    for text in texts:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def test_repeated_passages(docs_of, monkeypatch):
    texts = _texts()
    for most in (P.SHARD_SEGMENTS, 2):  # the second splits frequent anchors over shards
        monkeypatch.setattr(P, "SHARD_SEGMENTS", most)
        rows = P.drop_repeated_passages(docs_of(texts)).orderBy("doc_id").collect()
        assert [WORD.findall(r.kept) for r in rows] == _without_repeats(texts)


def test_passages_are_indexed_in_parts_after_their_anchors_are_deleted(spark, docs_of, monkeypatch):
    """What is on disk at once decides how large a corpus fits."""
    tables = lambda: set(glob.glob(f"{checkpoint_root(spark)}/anchors-*"))
    before, parts = tables(), []

    def watched(rows, name):
        table = stored(rows, name)
        if name == "earliest":
            assert tables() == before
            parts.append(table.count())
        return table
    monkeypatch.setattr(P, "stored", watched)
    texts = _texts()
    rows = P.drop_repeated_passages(docs_of(texts)).orderBy("doc_id").collect()
    assert [WORD.findall(r.kept) for r in rows] == _without_repeats(texts)
    assert max(parts) < 0.8 * sum(parts)


def test_repeated_line_runs(docs_of):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "a\nb\nz", None, "", "a\nb\nc\nd", "q\nq\nq\nq\nq"]
    rows = drop_repeated_runs(docs_of(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["a\nb\nc\nd", "x\ny", "a\nb\nz", None, "", "", "q"]


def test_short_runs_count_if_long_in_words_or_whole(docs_of):
    long, half, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 50), ("b", 25), ("c", 25)))
    texts = [f"{long}\nx", f"y\n{long}\nz", f"{half}\n{other}\nx", f"y\n{half}\n{other}", f"{half}\ny\nz",
             "one line", "one line", "two\nlines", "two\nlines", "one line\nand more"]
    rows = drop_repeated_runs(docs_of(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [
        texts[0], "y\nz", texts[2], "y", texts[4], "one line", "", "two\nlines", "", texts[9]]
    assert [r.n_removed_lines for r in rows] == [0, 1, 0, 2, 0, 0, 1, 0, 2, 0]


def test_empty_tables(docs_of):
    none = docs_of([])
    assert near_duplicates(none).count() == 0
    assert P.drop_repeated_passages(none).count() == 0
    assert drop_repeated_runs(none).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("at_once, writes", [(1_000_000, 2), (5, None)])
def test_components_of_a_long_chain(spark, monkeypatch, at_once, writes):
    made = []
    monkeypatch.setattr(graphs, "TASK_EDGES", at_once)
    monkeypatch.setattr(graphs, "stored", lambda rows, name: made.append(name) or stored(rows, name))
    chain = [(k * 7 % 41, (k + 1) * 7 % 41) for k in range(40)] + [(50, 51), (52, 51), (60, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((50, 51, 52), 50)
    assert writes is None or len(made) == writes
