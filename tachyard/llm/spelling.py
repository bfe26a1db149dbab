"""Spelling variants: rare words that differ by one letter from a far more frequent one.

Two words are near if they differ by exactly one inserted, deleted or replaced character.
Such words agree on one half of either: the change falls into the first or the second half.

1. Every word is routed by its halves, so near words meet in a shard.  A half that very many
   words share gets shards of its own, each with a part of them.
2. A shard indexes its words, separated by a delimiter, as written and reversed.  A word is
   looked up half by half: starting at the delimiter, the half is matched exactly, and the
   match is then extended over the rest with one error, as intervals of suffix ranks.  The
   interval of a whole word is its rank in the vocabulary.
3. The near words of each word are counted, and the most frequent becomes its form if it is
   ``RATIO`` times as frequent.  Forms are followed to the last one by pointer jumping.

Both searches begin at a delimiter and never turn round, so each needs the intervals of one
reading direction only.

Defined cases: null and empty texts have no words; words of any length are compared whole;
repeated rows count again; of equally frequent near words, the least in code-point order is
taken.  An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.blocks import ragged
from tachyard.llm.tables import stored
from tachyard.llm.word_index import suffix_array

LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
SHARD_WORDS = 40_000
BATCH_WORDS = 10_000
FOUND = "word string, n_near long, form string, form_n long"


def long_words(docs: DataFrame, length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``length`` or more Latin letters in ``text``.

    Only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{length},}}"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


class DelimitedIndex:
    """An FM-index over words written one after another, each after a delimiter (0).

    ``text`` holds the words in ascending order.  Rank ``k`` among the suffixes that begin
    with a delimiter is then the ``k``-th word.
    """

    def __init__(self, text: np.ndarray, longest: int):
        order = suffix_array(text, 2 * longest + 2)
        self.before = text[order - 1].astype(np.int64)
        # Sorted pairs of a symbol and where it stands before a suffix: the place of a pair
        # is the rank of the suffix that begins with this symbol.
        self.pairs = np.sort(self.before * len(text) + np.arange(len(text)))
        self.words = int(np.count_nonzero(text == 0))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals with ``symbol`` put in front."""
        at = symbol * len(self.before)
        return np.searchsorted(self.pairs, at + low), np.searchsorted(self.pairs, at + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every symbol that can be put in front of each interval: owner, symbol, low, high."""
        nodes, node = np.unique(low * (len(self.before) + 1) + high, return_inverse=True)
        lows, highs = np.divmod(nodes, len(self.before) + 1)
        owner, at = ragged(lows, highs)
        width = int(self.before.max()) + 1
        owner, symbol = np.divmod(np.unique(owner * width + self.before[at]), width)
        owner, symbol = owner[symbol > 0], symbol[symbol > 0]
        new_low, new_high = self.extend(symbol, lows[owner], highs[owner])
        state, at = ragged(*(np.searchsorted(owner, node, side) for side in ("left", "right")))
        return state, symbol[at], new_low[at], new_high[at]


def one_error(index: DelimitedIndex, text: np.ndarray, last: np.ndarray, length: np.ndarray,
              exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word looked up and an indexed word that differ by one error.

    A word is read backwards in ``text`` from ``last``, down to the delimiter before it.  Its
    first ``exact`` characters in this order must match.
    """
    row = np.arange(len(last))
    low, high = np.zeros(len(row), np.int64), np.full(len(row), index.words)
    looked_up, found = [], []
    for step in range(int(length.max()) + 1 if len(length) else 0):
        here = text[last[row] - step]
        # One error at this place: a symbol too many, another symbol, or one too few.  Among
        # equal neighbours only the last is added or left out.
        may = np.flatnonzero(step >= exact[row])
        state, symbol, low_1, high_1 = index.branches(low[may], high[may])
        state = may[state]
        other = symbol != here[state]
        state, low_1, high_1 = state[other], low_1[other], high_1[other]
        replaced = here[state] > 0
        dropped = may[here[may] > 0]
        dropped = dropped[text[last[row[dropped]] - step - 1] != here[dropped]]
        wrong = [np.concatenate(part) for part in (
            (row[state], row[state[replaced]], row[dropped]),
            (np.full(len(state), step), np.full(replaced.sum() + len(dropped), step + 1)),
            (low_1, low_1[replaced], low[dropped]), (high_1, high_1[replaced], high[dropped]))]
        while len(wrong[0]):
            of, at, start, end = wrong
            symbol = text[last[of] - at]
            start, end = index.extend(symbol, start, end)
            whole = (end > start) & (symbol == 0)
            looked_up.append(of[whole])
            found.append(start[whole])
            more = (end > start) & (symbol > 0)
            wrong = [of[more], at[more] + 1, start[more], end[more]]
        low, high = index.extend(here, low, high)
        more = (high > low) & (here > 0)
        row, low, high = row[more], low[more], high[more]
    pairs = np.unique(np.concatenate([[], *looked_up]).astype(np.int64) * (index.words + 1)
                      + np.concatenate([[], *found]).astype(np.int64))
    return np.divmod(pairs, index.words + 1)


def near_words(shard: pd.DataFrame) -> pd.DataFrame:
    """For each word of a shard that asks: how many near words it has here, and the best.

    Shards of first halves read the words reversed, so that the exact half comes first.  Of
    the words found by their second half, those that share the first half too are left to
    the other search.
    """
    firsts = bool(shard["firsts"].iloc[0])
    shard = shard.groupby("word", as_index=False).agg({"n": "first", "asks": "max", "held": "max"})
    shard["read"] = shard["word"].str[::-1] if firsts else shard["word"]
    shard = shard.sort_values("read", ignore_index=True)
    text = np.frombuffer("\0".join(["", *shard["read"]]).encode("utf-32-le"), np.uint32)
    text = np.unique(np.append(text, 0), return_inverse=True)[1][:-1]
    length = shard["read"].str.len().to_numpy()
    last = np.cumsum(length + 1) - 1
    held, asks = (shard[c].to_numpy(bool) for c in ("held", "asks"))
    index = DelimitedIndex(text[np.repeat(held, length + 1)], int(length.max())) if held.any() else None
    words, counts, indexed = shard["word"].to_numpy(), shard["n"].to_numpy(), np.flatnonzero(held)
    place = np.argsort(np.argsort(words))
    parts = []
    for start in range(0, len(shard) if index else 0, BATCH_WORDS):
        rows = start + np.flatnonzero(asks[start:start + BATCH_WORDS])
        size = length[rows]
        of, found = one_error(index, text, last[rows], size, size // 2 if firsts else size - size // 2)
        of, found = rows[of], indexed[found]
        if not firsts:
            own = np.array([not words[b].startswith(words[a][:len(words[a]) // 2])
                            for a, b in zip(of, found)], bool)
            of, found = of[own], found[own]
        best = np.lexsort((place[found], -counts[found], of))
        of, found = of[best], found[best]
        of, first, n_near = np.unique(of, return_index=True, return_counts=True)
        parts.append(pd.DataFrame({"word": words[of], "n_near": n_near, "form": words[found[first]],
                                   "form_n": counts[found[first]]}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["word", "n_near", "form", "form_n"])


def _shards(words: DataFrame) -> DataFrame:
    """Every word in the shards of its halves, and of the halves that near words have."""
    size = F.length("word")
    own = F.floor(size / 2).cast("int")
    # A near word that is one character shorter or longer may be cut at the next place.
    cuts = {True: own, False: own + F.when(size % 2 == 0, -1).otherwise(1)}
    routed = words.select("word", "n", F.inline(F.array(*[
        F.struct(F.lit(firsts).alias("firsts"), F.lit(asks).alias("asks"),
                 (F.left("word", cut) if firsts else F.right("word", size - cut)).alias("half"))
        for asks, cut in cuts.items() for firsts in (True, False)])))
    common = routed.groupBy("firsts", "half").count().where(F.col("count") > SHARD_WORDS).select(
        "firsts", "half", F.ceil(F.col("count") / SHARD_WORDS).cast("int").alias("parts"))
    shards = max(1, math.ceil(2 * words.count() / SHARD_WORDS))
    home = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    split = routed.join(stored(common, "common-halves"), ["firsts", "half"], "left").withColumn(
        "part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1))).when(
            F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(home))))
    return split.select("word", "n", "firsts", "asks", "part",
                        F.coalesce(F.col("part") == home, F.lit(True)).alias("held"),
                        F.when(F.col("part") < 0, F.pmod(F.xxhash64("half"), F.lit(shards)))
                        .otherwise(F.xxhash64("half")).alias("shard"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the last form that is reached from it.

    Every step multiplies the count by ``RATIO`` at least, which bounds the steps.
    """
    links = stored(forms, "forms")
    steps = max(1, math.ceil(math.log(max(most, 2), RATIO)))
    for _ in range(math.ceil(math.log2(steps)) + 1):
        after = links.select(F.col("word").alias("root"), F.col("root").alias("after"))
        links = stored(links.join(after, "root", "left").select(
            "word", F.coalesce("after", "root").alias("root")), "forms")
    return links


def spelling_forms(occurrences: DataFrame) -> DataFrame:
    """Words with their count ``n``, near words ``n_near``, form and root.

    ``occurrences`` has one row with ``word`` for each time that a word was seen.  Words that
    are short or were seen once are left out.  ``form`` and its count ``form_n`` are null
    where no near word is frequent enough; ``root`` is the word itself then.
    """
    words = stored(occurrences.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT), "vocabulary")
    found = _shards(words).groupBy("firsts", "shard", "part").applyInPandas(near_words, FOUND)
    near = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    enough = -F.col("best.less") >= RATIO * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")),
        "near-words")
    most = formed.agg(F.max("n")).first()[0] or 0
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")), most)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
