"""Near-duplicate documents by a grouped prefix join on word n-grams.

A document is the set of its distinct runs of ``length`` words, lower-cased in ASCII; one
with fewer words is its whole word sequence.  Two documents link when the Jaccard
similarity of their sets reaches ``percent``.

Sets are ordered by rarity.  Two sets that are similar enough share a shingle within
their prefixes, the rarest ``100 - percent`` per cent or so.  The join works on groups:

1. documents with equal sets become one, and of these all with the same size, prefix and
   profile form a group.  The profile counts a set's shingles in ``BUCKETS`` classes;
2. groups that share a prefix shingle are on one list, and equal lists are kept once.  Pairs
   of a list are filtered by their profiles: where these differ too much, the sets do.  The
   pairs that pass are not listed but reported as links enough to connect them, and connect
   groups into clusters.  Within these, large sets are filtered again by finer profiles;
3. clusters are expanded to their members, whose sets are compared exactly.

Lists and clusters are compared in blocks of bounded size.  Each text is sent once, or once
for every part of a large cluster.

Rarity comes from a table of counts by shingle hash, of fixed size, over all documents.
It only orders the sets, so collisions there cannot change a result.

Defined cases: documents without words have no shingles and no links; equal rows are
linked; the component of a document is the least id reachable.  Texts of any length are
compared whole, and memory follows the longest.  Rows without an id are not for this join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tachyard.llm.blocks import forest, in_blocks, may_meet, ragged, whole_groups
from tachyard.llm.byte_words import blocks, mix, word_hashes
from tachyard.llm.components import components
from tachyard.llm.tables import stored

SHINGLE = 3
PERCENT = 90
COUNTERS = 1 << 18
BUCKETS = 64
# Sets of more shingles than LONG_SET have a second profile with WIDE_BUCKETS classes: in a
# few classes, large sets look alike whatever they hold.
LONG_SET = 1000
WIDE_BUCKETS = 2048
# Groups on one list, and shingles of the sets, that are compared in one block at most.
BLOCK_GROUPS = 2000
BLOCK_SHINGLES = 4_000_000
# Up to this many groups, all pairs of a list are looked at together.
SHORT_LIST = 16


def shingle_sets(texts: list[bytes], length: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    owner, words, _, _ = word_hashes(texts, lower=True)
    if not len(owner):
        return [words] * len(texts)
    rolled, whole = words.copy(), owner.copy()
    for k in range(1, length):
        # A run that would pass the end of its text stops there.
        inside = np.append(owner[k:] == owner[:-k], np.zeros(min(k, len(owner)), bool))[:len(owner)]
        after = np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))[:len(words)]
        rolled = mix(rolled * np.uint64(3) + np.where(inside, after, np.uint64(k)))
        whole = np.where(inside, whole, -1)
    first = np.diff(owner, prepend=-1) != 0
    keep = (whole >= 0) | first & (np.bincount(owner)[owner] < length)
    cuts = np.searchsorted(owner[keep], np.arange(len(texts) + 1))
    kept = rolled[keep]
    return [np.unique(kept[a:b]) for a, b in zip(cuts, cuts[1:])]


def _counts(docs: DataFrame, length: int) -> np.ndarray:
    """How many documents hold shingles of each hash class, summed in a tree."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"].tolist()):
                found = np.concatenate(shingle_sets(texts, length))
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"counts": [total.astype(np.int32).tobytes()]})
    parts = docs.select("text").mapInPandas(count, "counts binary").rdd.map(
        lambda row: np.frombuffer(row["counts"], np.int32))
    return parts.treeReduce(np.add, 3) if parts.getNumPartitions() else np.zeros(COUNTERS, np.int32)


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each class, for large sets in two divisions.

    Counts are kept modulo 256: profiles seem closer then, never further apart.
    """
    return b"".join(
        np.bincount((shingles % np.uint64(classes)).astype(int), minlength=classes).astype(np.uint8).tobytes()
        for classes in ((BUCKETS, WIDE_BUCKETS) if len(shingles) > LONG_SET else (BUCKETS,)))


def signatures(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """Per document: set size ``n``, a 128-bit ``key``, the ``prefix`` and the ``profile`` of the set."""
    rarity = docs.sparkSession.sparkContext.broadcast(_counts(docs, length))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"].tolist()):
                rows = []
                for shingles in shingle_sets(texts, length):
                    n = len(shingles)
                    order = np.lexsort((shingles, rarity.value[(shingles % np.uint64(COUNTERS)).astype(int)]))
                    prefix = shingles[order[:n - (n * percent + 99) // 100 + 1 if n else 0]]
                    key = shingles.sum(), mix(shingles ^ np.uint64(99)).sum()
                    rows.append((n, np.array(key, np.uint64).tobytes(), prefix.view(np.int64), profile(shingles)))
                part = pd.DataFrame(rows, columns=["n", "key", "prefix", "profile"])
                yield part.assign(doc_id=batch["doc_id"].iloc[first:first + len(texts)].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        sign, "n long, key binary, prefix array<long>, profile binary, doc_id long")


class Profiles:
    """Sizes and profiles of sets, to tell which cannot reach the similarity.

    Sets differ in at least as many shingles as their profiles do, and similar ones differ in
    few for their size.
    """

    def __init__(self, profiles: pd.Series, sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.narrow = np.frombuffer(b"".join(p[:BUCKETS] for p in profiles), np.uint8).reshape(-1, BUCKETS)
        large = (profiles.map(len) > BUCKETS).to_numpy()
        self.wide = np.frombuffer(b"".join(p[BUCKETS:] for p in profiles), np.uint8).reshape(-1, WIDE_BUCKETS)
        self.at = np.where(large, np.cumsum(large) - 1, -1)

    def may_be_similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of sets ``a`` and ``b`` remain, as places in them."""
        sizes = self.sizes[a] + self.sizes[b]
        apart = np.abs(self.sizes[a] - self.sizes[b])
        left = np.arange(len(a))
        for table, row in ((self.narrow, np.arange(len(self.at))), (self.wide, self.at)):
            for start in range(0, len(left), 4096):
                some = left[start:start + 4096]
                some = some[(row[a[some]] >= 0) & (row[b[some]] >= 0)]
                differ = np.abs((table[row[a[some]]] - table[row[b[some]]]).view(np.int8).astype(np.int16))
                apart[some] = np.maximum(apart[some], differ.sum(-1))
            left = left[(100 + self.percent) * apart[left] <= (100 - self.percent) * sizes[left]]
        return left


def _ties(percent: int):
    """Links ``a``, ``b`` that connect the groups of a list which may be similar."""
    keys = ["list", "i", "j"]

    def long_list(rows: np.ndarray, sets: Profiles, part: np.ndarray) -> Iterator[tuple]:
        across = part[rows].min() != part[rows].max()
        left = rows
        while len(left):
            wave, left = [left[0]], left[1:]
            while wave and len(left):
                node = wave.pop()
                others = np.flatnonzero(part[left] != part[node]) if across else np.arange(len(left))
                near = others[sets.may_be_similar(np.full(len(others), node), left[others])]
                yield np.full(len(near), node), left[near]
                wave += left[near].tolist()
                left = np.delete(left, near)

    def tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lists in whole_groups(batches, keys):
            ids, part = lists["id"].to_numpy(), lists["part"].to_numpy()
            sets = Profiles(lists["profile"], lists["n"].to_numpy(), percent)
            starts = np.flatnonzero((lists[keys] != lists[keys].shift()).any(axis=1))
            ends = np.append(starts[1:], len(lists))
            long = ends - starts > SHORT_LIST
            pairs = [pair for a, b in zip(starts[long], ends[long]) for pair in long_list(np.arange(a, b), sets, part)]
            owner, a = ragged(starts[~long], ends[~long])
            of, b = ragged(a + 1, ends[~long][owner])
            near = sets.may_be_similar(a[of], b)
            a, b = (np.concatenate(side) for side in zip((a[of][near], b[near]), *pairs))
            yield pd.DataFrame({"a": ids[a], "b": ids[b]}).drop_duplicates()
    return tie


def _tied(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``cluster`` of the groups that ties within the ``lists`` connect."""
    keys = ["list", "i", "j"]
    dealt = in_blocks(lists, ["list"], BLOCK_GROUPS).join(groups, "id")
    ties = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_ties(percent), "a long, b long")
    return components(ties).withColumnsRenamed({"node": "id", "component": "cluster"})


def candidate_clusters(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``id``, ``cluster`` and ``n`` of distinct sets whose groups may hold similar ones."""
    alike = ["n", "at", "profile"]
    sets = sets.withColumn("at", F.xxhash64("prefix"))
    groups = stored(sets.groupBy(*alike).agg(
        F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"), F.count("*").alias("members")), "shingle-groups")
    whole_list = Window.partitionBy("shingle")
    posts = groups.select("id", F.explode("prefix").alias("shingle")).select(
        "id", F.count("*").over(whole_list).alias("size"), F.xxhash64(
            F.count("*").over(whole_list), F.min("id").over(whole_list), F.max("id").over(whole_list),
            F.bit_xor(F.xxhash64("id")).over(whole_list)).alias("list"))
    lists = stored(posts.where("size > 1").select("list", "id").distinct(), "shingle-lists")
    narrow = groups.select("id", "n", F.substring("profile", 1, BUCKETS).alias("profile"))
    tied = _tied(lists, narrow, percent)
    # Few groups are left, so that their whole profiles can be compared.
    tied = _tied(tied.withColumnRenamed("cluster", "list"), groups.select("id", "n", "profile"), percent)
    clusters = groups.join(tied, "id", "left").where("members > 1 or cluster is not null").select(
        *alike, F.coalesce("cluster", "id").alias("cluster"))
    return sets.select(F.col("doc_id").alias("id"), *alike).join(clusters, alike).select("id", "cluster", "n")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar, as a matrix, by exact intersection sizes."""
    sizes = np.array([len(s) for s in sets])
    ids, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(at, minlength=len(ids))[at] > 1
    column, owner = np.unique(at[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.unique(owner[a:b])
        part = np.zeros((len(held), width), np.float32)
        part[np.searchsorted(held, owner[a:b]), column[a:b] - start] = 1
        common[np.ix_(held, held)] += (part @ part.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def verified_links(docs: DataFrame, clusters: DataFrame, percent: int = PERCENT,
                   length: int = SHINGLE) -> DataFrame:
    """Links ``a``, ``b`` between members of a cluster, enough to connect all that are linked."""
    keys = ["cluster", "i", "j"]
    # The matrix of a block grows with its sets, so that even small sets weigh something.
    weight = F.col("n") + BLOCK_SHINGLES // BLOCK_GROUPS
    members = in_blocks(clusters, ["cluster"], BLOCK_SHINGLES, weight).drop("n")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members, "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids, parts, sets = None, [], [], []

        def links() -> pd.DataFrame:
            found = forest(similar_sets(sets, percent) & may_meet(np.array(parts))) if len(ids) > 1 else []
            return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")
        for batch in batches:
            block = list(zip(*(batch[key] for key in keys)))
            for first, part in blocks(batch["text"].tolist()):
                for at, shingles in enumerate(shingle_sets(part, length), first):
                    if block[at] != current:
                        yield links()
                        current, ids, parts, sets = block[at], [], [], []
                    ids.append(batch["id"].iloc[at])
                    parts.append(batch["part"].iloc[at])
                    sets.append(shingles)
        yield links()

    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    signed = stored(signatures(docs, percent, length), "shingle-sets")
    filled = signed.where("n > 0")
    sets = stored(filled.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.first("profile").alias("profile")), "distinct-sets")
    clusters = stored(candidate_clusters(sets, percent), "shingle-clusters")
    linked = components(verified_links(docs, clusters, percent, length)).withColumnsRenamed(
        {"node": "doc_id", "component": "linked"})
    classes = sets.select("key", "doc_id").join(linked, "doc_id", "left").select(
        "key", F.coalesce("linked", "doc_id").alias("component"))
    return signed.select("doc_id", "n", "key").join(classes, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
