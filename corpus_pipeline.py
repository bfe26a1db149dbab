"""A training corpus from raw documents: filter, de-duplicate, and pack.

Every stage takes all documents that the stage before it kept, written as Parquet and
read again, so a stage restarts from files.  All stages but the last return the columns
of the documents table.  Rows may lack an id or be repeated: stages that relate rows to
each other number them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.line_runs import drop_repeated_runs
from tachyard.llm.packing import pack
from tachyard.llm.quality_attention import keep_good
from tachyard.llm.repeated_passages import drop_repeated_passages
from tachyard.llm.shingle_join import near_duplicates
from tachyard.llm.tables import read_table, settled, stored

# Near duplicates share this percentage of their runs of so many words.
SIMILAR_PERCENT = 80
SIMILAR_WORDS = 5


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc``, with a number of its own for each, rising with ``doc_id``.

    Rows without an id come last.  The rows are written once, so that all uses agree.
    """
    # The text's hash and the row's place spread rows of one id over the sort's ranges.
    placed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"),
                         F.monotonically_increasing_id().alias("place"))
    placed = placed.orderBy(F.asc_nulls_last("doc.doc_id"), "hash", "place").select("doc")
    return stored(placed.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_line_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated line runs; those that were nothing else go."""
    kept = drop_repeated_runs(docs).where("n_removed_lines = 0 or n_removed_lines < n_lines")
    return _with_text(kept, docs.columns)


def keep_one_of_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of each class of near duplicates."""
    rows = _numbered(docs)

    def first_rows() -> DataFrame:
        classes = near_duplicates(_texts(rows), SIMILAR_PERCENT, SIMILAR_WORDS)
        return classes.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    firsts = settled(docs.sparkSession, first_rows, "first-rows")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those that were nothing else go."""
    rows = _numbered(docs)
    kept = drop_repeated_passages(_texts(rows)).where("n_removed = 0 or n_removed < n_words")
    changed = rows.withColumn("doc", F.col("doc").dropFields("text")).join(
        kept.select(F.col("doc_id").alias("row"), "kept"), "row")
    changed = changed.select(F.col("doc").withField("text", F.col("kept")).alias("doc"))
    return _with_text(changed.select("doc.*"), docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens, packed into training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_line_runs),
    ("n-gram Jaccard join", keep_one_of_class),
    ("substring dedup", drop_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
