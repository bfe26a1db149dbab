"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm import byte_pairs, warc
from tachyard.llm.line_rules import judge_lines, words_of
from tachyard.llm.line_runs import drop_repeated_runs
from tachyard.llm.packing import pack, read_ranks
from tachyard.llm.pivot_index import near_vectors
from tachyard.llm.quality_attention import score_quality
from tachyard.llm.repeated_passages import drop_repeated_passages
from tachyard.llm.shingle_join import near_duplicates
from tachyard.llm.tables import read_table
from tachyard.llm.toxic_spans import score_toxicity
from tachyard.session import new_work_dir


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs, with lines counted and removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality verdicts of all documents."""
    return judge_lines(read_table(spark, data_dir, "documents")).drop("clean_text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and report what the archive holds for each."""
    path = f"{new_work_dir(spark, 'archive')}/warc"
    warc.write_archive(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    records = warc.read_archive(spark, path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).cast("long")
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(
        F.substring_index("payload_digest", ":", -1))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because their passage occurs earlier."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.array_join(words_of(F.col("kept")), " "), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences."""
    return pack(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and offending spans of all documents, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their class."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
