"""Document cleaning that judges lines first and the document by what they leave.

Each line is held against three rules: too many symbols for its words
(punctuation), a row of links or cells (navigation), and a set phrase of web
pages and licences (boilerplate).  Lines that fail are removed.  A document is
rejected when removal costs it more than ``MAX_LOST`` of its characters, when it
has fewer than ``MIN_WORDS`` words, or when more than ``MAX_REPEATED`` of its
words stand in five-word windows that the text repeats.

Words are runs of characters other than space and the control characters from
tab to carriage return.  Everything is a column expression over one row: no
shuffle, no state, and memory in proportion to one text.

Defined cases: a null or empty text has no words and is rejected; blank lines
are neither judged nor counted; rows that repeat are judged alike.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.2
MAX_SYMBOLS_PER_WORD = 0.5
MIN_SEPARATORS = 3
MAX_SEPARATORS_PER_WORD = 0.2
MAX_LOST = 0.5

# Lower-case phrases that mark licences, notices and page furniture rather than prose.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "uses cookies", "accept cookies", "accept all cookies",
    "enable javascript", "javascript is disabled", "subscribe to our newsletter", "lorem ipsum")


def has_boilerplate(text: Column) -> Column:
    lowered = F.lower(text)
    return reduce(or_, [F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE])


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_words(windows: Column) -> Column:
    """Words covered by windows found twice or more, from the windows' hashes in order."""
    ordered = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    starts = F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        ordered, F.slice(ordered, 2, F.size(windows)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))
        .otherwise(F.array().cast("array<int>"))))))
    def cover(done: Column, at: Column) -> Column:
        return F.struct((done["n"] + at + WINDOW - F.greatest(at, done["to"])).alias("n"),
                        (at + WINDOW).alias("to"))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
                          cover, lambda done: done["n"])
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, covered).otherwise(0)


def line_fails(line: Column, suspect: Column) -> Column:
    """Whether a line with words fails the punctuation, navigation or boilerplate rule.

    ``suspect`` tells whether the text holds a set phrase anywhere.
    """
    words = F.regexp_count(line, F.lit(f"[^{BLANKS}]+"))
    separators = F.regexp_count(line, F.lit(f"[{SEPARATORS}]"))
    marked = F.when(line.rlike(f"[{SYMBOLS}{SEPARATORS}]"), (
        (F.regexp_count(line, F.lit(f"[{SYMBOLS}]")) > MAX_SYMBOLS_PER_WORD * words)
        | ((separators >= MIN_SEPARATORS) & (separators > MAX_SEPARATORS_PER_WORD * words)))
    ).otherwise(False)
    return marked | F.when(suspect, has_boilerplate(line)).otherwise(False)


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, ``kept``, and the text without failed lines.

    Columns: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``n_failed_lines``, ``clean_text``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"), words_of(text).alias("words"),
                       has_boilerplate(text).alias("suspect"))
    has_word = f"[^{BLANKS}]"
    rows = rows.select(
        id_col, F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.split("text", "\n").alias("lines"), "suspect")
    n = F.size("words")
    rows = rows.select(
        id_col, n.cast("long").alias("n_words"), "word_chars", "n_symbols", "lines",
        F.filter("lines", lambda l: l.rlike(has_word)).alias("filled"),
        F.filter("lines", lambda l: ~line_fails(l, F.col("suspect"))).alias("good"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1),
                                        lambda at: F.xxhash64(F.slice("words", at, WINDOW))))
        .otherwise(F.array().cast("array<long>")).alias("windows"))
    # Emitted by inline, so that a filter on the result is not pushed below this
    # step, where it would evaluate all of these expressions again.
    rows = rows.select(F.inline(F.array(F.struct(
        F.col(id_col), "n_words", "word_chars", "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        (F.size("lines") - F.size("good")).alias("n_failed_lines"),
        F.array_join("good", "\n").alias("clean_text"),
        F.when(F.size("lines") == F.size("good"), F.col("word_chars")).otherwise(
            F.length(F.array_join(words_of(F.array_join("good", "\n")), ""))).alias("left")))))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MAX_REPEATED)))
    return rows.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("left") >= (1 - MAX_LOST) * F.col("word_chars"))).alias("kept"),
        "n_failed_lines", "clean_text")
