"""Fingerprints, tokens, packing, archives, rules and classifiers."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tachyard.llm import byte_pairs, fingerprints, packing, quality_attention, toxic_spans, warc
from tachyard.llm.byte_words import word_hashes
from tachyard.llm.line_rules import judge_lines
from tachyard.session import new_work_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "it's  a\n\n test\t", "naïve 😀 x123½ ①", "ab" * 700, "a　b\x85c", "the\nend"]


def test_fingerprints_follow_paragraphs_not_their_order(docs_of):
    f = {r.doc_id: r for r in docs_of(["a\nb\nc", "c\na\nb", "a\nb", "c", None, ""]).select(
        "doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()}
    assert f[0].p == f[1].p != f[2].p and f[4].p == f[5].p
    both = docs_of(["a\nb"]).select(
        fingerprints.fingerprint(F.col("text")).alias("p"), fingerprints.fingerprint(F.lit("c")).alias("q"))
    grown = both.select(fingerprints.insert(F.col("p"), F.col("q")).alias("s"), "p", "q")
    row = grown.select("s", "p", fingerprints.remove(F.col("s"), F.col("q")).alias("back")).first()
    assert row.s == f[0].p and row.back == row.p


def test_tokens_equal_the_library_and_decode(docs_of):
    import tiktoken
    ranks = packing.read_ranks(RANKS)
    library = tiktoken.Encoding("t", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs_of(ODD), ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_packing_places_every_token_once(docs_of):
    rnd = random.Random(3)
    texts = ODD + [" ".join(rnd.choices("abcdefgh", k=rnd.randrange(1, 3000))) for _ in range(60)]
    rows = packing.pack(docs_of(texts), RANKS).toPandas()
    for _, doc in rows.sort_values("start").groupby("doc_id"):
        assert doc["start"].tolist() == [0, *doc["length"].cumsum()[:-1]]
        assert doc["length"].sum() == doc["doc_tokens"].iloc[0]
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]]
        assert held["length"].sum() <= packing.CAPACITY
    assert rows["doc_id"].nunique() == len(texts)


def test_special_text_is_one_token(docs_of):
    # A text made up to hold the marker between two documents.
    row = packing.pieces(docs_of(["a <|endoftext|> b"]), packing.read_ranks(RANKS)).first()
    ids = np.array([64, 220, 50256, 275, packing.END_TOKEN], "<u4")
    assert (row.doc_tokens, row.ids_crc32) == (5, zlib.crc32(ids.tobytes()))


def test_long_white_space_is_encoded(docs_of):
    ranks = packing.read_ranks(RANKS)
    encode = packing.token_encoder(ranks)
    text = "a<|endoftext|>b" + " " * 1_200_000 + "c"
    ids = encode(text).tolist()
    assert ids[:3] == [ranks[b"a"], 50256, ranks[b"b"]] and ids[-1] == ranks[b" c"]
    names = {number: token for token, number in ranks.items()} | {50256: b"<|endoftext|>"}
    assert b"".join(names[k] for k in ids) == text.encode()


def test_archive_of_records_around_the_read_size_and_with_long_addresses(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "HEADER_BYTES", 512)
    monkeypatch.setattr(warc, "RANGE_BYTES", 2048)
    pages = [(k, "http://example.org/" + "u" * (k * 9), "é" * (k // 3)) for k in range(150)] + [(999, "x" * 5000, None)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    rows = {r.record_id: r for r in warc.read_archive(spark, f"{scratch}/warc").collect()}
    assert len(rows) == len(pages)
    for page, url, html in pages:
        row = rows[f"<urn:page:{page}>"]
        assert row.target_uri == url and row.payload_bytes == len((html or "").encode())
        assert row.record_type == "revisit" or bytes(row.payload) == (html or "").encode()


def test_archive_ignores_records_inside_payloads(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 4096)
    # A payload made up to look like the end of one record and another record.
    inner = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "short", inner * 200, "é" * 5000, "same" * 50, "same" * 50, "short"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = f"{new_work_dir(spark, 'test')}/warc"
    warc.write_archive(pages.coalesce(1), path)
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archive(spark, path).collect()}
    assert sorted(rows) == list(range(7))
    assert [rows[i].record_type for i in range(7)] == ["response"] * 5 + ["revisit", "response"]
    assert rows[5].refers_to == "<urn:page:4>" and rows[5].payload_bytes == 200
    for i in (0, 1, 2, 3, 4, 6):
        assert bytes(rows[i].payload).decode() == (html[i] or "")


def test_line_rules(docs_of):
    prose = "The quick brown fox jumps over the lazy dog near the old mill.\n"
    texts = [prose + "Home | News | Sport | Contact", "Home | News | Sport\n" * 2 + "A | B | C | D | E | F | G",
             "again and again we say " * 9, None, "few words"]
    rows = judge_lines(docs_of(texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False, False, False]
    assert rows[0].clean_text == prose.strip() and rows[2].n_repeat_words == 45
    assert judge_lines(docs_of(texts)).where("kept").count() == 1


def test_classifiers_on_held_out_documents(docs_of):
    rnd = random.Random(9)
    words = [a + b for a in ("ba", "ko", "ti", "su", "re") for b in ("ne", "lo", "mi", "da")]
    texts, rows = [], []
    for i in range(400):
        junk, toxic = i % 4 == 0, i % 3 == 0
        text = ["### $$$" if junk else rnd.choice(words) for _ in range(60)]
        if toxic:  # an insult made up for the test
            text[rnd.randrange(60)] = "Grobnik!"
        texts.append(" ".join(text))
        rows.append((i, int(not junk), int(toxic)))
    docs = docs_of(texts)
    labels = docs.sparkSession.createDataFrame(rows, "doc_id long, quality int, toxic int")
    for scored, label in ((quality_attention.score_quality(docs, labels), "quality"),
                          (toxic_spans.score_toxicity(docs, labels), "toxic")):
        right = scored.join(labels, "doc_id").where("held_out").agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right >= 0.95
    span = toxic_spans.score_toxicity(docs, labels).where("doc_id = 3").first().spans[0]
    assert texts[3][span.start:span.end] == "Grobnik"
    odd = docs_of([None, "", "x"], 1000)
    assert quality_attention.score_quality(odd, labels).where("score between 0 and 1").count() == 3
    assert toxic_spans.score_toxicity(odd, labels).where("score = 0").count() == 3


def test_long_and_repeated_texts_are_read_whole(spark):
    """A line added 8,192 times, and offsets far into a text of many insults (made up for the test)."""
    line, many = "a plain line", "\n".join(["a plain line"] * 8193)
    one, other = spark.createDataFrame([(line, many)], "one string, other string").select(
        fingerprints.fingerprint(F.col("one")), fingerprints.fingerprint(F.col("other"))).first()
    assert one != other
    field = {"vocabulary": np.sort(word_hashes([b"zog"], ~toxic_spans.LETTERS, lower=True)[1]),
             "weights": np.array([9.0, -9.0]), "moves": np.zeros((2, 2))}
    text = "été zog, " * 100_000
    _, (spans,) = toxic_spans.tag(field, [text.encode()])
    assert len(spans) == 100_000 and {text[a:b] for a, b in spans} == {"zog"}


def test_fingerprints_are_updated_by_lines(spark):
    texts = [("one, two. three\nfour", "five a six", "four"), ("", "", ""), ("x\nx", "x", "x")]
    rows = spark.createDataFrame(texts, "a string, b string, c string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in "abc"}
    both = fingerprints.fingerprint(F.concat_ws("\n", "b", "a"))
    found = rows.select(
        (fingerprints.insert(f["a"], f["b"]) == both).alias("added"),
        (fingerprints.remove(both, f["b"]) == f["a"]).alias("taken"),
        (f["a"] == f["c"]).alias("same")).collect()
    assert [tuple(r) for r in found] == [(True, True, False), (True, True, True), (True, True, False)]
