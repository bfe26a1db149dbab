"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_one_of_near_copies_stays(docs_of):
    words = [f"w{i}" for i in range(52)]
    # With one word changed, 43 of 53 runs of five words are shared, and 47 of 53 runs of three.
    texts = [" ".join(words), " ".join(words[:25] + ["edited"] + words[26:]), "another text"]
    kept = corpus_pipeline.keep_one_of_class(None, docs_of(texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_rows_without_id_and_repeated_rows(spark, scratch):
    fresh = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = fresh("p", 30)
    rows = [(1, fresh("a", 60)), (1, fresh("a", 60)), (1, fresh("a", 60)), (None, fresh("b", 60)),
            (None, fresh("b", 60)), (None, fresh("a", 60)), (2, fresh("c", 40) + " " + passage),
            (None, fresh("d", 40) + " " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "text", "cast(length(text) as long) as n_chars")
    # Without negative examples every text is good.
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_quality(spark, docs, scratch).count() == len(rows)
    firsts = corpus_pipeline.keep_one_of_class(spark, docs, scratch)
    expected = [(1, rows[0][1]), (2, rows[6][1]), (None, rows[3][1]), (None, rows[7][1])]
    by_text = lambda found: sorted(found, key=lambda row: row[1])
    assert by_text((r.doc_id, r.text) for r in firsts.collect()) == by_text(expected)
    kept = corpus_pipeline.drop_passages(spark, firsts, scratch)
    expected[3] = (None, fresh("d", 40))
    assert by_text((r.doc_id, r.text) for r in kept.collect()) == by_text(expected)
    packed = corpus_pipeline.pack_documents(spark, kept, scratch).where("start = 0")
    assert sorted(r.doc_id or 0 for r in packed.collect()) == [0, 0, 1, 2]


def test_columns_of_any_name_pass_every_stage_that_compares_rows(docs_of):
    names = ["row", "hash", "place", "doc", "kept", "id", "n", "cluster"]
    docs = docs_of(["one text", "one text", "two", None, ""]).selectExpr(
        "*", "cast(length(text) as long) as n_chars", *[f"concat('{name}', doc_id) as {name}" for name in names])
    for stage, left in ((corpus_pipeline.keep_one_of_class, [0, 2, 3, 4]), (corpus_pipeline.drop_passages, [0, 1, 2, 3, 4])):
        kept = stage(None, docs, "").orderBy("doc_id")
        assert kept.columns == docs.columns
        assert [(r.doc_id, r.row, r.kept) for r in kept.collect()] == [(k, f"row{k}", f"kept{k}") for k in left]
