import corpus_pipeline


def test_stages_pass_on_documents_and_pack_them(spark, tmp_path):
    """The texts, and the address in one of them, are made up for the test."""
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "plain") for b in range(60)]
    text = " ".join(words)
    passage = "a shared passage of words that many documents hold " * 5
    rows = [(1, text, "en", "s", 1), (2, text, "en", "s", 1), (3, None, None, None, None), (4, "123", "en", "s", 3),
            (5, " ".join(words[::-1]) + passage, "en", "s", 1), (6, passage + " ".join(words[::3]) + " me@example.com", "en", "t", 1),
            (None, " ".join(words[::7]), None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        rows = after.collect()
        docs = spark.createDataFrame(rows, docs.schema)
        ids.append(sorted(r.doc_id or 0 for r in rows))
    assert ids == [[0, 1, 2, 5, 6], [0, 1, 5, 6], [0, 1, 5, 6], [0, 1, 5, 6]]
    left = {r.doc_id: r.text for r in rows}
    assert left[1] == text and "shared passage" not in left[5] + left[6] and left[6].endswith("<email>")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {None, 1, 5, 6}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
