"""The stages of the corpus pipeline on documents made up for the tests."""

import corpus_pipeline


def test_one_of_many_copies_stays(spark, tmp_path):
    copied = "\n".join(f"line {i} of a text that was copied often" for i in range(8))
    single = [f"text number {i} stands alone\nwith a second line {i * i}" for i in range(5)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate([*single, *[copied] * 12])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality long").write.parquet(str(tmp_path / "labels.parquet"))
    docs = corpus_pipeline.read_documents(spark, str(tmp_path))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r["doc_id"], r["text"], r["n_chars"]) for r in docs.collect()) == [(i, t, n) for i, t, _, _, n in rows[:6]]
