import corpus_pipeline


def test_stages_over_odd_documents(spark, odd_documents, no_documents, tmp_dir):
    spark.createDataFrame([(1, 1), (6, 1), (11, 1)], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    odd_documents.write.parquet(f"{tmp_dir}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == odd_documents.columns
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()} == {1, 6}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, tmp_dir).count() == 0


def test_copies_with_a_similarity_just_above_four_fifths_go(spark, tmp_dir):
    text = [f"w{i}" for i in range(104)]
    # Two changed words leave 90 of 110 distinct shingles in common.
    changed = [*text[:30], "x", *text[31:70], "y", *text[71:]]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.near_dedup(spark, docs, tmp_dir).collect()] == [1]
