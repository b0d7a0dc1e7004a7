import os

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = [(10**6 + i, t, "en", "s", 0) for i, t in enumerate([None, "", "spam " * 50])]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long"))
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() < count + 1
            assert docs.where("doc_id >= 1000000").isEmpty()
            count = docs.count()
    assert docs.select("doc_id").distinct().count() == count


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
