import os

import corpus_pipeline


def test_every_stage_keeps_clean_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert 0.75 * before < docs.count() <= before
        assert docs.columns == (["doc_id", "ids"] if name == "bpe encoding" else columns)


def test_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 500


def test_stages_take_empty_tables_nulls_and_further_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[2:]:
        assert stage(spark, docs.limit(0), folder).collect() == []
        odd = docs.limit(20).selectExpr("doc_id", "if(doc_id % 3 = 0, null, text) as text", "1 as of_id", "'x' as of_text", "2 as root", "3 as node", "4 as spans")
        kept = stage(spark, odd.unionByName(odd), folder)
        assert kept.count() > 0 and kept.columns == (["doc_id", "ids"] if name == "bpe encoding" else odd.columns)
