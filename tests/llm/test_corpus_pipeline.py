"""The pipeline over a small corpus with columns whose names its stages use themselves."""

import corpus_pipeline
from claimforge.session import run_folder


def test_values_of_further_columns_survive(spark, sf_small):
    folder = run_folder(spark, "test-corpus")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    extra = ["concat('size', doc_id) AS size", "-doc_id AS score", "'t' AS target", "doc_id % 7 AS `a.b`", "NULL AS copies"]
    documents.selectExpr("*", *extra).write.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert {"shard", "slot", *documents.columns, "size", "score", "target", "a.b", "copies"} <= set(kept.columns)
    assert kept.count() > 50
    wrong = "size != concat('size', doc_id) OR score != -doc_id OR target != 't' OR `a.b` != doc_id % 7 OR copies IS NOT NULL"
    assert kept.filter(wrong).isEmpty()
    assert kept.join(documents, ["doc_id", "text"], "left_anti").isEmpty()


def test_an_empty_corpus_stays_empty(spark, sf_small):
    folder = run_folder(spark, "test-corpus-empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
