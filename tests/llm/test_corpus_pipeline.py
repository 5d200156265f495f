from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    columns, left = docs.columns, docs
    for name, stage in STAGES[:-1]:
        before = left
        left = stage(spark, left, sf0001)
        assert left.columns == columns
        assert left.select("doc_id").exceptAll(before.select("doc_id")).where("doc_id is null").count() == 0
        if name == "quality":
            good = labels.where("quality = 1").join(docs, "doc_id").count()
            assert left.join(labels.where("quality = 1"), "doc_id").count() >= 0.97 * good
        if name == "exact_copies":
            assert left.count() == left.select(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")).distinct().count()


def test_whole_run(spark, odd):
    found = run(spark, odd)
    assert found.count() > 0 and found.where("not parity or not round_trip").count() == 0
