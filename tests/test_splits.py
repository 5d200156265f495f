"""Holdout splits: reproducible, partition-independent, exact where promised."""

import math

from treelift.operators.splits import split_by_ratio, split_exact


def test_split_by_ratio_independent_of_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r["k"]: r["is_train"] for r in split_by_ratio(df.repartition(1), ["k"], 0.8, 7).collect()}
    b = {r["k"]: r["is_train"] for r in split_by_ratio(df.repartition(7), ["k"], 0.8, 7).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / len(a))
    c = {r["k"]: r["is_train"] for r in split_by_ratio(df, ["k"], 0.8, 8).collect()}
    assert c != a


def test_split_exact_counts(spark):
    for n in (768, 300, 1, 3000):
        df = spark.range(n).withColumnRenamed("id", "record_id")
        out = split_exact(df.repartition(3), "record_id", 0.33, 7)
        rows = {r["record_id"]: r["is_test"] for r in out.collect()}
        assert len(rows) == n
        assert sum(rows.values()) == math.ceil(round(0.33 * n, 9))
        again = {r["record_id"]: r["is_test"] for r in split_exact(df.repartition(1), "record_id", 0.33, 7).collect()}
        assert again == rows
