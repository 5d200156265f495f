"""User-function surface: batch functions and the distributed group function."""

import math

from pyspark.sql import functions as F

from treelift.functions import udfs


def test_a_task_hands_on_one_state_of_a_key(spark):
    keys, seen = ["k"], spark.sparkContext.accumulator(0)
    merge = udfs.zscore_merge(keys)

    def counted(states):
        if (states["group_n"] > 1).all():  # whole batches, not single rows
            seen.add(len(states))
        return merge(states)

    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(0, 4000, 1, 2).selectExpr("id", "7L as k", "double(id) as v")
        out = udfs.grouped_map(df, keys, udfs.zscore_summarize("v", keys), counted, "k long, group_n long, group_mean double, group_m2 double",
                               udfs.zscore_apply("v", "z", ["id"]), "id long, z double")
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(rows) == 4000 and abs(sum(r.z for r in rows)) < 1e-6
    assert seen.value == 40 + 2  # 20 batches in each of two tasks, then one state from each


def test_batch_functions_equal_native(spark):
    # Text made up for the test, with non-ASCII letters.
    df = spark.createDataFrame([("straße",), ("äbc\r",), ("",), ("ǆ x",)], "s string")
    upper = udfs.batch_udf(lambda s: s.str.upper(), "string")
    length = udfs.batch_udf(lambda s: s.str.len().astype("int32"), "int")
    out = df.select(upper("s").alias("a"), F.upper("s").alias("b"), length("s").alias("c"),
                    F.char_length("s").alias("d")).collect()
    assert all(r["a"] == r["b"] and r["c"] == r["d"] for r in out)


def test_row_function_captures_driver_value(spark):
    mean = 12.5
    fn = udfs.row_udf(lambda d: float(d) if d is not None and d > 0 else mean, "float")
    out = [r[0] for r in spark.createDataFrame([(5,), (0,), (-1,)], "d int").select(fn("d")).collect()]
    assert out == [5.0, 12.5, 12.5]
