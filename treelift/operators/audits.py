"""Data-quality audits of the landed sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelift.functions.dates import iso_weekday, strict_date
from treelift.operators.cleaning import distinct_lines


def file_audit(store_days: DataFrame) -> DataFrame:
    """Per source file: rows, distinct line numbers, copies, arrival range, last line.

    Distinct line numbers are counted after a first grouping by (file, line), so
    the count stays exact and the shuffle holds distinct lines only.
    """
    per_line = store_days.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))
    return per_line.groupBy("source_file").agg(
        F.sum("n").alias("row_count"),
        F.count("line_no").alias("line_count"),
        (F.sum("n") - F.count("line_no")).alias("copy_count"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"),
        F.max("line_no").alias("max_line_no"))


def weekday_mismatch(store_days: DataFrame) -> DataFrame:
    """Distinct lines with a real date whose sent weekday differs from the date's ISO weekday."""
    d = strict_date(F.col("sale_date"))
    rows = (store_days.select("source_file", "line_no", "store_id", "day_of_week", "sale_date")
            .filter(F.col("day_of_week").isNotNull())
            .withColumn("sale_date", d).filter(F.col("sale_date").isNotNull())
            .withColumn("iso_weekday", iso_weekday(F.col("sale_date")))
            .filter(F.col("day_of_week") != F.col("iso_weekday")))
    return distinct_lines(rows).select("source_file", "line_no", "store_id", "sale_date",
                                       "day_of_week", "iso_weekday")


def unmatched_store_days(store_days: DataFrame, store_master: DataFrame) -> DataFrame:
    """Stores that send sales but have no store attributes, with their line count and sales.

    A left-anti join on store id finds them; the anti side is the (small) set of
    known store ids.
    """
    known = store_master.select("store_id").distinct()
    lines = distinct_lines(store_days.select("source_file", "line_no", "store_id", "sales"))
    orphan = lines.join(known, "store_id", "left_anti")
    return orphan.groupBy("store_id").agg(F.count(F.lit(1)).alias("line_count"),
                                          F.sum("sales").alias("sales_total"))


def arrival_lag_histogram(store_days: DataFrame) -> DataFrame:
    """Lines and distinct stores per number of days between sale date and arrival date."""
    d = strict_date(F.col("sale_date"))
    rows = (store_days.select("source_file", "line_no", "store_id", "sale_date", "received_at")
            .withColumn("sale_day", d).filter(F.col("sale_day").isNotNull())
            .withColumn("lag_days", F.datediff(F.to_date("received_at"), F.col("sale_day")).cast("int")))
    lines = distinct_lines(rows)
    per_store = lines.groupBy("lag_days", "store_id").agg(F.count(F.lit(1)).alias("n"))
    return per_store.groupBy("lag_days").agg(F.sum("n").alias("line_count"),
                                             F.count("store_id").alias("store_count"))


def feed_line_counts(feed_lines: DataFrame) -> DataFrame:
    """Per arrived file: all lines and lines that are exactly empty."""
    return feed_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("line") == "", 1)).alias("blank_count"))
