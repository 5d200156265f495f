"""Loading and checking the raw CSV feed lines."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.functions import udfs
from treelift.functions.scalar import string_length, string_upper
from treelift.operators.audits import feed_line_counts
from treelift.plans import fit_store
from treelift.session import shared_folder
from treelift.sources import csv_feeds
from treelift.sources.tables import FEED_LINES, SCREENING_FEATURES, SCREENING_LABEL, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def load_feed_tables(spark: SparkSession, folder: str, schema: csv_feeds.FeedSchema) -> csv_feeds.LoadedFeed:
    """Load the files of one feed into its typed and quarantine tables in the shared folder.

    The tables belong to the present state of ``feed_lines``; loading it again adds nothing.
    """
    state = repr((fit_store.input_fingerprint(spark, folder, (FEED_LINES,)), schema))
    out = f"{shared_folder(spark)}/treelift-feeds/{hashlib.sha1(state.encode()).hexdigest()[:20]}"
    return csv_feeds.load_new_files(_lines(spark, folder), schema, out)


def sales_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of the arrived daily sales files."""
    return load_feed_tables(spark, folder, csv_feeds.SALES_FEED).rows


def store_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows, sentinel rules applied, of the valid lines of the store extracts."""
    return load_feed_tables(spark, folder, csv_feeds.STORES_FEED).rows


def screening_csv_load(spark: SparkSession, folder: str,
                       column_names: list[str] | None = None) -> DataFrame:
    """Typed rows of the headerless screening extracts, with caller-given column names."""
    names = column_names or [*SCREENING_FEATURES, SCREENING_LABEL]
    return load_feed_tables(spark, folder, csv_feeds.screening_feed(names)).rows


def feed_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line of the sales, store and screening feeds with its first reason."""
    return csv_feeds.feed_line_errors(_lines(spark, folder))


def feed_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per file, reason and field, with their share of the file's lines."""
    return csv_feeds.quarantine_summary(_lines(spark, folder))


def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_line_counts(_lines(spark, folder))


def lines_upper(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder).select("file_name", "line_no", string_upper(F.col("line")).alias("line_upper"))


def lines_length(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder).select("file_name", "line_no", string_length(F.col("line")).alias("line_length"))


def _length(s: pd.Series) -> pd.Series:
    return s.str.len().astype("int32")


def _upper(s: pd.Series) -> pd.Series:
    return s.str.upper()


def _next(s: pd.Series) -> pd.Series:
    return (s + 1).astype("int32")


def lines_by_batch_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Length, upper case and next line number by three batch user functions in one projection."""
    length, upper, nxt = udfs.batch_udf(_length, "int"), udfs.batch_udf(_upper, "string"), \
        udfs.batch_udf(_next, "int")
    return _lines(spark, folder).select(
        "file_name", "line_no", length(F.col("line")).alias("line_length"),
        upper(F.col("line")).alias("line_upper"), nxt(F.col("line_no")).alias("next_line_no"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the queries above.
# ---------------------------------------------------------------------------

LINE_COUNTS_SQL = """
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE line = '') AS blank_count
FROM feed_lines GROUP BY file_name"""

LINES_LENGTH_SQL = "SELECT file_name, line_no, length(line)::INT AS line_length FROM feed_lines"
