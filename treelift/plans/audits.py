"""Audit reports over the landed sales lines and the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treelift.operators import audits
from treelift.operators.stats import table_row_counts
from treelift.sources.tables import CHAIN_TABLES, STORE_DAYS, STORE_MASTER, read_table


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.file_audit(read_table(spark, folder, STORE_DAYS))


def weekday_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.weekday_mismatch(read_table(spark, folder, STORE_DAYS))


def unmatched_store_days(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_store_days(read_table(spark, folder, STORE_DAYS),
                                       read_table(spark, folder, STORE_MASTER))


def arrival_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return audits.arrival_lag_histogram(read_table(spark, folder, STORE_DAYS))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return table_row_counts(spark, folder, CHAIN_TABLES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports above.
# ---------------------------------------------------------------------------

_REAL_DATE_SQL = ("CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "AND strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date "
                  "THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END")

FEED_FILE_AUDIT_SQL = """
SELECT source_file, count(*) AS row_count, count(DISTINCT line_no) AS line_count,
       count(*) - count(DISTINCT line_no) AS copy_count, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, max(line_no) AS max_line_no
FROM store_days GROUP BY source_file"""

WEEKDAY_MISMATCH_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_days),
d AS (SELECT source_file, line_no, store_id, day_of_week, """ + _REAL_DATE_SQL + """ AS sale_date FROM lines)
SELECT source_file, line_no, store_id, sale_date, day_of_week, isodow(sale_date)::INT AS iso_weekday
FROM d WHERE sale_date IS NOT NULL AND day_of_week IS NOT NULL AND day_of_week <> isodow(sale_date)"""

UNMATCHED_STORE_DAYS_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_days)
SELECT store_id, count(*) AS line_count, sum(sales)::BIGINT AS sales_total
FROM lines WHERE store_id NOT IN (SELECT store_id FROM store_master)
GROUP BY store_id"""

ARRIVAL_LAG_HISTOGRAM_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_days),
d AS (SELECT store_id, received_at, """ + _REAL_DATE_SQL + """ AS sale_day FROM lines)
SELECT (received_at::DATE - sale_day)::INT AS lag_days, count(*) AS line_count,
       count(DISTINCT store_id) AS store_count
FROM d WHERE sale_day IS NOT NULL GROUP BY 1"""

ROW_COUNTS_SQL = """
SELECT 'store_days' AS table_name, count(*) AS row_count FROM store_days
UNION ALL SELECT 'store_master', count(*) FROM store_master
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
UNION ALL SELECT 'forecast_requests', count(*) FROM forecast_requests
UNION ALL SELECT 'screening', count(*) FROM screening
UNION ALL SELECT 'tuning_grid', count(*) FROM tuning_grid"""
