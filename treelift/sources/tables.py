"""Readers for the Parquet tables of the retail chain.

Every reader takes the folder holding the tables as an argument; Spark prunes the
columns and pushes filters into the Parquet scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_DAYS = "store_days"
LATER_STORE_DAYS = "later_store_days"
STORE_MASTER = "store_master"
FEED_LINES = "feed_lines"
FORECAST_REQUESTS = "forecast_requests"
SCREENING = "screening"
TUNING_GRID = "tuning_grid"

# The tables of the retail chain, in the order reports list them.
CHAIN_TABLES = (STORE_DAYS, STORE_MASTER, FEED_LINES, FORECAST_REQUESTS, SCREENING, TUNING_GRID)

# The eight screening measurements in table order; the label follows them.
SCREENING_FEATURES = (
    "visits", "glucose", "pressure", "skinfold", "insulin", "mass_index", "family_score", "age",
)
SCREENING_LABEL = "outcome"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` by name."""
    return spark.read.parquet(table_path(folder, name))
