"""Cleaning steps for landed sales lines and store attributes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A landed sales line is identified by the file it came from and its line number.
LINE_KEY = ("source_file", "line_no")

# Tasks that share the lines of one input split when copies are dropped.
TASKS_PER_SPLIT = 8

# Store attributes whose missing value is written as the sentinel -1.
SENTINEL_COLUMNS = ("competition_distance", "competition_since_month", "competition_since_year")
# Recurring-promotion start fields, meaningful only when the store takes part.
PROMO2_START_COLUMNS = ("promo2_since_week", "promo2_since_year")


def distinct_lines(store_days: DataFrame) -> DataFrame:
    """One row per landed line (source_file, line_no).

    Re-landed copies agree in every column, so distinct rows are distinct lines.
    Grouping on whole rows runs as a hash aggregate (keeping the first of each
    key would need a sort-based one for text columns). The lines are dealt by their
    identity first, which spreads evenly however hot a store is, to a number of tasks
    that grows with the input splits: a task's table of lines then stays small at any size.
    Callers may project first; the line key must be among the kept columns.
    """
    missing = [k for k in LINE_KEY if k not in store_days.columns]
    if missing:
        raise ValueError(f"line key columns missing: {missing}")
    tasks = TASKS_PER_SPLIT * store_days.rdd.getNumPartitions()
    return store_days.repartition(tasks, *LINE_KEY).distinct()


def fill_missing_sentinel(stores: DataFrame, columns: Iterable[str] = SENTINEL_COLUMNS,
                          sentinel: int = -1) -> DataFrame:
    """Replace NULL in ``columns`` by ``sentinel``; other values (0 included) pass."""
    out = stores
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(sentinel).cast(stores.schema[c].dataType)))
    return out


def mask_by_flag(stores: DataFrame, flag: str = "promo2",
                 columns: Iterable[str] = PROMO2_START_COLUMNS, sentinel: int = -1) -> DataFrame:
    """Set ``columns`` to ``sentinel`` where ``flag`` is 0, whatever they hold."""
    out = stores
    for c in columns:
        out = out.withColumn(
            c, F.when(F.col(flag) == 0, F.lit(sentinel).cast(stores.schema[c].dataType))
            .otherwise(F.col(c)))
    return out


def clean_stores(store_master: DataFrame) -> DataFrame:
    """Store attributes with the sentinel and promotion-flag rules applied."""
    return mask_by_flag(fill_missing_sentinel(store_master))


def filter_trading_days(df: DataFrame) -> DataFrame:
    """Rows with positive sales of an open store; NULL in either drops the row."""
    return df.filter((F.col("sales") > 0) & (F.col("is_open") > 0))


def project_columns(df: DataFrame, keep: Iterable[str] | None = None,
                    rename: Mapping[str, str] | None = None,
                    drop: Iterable[str] = ()) -> DataFrame:
    """Keep, rename and drop columns. Dropping a name twice changes nothing."""
    out = df.select(*keep) if keep is not None else df
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    dropped = list(dict.fromkeys(drop))
    return out.drop(*dropped) if dropped else out
