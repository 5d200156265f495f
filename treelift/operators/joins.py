"""The sales-to-store join."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_sales_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner equi-join of sales lines to store attributes on ``store_id``.

    Lines of an absent store vanish; a store listed k times gives each of its lines k
    rows. Spark broadcasts the stores if their size allows it; otherwise it shuffles
    both sides, and adaptive execution splits the partition of a hot store.
    """
    return lines.join(stores, "store_id")
