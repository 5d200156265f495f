"""Reproducible holdout splits.

Both splits draw a uniform number from a 64-bit hash of the seed and the row's
identity, so a row lands on the same side on any partitioning, rerun or task
retry, and no row is moved between tasks to decide it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)
# Hash prefixes counted to locate the boundary of an exact split.
_EXACT_SPLIT_BUCKETS = 1 << 16


def uniform_draw(seed: int, keys: Sequence[str | Column], salt: int | None = None) -> Column:
    """A number in [0, 1) fixed by the seed, an optional salt and the key columns."""
    parts: list[Column] = [F.lit(int(seed))]
    if salt is not None:
        parts.append(F.lit(int(salt)))
    parts += [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def split_by_ratio(df: DataFrame, keys: Sequence[str], train_share: float = 0.8,
                   seed: int = 7, out: str = "is_train") -> DataFrame:
    """Mark each row for training with probability ``train_share``."""
    return df.withColumn(out, uniform_draw(seed, keys) < F.lit(float(train_share)))


def split_exact(df: DataFrame, key: str, test_share: float = 0.33, seed: int = 7, out: str = "is_test") -> DataFrame:
    """Mark exactly ceil(test_share * n) rows as test: those with the smallest draws.

    The draw's top 16 bits form a bucket; bucket counts (a tiny aggregate) locate
    the boundary bucket, and only rows of that bucket are ranked, so no task ever
    sorts the whole table. Ties on the draw break by key, which must be unique.
    """
    with_draw = df.withColumn("__u", uniform_draw(seed, [key])).withColumn(
        "__b", F.floor(F.col("__u") * _EXACT_SPLIT_BUCKETS).cast("int"))
    counts = sorted(with_draw.groupBy("__b").agg(F.count(F.lit(1)).alias("n")).collect(),
                    key=lambda r: r["__b"])
    total = sum(r["n"] for r in counts)
    need = math.ceil(round(test_share * total, 9))
    if need == 0:
        return with_draw.withColumn(out, F.lit(False)).drop("__u", "__b")
    cum, boundary, take = 0, -1, 0
    for r in counts:
        if cum + r["n"] >= need:
            boundary, take = r["__b"], need - cum
            break
        cum += r["n"]
    edge = with_draw.filter(F.col("__b") == boundary).select(F.col(key).alias("__k"), "__u")
    ranked = edge.withColumn("__r", F.row_number().over(Window.orderBy("__u", "__k")))
    chosen = ranked.filter(F.col("__r") <= take).select("__k", F.lit(True).alias("__in"))
    joined = with_draw.join(chosen, with_draw[key] == chosen["__k"], "left")
    flag = (F.col("__b") < boundary) | ((F.col("__b") == boundary) & F.coalesce(F.col("__in"), F.lit(False)))
    return joined.withColumn(out, flag).drop("__u", "__b", "__k", "__in")
