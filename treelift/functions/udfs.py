"""The user-function surface: per-value, per-batch and per-group Python functions.

Native expressions are used wherever one exists; these entry points exist for
logic a user brings along. All of them move data through Arrow batches.

A whole-group function cannot hold a hot group in one task, so the grouped form
is split into three user functions that Spark distributes:

* ``summarize(frame) -> frame`` folds a batch into one partial state per key,
* ``merge(states) -> states`` combines partial states into one per key,
* ``apply(frame) -> frame`` maps rows that carry their group's merged state.

A key holding a third of all rows is folded by every task that reads it, never
gathered in one, and each task hands on one state of it. Any
function of a group that is a fold followed by a map (means, deviations, shares
of totals, histogram ranks) fits this shape.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treelift.session import ship_package

# Partial states of a grouped function that a task holds before it folds them.
MOST_STATES = 100_000


def row_udf(fn: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a per-value Python function; values it captures are shipped with it."""
    ship_package(SparkSession.active())
    return F.udf(fn, return_type, useArrow=True)


def batch_udf(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function applied to Arrow batches."""
    ship_package(SparkSession.active())
    return F.pandas_udf(fn, return_type)


def grouped_map(df: DataFrame, keys: Sequence[str], summarize: Callable[[pd.DataFrame], pd.DataFrame],
                merge: Callable[[pd.DataFrame], pd.DataFrame], state_schema: str,
                apply: Callable[[pd.DataFrame], pd.DataFrame], output_schema: str) -> DataFrame:
    """Apply a group function given as summarize / merge / apply (see module doc).

    ``summarize`` folds one Arrow batch into one partial state per key it holds, and
    ``merge`` turns any partial states into one per key, first within a task and then
    over all of them. ``apply`` maps any batch of rows that carry their key's state.
    ``state_schema`` holds the key columns and the state's, whose names ``df`` lacks.
    """
    keys = list(keys)
    ship_package(df.sparkSession)

    def _partials(batches):
        held, size = [], 0
        for pdf in batches:
            held.append(summarize(pdf))
            size += len(held[-1])
            if size > MOST_STATES:
                states = merge(pd.concat(held, ignore_index=True))
                if len(states) > MOST_STATES // 2:  # many keys: fold the rest after the shuffle
                    yield states
                    held, size = [], 0
                else:
                    held, size = [states], len(states)
        if held:
            yield merge(pd.concat(held, ignore_index=True))

    merged = df.mapInPandas(_partials, state_schema).groupBy(*keys).applyInPandas(merge, state_schema)
    with_state = df.join(merged, keys)

    def _apply(batches):
        for pdf in batches:
            yield apply(pdf)

    return with_state.mapInPandas(_apply, output_schema)


# --- the standardisation used by the sales reports, written as user functions ---

def zscore_summarize(value: str, keys: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per key of a batch: count, mean and sum of squared deviations."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[value].astype("float64")
        one_each = pdf[list(keys)].assign(group_n=values.notna().astype("int64"), group_mean=values.fillna(0.0), group_m2=0.0)
        return zscore_merge(keys)(one_each)
    return fn


def zscore_merge(keys: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Combine partial moments into one state per key: deviations add up around the common mean."""
    keys = list(keys)

    def fn(states: pd.DataFrame) -> pd.DataFrame:
        n, mean = states["group_n"], states["group_mean"]
        group = states[keys].assign(group_n=n, total=n * mean).groupby(keys, sort=False, dropna=False)
        common = group["total"].transform("sum") / group["group_n"].transform("sum").clip(lower=1)
        spread = states["group_m2"] + n * (mean - common) ** 2
        return (states[keys].assign(group_n=n, group_mean=common, group_m2=spread).groupby(keys, sort=False, dropna=False)
                .agg(group_n=("group_n", "sum"), group_mean=("group_mean", "first"), group_m2=("group_m2", "sum")).reset_index())
    return fn


def zscore_apply(value: str, out: str, columns: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """z = (value - group mean) / group sample deviation; NULL when undefined or zero."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        n = pdf["group_n"]
        sd = np.sqrt(pdf["group_m2"] / (n - 1).where(n > 1))
        z = ((pdf[value].astype("float64") - pdf["group_mean"]) / sd).astype("Float64")
        z[~(sd.notna() & (sd != 0)).to_numpy()] = pd.NA     # NULL, not NaN, when undefined
        res = pdf[list(columns)].copy()
        res[out] = z
        return res
    return fn
