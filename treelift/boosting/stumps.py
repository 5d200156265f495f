"""Exact boosting with trees of one split, for any number of distinct values.

Every distinct value of a feature is a possible threshold. Gradients are summed by
feature and value; the sums are sorted over all tasks by range, and running sums within
and across the ranges give each threshold's two sides. Only the best split of a round
reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelift.boosting.model import BoostedTreesModel, Tree
from treelift.boosting.params import BoostParams
from treelift.boosting.trainer import GAIN_TIE_TOLERANCE, RoundMetrics, TrainResult
from treelift.session import remove_own_folder, work_folder, write_and_reread


def _running(cells: DataFrame, folder: str) -> DataFrame:
    """``cells`` (slot, v, g, h), one row per value, with the sums ``gl`` and ``hl`` over all smaller values."""
    ranged = write_and_reread(cells.repartitionByRange("slot", "v").withColumn("part", F.spark_partition_id()), folder)
    # A row for each feature and range: as many as there are tasks and features.
    totals = ranged.groupBy("slot", "part").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    earlier = Window.partitionBy("slot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("slot", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in "gh"])
    smaller = Window.partitionBy("slot", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.select("slot", "part", "v", *[F.coalesce(F.sum(c).over(smaller), F.lit(0.0)).alias(f"{c}l") for c in "gh"])
    return sums.join(offsets, ["slot", "part"]).select("slot", "v", *[(F.col(f"{c}l") + F.col(f"{c}_before")).alias(f"{c}l") for c in "gh"])


def _stump(rows: DataFrame, p: BoostParams, folder: str) -> Tree:
    """The best tree of one split for ``rows`` (x, g, h)."""
    g_all, h_all = rows.agg(F.sum("g"), F.sum("h")).first()
    cells = rows.select(F.posexplode("x").alias("slot", "v"), "g", "h").groupBy("slot", "v").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    gl, hl = F.col("gl"), F.col("hl")
    gr, hr = F.lit(g_all) - gl, F.lit(h_all) - hl
    gain = 0.5 * (gl * gl / (hl + p.reg_lambda) + gr * gr / (hr + p.reg_lambda) - g_all * g_all / (h_all + p.reg_lambda)) - p.gamma
    splits = _running(cells, folder).withColumn("gain", gain).where((hl >= p.min_child_weight) & (hr >= p.min_child_weight) & (F.col("gain") > 0))
    best = splits.agg(F.max("gain")).first()[0]
    tree = Tree()
    root = tree.add_node(h_all)
    if best is None:
        tree.weight[root] = -g_all / (h_all + p.reg_lambda)
        return tree
    # Of equally good splits, the lowest feature and then the lowest threshold.
    won = splits.where(F.col("gain") >= best * (1 - GAIN_TIE_TOLERANCE)).agg(F.min(F.struct("slot", "v", "gain", "gl", "hl")).alias("s")).first()["s"]
    tree.feature[root], tree.threshold[root], tree.gain[root] = won["slot"], won["v"], won["gain"]
    tree.left[root], tree.right[root] = tree.add_node(won["hl"]), tree.add_node(h_all - won["hl"])
    tree.weight[tree.left[root]] = -won["gl"] / (won["hl"] + p.reg_lambda)
    tree.weight[tree.right[root]] = -(g_all - won["gl"]) / (h_all - won["hl"] + p.reg_lambda)
    return tree


def _margin(x: Column, model: BoostedTreesModel) -> Column:
    """Margin of each row under trees of one split or none, without a user function."""
    margin = F.lit(model.base_score)
    for tree in model.trees:
        weight = F.lit(float(tree.weight[0]))
        if tree.feature[0] >= 0:
            below = x[tree.feature[0]] < F.lit(float(tree.threshold[0]))
            weight = F.when(below, F.lit(float(tree.weight[tree.left[0]]))).otherwise(F.lit(float(tree.weight[tree.right[0]])))
        margin = margin + F.lit(float(model.params.eta)) * weight
    return margin


def _loss(margin: Column, label: Column, logistic: bool) -> Column:
    if logistic:
        return F.avg(F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin)
    return F.sqrt(F.avg((margin - label) * (margin - label)))


def fit_stumps(df: DataFrame, params: BoostParams, features_col: str = "features", label_col: str = "label") -> TrainResult:
    """Fit ``params.num_round`` trees of one split each to all rows of ``df``.

    Every row counts in every round. Null or NaN features or labels and an empty table raise.
    """
    if params.max_depth != 1 or params.subsample < 1:
        raise ValueError("exact stumps take max_depth 1 and subsample 1")
    spark = df.sparkSession
    x, y = F.col(features_col), F.col(label_col).cast("double")
    missing = F.isnull(x) | F.exists(x, lambda v: v.isNull() | F.isnan(v)) | y.isNull() | F.isnan(y)
    folder = work_folder(spark, "stumps")
    rows = write_and_reread(df.select(F.when(missing, F.raise_error(F.lit("feature vector or label holds NULL or NaN"))).otherwise(x).alias("x"), y.alias("y")), f"{folder}/rows")
    try:
        count, mean, width = rows.agg(F.count("*"), F.avg("y"), F.max(F.size("x"))).first()
        if not count:
            raise ValueError("no training rows")
        base = params.base_score if params.base_score is not None else 0.0 if params.is_logistic else mean
        model, metrics = BoostedTreesModel(params, float(base), [], width), []
        for done in range(params.num_round + 1):
            with_margin = rows.withColumn("m", _margin(F.col("x"), model))
            metrics.append(RoundMetrics(done, with_margin.agg(_loss(F.col("m"), F.col("y"), params.is_logistic)).first()[0], None))
            if done < params.num_round:
                chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m")))
                g, h = (chance - F.col("y"), chance * (1 - chance)) if params.is_logistic else (F.col("m") - F.col("y"), F.lit(1.0))
                model.trees.append(_stump(with_margin.select("x", g.alias("g"), h.alias("h")), params, f"{folder}/values-{done}"))
    finally:
        remove_own_folder(spark, folder)
    return TrainResult(model, metrics)
