"""Fitted boosted trees: representation, scoring, export and persistence.

A tree is a list of nodes. An internal node sends a row left when
``x[feature] < threshold``; a leaf holds a weight. A model's margin is
``base_score + eta * (sum of the reached leaf weights)``, summed tree by tree in
training order; the logistic objective maps it through the sigmoid.

Rows are scored by one Arrow-batched pandas UDF that walks all trees with NumPy;
the trees (a few kilobytes) ship with the function.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treelift.boosting.params import BoostParams
from treelift.session import ship_package


@dataclass
class Tree:
    feature: list[int] = field(default_factory=list)       # -1 for a leaf
    threshold: list[float] = field(default_factory=list)   # NaN for a leaf
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    weight: list[float] = field(default_factory=list)      # leaf weight before eta
    gain: list[float] = field(default_factory=list)
    cover: list[float] = field(default_factory=list)       # hessian sum of the node

    def add_node(self, cover: float) -> int:
        self.feature.append(-1)
        self.threshold.append(math.nan)
        self.left.append(-1)
        self.right.append(-1)
        self.weight.append(0.0)
        self.gain.append(math.nan)
        self.cover.append(cover)
        return len(self.feature) - 1

    def depth(self) -> int:
        def d(i):
            return 0 if self.feature[i] < 0 else 1 + max(d(self.left[i]), d(self.right[i]))
        return d(0) if self.feature else 0


@dataclass
class BoostedTreesModel:
    params: BoostParams
    base_score: float
    trees: list[Tree]
    n_features: int

    # --- scoring -------------------------------------------------------------
    def used_trees(self, tree_limit: int | None = None) -> list[Tree]:
        limit = tree_limit if tree_limit is not None else self.params.tree_limit
        return self.trees if limit is None else self.trees[: max(0, int(limit))]

    def margin_column(self, features: Column, tree_limit: int | None = None) -> Column:
        """Margin of each row as a Column over an array<double> feature column."""
        ship_package(SparkSession.active())
        packed = _pack(self.used_trees(tree_limit))
        base, eta = float(self.base_score), float(self.params.eta)

        @F.pandas_udf(T.DoubleType())
        def margin(feats: pd.Series) -> pd.Series:
            x = np.vstack(feats.to_numpy()) if len(feats) else np.zeros((0, 1))
            return pd.Series(_walk(packed, x, base, eta))

        return margin(features)

    def predict_column(self, features: Column, tree_limit: int | None = None) -> Column:
        """Prediction: the margin for squared error, the probability for logistic."""
        m = self.margin_column(features, tree_limit)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) if self.params.is_logistic else m

    def transform(self, df: DataFrame, features_col: str = "features",
                  prediction_col: str = "prediction", tree_limit: int | None = None) -> DataFrame:
        """Add the prediction (and for logistic, the 0/1 class) to ``df``."""
        checked = F.when(_has_missing(F.col(features_col)), F.raise_error(
            F.lit("feature vector holds NULL or NaN"))).otherwise(F.col(features_col))
        out = df.withColumn(prediction_col, self.predict_column(checked, tree_limit))
        if self.params.is_logistic:
            out = out.withColumn(f"{prediction_col}_class", (F.col(prediction_col) > 0.5).cast("int"))
        return out

    # --- export and persistence -----------------------------------------------
    def tree_rows(self) -> list[tuple]:
        rows = []
        for ti, t in enumerate(self.trees):
            for ni in range(len(t.feature)):
                leaf = t.feature[ni] < 0
                rows.append((ti, ni, None if leaf else int(t.feature[ni]),
                             None if leaf else float(t.threshold[ni]),
                             None if leaf else int(t.left[ni]), None if leaf else int(t.right[ni]),
                             float(t.weight[ni]) if leaf else None,
                             None if leaf or math.isnan(t.gain[ni]) else float(t.gain[ni]),
                             float(t.cover[ni])))
        return rows

    TREE_SCHEMA = ("tree int, node int, feature int, threshold double, left_child int, "
                   "right_child int, leaf_weight double, gain double, cover double")

    def trees_frame(self, spark: SparkSession) -> DataFrame:
        """One row per node of every tree."""
        return spark.createDataFrame(self.tree_rows(), self.TREE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write parameters and trees under ``path`` as Parquet tables."""
        p = self.params
        meta = [(p.objective, float(p.eta), int(p.max_depth), int(p.num_round), float(p.subsample),
                 float(p.reg_lambda), float(p.gamma), float(p.min_child_weight), int(p.max_bin),
                 int(p.seed), float(self.base_score), p.tree_limit, int(self.n_features))]
        schema = ("objective string, eta double, max_depth int, num_round int, subsample double, "
                  "reg_lambda double, gamma double, min_child_weight double, max_bin int, seed bigint, "
                  "base_score double, tree_limit int, n_features int")
        spark.createDataFrame(meta, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/params")
        self.trees_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTreesModel":
        m = spark.read.parquet(f"{path}/params").first()
        params = BoostParams(objective=m["objective"], eta=m["eta"], max_depth=m["max_depth"],
                             num_round=m["num_round"], subsample=m["subsample"],
                             reg_lambda=m["reg_lambda"], gamma=m["gamma"],
                             min_child_weight=m["min_child_weight"], max_bin=m["max_bin"],
                             seed=m["seed"], base_score=m["base_score"], tree_limit=m["tree_limit"])
        rows = spark.read.parquet(f"{path}/trees").orderBy("tree", "node").collect()
        trees: dict[int, Tree] = {}
        for r in rows:
            t = trees.setdefault(r["tree"], Tree())
            t.add_node(r["cover"])
            i = r["node"]
            if r["feature"] is not None:
                t.feature[i], t.threshold[i] = r["feature"], r["threshold"]
                t.left[i], t.right[i] = r["left_child"], r["right_child"]
                t.gain[i] = r["gain"] if r["gain"] is not None else math.nan
            else:
                t.weight[i] = r["leaf_weight"]
        return cls(params, float(m["base_score"]), [trees[k] for k in sorted(trees)], int(m["n_features"]))


def _has_missing(features: Column) -> Column:
    return F.isnull(features) | F.exists(features, lambda v: v.isNull() | F.isnan(v))


def _pack(trees: list[Tree]) -> dict[str, np.ndarray]:
    """Concatenate trees into flat arrays with global child indices."""
    feat, thr, left, right, weight, roots = [], [], [], [], [], []
    depth = 0
    for t in trees:
        off = len(feat)
        roots.append(off)
        depth = max(depth, t.depth())
        for i in range(len(t.feature)):
            leaf = t.feature[i] < 0
            feat.append(0 if leaf else t.feature[i])
            thr.append(np.inf if leaf else t.threshold[i])
            left.append(off + i if leaf else off + t.left[i])
            right.append(off + i if leaf else off + t.right[i])
            weight.append(t.weight[i] if leaf else 0.0)
    return {"feature": np.asarray(feat, dtype=np.int64), "threshold": np.asarray(thr, dtype=np.float64),
            "left": np.asarray(left, dtype=np.int64), "right": np.asarray(right, dtype=np.int64),
            "weight": np.asarray(weight, dtype=np.float64), "roots": np.asarray(roots, dtype=np.int64),
            "depth": depth}


def _walk(packed: dict, x: np.ndarray, base: float, eta: float) -> np.ndarray:
    """Margins of the rows of ``x`` (n x features); leaves point to themselves."""
    n = x.shape[0]
    out = np.full(n, base, dtype=np.float64)
    roots = packed["roots"]
    if n == 0 or len(roots) == 0:
        return out
    idx = np.broadcast_to(roots, (n, len(roots))).copy()
    rows = np.arange(n)[:, None]
    for _ in range(packed["depth"]):
        f = packed["feature"][idx]
        go_left = x[rows, f] < packed["threshold"][idx]
        idx = np.where(go_left, packed["left"][idx], packed["right"][idx])
    leaf_w = packed["weight"][idx]
    for t in range(leaf_w.shape[1]):   # tree by tree, in training order
        out = out + eta * leaf_w[:, t]
    return out
