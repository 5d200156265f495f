"""Distributed histogram training of boosted trees (squared error and logistic loss).

The method is the second-order tree boosting of Chen and Guestrin (KDD 2016):
for margin m and label y, squared error has g = m - y and h = 1; logistic loss has
p = sigmoid(m), g = p - y and h = p(1 - p). A node with sums G, H has leaf weight
-G / (H + lambda); a split's gain is
0.5 [GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda)] - gamma.

On Spark:

1. **Bin once.** Each feature gets sorted cut values: every distinct value but
   the smallest when there are at most ``max_bin`` of them, approximate quantiles
   otherwise. Rows become small integer bins; ``bin(x) < k`` holds exactly when
   ``x < cut[k-1]``. They are cached in blocks of NumPy arrays (see ``row_blocks``).
2. **One pass per tree level.** Tasks route their blocks through the partial tree and
   sum g and h by node, feature and bin. Each task hands on one array of nodes x bins
   numbers, whatever its row count, and the arrays are added up.
3. **Splits are chosen on the driver** from that histogram, whose size is fixed by
   the tree shape and bin count. Only the smaller child of each split is
   aggregated; its sibling is the parent minus it.
4. **Margins are updated after each tree** in a new cached copy of the blocks, which
   is written to the shared checkpoint folder every few trees. The pass that first
   reads it also yields the training and validation loss.
5. **Subsampling** draws each row from a hash of seed, tree number and row id, so
   a retried task draws the same rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.boosting.model import BoostedTreesModel, Tree
from treelift.boosting.params import BoostParams
from treelift.boosting.row_blocks import LOSS_SUMS, NO_CUT, Routes, RowBlock, histograms, losses, moved, packed
from treelift.session import checkpoint_root, remove_own_folder, ship_package, work_folder

# Relative tolerance within which split gains count as tied.
GAIN_TIE_TOLERANCE = 1e-9
# Accuracy of the quantile sketches that place cut values.
QUANTILE_ACCURACY = 10000
# Most rows in a file of the training table; smaller tables are dealt to all cores.
ROWS_PER_FILE = 1_000_000
LEAST_ROWS_PER_FILE = 20_000
# Partitions whose histograms the driver adds up itself; more are first added up by tasks.
DIRECT_PARTITIONS = 32
# Trees between two copies of the margins in the checkpoint folder.
TREES_PER_CHECKPOINT = 20


def _bin_col(i: int) -> str:
    return f"__b{i}"


@dataclass
class BinnedTable:
    """Rows reduced to feature bins, label and row id, in cached blocks."""

    spark: SparkSession
    blocks: RDD[RowBlock]
    cuts: list[np.ndarray]
    n_features: int
    train_rows: int
    validation_rows: int
    train_label_mean: float
    folder: str

    @property
    def n_bins(self) -> int:
        return max(len(c) for c in self.cuts) + 1 if self.cuts else 1

    def release(self) -> None:
        self.blocks.unpersist()
        remove_own_folder(self.spark, self.folder)


@dataclass
class RoundMetrics:
    round: int
    train_loss: float
    validation_loss: float | None
    train_accuracy: float | None = None
    validation_accuracy: float | None = None


@dataclass
class TrainResult:
    model: BoostedTreesModel
    metrics: list[RoundMetrics] = field(default_factory=list)


def _missing(features: Column) -> Column:
    return F.isnull(features) | F.exists(features, lambda v: v.isNull() | F.isnan(v))


def bin_features(df: DataFrame, features_col: str, label_col: str, key_cols: list[str],
                 max_bin: int = 256, train_col: str | None = None,
                 num_partitions: int | None = None) -> BinnedTable:
    """Compute cut values from the training rows and bin every row.

    ``key_cols`` identify a row (they seed subsampling). NULL or NaN features or
    labels raise. With ``max_bin`` 0 every distinct value is a candidate cut
    (exact greedy search); the cut lists then grow with the distinct values.
    """
    spark = df.sparkSession
    feats = F.col(features_col)
    train = F.col(train_col) if train_col else F.lit(True)
    base = df.select(
        F.xxhash64(*[F.col(k) for k in key_cols]).alias("__rid"),
        F.when(_missing(feats), F.raise_error(F.lit("feature vector holds NULL or NaN")))
        .otherwise(feats).alias("__x"),
        F.when(F.col(label_col).isNull() | F.isnan(F.col(label_col).cast("double")),
               F.raise_error(F.lit("label is NULL or NaN")))
        .otherwise(F.col(label_col).cast("double")).alias("__y"),
        train.alias("__train"))
    first = base.select(F.size("__x").alias("n")).first()
    if first is None:
        raise ValueError("no training rows")
    n_features = int(first["n"])
    trained = base.filter("__train")
    cuts = _exact_cuts(trained, n_features, None) if max_bin == 0 else _sketch_cuts(trained, n_features, max_bin)

    xcols = [F.col("__x")[i].alias(f"__x{i}") for i in range(n_features)]
    wide = base.select("__rid", "__y", "__train", *xcols)
    with_cuts = [i for i in range(n_features) if len(cuts[i]) > 0]
    if with_cuts:
        bucketizer = Bucketizer(
            splitsArray=[[-math.inf, *cuts[i].tolist(), math.inf] for i in with_cuts],
            inputCols=[f"__x{i}" for i in with_cuts], outputCols=[f"__d{i}" for i in with_cuts],
            handleInvalid="error")
        wide = bucketizer.transform(wide)
    bins = [(F.col(f"__d{i}").cast("int") if i in with_cuts else F.lit(0)).alias(_bin_col(i))
            for i in range(n_features)]
    if num_partitions is None:
        n_rows = df.count()
        num_partitions = max(1, math.ceil(n_rows / ROWS_PER_FILE),
                             min(spark.sparkContext.defaultParallelism, math.ceil(n_rows / LEAST_ROWS_PER_FILE)))
    # Read back from files, the bins outlive lost executors.
    folder = work_folder(spark, "binned")
    wide.select("__rid", "__y", F.coalesce("__train", F.lit(False)).alias("__train"), *bins) \
        .repartition(num_partitions, "__rid").write.parquet(folder)
    binned = spark.read.parquet(folder)
    stats = binned.agg(F.count(F.when(F.col("__train"), 1)).alias("n_train"),
                       F.count(F.when(~F.col("__train"), 1)).alias("n_valid"),
                       F.avg(F.when(F.col("__train"), F.col("__y"))).alias("mean_y")).first()
    if stats["n_train"] == 0:
        remove_own_folder(spark, folder)
        raise ValueError("no training rows")
    ship_package(spark)
    columns = [_bin_col(i) for i in range(n_features)]
    kind = np.min_scalar_type(max(map(len, cuts), default=0)).name
    blocks = binned.mapInArrow(lambda batches: packed(batches, columns, kind), "block binary").rdd \
        .map(lambda row: pickle.loads(row[0])).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    return BinnedTable(spark, blocks, cuts, n_features, int(stats["n_train"]), int(stats["n_valid"]), float(stats["mean_y"] or 0.0), folder)


def _exact_cuts(rows: DataFrame, n_features: int, slots: list[int] | None) -> list[np.ndarray]:
    """Every distinct value of each slot except its smallest."""
    slots = list(range(n_features)) if slots is None else slots
    pairs = F.array(*[F.struct(F.lit(i).alias("s"), F.col("__x")[i].alias("v")) for i in slots])
    distinct = rows.select(F.explode(pairs).alias("p")).select("p.s", "p.v").distinct().toArrow()
    s = distinct.column("s").to_numpy()
    v = distinct.column("v").to_numpy()
    out = [np.zeros(0)] * n_features
    for i in slots:
        vals = np.unique(v[s == i])
        out[i] = vals[1:]
    return out


def _sketch_cuts(rows: DataFrame, n_features: int, max_bin: int) -> list[np.ndarray]:
    """Quantile cuts, or exact cuts for slots with at most ``max_bin`` distinct values."""
    slots = [(i, F.col("__x")[i]) for i in range(n_features)]
    seen = rows.agg(*[F.approx_count_distinct(x, 0.05).alias(f"d{i}") for i, x in slots], *[F.min(x).alias(f"m{i}") for i, x in slots]).first()
    few = [i for i in range(n_features) if seen[f"d{i}"] <= 2 * max_bin]
    cuts = _exact_cuts(rows, n_features, few) if few else [np.zeros(0)] * n_features
    # Quantiles cost far more than the rest, so only slots that need them are sketched.
    many = [(i, x) for i, x in slots if i not in few or len(cuts[i]) + 1 > max_bin]
    if many:
        probs = F.array(*[F.lit(k / max_bin) for k in range(1, max_bin)])
        sketch = rows.agg(*[F.percentile_approx(x, probs, QUANTILE_ACCURACY).alias(f"q{i}") for i, x in many]).first()
        for i, _ in many:
            q = np.unique(np.asarray(sketch[f"q{i}"], dtype=np.float64))
            cuts[i] = q[q > seen[f"m{i}"]]
    return cuts


def best_round(history: list[RoundMetrics]) -> int:
    """The round with the least validation loss, the earliest on a tie; fails without validation rows."""
    if history[0].validation_loss is None:
        raise ValueError("no validation rows")
    return min(history, key=lambda m: (m.validation_loss, m.round)).round


class _Growth:
    """One tree while it grows, with the place of each node's threshold among the cuts."""

    def __init__(self):
        self.tree = Tree()
        self.cut_index: dict[int, int] = {}

    def routes(self, depth: int) -> Routes:
        t = self.tree
        nodes = range(len(t.feature))
        return Routes(np.maximum(t.feature, 0), np.array([self.cut_index.get(i, NO_CUT) for i in nodes]),
                      np.array([t.left[i] if t.feature[i] >= 0 else i for i in nodes]), depth)


def _total(blocks: RDD[RowBlock], sums: Callable[[RowBlock], np.ndarray]) -> np.ndarray:
    """``sums`` of every block, added up."""
    def add_up(own):
        total = None
        for block in own:
            found = sums(block)
            total = found if total is None else total + found
        return [] if total is None else [total]

    added = blocks.mapPartitions(add_up)
    if blocks.getNumPartitions() <= DIRECT_PARTITIONS:
        # Much quicker to start than a reduce, of which a fit would need hundreds.
        return reduce(np.add, added.collect())
    return added.treeReduce(np.add, 2)


class BoostTrainer:
    """Grows the trees of one parameter set over a ``BinnedTable``."""

    def __init__(self, binned: BinnedTable, params: BoostParams):
        self.binned = binned
        self.p = params
        self.n_features = binned.n_features
        self.n_bins = binned.n_bins
        self.n_cuts = np.array([len(c) for c in binned.cuts])

    # --- passes -----------------------------------------------------------------
    def _unpack(self, sums: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of g and h, each as slots x features x bins."""
        out = np.zeros((2, n_slots, self.n_features, self.n_bins))
        low = 0
        for i, n in enumerate(self.n_cuts + 1):
            out[:, :, i, :n] = sums[:, low:low + n_slots * n].reshape(2, n_slots, n)
            low += n_slots * n
        return out[0], out[1]

    def _histograms(self, cur: RDD[RowBlock], grow: _Growth, targets: dict[int, int], depth: int):
        routes, n_slots, n_bins, logistic = grow.routes(depth), len(targets), (self.n_cuts + 1).tolist(), self.p.is_logistic
        slots = np.array([targets.get(i, -1) for i in range(len(grow.tree.feature))])
        return self._unpack(_total(cur, lambda block: histograms(block, routes, slots, n_slots, n_bins, logistic)), n_slots)

    def _root_pass(self, cur: RDD[RowBlock], rnd: int, with_hist: bool) -> tuple[np.ndarray, RoundMetrics]:
        """Root sums of tree ``rnd`` and the loss of the margins in ``cur``, in one pass."""
        n_bins, logistic = (self.n_cuts + 1).tolist(), self.p.is_logistic

        def sums(block: RowBlock) -> np.ndarray:
            root = histograms(block, None, None, 1, n_bins, logistic).ravel() if with_hist else np.zeros(0)
            return np.concatenate((root, losses(block, logistic)))

        total = _total(cur, sums)
        found = total[-LOSS_SUMS:].reshape(2, 3)
        (tl, th), (vl, vh) = [(loss / n, hit / n) if n else (None, None) for loss, hit, n in found.tolist()]
        if logistic:
            return total[:-LOSS_SUMS].reshape(2, -1), RoundMetrics(rnd, tl, vl, th, vh)
        return total[:-LOSS_SUMS].reshape(2, -1), RoundMetrics(rnd, *[None if loss is None else math.sqrt(loss) for loss in (tl, vl)])

    def _best_split(self, hg: np.ndarray, hh: np.ndarray):
        p = self.p
        lam = p.reg_lambda
        G, H = float(hg[0].sum()), float(hh[0].sum())
        if self.n_bins < 2:
            return G, H, None
        GL = np.cumsum(hg, axis=1)[:, :-1]
        HL = np.cumsum(hh, axis=1)[:, :-1]
        GR, HR = G - GL, H - HL
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = 0.5 * (GL * GL / (HL + lam) + GR * GR / (HR + lam) - G * G / (H + lam)) - p.gamma
        j = np.arange(self.n_bins - 1)[None, :]
        ok = (j < self.n_cuts[:, None]) & (HL >= p.min_child_weight) & (HR >= p.min_child_weight) \
            & (gain > 0) & np.isfinite(gain)
        if not ok.any():
            return G, H, None
        best = gain[ok].max()
        tied = ok & (gain >= best - GAIN_TIE_TOLERANCE * abs(best))
        f, jj = np.argwhere(tied)[0]     # row-major: lowest feature, then lowest threshold
        return G, H, (int(f), int(jj), float(gain[f, jj]), float(GL[f, jj]), float(HL[f, jj]),
                      float(GR[f, jj]), float(HR[f, jj]))

    def _grow(self, cur: RDD[RowBlock], root_hist: np.ndarray) -> _Growth:
        p, lam = self.p, self.p.reg_lambda
        grow = _Growth()
        t = grow.tree
        root = t.add_node(0.0)
        hg, hh = self._unpack(root_hist, 1)
        frontier = {root: (hg[0], hh[0])}
        depth = 0
        while frontier:
            targets: dict[int, int] = {}
            derive: list[tuple[int, int, tuple[np.ndarray, np.ndarray]]] = []
            for node, (ng, nh) in frontier.items():
                G, H, split = self._best_split(ng, nh)
                t.cover[node] = H
                if split is None or depth >= p.max_depth:
                    t.weight[node] = -G / (H + lam)
                    continue
                f, j, gain, gl, hl, gr, hr = split
                t.feature[node], t.threshold[node], t.gain[node] = f, float(self.binned.cuts[f][j]), gain
                grow.cut_index[node] = j + 1
                left, right = t.add_node(hl), t.add_node(hr)
                t.left[node], t.right[node] = left, right
                if depth + 1 >= p.max_depth:
                    t.weight[left] = -gl / (hl + lam)
                    t.weight[right] = -gr / (hr + lam)
                    continue
                small, big = (left, right) if hl <= hr else (right, left)
                targets[small] = len(targets)
                derive.append((small, big, (ng, nh)))
            if not targets:
                break
            sg, sh = self._histograms(cur, grow, targets, depth + 1)
            nxt = {}
            for small, big, (pg, ph) in derive:
                slot = targets[small]
                nxt[small] = (sg[slot], sh[slot])
                nxt[big] = (pg - sg[slot], ph - sh[slot])
            frontier = nxt
            depth += 1
        return grow

    # --- the boosting loop ----------------------------------------------------
    def base_score(self) -> float:
        if self.p.base_score is not None:
            return float(self.p.base_score)
        return 0.0 if self.p.is_logistic else self.binned.train_label_mean

    @staticmethod
    def _next(cur: RDD[RowBlock], base: float, routes: Routes | None, steps: np.ndarray | None, share: float, seed: int) -> RDD[RowBlock]:
        """The cached blocks for the next tree."""
        return cur.map(lambda block: moved(block, base, routes, steps, share, seed)).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def fit(self, num_round: int | None = None, patience: int | None = None) -> TrainResult:
        """Grow the trees. Each tree's margin update is materialised by the next
        tree's root pass, which also measures the loss after the previous round.
        With ``patience``, growth ends once so many trees in a row brought no new
        least validation loss."""
        spark, share = self.binned.spark, self.p.subsample
        rounds = self.p.num_round if num_round is None else num_round
        base = self.base_score()
        checkpoint_root(spark)
        seeds = spark.range(1).select(F.expr(f"transform(sequence(0, {rounds}), tree -> xxhash64({int(self.p.seed)}, tree))")).first()[0]
        history: list[RoundMetrics] = []
        trees: list[Tree] = []
        cur, written = self.binned.blocks, None
        routes = steps = None
        try:
            for rnd in range(rounds + 1):
                old, cur = cur, self._next(cur, base, routes, steps, share, seeds[rnd])
                durable = rnd > 0 and rnd % TREES_PER_CHECKPOINT == 0
                if durable:
                    cur.checkpoint()
                root, metrics = self._root_pass(cur, rnd, with_hist=rnd < rounds)
                if old is not self.binned.blocks:
                    old.unpersist()
                if durable:
                    # Earlier margins are no longer read.
                    if written:
                        remove_own_folder(spark, written)
                    written = cur.getCheckpointFile()
                history.append(metrics)
                if rnd == rounds or patience is not None and rnd - best_round(history) >= patience:
                    break
                grown = self._grow(cur, root)
                trees.append(grown.tree)
                routes = grown.routes(grown.tree.depth())
                steps = self.p.eta * np.array(grown.tree.weight)
        finally:
            if cur is not self.binned.blocks:
                cur.unpersist()
            if written:
                remove_own_folder(spark, written)
        model = BoostedTreesModel(self.p.with_(num_round=len(trees)), base, trees, self.n_features)
        return TrainResult(model, history)


def train(df: DataFrame, params: BoostParams, features_col: str = "features", label_col: str = "label",
          key_cols: list[str] | None = None, train_col: str | None = None) -> TrainResult:
    """Bin ``df`` and fit one model; ``key_cols`` default to the feature and label columns."""
    keys = key_cols or [features_col, label_col]
    binned = bin_features(df, features_col, label_col, keys, params.max_bin, train_col)
    try:
        return BoostTrainer(binned, params).fit()
    finally:
        binned.release()
