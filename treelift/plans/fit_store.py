"""Saved feature tables and model runs, shared by the jobs that need them.

Many reports use the same fitted artefacts: the holdout error, the tuning grid and
the parameter-set sweep all grow trees of the same shape on the same seeded
split, and a run of n trees answers every request for fewer trees (its prefix).
Runs are therefore saved under the shared checkpoint folder, keyed by the
files of the training data and the tree shape, and loaded instead of refitted. The feature
table is saved the same way, once per state of the input files.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift import __version__
from treelift.boosting.model import BoostedTreesModel
from treelift.boosting.params import BoostParams
from treelift.boosting.trainer import BinnedTable, BoostTrainer, RoundMetrics, TrainResult, bin_features
from treelift.operators import features as feat
from treelift.session import finished_runs, shared_folder
from treelift.sources.tables import STORE_DAYS, STORE_MASTER, read_table, table_path

_locks: dict[str, threading.Lock] = {}
_guard = threading.Lock()

METRICS_SCHEMA = ("round int, train_loss double, validation_loss double, train_accuracy double, "
                  "validation_accuracy double, train_rows bigint, validation_rows bigint")


def _lock(key: str) -> threading.Lock:
    with _guard:
        return _locks.setdefault(key, threading.Lock())


def _digest(*parts) -> str:
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:20]


def input_fingerprint(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> tuple:
    """Library version, folder, and number and digest of the files of each input table.

    The digest covers path, size and modification time, so that changed data never
    meets results saved for the old. Spark lists the files and doesn't open them.
    """
    def digest(table: str) -> tuple:
        files = spark.read.format("binaryFile").load(table_path(folder, table))
        file_hash = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        return tuple(files.agg(F.count(F.lit(1)), F.sum(file_hash.cast("decimal(38,0)")).cast("string")).first())

    return (__version__, folder, *map(digest, tables))


# --- the sales feature table ------------------------------------------------------

def sales_feature_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, feat.SalesFeatureEncoding]:
    """Encoded sales rows with line keys and the fitted encoding, built once per input."""
    key = _digest("sales-features", input_fingerprint(spark, folder, (STORE_DAYS, STORE_MASTER)))
    base = f"{shared_folder(spark)}/treelift-features/{key}"
    with _lock(base):
        runs = finished_runs(spark, base, "encoding")
        run = runs[0] if runs else f"{base}/{uuid.uuid4().hex}"
        if not runs:
            encoded, rejected, encoding = feat.build_sales_features(
                read_table(spark, folder, STORE_DAYS), read_table(spark, folder, STORE_MASTER))
            encoded.select("source_file", "line_no", "store_id", "features", "log_sales") \
                .write.mode("overwrite").parquet(f"{run}/rows")
            rejected.write.mode("overwrite").parquet(f"{run}/rejected")
            encoding.save(spark, f"{run}/encoding")
    return spark.read.parquet(f"{run}/rows"), feat.SalesFeatureEncoding.load(spark, f"{run}/encoding")


# --- model runs ---------------------------------------------------------------------

def _save_run(spark: SparkSession, path: str, result: TrainResult, binned: BinnedTable) -> None:
    result.model.save(spark, f"{path}/model")
    rows = [(m.round, m.train_loss, m.validation_loss, m.train_accuracy, m.validation_accuracy,
             binned.train_rows, binned.validation_rows) for m in result.metrics]
    spark.createDataFrame(rows, METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")


def _load_run(spark: SparkSession, path: str) -> tuple[TrainResult, int, int]:
    model = BoostedTreesModel.load(spark, f"{path}/model")
    rows = spark.read.parquet(f"{path}/metrics").orderBy("round").collect()
    metrics = [RoundMetrics(r["round"], r["train_loss"], r["validation_loss"], r["train_accuracy"],
                            r["validation_accuracy"]) for r in rows]
    return TrainResult(model, metrics), rows[0]["train_rows"], rows[0]["validation_rows"]


class Dataset:
    """Training data of a run: a key naming it and a factory that bins it."""

    def __init__(self, key: tuple, frame: Callable[[], DataFrame], label: str, key_cols: list[str],
                 train_col: str | None):
        self.key = key
        self.frame = frame
        self.label = label
        self.key_cols = key_cols
        self.train_col = train_col
        self._binned: dict[int, BinnedTable] = {}
        self._bin_lock = threading.Lock()

    def binned(self, max_bin: int) -> BinnedTable:
        with self._bin_lock:
            if max_bin not in self._binned:
                self._binned[max_bin] = bin_features(self.frame(), "features", self.label, self.key_cols,
                                                     max_bin, self.train_col)
            return self._binned[max_bin]

    def release(self) -> None:
        for b in self._binned.values():
            b.release()
        self._binned.clear()


def shared_fit(spark: SparkSession, data: Dataset, params: BoostParams) -> tuple[TrainResult, int, int]:
    """The run of ``params`` on ``data``: loaded when a run of this shape with at
    least as many trees is saved, otherwise fitted and saved.

    Returns (result for exactly ``params.num_round`` trees, training rows, validation rows).
    """
    path = f"{shared_folder(spark)}/treelift-runs/{_digest(data.key, params.tree_shape())}"
    with _lock(path):
        for run in finished_runs(spark, path, "metrics"):
            saved, n_train, n_valid = _load_run(spark, run)
            if len(saved.model.trees) >= params.num_round and len(saved.metrics) > params.num_round:
                return _prefix(saved, params), n_train, n_valid
        binned = data.binned(params.max_bin)
        result = BoostTrainer(binned, params).fit()
        _save_run(spark, f"{path}/{uuid.uuid4().hex}", result, binned)
        return result, binned.train_rows, binned.validation_rows


def _prefix(run: TrainResult, params: BoostParams) -> TrainResult:
    m = run.model
    model = BoostedTreesModel(params, m.base_score, m.trees[: params.num_round], m.n_features)
    return TrainResult(model, run.metrics[: params.num_round + 1])


# --- the datasets the jobs train on ---------------------------------------------------

LINE_KEYS = ["source_file", "line_no"]


def sales_dataset(spark: SparkSession, folder: str, split: tuple | None = None) -> Dataset:
    """Sales feature rows, label log sales; ``split`` = (seed, train share) marks training rows."""
    from treelift.operators.splits import split_by_ratio

    fp = input_fingerprint(spark, folder, (STORE_DAYS, STORE_MASTER))

    def frame() -> DataFrame:
        rows, _ = sales_feature_rows(spark, folder)
        rows = rows.withColumn("y", F.col("log_sales").cast("double"))
        return split_by_ratio(rows, LINE_KEYS, split[1], split[0]) if split else rows

    return Dataset(("sales", fp, split), frame, "y", LINE_KEYS, "is_train" if split else None)


def screening_dataset(spark: SparkSession, folder: str, ratio: tuple | None = None,
                      exact: tuple | None = None) -> Dataset:
    """Screening rows, label outcome. ``ratio`` = (seed, train share) draws training rows
    independently; ``exact`` = (seed, test share) holds out an exact share."""
    from treelift.operators.splits import split_by_ratio, split_exact
    from treelift.plans.screening import screening_examples
    from treelift.sources.tables import SCREENING

    fp = input_fingerprint(spark, folder, (SCREENING,))

    def frame() -> DataFrame:
        df = screening_examples(read_table(spark, folder, SCREENING))
        if ratio:
            return split_by_ratio(df, ["record_id"], ratio[1], ratio[0])
        if exact:
            return split_exact(df, "record_id", exact[1], exact[0]).withColumn("is_train", ~F.col("is_test"))
        return df

    return Dataset(("screening", fp, ratio, exact), frame, "label", ["record_id"],
                   "is_train" if (ratio or exact) else None)


def fit_longest_first(spark: SparkSession, data: Dataset, candidates: list[BoostParams], parallelism: int
                      ) -> list[tuple[TrainResult, int, int]]:
    """Fit each tree shape once with its most trees (shapes concurrently, at most
    ``parallelism`` at a time), then serve every candidate from those runs."""
    from concurrent.futures import ThreadPoolExecutor

    longest: dict[tuple, BoostParams] = {}
    for c in candidates:
        cur = longest.get(c.tree_shape())
        if cur is None or c.num_round > cur.num_round:
            longest[c.tree_shape()] = c
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda p: shared_fit(spark, data, p), longest.values()))
    return [shared_fit(spark, data, c) for c in candidates]
