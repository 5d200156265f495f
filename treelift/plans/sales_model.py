"""The sales model: boosted regression on log sales, tuning, scoring and forecasts."""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.boosting.model import BoostedTreesModel
from treelift.boosting.params import BoostParams
from treelift.boosting.stumps import fit_stumps
from treelift.boosting.trainer import TrainResult
from treelift.operators import features as feat
from treelift.operators.splits import split_by_ratio
from treelift.operators.stats import rmse
from treelift.plans import fit_store
from treelift.plans import screening as screening_plans
from treelift.plans.sales_features import FEATURE_ROWS_CTES_SQL, sales_features
from treelift.session import finished_runs, shared_folder, work_folder, write_and_reread
from treelift.sources.csv_feeds import SALES_FEED, SALES_PREFIX, STORES_FEED, STORES_PREFIX, load_new_files, read_csv_lines
from treelift.sources.tables import FEED_LINES, FORECAST_REQUESTS, SCREENING, STORE_DAYS, STORE_MASTER, read_table

LINE_KEYS = ["source_file", "line_no"]

# The sales job's settings: squared error, depth 6, 80% row samples per tree.
SALES_PARAMS = BoostParams(objective="reg:linear", eta=0.1, max_depth=6, num_round=100, subsample=0.8,
                           reg_lambda=1.0, gamma=0.0, min_child_weight=1.0, tree_limit=1000, silent=1)
# Candidates of the tuning grid: tree counts and shrinkages.
GRID_ROUNDS = (20, 50)
GRID_ETAS = (0.1, 0.4)
SPLIT_SEED = 7
TRAIN_SHARE = 0.8
# Depth-one boosting with every distinct value as a candidate threshold.
DEPTH_ONE_PARAMS = BoostParams(eta=0.3, max_depth=1, num_round=2, subsample=1.0, reg_lambda=1.0, gamma=0.0,
                               min_child_weight=1.0, max_bin=0)
TREE_LIMITS = (1, 10, 50, 100, 1000)
CANDIDATE_SCHEMA = ("candidate int, num_round int, eta double, max_depth int, subsample double, validation_rmse double, "
                    "is_best boolean, train_rows bigint, validation_rows bigint")


def param_grid_build(base: BoostParams = SALES_PARAMS, rounds=GRID_ROUNDS, etas=GRID_ETAS) -> list[BoostParams]:
    """Candidates in grid order: tree count outer, shrinkage inner."""
    return [base.with_(num_round=r, eta=e) for r in rounds for e in etas]


def training_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, feat.SalesFeatureEncoding]:
    """Encoded sales feature rows (with line keys) and their encoding, saved once per input."""
    return fit_store.sales_feature_rows(spark, folder)


# --- depth-one rounds -----------------------------------------------------------

def _round_rows(result: TrainResult, metric: str) -> list[tuple]:
    out = []
    for i, tree in enumerate(result.model.trees):
        loss = result.metrics[i + 1].train_loss
        if tree.feature[0] < 0:
            out.append((i + 1, None, None, None, float(tree.weight[0]), None, loss))
        else:
            left, right = tree.left[0], tree.right[0]
            out.append((i + 1, int(tree.feature[0]), float(tree.threshold[0]), float(tree.gain[0]),
                        float(tree.weight[left]), float(tree.weight[right]), loss))
    return out


def depth_one_regression_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Two squared-error rounds of one split each on the sales features, exact thresholds."""
    rows, _ = training_rows(spark, folder)
    result = fit_stumps(rows, DEPTH_ONE_PARAMS, "features", "log_sales")
    return spark.createDataFrame(_round_rows(result, "rmse"),
                                 "round int, slot int, threshold double, gain double, left_weight double, "
                                 "right_weight double, rmse double")


def depth_one_logistic_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Two logistic rounds of one split each on the screening features, exact thresholds."""
    examples = screening_plans.screening_examples(read_table(spark, folder, SCREENING))
    result = fit_stumps(examples, DEPTH_ONE_PARAMS.with_(objective="binary:logistic"))
    return spark.createDataFrame(_round_rows(result, "logloss"),
                                 "round int, slot int, threshold double, gain double, left_weight double, "
                                 "right_weight double, logloss double")


# --- the regressor and its uses -------------------------------------------------

def fit_sales_regressor(spark: SparkSession, folder: str, params: BoostParams = SALES_PARAMS
                        ) -> tuple[BoostedTreesModel, DataFrame]:
    """The regressor fitted on all sales feature rows and its per-round training RMSE."""
    data = fit_store.sales_dataset(spark, folder)
    try:
        result, _, _ = fit_store.shared_fit(spark, data, params)
    finally:
        data.release()
    rounds = spark.createDataFrame([(m.round, float(m.train_loss)) for m in result.metrics if m.round > 0],
                                   "round int, train_rmse double")
    return result.model, rounds


def boost_regressor(spark: SparkSession, folder: str, params: BoostParams = SALES_PARAMS) -> DataFrame:
    """Training RMSE after each of the 100 rounds of the sales regressor."""
    _, rounds = fit_sales_regressor(spark, folder, params)
    return rounds


def boost_predict(spark: SparkSession, folder: str, params: BoostParams = SALES_PARAMS) -> DataFrame:
    """Predictions of the fitted sales regressor for every feature row, in log space."""
    model, _ = fit_sales_regressor(spark, folder, params)
    encoded, _, _ = sales_features(spark, folder)
    return model.transform(encoded.select(*LINE_KEYS, "log_sales", "features"), "features", "prediction") \
        .select(*LINE_KEYS, "log_sales", "prediction")


def scoring_tree_limit(spark: SparkSession, folder: str, limits=TREE_LIMITS, params: BoostParams = SALES_PARAMS) -> DataFrame:
    """RMSE when scoring with only the first trees, for each tree limit, in one pass."""
    model, _ = fit_sales_regressor(spark, folder, params)
    encoded, _, _ = sales_features(spark, folder)
    rows = encoded.select("log_sales", "features")
    for lim in limits:
        rows = rows.withColumn(f"p{lim}", model.predict_column(F.col("features"), lim))
    agg = rows.agg(*[rmse(F.col(f"p{lim}"), F.col("log_sales")).alias(f"r{lim}") for lim in limits]).first()
    n = len(model.trees)
    return spark.createDataFrame([(lim, min(lim, n), float(agg[f"r{lim}"])) for lim in limits],
                                 "tree_limit int, trees_used int, rmse double")


def regressor_holdout_rmse(spark: SparkSession, folder: str, params: BoostParams = SALES_PARAMS) -> DataFrame:
    """Holdout RMSE of the regressor on a seeded 80/20 split, with the training-mean yardstick."""
    data = fit_store.sales_dataset(spark, folder, (SPLIT_SEED, TRAIN_SHARE))
    try:
        result, n_train, n_valid = fit_store.shared_fit(spark, data, params)
    finally:
        data.release()
    return spark.createDataFrame(
        [(n_train, n_valid, result.metrics[-1].validation_loss, result.metrics[0].validation_loss)],
        "train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")


# --- tuning ---------------------------------------------------------------------

def tuned(spark: SparkSession, split: fit_store.Dataset, whole: fit_store.Dataset, candidates: list[BoostParams],
          parallelism: int = 2) -> tuple[list[tuple], BoostedTreesModel]:
    """Holdout search over ``candidates`` on ``split`` and a refit of the best on all rows of ``whole``.

    Candidates that differ only in tree count share one run, and of equal errors the
    first candidate's wins. Returns a row per candidate (see ``CANDIDATE_SCHEMA``) and
    the refitted model.
    """
    try:
        fits = fit_store.fit_longest_first(spark, split, candidates, parallelism)
    finally:
        split.release()
    scores = [r.metrics[-1].validation_loss for r, _, _ in fits]
    best = min(range(len(scores)), key=lambda i: (math.inf if scores[i] is None else scores[i], i))
    table = [(i, c.num_round, float(c.eta), c.max_depth, float(c.subsample), scores[i], i == best, *fits[i][1:])
             for i, c in enumerate(candidates)]
    try:
        refit, _, _ = fit_store.shared_fit(spark, whole, candidates[best])
    finally:
        whole.release()
    return table, refit.model


def tuned_on_folder(spark: SparkSession, folder: str, candidates: list[BoostParams], seed: int = SPLIT_SEED,
                    train_share: float = TRAIN_SHARE) -> tuple[list[tuple], BoostedTreesModel]:
    """``tuned`` over the sales tables in ``folder``."""
    return tuned(spark, fit_store.sales_dataset(spark, folder, (seed, train_share)), fit_store.sales_dataset(spark, folder), candidates)


def grid_search(spark: SparkSession, folder: str, candidates: list[BoostParams] | None = None) -> DataFrame:
    """Validation RMSE of each grid candidate and the chosen one (refitted on all rows)."""
    table, _ = tuned_on_folder(spark, folder, candidates or param_grid_build())
    return spark.createDataFrame(table, CANDIDATE_SCHEMA).select("candidate", "num_round", "eta", "validation_rmse", "is_best")


def save_job(spark: SparkSession, out: str, encoding: feat.SalesFeatureEncoding, table: list[tuple], model: BoostedTreesModel) -> DataFrame:
    """Write encoding and trees together under ``out/model``, then the candidates, which mark the job as done."""
    encoding.save(spark, f"{out}/model/encoding")
    model.save(spark, f"{out}/model/trees")
    spark.createDataFrame(table, CANDIDATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/candidates")
    return spark.read.parquet(f"{out}/candidates")


def run_sales_model_job(spark: SparkSession, folder: str, out: str,
                        candidates: list[BoostParams] | None = None) -> DataFrame:
    """The whole sales job over the tables in ``folder``; writes everything under ``out``.

    Builds the feature table (invalid rows set aside with their reason), tunes by
    holdout RMSE, refits the best candidate on all rows and saves the encoding and
    trees together under ``out/model``; the candidate table goes to ``out/candidates``.
    """
    _, encoding = training_rows(spark, folder)
    return save_job(spark, out, encoding, *tuned_on_folder(spark, folder, candidates or param_grid_build()))


def run_sales_job_on_lines(spark: SparkSession, sales_lines: DataFrame, store_lines: DataFrame, out: str,
                           candidates: list[BoostParams] | None = None) -> DataFrame:
    """The whole sales job from the lines of arrived CSV files (file_name, line_no, line).

    Loads new files into the typed and quarantine tables ``out/sales`` and ``out/stores``,
    then builds, tunes, refits and saves as ``run_sales_model_job`` does, in a new folder
    under ``out/runs``. Without a valid trading row it fails with "no training rows".
    """
    sales = load_new_files(sales_lines, SALES_FEED, f"{out}/sales").rows
    stores = load_new_files(store_lines, STORES_FEED, f"{out}/stores").rows.drop("file_name", "line_no")
    sales = sales.withColumn("sale_date", F.date_format("sale_date", "yyyy-MM-dd")).withColumnRenamed("file_name", "source_file")
    run = f"{out}/runs/{uuid.uuid4().hex}"
    encoded, rejected, encoding = feat.build_sales_features(sales, stores)
    encoded.withColumn("y", F.col("log_sales").cast("double")).write.parquet(f"{run}/features")
    rejected.write.parquet(f"{run}/rejected")

    def dataset(split: bool) -> fit_store.Dataset:
        rows = spark.read.parquet(f"{run}/features").select(*LINE_KEYS, "features", "y")
        rows = split_by_ratio(rows, LINE_KEYS, TRAIN_SHARE, SPLIT_SEED) if split else rows
        return fit_store.Dataset(("lines", run, split), lambda: rows, "y", LINE_KEYS, "is_train" if split else None)

    return save_job(spark, run, encoding, *tuned(spark, dataset(True), dataset(False), candidates or param_grid_build()))


def run_sales_job_on_files(spark: SparkSession, sales_path: str, stores_path: str, out: str,
                           candidates: list[BoostParams] | None = None) -> DataFrame:
    """The whole sales job from the folder of the sales CSV files and that of the store CSV files."""
    return run_sales_job_on_lines(spark, read_csv_lines(spark, sales_path, SALES_PREFIX), read_csv_lines(spark, stores_path, STORES_PREFIX),
                                  out, candidates)


def sales_job_from_files(spark: SparkSession, folder: str, candidates: list[BoostParams] | None = None) -> DataFrame:
    """The whole sales job over the CSV files whose lines ``feed_lines`` holds."""
    lines = read_table(spark, folder, FEED_LINES)
    done = run_sales_job_on_lines(spark, lines, lines, work_folder(spark, "sales-files"), candidates)
    return done.select("num_round", "eta", "validation_rmse", "is_best", "train_rows", "validation_rows")


def _job_run(spark: SparkSession, folder: str) -> str:
    """Folder of a finished run of the sales job with the present files and settings; runs it if there is none."""
    candidates = param_grid_build()
    state = (fit_store.input_fingerprint(spark, folder, (STORE_DAYS, STORE_MASTER)), candidates, SPLIT_SEED, TRAIN_SHARE)
    base = f"{shared_folder(spark)}/treelift-jobs/sales-model-{hashlib.sha1(repr(state).encode()).hexdigest()[:16]}"
    runs = finished_runs(spark, base, "candidates")
    if runs:
        return runs[0]
    out = f"{base}/{uuid.uuid4().hex}"
    run_sales_model_job(spark, folder, out, candidates)
    return out


def job_model(spark: SparkSession, folder: str) -> str:
    """Folder of the encoding and trees that the sales job saved for the tables in ``folder``."""
    return f"{_job_run(spark, folder)}/model"


def sales_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales job over the tables in ``folder``, or reuse the run saved for the same files."""
    return spark.read.parquet(f"{_job_run(spark, folder)}/candidates")


def score_forecasts(spark: SparkSession, requests: DataFrame, store_master: DataFrame, model_dir: str
                    ) -> DataFrame:
    """Forecast log sales for open requests with a saved encoding and model."""
    encoding = feat.SalesFeatureEncoding.load(spark, f"{model_dir}/encoding")
    model = BoostedTreesModel.load(spark, f"{model_dir}/trees")
    rows = feat.encode_forecast_requests(requests, store_master, encoding)
    return model.transform(rows, "features", "predicted_log_sales") \
        .select("request_id", "store_id", "sale_date", "predicted_log_sales")


def sales_forecast_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tuned sales model's forecasts for the September requests and return them."""
    forecasts = score_forecasts(spark, read_table(spark, folder, FORECAST_REQUESTS), read_table(spark, folder, STORE_MASTER),
                                job_model(spark, folder))
    return write_and_reread(forecasts, work_folder(spark, "forecasts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the depth-one rounds: the split search, tie
# rule, leaf weights and loss of each round written out as window sums.
# ---------------------------------------------------------------------------

def _depth_one_round_sql(r: int, logistic: bool) -> str:
    prev = f"m{r - 1}"
    p = f"(1.0 / (1.0 + exp(-{prev}.m)))"
    g = f"({p} - {prev}.y)" if logistic else f"({prev}.m - {prev}.y)"
    h = f"({p} * (1.0 - {p}))" if logistic else "1.0"
    return f"""
gh{r} AS (SELECT id, {g} AS g, {h} AS h FROM {prev}),
cells{r} AS (SELECT x.slot, x.v, sum(gh.g) AS gs, sum(gh.h) AS hs FROM xs x JOIN gh{r} gh USING (id) GROUP BY 1, 2),
tot{r} AS (SELECT sum(g) AS gt, sum(h) AS ht FROM gh{r}),
cand{r} AS (
  SELECT slot, v AS threshold,
         sum(gs) OVER w - gs AS gl, sum(hs) OVER w - hs AS hl
  FROM cells{r} WINDOW w AS (PARTITION BY slot ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
gain{r} AS (
  SELECT c.slot, c.threshold, c.gl, c.hl, t.gt - c.gl AS gr, t.ht - c.hl AS hr,
         0.5 * (c.gl * c.gl / (c.hl + 1) + (t.gt - c.gl) * (t.gt - c.gl) / (t.ht - c.hl + 1)
                - t.gt * t.gt / (t.ht + 1)) AS gain
  FROM cand{r} c, tot{r} t WHERE c.hl >= 1 AND t.ht - c.hl >= 1),
ok{r} AS (SELECT * FROM gain{r} WHERE gain > 0),
best{r} AS (SELECT * FROM ok{r} WHERE gain >= (SELECT max(gain) FROM ok{r}) * (1 - 1e-9)
            ORDER BY slot, threshold LIMIT 1),
tree{r} AS (
  SELECT {r} AS round, b.slot, b.threshold, b.gain,
         CASE WHEN b.slot IS NULL THEN -t.gt / (t.ht + 1) ELSE -b.gl / (b.hl + 1) END AS left_weight,
         CASE WHEN b.slot IS NULL THEN NULL ELSE -b.gr / (b.hr + 1) END AS right_weight
  FROM tot{r} t LEFT JOIN best{r} b ON TRUE),
m{r} AS (
  SELECT a.id, a.y, a.x,
         a.m + 0.3 * CASE WHEN t.slot IS NULL OR a.x[t.slot + 1] < t.threshold THEN t.left_weight
                          ELSE t.right_weight END AS m
  FROM {prev} a, tree{r} t)"""


def _depth_one_sql(rows_sql: str, logistic: bool) -> str:
    loss = ("avg(greatest(m, 0) + ln(1 + exp(-abs(m))) - y * m)" if logistic else "sqrt(avg((m - y) * (m - y)))")
    metric = "logloss" if logistic else "rmse"
    start = "0.0" if logistic else "(SELECT avg(y) FROM base)"
    return (rows_sql + f""",
base AS (SELECT row_number() OVER () AS id, x, y FROM src),
xs AS (SELECT id, unnest(range(len(x))) AS slot, unnest(x) AS v FROM base),
m0 AS (SELECT id, y, x, {start} AS m FROM base),"""
            + ",".join(_depth_one_round_sql(r, logistic) for r in (1, 2)) + f"""
SELECT t.round::INT AS round, t.slot::INT AS slot, t.threshold, t.gain, t.left_weight, t.right_weight,
       (SELECT {loss} FROM m1)::DOUBLE AS {metric}
FROM tree1 t
UNION ALL
SELECT t.round::INT, t.slot::INT, t.threshold, t.gain, t.left_weight, t.right_weight,
       (SELECT {loss} FROM m2)::DOUBLE
FROM tree2 t""")


DEPTH_ONE_REGRESSION_ROUNDS_SQL = _depth_one_sql(
    "WITH " + FEATURE_ROWS_CTES_SQL + ", src AS (SELECT features AS x, log_sales::DOUBLE AS y FROM features)",
    logistic=False)

DEPTH_ONE_LOGISTIC_ROUNDS_SQL = _depth_one_sql(
    "WITH src AS (SELECT [visits::DOUBLE, glucose::DOUBLE, pressure::DOUBLE, skinfold::DOUBLE, insulin::DOUBLE, "
    "mass_index, family_score, age::DOUBLE] AS x, outcome::DOUBLE AS y FROM screening)",
    logistic=True)
