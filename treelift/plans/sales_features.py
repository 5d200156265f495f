"""Sales-history reports and the model-ready feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.functions import udfs
from treelift.functions.dates import date_parts as parse_date_parts
from treelift.functions.scalar import add_one, log_target
from treelift.operators import features as feat
from treelift.operators import stats
from treelift.operators.cleaning import (
    distinct_lines, fill_missing_sentinel, filter_trading_days, mask_by_flag, project_columns,
)
from treelift.operators.joins import join_sales_stores
from treelift.operators.splits import split_by_ratio
from treelift.session import work_folder, write_and_reread
from treelift.sources.tables import FORECAST_REQUESTS, STORE_DAYS, STORE_MASTER, read_table

STORE_DAYS_COLUMNS = ("store_id", "day_of_week", "sale_date", "sales", "customers", "is_open", "promo",
                      "state_holiday", "school_holiday", "source_file", "line_no", "received_at")
STORE_COLUMNS = ("store_type", "assortment", "competition_distance", "competition_since_month",
                 "competition_since_year", "promo2", "promo2_since_week", "promo2_since_year",
                 "promo_interval")


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, STORE_DAYS), read_table(spark, folder, STORE_MASTER)


def sales_features(spark: SparkSession, folder: str
                   ) -> tuple[DataFrame, DataFrame, feat.SalesFeatureEncoding]:
    """(encoded feature rows with line keys, rejected rows, fitted encoding)."""
    return feat.build_sales_features(*_inputs(spark, folder))


def sales_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model-ready features of every valid trading line, the rows set aside and the encoding; returns the features."""
    out = work_folder(spark, "sales-features")
    write_sales_feature_table(spark, folder, out)
    return spark.read.parquet(f"{out}/features")


def write_sales_feature_table(spark: SparkSession, folder: str, out: str) -> feat.SalesFeatureEncoding:
    """Write the feature table, the set-aside rows and the fitted encoding under ``out``."""
    encoded, rejected, encoding = sales_features(spark, folder)
    feat.feature_table(encoded).write.mode("overwrite").parquet(f"{out}/features")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    encoding.save(spark, f"{out}/encoding")
    return encoding


def store_days_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table that holds every landed sales line once, all twelve columns unchanged."""
    lines = distinct_lines(read_table(spark, folder, STORE_DAYS)).select(*STORE_DAYS_COLUMNS)
    return write_and_reread(lines, work_folder(spark, "store-days"))


def project_sales_columns(spark: SparkSession, folder: str) -> DataFrame:
    """store_id, sale_date renamed to date_text, and sales; all other columns dropped."""
    sd = read_table(spark, folder, STORE_DAYS)
    kept = ["store_id", "sale_date", "sales"]
    dropped = [c for c in sd.columns if c not in kept]
    return project_columns(sd, rename={"sale_date": "date_text"}, drop=dropped + dropped[:1])


def trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return filter_trading_days(read_table(spark, folder, STORE_DAYS)).select(*STORE_DAYS_COLUMNS)


def stores_with_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing_sentinel(read_table(spark, folder, STORE_MASTER)).select(
        "store_id", "competition_distance", "competition_since_month", "competition_since_year")


def stores_masked_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    return mask_by_flag(read_table(spark, folder, STORE_MASTER)).select(
        "store_id", "promo2", "promo2_since_week", "promo2_since_year")


def sales_joined_to_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines joined to the stores as stored, values unchanged."""
    sd, sm = _inputs(spark, folder)
    joined = join_sales_stores(distinct_lines(sd), sm)
    return joined.select("source_file", "line_no", "store_id", *[c for c in STORE_DAYS_COLUMNS
                                                                  if c not in ("source_file", "line_no", "store_id")],
                         *STORE_COLUMNS)


def sale_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    day, month, year = parse_date_parts(F.col("sale_date"))
    lines = distinct_lines(read_table(spark, folder, STORE_DAYS).select("source_file", "line_no", "sale_date"))
    return lines.select("source_file", "line_no", "sale_date", day.alias("day"), month.alias("month"),
                        year.alias("year"))


def log_sales_target(spark: SparkSession, folder: str) -> DataFrame:
    sd = read_table(spark, folder, STORE_DAYS).select("source_file", "line_no", "sales", "is_open")
    rows = distinct_lines(filter_trading_days(sd))
    return rows.select("source_file", "line_no", "sales", log_target(F.col("sales")).alias("log_sales"))


def customers_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    sd = read_table(spark, folder, STORE_DAYS).select("source_file", "line_no", "customers")
    return distinct_lines(sd).select("source_file", "line_no",
                                     add_one(F.col("customers")).alias("customers_plus_one"))


def _valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = feat.prepare_feature_rows(*_inputs(spark, folder))
    return valid


def distance_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean competitor distance over valid trading rows; fails when there are none."""
    agg = feat.distance_mean(_valid_rows(spark, folder))
    return agg.select(
        F.when(F.col("row_count") == 0, F.raise_error(F.lit("no training rows")))
        .otherwise(F.col("mean_distance")).alias("mean_distance"),
        "row_count")


def imputed_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid trading row's distance with values not above 0 replaced by the mean."""
    valid = _valid_rows(spark, folder)
    mean = feat.distance_mean(valid).first()["mean_distance"]
    if mean is None:
        raise feat.NoTrainingRowsError("no training rows: cleaning left no trading row to fit on")
    return valid.select("source_file", "line_no", "store_id", "competition_distance",
                        feat.impute_distance(F.col("competition_distance"), mean)
                        .alias("competition_distance_imputed"))


def imputed_distance_by_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """The imputation written as a per-value user function that captures the mean."""
    valid = _valid_rows(spark, folder)
    mean = feat.distance_mean(valid).first()["mean_distance"]
    if mean is None:
        raise feat.NoTrainingRowsError("no training rows: cleaning left no trading row to fit on")
    captured = float(mean)

    def impute(d):
        return float(d) if d is not None and d > 0 else captured

    fn = udfs.row_udf(impute, "float")
    return valid.select("source_file", "line_no", "store_id", "competition_distance",
                        fn(F.col("competition_distance")).alias("competition_distance_imputed"))


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabularies of the five category columns, most frequent first."""
    return feat.category_vocabularies(_valid_rows(spark, folder)) \
        .select("column_name", "label", "frequency", "label_index")


def assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    encoded, _, _ = sales_features(spark, folder)
    return encoded.select("source_file", "line_no", "features")


def forecast_request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Open forecast requests encoded with the encoding fitted on the sales history."""
    _, _, encoding = sales_features(spark, folder)
    requests = read_table(spark, folder, FORECAST_REQUESTS)
    return feat.encode_forecast_requests(requests, read_table(spark, folder, STORE_MASTER), encoding)


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of every feature slot (the binning sketch of training)."""
    encoded, _, _ = sales_features(spark, folder)
    return stats.slot_quantiles(encoded, "features", len(feat.FEATURE_SLOTS))


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting the mean log sales for every feature row."""
    encoded, _, _ = sales_features(spark, folder)
    return stats.constant_predictor_error(encoded, "log_sales")


def _trading_lines(spark: SparkSession, folder: str) -> DataFrame:
    sd = read_table(spark, folder, STORE_DAYS).select("source_file", "line_no", "store_id", "sales", "is_open")
    return distinct_lines(filter_trading_days(sd)).drop("is_open")


def sales_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each trading line's sales standardised within its store."""
    return stats.group_zscore(_trading_lines(spark, folder), "store_id", "sales") \
        .select("source_file", "line_no", "store_id", "sales", "z")


def sales_zscore_by_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """The same standardisation written as user group functions (summarize, merge, apply)."""
    lines = _trading_lines(spark, folder)
    keys = ["store_id"]
    cols = ["source_file", "line_no", "store_id", "sales"]
    return udfs.grouped_map(
        lines, keys,
        summarize=udfs.zscore_summarize("sales", keys), merge=udfs.zscore_merge(keys),
        state_schema="store_id long, group_n long, group_mean double, group_m2 double",
        apply=udfs.zscore_apply("sales", "z", cols),
        output_schema="source_file string, line_no long, store_id long, sales long, z double")


def training_split(spark: SparkSession, folder: str, seed: int = 7, train_share: float = 0.8) -> DataFrame:
    """Reproducible 80/20 assignment of every distinct sales line."""
    lines = distinct_lines(read_table(spark, folder, STORE_DAYS).select("source_file", "line_no"))
    return split_by_ratio(lines, ["source_file", "line_no"], train_share, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the queries above return, used by
# the tests as an independent second engine over the same tables.
# ---------------------------------------------------------------------------

STRICT_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                    "AND strftime(try_strptime({c}, '%Y-%m-%d'), '%Y-%m-%d') = {c} "
                    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")

FEATURE_ROWS_CTES_SQL = """
lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_days),
stores AS (
  SELECT store_id, store_type, assortment,
         coalesce(competition_distance, -1) AS competition_distance,
         coalesce(competition_since_month, -1) AS competition_since_month,
         coalesce(competition_since_year, -1) AS competition_since_year,
         promo2,
         CASE WHEN promo2 = 0 THEN -1 ELSE promo2_since_week END AS promo2_since_week,
         CASE WHEN promo2 = 0 THEN -1 ELSE promo2_since_year END AS promo2_since_year,
         promo_interval
  FROM store_master),
trading AS (
  SELECT l.*, s.* EXCLUDE (store_id), """ + STRICT_DATE_SQL.format(c="l.sale_date") + """ AS sale_day
  FROM lines l JOIN stores s USING (store_id)
  WHERE l.sales > 0 AND l.is_open > 0),
valid AS (
  SELECT * REPLACE (coalesce(state_holiday, '') AS state_holiday, coalesce(school_holiday, '') AS school_holiday,
                    coalesce(store_type, '') AS store_type, coalesce(assortment, '') AS assortment,
                    coalesce(promo_interval, '') AS promo_interval)
  FROM trading
  WHERE day_of_week IS NOT NULL AND promo IS NOT NULL AND sale_day IS NOT NULL
    AND NOT (promo2 = 1 AND (promo2_since_week IS NULL OR promo2_since_year IS NULL))),
stat AS (SELECT avg(competition_distance) AS mean_distance, count(*) AS row_count FROM valid),
cats AS (
  SELECT 'state_holiday' AS column_name, state_holiday AS label FROM valid
  UNION ALL SELECT 'school_holiday', school_holiday FROM valid
  UNION ALL SELECT 'store_type', store_type FROM valid
  UNION ALL SELECT 'assortment', assortment FROM valid
  UNION ALL SELECT 'promo_interval', promo_interval FROM valid),
vocab AS (
  SELECT column_name, label, count(*) AS frequency,
         (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_index
  FROM cats GROUP BY column_name, label),
encoded AS (
  SELECT v.source_file, v.line_no, v.store_id, v.day_of_week, v.is_open, v.promo, v.promo2,
         v.competition_distance, v.sales,
         day(v.sale_day)::INT AS day, month(v.sale_day)::INT AS month, year(v.sale_day)::INT AS year,
         ln(v.sales)::FLOAT AS log_sales,
         CASE WHEN v.competition_distance > 0 THEN v.competition_distance::FLOAT
              ELSE (SELECT mean_distance FROM stat)::FLOAT END AS competition_distance_imputed,
         (SELECT label_index FROM vocab WHERE column_name = 'state_holiday' AND label = v.state_holiday) AS state_holiday_index,
         (SELECT label_index FROM vocab WHERE column_name = 'school_holiday' AND label = v.school_holiday) AS school_holiday_index,
         (SELECT label_index FROM vocab WHERE column_name = 'store_type' AND label = v.store_type) AS store_type_index,
         (SELECT label_index FROM vocab WHERE column_name = 'assortment' AND label = v.assortment) AS assortment_index,
         (SELECT label_index FROM vocab WHERE column_name = 'promo_interval' AND label = v.promo_interval) AS promo_interval_index
  FROM valid v),
features AS (
  SELECT *, [store_id::DOUBLE, day_of_week::DOUBLE, promo::DOUBLE, competition_distance::DOUBLE, promo2::DOUBLE,
             day::DOUBLE, month::DOUBLE, year::DOUBLE, competition_distance_imputed::DOUBLE,
             state_holiday_index, school_holiday_index, store_type_index, assortment_index,
             promo_interval_index] AS features
  FROM encoded)
"""

SALES_FEATURE_TABLE_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """
SELECT store_id, day_of_week, is_open, promo, promo2, day, month, year, log_sales,
       competition_distance_imputed, state_holiday_index, school_holiday_index, store_type_index,
       assortment_index, promo_interval_index, features
FROM features"""

CATEGORY_INDEX_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """
SELECT column_name, label, frequency, label_index FROM vocab"""

ASSEMBLED_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """
SELECT source_file, line_no, features FROM features"""

DISTANCE_MEAN_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """
SELECT mean_distance::DOUBLE AS mean_distance, row_count FROM stat"""

IMPUTED_DISTANCE_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """
SELECT source_file, line_no, store_id, competition_distance, competition_distance_imputed FROM encoded"""

BASELINE_RMSE_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """
SELECT count(*) AS row_count, avg(log_sales::DOUBLE) AS mean_log_sales,
       sqrt(avg(power(log_sales::DOUBLE - (SELECT avg(log_sales::DOUBLE) FROM encoded), 2))) AS rmse
FROM encoded"""

FORECAST_REQUEST_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTES_SQL + """,
req AS (
  SELECT r.request_id, r.store_id, r.sale_date, r.day_of_week, r.promo, s.competition_distance, s.promo2,
         r.state_holiday, r.school_holiday, coalesce(s.store_type, '') AS store_type,
         coalesce(s.assortment, '') AS assortment, coalesce(s.promo_interval, '') AS promo_interval,
         """ + STRICT_DATE_SQL.format(c="r.sale_date") + """ AS sale_day
  FROM forecast_requests r JOIN stores s USING (store_id)
  WHERE r.is_open = 1)
SELECT request_id, store_id, sale_date,
       [store_id::DOUBLE, day_of_week::DOUBLE, promo::DOUBLE, competition_distance::DOUBLE, promo2::DOUBLE,
        day(sale_day)::DOUBLE, month(sale_day)::DOUBLE, year(sale_day)::DOUBLE,
        (CASE WHEN competition_distance > 0 THEN competition_distance::FLOAT
              ELSE (SELECT mean_distance FROM stat)::FLOAT END)::DOUBLE,
        (SELECT label_index FROM vocab WHERE column_name = 'state_holiday' AND label = q.state_holiday),
        (SELECT label_index FROM vocab WHERE column_name = 'school_holiday' AND label = q.school_holiday),
        (SELECT label_index FROM vocab WHERE column_name = 'store_type' AND label = q.store_type),
        (SELECT label_index FROM vocab WHERE column_name = 'assortment' AND label = q.assortment),
        (SELECT label_index FROM vocab WHERE column_name = 'promo_interval' AND label = q.promo_interval)
       ] AS features
FROM req q"""

STORE_DAYS_DEDUP_SQL = """
SELECT DISTINCT ON (source_file, line_no) store_id, day_of_week, sale_date, sales, customers, is_open, promo,
       state_holiday, school_holiday, source_file, line_no, received_at
FROM store_days"""

PROJECT_SALES_COLUMNS_SQL = "SELECT store_id, sale_date AS date_text, sales FROM store_days"

TRADING_DAYS_SQL = """
SELECT store_id, day_of_week, sale_date, sales, customers, is_open, promo, state_holiday, school_holiday,
       source_file, line_no, received_at
FROM store_days WHERE sales > 0 AND is_open > 0"""

STORES_WITH_SENTINELS_SQL = """
SELECT store_id, coalesce(competition_distance, -1) AS competition_distance,
       coalesce(competition_since_month, -1) AS competition_since_month,
       coalesce(competition_since_year, -1) AS competition_since_year
FROM store_master"""

STORES_MASKED_BY_FLAG_SQL = """
SELECT store_id, promo2,
       CASE WHEN promo2 = 0 THEN -1 ELSE promo2_since_week END AS promo2_since_week,
       CASE WHEN promo2 = 0 THEN -1 ELSE promo2_since_year END AS promo2_since_year
FROM store_master"""

SALES_JOINED_TO_STORES_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_days)
SELECT l.source_file, l.line_no, l.store_id, l.day_of_week, l.sale_date, l.sales, l.customers, l.is_open,
       l.promo, l.state_holiday, l.school_holiday, l.received_at, s.store_type, s.assortment,
       s.competition_distance, s.competition_since_month, s.competition_since_year, s.promo2,
       s.promo2_since_week, s.promo2_since_year, s.promo_interval
FROM lines l JOIN store_master s USING (store_id)"""

SALE_DATE_PARTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, sale_date FROM store_days),
d AS (SELECT *, """ + STRICT_DATE_SQL.format(c="sale_date") + """ AS dt FROM lines)
SELECT source_file, line_no, sale_date, day(dt)::INT AS day, month(dt)::INT AS month, year(dt)::INT AS year FROM d"""

LOG_SALES_TARGET_SQL = """
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, sales, ln(sales)::FLOAT AS log_sales
FROM store_days WHERE sales > 0 AND is_open > 0"""

CUSTOMERS_PLUS_ONE_SQL = """
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, (customers + 1)::INT AS customers_plus_one
FROM store_days"""

SALES_ZSCORE_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, store_id, sales
               FROM store_days WHERE sales > 0 AND is_open > 0)
SELECT source_file, line_no, store_id, sales,
       CASE WHEN stddev_samp(sales) OVER w > 0
            THEN (sales - avg(sales) OVER w) / stddev_samp(sales) OVER w END AS z
FROM lines WINDOW w AS (PARTITION BY store_id)"""
