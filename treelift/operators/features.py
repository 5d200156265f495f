"""The sales feature pipeline: validation, fitted statistics, category codes and vectors.

``prepare_feature_rows`` joins and filters the landed data and sets invalid rows
aside. ``fit_encoding`` learns the imputation mean and the category vocabularies
from the remaining rows, and ``SalesFeatureEncoding.transform`` turns rows (sales
history or forecast requests) into the 14-slot feature array.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treelift.functions.dates import date_parts, strict_date
from treelift.functions.scalar import log_target
from treelift.operators.cleaning import clean_stores, distinct_lines, filter_trading_days
from treelift.operators.joins import join_sales_stores
from treelift.session import work_folder, write_and_reread

# The five text columns coded as category indices, in vocabulary order.
CATEGORY_COLUMNS = ("state_holiday", "school_holiday", "store_type", "assortment", "promo_interval")

# The fourteen slots of a sales feature vector, in order.
FEATURE_SLOTS = (
    "store_id", "day_of_week", "promo", "competition_distance", "promo2", "day", "month", "year",
    "competition_distance_imputed", "state_holiday_index", "school_holiday_index",
    "store_type_index", "assortment_index", "promo_interval_index",
)

# Columns of the model-ready sales feature table.
FEATURE_TABLE_COLUMNS = (
    "store_id", "day_of_week", "is_open", "promo", "promo2", "day", "month", "year", "log_sales",
    "competition_distance_imputed", "state_holiday_index", "school_holiday_index",
    "store_type_index", "assortment_index", "promo_interval_index", "features",
)

class NoTrainingRowsError(ValueError):
    """Raised when cleaning leaves no row to fit statistics or models on."""


def invalid_reason() -> Column:
    """The first reason a joined trading row cannot become a feature row, or NULL."""
    return (
        F.when(F.col("day_of_week").isNull(), F.lit("null_day_of_week"))
        .when(F.col("promo").isNull(), F.lit("null_promo"))
        .when(strict_date(F.col("sale_date")).isNull(), F.lit("bad_date"))
        .when((F.col("promo2") == 1)
              & (F.col("promo2_since_week").isNull() | F.col("promo2_since_year").isNull()),
              F.lit("missing_promo2_start"))
    )


def joined_trading_rows(store_days: DataFrame, store_master: DataFrame) -> DataFrame:
    """Distinct landed lines joined to cleaned stores and kept on trading days."""
    return filter_trading_days(join_sales_stores(distinct_lines(store_days), clean_stores(store_master)))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split joined trading rows into (valid, rejected with ``reason``).

    Valid rows have their NULL category texts replaced by the empty string.
    """
    flagged = rows.withColumn("reason", invalid_reason())
    valid = flagged.filter(F.col("reason").isNull()).drop("reason")
    valid = valid.fillna("", subset=list(CATEGORY_COLUMNS))
    rejected = flagged.filter(F.col("reason").isNotNull())
    return valid, rejected


def prepare_feature_rows(store_days: DataFrame, store_master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected joined trading rows of the sales history."""
    return split_valid(joined_trading_rows(store_days, store_master))


def category_vocabularies(rows: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """One row per (column_name, label) with its frequency and 0-based label_index.

    Labels are ordered by frequency descending, ties by label in code-point order.
    NULL counts as the empty string. The counting is a partial aggregation, so its
    shuffle holds distinct labels, not rows.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("")).alias("label"))
        for c in columns
    ])
    counts = (rows.select(F.explode(pairs).alias("p")).select("p.column_name", "p.label")
              .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("frequency")))
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("label"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def distance_mean(rows: DataFrame) -> DataFrame:
    """One row: mean competition distance (sentinels and zeros included) and row count."""
    return rows.agg(F.avg(F.col("competition_distance").cast("double")).alias("mean_distance"),
                    F.count(F.lit(1)).alias("row_count"))


def impute_distance(distance: Column, mean_distance: Column | float) -> Column:
    """Distance as float when above 0, otherwise the mean rounded to float."""
    mean_col = mean_distance if isinstance(mean_distance, Column) else F.lit(float(mean_distance))
    return F.when(distance > 0, distance.cast("float")).otherwise(mean_col.cast("float"))


def with_category_index(df: DataFrame, column: str, labels: list[str], out: str, unseen_fails: bool = True) -> DataFrame:
    """Add ``out``, the place of ``column``'s text among ``labels``; null counts as the empty text.

    A text that isn't there fails the job or, without ``unseen_fails``, gives null.
    """
    value = F.coalesce(F.col(column), F.lit(""))
    places = F.posexplode(F.from_json(F.lit(json.dumps(labels)), "array<string>")).alias("__at", "__label")
    joined = (df.withColumn("__value", value)
              .join(df.sparkSession.range(1).select(places), F.col("__value") == F.col("__label"), "left"))
    index = F.col("__at").cast("double")
    if unseen_fails:
        message = F.concat(F.lit(f"category value unseen in training for {column}: "), F.col("__value"))
        index = F.when(F.col("__at").isNull(), F.raise_error(message)).otherwise(index)
    return joined.withColumn(out, index).drop("__value", "__at", "__label")


def has_unseen() -> Column:
    """Whether an encoded row holds a category value that the encoding wasn't fitted on."""
    return F.greatest(*[F.col(f"{c}_index").isNull() for c in CATEGORY_COLUMNS])


@dataclass
class SalesFeatureEncoding:
    """The fitted state of the feature pipeline: imputation mean and vocabularies."""

    mean_distance: float
    row_count: int
    vocabularies: dict[str, list[str]] = field(default_factory=dict)

    def transform(self, rows: DataFrame, unseen_fails: bool = True) -> DataFrame:
        """Add date parts, the imputed distance, category indices and ``features``.

        ``rows`` must hold the joined store columns and a ``sale_date`` text. A category
        value absent from the fitted vocabulary fails the job, or, without
        ``unseen_fails``, has a null index (see ``has_unseen``).
        """
        day, month, year = date_parts(F.col("sale_date"))
        out = (rows.withColumn("day", day).withColumn("month", month).withColumn("year", year)
               .withColumn("competition_distance_imputed",
                           impute_distance(F.col("competition_distance"), self.mean_distance)))
        for c in CATEGORY_COLUMNS:
            out = with_category_index(out, c, self.vocabularies[c], f"{c}_index", unseen_fails)
        return out.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURE_SLOTS]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding as a one-row Parquet table."""
        vocab = [{"column_name": c, "labels": self.vocabularies[c]} for c in CATEGORY_COLUMNS]
        schema = T.StructType([
            T.StructField("mean_distance", T.DoubleType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("vocabularies", T.ArrayType(T.StructType([
                T.StructField("column_name", T.StringType()),
                T.StructField("labels", T.ArrayType(T.StringType()))]))),
        ])
        spark.createDataFrame([(self.mean_distance, self.row_count, vocab)], schema) \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SalesFeatureEncoding":
        row = spark.read.parquet(path).first()
        vocab = {v["column_name"]: list(v["labels"]) for v in row["vocabularies"]}
        return cls(float(row["mean_distance"]), int(row["row_count"]), vocab)


_DISTANCE_ENTRY = "__distance__"


def fit_encoding(valid_rows: DataFrame) -> SalesFeatureEncoding:
    """Fit the imputation mean and vocabularies on valid feature rows in one pass.

    Each row contributes one (column, label) entry per category column and one
    distance entry; a single partial aggregation counts labels and sums distances.
    Raises ``NoTrainingRowsError`` when there are no rows.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("")).alias("label"),
                        F.lit(None).cast("long").alias("d")) for c in CATEGORY_COLUMNS]
    entries.append(F.struct(F.lit(_DISTANCE_ENTRY).alias("column_name"), F.lit("").alias("label"),
                            F.col("competition_distance").cast("long").alias("d")))
    counts = (valid_rows.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .groupBy("column_name", "label")
              .agg(F.count(F.lit(1)).alias("frequency"), F.sum("d").alias("d"))).collect()
    distance = [r for r in counts if r["column_name"] == _DISTANCE_ENTRY]
    if not distance or distance[0]["frequency"] == 0:
        raise NoTrainingRowsError("no training rows: cleaning left no trading row to fit on")
    n = int(distance[0]["frequency"])
    vocab: dict[str, list[str]] = {}
    for c in CATEGORY_COLUMNS:
        labels = [(r["frequency"], r["label"]) for r in counts if r["column_name"] == c]
        vocab[c] = [label for _, label in sorted(labels, key=lambda t: (-t[0], t[1].encode("utf-8")))]
    return SalesFeatureEncoding(float(distance[0]["d"]) / n, n, vocab)


def encode_sales_rows(valid_rows: DataFrame, encoding: SalesFeatureEncoding) -> DataFrame:
    """Feature rows of the sales history with the label ``log_sales``.

    The line identity (source_file, line_no) is kept so that later steps can
    draw reproducible samples; ``feature_table`` drops it.
    """
    out = encoding.transform(valid_rows).withColumn("log_sales", log_target(F.col("sales")))
    return out.select("source_file", "line_no", "sales", "competition_distance", *FEATURE_TABLE_COLUMNS)


def feature_table(encoded: DataFrame) -> DataFrame:
    """The model-ready feature table columns, in order."""
    return encoded.select(*FEATURE_TABLE_COLUMNS)


def build_sales_features(store_days: DataFrame, store_master: DataFrame
                         ) -> tuple[DataFrame, DataFrame, SalesFeatureEncoding]:
    """Run the feature pipeline: returns (encoded rows with line keys, rejected rows, encoding)."""
    # Written once, as both the fit and the encoding read the rows.
    rows = write_and_reread(joined_trading_rows(store_days, store_master), work_folder(store_days.sparkSession, "trading-rows"))
    valid, rejected = split_valid(rows)
    encoding = fit_encoding(valid)
    return encode_sales_rows(valid, encoding), rejected, encoding


def forecast_rows(requests: DataFrame, store_master: DataFrame) -> DataFrame:
    """Open forecast requests joined to cleaned stores; a store listed twice doubles them."""
    open_requests = requests.filter(F.col("is_open") == 1)
    joined = join_sales_stores(open_requests, clean_stores(store_master))
    return joined.fillna("", subset=list(CATEGORY_COLUMNS))


def encode_forecast_requests(requests: DataFrame, store_master: DataFrame,
                             encoding: SalesFeatureEncoding) -> DataFrame:
    """Feature vectors of open forecast requests, encoded with the sales-history fit."""
    return encoding.transform(forecast_rows(requests, store_master)) \
        .select("request_id", "store_id", "sale_date", "features")
