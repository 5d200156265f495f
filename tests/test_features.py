"""The sales feature pipeline on a small hand-built example."""

import math

import pytest
from pyspark.sql import functions as F

from treelift.operators import features as feat
from treelift.operators.cleaning import clean_stores, distinct_lines

STORES = [
    (1, "a", "a", 1000, 9, 2008, 0, 14, 2011, None),
    (2, "b", "c", None, None, None, 1, 13, 2010, "Jan,Apr,Jul,Oct"),
    (3, "a", "a", 0, 1, 2012, 0, None, None, None),
    (4, "d", "b", 500, 3, 2009, 0, None, None, None),
]
STORE_SCHEMA = ("store_id bigint, store_type string, assortment string, competition_distance int, "
                "competition_since_month int, competition_since_year int, promo2 int, promo2_since_week int, "
                "promo2_since_year int, promo_interval string")
SALES = [
    (1, 3, "2015-07-29", 100, 10, 1, 0, "0", "1"),
    (1, 4, "2015-07-30", 200, 20, 1, 1, "0", "1"),
    (1, 5, "2015-07-31", 400, 30, 1, 1, "0", "0"),
    (2, 5, "2015-07-31", 50, 5, 1, 0, "a", "0"),
    (3, 5, "2015-07-31", 800, 60, 1, 1, "b", "0"),
    (2, 6, "2015-08-01", 0, 0, 1, 0, "0", "0"),
    (3, 7, "2015-08-02", 70, 7, 0, 0, "0", "0"),
    (9, 5, "2015-07-31", 90, 9, 1, 0, "0", "0"),
]
SALES_SCHEMA = ("store_id bigint, day_of_week int, sale_date string, sales bigint, customers bigint, "
                "is_open int, promo int, state_holiday string, school_holiday string, source_file string, "
                "line_no bigint, received_at timestamp_ntz")


def _sales(spark, rows=SALES):
    import datetime
    at = datetime.datetime(2015, 8, 3)
    return spark.createDataFrame([(*r, "f.csv", i + 2, at) for i, r in enumerate(rows)], SALES_SCHEMA)


def test_worked_example(spark):
    stores = spark.createDataFrame(STORES, STORE_SCHEMA)
    encoded, rejected, enc = feat.build_sales_features(_sales(spark), stores)
    assert enc.row_count == 5
    assert math.isclose(enc.mean_distance, 599.8)
    assert enc.vocabularies == {
        "state_holiday": ["0", "a", "b"], "school_holiday": ["0", "1"], "store_type": ["a", "b"],
        "assortment": ["a", "c"], "promo_interval": ["", "Jan,Apr,Jul,Oct"]}
    row = encoded.filter(F.col("store_id") == 2).first()
    assert math.isclose(row["log_sales"], 3.912023, rel_tol=1e-6)
    expected = [2, 5, 0, -1, 1, 31, 7, 2015, 599.8, 1, 0, 1, 1, 1]
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(row["features"], expected))
    assert rejected.count() == 0
    assert list(feat.feature_table(encoded).columns) == list(feat.FEATURE_TABLE_COLUMNS)


def test_promo2_masked_even_when_present(spark):
    stores = clean_stores(spark.createDataFrame(STORES, STORE_SCHEMA))
    r = stores.filter("store_id = 1").first()
    assert (r["promo2_since_week"], r["promo2_since_year"]) == (-1, -1)
    r = stores.filter("store_id = 2").first()
    assert (r["competition_distance"], r["competition_since_month"]) == (-1, -1)


def test_invalid_rows_set_aside(spark):
    stores = spark.createDataFrame(STORES + [(5, "a", "a", 10, 1, 2000, 1, None, 2010, "")], STORE_SCHEMA)
    rows = SALES + [(1, 1, "2015-02-30", 10, 1, 1, 0, "0", "0"),   # impossible date
                    (1, None, "2015-07-28", 10, 1, 1, 0, "0", "0"),  # no weekday
                    (5, 2, "2015-07-28", 10, 1, 1, 0, "0", "0")]     # promotion without a start week
    valid, rejected = feat.prepare_feature_rows(_sales(spark, rows), stores)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["bad_date", "missing_promo2_start", "null_day_of_week"]
    assert valid.count() == 5


def test_no_training_rows(spark):
    stores = spark.createDataFrame(STORES, STORE_SCHEMA)
    closed = [(*r[:5], 0, *r[6:]) for r in SALES]
    with pytest.raises(feat.NoTrainingRowsError, match="no training rows"):
        feat.build_sales_features(_sales(spark, closed), stores)


def test_unseen_category_fails(spark):
    stores = spark.createDataFrame(STORES, STORE_SCHEMA)
    _, _, enc = feat.build_sales_features(_sales(spark), stores)
    requests = spark.createDataFrame(
        [(1, 1, 3, "2015-09-02", 1, 0, "z", "0")],
        "request_id bigint, store_id bigint, day_of_week int, sale_date string, is_open int, promo int, "
        "state_holiday string, school_holiday string")
    with pytest.raises(Exception, match="unseen"):
        feat.encode_forecast_requests(requests, stores, enc).collect()


def test_encoding_round_trip(spark, tmp_path):
    stores = spark.createDataFrame(STORES, STORE_SCHEMA)
    _, _, enc = feat.build_sales_features(_sales(spark), stores)
    enc.save(spark, str(tmp_path / "enc"))
    assert feat.SalesFeatureEncoding.load(spark, str(tmp_path / "enc")) == enc


def test_writers_persist_tables(spark, sf0001, tmp_path):
    from treelift.plans import sales_features

    out = str(tmp_path / "features")
    enc = sales_features.write_sales_feature_table(spark, sf0001, out)
    assert spark.read.parquet(f"{out}/features").count() == enc.row_count
    assert feat.SalesFeatureEncoding.load(spark, f"{out}/encoding") == enc
    assert set(spark.read.parquet(f"{out}/rejected").columns) >= {"source_file", "line_no", "reason"}
    lines = sales_features.store_days_dedup(spark, sf0001)
    assert len(lines.inputFiles()) > 0 and lines.count() == lines.select("source_file", "line_no").distinct().count()


def test_tasks_that_drop_copies_grow_with_the_input(spark):
    lines = spark.range(0, 4000, 1, 40).selectExpr("concat(id % 2, '.csv') AS source_file", "id % 2000 AS line_no")
    found = distinct_lines(lines)
    assert found.rdd.getNumPartitions() > 40
    assert found.count() == 2000


def test_dates_are_read_without_a_formatter(spark, capsys):
    from treelift.functions.dates import strict_date

    texts = {"2016-02-29": "2016-02-29", "2015-02-29": None, "2015-13-01": None, "2015-1-01": None, "2015-01-01\n": None, " 2015-01-01": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_date(F.col("t")).alias("d"))
    assert {r.t: r.d and str(r.d) for r in found.collect()} == texts
    found.explain()
    plan = capsys.readouterr().out
    assert "cast(" in plan and "date_format" not in plan and "gettimestamp" not in plan
