"""Strict CSV feed parsing on hand-written lines, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from treelift.sources import csv_feeds

S = "incoming/sales/2015-08-01/a.csv"
T = "incoming/stores/b.csv"
N = "incoming/screening/c.csv"
# Feed lines made up for the test, malformed ones among them.
LINES = [
    (S, 1, "store_id,day_of_week,sale_date,sales,customers,is_open,promo,state_holiday,school_holiday"),
    (S, 2, "1,6,2015-08-01,3595,382,1,0,0,1"),
    (S, 3, " +2 ,6,2015-08-01,10,1,1,0,a,\r"),
    (S, 4, ""),
    (S, 5, "3,6,2015-08-01,12O,1,1,0,0,0"),
    (S, 6, "4,6,2015-08-01,,1,1,0,0,0"),
    (S, 7, "5,6,2015-02-30,1,1,1,0,0,0"),
    (S, 8, "6,6,2015-08-01,1,1,1,0,0"),
    (S, 9, "7,6,01.08.2015,1,1,1,0,0,0"),
    (S, 10, "8,99999999999,2015-08-01,1,1,1,0,0,0"),
    (T, 1, "store_id,store_type,..."),
    (T, 2, '10,a,c,1880,4,2011,1,45,2009,"Jan,Apr,Jul,Oct"'),
    (T, 3, "11,d,a,,,,0,7,2013,"),
    (T, 4, '12,a,a,2160,8,2010,1,,2015,"Jan,Apr,Jul,Oct"'),
    (T, 5, "13,a,c,approx 500,,,0,,,"),
    (N, 1, "6,131,54,35,0,48.4,0.255,34,0"),
    (N, 2, "9,151,87,26,0,NaN,0.254,46,1"),
    (N, 3, "1,110,0,15,0,26.7,0,729,36,0"),
    (N, 4, " 2 ,92,67,0,0,.5,1.,37,1"),
    ("other/x.csv", 1, "whatever"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_sales_feed(spark):
    valid, rejected = csv_feeds.load_feed(_lines(spark), csv_feeds.SALES_FEED)
    rows = {r["line_no"]: r for r in valid.collect()}
    assert sorted(rows) == [2, 3]
    assert rows[3]["store_id"] == 2 and rows[3]["school_holiday"] == "" and rows[3]["state_holiday"] == "a"
    assert str(rows[2]["sale_date"]) == "2015-08-01"
    got = {r["line_no"]: (r["reason"], r["field"]) for r in rejected.collect()}
    assert got == {5: ("bad_number", "sales"), 6: ("empty", "sales"), 7: ("bad_date", "sale_date"),
                   8: ("field_count", None), 9: ("bad_date", "sale_date"), 10: ("bad_number", "day_of_week")}


def test_store_feed(spark):
    valid, rejected = csv_feeds.load_feed(_lines(spark), csv_feeds.STORES_FEED)
    rows = {r["line_no"]: r for r in valid.collect()}
    assert rows[2]["promo_interval"] == "Jan,Apr,Jul,Oct"
    assert (rows[3]["competition_distance"], rows[3]["promo2_since_week"], rows[3]["promo_interval"]) == (-1, -1, "")
    got = {r["line_no"]: (r["reason"], r["field"]) for r in rejected.collect()}
    assert got == {4: ("empty", "promo2_since_week"), 5: ("bad_number", "competition_distance")}


def test_screening_feed(spark):
    valid, rejected = csv_feeds.load_feed(_lines(spark), csv_feeds.screening_feed(
        ["c0", "c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8"]))
    rows = {r["line_no"]: r for r in valid.collect()}
    assert sorted(rows) == [1, 4]
    assert rows[4]["c0"] == 2 and rows[4]["c5"] == 0.5 and rows[4]["c6"] == 1.0
    got = {r["line_no"]: (r["reason"], r["field"]) for r in rejected.collect()}
    assert got == {2: ("bad_number", "c5"), 3: ("field_count", None)}


def test_every_line_loaded_or_rejected(spark):
    lines = _lines(spark)
    errors = {(r["file_name"], r["line_no"]) for r in csv_feeds.feed_line_errors(lines).collect()}
    loaded = set()
    for schema in csv_feeds.FEEDS:
        valid, _ = csv_feeds.load_feed(lines, schema)
        loaded |= {(r["file_name"], r["line_no"]) for r in valid.collect()}
    candidates = {(f, n) for f, n, text in LINES if text != "" and not f.startswith("other/")
                  and not (n == 1 and not f.startswith("incoming/screening/"))}
    assert loaded | errors == candidates and not loaded & errors


def test_rerun_adds_nothing_twice(spark, tmp_path):
    later = [("incoming/sales/2015-08-02/a.csv", 2, "1,6,2015-08-02,3595,382,1,0,0,1")]
    out = str(tmp_path)
    for lines, rows in ((LINES, 2), (LINES, 2), (LINES + later, 3), (LINES + later, 3)):
        held = csv_feeds.load_new_files(spark.createDataFrame(lines, _lines(spark).schema), csv_feeds.SALES_FEED, out)
        assert held.rows.count() == rows and held.rejected.count() == 6


def test_interrupted_load_loses_nothing(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    write = DataFrameWriter.parquet
    for broken in ("files", "rows"):
        def stop(self, path, *args, broken=broken, **options):
            if path.endswith(broken):
                raise OSError("stopped")
            return write(self, path, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(OSError):
            csv_feeds.load_new_files(_lines(spark), csv_feeds.SALES_FEED, str(tmp_path))
        monkeypatch.undo()
    held = csv_feeds.load_new_files(_lines(spark), csv_feeds.SALES_FEED, str(tmp_path))
    assert held.rows.count() == 2 and held.rejected.count() == 6


def test_fields_are_kept_as_written(spark):
    # Control characters and quotes made up for this test.
    texts = {'a\x01b,"c,\x01d"': ["a\x01b", "c,\x01d"], "\x01c,\x01q": ["\x01c", "\x01q"], '"\x01,q"': ["\x01,q"], "\x01\x01c,": ["\x01\x01c", ""]}
    found = spark.createDataFrame([(t,) for t in texts], "line string").select("line", csv_feeds.split_fields(F.col("line")).alias("fields")).collect()
    assert {r.line: r.fields for r in found} == texts


def test_numeric_lines_hold_plain_finite_numbers(spark):
    lines = [(N, 1, '6,131,54,35,0,"48.4",0.255,34,0'), (N, 2, "6,131,54,35,0," + "9" * 400 + ",0.255,34,0"), (N, 3, "6,131,54,35,0,48.4,-0.255,34,0")]
    valid, rejected = csv_feeds.load_feed(spark.createDataFrame(lines, _lines(spark).schema), csv_feeds.SCREENING_FEED)
    assert [r.line_no for r in valid.collect()] == [3]
    assert {(r.line_no, r.field) for r in rejected.collect()} == {(1, "mass_index"), (2, "mass_index")}


def test_quarantine_summary(spark):
    found = {(r.file_name, r.reason, r.field): (str(r.feed_date), r.rejected_count, r.line_count) for r in csv_feeds.quarantine_summary(_lines(spark)).collect()}
    assert len(found) == 9
    assert found[S, "bad_date", "sale_date"] == ("2015-08-01", 2, 8) and found[N, "field_count", None] == ("None", 1, 4)


def test_csv_files_read_as_numbered_lines(spark, tmp_path):
    # CSV files made up for the test: a header, a quoted month list, a kept
    # carriage return and a blank line.
    folder = tmp_path / "stores"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "store_id,store_type,...\n"
        '10,a,c,1880,4,2011,1,45,2009,"Jan,Apr,Jul,Oct"\n'
        "11,d,a,,,,0,7,2013,\r\n"
        "\n", newline="")
    lines = csv_feeds.read_csv_lines(spark, str(folder), name_prefix="incoming/stores/")
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [("incoming/stores/a.csv", 1, "store_id,store_type,..."),
                   ("incoming/stores/a.csv", 2, '10,a,c,1880,4,2011,1,45,2009,"Jan,Apr,Jul,Oct"'),
                   ("incoming/stores/a.csv", 3, "11,d,a,,,,0,7,2013,\r"),
                   ("incoming/stores/a.csv", 4, "")]
    valid, rejected = csv_feeds.load_feed(lines, csv_feeds.STORES_FEED)
    assert sorted(r["store_id"] for r in valid.collect()) == [10, 11]
    assert rejected.count() == 0


def test_long_and_odd_lines_split_in_linear_time(spark):
    # Lines made up for this test: many quoted pieces, a megabyte of commas, unbalanced quotes.
    from treelift.sources.csv_feeds import split_fields

    lines = {'"a,b",' * 20_000: 20_001, "," * 1_000_000: 1_000_001, 'a,"b,c",d': 3, 'a,b"c,d': 2, "": 1, "a,b\r": 2}
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", F.size(split_fields(F.col("line"))).alias("n")).collect()
    assert {r.line: r.n for r in found} == lines
