"""The sales job from files, the backtest and the reports on the sales model."""

import math

import pytest

from treelift.boosting.model import BoostedTreesModel
from treelift.operators.features import NoTrainingRowsError, SalesFeatureEncoding
from treelift.plans import sales_model
from treelift.plans.fit_store import sales_feature_rows

SMALL_GRID = [sales_model.SALES_PARAMS.with_(num_round=n, eta=0.4, max_depth=2) for n in (1, 3)]
HEADER = "store_id,day_of_week,sale_date,sales,customers,is_open,promo,state_holiday,school_holiday\n"


def _files(tmp_path):
    """CSV files made up for the test: two stores, 60 days, one bad line in each folder."""
    sales, stores = tmp_path / "sales", tmp_path / "stores"
    sales.mkdir(), stores.mkdir()
    for store in (1, 2):
        lines = [f"{store},{day % 7 + 1},2015-0{6 + day // 30}-{day % 30 + 1:02d},{100 * store + day},9,1,{day % 2},0,0\n" for day in range(60)]
        (sales / f"s{store}.csv").write_text(HEADER + "".join(lines))
    (sales / "bad.csv").write_text(HEADER + "1,2,2015-06-31,5,5,1,0,0,0\n")
    (stores / "a.csv").write_text('header\n1,a,c,1880,4,2011,1,45,2009,"Jan,Apr,Jul,Oct"\n2,b,c,,,,0,,,\n2,b\n')
    return str(sales), str(stores)


def test_job_from_files(spark, tmp_path):
    sales, stores = _files(tmp_path)
    out = str(tmp_path / "out")
    rows = sales_model.run_sales_job_on_files(spark, sales, stores, out, SMALL_GRID).collect()
    assert [r.num_round for r in rows] == [1, 3] and sum(r.is_best for r in rows) == 1
    assert {r.train_rows + r.validation_rows for r in rows} == {120}
    assert min(rows, key=lambda r: r.validation_rmse).is_best
    for feed in ("sales", "stores"):
        assert spark.read.parquet(f"{out}/{feed}/*/rejected").count() == 1
    run = next((tmp_path / "out" / "runs").iterdir())
    model = BoostedTreesModel.load(spark, f"{run}/model/trees")
    encoding = SalesFeatureEncoding.load(spark, f"{run}/model/encoding")
    assert encoding.row_count == 120 and len(model.trees) == next(r.num_round for r in rows if r.is_best)


def test_job_without_valid_rows(spark, tmp_path):
    sales, stores = _files(tmp_path)
    with pytest.raises(NoTrainingRowsError, match="no training rows"):
        sales_model.run_sales_job_on_files(spark, f"{sales}/bad.csv", stores, str(tmp_path / "out"), SMALL_GRID)
