"""Saved features follow the files they were built from."""

import os

from pyspark.sql import functions as F

from treelift.plans import fit_store, sales_model
from treelift.sources.tables import STORE_DAYS, STORE_MASTER, read_table


def test_changed_values_are_not_served_from_the_store(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    days = read_table(spark, sf0001, STORE_DAYS)
    read_table(spark, sf0001, STORE_MASTER).write.parquet(os.path.join(folder, "store_master.parquet"))
    totals = []
    for factor in (1, 10, 10):
        if len(totals) < 2:
            days.withColumn("sales", F.col("sales") * factor).write.mode("overwrite").parquet(
                os.path.join(folder, "store_days.parquet"))
        rows, _ = fit_store.sales_feature_rows(spark, folder)
        totals.append((rows.inputFiles(), rows.agg(F.sum(F.exp("log_sales"))).first()[0]))
    assert totals[1][1] > 9 * totals[0][1]
    assert totals[2][0] == totals[1][0] != totals[0][0]


def test_forecasts_come_from_a_saved_run_of_the_job(spark, sf0001, monkeypatch):
    small = sales_model.SALES_PARAMS.with_(max_depth=2)
    monkeypatch.setattr(sales_model, "param_grid_build", lambda: [small.with_(num_round=1), small.with_(num_round=3)])
    table = sales_model.sales_model_job(spark, sf0001)
    rows = table.orderBy("candidate").collect()
    assert [r.num_round for r in rows] == [1, 3] and [r.is_best for r in rows] == [False, True]
    forecasts = sales_model.sales_forecast_scoring(spark, sf0001)
    assert forecasts.count() > 0 and forecasts.where("isnan(predicted_log_sales)").count() == 0
    assert sales_model.sales_model_job(spark, sf0001).inputFiles() == table.inputFiles()
