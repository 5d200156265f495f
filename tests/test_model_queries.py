"""Laws that the fitted models and their reports keep, with few and shallow trees."""

import math
import os

import pytest
from pyspark.sql import functions as F

from treelift.plans import feeds, sales_features, sales_model
from treelift.plans.fit_store import sales_feature_rows
from treelift.sources.tables import read_table

SMALL = sales_model.SALES_PARAMS.with_(num_round=4, max_depth=2, eta=0.5)


def test_line_functions(spark, sf0001):
    lines = {(r.file_name, r.line_no): r.line for r in read_table(spark, sf0001, "feed_lines").collect()}
    assert {(r.file_name, r.line_no): r.line_upper for r in feeds.lines_upper(spark, sf0001).collect()} == {k: v.upper() for k, v in lines.items()}
    for r in feeds.lines_by_batch_functions(spark, sf0001).collect():
        line = lines[r.file_name, r.line_no]
        assert (r.line_length, r.line_upper, r.next_line_no) == (len(line), line.upper(), r.line_no + 1)


def test_quantiles_are_values_of_their_rank(spark, sf0001):
    rows = [r.features for r in sales_feature_rows(spark, sf0001)[0].select("features").collect()]
    for r in sales_features.feature_quantiles(spark, sf0001).collect():
        values = sorted(row[r.slot] for row in rows)
        below, upto = sum(v < r.value for v in values), sum(v <= r.value for v in values)
        assert r.value in values and below / len(values) - 1e-3 <= r.probability <= upto / len(values) + 1e-3


def test_regressor(spark, sf0001):
    errors = [r.train_rmse for r in sales_model.boost_regressor(spark, sf0001, SMALL).orderBy("round").collect()]
    assert len(errors) == 4 and errors[-1] < errors[0]
    scored = sales_model.boost_predict(spark, sf0001, SMALL)
    error = math.sqrt(scored.agg(F.avg((F.col("log_sales") - F.col("prediction")) ** 2)).first()[0])
    assert error == pytest.approx(errors[-1], rel=1e-6)
    limited = {r.tree_limit: (r.trees_used, r.rmse) for r in sales_model.scoring_tree_limit(spark, sf0001, (1, 4, 1000), SMALL).collect()}
    assert limited[1000] == limited[4] == (4, pytest.approx(error)) and limited[1][1] == pytest.approx(errors[0], rel=1e-6)
    held = sales_model.regressor_holdout_rmse(spark, sf0001, SMALL).first()
    assert held.train_rows + held.test_rows == scored.count() and held.rmse < held.baseline_rmse


def test_grid_search_picks_the_least_error(spark, sf0001):
    rows = sales_model.grid_search(spark, sf0001, [SMALL.with_(num_round=n, eta=eta) for n in (1, 3) for eta in (0.2, 0.5)]).collect()
    assert [r.candidate for r in rows if r.is_best] == [min(rows, key=lambda r: (r.validation_rmse, r.candidate)).candidate]
