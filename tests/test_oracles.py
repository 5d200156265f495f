"""Queries against reference SQL run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["regression", "logistic"])
def test_depth_one_rounds_match_reference_sql(spark, data_root, name):
    from treelift.plans import sales_model

    folder = f"{data_root}/sf0.001"
    fn = getattr(sales_model, f"depth_one_{name}_rounds")
    sql = getattr(sales_model, f"DEPTH_ONE_{name.upper()}_ROUNDS_SQL")
    assert_same(fn(spark, folder), folder, sql)
