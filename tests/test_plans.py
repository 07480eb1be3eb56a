"""Check the physical plan properties that the queries need to scale."""

import re

import pytest
from pyspark.sql.functions import lit
from stockcast.operators.ordering import log_scale_bucket
from stockcast.plans.catalog import discover_queries

# Maximum number of shuffles allowed per query.
EXPECTED_SHUFFLE_COUNTS = {
    "calendar_features": 0,
    "bucket_header_audit": 0,
    "rescale_stock": 0,
    "weekly_demand": 1,
    "approx_order_size_quantiles": 1,
    "weekly_features": 2,
    "forecast_input_weekly": 2,
    "weekly_features_leak_free": 2,
    "trailing_demand": 2,
    "sku_demand_variability": 2,
    "demand_trend": 2,
    "demand_level_shifts": 2,
    "demand_autocorrelation": 2,
    "exponential_smoothing_forecast": 2,
    "intermittent_demand_forecast": 2,
    "seasonal_smoothing_forecast": 2,
    "approx_distinct_orders": 2,
    "stock_cover": 2,
    "stock_sales_reconciliation": 2,
    "reorder_points": 3,
    "top_skus_per_warehouse": 3,
    "stock_transfers": 4,
    "sales_quality_audit": 6,
}


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_scans_and_avoids_slow_operators(
    spark, small_dir, name
):
    plan = executed_plan(discover_queries()[name](spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLE_COUNTS[name]
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*order_(?:quantity|date)", plan)) <= 1
    )
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    plan = formatted_plan(
        discover_queries()["reorder_points"](spark, small_dir), capsys
    )
    assert "GreaterThanOrEqual(order_date,2022-10-01)" in plan
    assert (
        "ReadSchema: struct<order_date:date,sku_id:string,warehouse_id:string,order_quantity:double>"
        in plan
    )


def test_top_skus_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(discover_queries()["top_skus_per_warehouse"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_log_scale_bucket_count_is_bounded_for_monetary_amounts(spark):
    assert 2 * spark.range(1).select(log_scale_bucket(lit(1e26))).first()[0] < 6000
