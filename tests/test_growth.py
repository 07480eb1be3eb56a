"""Scalability tests: task memory, join shuffle size and streaming state must not grow with total table size."""

import re

from pyspark.sql.functions import lit, nullif

from stockcast import runtime, schemas
from stockcast.models.reconciliation import base_forecasts
from stockcast.operators.demand import calendar_week_demand
from stockcast.plans import features, reporting, reporting_sql, series
from stockcast.plans.calendar import LAST_WEEK
from stockcast.sources.table import Table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import make_input_df, make_weekly_order_lines


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_near_match_skus_are_aggregated_before_product_join(spark, small_dir):
    plan = optimized_plan(reporting.lookalike_skus(spark, small_dir))
    aggregate_input_plan = re.search(r"AS line_count(.*?)Relation", plan, re.DOTALL)[1]
    assert "Join" not in aggregate_input_plan


def test_smoothing_partition_count_scales_with_input_size(spark, monkeypatch):
    lines = [
        line
        for sku in range(100)
        for line in make_weekly_order_lines(f"S{sku}", [sku, 2, 3])
    ]
    weekly_df = calendar_week_demand(
        make_input_df(spark, "order_lines", lines), LAST_WEEK
    )
    baseline_df = base_forecasts(weekly_df, LAST_WEEK)
    monkeypatch.setattr(runtime, "PARTITION_ROWS", 4)
    repartitioned_df = base_forecasts(weekly_df, LAST_WEEK)
    assert repartitioned_df.rdd.getNumPartitions() >= len(lines) / 4
    assert_rows_equal(repartitioned_df, baseline_df.collect())


def test_rows_unaffected_by_upsert_bypass_anti_join(spark, tmp_path):
    table = Table.create(
        spark,
        str(tmp_path),
        schemas.schema(id=schemas.LONG, state=schemas.STRING),
        ["id"],
    )
    table.append(
        spark.range(1000).select(
            nullif("id", lit(0)).alias("id"), lit("old").alias("state")
        )
    )
    table.upsert(spark.range(990, 1010).withColumn("state", lit("new")))
    assert_rows_equal(
        table.read(),
        [(key or None, "old" if key < 990 else "new") for key in range(1010)],
    )
    plan_prefix, anti_join, _ = optimized_plan(table.read()).partition("Join LeftAnti")
    assert anti_join and "Relation" in plan_prefix


def test_leak_free_features_avoid_window_over_zero_filled_weeks(spark, small_dir):
    plan = optimized_plan(features.weekly_features_leak_free(spark, small_dir))
    assert "Window" not in plan[: plan.index("Generate")]


def test_audit_partition_count_scales_with_input_size(spark, small_dir, monkeypatch):
    line_count = spark.read.parquet(f"{small_dir}/order_lines.parquet").count()
    monkeypatch.setattr(runtime, "PARTITION_ROWS", line_count // 40)
    audit_df = reporting.sales_quality_audit(spark, small_dir)
    assert (
        int(
            re.search(
                r"RepartitionByExpression \[order_number.*\], (\d+)",
                optimized_plan(audit_df),
            )[1]
        )
        >= 40
    )
    assert_matches_sql(audit_df, reporting_sql.SALES_QUALITY_AUDIT, small_dir)


def test_level_shifts_rank_only_significant_candidates(spark, small_dir):
    plan = optimized_plan(series.demand_level_shifts(spark, small_dir))
    assert re.findall(r"Window \[(\w+)", plan[: plan.index("Generate")]) == [
        "row_number"
    ]
