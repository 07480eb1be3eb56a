"""Tests for planning operators using small synthetic inputs and hand-calculated expected results."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from stockcast.errors import ConvergenceError, NotEnoughDataError
from stockcast.jobs import backtesting, reports
from stockcast.models import drift, reconciliation
from stockcast.models.trees import ForestSettings
from stockcast.operators import order_sizes, quality, simulation
from stockcast.operators.demand import (
    MONTHLY,
    WEEKLY,
    calendar_week_demand,
    daily_demand,
)
from stockcast.sources.csv_files import read_csv
from tests.comparison import assert_rows_equal
from tests.made_up import (
    MONDAY,
    SALES_HEADER,
    make_input_df,
    stocked,
    make_weekly_order_lines,
    write_files,
)


def day(offset):
    return MONDAY + dt.timedelta(days=offset)


def make_order_line(order_date, quantity, sku="S1", warehouse="W1", **overrides):
    return {
        "order_date": order_date,
        "sku_id": sku,
        "warehouse_id": warehouse,
        "order_quantity": quantity,
        **overrides,
    }


def make_inventory_row(sku="S1", lead=None, **overrides):
    return {
        **stocked(sku)[0],
        "average_lead_time": lead,
        "maximum_lead_time": lead,
        **overrides,
    }


def test_promotion_discount_threshold_is_inclusive(spark):
    weekly_sales = [(4, 10), (6, 10), (15, 9), (5, 10)]
    lines = [
        make_order_line(day(7 * week), quantity, unit_sale_price=price)
        for week, (quantity, price) in enumerate(weekly_sales)
    ]
    assert_rows_equal(
        order_sizes.compute_promotion_lift(make_input_df(spark, "order_lines", lines)),
        [("S1", 10.0, 1, 15.0, 5.0, 3.0)],
    )


def test_near_matches_include_only_unlisted_skus(spark):
    lines = [
        make_order_line(MONDAY, 1, sku, revenue=Decimal(2))
        for sku in ("A1", "a1 ", "a1 ", "b2", "C3")
    ]
    sku_names_df = make_input_df(
        spark, "sku_names", [{"sku_id": sku} for sku in ("A1", "B2", "b2")]
    )
    assert_rows_equal(
        quality.find_near_match_skus(
            make_input_df(spark, "order_lines", lines), sku_names_df
        ),
        [("a1 ", "A1", 2, Decimal(4))],
    )


def test_simulates_daily_reorder_policy(spark):
    # S1 has reorder point 18.7 and order-up-to level 19. It loses 1 unit of sales on the fifth day; 19 arrive two days later.
    # S2 sells 1 unit a day with a reorder point and order-up-to level of 1, so it reorders daily. S3 only has a return.
    lines = [
        make_order_line(day(4), 20),
        *[make_order_line(day(offset), 1, "S2") for offset in range(10)],
        make_order_line(day(5), -2, "S3"),
    ]
    inventory = [
        make_inventory_row(lead=2),
        make_inventory_row("S2", lead=1),
        make_inventory_row("S3", lead=0),
        make_inventory_row("S4", lead=3),
        make_inventory_row("no lead time"),
    ]
    tables = make_input_df(spark, "order_lines", lines), make_input_df(
        spark, "inventory", inventory
    )
    assert_rows_equal(
        simulation.simulate_reordering(*tables, day(9), days=10, cover_days=0).drop(
            "warehouse_id"
        ),
        [
            ("S1", 19.0, 1, 19.0, 20.0, 1.0, 1, 0.95, 15.2, 19.0),
            ("S2", 1.0, 10, 10.0, 10.0, 0.0, 0, 1.0, 0.0, 0.0),
            ("S3", 0.0, 0, 0.0, 0.0, 0.0, 0, None, 1.0, 2.0),
            ("S4", 0.0, 0, 0.0, 0.0, 0.0, 0, None, 0.0, 0.0),
        ],
    )


def test_drift_assigns_boundary_value_to_lower_bin(spark):
    training_df = spark.createDataFrame(
        [(float(value), None) for value in (1, 2, 3, 4)], "a double, b double"
    )
    scoring_df = spark.createDataFrame(
        [(value, 1.0) for value in (2.0, 3.0, 4.0, 9.0, None)], "a double, b double"
    )
    expected_psi = 0.25 * np.log(2).item() + 0.25 * np.log(1.5).item()
    drift_df = drift.feature_drift(training_df, scoring_df, ["a", "b"], bins=2)
    assert_rows_equal(
        drift_df,
        [("a", 4, 4, 1, [2.0], expected_psi, 1), ("b", 0, 5, 0, None, None, None)],
    )


def test_one_hot_encodes_selected_columns_and_distinguishes_null_from_none_string(
    spark, tmp_path
):
    values = [("x", "b", "Kg", 7), ("y", None, "Kg", 7), ("z", "None", "t", 8)]
    df = spark.createDataFrame(values, ["id", "kind", "unit", "size"])
    encoded_df = reports.export_indicators(
        df, "id", str(tmp_path / "out"), ["size", "kind"]
    )
    assert_rows_equal(
        encoded_df.drop("active_names"),
        [("x", "Kg", 5, [0, 3]), ("y", "Kg", 5, [0, 4]), ("z", "t", 5, [1, 2])],
    )
    indicator_names = ["size_7", "size_8", "kind_None", "kind_b", "kind_None"]
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out/indicators.csv")),
        enumerate(indicator_names),
    )


def test_reconciliation_accepts_empty_history_and_raises_on_non_convergence(spark):
    def make_base_forecasts(lines):
        return reconciliation.base_forecasts(
            calendar_week_demand(make_input_df(spark, "order_lines", lines), day(14)),
            day(14),
        )

    assert reconciliation.reconcile(make_base_forecasts([])).isEmpty()
    with pytest.raises(ConvergenceError):
        reconciliation.reconcile(
            make_base_forecasts(make_weekly_order_lines("S1", [1, 2, 3])), tolerance=-1
        )


def test_backtest_uses_accepted_rows_from_raw_export(spark, tmp_path):
    lines = [f"O{week},{day(7 * week):%d-%b-%y},S1,W1,,4,,,stray" for week in range(11)]
    text = "\n".join([f"{SALES_HEADER},", *lines, "O,2-Jan-23,S1,W1,,lots,,,"])
    source = write_files(tmp_path / "in", {"a.csv": text})
    models = {"forest": ForestSettings(2)}
    scores_df = backtesting.backtest_export(
        spark, source, [WEEKLY], str(tmp_path / "rejected"), models=models
    )
    assert_rows_equal(scores_df, [("week", "forest", 11, 1, 3, 1, 0.0, 0.0, 0.0, 1.0)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected")).select("reason"),
        [("bad_number: order_quantity",)],
    )
    with pytest.raises(NotEnoughDataError):
        backtesting.backtest_export(
            spark, source, [MONTHLY], str(tmp_path / "again"), models=models
        )
