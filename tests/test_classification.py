from decimal import Decimal

import pytest

from stockcast.jobs import refresh
from stockcast.operators.classification import Thresholds, abc_xyz
from stockcast.sources.table import Table
from tests.comparison import assert_rows_equal
from tests.made_up import make_input_df, stocked, make_weekly_order_lines


def tables(spark, revenues, *skus):
    lines = [
        line
        for sku, revenue in revenues.items()
        for line in make_weekly_order_lines(sku, [1], revenue)
    ]
    return make_input_df(spark, "order_lines", lines), make_input_df(
        spark, "inventory", stocked(*skus)
    )


def test_abc_xyz_handles_ties_boundaries_and_unmatched_skus(spark):
    lines = [
        *make_weekly_order_lines("S1", [10, 12], 500),
        *make_weekly_order_lines("S2", [10, 20, 30], 160),
        *make_weekly_order_lines("S3", [10, 30, 50], 160),
        *make_weekly_order_lines("unstocked", [5], 130),
        *make_weekly_order_lines("S5", [7, None], 50),
    ]
    inventory_df = make_input_df(
        spark, "inventory", stocked("S1", "S2", "S3", "S5", "unsold")
    )
    assert_rows_equal(
        abc_xyz(make_input_df(spark, "order_lines", lines), inventory_df),
        [
            ("S1", "A", "X[SD]"),
            ("S2", "B", "Y[VD]"),
            ("S3", "B", "Y[VD]"),
            ("S5", "C", "Z[UD]"),
        ],
    )


@pytest.mark.parametrize(
    ("revenues", "inventory", "classes"),
    [
        pytest.param(
            {"a": 80, "b": 15, "c": 5}, "abc", "ABC", id="limits are inclusive"
        ),
        pytest.param(
            {"a": 81, "b": 19}, "ab", "BC", id="a share includes the SKU itself"
        ),
        pytest.param(
            {"a": 70, "b": 30}, "aab", "BBC", id="a SKU stocked twice counts twice"
        ),
        pytest.param(
            {"a": 70, None: 30}, "a", "A", id="lines without a SKU count in the total"
        ),
        pytest.param({"a": 5, "b": -5}, "ab", "CC", id="zero total"),
        pytest.param({"a": 5, "b": -50}, "ab", "AC", id="negative total"),
    ],
)
def test_assigns_abc_class_by_cumulative_revenue_share(
    spark, revenues, inventory, classes
):
    assert_rows_equal(
        abc_xyz(*tables(spark, revenues, *inventory)).drop("xyz_category"),
        zip(inventory, classes),
    )


def test_applies_custom_thresholds(spark):
    thresholds = Thresholds(a_share=Decimal("0.5"), b_share=Decimal("0.8"))
    classes_df = abc_xyz(
        *tables(spark, {"a": 50, "b": 30, "c": 20}, *"abc"), thresholds
    )
    assert_rows_equal(classes_df.drop("xyz_category"), zip("abc", "ABC"))


def test_refresh_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    target = str(tmp_path / "classes")
    refresh.refresh_classes(*tables(spark, {"a": 80, "b": 15, "c": 5}, *"abc"), target)
    updated_inputs = tables(spark, {"a": 80, "b": 5, "d": 15}, *"abd")
    changes_df = refresh.refresh_classes(*updated_inputs, target)
    assert_rows_equal(
        changes_df.select("sku_id", "action"),
        zip("abcd", ["unchanged", "updated", "deleted", "inserted"]),
    )

    refresh.refresh_classes(*updated_inputs, target)
    table = Table.open(spark, target)
    assert len(table.commits()) == 2
    assert_rows_equal(table.read().drop("xyz_category"), zip("abd", "ACB"))
