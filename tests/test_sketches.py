"""Compare approximate query results with exact results."""

import json
import math
from collections import Counter
from decimal import Decimal

import pytest

from stockcast.jobs import reports
from stockcast.plans import classification, reporting
from tests.comparison import assert_rows_equal, run_sql
from tests.made_up import make_input_df, make_weekly_order_lines


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_distinct_orders(spark, data_dir):
    _, exact_rows = run_sql(
        """
        SELECT warehouse_id, year(order_date) AS year, coalesce(month(order_date), 0), count(*),
            count(DISTINCT order_number), count(DISTINCT sku_id)
        FROM order_lines WHERE warehouse_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY warehouse_id, year, ROLLUP (month(order_date))
        """,
        data_dir,
    )
    approx_rows = sorted(
        map(tuple, reporting.approx_distinct_orders(spark, data_dir).collect())
    )
    assert approx_rows == [
        (*row[:4], approx_count(row[4]), approx_count(row[5]))
        for row in sorted(exact_rows)
    ]


def test_order_size_quantiles(spark, data_dir):
    sql = "SELECT sku_id, list_sort(list(order_quantity)) FROM order_lines WHERE order_quantity > 0 GROUP BY sku_id"
    sizes_by_sku = {
        sku: values for sku, values in run_sql(sql, data_dir)[1] if sku is not None
    }
    approx_rows = reporting.approx_order_size_quantiles(spark, data_dir).collect()
    assert {row.sku_id: row.line_count for row in approx_rows} == {
        sku: len(values) for sku, values in sizes_by_sku.items()
    }
    for row in approx_rows:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * row.line_count)
            max_rank = math.ceil((quantile + 0.005) * row.line_count)
            assert estimate in sizes_by_sku[row.sku_id][max(min_rank - 1, 0) : max_rank]


def test_table_profile(spark, data_dir):
    profile = reporting.approx_table_profile(spark, data_dir).collect()
    assert len(profile) == 18
    for row in profile:
        _, values = run_sql(f"SELECT {row.column_name} FROM {row.table_name}", data_dir)
        counts = Counter(value for (value,) in values)
        assert (row.row_count, row.null_count) == (len(values), counts.pop(None, 0))
        assert row.distinct_count == approx_count(len(counts))
        assert abs(row.top_count - max(counts.values(), default=0)) <= math.ceil(
            len(values) / 100
        )


def assert_classes_within_tolerance(rows):
    total_revenue = sum(row.revenue for row in rows)
    cumulative_revenue = Decimal(0)
    revenue_categories = {(row.revenue, row.abc_category) for row in rows}
    revenue_counts = Counter(row.revenue for row in rows)
    assert len(revenue_categories) == len(revenue_counts)
    for revenue, category in sorted(revenue_categories, reverse=True):
        cumulative_revenue += revenue * revenue_counts[revenue]
        min_share, max_share = {
            "A": (0, 0.805),
            "B": (0.795, 0.955),
            "C": (0.945, math.inf),
        }[category]
        assert min_share <= cumulative_revenue / total_revenue <= max_share


def test_approximate_abc_classes(spark, data_dir):
    assert_classes_within_tolerance(
        classification.approx_abc_classes(spark, data_dir).collect()
    )


def test_cutoffs_are_refined_when_all_revenues_are_nearly_equal(spark, tmp_path):
    order_lines = [
        make_weekly_order_lines(f"S{sku}", [1], 1_000_000 + sku % 700)[0]
        for sku in range(2000)
    ]
    classes_df = reports.approximate_abc(
        make_input_df(spark, "order_lines", order_lines), str(tmp_path)
    )
    assert_classes_within_tolerance(classes_df.collect())
    cutoffs = json.loads((tmp_path / "cutoffs.json").read_text())
    assert 1_000_000 < float(cutoffs["b_above"]) < float(cutoffs["a_above"]) < 1_000_700


def test_all_skus_are_class_c_when_total_revenue_is_not_positive(spark, tmp_path):
    sales_df = make_input_df(
        spark,
        "order_lines",
        make_weekly_order_lines("a", [1], 5) + make_weekly_order_lines("b", [1], -9),
    )
    assert_rows_equal(
        reports.approximate_abc(sales_df, str(tmp_path)).select("abc_category"),
        ["C", "C"],
    )
