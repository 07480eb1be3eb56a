import csv
import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.errors import ConvergenceError
from stockcast.jobs import loading, reports
from stockcast.models.clusters import cluster_profiles
from stockcast.models.factors import fit_factors
from stockcast.operators.cleaning import SALES_SPEC
from stockcast.plans import features, series
from stockcast.sources.datasets import load
from tests.comparison import assert_matches_sql
from tests.made_up import make_export_row, make_input_df, make_weekly_order_lines


def read_csv_rows(csv_dir):
    return [
        row
        for part in sorted(csv_dir.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_explore_sales_writes_all_tables(spark, tmp_path):
    order_lines = make_weekly_order_lines(
        "S1", [1, 2, 3, 4, 5, 6], 100
    ) + make_weekly_order_lines("S1", [7], start=dt.date(2022, 1, 3))
    output_dir = tmp_path / "report"
    reports.explore_sales(
        make_input_df(spark, "order_lines", order_lines),
        dt.date(2023, 1, 30),
        str(output_dir),
    )

    assert len(list(output_dir.glob("*.csv"))) == 10
    assert read_csv_rows(output_dir / "month_by_year.csv") == [
        {"month": "1", "month_label": "Jan", "2022": "7.0", "2023": "15.0"},
        {"month": "2", "month_label": "Feb", "2022": "", "2023": "6.0"},
    ]
    assert [row["label"] for row in read_csv_rows(output_dir / "test.csv")] == [
        "2023-01-30",
        "2023-02-06",
    ]
    assert read_csv_rows(output_dir / "chart_bounds.csv") == [
        {
            "dimension": "warehouse_id",
            "quantity_bound": "35.0",
            "revenue_bound": "125.0",
        }
    ]
    assert len(read_csv_rows(output_dir / "preview.csv")) == 5


def test_failing_cells_are_partitioned_by_source(spark, tmp_path):
    # The unparseable date is synthetic test data.
    export_df = make_input_df(
        spark, "order_export", [make_export_row(1, order_date=" soon ")]
    )
    (cell,) = loading.report_failing_cells(
        {"shop": (export_df, SALES_SPEC)}, str(tmp_path / "cells")
    ).collect()
    assert tuple(cell) == ("shop", 1, "order_date", "day0.csv", " soon ", "bad_date")
    assert (tmp_path / "cells" / "source=shop").is_dir()


def test_feature_names_include_only_warehouses_with_training_rows(spark, tmp_path):
    weeks_by_warehouse = {"w1": 8, "W1": 8, "young": 7}
    order_lines = [
        line
        for warehouse_id, weeks in weeks_by_warehouse.items()
        for line in make_weekly_order_lines("S1", [1] * weeks, warehouse=warehouse_id)
    ]
    reports.export_feature_matrix(
        make_input_df(spark, "order_lines", order_lines),
        features.WEEKLY,
        str(tmp_path / "out"),
    )
    feature_names = json.loads((tmp_path / "out" / "feature_names.json").read_text())
    assert feature_names[-3:] == [
        "cumulative_sum",
        "warehouse_id_W1",
        "warehouse_id_w1",
    ]


def test_one_hot_encode_sets_only_matching_warehouse_indicator(spark, awkward_dir):
    rows = features.one_hot_encode(spark, awkward_dir).collect()
    warehouse_ids = {row.warehouse_id for row in rows}
    for row in rows:
        assert row.indicators == {
            f"warehouse_id_{warehouse_id}": float(warehouse_id == row.warehouse_id)
            for warehouse_id in warehouse_ids
        }


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_season_clusters_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments_df = series.sku_season_clusters(spark, data_dir)
    share_exprs = [
        f"sum(if(month(order_date) = {month}, order_quantity, 0)) / sum(order_quantity)"
        for month in range(1, 13)
    ]
    assert_matches_sql(
        assignments_df.select("sku_id", "profile"),
        f"""SELECT sku_id, [{", ".join(share_exprs)}] AS profile FROM order_lines
        WHERE sku_id IS NOT NULL AND order_date IS NOT NULL AND order_quantity > 0 GROUP BY 1 HAVING count(*) >= 24""",
        data_dir,
    )
    assignments_pdf = assignments_df.toPandas()
    profiles = np.stack(assignments_pdf.profile)
    cluster_ids = assignments_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.stack(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert assignments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(cluster_ids)), cluster_ids]
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert np.sum(assignments_pdf.distance**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    profiles = [
        (f"S{sku}", [float(month == sku % 2) for month in range(12)])
        for sku in range(6)
    ]
    assignments_df, centroids_df = cluster_profiles(
        spark.createDataFrame(profiles, ["sku_id", "profile"])
    )
    assert [row.sku_count for row in centroids_df.collect()] == [3, 3]
    assert assignments_df.agg(F.max("distance")).first()[0] == 0


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_factors_reproduce_marginal_totals(spark, request, tmp_path, tables):
    sales_df = load(spark, request.getfixturevalue(tables), "order_lines")
    fitted_pdf = reports.decompose_demand(
        sales_df, str(tmp_path / "factors")
    ).toPandas()
    assert (fitted_pdf.expected_quantity > 0).all()
    for key in ("sku_id", "warehouse_id", "month"):
        totals_pdf = fitted_pdf.groupby(key)[
            ["order_quantity", "expected_quantity"]
        ].sum()
        assert totals_pdf.expected_quantity.to_numpy() == pytest.approx(
            totals_pdf.order_quantity.to_numpy(), rel=1e-5
        )
    assert {path.name for path in (tmp_path / "factors").iterdir()} == {
        "skus",
        "warehouses",
        "months",
    }


def test_fit_factors_raises_when_not_converged(spark, small_dir):
    with pytest.raises(ConvergenceError):
        fit_factors(
            features.monthly_demand(spark, small_dir).where("order_quantity > 0"),
            max_passes=1,
        )
