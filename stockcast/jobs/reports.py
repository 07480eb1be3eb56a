"""Reports that are written as a folder of tables. Each folder is written atomically."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from stockcast.models.clusters import cluster_profiles, build_seasonal_profiles
from stockcast.models.encoding import FeatureLayout, feature_matrix
from stockcast.models.factors import fit_factors
from stockcast.operators import exploration, indicators
from stockcast.operators.classification import revenue_totals
from stockcast.operators.demand import MONTHLY, Grain, period_demand
from stockcast.operators.features import build_training_table
from stockcast.operators.sketches import revenue_cutoffs
from stockcast.runtime import materialize
from stockcast.sources.csv_files import write_csv
from stockcast.sources.filesystem import write_folder_atomically, write_text

log = logging.getLogger(__name__)


def _write_chart_table(table: DataFrame, path: str) -> None:
    write_csv(table.orderBy(*table.columns), path)


def explore_sales(sales: DataFrame, split_date: dt.date, output: str) -> DataFrame:
    """Write one CSV table per sales exploration chart, and return the charts' data points in one DataFrame."""
    dimensions = ["customer_type", "warehouse_id"]
    daily_sales = materialize(exploration.aggregate_daily_sales(sales, dimensions))
    daily_by_split = exploration.aggregate_daily_by_split(daily_sales, split_date)
    sections = {
        "month": exploration.monthly_trend(daily_sales),
        "season": exploration.seasonal_profile(daily_sales),
        "weekday": exploration.weekday_profile(daily_sales),
        "customer_type": exploration.aggregate_by_dimension(
            daily_sales, "customer_type"
        ),
        "warehouse": exploration.aggregate_by_dimension(daily_sales, "warehouse_id"),
        "train": daily_by_split.filter(col("split") == "train"),
        "test": daily_by_split.filter(col("split") == "test"),
    }
    tables = {
        **sections,
        "month_by_year": exploration.month_by_year(sections["month"]),
        "chart_bounds": exploration.chart_bounds(daily_sales, dimensions),
        "preview": exploration.preview(sales),
    }
    writers = {
        f"{name}.csv": partial(_write_chart_table, table)
        for name, table in tables.items()
    }
    write_folder_atomically(sales.sparkSession, output, writers)
    section_dfs = [
        table.withColumn("section", lit(name)) for name, table in sections.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    return combined.select("section", "label", "quantity", "revenue")


def compare_years(sales: DataFrame, output: str) -> DataFrame:
    """Write the month-by-year table, and return a year-over-year comparison for each month."""
    trend = materialize(
        exploration.monthly_trend(exploration.aggregate_daily_sales(sales))
    )
    pivoted = exploration.month_by_year(trend)
    write_folder_atomically(
        sales.sparkSession,
        output,
        {"month_by_year.csv": partial(_write_chart_table, pivoted)},
    )
    return exploration.year_over_year(trend)


def export_feature_matrix(sales: DataFrame, grain: Grain, output: str) -> DataFrame:
    """Write the training table as a numeric matrix with its feature names, for use in other tools."""
    spark = sales.sparkSession
    training_df = materialize(build_training_table(sales, grain))
    layout = FeatureLayout.fit(training_df, grain)
    matrix = feature_matrix(training_df, layout)
    write_names = partial(write_text, spark, text=json.dumps(layout.names, indent=2))
    write_folder_atomically(
        spark,
        output,
        {"matrix": matrix.write.parquet, "feature_names.json": write_names},
    )
    return spark.read.schema(matrix.schema).parquet(f"{output}/matrix")


def cluster_skus_by_seasonality(
    sales: DataFrame, output: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster SKUs by seasonal profile, write each cluster's centroid and size, and return the assignments."""
    assignments, centroids = cluster_profiles(
        build_seasonal_profiles(sales), num_clusters
    )
    write_folder_atomically(
        sales.sparkSession, output, {"centres": centroids.write.parquet}
    )
    return assignments


def decompose_demand(sales: DataFrame, output: str) -> DataFrame:
    """Write the SKU, warehouse and month factors, and return positive monthly demand with its expected quantity."""
    demand = materialize(
        period_demand(sales, MONTHLY)
        .filter(col("order_quantity") > 0)
        .drop("line_count")
    )
    factors = fit_factors(demand)
    write_folder_atomically(
        sales.sparkSession,
        output,
        {name: table.write.parquet for name, table in factors._asdict().items()},
    )
    return factors.with_expected_quantity(demand)


def approximate_abc(sales: DataFrame, output: str) -> DataFrame:
    """Write the two revenue cut-offs between the ABC classes, and return each SKU's resulting class."""
    revenues = materialize(revenue_totals(sales.filter(isnotnull("sku_id"))))
    cutoffs = revenue_cutoffs(revenues)
    log.info("class A earns more than %s and class B more than %s", *cutoffs)
    write_text(
        sales.sparkSession,
        f"{output}/cutoffs.json",
        json.dumps(cutoffs._asdict(), default=str),
    )
    return revenues.withColumn("abc_category", cutoffs.abc_category(col("revenue")))


def export_indicators(
    df: DataFrame, index_col: str, output: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Apply ``indicators.encode_text_columns``, write the rows and ordered indicator names, and return the rows."""
    encoded, names = indicators.encode_text_columns(df, index_col, columns)
    writers = {
        "rows": encoded.write.parquet,
        "indicators.csv": partial(write_csv, names.orderBy("position")),
    }
    write_folder_atomically(df.sparkSession, output, writers)
    return df.sparkSession.read.schema(encoded.schema).parquet(f"{output}/rows")
