"""Incremental refreshes produce the same table regardless of file batching, ordering or redelivery."""

from pyspark.sql.functions import col

from stockcast.jobs import refresh
from stockcast.plans import loading_sql
from stockcast.sources.datasets import load
from tests.comparison import assert_matches_sql


def make_out_of_order_batches(export_df):
    """Return three batches: two files from the middle of the export, the same two again, then the full export."""
    subset_df = export_df.filter(col("file_name").isin("day9.csv", "day21.csv"))
    return subset_df, subset_df, export_df


def test_weekly_demand(spark, awkward_dir, tmp_path):
    for batch_df in make_out_of_order_batches(load(spark, awkward_dir, "order_export")):
        table = refresh.get_or_create_weekly_demand(
            load(spark, awkward_dir, "order_lines"), str(tmp_path)
        )
        refresh.update_weekly_demand(batch_df, table)
    assert len(table.commits()) == 3
    assert_matches_sql(table.read(), loading_sql.WEEKLY_DEMAND_REFRESH, awkward_dir)


def test_stock_history(spark, awkward_dir, tmp_path):
    for batch_df in make_out_of_order_batches(
        load(spark, awkward_dir, "inventory_export")
    ):
        table = refresh.merge_stock_history(batch_df, str(tmp_path))
    assert len(table.commits()) == 2
    assert_matches_sql(table.read(), loading_sql.INVENTORY_HISTORY, awkward_dir)
