"""Queries that clean, load and upsert the exports and convert tables between formats."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, to_date

from stockcast import schemas
from stockcast.functions import cells
from stockcast.jobs import archive, database, loading, refresh, relational
from stockcast.operators import cleaning
from stockcast.operators.cleaning import (
    PLANNING_SPEC,
    SALES_SPEC,
    INVENTORY_SPEC,
    ExportSpec,
)
from stockcast.plans.calendar import INITIAL_LOAD_CUTOFF
from stockcast.runtime import run_concurrently, new_scratch_path
from stockcast.sources.csv_files import write_csv_atomically, read_csv
from stockcast.sources.database import Database
from stockcast.sources.datasets import load
from stockcast.sources.table import Table

# Object key of the only complete inventory file in the bucket.
MASTER_COUNT = "stock/master_count.csv"


def _upsert_export(
    existing_df: DataFrame, export_df: DataFrame, spec: ExportSpec
) -> DataFrame:
    spark = existing_df.sparkSession
    target_schema = schemas.schema(spec.schema, action=schemas.STRING)
    table = Table.create(
        spark, new_scratch_path(spark, "merged"), target_schema, spec.merge_key
    )
    table.append(existing_df.withColumn("action", lit("kept")), database.OPENING)
    loading.merge_export(export_df, spec, table)
    return table.read()


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, re-sent and corrected order lines and return the sales table with each row's merge action."""
    return _upsert_export(
        load(spark, data_dir, "order_lines"),
        load(spark, data_dir, "order_export"),
        SALES_SPEC,
    )


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest stock count per SKU and warehouse and return the inventory with each row's merge action."""
    return _upsert_export(
        load(spark, data_dir, "inventory"),
        load(spark, data_dir, "inventory_export"),
        INVENTORY_SPEC,
    )


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity and cost history per SKU and warehouse, with validity intervals (SCD Type 2)."""
    export_df = load(spark, data_dir, "inventory_export")
    return refresh.merge_stock_history(
        export_df, new_scratch_path(spark, "stock-history")
    ).read()


def weekly_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand table after two incremental updates: the earlier export files, then the rest."""
    table = refresh.get_or_create_weekly_demand(
        load(spark, data_dir, "order_lines"), new_scratch_path(spark, "weekly-demand")
    )
    export_df = load(spark, data_dir, "order_export")
    files_df = export_df.groupBy("file_name").agg(
        F.min("exported_at").alias("exported_at")
    )
    earlier_files_df = files_df.filter(
        col("exported_at")
        <= files_df.agg(percentile_approx("exported_at", 0.5)).scalar()
    )
    refresh.update_weekly_demand(
        export_df.join(earlier_files_df, "file_name", "left_semi"), table
    )
    refresh.update_weekly_demand(export_df, table)
    return table.read()


def abc_xyz_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's ABC/XYZ class changes after upserting the exports into sales and inventory."""
    target_path = new_scratch_path(spark, "classes")
    existing_dfs = load(spark, data_dir, "order_lines"), load(
        spark, data_dir, "inventory"
    )
    _, sales_df, inventory_df = run_concurrently(
        spark,
        [
            partial(refresh.refresh_classes, *existing_dfs, target_path),
            partial(sales_upsert, spark, data_dir),
            partial(inventory_upsert, spark, data_dir),
        ],
    )
    return refresh.refresh_classes(sales_df, inventory_df, target_path)


def database_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the five tables after a full load and classification run."""
    return database.describe_tables(
        database.build_database(spark, data_dir, new_scratch_path(spark, "database"))
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five tables, load only the existing sales and inventory, and profile their columns."""
    tables = database.create_tables(spark, new_scratch_path(spark, "database"))
    tables["sales"].append(load(spark, data_dir, "order_lines"), database.OPENING)
    tables["inventory"].append(load(spark, data_dir, "inventory"), database.OPENING)
    return database.describe_tables(tables)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales to an in-process relational database and read them back. Requires a local session."""
    sales_df = load(spark, data_dir, "order_lines")
    return database.copy_to_database(
        sales_df, Database.in_process(spark), "sales", split_on="order_date"
    )


def database_load_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-SKU row counts and classes after three loads into an in-process database. Requires a local session."""
    target_db = Database.in_process(spark)
    exports = [
        load(spark, data_dir, name) for name in ("order_export", "inventory_export")
    ]
    for batch in (
        [
            export_df.filter(to_date("exported_at") < INITIAL_LOAD_CUTOFF)
            for export_df in exports
        ],
        exports,
        exports,
    ):
        relational.load_and_classify(*batch, target_db)
    return relational.sku_totals(target_db)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned inventory export to CSV and read it back."""
    path = new_scratch_path(spark, "cleaned-stock")
    inventory_df = cleaning.clean_export(
        load(spark, data_dir, "inventory_export"), INVENTORY_SPEC
    )
    write_csv_atomically(inventory_df.select(*schemas.INVENTORY.names), path)
    return read_csv(spark, path, schemas.INVENTORY)


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned inventory CSV into an in-process database and read it back. Requires a local session."""
    return database.copy_to_database(
        csv_sink(spark, data_dir),
        Database.in_process(spark),
        "inventory",
        "cost_per_sku",
    )


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid cell that blocks a load in the three exports, so the sender can correct it."""
    specs = {
        "order_export": SALES_SPEC,
        "inventory_export": INVENTORY_SPEC,
        "prediction_export": PLANNING_SPEC,
    }
    exports = {
        name: (load(spark, data_dir, name), spec) for name, spec in specs.items()
    }
    return loading.report_failing_cells(exports, new_scratch_path(spark, "rejects"))


def bucket_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every object in the bucket to a landing directory and return the manifest."""
    return archive.land_bucket(
        spark,
        load(spark, data_dir, "bucket_objects"),
        new_scratch_path(spark, "landing"),
    )


def bucket_ingest_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the master stock count from the bucket and return it with normalised column names."""
    objects_df = load(spark, data_dir, "bucket_objects")
    return archive.land_inventory_file(
        spark, objects_df, MASTER_COUNT, new_scratch_path(spark, "landing")
    ).read()


def bucket_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the headers of the bucket's CSV files, flagging blank, colliding and unknown column names."""
    return archive.audit_headers(spark, load(spark, data_dir, "bucket_objects"))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop entirely blank rows from the raw inventory export."""
    return cleaning.drop_blank_rows(
        load(spark, data_dir, "inventory_export"), schemas.INVENTORY.names
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw inventory export's three amount columns as numbers; blank or invalid values become null."""
    amount_columns = [
        cells.AMOUNT.value(col(name)).alias(name)
        for name in ("cost_per_sku", "total_value", "unit_price")
    ]
    return load(spark, data_dir, "inventory_export").select("row_id", *amount_columns)


def parse_short_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported order dates formatted like ``5-Oct-23``; other values become null."""
    return cleaning.parse_column(
        load(spark, data_dir, "order_export"), "order_date", cells.SHORT_DATE
    )


def rescale_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid inventory row's quantity in whole units, correcting values entered at 10x scale."""
    inventory_df = cleaning.clean_export(
        load(spark, data_dir, "inventory_export"), INVENTORY_SPEC
    )
    return inventory_df.select(
        "row_id", *schemas.SKU_WAREHOUSE_KEYS, "current_inventory_quantity"
    )


def stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid inventory row's total value, computed from its quantity and unit cost."""
    inventory_df = cleaning.clean_export(
        load(spark, data_dir, "inventory_export"), INVENTORY_SPEC
    )
    return inventory_df.select(
        "row_id", "current_inventory_quantity", "cost_per_sku", "total_value"
    )
