"""Derived tables that are updated incrementally as exports arrive, rather than rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from stockcast import schemas
from stockcast.jobs.database import OPENING
from stockcast.jobs.loading import (
    validate_new_files,
    read_file_ledger,
    build_commit_attachments,
)
from stockcast.operators import changes, cleaning
from stockcast.operators.classification import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    abc_xyz,
    class_changes,
    sku_classes,
)
from stockcast.operators.demand import WEEKLY, period_demand
from stockcast.runtime import materialize
from stockcast.sources.table import Table

WEEKLY_DEMAND_SCHEMA = schemas.schema(
    schemas.SKU_WAREHOUSE_WEEK_SCHEMA,
    order_quantity=schemas.NUMBER,
    line_count=schemas.LONG,
    change=schemas.STRING,
)
STOCK_COUNTS_SCHEMA = schemas.schema(
    schemas.SKU_WAREHOUSE_SCHEMA,
    exported_at=schemas.TIMESTAMP,
    row_id=schemas.LONG,
    current_inventory_quantity=schemas.NUMBER,
    cost_per_sku=schemas.NUMBER,
    total_value=schemas.NUMBER,
)
STOCK_HISTORY_SCHEMA = schemas.schema(
    schemas.SKU_WAREHOUSE_SCHEMA,
    version=schemas.INTEGER,
    current_inventory_quantity=schemas.NUMBER,
    cost_per_sku=schemas.NUMBER,
    valid_from=schemas.TIMESTAMP,
    valid_to=schemas.TIMESTAMP,
)


def append_classes(
    sales: DataFrame,
    inventory: DataFrame,
    target: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Table:
    """Append the ABC/XYZ classes of every inventory row with sales to the table at ``target``."""
    table = Table.create(sales.sparkSession, target, schemas.ABC_XYZ)
    table.append(abc_xyz(sales, inventory, thresholds))
    return table


def refresh_classes(
    sales: DataFrame,
    inventory: DataFrame,
    target: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Refresh the ABC/XYZ table at ``target`` (one row per SKU), and return each SKU's class change.

    Only changed SKUs are written, so a rerun on the same data is a no-op.
    """
    table = Table.create(sales.sparkSession, target, schemas.ABC_XYZ, keys=["sku_id"])
    class_diff = materialize(
        class_changes(table.read(), sku_classes(sales, inventory, thresholds))
    )
    changed = class_diff.filter(col("action") != "unchanged")
    is_deleted = col("action") == "deleted"
    if not changed.isEmpty():
        classes = (
            changed.filter(~is_deleted)
            .select("sku_id", "new_abc", "new_xyz")
            .toDF(*schemas.ABC_XYZ.names)
        )
        table.upsert(classes, delete=changed.filter(is_deleted))
    return class_diff


def get_or_create_weekly_demand(sales: DataFrame, target: str) -> Table:
    """Return the weekly demand table at ``target``, loading it from the sales history on the first run only."""
    table = Table.create(
        sales.sparkSession,
        target,
        WEEKLY_DEMAND_SCHEMA,
        schemas.SKU_WAREHOUSE_WEEK_SCHEMA.names,
        schemas.SKU_WAREHOUSE_KEYS,
    )
    table.append(
        period_demand(sales, WEEKLY).withColumn("change", lit("unchanged")), OPENING
    )
    return table


def update_weekly_demand(export: DataFrame, table: Table) -> None:
    """Merge sales lines from the export's new files into the weekly totals, including late-arriving lines.

    Only affected weeks are rewritten. ``change`` marks a week as ``new`` or ``changed`` since the initial load.
    """
    validated = validate_new_files(export, cleaning.SALES_SPEC, read_file_ledger(table))
    if validated.isEmpty():
        return
    new_demand = materialize(
        period_demand(cleaning.get_valid_rows(validated), WEEKLY).withColumn(
            "change", lit("new")
        )
    )
    grouped = (
        table.read(matching=new_demand.select(*table.keys))
        .unionByName(new_demand)
        .groupBy(*table.keys)
    )
    merged = grouped.agg(
        F.sum("order_quantity").alias("order_quantity"),
        F.sum("line_count").alias("line_count"),
        when(bool_and(col("change") == "new"), "new")
        .otherwise("changed")
        .alias("change"),
    )
    table.upsert(merged, attach=build_commit_attachments(validated))


def merge_stock_history(export: DataFrame, target: str) -> Table:
    """Merge stock counts from the export's new files into the SCD Type 2 history at ``target``.

    The counts are stored as a table attachment, so out-of-order arrivals can be sequenced correctly.
    Only SKU-warehouse pairs with new counts are rewritten.
    """
    table = Table.create(
        export.sparkSession, target, STOCK_HISTORY_SCHEMA, schemas.SKU_WAREHOUSE_KEYS
    )
    validated = validate_new_files(
        export, cleaning.INVENTORY_SPEC, read_file_ledger(table)
    )
    if not validated.isEmpty():
        new_counts = changes.stock_counts(cleaning.get_valid_rows(validated))
        existing_counts = table.attachment("counts", STOCK_COUNTS_SCHEMA).join(
            new_counts, list(schemas.SKU_WAREHOUSE_KEYS), "left_semi"
        )
        versions = changes.stock_history(
            changes.stock_counts(existing_counts.unionByName(new_counts))
        )
        table.upsert(
            versions,
            attach={
                **build_commit_attachments(validated),
                "counts": new_counts.write.parquet,
            },
        )
    return table
