"""Declared schemas of the stored tables and the raw inputs. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
NUMBER = DoubleType()
INTEGER = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Composite key of a demand series or a stock position.
SKU_WAREHOUSE_KEYS = ("sku_id", "warehouse_id")


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def to_string_schema(typed_schema: StructType) -> StructType:
    """Return a schema with the same columns typed as strings, as in a raw spreadsheet export."""
    return schema(**dict.fromkeys(typed_schema.names, STRING))


SALES = schema(
    order_number=STRING,
    order_date=DATE,
    sku_id=STRING,
    warehouse_id=STRING,
    customer_type=STRING,
    order_quantity=NUMBER,
    unit_sale_price=NUMBER,
    revenue=MONEY,
)

INVENTORY = schema(
    sku_id=STRING,
    vendor_name=STRING,
    warehouse_id=STRING,
    current_inventory_quantity=NUMBER,
    cost_per_sku=NUMBER,
    total_value=NUMBER,
    units=STRING,
    average_lead_time=NUMBER,
    maximum_lead_time=NUMBER,
    unit_price=NUMBER,
)

SKU_WAREHOUSE_SCHEMA = schema(sku_id=STRING, warehouse_id=STRING)

SKU_WAREHOUSE_WEEK_SCHEMA = schema(
    SKU_WAREHOUSE_SCHEMA, year=INTEGER, month=INTEGER, week=INTEGER
)

WEEKLY_PREDICTION_DATA = schema(
    SKU_WAREHOUSE_WEEK_SCHEMA,
    lag_1=NUMBER,
    lag_2=NUMBER,
    lag_7=NUMBER,
    rolling_avg_3_weeks=NUMBER,
    cumulative_sum=NUMBER,
)

WEEKLY_PREDICTED_DATA = schema(sku_id=STRING, predicted_quantity=NUMBER)

ABC_XYZ = schema(sku_id=STRING, abc_category=STRING, xyz_category=STRING)

# The five tables of the planning database.
DATABASE_TABLES = {
    "sales": SALES,
    "inventory": INVENTORY,
    "weekly_prediction_data": WEEKLY_PREDICTION_DATA,
    "weekly_predicted_data": WEEKLY_PREDICTED_DATA,
    "abc_xyz_table": ABC_XYZ,
}

# Lineage columns of an exported row: its ID, source file and export time.
INGEST_METADATA = schema(row_id=LONG, file_name=STRING, exported_at=TIMESTAMP)

# A row rejected during ingestion; ``content`` holds the raw record.
QUARANTINE = schema(file_name=STRING, row_id=LONG, reason=STRING, content=STRING)

# The input tables in a data directory, each stored as ``<name>.parquet``.
INPUT_TABLES = {
    "order_lines": SALES,
    "inventory": INVENTORY,
    "order_export": schema(
        INGEST_METADATA, to_string_schema(SALES), unnamed_8=STRING, unnamed_9=STRING
    ),
    "inventory_export": schema(INGEST_METADATA, to_string_schema(INVENTORY)),
    "prediction_export": schema(
        INGEST_METADATA, to_string_schema(WEEKLY_PREDICTION_DATA)
    ),
    "bucket_objects": schema(object_key=STRING, last_modified=TIMESTAMP, body=STRING),
    "sku_names": schema(sku_id=STRING, sku_name=STRING),
    "warehouses": schema(
        warehouse_code=STRING,
        city=STRING,
        province=STRING,
        country=STRING,
        latitude=NUMBER,
        longitude=NUMBER,
    ),
}
