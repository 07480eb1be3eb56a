"""Parse raw spreadsheet rows into typed columns and separate valid rows from rejected ones.

An export is a DataFrame of string columns, usually preceded by the ``schemas.INGEST_METADATA`` columns. The
row-level operators are plain projections, so they also work on streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from stockcast import schemas
from stockcast.functions import cells
from stockcast.functions.headers import bind_header, is_unnamed
from stockcast.functions.numbers import null_to_zero, round_half_even
from stockcast.sources.csv_files import CORRUPT_RECORD_COLUMN

# Inventory exports overstate quantities at or above this threshold by a factor of 10.
TENFOLD_THRESHOLD = 100

WRONG_FIELD_COUNT = "wrong_field_count"
REFUSED_FILE = "refused_file"


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns whose header was blank."""
    return df.drop(*filter(is_unnamed, df.columns))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize column names and drop unnamed columns. Raise an error if names collide."""
    named_df = drop_unnamed_columns(df)
    return named_df.toDF(*bind_header(named_df.columns))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which all of the string ``columns`` are null or empty."""
    return df.filter(reduce(operator.or_, [col(name) != "" for name in columns]))


def rescale_stock(stock: DataFrame) -> DataFrame:
    """Divide quantities at or above ``TENFOLD_THRESHOLD`` by 10, then round all quantities to whole units."""
    quantity = col("current_inventory_quantity")
    rescaled = when(quantity >= TENFOLD_THRESHOLD, quantity / 10).otherwise(quantity)
    return stock.withColumn("current_inventory_quantity", round_half_even(rescaled))


def revalue_stock(stock: DataFrame) -> DataFrame:
    """Recompute ``total_value`` as quantity times cost in whole currency units, or 0 if either is null."""
    value = null_to_zero("current_inventory_quantity") * null_to_zero("cost_per_sku")
    return stock.withColumn("total_value", round_half_even(value))


@dataclass(frozen=True)
class ExportSpec:
    """The schema, parsing rules for non-string columns, and load policy of one export type."""

    schema: StructType
    rules: Mapping[str, cells.CellRule]
    # Upsert key: a row replaces an earlier row with the same values in these columns.
    merge_key: tuple[str, ...] = ()
    drops_blank_rows: bool = False
    # Whether a single invalid cell rejects the whole file.
    whole_files: bool = False
    corrections: tuple[Callable[[DataFrame], DataFrame], ...] = ()


SALES_SPEC = ExportSpec(
    schemas.SALES,
    rules={
        "order_date": cells.SHORT_DATE,
        "order_quantity": cells.NUMBER,
        "unit_sale_price": cells.NUMBER,
        "revenue": cells.MONEY,
    },
    merge_key=("order_number", "sku_id"),
)

ARCHIVED_SALES_SPEC = replace(
    SALES_SPEC, rules={**SALES_SPEC.rules, "order_date": cells.ANY_DATE}
)

INVENTORY_SPEC = ExportSpec(
    schemas.INVENTORY,
    rules={
        "current_inventory_quantity": cells.NUMBER,
        "cost_per_sku": cells.AMOUNT,
        "total_value": cells.AMOUNT,
        "average_lead_time": cells.NUMBER,
        "maximum_lead_time": cells.NUMBER,
        "unit_price": cells.AMOUNT,
    },
    merge_key=schemas.SKU_WAREHOUSE_KEYS,
    drops_blank_rows=True,
    corrections=(rescale_stock, revalue_stock),
)

PLANNING_SPEC = ExportSpec(
    schemas.WEEKLY_PREDICTION_DATA,
    rules={
        **dict.fromkeys(["year", "month", "week"], cells.WHOLE_NUMBER),
        **dict.fromkeys(
            ["lag_1", "lag_2", "lag_7", "rolling_avg_3_weeks", "cumulative_sum"],
            cells.NUMBER,
        ),
    },
    whole_files=True,
)


def validate_rows(df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Parse and validate an export. Rejected rows get a ``reason`` and their raw ``content``; valid rows get nulls."""
    columns = spec.schema.names
    if CORRUPT_RECORD_COLUMN not in df.columns:
        df = df.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast(schemas.STRING))
    if spec.drops_blank_rows:
        df = drop_blank_rows(df, columns)
    parsed = {name: f"parsed_{name}" for name in spec.rules}
    df = df.withColumns(
        {parsed[name]: rule.value(col(name)) for name, rule in spec.rules.items()}
    )
    failures = [
        when(rule.fails(col(name), col(parsed[name])), f"{rule.reason}: {name}")
        for name, rule in spec.rules.items()
    ]
    df = df.withColumn(
        "reason",
        coalesce(when(isnotnull(CORRUPT_RECORD_COLUMN), WRONG_FIELD_COUNT), *failures),
    )
    if spec.whole_files:
        df = _reject_invalid_files(df)

    values = {
        name: col(parsed[name]) if name in parsed else cells.blank_to_null(col(name))
        for name in columns
    }
    content = when(
        isnotnull("reason"), coalesce(CORRUPT_RECORD_COLUMN, to_json(struct(*columns)))
    )
    typed_df = df.withColumns({**values, "content": content}).drop(
        CORRUPT_RECORD_COLUMN, *parsed.values()
    )
    for apply_correction in spec.corrections:
        typed_df = apply_correction(typed_df)
    return typed_df


def _reject_invalid_files(df: DataFrame) -> DataFrame:
    invalid_files = (
        df.filter(isnotnull("reason"))
        .select("file_name", lit(REFUSED_FILE).alias("verdict"))
        .distinct()
    )
    flagged_df = df.join(invalid_files, "file_name", "left")
    return flagged_df.withColumn("reason", coalesce("reason", "verdict")).select(
        *df.columns
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_rows``."""
    return validated_df.filter(isnull("reason")).drop("reason", "content")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_rows``, with the ``schemas.QUARANTINE`` columns."""
    return validated_df.filter(isnotnull("reason")).select(*schemas.QUARANTINE.names)


def get_first_failure_per_file(validated_df: DataFrame) -> DataFrame:
    """Return each file's first invalid row, ignoring rows rejected only because their file was."""
    failures = (
        get_rejected_rows(validated_df)
        .filter(col("reason") != REFUSED_FILE)
        .groupBy("file_name")
    )
    return failures.agg(
        F.min(struct("row_id", "reason", "content")).alias("first")
    ).select("file_name", "first.*")


def clean_export(df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Parse an export and return its valid rows."""
    return get_valid_rows(validate_rows(df, spec))


def require_non_null(validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark rows from ``validate_rows`` as rejected if any of ``columns`` is null."""
    missing_reason = coalesce(
        *[when(isnull(name), f"missing: {name}") for name in columns]
    )
    row_json = to_json(
        struct(
            *validated_df.drop(
                "reason", "content", *schemas.INGEST_METADATA.names
            ).columns
        )
    )
    return validated_df.withColumns(
        {
            "reason": coalesce("reason", missing_reason),
            "content": coalesce("content", when(missing_reason.isNotNull(), row_json)),
        }
    )


def find_invalid_cells(df: DataFrame, spec: ExportSpec) -> DataFrame:
    """Return one row per cell that fails validation, with its raw value."""
    cell_checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            when(rule.fails(col(name)), rule.reason).alias("reason"),
        )
        for name, rule in spec.rules.items()
    ]
    all_cells = df.select("row_id", "file_name", inline(array(*cell_checks)))
    return all_cells.filter(isnotnull("reason")).select(
        "row_id", "column_name", "file_name", "raw_value", "reason"
    )


def parse_column(df: DataFrame, name: str, rule: cells.CellRule) -> DataFrame:
    """Return each ``row_id`` with a column's raw value and the value parsed by ``rule`` (null if unparseable)."""
    return df.select(
        "row_id", col(name).alias("raw_value"), rule.value(col(name)).alias(name)
    )
