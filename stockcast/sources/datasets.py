"""Read stored datasets using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stockcast import schemas
from stockcast.errors import SchemaMismatchError
from stockcast.functions.numbers import finite_or_null
from stockcast.sources import filesystem
from stockcast.sources.csv_files import read_csv
from stockcast.sources.table import Table


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity in double columns with null, so that missing values have a single representation."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, cast them to its types and replace non-finite values with null."""
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SchemaMismatchError(
            f"the input lacks the columns: {', '.join(missing_columns)}"
        )
    return nullify_non_finite(
        df.select(*[col(field.name).cast(field.dataType) for field in schema])
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a Parquet input table from ``data_dir``; see ``schemas.INPUT_TABLES``."""
    df = spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return nullify_non_finite(df)


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` as cleaned CSV (``.csv`` suffix), a ``Table`` or plain Parquet, and conform it to ``schema``."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no input at {path}")
    if path.rstrip("/").endswith(".csv"):
        df = read_csv(spark, path, schema)
    elif Table.exists(spark, path):
        df = Table.open(spark, path).read()
    else:
        df = spark.read.parquet(filesystem.literal(path))
    return conform_to_schema(df, schema)


def load_sales_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``order_lines`` and ``inventory`` tables from ``data_dir``."""
    return load(spark, data_dir, "order_lines"), load(spark, data_dir, "inventory")
