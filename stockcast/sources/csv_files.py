"""Read and write cleaned tables as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_csv, inline, lit
from pyspark.sql.types import StructType

from stockcast import schemas
from stockcast.errors import HeaderError
from stockcast.sources import filesystem
from stockcast.sources.bucket import list_files
from stockcast.sources.csv_blocks import HEADER, read_headers, read_records

# Spreadsheet CSV dialect: quotes are escaped by doubling, whitespace is preserved, and quoted fields may span lines.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}

# Holds the raw text of a record whose field count does not match the header; otherwise null.
CORRUPT_RECORD_COLUMN = "malformed_record"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers and ISO dates, preserving whitespace."""
    rows.write.options(**CSV_OPTIONS).csv(path, header=True)


def write_csv_atomically(rows: DataFrame, path: str) -> None:
    """Write CSV files via a staging directory so that an interrupted run leaves no partial output at ``path``."""
    with filesystem.publishing(rows.sparkSession, path) as staging_path:
        write_csv(rows, staging_path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a cleaned CSV file or directory, splitting large files across tasks. Fail on an invalid header or value.

    If ``schema`` is omitted, Spark infers it, which requires an extra pass with one task per file.
    """
    files_df = list_files(spark, path)
    # With a non-default null marker, an empty field is still null but "" remains an empty string.
    options = {**CSV_OPTIONS, "nullValue": "\0"}
    if schema is None:
        reader = spark.read.options(
            **options, header=True, inferSchema=True, recursiveFileLookup=True
        )
        schema = reader.csv(filesystem.literal(path)).schema
    header = from_csv("header", schemas.to_string_schema(schema).toDDL(), options)
    header_matches = array(*[header[name] for name in schema.names]) == lit(
        schema.names
    )
    mismatched_file = (
        read_headers(files_df).filter(~header_matches).agg(F.min("location")).first()[0]
    )
    if mismatched_file:
        raise HeaderError(
            f"{mismatched_file} does not have the columns {', '.join(schema.names)}"
        )
    records_df = read_records(files_df).filter(col("record_number") > HEADER)
    return records_df.select(
        inline(
            array(from_csv("record", schema.toDDL(), {**options, "mode": "FAILFAST"}))
        )
    )
