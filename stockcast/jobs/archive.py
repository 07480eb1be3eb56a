"""Ingest files from a storage bucket: copy them to a landing folder, audit their headers and load their rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    substring_index,
    timestamp_micros,
)

from stockcast import schemas
from stockcast.functions.headers import bind_header
from stockcast.jobs import loading
from stockcast.jobs.exports import FILE_VERSION
from stockcast.operators import cleaning, records
from stockcast.operators.ordering import add_global_row_number
from stockcast.runtime import materialize
from stockcast.sources.bucket import (
    Bucket,
    find_object,
    list_folder,
    list_objects,
    copy_objects,
)
from stockcast.sources.csv_blocks import HEADER, read_headers, read_records
from stockcast.sources.csv_files import CORRUPT_RECORD_COLUMN
from stockcast.sources.table import Table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = schemas.schema(
    object_key=schemas.STRING,
    file_number=schemas.LONG,
    base_name=schemas.STRING,
    size_bytes=schemas.LONG,
    sha256=schemas.STRING,
    landed=schemas.BOOLEAN,
)
RAW_INVENTORY_SCHEMA = schemas.schema(
    schemas.schema(record_number=schemas.LONG),
    schemas.to_string_schema(schemas.INVENTORY),
)
ARCHIVED_SALES_SCHEMA = schemas.schema(
    schemas.schema(object_key=schemas.STRING, record_number=schemas.LONG), schemas.SALES
)


def _filter_csv_objects(objects_df: DataFrame) -> DataFrame:
    return objects_df.filter(col("object_key").endswith(".csv"))


def land_bucket(spark: SparkSession, bucket: Bucket, landing_dir: str) -> DataFrame:
    """Copy every object to ``landing_dir/objects`` under its base name and return the manifest.

    If base names collide, only the object with the greatest key is copied. Collisions are resolved up front
    so that no two tasks write the same file. The manifest is stored in ``landing_dir/manifest``.
    """
    objects_df = list_objects(spark, bucket).withColumn(
        "base_name", substring_index("object_key", "/", -1)
    )
    listing_df, object_count = add_global_row_number(
        objects_df.drop("body", "location"), ["object_key"], "file_number"
    )
    selected_df = (
        listing_df.filter(col("base_name") != "")
        .groupBy("base_name")
        .agg(F.max("object_key").alias("object_key"))
    )
    selected_df = selected_df.select("object_key", lit(True).alias("landed"))
    copy_objects(
        objects_df.join(selected_df, "object_key").withColumnRenamed(
            "base_name", "path"
        ),
        f"{landing_dir}/objects",
    )

    manifest = Table.create(spark, f"{landing_dir}/manifest", MANIFEST_SCHEMA)
    manifest.replace(
        listing_df.join(selected_df, "object_key", "left").fillna({"landed": False})
    )
    log.info("the bucket holds %d objects", object_count)
    return manifest.read()


def land_inventory_file(
    spark: SparkSession, bucket: Bucket, key: str, landing_dir: str
) -> Table:
    """Copy one inventory file to ``landing_dir/objects`` and load it as strings into a table under ``landing_dir/sheets``.

    Blank records are dropped, and records with the wrong field count are quarantined.
    """
    file_name = key.rpartition("/")[2]
    copy_objects(
        find_object(spark, bucket, key).withColumn("path", lit(file_name)),
        f"{landing_dir}/objects",
    )
    landed_df = find_object(spark, f"{landing_dir}/objects", file_name)
    layouts_df = records.file_layouts(read_headers(landed_df), schemas.INVENTORY.names)
    layout = layouts_df.first()
    bind_header(layout.raw_names if layout else [])

    table = Table.create(
        spark,
        f"{landing_dir}/sheets/{file_name.removesuffix('.csv')}",
        RAW_INVENTORY_SCHEMA,
    )
    raw_df = materialize(
        records.bind_columns(read_records(layouts_df), schemas.INVENTORY.names, keep=[])
    )
    malformed_df = raw_df.filter(isnotnull(CORRUPT_RECORD_COLUMN)).select(
        lit(key),
        "record_number",
        lit(cleaning.WRONG_FIELD_COUNT),
        CORRUPT_RECORD_COLUMN,
    )
    table.replace(
        raw_df.filter(isnull(CORRUPT_RECORD_COLUMN) & col("has_text")),
        attach={
            loading.REJECTED: malformed_df.toDF(*schemas.QUARANTINE.names).write.parquet
        },
    )
    return table


def audit_headers(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Check every header field of the bucket's CSV objects against the sales and inventory columns."""
    if isinstance(bucket, str):
        headers_df = read_headers(_filter_csv_objects(list_folder(spark, bucket)))
    else:
        headers_df = records.first_records(_filter_csv_objects(bucket))
    return records.audit_headers(
        headers_df, known=[*schemas.SALES.names, *schemas.INVENTORY.names]
    )


def backfill_sales(
    spark: SparkSession, bucket: str, target: str, prefix: str = "sales"
) -> Table:
    """Load the unprocessed CSV files under ``bucket/prefix``, regardless of column layout.

    A file modified since it was loaded counts as new. A file with a duplicate sales column is rejected entirely,
    and its header is quarantined.
    """
    table = Table.create(spark, target, ARCHIVED_SALES_SCHEMA)
    files_df = _filter_csv_objects(list_folder(spark, bucket, prefix)).withColumn(
        "file_path", col("object_key")
    )
    new_files_df = files_df.join(
        loading.read_processed_files(table), FILE_VERSION.names, "left_anti"
    )
    layouts_df = records.file_layouts(read_headers(new_files_df), schemas.SALES.names)
    records_df = read_records(layouts_df.filter(isnull("colliding")))
    raw_df = records.bind_columns(
        records_df, schemas.SALES.names, keep=["object_key", "modified_at"]
    )
    rejected_df = layouts_df.filter(isnotnull("colliding")).select(
        *["object_key", "modified_at"],
        lit(HEADER).alias("record_number"),
        concat(lit("colliding_header: "), "colliding").alias("reason"),
        col("header").alias("content"),
    )
    combined_df = cleaning.validate_rows(
        raw_df, cleaning.ARCHIVED_SALES_SPEC
    ).unionByName(rejected_df, allowMissingColumns=True)
    metadata_cols = [
        col("record_number"),
        col("object_key"),
        timestamp_micros("modified_at").cast(schemas.TIMESTAMP),
    ]
    validated_df = materialize(
        combined_df.withColumns(dict(zip(schemas.INGEST_METADATA.names, metadata_cols)))
    )
    if not validated_df.isEmpty():
        table.append(
            cleaning.get_valid_rows(validated_df),
            attach=loading.build_commit_attachments(validated_df, layouts_df),
        )
    return table
