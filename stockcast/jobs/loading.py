"""Load exports into typed tables.

Processed files are recorded in the same commit as their rows, so loads are idempotent: rerunning after
an interruption or after new files arrive never loads a file twice. Files are identified by name, size
and modification time, so a new export that reuses an old name is still loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, struct

from stockcast import schemas
from stockcast.jobs.exports import FILE_VERSION, Export, read_export
from stockcast.operators import changes, cleaning
from stockcast.operators.cleaning import (
    PLANNING_SPEC,
    SALES_SPEC,
    INVENTORY_SPEC,
    ExportSpec,
)
from stockcast.runtime import materialize, materialize_as_parquet
from stockcast.sources import filesystem
from stockcast.sources.csv_files import write_csv
from stockcast.sources.table import Table

log = logging.getLogger(__name__)

# Names of the commit attachments written by a load.
REJECTED = "rejected"
REFUSALS = "refusals"
FILES = "files"
SOURCES = "sources"
MERGED = "merged"
CLEANED_CSV = "cleaned.csv"

FILE_LEDGER_SCHEMA = schemas.schema(
    file_name=schemas.STRING,
    exported_at=schemas.TIMESTAMP,
    first_row=schemas.LONG,
    last_row=schemas.LONG,
    accepted_rows=schemas.LONG,
    rejected_rows=schemas.LONG,
)


def read_quarantine(table: Table) -> DataFrame:
    """Return the table's quarantined rows with their rejection reasons."""
    return table.attachment(REJECTED, schemas.QUARANTINE)


def read_file_ledger(table: Table) -> DataFrame:
    """Return the table's processed files with their accepted and rejected row counts."""
    return table.attachment(FILES, FILE_LEDGER_SCHEMA)


def read_processed_files(table: Table) -> DataFrame:
    """Return the ``FILE_VERSION`` of every CSV file processed for the table."""
    return table.attachment(SOURCES, FILE_VERSION)


def read_rejected_files(table: Table) -> DataFrame:
    """Return the first invalid row of each rejected file that has not since been corrected and loaded."""
    rejected_df = table.attachment(REFUSALS, schemas.QUARANTINE)
    loaded_df = read_file_ledger(table).filter("accepted_rows > 0")
    is_corrected = (rejected_df.file_name == loaded_df.file_name) & (
        rejected_df.row_id <= loaded_df.last_row
    )
    return rejected_df.join(loaded_df, is_corrected, "left_anti")


def validate_new_files(
    export_df: DataFrame,
    spec: ExportSpec,
    ledger_df: DataFrame,
    required: Sequence[str] = (),
) -> DataFrame:
    """Run ``cleaning.validate_rows`` on rows not covered by ``ledger_df``, materializing the result for multiple writes.

    A row counts as processed only if its file name, export time and row ID all match one ledger entry. Rows with
    a null in a ``required`` column are also rejected. A rejected file counts as new once corrected.
    """
    ledger_df = ledger_df.select(struct("*").alias("seen"))
    is_processed = (
        (col("file_name") == col("seen.file_name"))
        & col("exported_at").eqNullSafe(col("seen.exported_at"))
        & col("row_id").between(col("seen.first_row"), col("seen.last_row"))
    )
    loaded_df = (
        ledger_df.filter("seen.accepted_rows > 0") if spec.whole_files else ledger_df
    )
    new_rows_df = export_df.join(loaded_df, is_processed, "left_anti")
    if spec.whole_files:
        # Materialize first because file-level validation takes two passes over the rows.
        validated_df = cleaning.validate_rows(materialize_as_parquet(new_rows_df), spec)
        validated_df = validated_df.join(
            ledger_df, is_processed & isnotnull("reason"), "left_anti"
        )
    else:
        validated_df = cleaning.validate_rows(new_rows_df, spec)
    return materialize_as_parquet(
        cleaning.require_non_null(validated_df, required) if required else validated_df
    )


def build_load_metadata(
    validated_df: DataFrame, files_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the metadata stored with a load: quarantined rows, ledger entries and, if given, source file versions."""
    ledger_df = validated_df.groupBy("file_name", "exported_at").agg(
        F.min("row_id").alias("first_row"),
        F.max("row_id").alias("last_row"),
        count_if(isnull("reason")).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
    )
    metadata = {REJECTED: cleaning.get_rejected_rows(validated_df), FILES: ledger_df}
    return (
        metadata
        if files_df is None
        else {**metadata, SOURCES: files_df.select(FILE_VERSION.names)}
    )


def build_commit_attachments(
    validated_df: DataFrame, files_df: DataFrame | None = None
) -> dict[str, Callable[[str], None]]:
    """Return Parquet writers that attach the output of ``build_load_metadata`` to a commit."""
    return {
        name: df.write.parquet
        for name, df in build_load_metadata(validated_df, files_df).items()
    }


def append_export(
    export_df: DataFrame,
    spec: ExportSpec,
    table: Table,
    files_df: DataFrame | None = None,
    cleaned_csv: bool = False,
) -> None:
    """Atomically append the valid rows from the export's new files and quarantine the rest.

    With ``cleaned_csv``, the commit also includes the valid rows as CSV.
    """
    validated_df = validate_new_files(export_df, spec, read_file_ledger(table))
    if validated_df.isEmpty():
        log.info("%s: no new files", table.path)
        return
    valid_df = cleaning.get_valid_rows(validated_df)
    attachments = build_commit_attachments(validated_df, files_df)
    if cleaned_csv:
        attachments[CLEANED_CSV] = partial(
            write_csv, valid_df.select(*spec.schema.names)
        )
    if spec.whole_files:
        attachments[REFUSALS] = cleaning.get_first_failure_per_file(
            validated_df
        ).write.parquet
    table.append(valid_df, attach=attachments)


def merge_export(
    export_df: DataFrame,
    spec: ExportSpec,
    table: Table,
    files_df: DataFrame | None = None,
) -> None:
    """Upsert the latest row for each merge key into the table.

    Only new files are processed. Ingest metadata is stored for each merged row, so a late-arriving
    file cannot overwrite newer data. If the table has an ``action`` column, it records whether each row
    was ``inserted`` or ``updated``.
    """
    merge_keys = list(spec.merge_key)
    validated_df = validate_new_files(
        export_df, spec, read_file_ledger(table), required=merge_keys
    )
    if validated_df.isEmpty():
        log.info("%s: no new files", table.path)
        return
    history_schema = schemas.schema(
        schemas.INGEST_METADATA,
        **{key: spec.schema[key].dataType for key in merge_keys},
    )
    history_df = table.attachment(MERGED, history_schema).withColumn(
        "applied", lit(True)
    )
    candidates_df = cleaning.get_valid_rows(validated_df).unionByName(
        history_df, allowMissingColumns=True
    )
    latest_df = materialize(
        changes.latest(candidates_df, merge_keys).filter(isnull("applied"))
    )
    upserts_df = (
        changes.with_merge_action(latest_df, table.read(), merge_keys)
        if "action" in table.schema.names
        else latest_df
    )
    table.upsert(
        upserts_df,
        attach={
            **build_commit_attachments(validated_df, files_df),
            MERGED: latest_df.select(*history_schema.names).write.parquet,
        },
    )


def _open_target(spark: SparkSession, target: str, spec: ExportSpec) -> Table:
    """Open or create the target table. New tables include ingest metadata; existing ones may have only the spec's columns."""
    if (
        Table.exists(spark, target)
        and (table := Table.open(spark, target)).schema == spec.schema
    ):
        return table
    return Table.create(
        spark,
        target,
        schemas.schema(schemas.INGEST_METADATA, spec.schema),
        spec.merge_key,
    )


def read_new_files(
    spark: SparkSession, source: str, target: str, spec: ExportSpec
) -> Export:
    """Read the files at ``source``, skipping those already processed for the table at ``target``, if it exists."""
    processed_df = (
        read_processed_files(Table.open(spark, target))
        if Table.exists(spark, target)
        else None
    )
    return read_export(spark, source, spec.schema.names, processed_df)


def _load_files(
    spark: SparkSession, source: str, target: str, spec: ExportSpec, cleaned_csv: bool
) -> Table:
    export_df, files_df = read_new_files(spark, source, target, spec)
    table = _open_target(spark, target, spec)
    append_export(export_df, spec, table, files_df, cleaned_csv)
    return table


def merge_files(
    spark: SparkSession, source: str, target: str, spec: ExportSpec
) -> Table:
    """Upsert the sales or inventory exports at ``source`` into the table at ``target`` using ``merge_export``."""
    export_df, files_df = read_new_files(spark, source, target, spec)
    table = _open_target(spark, target, spec)
    merge_export(export_df, spec, table, files_df)
    return table


def load_inventory(spark: SparkSession, source: str, target: str) -> Table:
    """Clean the inventory exports at ``source``, append them to the table at ``target`` and attach a CSV copy."""
    return _load_files(spark, source, target, INVENTORY_SPEC, cleaned_csv=True)


def load_sales(spark: SparkSession, source: str, target: str) -> Table:
    """Clean the sales exports at ``source``, append them to the table at ``target`` and attach a CSV copy."""
    return _load_files(spark, source, target, SALES_SPEC, cleaned_csv=True)


def load_prediction_data(spark: SparkSession, source: str, target: str) -> Table:
    """Load planning feature files, rejecting any file that contains an invalid row. See ``read_rejected_files``."""
    return _load_files(spark, source, target, PLANNING_SPEC, cleaned_csv=False)


def report_failing_cells(
    exports: Mapping[str, tuple[DataFrame, ExportSpec]], output_path: str
) -> DataFrame:
    """Write all cells that fail validation to ``output_path``, partitioned by ``source``, and return them."""
    per_source_dfs = [
        cleaning.find_invalid_cells(export_df, spec).select(
            lit(source).alias("source"), "*"
        )
        for source, (export_df, spec) in exports.items()
    ]
    invalid_df = reduce(DataFrame.union, per_source_dfs)
    with filesystem.publishing(invalid_df.sparkSession, output_path) as staging_path:
        invalid_df.write.partitionBy("source").parquet(staging_path)
    return (
        invalid_df.sparkSession.read.schema(invalid_df.schema)
        .parquet(output_path)
        .select(*invalid_df.columns)
    )
