"""Tests for landing bucket objects and parsing their CSV records. The malformed files are synthetic."""

import csv
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from stockcast.errors import HeaderError
from stockcast.jobs import archive, loading
from tests.comparison import assert_rows_equal
from tests.made_up import SALES_HEADER, STOCK_HEADER, make_input_df, write_files

OBJECTS = {
    "a/same.csv": "old",
    "b/same.csv": "\ufeffnew\r\n",
    "b/c/_é 1.gz": "x",
    "empty": "",
}


@pytest.fixture(params=["folder", "table"])
def bucket_of(request, spark, tmp_path):
    if request.param == "folder":
        return lambda objects: write_files(tmp_path / "bucket", objects)
    return lambda objects: make_input_df(
        spark,
        "bucket_objects",
        [{"object_key": k, "body": v} for k, v in objects.items()],
    )


def test_landing_keeps_max_key_per_file_name_and_resumes_partial_run(
    spark, bucket_of, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_files(landing_dir / "objects", {"_é 1.gz": "x"})
    manifest_df = archive.land_bucket(spark, bucket_of(OBJECTS), str(landing_dir))
    assert_rows_equal(
        manifest_df.select(
            "object_key", "file_number", "size_bytes", "sha256", "landed"
        ),
        [
            (
                key,
                file_number,
                len(body.encode()),
                hashlib.sha256(body.encode()).hexdigest(),
                key != "a/same.csv",
            )
            for file_number, (key, body) in enumerate(sorted(OBJECTS.items()), start=1)
        ],
    )
    landed_files = {
        file.name: file.read_bytes().decode()
        for file in (landing_dir / "objects").iterdir()
    }
    assert landed_files == {"same.csv": "\ufeffnew\r\n", "_é 1.gz": "x", "empty": ""}


def test_landing_does_not_overwrite_conflicting_file(spark, tmp_path):
    write_files(tmp_path, {"bucket/a.txt": "theirs", "landing/objects/a.txt": "mine"})
    with pytest.raises(PythonException, match="other content"):
        archive.land_bucket(spark, str(tmp_path / "bucket"), str(tmp_path / "landing"))
    assert (tmp_path / "landing/objects/a.txt").read_text() == "mine"


def test_empty_bucket_returns_empty_manifest(spark, bucket_of, tmp_path):
    (tmp_path / "bucket").mkdir()
    assert (
        archive.land_bucket(spark, bucket_of({}), str(tmp_path / "landing")).count()
        == 0
    )


def test_lands_inventory_file_and_quarantines_short_records(spark, bucket_of, tmp_path):
    text = 'Units (Nos/Kg),Note,SKU ID\nKg,"a\nb", S1\nshort\n\n,,\nNos,,S2\n,x,'
    bucket = bucket_of({"stock/[new] count.csv": text})
    table = archive.land_inventory_file(
        spark, bucket, "stock/[new] count.csv", str(tmp_path / "landing")
    )
    assert_rows_equal(
        table.read().select("record_number", "sku_id", "units", "unit_price"),
        [(1, " S1", "Kg", None), (4, "S2", "Nos", None), (5, None, None, None)],
    )
    assert_rows_equal(
        loading.read_quarantine(table),
        [("stock/[new] count.csv", 2, "wrong_field_count", "short")],
    )


def test_missing_inventory_file_or_ambiguous_header_raises(spark, bucket_of, tmp_path):
    bucket = bucket_of({"count.csv": f"{STOCK_HEADER},Unit Price (gross)\n"})
    with pytest.raises(FileNotFoundError, match="Count.csv"):
        archive.land_inventory_file(
            spark, bucket, "Count.csv", str(tmp_path / "landing")
        )
    with pytest.raises(HeaderError, match="unit_price"):
        archive.land_inventory_file(
            spark, bucket, "count.csv", str(tmp_path / "landing")
        )


def test_header_audit_reports_column_status(spark, bucket_of):
    bucket = bucket_of(
        {
            "a.csv": '\ufeff\r\n"Sku Id",,x (1),X,"two\nlines"\r\n1,2',
            "b.csv": "\n",
            "c.txt": "d",
        }
    )
    assert_rows_equal(
        archive.audit_headers(spark, bucket).select("position", "clean_name", "status"),
        [
            (1, "sku_id", "known"),
            (2, "", "unnamed"),
            (3, "x", "collision"),
            (4, "x", "collision"),
        ]
        + [(5, "two\nlines", "unknown")],
    )


def test_backfill_loads_each_object_once_and_records_rejection_reasons(spark, tmp_path):
    files = {
        "sales/a.csv": "sku_id,order_date\nS1,2020-01-02\nS2,soon",
        "sales/b/c.csv": "revenue,Revenue\n1,2",
    }
    bucket = write_files(tmp_path / "bucket", files)
    target = str(tmp_path / "sales")
    archive.backfill_sales(spark, bucket, target)
    write_files(
        tmp_path / "bucket", {"sales/d.csv": "Sku Id\nS3", "stock/e.csv": "sku_id\nS4"}
    )
    table = archive.backfill_sales(spark, bucket, target)
    assert_rows_equal(
        table.read().select("object_key", "sku_id"),
        [("sales/a.csv", "S1"), ("sales/d.csv", "S3")],
    )
    assert_rows_equal(
        loading.read_quarantine(table).drop("content"),
        [
            ("sales/a.csv", 2, "bad_date: order_date"),
            ("sales/b/c.csv", 0, "colliding_header: revenue"),
        ],
    )


def test_backfill_reloads_modified_file(spark, tmp_path):
    for order in ("O1", "O22"):
        bucket = write_files(
            tmp_path / "bucket", {"sales/a.csv": f"{SALES_HEADER}\n{order},,,,,,,"}
        )
        table = archive.backfill_sales(spark, bucket, str(tmp_path / "sales"))
    assert_rows_equal(table.read().select("order_number"), [("O1",), ("O22",)])
