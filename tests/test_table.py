"""Writes to tables and published outputs are atomic, and each commit label is applied only once."""

import pytest

from stockcast import schemas
from stockcast.errors import SchemaMismatchError
from stockcast.sources import filesystem
from stockcast.sources import table as table_module
from stockcast.sources.table import Table
from tests.comparison import assert_rows_equal

PRICES_SCHEMA = schemas.schema(sku=schemas.STRING, price=schemas.INTEGER)


@pytest.fixture
def prices(spark, tmp_path):
    return Table.create(spark, str(tmp_path / "prices"), PRICES_SCHEMA, keys=["sku"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), PRICES_SCHEMA).coalesce(
        2
    )


def fail(path):
    raise RuntimeError("stopped")


def test_new_table_is_empty_with_declared_schema(prices):
    assert prices.read().schema == PRICES_SCHEMA
    assert prices.read().count() == 0


def test_append_keeps_duplicates_but_is_idempotent_per_label(prices, rows):
    prices.append(rows(("a", 1), ("a", 1)), "first")
    prices.append(rows(("b", 2)), "first")
    prices.append(rows(("a", 1)))
    assert_rows_equal(prices.read(), [("a", 1)] * 3)


def test_upsert_replaces_all_rows_for_matching_keys_only(prices, rows):
    prices.append(rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("gone", 5)))
    prices.upsert(rows(("a", 6), ("c", 7)))
    prices.upsert(rows(("c", None)), delete=rows(("gone", 0), ("c", 0)))
    prices.append(rows(("a", 8)))
    assert_rows_equal(
        prices.read(), [("a", 6), ("a", 8), ("b", 3), ("b", 3), (None, 4), ("c", None)]
    )
    assert_rows_equal(
        prices.read(matching=rows(("a", 0)).select("sku")), [("a", 6), ("a", 8)]
    )


def test_repeated_upserts_trigger_compaction(prices, rows, monkeypatch):
    monkeypatch.setattr(table_module, "UPSERTS_BEFORE_REWRITE", 2)
    for price, sku in enumerate("abac"):
        prices.upsert(rows((sku, price)), f"change.{price}")
    assert [commit.kind for commit in prices.commits()] == [
        "upsert",
        "upsert",
        "compact",
        "upsert",
        "upsert",
    ]
    assert prices.has("change.0")
    assert_rows_equal(prices.read(), [("a", 2), ("b", 1), ("c", 3)])


@pytest.fixture
def bucketed(spark, rows, tmp_path):
    table = Table.create(
        spark, str(tmp_path / "bucketed"), PRICES_SCHEMA, keys=["sku"], series=["sku"]
    )
    table.append(rows(*[(f"s{i}", i) for i in range(40)]))
    return table


def extract_bucket_ids(paths):
    return {path.partition("_bucket=")[2].partition("/")[0] for path in paths}


def test_single_series_lookup_scans_one_bucket(spark, bucketed, rows):
    bucketed.upsert(rows(("s1", 100), ("s2", 200), ("s3", 300)))
    matched_df = Table.open(spark, bucketed.path).read(
        matching=rows(("s1", 0)).select("sku")
    )
    assert_rows_equal(matched_df, [("s1", 100)])
    assert len(extract_bucket_ids(matched_df.inputFiles())) == 1
    assert len(extract_bucket_ids(bucketed.read().inputFiles())) == bucketed.buckets > 1


def test_only_frequently_updated_bucket_is_compacted(bucketed, rows, monkeypatch):
    monkeypatch.setattr(table_module, "UPSERTS_BEFORE_REWRITE", 2)
    for price in (100, 200, 300):
        bucketed.upsert(rows(("s0", price)))
    assert_rows_equal(bucketed.read(), [(f"s{i}", i or 300) for i in range(40)])
    superseded = bucketed.superseded_folders()
    assert (len(superseded), len(extract_bucket_ids(superseded))) == (3, 1)
    assert not any(
        folder in file for folder in superseded for file in bucketed.read().inputFiles()
    )


def test_fully_deleted_bucket_stays_empty_after_compaction(bucketed, rows, monkeypatch):
    monkeypatch.setattr(table_module, "UPSERTS_BEFORE_REWRITE", 1)
    bucketed.upsert(rows(), delete=bucketed.read())
    bucketed.upsert(rows(("new", 1)))
    assert_rows_equal(bucketed.read(), [("new", 1)])
    assert len(bucketed.read().inputFiles()) == 1


def test_failed_commit_leaves_table_unchanged(prices, rows):
    prices.append(rows(("a", 1)))
    with pytest.raises(RuntimeError, match="stopped"):
        prices.replace(rows(("b", 2)), "second", attach={"extra": fail})
    assert_rows_equal(prices.read(), [("a", 1)])
    prices.replace(rows(("b", 2)), "second")
    assert_rows_equal(prices.read(), [("b", 2)])


def test_orphaned_staging_files_are_neither_read_nor_deleted(spark, prices, rows):
    staging_path = f"{prices.path}/_draft-left/0000000001-append-x/rows"
    rows(("ghost", 1)).write.parquet(staging_path)
    prices.append(rows(("a", 1)))
    assert_rows_equal(prices.read(), [("a", 1)])
    assert filesystem.exists(spark, staging_path)


def test_create_rejects_mismatched_table_definition(spark, prices):
    assert Table.create(spark, prices.path, PRICES_SCHEMA, ["sku"]) == prices
    with pytest.raises(SchemaMismatchError):
        Table.create(spark, prices.path, schemas.ABC_XYZ)


def test_create_rejects_directory_with_non_table_data(spark, rows, tmp_path):
    rows(("a", 1)).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(SchemaMismatchError, match="not a table"):
        Table.create(spark, str(tmp_path / "plain"), PRICES_SCHEMA)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    filesystem.write_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        filesystem.write_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "première"
