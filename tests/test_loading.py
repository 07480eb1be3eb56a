"""Tests for loading and merging CSV exports. The malformed cells are synthetic."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from stockcast import schemas
from stockcast.errors import HeaderError, SchemaMismatchError
from stockcast.jobs import loading
from stockcast.operators.cleaning import SALES_SPEC
from stockcast.sources.csv_files import write_csv_atomically, read_csv
from stockcast.sources.datasets import read_source
from stockcast.sources.table import Table
from tests.comparison import assert_rows_equal
from tests.made_up import (
    PLANNING_HEADER,
    SALES_HEADER,
    STOCK_HEADER,
    make_export_row,
    make_input_df,
    write_files,
)


def test_load_inventory_writes_cleaned_table_and_csv(spark, tmp_path):
    lines = [
        "\ufeff" + STOCK_HEADER,
        'S1,"Nuts, ""Co"" ",W1,7210, 20.13 ," 1,45,137.30 ",Kg,30,48, -  ',
        ",,,,,,,,,",
    ]
    source = write_files(
        tmp_path / "in",
        {"count.csv": "\r\n".join([*lines, "S2,V,W1,5,1,5,Kg,6 weeks,48,2"])},
    )
    table = loading.load_inventory(spark, source, str(tmp_path / "inventory"))

    expected = [
        ("S1", 'Nuts, "Co" ', "W1", 721.0, 20.13, 14514.0, "Kg", 30.0, 48.0, None)
    ]
    assert_rows_equal(read_source(spark, table.path, schemas.INVENTORY), expected)
    assert_rows_equal(
        read_source(
            spark, f"{table.commits()[0].path}/{loading.CLEANED_CSV}", schemas.INVENTORY
        ),
        expected,
    )
    (rejected_row,) = loading.read_quarantine(table).collect()
    assert (
        rejected_row.reason == "bad_number: average_lead_time"
        and "6 weeks" in rejected_row.content
    )


def test_loads_each_sales_file_once(spark, tmp_path):
    header = f"{SALES_HEADER},,"
    target = str(tmp_path / "sales")
    initial_csv = f'{header}\nO1,5-Oct-23,S1,W1,NA,2,1.5,3.005,"a\nnote",\nO2,too,short\n,,,,,,,,,\n'
    source = write_files(tmp_path / "in", {"a.csv": initial_csv, "empty.csv": ""})
    loading.load_sales(spark, source, target)
    assert len(loading.load_sales(spark, source, target).commits()) == 1

    write_files(
        tmp_path / "in", {"later/a.csv": f"{header}\nO3,6-Oct-99,S1,W1,,,,,,\n"}
    )
    table = loading.load_sales(spark, source, target)
    assert_rows_equal(
        table.read().select("order_number", "order_date", "customer_type", "revenue"),
        [
            ("O1", dt.date(2023, 10, 5), "NA", Decimal("3.01")),
            ("O3", dt.date(1999, 10, 6), None, None),
            (None,) * 4,
        ],
    )
    assert_rows_equal(
        loading.read_quarantine(table).select("reason", "content"),
        [("wrong_field_count", "O2,too,short")],
    )


def make_orders_csv(*order_numbers, quantity=1):
    return (
        "\n".join(
            [
                SALES_HEADER,
                *[f"{number},,S1,W1,,{quantity},," for number in order_numbers],
            ]
        )
        + "\n"
    )


def assert_accepted_or_quarantined(table, expected_count):
    """Assert that every record is either accepted or quarantined and has a unique row ID."""
    row_ids = [
        row.row_id
        for df in (table.read(), loading.read_quarantine(table))
        for row in df.collect()
    ]
    assert len(row_ids) == len(set(row_ids)) == expected_count


def test_loads_new_export_with_reused_file_name(spark, tmp_path):
    for text in (make_orders_csv("O1"), make_orders_csv("O2", "O3")):
        source = write_files(tmp_path / "in", {"mémo 1+1.csv": text})
        os.utime(f"{source}/mémo 1+1.csv", (1e9, 1e9))
        table = loading.load_sales(spark, source, str(tmp_path / "sales"))
    assert_rows_equal(table.read().select("order_number"), [("O1",), ("O2",), ("O3",)])
    assert_accepted_or_quarantined(table, 3)


def test_repeated_header_is_treated_as_data_row(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {
            "a.csv": make_orders_csv("O1") + make_orders_csv("O2"),
            "b.csv": make_orders_csv("O3"),
        },
    )
    table = loading.load_sales(spark, source, str(tmp_path / "sales"))
    assert_rows_equal(
        loading.read_quarantine(table).select("reason"), [("bad_date: order_date",)]
    )
    assert_accepted_or_quarantined(table, 4)


def test_merge_breaks_mtime_ties_by_file_name(spark, tmp_path):
    files = {
        "a.csv": make_orders_csv("O2", "O3", "O1", quantity=111),
        "b.csv": make_orders_csv("O1", quantity=222),
    }
    source = write_files(tmp_path / "in", files)
    for name in files:
        os.utime(f"{source}/{name}", (1e9, 1e9))
    table = loading.merge_files(spark, source, str(tmp_path / "sales"), SALES_SPEC)
    assert_rows_equal(
        table.read().select("order_number", "order_quantity"),
        [("O1", 222.0), ("O2", 111.0), ("O3", 111.0)],
    )
    assert_rows_equal(
        loading.read_file_ledger(table).select("accepted_rows"), [(3,), (1,)]
    )
    assert_accepted_or_quarantined(table, 3)


def test_rerun_does_not_read_already_loaded_files(spark, tmp_path):
    def write_with_fixed_mtime(text):
        write_files(tmp_path / "in", {"a.csv": text})
        os.utime(tmp_path / "in/a.csv", (1e9, 1e9))

    write_with_fixed_mtime(make_orders_csv("O1"))
    loading.load_sales(spark, str(tmp_path / "in"), str(tmp_path / "sales"))
    # Keep the same size and mtime, but use an invalid header so the load fails if it rereads the file.
    write_with_fixed_mtime("x" * len(make_orders_csv("O1")))
    source = write_files(tmp_path / "in", {"b.csv": make_orders_csv("O2")})
    assert_accepted_or_quarantined(
        loading.load_sales(spark, source, str(tmp_path / "sales")), 2
    )


def test_read_csv_infers_or_enforces_schema(spark, tmp_path):
    source = write_files(tmp_path, {"a.csv": "day,amount\n2023-10-05,1.5\n"})
    assert_rows_equal(read_csv(spark, source), [(dt.date(2023, 10, 5), 1.5)])
    with pytest.raises(HeaderError):
        read_csv(spark, source, schemas.schema(amount=schemas.NUMBER, day=schemas.DATE))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(
            spark, source, schemas.schema(day=schemas.DATE, amount=schemas.INTEGER)
        ).collect()


def test_empty_files_create_no_commits(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": ""})
    assert not loading.load_sales(spark, source, str(tmp_path / "sales")).commits()


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"a.csv": SALES_HEADER.replace(",revenue", "")}, "lacks"),
        ({"a.csv": f"{SALES_HEADER},Revenue (gross)"}, "collide"),
        (
            {"a.csv": SALES_HEADER, "b.csv": ",".join(reversed(schemas.SALES.names))},
            "header of the other files",
        ),
    ],
)
def test_invalid_headers_fail_load_before_writing(spark, tmp_path, files, message):
    with pytest.raises(HeaderError, match=message):
        loading.load_sales(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "sales")
        )
    assert not (tmp_path / "sales").exists()


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    texts = ["", " a ", "#1", '"', 'a\\"b', "\\", "a,b"]
    texts += ["a\nb", "a\r\nb", "a\rb", "\r", "\t", "a\0b", "NA", "null", None]
    df = make_input_df(
        spark, "sku_names", [{"sku_id": text, "sku_name": text} for text in texts]
    )
    write_csv_atomically(df, str(tmp_path / "names.csv"))
    assert_rows_equal(
        read_source(spark, str(tmp_path / "names.csv"), df.schema), df.collect()
    )


def test_rejects_input_missing_required_columns(spark, small_dir):
    with pytest.raises(SchemaMismatchError, match="order_date"):
        read_source(spark, f"{small_dir}/inventory.parquet", schemas.SALES)


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_sales(spark, str(tmp_path / "nowhere"), str(tmp_path / "sales"))


def test_rejects_prediction_file_with_invalid_cell_until_corrected(spark, tmp_path):
    def make_prediction_csv(week):
        return f"{PLANNING_HEADER}\nS1,W1,2023,10,42,1,1,1,1,1\nS2,W1,2023,10,{week},1,1,1,1,1\n"

    source = write_files(
        tmp_path / "in",
        {"good.csv": make_prediction_csv(41), "bad.csv": make_prediction_csv(41.0)},
    )
    target = str(tmp_path / "plans")
    loading.load_prediction_data(spark, source, target)
    table = loading.load_prediction_data(spark, source, target)
    assert (table.read().count(), len(table.commits())) == (2, 1)
    (rejected_file,) = loading.read_rejected_files(table).collect()
    assert (
        rejected_file.file_name.endswith("bad.csv")
        and rejected_file.reason == "bad_number: week"
    )

    write_files(tmp_path / "in", {"bad.csv": make_prediction_csv(41)})
    table = loading.load_prediction_data(spark, source, target)
    assert table.read().count() == 4 and loading.read_rejected_files(table).isEmpty()


def test_merge_is_idempotent_and_late_data_does_not_overwrite_newer_rows(
    spark, tmp_path
):
    table = Table.create(
        spark, str(tmp_path / "sales"), schemas.SALES, SALES_SPEC.merge_key
    )
    table.append(
        make_input_df(
            spark,
            "order_lines",
            [{"order_number": "O1", "sku_id": "S1", "order_quantity": 1}] * 2,
        )
    )
    changes = [
        make_export_row(1, day=5, order_number="O1", order_quantity="5"),
        make_export_row(2, day=5, order_quantity="9"),
    ]
    for _ in range(2):
        loading.merge_export(
            make_input_df(spark, "order_export", changes), SALES_SPEC, table
        )
    assert len(table.commits()) == 2

    late_rows = [
        make_export_row(3, order_number="O1", order_quantity="3"),
        make_export_row(4, order_number="O2", order_quantity="4"),
    ]
    loading.merge_export(
        make_input_df(spark, "order_export", late_rows), SALES_SPEC, table
    )
    assert_rows_equal(
        table.read().select("order_number", "order_quantity"),
        [("O1", 5.0), ("O2", 4.0)],
    )
    assert_rows_equal(
        loading.read_quarantine(table).select("row_id", "reason"),
        [(2, "missing: order_number")],
    )
