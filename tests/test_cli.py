import pyarrow.parquet as pq
import pytest

from stockcast import schemas
from stockcast.cli import main
from stockcast.sources.datasets import read_source
from tests.comparison import assert_rows_equal
from tests.made_up import (
    STOCK_HEADER,
    make_arrow_table,
    make_weekly_order_lines,
    write_files,
)


def test_merge_inventory_upserts_into_loaded_table(spark, tmp_path):
    target_args = ["--target", str(tmp_path / "inventory")]
    rows_by_command = {
        "load-inventory": "S1,,W1,5,,,,,,\nS2,,W1,6,,,,,,",
        "merge-inventory": "S1,,W1,7,,,,,,",
    }
    for command, rows in rows_by_command.items():
        source = write_files(
            tmp_path / command, {"count.csv": f"{STOCK_HEADER}\n{rows}"}
        )
        assert main([command, "--source", source, *target_args]) == 0
    inventory_df = read_source(spark, target_args[1], schemas.INVENTORY)
    assert_rows_equal(
        inventory_df.select("sku_id", "current_inventory_quantity"),
        [("S1", 7.0), ("S2", 6.0)],
    )


def test_watch_processes_available_files(spark, tmp_path):
    pq.write_to_dataset(
        make_arrow_table("order_lines", make_weekly_order_lines("S1", [1, 1, 1, 9])),
        tmp_path / "in",
    )
    assert (
        main(
            [
                "watch",
                "--job",
                "spikes",
                "--source",
                str(tmp_path / "in"),
                "--target",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        read_source(spark, str(tmp_path / "out"), schemas.schema(ratio=schemas.NUMBER)),
        [(9.0,)],
    )


def test_query_does_not_overwrite_existing_output(spark, small_dir, tmp_path, caplog):
    command = [
        "query",
        "--name",
        "weekday_profile",
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert (main(command), main(command)) == (0, 1)
    assert "already exists" in caplog.text
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_forecast_rejects_missing_week_and_invalid_period(spark, caplog):
    command = "forecast --sales s --inventory i --output o --year 2023 --month 10 --period".split()
    assert main([*command, "week"]) == 1
    assert "needs a week" in caplog.text
    with pytest.raises(SystemExit):
        main([*command, "day"])
