"""Every streaming job matches its batch result after crash recovery, with files arriving in reverse order."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockcast.jobs.loading import read_quarantine
from stockcast.plans import streams_sql
from stockcast.plans.calendar import AS_OF_DATE, NEXT_WEEK
from stockcast.schemas import INPUT_TABLES
from stockcast.sources.datasets import load
from stockcast.sources.streams import replay, read_parquet_stream
from stockcast.sources.table import Table
from stockcast.streaming import demand, sales, stock
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    make_arrow_table,
    make_export_row,
    make_input_df,
    make_weekly_order_lines,
)


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, input_dir, table_name):
        self.spark = spark
        self.folder = input_dir
        self.table_name = table_name
        input_dir.mkdir()

    def drop(self, rows):
        pq.write_table(
            make_arrow_table(self.table_name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self):
        return read_parquet_stream(
            self.spark, str(self.folder), INPUT_TABLES[self.table_name]
        )


def features(stream, target, inventory):
    return demand.track_features(stream, NEXT_WEEK, target)


def depletion(stream, target, inventory):
    return stock.track_depletion(stream, inventory, AS_OF_DATE, target)


def plain(start_job):
    return lambda stream, target, inventory: start_job(stream, target)


@pytest.mark.parametrize(
    ("source", "start", "result", "sql"),
    [
        (
            "order_export",
            plain(sales.ingest),
            sales.file_totals,
            streams_sql.STREAM_SALES_INGEST,
        ),
        (
            "order_export",
            plain(sales.deduplicate),
            Table.read,
            streams_sql.STREAM_SALES_DEDUP,
        ),
        (
            "order_export",
            plain(sales.close_days),
            Table.read,
            streams_sql.STREAM_DAILY_CLOSE,
        ),
        ("order_export", depletion, Table.read, streams_sql.STREAM_STOCK_DEPLETION),
        (
            "inventory_export",
            plain(stock.track_counts),
            Table.read,
            streams_sql.STREAM_LATEST_STOCK,
        ),
        (
            "order_lines",
            plain(demand.track_weekly_sales),
            Table.read,
            streams_sql.STREAM_WEEKLY_SKU_SALES,
        ),
        ("order_lines", features, Table.read, streams_sql.STREAM_NEXT_WEEK_FEATURES),
        (
            "order_lines",
            plain(demand.track_spikes),
            Table.read,
            streams_sql.STREAM_DEMAND_SPIKES,
        ),
    ],
    ids=[
        "ingest",
        "dedup",
        "close",
        "depletion",
        "counts",
        "weekly",
        "features",
        "spikes",
    ],
)
def test_processing_is_exactly_once_on_crash_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, source, start, result, sql
):
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()
    file_source = FileStreamSource(spark, tmp_path / "inbox", source)
    inventory_df = load(spark, awkward_dir, "inventory")
    target = str(tmp_path / "table")
    original_commit = Table._commit

    def commit_and_crash(table, *args):
        original_commit(table, *args)
        raise RuntimeError("crashed")

    file_source.drop(rows[len(rows) // 2 :])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Table, "_commit", commit_and_crash)
        start(file_source.stream(), target, inventory_df).wait()
    file_source.drop(rows[: len(rows) // 2])
    assert_matches_sql(
        result(start(file_source.stream(), target, inventory_df).wait()),
        sql,
        awkward_dir,
    )


def test_late_order_line_retracts_spike_alert(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_lines")
    file_source.drop(make_weekly_order_lines("S1", [1, 2, 3, 8]))
    job = demand.track_spikes(
        file_source.stream(), str(tmp_path / "alerts"), interval="100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        assert_rows_equal(
            job.table.read().select("quantity", "baseline", "ratio"), [(8.0, 2.0, 4.0)]
        )
    finally:
        job.stop()
    file_source.drop(make_weekly_order_lines("S1", [2]))
    assert (
        demand.track_spikes(file_source.stream(), str(tmp_path / "alerts"))
        .wait()
        .read()
        .isEmpty()
    )


def test_lines_over_a_week_late_are_routed_to_late_lines_table(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_export")
    file_source.drop(
        [
            make_export_row(1, day=7, order_date="2-Oct-23"),
            make_export_row(2, day=8, order_date="2-Oct-23"),
        ]
    )
    daily_close_table = sales.close_days(
        file_source.stream(), str(tmp_path / "books")
    ).wait()
    assert_rows_equal(
        Table.open(spark, f"{daily_close_table.path}/late_lines")
        .read()
        .select("row_id", "delay_days"),
        [(2, 8)],
    )


def test_late_lines_write_failure_stops_all_queries(spark, tmp_path, monkeypatch):
    def failing_append(*args):
        raise RuntimeError("no room")

    monkeypatch.setattr(Table, "append", failing_append)
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_export")
    file_source.drop([make_export_row(1, day=8, order_date="2-Oct-23")])
    job = sales.close_days(
        file_source.stream(), str(tmp_path / "books"), interval="100 milliseconds"
    )
    with pytest.raises(StreamingQueryException, match="no room"):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_duplicate_rejected_rows_are_all_quarantined(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_export")
    # The unparseable quantity is synthetic test data.
    file_source.drop(
        [
            make_export_row(1, order_quantity="many"),
            make_export_row(2, order_quantity="many"),
            make_export_row(3),
        ]
    )
    table = sales.deduplicate(file_source.stream(), str(tmp_path / "sales")).wait()
    assert_rows_equal(read_quarantine(table).select("row_id"), [(1,), (2,)])
    assert table.read().count() == 1


def test_replay_produces_requested_number_of_micro_batches(spark, small_dir, tmp_path):
    stream = replay(
        spark,
        f"{small_dir}/order_export.parquet",
        INPUT_TABLES["order_export"],
        batches=3,
    )
    assert len(sales.ingest(stream, str(tmp_path)).wait().commits()) == 3


def await_table_rows(job):
    """Wait for the stream to catch up, assert that it has no stateful operators, and return the table's rows."""
    table = job.wait()
    assert not job.queries[0].lastProgress.stateOperators
    return table.read()


def test_features_merge_late_lines_into_persisted_totals(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_lines")
    for quantities, expected in [([1] * 7, (1.0, 7.0)), ([5], (6.0, 12.0))]:
        file_source.drop(make_weekly_order_lines("S1", quantities))
        features_df = await_table_rows(
            demand.track_features(
                file_source.stream(), NEXT_WEEK, str(tmp_path / "features")
            )
        )
        assert_rows_equal(features_df.select("lag_7", "cumulative_sum"), [expected])


def test_spike_detection_accumulates_persisted_totals(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_lines")
    for quantities, expected in [
        ([1, 2, 3, 4], []),
        ([None, None, None, 4], [(8.0, 2.0)]),
    ]:
        file_source.drop(make_weekly_order_lines("S1", quantities))
        alerts_df = await_table_rows(
            demand.track_spikes(file_source.stream(), str(tmp_path / "alerts"))
        )
        assert_rows_equal(alerts_df.select("quantity", "baseline"), expected)


def test_stock_depletion_uses_persisted_totals(spark, tmp_path):
    stock_key = {"sku_id": "S1", "warehouse_id": "W1"}
    inventory_df = make_input_df(
        spark, "inventory", [{**stock_key, "current_inventory_quantity": 5.0}]
    )
    file_source = FileStreamSource(spark, tmp_path / "inbox", "order_export")
    for row_id, remaining in [(1, 2.0), (2, -1.0)]:
        file_source.drop(
            [
                make_export_row(
                    row_id, order_date="2-Oct-23", order_quantity="3", **stock_key
                )
            ]
        )
        balances_df = await_table_rows(
            stock.track_depletion(
                file_source.stream(),
                inventory_df,
                AS_OF_DATE,
                str(tmp_path / "balances"),
            )
        )
        assert_rows_equal(
            balances_df.select(
                "remaining_stock", balances_df.stockout_date.isNotNull()
            ),
            [(remaining, remaining <= 0)],
        )
