"""Run the sales and inventory jobs.

SALES and INVENTORY accept a table written by a job, a Parquet file or folder, cleaned CSV (a path ending
in .csv), or db:NAME for a table in the database at --db-url. The load commands and classify also
accept db:NAME as TARGET.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockcast import schemas
from stockcast.errors import StockcastError
from stockcast.functions.numbers import total
from stockcast.jobs import (
    archive,
    backtesting,
    database,
    forecasting,
    loading,
    refresh,
    relational,
    reports,
    review,
)
from stockcast.models.trees import FORECAST_FOREST, ForestSettings
from stockcast.operators.cleaning import PLANNING_SPEC, SALES_SPEC, INVENTORY_SPEC
from stockcast.operators.demand import GRAINS
from stockcast.operators.features import Target
from stockcast.operators.splits import TRAIN_RATIO
from stockcast.plans.catalog import discover_queries
from stockcast.session import build_session
from stockcast.sources.database import Database
from stockcast.sources.datasets import read_source
from stockcast.sources.filesystem import publishing
from stockcast.sources.streams import read_parquet_stream
from stockcast.sources.table import Table
from stockcast.streaming import demand, sales, stock

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Streaming jobs that don't require a planning date, each with the input table that defines its schema.
STREAMS = {
    "ingest": (sales.ingest, "order_export"),
    "deduplicate": (sales.deduplicate, "order_export"),
    "close-days": (sales.close_days, "order_export"),
    "stock-counts": (stock.track_counts, "inventory_export"),
    "weekly-sales": (demand.track_weekly_sales, "order_lines"),
    "spikes": (demand.track_spikes, "order_lines"),
}


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    if not args.db_url:
        raise ValueError("a database table needs --db-url")
    return Database(
        spark,
        args.db_url,
        json.loads(args.db_properties.read_text()) if args.db_properties else {},
    )


def _parse_db_table_name(location: str) -> str | None:
    return location.removeprefix("db:") if location.startswith("db:") else None


def _read_input(
    spark: SparkSession, args: Arguments, location: str, table_type: str
) -> DataFrame:
    if table_name := _parse_db_table_name(location):
        return relational.read_table(_get_database(spark, args), table_type, table_name)
    return read_source(spark, location, schemas.DATABASE_TABLES[table_type])


def _read_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    return _read_input(spark, args, args.sales, "sales")


def _read_inventory(spark: SparkSession, args: Arguments) -> DataFrame:
    return _read_input(spark, args, args.inventory, "inventory")


def _log_load_summary(table: Table) -> None:
    accepted_count, rejected_count = (
        loading.read_file_ledger(table)
        .agg(total("accepted_rows"), total("rejected_rows"))
        .first()
    )
    log.info(
        "%s has accepted %d rows and set %d aside so far",
        table.path,
        accepted_count,
        rejected_count,
    )


def load_sales(spark: SparkSession, args: Arguments) -> None:
    """Clean raw sales exports and append them to a typed table."""
    if table_name := _parse_db_table_name(args.target):
        relational.load_export(
            args.source, SALES_SPEC, _get_database(spark, args), table_name
        )
    else:
        _log_load_summary(loading.load_sales(spark, args.source, args.target))


def load_inventory(spark: SparkSession, args: Arguments) -> None:
    """Clean raw inventory exports and append them to a typed table."""
    if table_name := _parse_db_table_name(args.target):
        relational.load_export(
            args.source, INVENTORY_SPEC, _get_database(spark, args), table_name
        )
    else:
        _log_load_summary(loading.load_inventory(spark, args.source, args.target))


def load_plans(spark: SparkSession, args: Arguments) -> None:
    """Load planning feature files, rejecting any file that contains an invalid row."""
    if table_name := _parse_db_table_name(args.target):
        relational.load_export(
            args.source, PLANNING_SPEC, _get_database(spark, args), table_name
        )
    else:
        table = loading.load_prediction_data(spark, args.source, args.target)
        _log_load_summary(table)
        loading.read_rejected_files(table).show(truncate=False)


def merge_sales(spark: SparkSession, args: Arguments) -> None:
    """Upsert raw sales exports into a table, keeping the latest line per order and SKU."""
    _log_load_summary(loading.merge_files(spark, args.source, args.target, SALES_SPEC))


def merge_inventory(spark: SparkSession, args: Arguments) -> None:
    """Upsert raw inventory exports into a table, keeping the latest count per SKU and warehouse."""
    _log_load_summary(
        loading.merge_files(spark, args.source, args.target, INVENTORY_SPEC)
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a folder."""
    start_stream, input_table = STREAMS[args.job]
    start_stream(
        read_parquet_stream(spark, args.source, schemas.INPUT_TABLES[input_table]),
        args.target,
        interval=args.interval,
    ).wait()


def land(spark: SparkSession, args: Arguments) -> None:
    """Copy a bucket's objects, or the single inventory file given by --key, to a landing folder."""
    if args.key:
        archive.land_inventory_file(spark, args.bucket, args.key, args.output)
    else:
        archive.land_bucket(spark, args.bucket, args.output)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Load the archived files under a bucket's sales folder, regardless of column layout."""
    _log_load_summary(archive.backfill_sales(spark, args.bucket, args.target))


def build_database(spark: SparkSession, args: Arguments) -> None:
    """Create the five tables, load a data folder into them and classify the SKUs."""
    database.describe_tables(
        database.build_database(spark, args.data, args.output)
    ).show(100, truncate=False)


def copy_to_database(spark: SparkSession, args: Arguments) -> None:
    """Append a table or cleaned CSV to one of the five relational database tables, or overwrite it with --replace."""
    source_df = read_source(spark, args.source, schemas.DATABASE_TABLES[args.table])
    _get_database(spark, args).load({args.table: source_df}, args.replace)


def classify(spark: SparkSession, args: Arguments) -> None:
    """Append the ABC/XYZ classes to a table, or overwrite a database table with them."""
    if table_name := _parse_db_table_name(args.target):
        relational.store_classes(
            _read_sales(spark, args),
            _read_inventory(spark, args),
            _get_database(spark, args),
            table_name,
        )
    else:
        refresh.append_classes(
            _read_sales(spark, args), _read_inventory(spark, args), args.target
        )


def load_and_classify(spark: SparkSession, args: Arguments) -> None:
    """Load new sales and inventory exports into a relational database and refresh its ABC/XYZ classes."""
    relational.load_and_classify(
        args.sales_export, args.stock_export, _get_database(spark, args)
    )


def explore(spark: SparkSession, args: Arguments) -> None:
    """Write the tables for exploratory sales analysis."""
    reports.explore_sales(_read_sales(spark, args), args.split_date, args.output)


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast one week's or month's quantity per SKU and warehouse and write it as CSV."""
    period = Target(args.period, args.year, args.month, args.week)
    input_dfs = _read_sales(spark, args), _read_inventory(spark, args)
    forecasting.forecast(
        *input_dfs,
        period,
        args.output,
        ForestSettings(args.trees),
        args.leak_free,
        args.full_history,
    )


def replenish(spark: SparkSession, args: Arguments) -> None:
    """Build a replenishment plan from a monthly forecast and write it as CSV."""
    input_dfs = _read_sales(spark, args), _read_inventory(spark, args)
    forecasting.plan_replenishment(
        *input_dfs, args.year, args.month, args.output, ForestSettings(args.trees)
    )


def backtest(spark: SparkSession, args: Arguments) -> None:
    """Evaluate a random forest and boosted trees on the most recent demand."""
    result = backtesting.backtest(
        _read_sales(spark, args),
        GRAINS[args.period],
        args.train_share,
        args.tune,
        args.leak_free,
    )
    result.scores.show()


def backtest_export(spark: SparkSession, args: Arguments) -> None:
    """Backtest directly on raw sales exports and write the rejected rows to --output."""
    grains = [GRAINS[args.period]]
    backtesting.backtest_export(
        spark, args.source, grains, args.output, args.train_share
    ).show()


def store_forecast(spark: SparkSession, args: Arguments) -> None:
    """Save a weekly or monthly forecast to a table for later comparison with actual sales."""
    period = Target(args.period, args.year, args.month, args.week)
    review.store_forecasts(
        _read_sales(spark, args), _read_inventory(spark, args), [period], args.target
    )


def review_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Compare the stored forecasts at --source with actual sales for the same periods."""
    review.review_forecasts(_read_sales(spark, args), args.source, args.output)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and save the weekly random forest model."""
    forecasting.train_weekly_model(
        _read_sales(spark, args), args.model, ForestSettings(args.trees)
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Score planning feature files with a saved model and write to a predictions table."""
    export_df, files_df = loading.read_new_files(
        spark, args.source, args.target, PLANNING_SPEC
    )
    forecasting.score_plans(export_df, args.model, args.target, files_df)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data folder and write the result as Parquet."""
    with publishing(spark, args.output) as staging_path:
        discover_queries()[args.name](spark, args.data).write.parquet(staging_path)


OPTIONS = {
    "source": {"required": True, "help": "file or folder to read"},
    "target": {
        "required": True,
        "help": "folder of the table to write to; created if absent",
    },
    "output": {"required": True, "help": "folder to write"},
    "sales": {"required": True},
    "inventory": {"required": True},
    "sales-export": {"required": True, "help": "file or folder of raw sales exports"},
    "stock-export": {"required": True, "help": "file or folder of raw stock sheets"},
    "bucket": {"required": True, "help": "folder or URI of the bucket"},
    "key": {"help": "key of one object"},
    "data": {"required": True, "help": "folder of the Parquet input tables"},
    "model": {"required": True, "help": "folder of the saved model"},
    "table": {"required": True, "choices": list(schemas.DATABASE_TABLES)},
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "job": {"required": True, "choices": list(STREAMS)},
    "interval": {
        "help": "keep running with a batch this often, such as '1 minute'; else stop when caught up"
    },
    "split-date": {
        "required": True,
        "type": dt.date.fromisoformat,
        "help": "first test day, as YYYY-MM-DD",
    },
    "period": {"required": True, "choices": list(GRAINS)},
    "year": {"required": True, "type": int},
    "month": {"required": True, "type": int},
    "week": {"type": int, "help": "ISO week number, for a weekly forecast"},
    "trees": {
        "type": int,
        "default": FORECAST_FOREST.trees,
        "help": "size of the forest (%(default)s)",
    },
    "train-share": {
        "type": float,
        "default": TRAIN_RATIO,
        "help": "share of the rows that train (%(default)s)",
    },
    "replace": {
        "action": "store_true",
        "help": "remove the table's rows in the same transaction",
    },
    "tune": {
        "action": "store_true",
        "help": "also search for better settings; this takes hundreds of fits",
    },
    "leak-free": {
        "action": "store_true",
        "help": "keep each period's own quantity out of its features",
    },
    "full-history": {"action": "store_true", "help": "train on all earlier periods"},
}

COMMANDS: dict[Callable[[SparkSession, Arguments], None], list[str]] = {
    load_sales: ["source", "target"],
    load_inventory: ["source", "target"],
    load_plans: ["source", "target"],
    merge_sales: ["source", "target"],
    merge_inventory: ["source", "target"],
    watch: ["job", "source", "target", "interval"],
    land: ["bucket", "key", "output"],
    backfill: ["bucket", "target"],
    build_database: ["data", "output"],
    copy_to_database: ["source", "table", "replace"],
    load_and_classify: ["sales-export", "stock-export"],
    classify: ["sales", "inventory", "target"],
    explore: ["sales", "split-date", "output"],
    forecast: [
        "sales",
        "inventory",
        "period",
        "year",
        "month",
        "week",
        "trees",
        "leak-free",
        "full-history",
        "output",
    ],
    replenish: ["sales", "inventory", "year", "month", "trees", "output"],
    backtest: ["sales", "period", "train-share", "tune", "leak-free"],
    backtest_export: ["source", "period", "train-share", "output"],
    store_forecast: ["sales", "inventory", "period", "year", "month", "week", "target"],
    review_forecasts: ["source", "sales", "output"],
    train: ["sales", "trees", "model"],
    score: ["source", "model", "target"],
    query: ["name", "data", "output"],
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockcast", description=__doc__)
    parser.add_argument(
        "--db-url", help="JDBC URL, such as jdbc:postgresql://HOST:PORT/NAME"
    )
    parser.add_argument(
        "--db-properties",
        type=Path,
        help="JSON file with the user, password and other properties",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (StockcastError, ValueError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0
