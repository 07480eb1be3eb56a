"""Jobs produce the same result when tasks fail mid-execution and are retried, as happens after executor loss."""

from pyspark import TaskContext

from stockcast import schemas
from stockcast.jobs import loading
from stockcast.jobs.backtesting import build_holdout_split
from stockcast.operators.classification import abc_xyz
from stockcast.operators.cleaning import SALES_SPEC
from stockcast.operators.demand import WEEKLY
from stockcast.plans import classification_sql, features_sql, loading_sql
from stockcast.sources.datasets import load
from stockcast.sources.table import Table
from tests.comparison import assert_matches_sql


def read_flaky_table(spark, data_dir, table_name):
    """Read an input table with tasks that, on their first attempt, emit all their rows and then fail."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    df = load(spark, data_dir, table_name).repartition(2)
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_abc_xyz_tolerates_task_retries(spark, small_dir):
    classes_df = abc_xyz(
        read_flaky_table(spark, small_dir, "order_lines"),
        read_flaky_table(spark, small_dir, "inventory"),
    )
    assert_matches_sql(classes_df, classification_sql.ABC_XYZ, small_dir)


def test_holdout_split_tolerates_task_retries(spark, small_dir):
    holdout = build_holdout_split(
        read_flaky_table(spark, small_dir, "order_lines"), WEEKLY
    )
    assert_matches_sql(holdout.rows, features_sql.WEEKLY_HOLDOUT, small_dir)


def test_append_and_merge_tolerate_task_retries(spark, small_dir, tmp_path):
    table = Table.create(spark, str(tmp_path), schemas.SALES, SALES_SPEC.merge_key)
    table.append(read_flaky_table(spark, small_dir, "order_lines"))
    loading.merge_export(
        read_flaky_table(spark, small_dir, "order_export"), SALES_SPEC, table
    )
    assert_matches_sql(
        table.read(),
        f"SELECT * EXCLUDE (action) FROM ({loading_sql.SALES_UPSERT})",
        small_dir,
    )
