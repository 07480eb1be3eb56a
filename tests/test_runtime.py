from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, reflect

from stockcast import runtime
from stockcast.errors import StockcastError, TooManyValuesError


def make_mock_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///checkpoints/")
    assert runtime.new_scratch_path(session, "step").startswith(
        "hdfs:///checkpoints/stockcast/step-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_dir_is_required_on_cluster(master):
    with pytest.raises(StockcastError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_mock_session(master))


def test_checkpoint_dir_is_optional_in_local_mode():
    assert Path(runtime.get_checkpoint_dir(make_mock_session("local[4]"))).is_dir()


def test_materialized_rows_survive_executor_cache_loss(spark):
    materialized_df = runtime.materialize(
        spark.range(100).select(reflect(lit("java.lang.Math"), lit("random")))
    )
    expected = materialized_df.collect()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert materialized_df.collect() == expected


def test_collect_bounded_returns_all_rows_or_raises_over_limit(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooManyValuesError):
        runtime.collect_bounded(spark.range(6), 5, "rows")


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("step", "outer")

    def action():
        inherited = sc.getLocalProperty("step")
        sc.setLocalProperty("step", "inner")
        return inherited

    try:
        assert runtime.run_concurrently(spark, [action] * 4, workers=2) == ["outer"] * 4
        assert sc.getLocalProperty("step") == "outer"
    finally:
        sc.setLocalProperty("step", None)


@pytest.mark.parametrize(
    ("sizes", "total"),
    [([7], 7), ([2, 10], 10), ([2, 10, 10, 10], 30), ([99, *[10] * 5], 50)],
)
def test_cache_bytes_counts_only_executor_memory(spark, sizes, total):
    memory_status = {
        f"host-{index}": spark._jvm.scala.Tuple2(size, 0)
        for index, size in enumerate(sizes)
    }
    session = make_mock_session("yarn")
    session.sparkContext._jsc.sc().getExecutorMemoryStatus.return_value = (
        spark._jvm.PythonUtils.toScalaMap(memory_status)
    )
    assert runtime.cache_bytes(session) == total
