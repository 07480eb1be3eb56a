from collections import Counter

from pyspark.sql.functions import col, spark_partition_id, when

from stockcast.operators import skew
from tests.comparison import assert_rows_equal


def test_skew_aware_join_matches_left_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEYS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    key_counts_df = skewed_df.filter("id < 3900").groupBy("key").count()
    joined_rows = (
        skew.skew_aware_left_join(skewed_df, key_counts_df, "key", "count", col("id"))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        skewed_df.join(key_counts_df, "key", "left").select("id", "key", "count"),
        [row[:3] for row in joined_rows],
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 1300
