"""Test skew handling: a hot key with a third of all rows must be spread across tasks."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import get_physical_plan, rows, setting
from waypost.operators.binning import add_shade_buckets
from waypost.operators.ranking import with_row_number

N_ROWS = 90_000
# Lower the broadcast and AQE thresholds so Spark treats the test data as a very large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "100",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def lopsided(spark):
    return spark.range(0, N_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS g", "double(id) AS v"
    )


@pytest.fixture
def as_if_large(spark):
    with ExitStack() as stack:
        for key, value in LARGE_TABLE_CONF.items():
            stack.enter_context(setting(spark, key, value))
        yield


def collect_with_partition_ids(df):
    return df.withColumn("task", spark_partition_id()).toPandas()


def test_small_group_stats_are_broadcast_without_shuffling_rows(lopsided):
    plan = get_physical_plan(add_shade_buckets(lopsided, "v", by=["g"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_group_stats_join_splits_hot_key(lopsided, as_if_large):
    bucketed_df = add_shade_buckets(lopsided, "v", hi=N_ROWS, by=["g"])
    assert "Broadcast" not in get_physical_plan(bucketed_df)
    assert (
        collect_with_partition_ids(bucketed_df).task.value_counts().max() < N_ROWS / 10
    )
    assert rows(bucketed_df.agg(count("shade"), F.min("shade"), F.max("shade"))) == [
        (N_ROWS, 1, 100)
    ]


def test_row_numbering_spreads_hot_key_across_partitions(lopsided, as_if_large):
    numbered = collect_with_partition_ids(
        with_row_number(lopsided, ["v"], "row_no", ["g"])
    )
    hot_key_rows = numbered[numbered.g.isna()]
    assert (hot_key_rows.row_no == hot_key_rows.v / 3 + 1).all()
    assert numbered.task.value_counts().max() < N_ROWS / 10
