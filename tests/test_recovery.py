"""Test that intermediate results are checkpointed to shared storage, so executor loss does not change the output."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loreloom.operators.ordering import number_within_groups
from loreloom.session import shared_root


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_row_numbers_are_stable_after_executor_loss(spark):
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    df = spark.range(500).withColumns({"key": F.col("id") % 3, "draw": random_uuid})
    numbered_df = number_within_groups(df, ["key"], ["draw"], "no")
    rows_before = numbered_df.orderBy("id").collect()
    simulate_executor_loss(spark)
    assert numbered_df.orderBy("id").collect() == rows_before
    assert len({(row.key, row.no) for row in rows_before}) == 500


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
