"""Frames that are used several times: in how many parts they are kept, and how often their rows are moved."""

from __future__ import annotations

from quotelake.sources import upkeep
from quotelake.sources.workspace import kept, session_conf


def test_few_rows_are_kept_in_few_parts(spark):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "50"}), kept(spark.range(100).groupBy("id").count()) as counts:
        assert counts.count() == 100
        assert counts.rdd.getNumPartitions() < 10


def test_folders_are_followed_after_one_shuffle(spark):
    stored = spark.createDataFrame([], upkeep.CURRENT_DDL)
    arrived = spark.createDataFrame([], upkeep.CURRENT_DDL + ", dt DATE, hr INT")
    plan = upkeep.follow_folders(stored, arrived)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
