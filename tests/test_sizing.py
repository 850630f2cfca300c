"""Broadcast only behind a row-count check."""

from __future__ import annotations

from adrank.operators.sizing import broadcast_if_small


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(10_000).withColumnRenamed("id", "k")
        small = spark.range(50).withColumnRenamed("id", "k")
        under = big.join(broadcast_if_small(small, max_rows=100), "k", "left_semi")
        over = big.join(broadcast_if_small(small, max_rows=10), "k", "left_semi")
        assert "BroadcastHashJoin" in _plan(under)
        assert "BroadcastHashJoin" not in _plan(over)
        assert under.count() == over.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
