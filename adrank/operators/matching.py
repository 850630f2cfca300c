"""Matching clicks to impressions.

A click belongs to every impression row whose ``id`` equals its
``impression_id`` exactly; NULL never matches.  Nothing is deduplicated, so an
id with m impression rows and k click rows yields m x k pairs.

Both inputs are fact tables, so the match is a shuffle join on the id and no
side is broadcast.  For scoring, :func:`matched_clicks` first folds the clicks
of each impression id into at most ``CLICK_PARTS`` rows (count and revenue
sum), which keeps an id with very many clicks from multiplying rows inside the
join.  The fold groups by more than the id, so either side of the join has a
shuffle of its own, and adaptive execution can split an id with very many
impressions over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that the clicks of one impression id are folded into at most.
CLICK_PARTS = 8


def join_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on one named column per side, keeping both key columns."""
    return left.join(right, left[left_key] == right[right_key], how)


def click_impression_join(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every (impression row, click row) pair with ``id = impression_id``.

    Columns: id, app_id, country_code, advertiser_id, impression_time,
    impression_id, revenue, click_time.
    """
    left = impressions.select(
        "id", "app_id", "country_code", "advertiser_id",
        F.col("event_time").alias("impression_time"),
    )
    right = clicks.select("impression_id", "revenue", F.col("event_time").alias("click_time"))
    return join_on(left, right, "id", "impression_id")


def clicks_per_impression(clicks: DataFrame) -> DataFrame:
    """One row per impression id: ``clicks`` (row count) and ``revenue`` (sum)."""
    return clicks.groupBy("impression_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")
    )


def matched_clicks(impressions: DataFrame, clicks: DataFrame, *extra: str) -> DataFrame:
    """Impression rows that have clicks, with the clicks folded per row.

    Returns app_id, country_code, advertiser_id, any ``extra`` impression
    columns, ``clicks`` (number of pairs this impression row forms) and
    ``revenue`` (the revenue of those pairs).  Summing ``clicks`` and
    ``revenue`` over any grouping gives the same totals as grouping the pairs
    of :func:`click_impression_join`.
    """
    left = impressions.select("id", "app_id", "country_code", "advertiser_id", *extra)
    part = F.pmod(F.xxhash64("revenue"), F.lit(CLICK_PARTS)).alias("_part")
    folded = clicks.groupBy("impression_id", part).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")
    )
    return join_on(left, folded, "id", "impression_id").select(
        "app_id", "country_code", "advertiser_id", *extra, "clicks", "revenue"
    )


def orphan_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click rows whose impression id matches no impression id (an anti-join).

    The ids are not deduplicated: an anti-join never multiplies rows, and
    without an aggregate on the join's own shuffle Spark can split a hot id.
    """
    ids = impressions.select(F.col("id").alias("_id"))
    return clicks.join(ids, clicks["impression_id"] == ids["_id"], "left_anti")
