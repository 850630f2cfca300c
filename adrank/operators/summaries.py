"""Summaries per segment and per advertiser.

Both are rolled up from one fact table with a row per (app_id, country_code,
advertiser_id) seen in the cleaned impressions: its impression rows, matched
click pairs and their revenue.  The two halves of that table are aggregates
on the same three keys, so their join needs no extra exchange; the roll-ups
then shuffle only these small per-key rows, never the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import ratio
from adrank.operators.ranking import rank_advertisers
from adrank.operators.rates import advertiser_rates
from adrank.schemas import RATE_KEY, SEGMENT


def advertiser_facts(impressions: DataFrame, clicks: DataFrame, n: int | None = None) -> DataFrame:
    """Per advertiser key of the cleaned impressions: impression_rows, click_rows, total_revenue.

    ``click_rows`` is 0 and ``total_revenue`` 0.0 where nothing matched.  With
    ``n`` given, ``listed`` tells whether the key is in its segment's top ``n``.
    The rate table is built once; the ranking runs on it before the join.
    """
    shown = impressions.groupBy(*RATE_KEY).agg(F.count(F.lit(1)).alias("impression_rows"))
    earned = advertiser_rates(impressions, clicks)
    extra = []
    if n is not None:
        earned = rank_advertisers(earned).withColumn("listed", F.col("rank") <= F.lit(int(n)))
        extra = [F.coalesce("listed", F.lit(False)).alias("listed")]
    return shown.join(earned, RATE_KEY, "left").select(
        *RATE_KEY,
        F.col("impression_rows").cast("bigint").alias("impression_rows"),
        F.coalesce("impression_count", F.lit(0)).cast("bigint").alias("click_rows"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        *extra,
    )


def segment_summary(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per segment of the cleaned impressions: rows, advertisers, matched clicks, revenue.

    ``recommended`` is true when the segment has a matched click, that is when
    the recommender returns a list for it.
    """
    facts = advertiser_facts(impressions, clicks)
    return facts.groupBy(*SEGMENT).agg(
        F.sum("impression_rows").cast("bigint").alias("impression_rows"),
        F.count(F.lit(1)).cast("bigint").alias("advertisers"),
        F.sum("click_rows").cast("bigint").alias("click_rows"),
        F.sum("total_revenue").alias("total_revenue"),
    ).withColumn("recommended", F.col("click_rows") > 0)


def advertiser_summary(impressions: DataFrame, clicks: DataFrame, n: int = 5) -> DataFrame:
    """Per advertiser of the cleaned impressions: reach, clicks, revenue, rate, recommendations.

    ``segments`` counts the (app, country) pairs it was shown in;
    ``recommended_in`` counts those whose top-``n`` list contains it; ``rate``
    is NULL for an advertiser without matched clicks.
    """
    facts = advertiser_facts(impressions, clicks, n)
    per_advertiser = facts.groupBy("advertiser_id").agg(
        F.sum("impression_rows").cast("bigint").alias("impression_rows"),
        F.count(F.lit(1)).cast("bigint").alias("segments"),
        F.sum("click_rows").cast("bigint").alias("click_rows"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count_if("listed").cast("bigint").alias("recommended_in"),
    )
    return per_advertiser.select(
        "advertiser_id", "impression_rows", "segments", "click_rows", "total_revenue",
        ratio("total_revenue", "click_rows").alias("rate"), "recommended_in",
    )
