"""Lists for an ad server: every segment gets one, filled up from its app and from all apps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.rates import advertiser_rates, with_rate
from adrank.plans.recommend import DEFAULT_N, recommend_from_rates
from adrank.schemas import SEGMENT
from adrank.storage import stage


def _pooled(rates: DataFrame, *keys: str) -> DataFrame:
    """Revenue per click over all rows of ``rates`` with the same ``keys``."""
    totals = rates.groupBy(*keys).agg(F.sum("impression_count").alias("impression_count"), F.sum("total_revenue").alias("total_revenue"))
    return with_rate(totals)


def serving_lists(impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """One list per segment of the cleaned impressions, with ``own_count`` entries of the segment's own.

    Missing places go to the best advertisers of the app, then of all apps.
    Twice ``n`` of either are enough: fewer than ``n`` can be in the list already.
    """
    rates = stage(advertiser_rates(impressions, clicks), "serving-rates")
    own = recommend_from_rates(rates, n)
    in_app = recommend_from_rates(_pooled(rates, "app_id", "advertiser_id"), 2 * n, segment=["app_id"]).toDF("app_id", "in_app")
    best = _pooled(rates, "advertiser_id").orderBy(F.desc("rate"), "advertiser_id").limit(2 * n)
    everywhere = F.lit([r.advertiser_id for r in best.collect()]).cast("array<bigint>")
    known = lambda column: F.coalesce(column, F.array().cast("array<bigint>"))
    filled = F.array_distinct(F.concat(known("recommended_advertiser_ids"), known("in_app"), everywhere))
    segments = impressions.select(*SEGMENT).distinct()
    return segments.join(own, SEGMENT, "left").join(in_app, "app_id", "left").select(
        *SEGMENT, F.slice(filled, 1, n).alias("recommended_advertiser_ids"), F.size(known("recommended_advertiser_ids")).cast("bigint").alias("own_count")
    )
