"""Revenue per click for every app, country and advertiser.

``impression_count`` counts matched click-impression pairs: the join comes
before the count, so despite its name it is the number of matched clicks, and
``rate = total_revenue / impression_count`` is mean revenue per click.
Advertisers without a matched click do not appear.  The ratio is left
unrounded; an infinite revenue makes the total and the rate infinite.

Aggregation is map-side partial then final, so a hot app or country only
costs one pre-aggregated row per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import ratio, utc_day
from adrank.operators.matching import matched_clicks
from adrank.schemas import RATE_KEY


def revenue_totals(
    df: DataFrame,
    keys: Sequence[str] = RATE_KEY,
    count_col: str | None = None,
    revenue_col: str = "revenue",
) -> DataFrame:
    """Per ``keys``: ``impression_count`` and ``total_revenue``.

    Over pair rows (``count_col=None``) each row counts once; over rows that
    already fold several pairs, pass the column holding their number.
    """
    count = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    return df.groupBy(*keys).agg(
        count.cast("bigint").alias("impression_count"),
        F.sum(revenue_col).alias("total_revenue"),
    )


def with_rate(df: DataFrame) -> DataFrame:
    """Add ``rate = total_revenue / impression_count``; NULL where the count is 0."""
    return df.withColumn("rate", ratio("total_revenue", "impression_count"))


def advertiser_rates(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rates per (app_id, country_code, advertiser_id) from cleaned inputs.

    Columns: app_id, country_code, advertiser_id, impression_count,
    total_revenue, rate.
    """
    matched = matched_clicks(impressions, clicks)
    return with_rate(revenue_totals(matched, RATE_KEY, count_col="clicks"))


def daily_advertiser_rates(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rates per UTC day of the impression's ``event_time`` and advertiser key.

    A pair belongs to the day its impression was served, whenever the click
    happened; summing the daily counts and revenues gives
    :func:`advertiser_rates`.
    """
    served = impressions.withColumn("day", utc_day("event_time"))
    matched = matched_clicks(served, clicks, "day")
    return with_rate(revenue_totals(matched, ["day", *RATE_KEY], count_col="clicks"))


def rate_trend(daily_rates: DataFrame) -> DataFrame:
    """Each daily rate beside the rate of the key's previous day with pairs.

    Columns: day, app_id, country_code, advertiser_id, rate, previous_day,
    previous_rate and rate_change (``rate - previous_rate``); the three are
    NULL on a key's first day.  The window is partitioned by the advertiser
    key, so a partition holds at most one row per day.
    """
    by_key = Window.partitionBy(*RATE_KEY).orderBy("day")
    return daily_rates.select(
        "day", *RATE_KEY, "rate",
        F.lag("day").over(by_key).alias("previous_day"),
        F.lag("rate").over(by_key).alias("previous_rate"),
    ).withColumn("rate_change", F.col("rate") - F.col("previous_rate"))
