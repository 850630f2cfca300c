"""Reading the collector's log, in which impressions and clicks are lines of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import ratio, utc_day
from adrank.operators.cleaning import drop_empty, drop_incomplete
from adrank.schemas import RATE_KEY, SEGMENT

_HOUR = 3_600_000_000


def impression_lines(log: DataFrame) -> DataFrame:
    """Complete impression lines with a country that isn't empty."""
    return drop_empty(drop_incomplete(log.where("kind = 'impression'"), ["impression_id", *RATE_KEY]), "country_code")


def click_lines(log: DataFrame) -> DataFrame:
    """Click lines with an impression id and a revenue that is neither NULL nor NaN."""
    return drop_incomplete(log.where("kind = 'click'"), ["impression_id", "revenue"])


def last_ad_before_click(log: DataFrame) -> DataFrame:
    """For every click on a known ad, the last ad served in the same segment up to then.

    One row per click line whose impression id has an impression line (the
    smallest ``line_id`` of several): ``click_line_id``, ``app_id``,
    ``country_code``, ``clicked_advertiser_id``, ``last_line_id`` and
    ``last_advertiser_id``, both NULL if no ad came before the click.  Of ads
    served at one moment the smallest ``line_id`` counts.

    Ads and clicks of a segment are put in order hour by hour, so that a
    segment with very many lines is spread over many tasks.  What an hour
    starts with comes from a table with one row per segment and hour.
    """
    ads = impression_lines(log)
    own = ads.groupBy("impression_id").agg(F.min(F.struct("line_id", *RATE_KEY)).alias("own"))
    clicks = click_lines(log).select("impression_id", "line_id", "event_time").join(own, "impression_id")
    ad = F.struct("event_time", (-F.col("line_id")).alias("order"), "line_id", "advertiser_id")
    hour = F.expr(f"unix_micros(event_time) div {_HOUR}").alias("hour")
    no_ad = F.lit(None).cast("struct<event_time:timestamp,order:bigint,line_id:bigint,advertiser_id:bigint>")
    lines = ads.select(*SEGMENT, hour, "event_time", ad.alias("ad"), F.lit(None).cast("bigint").alias("click"), F.lit(None).cast("bigint").alias("clicked")).union(
        clicks.select("own.app_id", "own.country_code", hour, "event_time", no_ad, "line_id", "own.advertiser_id")
    )
    hours = Window.partitionBy(*SEGMENT).orderBy("hour")
    carried = lines.groupBy(*SEGMENT, "hour").agg(F.max("ad").alias("ad")).select(
        *SEGMENT, "hour", F.max("ad").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    # Among lines of one moment the ads come first, because a click sees them.
    so_far = Window.partitionBy(*SEGMENT, "hour").orderBy("event_time", F.col("click").isNotNull())
    within = lines.withColumn("last", F.max("ad").over(so_far)).where("click is not null")
    found = within.join(carried, [*SEGMENT, "hour"]).withColumn("last", F.coalesce("last", "carried"))
    return found.select(
        F.col("click").alias("click_line_id"), *SEGMENT, F.col("clicked").alias("clicked_advertiser_id"),
        F.col("last.line_id").alias("last_line_id"), F.col("last.advertiser_id").alias("last_advertiser_id"),
    )


def rate_versions(log: DataFrame) -> DataFrame:
    """Every version of the daily advertiser rates, as lines came in.

    A pair of an impression line and a click line belongs to the UTC day of its
    impression and is known from the first full hour at which both lines have
    been received.  Each hour that adds pairs to a key starts a version:
    ``known_from``, ``known_until`` (NULL for the latest), ``impression_count``,
    ``total_revenue`` and ``rate`` over all pairs known by then.
    """
    known = F.timestamp_seconds(F.expr(f"(unix_micros(received_at) + {_HOUR - 1}) div {_HOUR} * 3600"))
    clicks = click_lines(log).groupBy("impression_id", known.alias("click_known")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")
    )
    served = impression_lines(log).select("impression_id", utc_day("event_time").alias("day"), *RATE_KEY, known.alias("served_known"))
    key = ["day", *RATE_KEY]
    added = served.join(clicks, "impression_id").groupBy(*key, F.greatest("served_known", "click_known").alias("known_from")).agg(
        F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue")
    )
    in_time = Window.partitionBy(*key).orderBy("known_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        *key, "known_from", F.lead("known_from").over(in_time).alias("known_until"),
        F.sum("clicks").over(so_far).alias("impression_count"), F.sum("revenue").over(so_far).alias("total_revenue"),
    ).withColumn("rate", ratio("total_revenue", "impression_count"))


def rates_known_at(versions: DataFrame, moment) -> DataFrame:
    """The daily rates as a report at the full hour ``moment`` showed them."""
    moment = F.lit(moment)
    valid = (F.col("known_from") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment))
    return versions.where(valid).drop("known_from", "known_until")
