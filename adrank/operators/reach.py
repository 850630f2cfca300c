"""Reach over any range of days, from one stored sketch per advertiser and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.schemas import SEGMENT

#: Log2 of a sketch's registers: estimates are off by 0.7 % on average.
PRECISION = 14


def daily_reach(impressions: DataFrame) -> DataFrame:
    """Per ``advertiser_id`` and ``day``: a HyperLogLog ``sketch`` of the segments it was shown in."""
    segment = F.to_json(F.struct(*SEGMENT))
    return impressions.groupBy("advertiser_id", utc_day("event_time").alias("day")).agg(F.hll_sketch_agg(segment, PRECISION).alias("sketch"))


def reach_by_day_range(summaries: DataFrame) -> DataFrame:
    """Estimated reach of every advertiser in every range of days, from :func:`daily_reach` alone.

    ``estimated_segments`` is the number of segments in the range, and
    ``estimated_kept_segments`` of those on both its first and its last day.
    Ranges start and end on days of any advertiser.
    """
    days = F.lit(sorted(r.day for r in summaries.select("day").distinct().collect())).cast("array<date>")
    starts = summaries.withColumn("first_day", F.explode(F.filter(days, lambda d: d <= F.col("day"))))
    ranges = starts.withColumn("last_day", F.explode(F.filter(days, lambda d: d >= F.col("day"))))
    merged = ranges.groupBy("advertiser_id", "first_day", "last_day").agg(
        F.hll_union_agg("sketch").alias("whole"),
        *[F.max(F.when(F.col("day") == F.col(end), F.col("sketch"))).alias(f"on_{end}") for end in ("first_day", "last_day")],
    )
    first, last = F.col("on_first_day"), F.col("on_last_day")
    both = F.hll_sketch_estimate(first) + F.hll_sketch_estimate(last) - F.hll_sketch_estimate(F.hll_union(first, last))
    return merged.select(
        "advertiser_id", "first_day", "last_day",
        F.hll_sketch_estimate("whole").cast("double").alias("estimated_segments"),
        F.greatest(F.coalesce(both, F.lit(0)), F.lit(0)).cast("double").alias("estimated_kept_segments"),
    )
