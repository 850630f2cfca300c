"""Suggesting advertisers for segments in which they were never shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.plans.history import dated_totals
from adrank.plans.recommend import DEFAULT_N
from adrank.schemas import RATE_KEY, SEGMENT
from adrank.storage import stage

SUGGESTIONS = "app_id bigint, country_code string, position int, advertiser_id bigint, predicted_rate double"


def suggest_new_advertisers(
    impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N, advertiser_weight: float = 5.0, segment_weight: float = 20.0
) -> DataFrame:
    """Up to ``n`` advertisers that each segment has not shown yet, by the revenue per click to expect there.

    Only what was known before the latest day with a matched click is learned
    from, so that day shows how good the suggestions are.  The prediction is the
    advertiser's revenue per click everywhere plus what clicks in the segment
    earn above or below their advertisers' usual rates.  Both are drawn towards
    the average, as if that had been seen ``advertiser_weight`` and
    ``segment_weight`` times, so that a few lucky clicks don't decide.

    The segment's part is the same for all advertisers, so every segment takes
    the first ``n`` of one common order that it hasn't shown.  That order only
    has to be ``n`` longer than the longest list of advertisers that a segment
    has shown; segments are never paired with all advertisers.

    Takes cleaned inputs; infinite revenues are left out.  Without earlier
    matched clicks there are no suggestions.
    """
    finite = clicks.where(~F.col("revenue").isin(float("inf"), float("-inf")))
    totals = stage(dated_totals(impressions, finite), "dated-totals")
    latest = totals.agg(F.max("day")).first()[0]
    earlier = totals.where(F.col("known_day") < F.lit(latest))
    pairs, revenue = earlier.agg(F.sum("clicks"), F.sum("revenue")).first()
    if not pairs:
        return impressions.sparkSession.createDataFrame([], SUGGESTIONS)
    usual = earlier.groupBy("advertiser_id").agg(
        ((F.sum("revenue") + advertiser_weight * revenue / pairs) / (F.sum("clicks") + advertiser_weight)).alias("usual_rate")
    )
    above = earlier.join(usual, "advertiser_id").groupBy(*SEGMENT).agg(
        (F.sum(F.col("revenue") - F.col("clicks") * F.col("usual_rate")) / (F.sum("clicks") + segment_weight)).alias("above")
    )
    shown = impressions.where(utc_day("event_time") < F.lit(latest)).select(*RATE_KEY).distinct()
    segments = stage(shown.groupBy(*SEGMENT).agg(F.collect_list("advertiser_id").alias("shown")), "shown-advertisers")
    longest = segments.agg(F.max(F.size("shown"))).first()[0] or 0
    best = usual.orderBy(F.desc("usual_rate"), "advertiser_id").limit(longest + n)
    order = F.lit([r.advertiser_id for r in best.collect()]).cast("array<bigint>")
    placed = segments.select(*SEGMENT, F.posexplode(F.slice(F.array_except(order, "shown"), 1, n)).alias("place", "advertiser_id"))
    return placed.join(usual, "advertiser_id").join(above, SEGMENT, "left").select(
        *SEGMENT,
        (F.col("place") + 1).alias("position"),
        "advertiser_id",
        (F.col("usual_rate") + F.coalesce("above", F.lit(0.0))).alias("predicted_rate"),
    )
