"""What was known on each day: backtests of past recommendations and next-day predictions.

A click counts for the day its impression was served, but it is known only
once it has happened.  Both plans fold the matched pairs once per serving day,
day of knowledge and advertiser key; everything after that works on these
totals, whose number does not grow with the rows per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.operators.matching import CLICK_PARTS, join_on
from adrank.operators.rates import with_rate
from adrank.plans.recommend import DEFAULT_N, recommend_from_rates
from adrank.schemas import RATE_KEY, SEGMENT
from adrank.storage import stage


def dated_totals(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Pairs and revenue per ``day`` served, ``known_day`` and advertiser key, from cleaned inputs.

    ``known_day`` is the day of the impression or of the click, whichever is later.
    """
    part = F.pmod(F.xxhash64("revenue"), F.lit(CLICK_PARTS)).alias("_part")
    folded = clicks.groupBy("impression_id", utc_day("event_time").alias("click_day"), part).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")
    )
    served = impressions.select("id", *RATE_KEY, utc_day("event_time").alias("day"))
    return (
        join_on(served, folded, "id", "impression_id")
        .groupBy("day", F.greatest("day", "click_day").alias("known_day"), *RATE_KEY)
        .agg(F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue"))
    )


def backtest(impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Each day's clicks and revenue beside what the lists known before that day would have caught.

    One row per day and segment with a matched pair: ``recommended_advertiser_ids``
    (NULL if the segment had no earlier pair), ``click_rows``,
    ``total_revenue``, ``recommended_click_rows`` and ``recommended_revenue``.
    """
    totals = stage(dated_totals(impressions, clicks), "dated-totals")
    in_time = Window.partitionBy(*RATE_KEY).orderBy("known_day")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = totals.groupBy("known_day", *RATE_KEY).agg(F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue"))
    running = known.select(
        *RATE_KEY, "known_day", F.lead("known_day").over(in_time).alias("until"),
        F.sum("clicks").over(so_far).alias("impression_count"), F.sum("revenue").over(so_far).alias("total_revenue"),
    )
    # Each key's totals hold from the day after they were known through the day of its next pair,
    # so a key has one row a day, however many days came before.
    last = F.lit(totals.agg(F.max("day")).first()[0]).cast("date")
    held = F.sequence(F.date_add("known_day", 1), F.least(F.coalesce("until", last), last))
    before = running.where(F.col("known_day") < last).withColumn("day", F.explode(held)).join(
        totals.select("day", *SEGMENT), ["day", *SEGMENT], "left_semi"
    )
    lists = recommend_from_rates(with_rate(before), n, segment=["day", *SEGMENT])
    listed = F.coalesce(F.array_contains("recommended_advertiser_ids", F.col("advertiser_id")), F.lit(False))
    return totals.join(lists, ["day", *SEGMENT], "left").groupBy("day", *SEGMENT).agg(
        F.first("recommended_advertiser_ids").alias("recommended_advertiser_ids"),
        F.sum("clicks").alias("click_rows"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(listed, F.col("clicks")).otherwise(0)).alias("recommended_click_rows"),
        F.sum(F.when(listed, F.col("revenue")).otherwise(0.0)).alias("recommended_revenue"),
    )


def predict_next_day(
    impressions: DataFrame, clicks: DataFrame, key_weight: float = 2.0, advertiser_weight: float = 1.0
) -> DataFrame:
    """Revenue per click on the latest day, predicted from what was known before it.

    An advertiser's rate in a segment is drawn towards its rate everywhere, as
    if that had been seen ``key_weight`` times, and this towards the overall
    rate with ``advertiser_weight``, so that new combinations and new
    advertisers get a prediction too.  Only finite revenues count.

    One row per advertiser key with a pair on the latest day: ``click_rows``,
    ``actual_rate`` and ``predicted_rate``; none without earlier pairs.
    """
    finite = clicks.where(~F.col("revenue").isin(float("inf"), float("-inf")))
    totals = stage(dated_totals(impressions, finite), "dated-totals")
    latest = totals.agg(F.max("day")).first()[0]
    actual = totals.where(F.col("day") == F.lit(latest)).groupBy(*RATE_KEY).agg(
        F.sum("clicks").alias("click_rows"), F.sum("revenue").alias("earned")
    )
    earlier = totals.where(F.col("known_day") < F.lit(latest))
    pairs, revenue = earlier.agg(F.sum("clicks"), F.sum("revenue")).first()
    if not pairs:
        return actual.limit(0).select(*RATE_KEY, "click_rows", *[F.lit(0.0).alias(c) for c in ("actual_rate", "predicted_rate")])
    own = earlier.groupBy(*RATE_KEY).agg(F.sum("clicks").alias("own_clicks"), F.sum("revenue").alias("own_revenue"))
    everywhere = earlier.groupBy("advertiser_id").agg(F.sum("clicks").alias("all_clicks"), F.sum("revenue").alias("all_revenue"))
    seen = lambda column: F.coalesce(F.col(column), F.lit(0))
    general = (seen("all_revenue") + advertiser_weight * revenue / pairs) / (seen("all_clicks") + advertiser_weight)
    return actual.join(own, RATE_KEY, "left").join(everywhere, "advertiser_id", "left").select(
        *RATE_KEY,
        "click_rows",
        (F.col("earned") / F.col("click_rows")).alias("actual_rate"),
        ((seen("own_revenue") + key_weight * general) / (seen("own_clicks") + key_weight)).alias("predicted_rate"),
    )
