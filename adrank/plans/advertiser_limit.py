"""Recommendations for all segments at once, with a limit on how often an advertiser appears.

Every advertiser has a price for a place in a list.  A segment wants the
advertisers that earn most above their prices, and an advertiser that more
segments want than it has places for becomes dearer.  This repeats until the
lists are proven to be good enough: whatever the prices, no lists within the
limits can earn more than what the segments gain above the prices plus the
price of all places.

Each round is two windows over one row per advertiser key; its number of rows
doesn't grow with the logs.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.operators.ranking import rank_advertisers, recommendation_lists
from adrank.operators.rates import advertiser_rates
from adrank.plans.recommend import DEFAULT_N
from adrank.schemas import RATE_KEY, SEGMENT
from adrank.storage import stage

#: The lists may earn this share less than the best possible ones.
TOLERANCE = 0.005
MAX_ROUNDS = 60
#: A round that leaves more than this share of the gap to the bound counts as stuck.
STUCK = 0.7


def _bids(offers: DataFrame, prices: DataFrame, places: int, limit: int) -> DataFrame:
    """Every offer with its gain above the price, and whether the advertiser grants the place."""
    tie = F.xxhash64(*RATE_KEY)
    by_gain = Window.partitionBy(*SEGMENT).orderBy(F.desc("gain"), tie)
    whole = by_gain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bids = offers.join(prices.select("advertiser_id", "price"), "advertiser_id").withColumn("gain", F.col("rate") - F.col("price")).select(
        "*",
        F.row_number().over(by_gain).alias("place"),
        F.nth_value("gain", places).over(whole).alias("last_gain"),
        F.nth_value("gain", places + 1).over(whole).alias("next_gain"),
    )
    # What the segment would pay at most: above that, it is better off with another advertiser.
    instead = F.when(F.col("place") <= places, F.col("next_gain")).otherwise(F.col("last_gain"))
    bids = bids.select(
        *RATE_KEY, "rate", "price", "gain",
        (F.col("place") <= places).alias("listed"),
        (F.col("rate") - F.greatest(F.coalesce(instead, F.lit(0.0)), F.lit(0.0))).alias("worth"),
    )
    by_worth = Window.partitionBy("advertiser_id").orderBy(F.desc("worth"), F.desc("listed"), tie)
    bids = bids.withColumn("turn", F.row_number().over(by_worth))
    return bids.withColumn("granted", F.col("listed") & (F.col("gain") >= 0) & (F.col("turn") <= limit))


def _market(bids: DataFrame, prices: DataFrame, limit: int) -> DataFrame:
    """Per advertiser: its price, the price that clears its places, and what its places earn."""
    wanted = F.col("listed") & (F.col("gain") > 0)
    return bids.groupBy("advertiser_id").agg(
        F.count_if(wanted).alias("demand"),
        F.greatest(F.coalesce(F.max(F.when(F.col("turn") == limit + 1, F.col("worth"))), F.lit(0.0)), F.lit(0.0)).alias("clearing"),
        F.sum(F.when(F.col("granted"), F.col("rate")).otherwise(0.0)).alias("earned"),
        F.sum(F.when(wanted, F.col("gain")).otherwise(0.0)).alias("gained"),
    ).join(prices, "advertiser_id").withColumn(
        "side", F.when((F.col("demand") > limit) | (F.col("price") > 0), F.signum(F.col("demand") - limit)).otherwise(0.0)
    )


def _stepped(market: DataFrame, first_step: float) -> DataFrame:
    """Prices moved towards the limit by steps that grow on the way and halve on turning back."""
    turn = F.col("side") * F.col("last_side")
    step = F.coalesce("step", F.lit(first_step)) * F.when(turn < 0, 0.5).when(turn > 0, 1.3).otherwise(1.0)
    return market.select(
        "advertiser_id",
        F.greatest(F.col("price") + F.col("side") * step, F.lit(0.0)).alias("price"),
        step.alias("step"),
        F.col("side").alias("last_side"),
    )


def place_within_limit(
    rates: DataFrame, places: int, limit: int, tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """The rows of ``rates`` to recommend: at most ``places`` per segment and ``limit`` per advertiser.

    Their total ``rate`` is at most ``tolerance`` below the highest possible.
    Rates that are zero or less add nothing and are left out.  If that isn't
    proven after ``max_rounds``, the best rows found are returned with a
    warning that gives the proven share; this can happen if an advertiser's
    rate is the same in all segments.
    """
    offers = stage(rates.where("rate > 0").select(*RATE_KEY, "rate"), "offers")
    if places < 1 or limit < 1 or offers.isEmpty():
        return offers.limit(0)
    prices = offers.select("advertiser_id").distinct().select(
        "advertiser_id", F.lit(0.0).alias("price"), F.lit(None).cast("double").alias("step"), F.lit(0.0).alias("last_side")
    )
    best, most, bound, gap, stepping = None, -1.0, math.inf, math.inf, False
    for number in range(max_rounds):
        prices = stage(prices, "prices")
        bids = stage(_bids(offers, prices, places, limit), "bids")
        market = stage(_market(bids, prices, limit), "market")
        earned, gained, priced, short = market.agg(F.sum("earned"), F.sum("gained"), F.sum("price"), F.count_if(F.col("side") > 0)).first()
        if earned > most:
            best, most = bids, earned
        bound = min(bound, gained + limit * priced)
        if most >= (1 - tolerance) * bound:
            break
        stepping = stepping or (number > 0 and bound - most > STUCK * gap)
        gap = bound - most
        if stepping:
            prices = _stepped(market, gap / (limit * max(short, 1)))
        else:
            # All advertisers move at once, so after the first round each goes only part of the way.
            part = 0.7 if number else 1.0
            moved = F.col("price") + part * (F.col("clearing") - F.col("price"))
            prices = market.select("advertiser_id", moved.alias("price"), "step", "last_side")
    else:
        warnings.warn(f"recommendations within the limits reach at least {most / bound:.1%} of the highest total", stacklevel=2)
    return best.where("granted").select(*RATE_KEY, "rate")


def recommend_within_limit(
    impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N, lists_per_advertiser: float = 0.05
) -> DataFrame:
    """Lists of at most ``n`` advertisers, each in at most a share of all segments' lists.

    The share, ``lists_per_advertiser``, is rounded up to whole lists.  Takes
    cleaned inputs; infinite revenues are left out.  Every segment with a
    matched click has a row; its list is empty if all its advertisers earn more
    elsewhere.
    """
    finite = clicks.where(~F.col("revenue").isin(float("inf"), float("-inf")))
    rates = stage(advertiser_rates(impressions, finite), "rates")
    segments = rates.select(*SEGMENT).distinct()
    # Rounded before it is rounded up, because 0.05 * 60 is a little more than 3.
    limit = math.ceil(round(segments.count() * lists_per_advertiser, 6))
    lists = recommendation_lists(rank_advertisers(place_within_limit(rates, n, limit)), n)
    return segments.join(lists, SEGMENT, "left").select(
        *SEGMENT, F.coalesce("recommended_advertiser_ids", F.array().cast("array<bigint>")).alias("recommended_advertiser_ids")
    )
