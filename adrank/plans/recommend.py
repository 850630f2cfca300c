"""The recommender: top N advertisers by revenue per click for every app and country.

    clean -> match clicks to impressions -> rate per advertiser
          -> rank within (app_id, country_code) -> keep N -> ordered id list

Planned by Spark as: two pushed-down Parquet scans, a shuffle join on the
impression id (clicks pre-folded per id on the same exchange), a partial and
final aggregate on the advertiser key, a per-task ``WindowGroupLimit`` before
the segment shuffle, the window, and a list aggregate that reuses the
window's partitioning.  No Python runs inside the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import ratio
from adrank.operators.cleaning import clean_inputs
from adrank.operators.matching import clicks_per_impression
from adrank.operators.ranking import rank_advertisers, recommendation_lists
from adrank.operators.rates import advertiser_rates, daily_advertiser_rates
from adrank.schemas import RATE_KEY, SEGMENT

DEFAULT_N = 5


def recommend_from_rates(rates: DataFrame, n: int = DEFAULT_N, ties: str = "row_number",
                         segment: list[str] = SEGMENT) -> DataFrame:
    """Recommendation lists from a rate table (one row per advertiser key with ``rate``)."""
    return recommendation_lists(rank_advertisers(rates, ties, segment), n, segment)


def recommend(
    impressions: DataFrame,
    clicks: DataFrame,
    n: int = DEFAULT_N,
    ties: str = "row_number",
    keep_empty_country: bool = False,
    clean: bool = True,
) -> DataFrame:
    """For every (app_id, country_code), the ``n`` advertisers with the best revenue per click.

    Columns: app_id, country_code, recommended_advertiser_ids (best first).
    Segments without a matched click are absent; ``n <= 0`` gives no rows.
    ``ties`` picks the tie policy (see :mod:`adrank.operators.ranking`);
    ``keep_empty_country`` makes ``''`` a country of its own.  Pass
    ``clean=False`` for inputs that are already clean.
    """
    if clean:
        impressions, clicks = clean_inputs(impressions, clicks, keep_empty_country)
    return recommend_from_rates(advertiser_rates(impressions, clicks), n, ties)


def ranked_rates(impressions: DataFrame, clicks: DataFrame, ties: str = "row_number") -> DataFrame:
    """Rates of cleaned inputs with their ``rank`` inside the segment."""
    impressions, clicks = clean_inputs(impressions, clicks)
    return rank_advertisers(advertiser_rates(impressions, clicks), ties)


def top_advertiser_rows(impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Long form of the recommendation: the kept rate rows with their rank."""
    ranked = ranked_rates(impressions, clicks)
    return ranked.where(F.col("rank") <= F.lit(int(n)))


def best_advertiser(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """The rank-1 advertiser of every segment with its rate and matched click count."""
    ranked = ranked_rates(impressions, clicks)
    return ranked.where(F.col("rank") == 1).select(
        *SEGMENT, "advertiser_id", "rate", "impression_count"
    )


def recommend_by_day(impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Top ``n`` per UTC serving day, app and country; columns day, app_id, country_code, list."""
    impressions, clicks = clean_inputs(impressions, clicks)
    daily = daily_advertiser_rates(impressions, clicks)
    return recommend_from_rates(daily, n, segment=["day", *SEGMENT])


def per_impression_rates(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Revenue per distinct impression served, counting impressions without clicks as 0.

    Impressions are the distinct (id, app_id, country_code, advertiser_id)
    rows; each earns the revenue of all clicks carrying its id.  Columns:
    the advertiser key, impression_count (distinct impressions),
    total_revenue and rate.
    """
    shown = impressions.select("id", *RATE_KEY).distinct()
    per_id = clicks_per_impression(clicks)
    earned = shown.join(per_id, shown["id"] == per_id["impression_id"], "left")
    totals = earned.groupBy(*RATE_KEY).agg(
        F.count(F.lit(1)).alias("impression_count"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("total_revenue"),
    )
    return totals.withColumn("rate", ratio("total_revenue", "impression_count"))


def recommend_per_impression(impressions: DataFrame, clicks: DataFrame,
                             n: int = DEFAULT_N) -> DataFrame:
    """The recommender scored by revenue per impression instead of per click.

    Every segment of the cleaned impressions appears, also those without
    clicks (their lists are the ``n`` smallest advertiser ids).
    """
    impressions, clicks = clean_inputs(impressions, clicks)
    return recommend_from_rates(per_impression_rates(impressions, clicks), n)


def tied_cutoff_segments(impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Segments whose top-``n`` cut falls inside a group of equal rates.

    Columns: app_id, country_code, cutoff_rate (the rate at rank n, equal to
    the one at rank n + 1), tied_advertisers (advertisers of the segment with
    that rate) and kept (how many of them are within the top n).  The window
    over (segment, rate) reuses the segment partitioning of the ranking, so it
    adds no shuffle.
    """
    ranked = ranked_rates(impressions, clicks)
    same_rate = Window.partitionBy(*SEGMENT, "rate")
    n = int(n)
    flagged = ranked.select(
        *SEGMENT, "rate", "rank",
        F.count(F.lit(1)).over(same_rate).alias("tied_advertisers"),
        F.count_if(F.col("rank") <= F.lit(n)).over(same_rate).alias("kept"),
        F.max("rank").over(same_rate).alias("_last_rank"),
    )
    return flagged.where((F.col("rank") == F.lit(n)) & (F.col("_last_rank") > F.lit(n))).select(
        *SEGMENT,
        F.col("rate").alias("cutoff_rate"),
        F.col("tied_advertisers").cast("bigint"),
        F.col("kept").cast("bigint"),
    )

