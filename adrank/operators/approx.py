"""Cheap statistics over the full history: distinct counts, medians and samples.

* :func:`approx_distinct_advertisers` uses HyperLogLog sketches, which are
  merged map-side, so each task ships one small sketch per app.
* :func:`median_click_revenue` uses percentile sketches over the matched pairs.
* :func:`sample_by_impression` keeps a deterministic fraction of impression
  ids on *both* logs, so every pair of a kept id survives and per-advertiser
  rates stay unbiased (independent row samples would keep a pair only with
  the product of the two probabilities).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.schemas import SEGMENT

#: Log2 of the sketch's registers; counts of a few hundred and fewer come out exact.
SKETCH_PRECISION = 14
#: Percentile accuracy: a rank is off by at most one in this many rows.
MEDIAN_ACCURACY = 10_000
_HASH_BUCKETS = 1 << 20


def approx_distinct_advertisers(impressions: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Per app: ``estimated_advertisers``, a HyperLogLog estimate of its distinct advertisers.

    The sketch holds few values as they are, so small apps, where one missed
    advertiser would be a large error, are counted exactly.  Large ones are
    off by about 0.7 % on average.  An app without any advertiser has 0.
    """
    sketch = F.hll_sketch_agg("advertiser_id", precision)
    return impressions.groupBy("app_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("estimated_advertisers")
    )


def median_click_revenue(impressions: DataFrame, clicks: DataFrame,
                         accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per segment: ``click_rows`` (matched pairs) and ``median_revenue`` (lower median).

    The lower median is the value at position ``ceil(click_rows / 2)`` of the
    segment's pair revenues in ascending order (+Infinity last).  Percentile
    sketches are merged map-side, so no task orders a segment; their rank
    error is at most ``click_rows / accuracy``.
    """
    left = impressions.select("id", *SEGMENT)
    pairs = left.join(clicks.select("impression_id", "revenue"), F.col("id") == F.col("impression_id"))
    return pairs.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.percentile_approx("revenue", 0.5, accuracy).alias("median_revenue"),
    )


def impression_sample_filter(column: str | Column, fraction: float, seed: int = 0) -> Column:
    """True for a deterministic ``fraction`` of impression ids (by a seeded hash)."""
    col = F.col(column) if isinstance(column, str) else column
    bucket = F.pmod(F.xxhash64(F.lit(seed), col), F.lit(_HASH_BUCKETS))
    return bucket < F.lit(int(round(fraction * _HASH_BUCKETS)))


def sample_by_impression(
    impressions: DataFrame, clicks: DataFrame, fraction: float, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """The rows of both logs whose impression id falls in the same ``fraction`` sample."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    return (
        impressions.where(impression_sample_filter("id", fraction, seed)),
        clicks.where(impression_sample_filter("impression_id", fraction, seed)),
    )
