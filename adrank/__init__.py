"""Advertiser recommendation on Spark.

Reads ad impression and click logs, drops incomplete records, matches every
click to the impressions that carry its id, scores each advertiser by revenue
per matched click within every app and country, and returns the best N
advertisers per segment.  Around that core sit ingest of raw JSON feed files,
exports, data-quality reports, incremental (day-at-a-time) maintenance and
Structured Streaming versions of the same computation.

Every step is a function from DataFrames to a DataFrame built from Spark's
own operators, so the same code plans the same way on a laptop and on a
cluster.  The caller owns the ``SparkSession``.
"""

from adrank.operators.cleaning import clean_clicks, clean_impressions, drop_incomplete
from adrank.operators.matching import click_impression_join
from adrank.operators.ranking import collect_ordered, top_n, with_rank
from adrank.operators.rates import advertiser_rates, daily_advertiser_rates
from adrank.plans.recommend import recommend

__all__ = [
    "advertiser_rates",
    "clean_clicks",
    "clean_impressions",
    "click_impression_join",
    "collect_ordered",
    "daily_advertiser_rates",
    "drop_incomplete",
    "recommend",
    "top_n",
    "with_rank",
]
