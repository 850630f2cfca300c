"""Data-quality reports on the raw logs.

Each report is one or two aggregations.  Counts of repeated rows compare whole
rows with NULL equal to NULL (and NaN equal to NaN), which is what grouping
by every column does; the grouping is partially aggregated on the map side,
so exact repeats collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.columns import all_present, is_alpha2_code
from adrank.operators.cleaning import clean_impressions as clean
from adrank.operators.matching import orphan_clicks
from adrank.schemas import CLICK_FIELDS, IMPRESSION_FIELDS


#: Most ids that can count as frequent.
MOST_FREQUENT = 1000


def _count_where(cond, weight: str = "_rows"):
    return F.coalesce(F.sum(F.when(cond, F.col(weight)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with ``_rows``, how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))


def impression_quality_report(impressions: DataFrame) -> DataFrame:
    """One row: total, NULLs per field, empty countries, repeated rows, rows kept by cleaning."""
    rows = _distinct_rows(impressions)
    kept = all_present(impressions, IMPRESSION_FIELDS) & (F.col("country_code") != "")
    return rows.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        *[_count_where(F.col(c).isNull()).alias(f"null_{c}") for c in IMPRESSION_FIELDS],
        _count_where(F.col("country_code") == "").alias("empty_country_code"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _count_where(kept).alias("kept_rows"),
    )


def click_quality_report(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """One row over the click table: missing ids, bad revenues, repeats, kept and unmatched rows.

    ``unmatched_rows`` counts kept clicks whose impression id is not the id of
    any impression kept by cleaning (``impressions`` are the raw impressions).
    They are counted by an anti-join of the kept clicks alone, so clicks
    without an id never meet in a join task; the two one-row results are added.
    """
    revenue = F.col("revenue")
    kept = all_present(clicks, CLICK_FIELDS)
    infinite = revenue.isin(float("inf"), float("-inf"))
    counts = _distinct_rows(clicks).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        _count_where(F.col("impression_id").isNull()).alias("null_impression_id"),
        _count_where(revenue.isNull()).alias("null_revenue"),
        _count_where(F.isnan(revenue)).alias("nan_revenue"),
        _count_where(infinite).alias("infinite_revenue"),
        _count_where((revenue < 0) & (revenue != float("-inf"))).alias("negative_revenue"),
        _count_where(revenue == 0).alias("zero_revenue"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _count_where(kept).alias("kept_rows"),
        F.lit(0).cast("bigint").alias("unmatched_rows"),
    )
    unmatched = orphan_clicks(clean(impressions), clicks.where(kept)).agg(F.count(F.lit(1)).alias("unmatched_rows"))
    both = counts.unionByName(unmatched, allowMissingColumns=True)
    return both.agg(*[F.sum(c).alias(c) for c in counts.columns])


def _frequent_ids(impressions: DataFrame) -> list[str]:
    """Ids with more rows than a shuffle partition has on average, by an estimate that needs bounded memory."""
    parts = min(int(impressions.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_FREQUENT)
    top = F.expr(f"approx_top_k(id, {MOST_FREQUENT}, {10 * MOST_FREQUENT})")
    found = impressions.agg(top.alias("ids"), F.count("id").alias("rows")).first()
    return [x["item"] for x in found.ids or [] if x["count"] * parts > found.rows]


def _copies_by_id(impressions: DataFrame) -> DataFrame:
    per_id = _distinct_rows(impressions).groupBy("id").agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.size(F.collect_set("advertiser_id")).cast("bigint").alias("advertisers"),
    )
    return per_id.where(F.col("row_count") >= 2)


def duplicate_impression_ids(impressions: DataFrame) -> DataFrame:
    """Ids occurring in two or more rows: row_count, distinct_rows, advertisers.

    ``distinct_rows = 1`` means plain repeats; more means conflicting copies.
    ``advertisers`` counts distinct non-NULL advertiser ids of the id.

    The rows of an id meet in one task, where ids that occur once are dropped
    before any row is compared.  Ids too frequent for that are aggregated
    before their rows are shuffled.
    """
    known = impressions.where(F.col("id").isNotNull())
    frequent = _frequent_ids(known)
    is_frequent = F.col("id").isin(frequent)
    rows = known.where(~is_frequent) if frequent else known
    repeated = rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("id"))).where(F.col("_copies") > 1)
    found = _copies_by_id(repeated.drop("_copies"))
    return found.union(_copies_by_id(known.where(is_frequent))) if frequent else found


def country_code_anomalies(impressions: DataFrame) -> DataFrame:
    """Non-NULL country codes that are not two ASCII upper-case letters, with row counts."""
    code = F.col("country_code")
    odd = impressions.where(code.isNotNull() & ~is_alpha2_code(code))
    return odd.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    ).withColumn("kept_by_cleaning", F.col("country_code") != "")
