"""Sketches and sampling: error bounds, exactness where promised, pair-preserving samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from adrank.operators.approx import (
    approx_distinct_advertisers,
    median_click_revenue,
    sample_by_impression,
)
from adrank.operators.cleaning import clean_impressions, clean_inputs
from adrank.plans import runs
from adrank.plans.recommend import recommend
from adrank.sources import tables


def test_distinct_estimates_within_five_percent(spark, sf01):
    imps = clean_impressions(tables.impressions(spark, sf01))
    est = approx_distinct_advertisers(imps)
    exact = imps.groupBy("app_id").agg(F.countDistinct("advertiser_id").alias("exact"))
    rows = est.join(exact, "app_id").collect()
    assert rows and len(rows) == exact.count()
    assert all(abs(r.estimated_advertisers - r.exact) <= 0.05 * r.exact for r in rows)


def test_median_is_the_lower_median_of_pairs(spark):
    imps = spark.createDataFrame(
        [("a", 1, "US", 1), ("a", 1, "US", 2), ("b", 1, "US", 1), ("c", 2, "DE", 1)],
        "id string, app_id long, country_code string, advertiser_id long")
    clicks = spark.createDataFrame(
        [("a", 5.0), ("a", 1.0), ("b", float("inf")), ("b", 2.0), ("c", 3.0)],
        "impression_id string, revenue double")
    got = {(r.app_id, r.country_code): (r.click_rows, r.median_revenue)
           for r in median_click_revenue(imps, clicks).collect()}
    # Pairs of (1, US): a twice x [5, 1] and b x [inf, 2] -> 1, 1, 2, 5, 5, inf.
    assert got == {(1, "US"): (6, 2.0), (2, "DE"): (1, 3.0)}


def test_full_sample_is_the_whole_input(spark, sf01):
    imps, clicks = clean_inputs(tables.impressions(spark, sf01), tables.clicks(spark, sf01))
    whole = recommend(imps, clicks, clean=False)
    sampled = recommend(*sample_by_impression(imps, clicks, 1.0), clean=False)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, sampled.collect()))


def test_sample_keeps_all_rows_of_kept_ids(spark, sf01):
    imps, clicks = clean_inputs(tables.impressions(spark, sf01), tables.clicks(spark, sf01))
    s_imps, s_clicks = sample_by_impression(imps, clicks, 0.3, seed=7)
    kept = {r.id for r in s_imps.select("id").distinct().collect()}
    all_ids = {r.id for r in imps.select("id").distinct().collect()}
    assert 0.2 * len(all_ids) < len(kept) < 0.4 * len(all_ids)
    assert imps.where(F.col("id").isin(list(kept))).count() == s_imps.count()
    click_ids = {r.impression_id for r in s_clicks.select("impression_id").distinct().collect()}
    assert all(
        (i in kept) or (i not in all_ids) for i in click_ids
    )
    expected = clicks.where(F.col("impression_id").isin(list(kept))).count()
    assert s_clicks.join(imps.select(F.col("id").alias("impression_id")).distinct(),
                         "impression_id").count() == expected


def test_sampled_recommendations_query(spark, sf01):
    out = runs.sampled_recommendations(spark, sf01, fraction=0.5)
    assert out.columns == ["app_id", "country_code", "recommended_advertiser_ids"]
    assert out.count() > 0


def _python_keeps(impression_id, fraction, seed):
    """Spark's seeded xxhash64 of the id, reproduced with the xxhash package (standard XXH64)."""
    import xxhash

    seed_hash = xxhash.xxh64_intdigest(int(seed).to_bytes(4, "little", signed=True), seed=42)
    bucket = xxhash.xxh64_intdigest(impression_id.encode("utf-8"), seed=seed_hash) % (1 << 20)
    return bucket < round(fraction * (1 << 20))


def test_sample_equals_python_selection(spark, sf01):
    imps = clean_impressions(tables.impressions(spark, sf01))
    clicks = tables.clicks(spark, sf01).where(F.col("impression_id").isNotNull())
    s_imps, s_clicks = sample_by_impression(imps, clicks, 0.25, seed=3)
    want_imps = sorted(r.id for r in imps.select("id").collect() if _python_keeps(r.id, 0.25, 3))
    assert sorted(r.id for r in s_imps.select("id").collect()) == want_imps
    want_clicks = sorted(r.impression_id for r in clicks.select("impression_id").collect()
                         if _python_keeps(r.impression_id, 0.25, 3))
    assert sorted(r.impression_id for r in s_clicks.select("impression_id").collect()) == want_clicks


def test_small_apps_are_counted_within_five_percent(spark):
    shown = spark.range(60_000).select((F.col("id") % 3000).alias("app_id"), F.pmod(F.xxhash64("id"), F.lit(15)).alias("advertiser_id"))
    exact = shown.groupBy("app_id").agg(F.countDistinct("advertiser_id").alias("exact"))
    off = approx_distinct_advertisers(shown).join(exact, "app_id").where(F.abs(F.col("estimated_advertisers") - F.col("exact")) > 0.05 * F.col("exact"))
    assert off.count() == 0
