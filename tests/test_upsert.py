"""Day-at-a-time totals: order, re-application, restart and batch boundaries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adrank.operators.cleaning import clean_inputs
from adrank.operators.rates import advertiser_rates, daily_advertiser_rates
from adrank.plans import runs
from adrank.plans.upsert import RatesLedger, run_daily_upsert, stage_daily_deltas
from adrank.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ledger_equals_whole_history_and_reapplying_changes_nothing(spark, sf001, scratch_dir):
    imps, clicks = clean_inputs(tables.impressions(spark, sf001), tables.clicks(spark, sf001))
    daily = daily_advertiser_rates(imps, clicks)
    ledger = RatesLedger(spark, os.path.join(scratch_dir, "ledger"))
    staged = stage_daily_deltas(daily, os.path.join(scratch_dir, "daily"))
    days = sorted(r.day for r in staged.select("day").distinct().collect())
    assert len(days) > 1
    # Apply the first half, then stop: a restart resumes at the first unapplied day.
    for day in days[: len(days) // 2]:
        assert ledger.apply_day(day, staged.where(staged.day == day))
    assert not ledger.apply_day(days[0], staged.where(staged.day == days[0]))
    resumed = RatesLedger(spark, ledger.root)
    final = run_daily_upsert(resumed, daily, os.path.join(scratch_dir, "daily2"))
    assert resumed.applied_days() == days
    assert _rows(final) == _rows(advertiser_rates(imps, clicks))
    again = run_daily_upsert(resumed, daily, os.path.join(scratch_dir, "daily3"))
    assert _rows(again) == _rows(final)


def test_logs_without_matches_give_an_empty_table(spark, scratch_dir):
    times = "2026-03-02 00:00:00"
    impressions = spark.createDataFrame([("a", 1, "US", 2, times)], "id string, app_id long, country_code string, advertiser_id long, event_time string")
    clicks = spark.createDataFrame([("b", 1.0, times)], "impression_id string, revenue double, event_time string")
    base = os.path.join(scratch_dir, "logs")
    for name, df in (("impressions", impressions), ("ad_clicks", clicks)):
        df.withColumn("event_time", F.col("event_time").cast("timestamp")).write.parquet(f"{base}/{name}.parquet")
    assert runs.cumulative_rates_upsert(spark, base, os.path.join(scratch_dir, "ledger")).collect() == []
