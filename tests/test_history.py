"""Backtests and predictions against recomputing each day from the raw logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank.operators.cleaning import clean_inputs
from adrank.operators.matching import click_impression_join
from adrank.plans import runs
from adrank.plans.history import predict_next_day
from adrank.plans.recommend import recommend
from adrank.sources import tables


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_backtest_equals_daily_recomputation(spark, data_root, sample):
    base = f"{data_root}/{sample}"
    imps, clicks = clean_inputs(tables.impressions(spark, base), tables.clicks(spark, base))
    pairs = click_impression_join(imps, clicks).select("app_id", "country_code", "advertiser_id", "revenue", F.to_date("impression_time").alias("day")).toPandas()
    got = {(r.day, r.app_id, r.country_code): r for r in runs.backtest_recommendations(spark, base).collect()}
    assert sum(r.click_rows for r in got.values()) == len(pairs)
    for day in sorted(set(pairs.day))[::3]:
        start = F.lit(dt.datetime.combine(day, dt.time()))
        lists = {(r.app_id, r.country_code): r.recommended_advertiser_ids
                 for r in recommend(imps.where(F.col("event_time") < start), clicks.where(F.col("event_time") < start), clean=False).collect()}
        for segment, rows in pairs[pairs.day == day].groupby(["app_id", "country_code"]):
            r, known = got[(day, *segment)], lists.get(segment)
            caught = rows[rows.advertiser_id.isin(known or [])]
            assert r.recommended_advertiser_ids == known
            assert (r.click_rows, r.recommended_click_rows) == (len(rows), len(caught))
            assert str(r.recommended_revenue) == str(float(caught.revenue.sum()))


def _error(rows, column):
    return sum(r.click_rows * abs(r[column] - r.actual_rate) for r in rows)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_predictions_beat_the_median(spark, data_root, sample):
    base = f"{data_root}/{sample}"
    imps, clicks = clean_inputs(tables.impressions(spark, base), tables.clicks(spark, base))
    rows = predict_next_day(imps, clicks)
    last = imps.join(clicks.where(F.abs("revenue") < float("inf")), F.col("id") == F.col("impression_id")).agg(F.max(F.to_date(imps["event_time"]))).first()[0]
    pairs = click_impression_join(imps, clicks).where((F.to_date("impression_time") < F.lit(last)) & (F.to_date("click_time") < F.lit(last)) & (F.abs("revenue") < float("inf")))
    rows = rows.withColumn("median", F.lit(pairs.agg(F.median("revenue")).first()[0])).collect()
    assert rows and _error(rows, "predicted_rate") <= 0.8 * _error(rows, "median")


def test_last_day_changes_no_prediction(spark, sf001):
    imps, clicks = clean_inputs(tables.impressions(spark, sf001), tables.clicks(spark, sf001))
    last = imps.agg(F.max(F.to_date("event_time"))).first()[0]
    changed = clicks.withColumn("revenue", F.when(F.to_date("event_time") >= F.lit(last), F.col("revenue") * 9 + 1).otherwise(F.col("revenue")))
    predictions = [sorted((str(tuple(r)[:3]), r.predicted_rate) for r in predict_next_day(imps, c).collect()) for c in (clicks, changed)]
    assert predictions[0] == predictions[1]


def test_ingest_report_counts_files_and_records(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    got = runs.ingest_feeds_job(spark, base, scratch_dir + "/tables").collect()
    again = runs.ingest_feeds_job(spark, base, scratch_dir + "/tables").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    report = runs.feed_file_report(spark, base).where(F.col("feed").isin("impressions", "clicks")).toPandas()
    for feed, rows in report.groupby("feed"):
        own = [r for r in got if r.feed == feed]
        assert sum(r.loaded_files for r in own) == rows.well_formed.sum()
        assert sum(r.quarantined_files for r in own) == (~rows.well_formed).sum()
        assert sum(r.records for r in own) == rows.records.sum()
