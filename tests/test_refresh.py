"""Recommendations brought forward day by day as files are delivered."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.plans import jobs
from adrank.plans.refresh import RecommendationRefresh, run_refresh_job
from adrank.schemas import FEED_FILES


def impressions(*rows):
    return json.dumps([dict(zip(("id", "app_id", "country_code", "advertiser_id"), r)) for r in rows])


def clicks(*rows):
    return json.dumps([dict(zip(("impression_id", "revenue"), r)) for r in rows])


# Made-up deliveries: (day, feed, path, body).
DELIVERED = [
    (1, "impressions", "a", impressions(("x", 1, "US", 7), ("y", 1, "US", 8), ("z", 2, "DE", 7))),
    (1, "clicks", "c", clicks(("x", 1.0), ("y", 2.0))),
    (2, "clicks", "d", clicks(("z", 5.0), ("x", float("inf")))),
    (2, "other", "a", "[]"),
    (3, "clicks", "d", clicks(("x", 0.5))),
    (4, "impressions", "a", "[{broken"),
    (4, "impressions", "b", impressions(("y", 1, "US", 9), ("y", 1, "", 9))),
    (6, "impressions", "a", impressions(("x", 1, "US", 7), ("z", 2, "DE", 7), ("z", 2, "DE", 7))),
    (6, "impressions", "a", impressions(("x", 1, "US", 7))),
]


@pytest.fixture()
def files(spark):
    rows = [(i, feed, path, dt.datetime(2026, 3, day, 12), body) for i, (day, feed, path, body) in enumerate(DELIVERED)]
    return spark.createDataFrame(rows, FEED_FILES)


def lists(df):
    return {(r.app_id, r.country_code): r.recommended_advertiser_ids for r in df.collect()}


def expected_changes(spark, files, folder):
    """The whole job over all files received so far, once per day, and what differs from the day before."""
    out, before = set(), {}
    for day in sorted({d for d, *_ in DELIVERED}):
        so_far = files.where(utc_day("received_at") <= F.lit(dt.date(2026, 3, day)))
        now = lists(jobs.run_feed_job(spark, so_far, f"{folder}/job-{day}"))
        for segment in {*now, *before}:
            new, old = now.get(segment), before.get(segment)
            if new != old:
                out.add((dt.date(2026, 3, day), *segment, str(new), str(old)))
        before = now
    return out


def found(changes):
    return {(r.day, r.app_id, r.country_code, str(r.recommended_advertiser_ids), str(r.previous_advertiser_ids)) for r in changes.collect()}


def test_changes_equal_the_whole_job_after_every_day(spark, files, scratch_dir):
    want = expected_changes(spark, files, scratch_dir)
    refresh = RecommendationRefresh(spark, f"{scratch_dir}/refresh")
    # Two days first, then a day that stops before it is marked as applied, then everything.
    run_refresh_job(refresh, files.where("day(received_at) <= 2"))
    commit = refresh.logs["changes"].commit
    refresh.logs["changes"].commit = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        run_refresh_job(refresh, files)
    refresh.logs["changes"].commit = commit
    again = RecommendationRefresh(spark, f"{scratch_dir}/refresh")
    assert found(run_refresh_job(again, files)) == want
    assert found(run_refresh_job(again, files)) == want
    assert not again.apply_day(files, dt.date(2026, 3, 3))
    assert lists(spark.read.parquet(f"{scratch_dir}/refresh/current")) == lists(jobs.run_feed_job(spark, files, f"{scratch_dir}/last"))


def test_no_files(spark, files, scratch_dir):
    assert run_refresh_job(RecommendationRefresh(spark, scratch_dir), files.limit(0)).collect() == []
