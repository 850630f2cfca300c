"""Dated snapshots: what is kept, replaced and left behind."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.plans import dated_snapshots
from adrank.plans.dated_snapshots import DatedSnapshots, publish_daily_snapshots
from adrank.plans.recommend import recommend
from adrank.schemas import RECOMMENDATIONS
from adrank.sources import tables


def day(n):
    return dt.date(2026, 3, n)


def rows(df):
    return sorted((r.snapshot_day, r.app_id, r.country_code, r.recommended_advertiser_ids) for r in df.collect())


def test_snapshots_equal_the_recommender_on_earlier_rows(spark, sf001, scratch_dir):
    impressions, clicks = tables.impressions(spark, sf001), tables.clicks(spark, sf001)
    got = publish_daily_snapshots(DatedSnapshots(spark, scratch_dir), impressions, clicks)
    days = sorted(r.d for r in impressions.select(utc_day("event_time").alias("d")).distinct().collect())
    want = []
    for d in days[-3:]:
        known = [df.where(utc_day("event_time") <= F.lit(d)) for df in (impressions, clicks)]
        want += [(d, *r) for r in recommend(*known).collect()]
    assert rows(got) == sorted(want)


def test_newest_three_remain_after_a_stop_anywhere(spark, scratch_dir, monkeypatch):
    lists = lambda n: spark.createDataFrame([(1, "US", [n])], RECOMMENDATIONS)
    kept = lambda: {(r[0].day, r[3][0]) for r in rows(DatedSnapshots(spark, scratch_dir).read())}
    store = DatedSnapshots(spark, scratch_dir)
    for n in range(1, 5):
        store.publish(day(n), lists(n))
    assert kept() == {(2, 2), (3, 3), (4, 4)}
    for name in ("write_text_file", "sinks.write_table"):
        with monkeypatch.context() as stopped:
            stopped.setattr(f"{dated_snapshots.__name__}.{name}", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError):
                store.publish(day(5), lists(5))
        assert kept() == {(2, 2), (3, 3), (4, 4)}
    store.publish(day(5), lists(5).limit(0))
    store.publish(day(4), lists(40))
    store.publish(day(1), lists(1))
    assert kept() == {(3, 3), (4, 40)} and len(store.slots()) == 3
    # The data of what has expired is gone.
    everything = [spark.read.parquet(f"{scratch_dir}/{name}").count() for name in os.listdir(scratch_dir) if name.startswith("slot=")]
    assert sum(everything) == 2
