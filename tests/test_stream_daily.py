"""Daily recommendations under a watermark: final days, late rows, restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from adrank.plans.recommend import recommend_by_day
from adrank.schemas import CLICKS, IMPRESSIONS
from adrank.streaming.daily import DailyTables, start_daily_stream
from adrank.streaming.sources import folder_stream

D = dt.datetime(2026, 3, 2)


def h(hours):
    return D + dt.timedelta(hours=hours)


# Made-up rows per landing file: (impressions, clicks).
BATCHES = [
    (
        [("a", 1, "US", 10, h(1)), ("b", 1, "US", 20, h(2)), ("c", 1, "US", 30, h(3)),
         ("a", 1, "US", 10, h(1))],
        [("a", 2.0, h(1.5)), ("b", 3.0, h(2.5)), ("c", 3.0, h(20))],
    ),
    (
        [("d", 1, "US", 40, h(30)), ("e", 1, "US", 50, h(50)), ("f", 2, "DE", 60, h(55))],
        # A click for a day-one impression arriving while day one is still open.
        [("d", 5.0, h(31)), ("e", 1.0, h(51)), ("a", 1.0, h(26)), ("f", 4.0, h(56))],
    ),
    (
        # Rows of day one arriving after it was made final: discarded.
        [("g", 1, "US", 70, h(80)), ("late", 1, "US", 99, h(5))],
        [("late", 100.0, h(6)), ("g", 1.0, h(81)), ("b", 50.0, h(7))],
    ),
]


def _land(spark, landing, i):
    imps, clks = BATCHES[i]
    spark.createDataFrame(imps, IMPRESSIONS).coalesce(1).write.parquet(
        os.path.join(landing, "impressions", f"part={i:03d}"))
    spark.createDataFrame(clks, CLICKS).coalesce(1).write.parquet(
        os.path.join(landing, "clicks", f"part={i:03d}"))


def _run(spark, landing, root):
    imps = folder_stream(spark, os.path.join(landing, "impressions"), IMPRESSIONS,
                         file_glob="*.parquet", max_files_per_trigger=1)
    clks = folder_stream(spark, os.path.join(landing, "clicks"), CLICKS,
                         file_glob="*.parquet", max_files_per_trigger=1)
    start_daily_stream(imps, clks, root, n=5, delay="1 hour", grace="6 hours").awaitTermination()
    return DailyTables(spark, root)


def _lists(df):
    return sorted((r.day, r.app_id, r.country_code, tuple(r.recommended_advertiser_ids))
                  for r in df.collect())


def test_final_days_match_batch_and_late_rows_are_dropped(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "daily")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    first = _lists(_run(spark, landing, root).final_days())
    _land(spark, landing, 2)
    tables = _run(spark, landing, root)
    got = _lists(tables.final_days())
    # Batch rows that were on time (everything but the last landing file's day-one rows).
    on_time_imps = [r for b in BATCHES[:2] for r in b[0]] + [BATCHES[2][0][0]]
    on_time_clicks = [r for b in BATCHES[:2] for r in b[1]] + [BATCHES[2][1][1]]
    expected = recommend_by_day(spark.createDataFrame(on_time_imps, IMPRESSIONS),
                                spark.createDataFrame(on_time_clicks, CLICKS))
    final_days = {r[0] for r in got}
    assert final_days == {dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)}
    assert got == _lists(expected.where(F.col("day").isin(sorted(final_days))))
    assert first == [r for r in got if r[0] < dt.date(2026, 3, 4)]


def test_a_batch_is_read_once(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "daily")
    _land(spark, landing, 0)
    read = spark.sparkContext.accumulator(0)

    def count(app_id):
        read.add(1)
        return app_id

    # Spark may call other functions more than once for a row.
    counted = F.udf(count, "long").asNondeterministic()
    imps = folder_stream(spark, os.path.join(landing, "impressions"), IMPRESSIONS, file_glob="*.parquet")
    clks = folder_stream(spark, os.path.join(landing, "clicks"), CLICKS, file_glob="*.parquet")
    start_daily_stream(imps.withColumn("app_id", counted("app_id")), clks, root).awaitTermination()
    assert read.value == len(BATCHES[0][0])
