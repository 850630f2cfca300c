"""Stream clean-up of the collector's log: repeats, late lines, batch splits and restarts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from adrank.schemas import AD_LOG
from adrank.streaming.log_cleanup import CleanLog, clean_up_by_day
from adrank.streaming.snapshots import SnapshotStore
from adrank.streaming.sources import folder_stream

T0 = dt.datetime(2026, 3, 2)


def made_up_lines(seed=3, size=300):
    """Made-up lines in order of receipt: few contents, NULL and NaN, ties, and delays around a day."""
    rng = random.Random(seed)
    lines = []
    for _ in range(size):
        event = T0 + dt.timedelta(hours=rng.randrange(0, 96, 4))
        delay = rng.choice([0, 0, 1, 12, 24, 24, 25, 60])
        content = ("click", rng.choice(["a", None]), None, None, None, rng.choice([1.0, None, math.nan]), event)
        lines.append((*content, event + dt.timedelta(hours=delay)))
    ids = rng.sample(range(size), size)
    return sorted(((i, *line) for i, line in zip(ids, lines)), key=lambda r: r[8])


def expected(lines):
    """Ids of the lines returned and of the late ones, in plain Python."""
    late = {r[0] for r in lines if r[8] - r[7] > dt.timedelta(hours=24)}
    first = {}
    for r in sorted((r for r in lines if r[0] not in late), key=lambda r: (r[8], r[0])):
        first.setdefault(str(r[1:8]), r[0])
    return set(first.values()), late


def ids(df):
    found = [r.line_id for r in df.select("line_id").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("batches", [1, 5])
def test_any_split_equals_brute_force(spark, scratch_dir, batches):
    lines = made_up_lines()
    moments = sorted({r[8] for r in lines})
    step = -(-len(moments) // batches)
    for k in range(batches):
        part = set(moments[k * step:(k + 1) * step])
        spark.createDataFrame([r for r in lines if r[8] in part], AD_LOG).write.parquet(f"{scratch_dir}/in/{k}")
        # Each round is a restart from the checkpoint.
        for query in CleanLog(spark, f"{scratch_dir}/out").start(folder_stream(spark, f"{scratch_dir}/in/*", AD_LOG)):
            query.awaitTermination()
    clean = CleanLog(spark, f"{scratch_dir}/out")
    assert (ids(clean.lines()), ids(clean.late_lines())) == expected(lines)


def test_job_goes_on_where_it_stopped_and_forgets_old_lines(spark, scratch_dir):
    lines = made_up_lines(seed=4)
    log = spark.createDataFrame(lines, AD_LOG)
    clean = CleanLog(spark, scratch_dir)
    clean_up_by_day(log.where("received_at < '2026-03-04'"), clean)
    assert ids(clean_up_by_day(log, clean)) == expected(lines)[0]
    assert ids(clean_up_by_day(log, clean)) == expected(lines)[0]
    state = spark.read.format("statestore").load(f"{scratch_dir}/checkpoints/lines")
    oldest = state.selectExpr("min(key.event_time)").first()[0]
    assert oldest is None or oldest >= max(r[7] for r in lines) - dt.timedelta(hours=26)


def test_batches_do_not_read_all_lines_returned_before(spark, scratch_dir, monkeypatch):
    whole, read = SnapshotStore.committed, []
    monkeypatch.setattr(SnapshotStore, "committed", lambda self, **bounds: read.append(bounds) or whole(self, **bounds))
    lines = made_up_lines(seed=5, size=60)
    lines += lines[::7]  # the same row twice
    found = clean_up_by_day(spark.createDataFrame(lines, AD_LOG), CleanLog(spark, scratch_dir))
    assert ids(found) == expected(lines)[0]
    assert read == [{}]


def test_empty_log(spark, scratch_dir):
    assert clean_up_by_day(spark.createDataFrame([], AD_LOG), CleanLog(spark, scratch_dir)).count() == 0
