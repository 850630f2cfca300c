"""Streaming feed ingest: replacement by path, malformed versions, restarts."""

from __future__ import annotations

import datetime as dt
import os

from adrank.schemas import FEED_FILES
from adrank.sources.feeds import ingest_impression_files
from adrank.streaming.ingest import IngestTables, start_ingest_stream
from adrank.streaming.sources import folder_stream

T0 = dt.datetime(2026, 3, 2)

# Made-up deliveries, one list per landing file, in arrival order.
DELIVERIES = [
    [
        (1, "impressions", "in/a.json", T0, '[{"id": "a1", "app_id": 1, "country_code": "US", "advertiser_id": 5}]'),
        (2, "clicks", "in/c.json", T0, '[{"impression_id": "a1", "revenue": 1.0}]'),
        (3, "impressions", "in/b.json", T0, '[{"id": "b1", "app_id": 2, "country_code": "DE", "advertiser_id": 6},'
                                            ' {"id": "b2", "app_id": "2", "advertiser_id": 6}]'),
    ],
    [
        # A newer version of a.json that is truncated: a.json then has no records.
        (4, "impressions", "in/a.json", T0 + dt.timedelta(hours=2), '[{"id": "a9", "app_id": 1'),
        (5, "impressions", "in/d.json", T0, '{"id": "d1"}\n{"id": "d2"}'),
    ],
    [
        # An older version of b.json arriving late: the newer one stays current.
        (6, "impressions", "in/b.json", T0 - dt.timedelta(hours=1), '[{"id": "old", "app_id": 9}]'),
        (7, "impressions", "in/e.json", T0, "[]"),
        (8, "impressions", "in/f.json", T0, None),
    ],
]


def _land(spark, folder, i):
    spark.createDataFrame(DELIVERIES[i], FEED_FILES).coalesce(1).write.parquet(
        os.path.join(folder, f"part={i:03d}"))


def _run(spark, landing, root, compact_every=32):
    stream = folder_stream(spark, landing, FEED_FILES, file_glob="*.parquet", max_files_per_trigger=1)
    start_ingest_stream(stream, root, compact_every=compact_every).awaitTermination()
    return IngestTables(spark, root)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_equals_batch_ingest(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ingest")
    _land(spark, landing, 0)
    first = _run(spark, landing, root)
    assert {r.id for r in first.records().collect()} == {"a1", "b1", "b2"}
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    tables = _run(spark, landing, root)
    everything = spark.createDataFrame([r for batch in DELIVERIES for r in batch], FEED_FILES)
    assert _rows(tables.records()) == _rows(ingest_impression_files(everything))
    assert {r.id for r in tables.records().collect()} == {"b1", "b2"}
    assert {r.file_id for r in tables.quarantined().collect()} == {4, 5, 8}
    assert _rows(_run(spark, landing, root).records()) == _rows(tables.records())


def test_replayed_ingest_batch_changes_nothing(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ingest")
    for i in range(3):
        _land(spark, landing, i)
    before = _rows(_run(spark, landing, root).records())
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Forget that the last batch finished, as after a crash before its commit.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _rows(_run(spark, landing, root).records()) == before


def test_compacted_ingest_gives_the_same_records(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ingest")
    for i in range(3):
        _land(spark, landing, i)
    tables = _run(spark, landing, root, compact_every=2)
    assert tables.compacted.latest_batch() is not None
    everything = spark.createDataFrame([r for batch in DELIVERIES for r in batch], FEED_FILES)
    assert _rows(tables.records()) == _rows(ingest_impression_files(everything))
