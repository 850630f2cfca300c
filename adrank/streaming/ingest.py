"""Continuous ingest of delivered impression files, replacing files by path.

Each micro-batch of ``feed_files`` rows is parsed like the batch ingest
(:mod:`adrank.sources.feeds`) and appended, as one committed entry, to a
file log under ``<root>/files``: one row per delivered file with its path,
version time, whether it is well formed, its parsed records, and its body
when it is malformed (so quarantined files stay available for inspection).
A replayed batch writes a new attempt of its entry and the commit marker
moves to it, so replays after a failure neither lose nor repeat files.

The record table is merge-on-read: for every path only the version with the
latest ``received_at`` (equal times: larger ``file_id``) counts, whichever
order the versions arrived in, and a malformed latest version leaves the
path without records.  The per-path choice is an aggregate over narrow
columns followed by a semi-join, so reading the table never groups records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adrank.functions.columns import latest_version
from adrank.schemas import IMPRESSION_RECORD
from adrank.sources.feeds import parsed_files
from adrank.streaming.snapshots import SnapshotStore

FILE_LOG = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("records", T.ArrayType(IMPRESSION_RECORD)),
        T.StructField("body", T.StringType()),
    ]
)


DEFAULT_COMPACT_EVERY = 32


def _latest_per_path(log: DataFrame) -> DataFrame:
    latest = log.groupBy("path").agg(F.max(latest_version()).alias("_v")).select(
        F.col("_v.file_id").alias("file_id")
    )
    return log.join(latest, "file_id", "left_semi")


class IngestTables:
    """The file log of one ingest stream and the tables read from it.

    Every ``compact_every`` batches the latest version of each path is also
    written as a compacted base, so reading the current files touches the
    base and the log entries after it, not the whole history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.files = SnapshotStore(spark, f"{root.rstrip('/')}/files", FILE_LOG)
        self.compacted = SnapshotStore(spark, f"{root.rstrip('/')}/current", FILE_LOG)

    def _versions(self, base: int | None, through: int | None) -> DataFrame:
        since = self.files.committed(after=base, through=through).drop("batch")
        return self.compacted.read(base).unionByName(since)

    def current_files(self) -> DataFrame:
        """The latest version of every path seen so far."""
        return _latest_per_path(self._versions(self.compacted.latest_batch(), None))

    def compact(self, batch_id: int) -> None:
        """Write the latest version per path through ``batch_id`` as a compacted base."""
        base = self.compacted.latest_batch(before=batch_id)
        self.compacted.commit(batch_id, _latest_per_path(self._versions(base, batch_id)))

    def records(self) -> DataFrame:
        """Impression records of the current versions: file_id, id, app_id, country_code, advertiser_id."""
        current = self.current_files().where("well_formed")
        exploded = current.select("file_id", F.explode("records").alias("_r"))
        return exploded.select("file_id", *[F.col(f"_r.{f.name}") for f in IMPRESSION_RECORD.fields])

    def quarantined(self) -> DataFrame:
        """Every malformed file as it arrived: file_id, feed, path, body."""
        return self.files.committed().where(~F.col("well_formed")).select(
            "file_id", "feed", "path", "body"
        )


def start_ingest_stream(
    feed_files: DataFrame,
    root: str,
    feed: str = "impressions",
    allow_json_lines: bool = False,
    trigger: dict | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start ingesting the ``feed`` files of a streaming ``feed_files`` DataFrame into ``root``."""
    tables = IngestTables(feed_files.sparkSession, root)

    def append(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("feed") == feed).select(
            "file_id", "feed", "path", "received_at", "body"
        )
        parsed = parsed_files(files, IMPRESSION_RECORD, allow_json_lines)
        tables.files.commit(batch_id, parsed.withColumn(
            "body", F.when(~F.col("well_formed"), F.col("body"))
        ))
        base = tables.compacted.latest_batch(before=batch_id)
        if batch_id - (base if base is not None else -1) >= compact_every:
            tables.compact(batch_id)

    return (
        feed_files.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
