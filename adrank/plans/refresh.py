"""Keeping recommendations up to date as feed files are delivered.

Every delivery day is applied once, and only its own files are parsed.  A file
that is delivered again replaces its earlier records: matched pairs are kept
per pair of files, so those of a replaced file simply stop counting, and
nothing has to be subtracted.  Only the lists of segments that the day touched
are worked out again.

A :class:`RecommendationRefresh` keeps five logs below one folder, each with a
part per day: ``files``, ``impressions``, ``clicks``, ``pairs`` and ``changes``.
The part of ``changes`` is written last and marks the day as applied, so a run
that stopped starts again with the first unapplied day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.columns import latest_version, utc_day
from adrank.operators.cleaning import clean_clicks, clean_impressions
from adrank.operators.matching import join_on
from adrank.operators.rates import with_rate
from adrank.operators.sizing import broadcast_if_small
from adrank.plans.recommend import DEFAULT_N, recommend_from_rates
from adrank.schemas import CLICK_RECORD, IMPRESSION_RECORD, RATE_KEY, RECOMMENDATIONS, SEGMENT
from adrank.sources import feeds, sinks
from adrank.storage import staged
from adrank.streaming.snapshots import SnapshotStore

_FILE = T.StructField("file_id", T.LongType())
_LIST = RECOMMENDATIONS["recommended_advertiser_ids"].dataType
LOGS = {
    "files": T.StructType([T.StructField("feed", T.StringType()), T.StructField("path", T.StringType()), _FILE]),
    "impressions": T.StructType([_FILE, *IMPRESSION_RECORD.fields]),
    "clicks": T.StructType([_FILE, *CLICK_RECORD.fields]),
    "pairs": T.StructType([
        T.StructField("impression_file", T.LongType()), T.StructField("click_file", T.LongType()),
        *[f for f in IMPRESSION_RECORD.fields if f.name in RATE_KEY],
        T.StructField("clicks", T.LongType()), T.StructField("revenue", T.DoubleType()),
    ]),
    "changes": T.StructType([
        T.StructField("day", T.DateType()), *RECOMMENDATIONS.fields, T.StructField("previous_advertiser_ids", _LIST),
    ]),
}


def current_ids(files: DataFrame) -> DataFrame:
    """``file_id`` of the latest version of every path in the ``files`` log."""
    latest = files.groupBy("feed", "path").agg(F.max(F.struct("batch", "file_id")).alias("latest"))
    return latest.select("latest.file_id")


def file_pairs(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Matched pairs and their revenue per impression file, click file and advertiser key."""
    folded = clicks.groupBy("impression_id", F.col("file_id").alias("click_file")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue")
    )
    keys = [F.col("file_id").alias("impression_file"), "click_file", *RATE_KEY]
    return join_on(impressions, folded, "id", "impression_id").groupBy(*keys).agg(
        F.sum("clicks").alias("clicks"), F.sum("revenue").alias("revenue")
    )


def latest_lists(changes: DataFrame) -> DataFrame:
    """Each segment's list after the last of ``changes``; segments that have lost theirs are left out."""
    newest = Window.partitionBy(*SEGMENT).orderBy(F.desc("day"))
    last = changes.withColumn("_age", F.row_number().over(newest)).where("_age = 1")
    return last.where("recommended_advertiser_ids is not null").select(*RECOMMENDATIONS.names)


class RecommendationRefresh:
    """Recommendations of delivered files, kept below ``root`` and brought forward one delivery day at a time."""

    def __init__(self, spark: SparkSession, root: str, n: int = DEFAULT_N):
        self.n = n
        self.root = root.rstrip("/")
        self.logs = {name: SnapshotStore(spark, f"{self.root}/{name}", schema) for name, schema in LOGS.items()}

    def is_applied(self, day: dt.date) -> bool:
        return self.logs["changes"].latest_batch(before=day.toordinal() + 1) == day.toordinal()

    def _through(self, log: str, batch: int) -> DataFrame:
        return self.logs[log].committed(through=batch)

    def apply_day(self, feed_files: DataFrame, day: dt.date) -> bool:
        """Apply the files received on ``day``; False, and no change, if that was done before.

        Days have to be applied in ascending order.
        """
        if self.is_applied(day):
            return False
        batch = day.toordinal()
        received = feed_files.where(utc_day("received_at") == F.lit(day))
        delivered = received.where(F.col("feed").isin(*feeds.FEED_RECORDS)).groupBy("feed", "path")
        self.logs["files"].commit(batch, delivered.agg(F.max(latest_version()).alias("latest")).select("feed", "path", "latest.file_id"))
        new_impressions = self.logs["impressions"].commit(batch, clean_impressions(feeds.ingest_impression_files(received)))
        new_clicks = self.logs["clicks"].commit(batch, clean_clicks(feeds.ingest_click_files(received)))

        current = broadcast_if_small(current_ids(self._through("files", batch)))
        replaced = current_ids(self._through("files", batch - 1)).join(current, "file_id", "left_anti")
        earlier = self._through("impressions", batch - 1).join(current, "file_id", "left_semi")
        clicks = self._through("clicks", batch).join(current, "file_id", "left_semi")
        pairs = self.logs["pairs"].commit(
            batch, file_pairs(new_impressions, clicks).unionByName(file_pairs(earlier, new_clicks))
        )

        before, gone = self._through("pairs", batch - 1), broadcast_if_small(replaced)
        touched = pairs.select(*SEGMENT)
        for side in ("impression_file", "click_file"):
            touched = touched.union(before.join(gone, before[side] == gone["file_id"], "left_semi").select(*SEGMENT))
        with staged(touched.distinct(), "refresh-segments") as segments:
            counted = self._through("pairs", batch).join(segments, SEGMENT, "left_semi")
            for side in ("impression_file", "click_file"):
                counted = counted.join(current.withColumnRenamed("file_id", side), side, "left_semi")
            totals = counted.groupBy(*RATE_KEY).agg(
                F.sum("clicks").alias("impression_count"), F.sum("revenue").alias("total_revenue")
            )
            lists = recommend_from_rates(with_rate(totals), self.n)
            known = latest_lists(self._through("changes", batch - 1)).join(segments, SEGMENT, "left_semi")
            known = known.withColumnRenamed("recommended_advertiser_ids", "previous_advertiser_ids")
            changed = lists.join(known, SEGMENT, "full").where(
                ~F.col("recommended_advertiser_ids").eqNullSafe(F.col("previous_advertiser_ids"))
            )
            self.logs["changes"].commit(batch, changed.withColumn("day", F.lit(day)))
        return True

    def changes(self) -> DataFrame:
        """Every change so far: day, segment, the new list and the one before it."""
        return self.logs["changes"].committed().select(*LOGS["changes"].names)

    def current(self) -> DataFrame:
        """The lists after the last applied day."""
        return latest_lists(self.changes())


def run_refresh_job(refresh: RecommendationRefresh, feed_files: DataFrame) -> DataFrame:
    """Apply every delivery day not applied yet, write the lists to ``<root>/current`` and return all changes.

    Segments and lists are as :func:`adrank.plans.jobs.run_feed_job` gives them
    for the files received so far.  A list that a replaced file has emptied is
    reported as NULL.  Late rows for a day that was applied before are not read.
    """
    days = sorted(r.day for r in feed_files.select(utc_day("received_at").alias("day")).distinct().collect())
    for day in days:
        refresh.apply_day(feed_files, day)
    sinks.write_table(refresh.current(), f"{refresh.root}/current")
    return refresh.changes()
