"""Cleaning the collector's log as it streams in.

The collector sends some lines again, and some reach it long after their event.
Late lines go to a table of their own.  Of lines with the same content only the
one received first is returned.

A line that isn't late comes within a day of its event, so its copies do too.
Once the stream has moved on by a day, Spark forgets the line: the state never
holds much more than a day of lines, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adrank.functions.columns import utc_day
from adrank.schemas import AD_LOG
from adrank.storage import list_dir, path_exists
from adrank.streaming.snapshots import SnapshotStore
from adrank.streaming.sources import folder_stream

#: Microseconds of an hour.
HOUR = 3_600_000_000
#: Hours after its event from which a line is late.
MAX_AGE = 24
#: Hours by which the clock of a line may be ahead of the collector's.
CLOCK_AHEAD = 1


def is_late(hours: int = MAX_AGE) -> Column:
    """Whether a line was received more than ``hours`` after its event."""
    return F.unix_micros("received_at") - F.unix_micros("event_time") > hours * HOUR


def first_received(log: DataFrame) -> DataFrame:
    """Lines with the same content folded into the one received first, and their number ``copies``."""
    # Grouping turns -0.0 into 0.0, so the revenue is taken from the line itself.
    first = F.min(F.struct("received_at", "line_id", "revenue")).alias("first")
    kept = log.groupBy(*[c for c in log.columns if c not in ("line_id", "received_at")]).agg(first, F.count(F.lit(1)).alias("copies"))
    return kept.select(*[F.col(f"first.{c}") if c in ("received_at", "line_id", "revenue") else F.col(c) for c in AD_LOG.names], "copies")


class CleanLog:
    """The tables under ``root`` that the clean-up of one log writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.returned = SnapshotStore(spark, f"{self.root}/lines", AD_LOG)

    def lines(self) -> DataFrame:
        """Every line returned so far."""
        return self.returned.committed().drop("batch")

    def late_lines(self) -> DataFrame:
        """Every late line so far, as it was received."""
        if not path_exists(self.spark, f"{self.root}/late"):
            return self.spark.createDataFrame([], AD_LOG)
        return self.spark.read.schema(AD_LOG).parquet(f"{self.root}/late").dropDuplicates(["line_id"])

    def _received_until(self, batch_id: int) -> int | None:
        """Microseconds at which the last line returned before ``batch_id`` was received."""
        earlier = self.returned.latest_batch(before=batch_id)
        while earlier is not None:
            latest = self.returned.read(earlier).agg(F.max(F.unix_micros("received_at"))).first()[0]
            if latest is not None:
                return latest
            earlier = self.returned.latest_batch(before=earlier)
        return None

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the lines of a micro-batch that none before it has returned.

        Spark also reports a line when only a copy of it has come in.  It has
        been returned then.  Because lines come in the order of receipt, it was
        received no later than the last line returned, and new ones were later.
        """
        until = self._received_until(batch_id)
        is_new = F.lit(True) if until is None else (F.col("copies") == 1) | (F.unix_micros("received_at") > until)
        self.returned.commit(batch_id, batch.where(is_new))

    def start(self, log: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start cleaning the stream ``log``; one query for late lines, one for the others.

        Lines must come in the order in which they were received, those of one
        moment in one micro-batch.  Where micro-batches end and whether the
        queries are stopped in between then makes no difference.  A line dated
        over ``CLOCK_AHEAD`` hours after its receipt is only compared with
        those received at the same moment.
        """
        trigger = trigger or {"availableNow": True}
        late = log.where(is_late()).writeStream.format("parquet").option("path", f"{self.root}/late")
        ahead = F.col("received_at") + F.expr(f"interval {CLOCK_AHEAD} hours")
        # Spark drops what is as old as the watermark, hence the extra minute.
        on_time = log.where(~is_late()).withColumn("clock", F.least("event_time", ahead)).withWatermark(
            "clock", f"{(MAX_AGE + CLOCK_AHEAD) * 60 + 1} minutes"
        )
        cleaned = first_received(on_time).writeStream.outputMode("update").foreachBatch(self._add)
        return [
            query.option("checkpointLocation", f"{self.root}/checkpoints/{name}").trigger(**trigger).start()
            for name, query in (("late", late), ("lines", cleaned))
        ]


def clean_up_by_day(log: DataFrame, clean: CleanLog) -> DataFrame:
    """Feed a stored ``log`` to the clean-up, one day of receipt after another; return its lines.

    A day is written to a landing folder, from which the stream takes it.  When
    the job is run again with the same root, it goes on after the last whole
    day that has landed.
    """
    spark, landing = log.sparkSession, f"{clean.root}/landing"
    days = [r.day for r in log.select(utc_day("received_at").alias("day")).distinct().orderBy("day").collect()]
    landed = {name for name in list_dir(spark, landing) if path_exists(spark, f"{landing}/{name}/_SUCCESS")}
    for day in days:
        if str(day) not in landed:
            log.where(utc_day("received_at") == F.lit(day)).select(*AD_LOG.names).write.mode("append").parquet(f"{landing}/{day}")
        for query in clean.start(folder_stream(spark, f"{landing}/*", AD_LOG)):
            query.awaitTermination()
    return clean.lines()
