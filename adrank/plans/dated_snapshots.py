"""Dated snapshots of the recommendations, of which only the newest are kept.

The snapshots lie in a fixed number of slots, one more than are kept.  A new one
is written to the free slot; then a new listing names the days and slots that
count; then the slot that has dropped out is overwritten with an empty table.
Storage never grows, readers always find a complete set, and a run that stops
anywhere leaves at most one slot that the next publication overwrites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.columns import utc_day
from adrank.operators.cleaning import clean_inputs
from adrank.operators.rates import with_rate
from adrank.plans.history import dated_totals
from adrank.plans.recommend import DEFAULT_N, recommend_from_rates
from adrank.schemas import RATE_KEY, RECOMMENDATIONS
from adrank.sources import sinks
from adrank.storage import list_dir, read_text_file, staged, write_text_file

SNAPSHOTS = T.StructType([T.StructField("snapshot_day", T.DateType()), *RECOMMENDATIONS.fields])
#: Last line of a complete listing.
END = "end"


class DatedSnapshots:
    """The ``keep`` newest snapshots below ``root``."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep

    def _listings(self) -> list[int]:
        return sorted(int(name) for name in list_dir(self.spark, f"{self.root}/listings") if name.isdigit())

    def slots(self) -> dict[dt.date, int]:
        """Days that have a snapshot, and the slot it is in, by the newest complete listing."""
        for number in reversed(self._listings()):
            lines = (read_text_file(self.spark, f"{self.root}/listings/{number}") or "").split("\n")
            if lines[-1] == END:
                return {dt.date.fromisoformat(day): int(slot) for day, slot in (line.split() for line in lines[:-1])}
        return {}

    def _write(self, slot: int, table: DataFrame) -> None:
        sinks.write_table(table.select(*SNAPSHOTS.names), f"{self.root}/slot={slot}")

    def publish(self, day: dt.date, recommendations: DataFrame) -> None:
        """Add the snapshot of ``day``, replacing an earlier one of that day, and expire the oldest beyond ``keep``.

        A day older than all of ``keep`` newer snapshots is not added.
        """
        before = self.slots()
        free = next(s for s in range(self.keep + 1) if s not in before.values())
        after = dict(sorted({**before, day: free}.items())[-self.keep :])
        if after.get(day) != free:
            return
        self._write(free, recommendations.withColumn("snapshot_day", F.lit(day)))
        number = max(self._listings(), default=-1) + 1
        write_text_file(self.spark, f"{self.root}/listings/{number}", "\n".join([*(f"{d} {s}" for d, s in after.items()), END]))
        for slot in set(before.values()) - set(after.values()):
            self._write(slot, self.spark.createDataFrame([], SNAPSHOTS))

    def read(self) -> DataFrame:
        """All rows of the snapshots that are kept: ``snapshot_day``, segment and list."""
        paths = [f"{self.root}/slot={slot}" for slot in self.slots().values()]
        if not paths:
            return self.spark.createDataFrame([], SNAPSHOTS)
        return self.spark.read.schema(SNAPSHOTS).parquet(*paths)


def publish_daily_snapshots(snapshots: DatedSnapshots, impressions: DataFrame, clicks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Publish the recommendations known at the end of every UTC day with an impression; return what is kept.

    A day's lists use the impressions and clicks that happened before its end.
    The matched pairs are folded once per day that they became known on.
    """
    days = sorted(r.day for r in impressions.select(utc_day("event_time").alias("day")).distinct().collect())
    with staged(dated_totals(*clean_inputs(impressions, clicks)), "snapshot-totals") as totals:
        for day in days:
            known = totals.where(F.col("known_day") <= F.lit(day)).groupBy(*RATE_KEY).agg(
                F.sum("clicks").alias("impression_count"), F.sum("revenue").alias("total_revenue")
            )
            snapshots.publish(day, recommend_from_rates(with_rate(known), n))
    return snapshots.read()
