"""Keeping a running per-advertiser totals table up to date one day at a time.

A :class:`RatesLedger` lives in one folder:

* ``totals/batch=<k>/attempt=<uuid>`` - version ``k`` of the totals table
  (Parquet), with a commit marker ``totals/_commits/<k>`` naming it;
* ``applied/<day>`` - a marker per day merged in, holding the version it
  produced.

Merging a day adds its per-key pair counts and revenue to the existing rows
and inserts new keys (a full-outer merge written as union + group-by), then
recomputes the rate.  A day whose marker exists is skipped, so re-applying a
day changes nothing; a day interrupted before its marker was written is
redone from the version before it, so a restarted run resumes at the first
unapplied day and never counts a day twice.

The daily deltas are computed once per run and written to a new folder under
the ledger, partitioned by day; each merge then reads one day's partition, and
the lineage of the totals never grows beyond one merge.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.operators.rates import with_rate
from adrank.schemas import RATE_KEY, RATES
from adrank.storage import list_dir, read_text_file, write_text_file
from adrank.streaming.rates import TOTALS
from adrank.streaming.snapshots import SnapshotStore


class RatesLedger:
    """A keyed totals table merged day by day, with a record of applied days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.totals = SnapshotStore(spark, f"{self.root}/totals", TOTALS)

    def _marker(self, day: dt.date) -> str:
        return f"{self.root}/applied/{day.isoformat()}"

    def applied_days(self) -> list[dt.date]:
        """Days already merged, ascending."""
        return sorted(dt.date.fromisoformat(name) for name in list_dir(self.spark, f"{self.root}/applied")
                      if not name.startswith((".", "_")))

    def is_applied(self, day: dt.date) -> bool:
        return read_text_file(self.spark, self._marker(day)) is not None

    def apply_day(self, day: dt.date, delta: DataFrame) -> bool:
        """Merge one day's per-key ``impression_count`` / ``total_revenue`` delta.

        Returns False (and changes nothing) when the day was applied before.
        """
        if self.is_applied(day):
            return False
        version = len(self.applied_days())
        incoming = delta.select(*RATE_KEY, "impression_count", "total_revenue")

        def merge(previous: DataFrame) -> DataFrame:
            return previous.unionByName(incoming).groupBy(*RATE_KEY).agg(
                F.sum("impression_count").alias("impression_count"),
                F.sum("total_revenue").alias("total_revenue"),
            )

        self.totals.update(version, merge)
        write_text_file(self.spark, self._marker(day), str(version))
        return True

    def current(self) -> DataFrame:
        """The totals after the last applied day, with ``rate``."""
        version = len(self.applied_days()) - 1
        table = self.totals.read(version if version >= 0 else None)
        return with_rate(table).select(*[f.name for f in RATES.fields])


def stage_daily_deltas(daily_rates: DataFrame, folder: str) -> DataFrame:
    """Write per-day deltas partitioned by ``day`` into the new ``folder`` and read them back."""
    deltas = daily_rates.select("day", *RATE_KEY, "impression_count", "total_revenue")
    deltas.write.mode("errorifexists").partitionBy("day").parquet(folder)
    return daily_rates.sparkSession.read.schema(deltas.schema).parquet(folder)


def not_yet_applied(ledger: RatesLedger, impressions: DataFrame) -> DataFrame:
    """The impressions served on days that ``ledger`` has not merged, so that only they are joined."""
    applied = ledger.applied_days()
    if not applied:
        return impressions
    return impressions.where(~utc_day("event_time").isin(applied))


def run_daily_upsert(ledger: RatesLedger, daily_rates: DataFrame, staging: str | None = None) -> DataFrame:
    """Apply every day of ``daily_rates`` not yet in ``ledger``, in ascending order.

    ``daily_rates`` has ``day`` plus the totals columns of
    :func:`adrank.operators.rates.daily_advertiser_rates`.  Returns the
    totals table after the last day.
    """
    staged = stage_daily_deltas(daily_rates, staging or f"{ledger.root}/daily/run={uuid.uuid4().hex}")
    days = sorted(row.day for row in staged.select("day").distinct().collect())
    for day in days:
        if not ledger.is_applied(day):
            ledger.apply_day(day, staged.where(F.col("day") == F.lit(day)))
    return ledger.current()
