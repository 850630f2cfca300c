"""Streaming rates and recommendations over impression and click streams.

Clicks may arrive before or after their impressions and no row is ever
dropped as late, so a plain stream-stream join (which needs watermarks to
bound its state, and gives every pair of an id) does not fit.  Instead both
cleaned streams are unioned, and each micro-batch is matched with itself and
with the rows seen before it (see :mod:`adrank.streaming.pair_state`).  That
gives exact *deltas* of pairs and revenue per advertiser key: new impressions
pair with every click seen so far, earlier impressions with new clicks.

A ``foreachBatch`` sink appends each batch's deltas to a log, recomputes the
lists of the segments the batch touched (compacted totals + deltas since,
for those segments only) and compacts the log into full totals every few
batches (see :mod:`adrank.streaming.snapshots`).  Progress and
state live in the query's checkpoint; a restarted query resumes there and a
replayed batch rebuilds the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adrank.operators.rates import revenue_totals, with_rate
from adrank.plans.recommend import DEFAULT_N, recommend_from_rates
from adrank.schemas import RATE_KEY, RATES, RECOMMENDATIONS, SEGMENT
from adrank.storage import session_setting
from adrank.streaming.pair_state import HASH_JOIN, PairState, cleaned_events
from adrank.streaming.snapshots import SnapshotStore

TOTALS = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)


DEFAULT_COMPACT_EVERY = 32


def _sum_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*RATE_KEY).agg(
        F.sum("impression_count").alias("impression_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )


class RateTables:
    """The published tables of one streaming rate query under ``root``.

    * ``deltas`` - per micro-batch, the pairs and revenue it added per key;
    * ``totals`` - every ``compact_every`` batches, the full totals so far;
    * ``recommendations`` - per micro-batch, the full list table.

    Current totals are the newest compacted totals plus the deltas after it.
    """

    def __init__(self, spark: SparkSession, root: str):
        base = root.rstrip("/")
        self.deltas = SnapshotStore(spark, f"{base}/deltas", TOTALS)
        self.totals = SnapshotStore(spark, f"{base}/totals", TOTALS)
        self.recommendations = SnapshotStore(spark, f"{base}/recommendations", RECOMMENDATIONS)

    def totals_through(self, batch_id: int | None) -> tuple[DataFrame, int | None]:
        """Totals after ``batch_id`` (default: the newest batch) and the compacted batch used."""
        last = batch_id if batch_id is not None else self.deltas.latest_batch()
        if last is None:
            return self.totals.read(None), None
        compacted = self.totals.latest_batch(before=last + 1)
        since = self.deltas.committed(after=compacted, through=last).drop("batch")
        return _sum_totals(self.totals.read(compacted).unionByName(since)), compacted

    def current_rates(self) -> DataFrame:
        """Rates after the newest committed batch (columns as :data:`adrank.schemas.RATES`)."""
        totals, _ = self.totals_through(None)
        return with_rate(totals).select(*[f.name for f in RATES.fields])

    def current_recommendations(self) -> DataFrame:
        return self.recommendations.current()


def _publish_batch(tables: RateTables, pairs: DataFrame, batch_id: int, n: int,
                   compact_every: int) -> None:
    """Append what a batch's pairs add, refresh the lists of the segments it touched, compact now and then.

    The work per batch is the batch's deltas, the deltas since the last
    compaction, and the totals of the touched segments; the full totals are
    rewritten only every ``compact_every`` batches.  Every step starts from
    versions committed before ``batch_id``, so a replay rebuilds the same
    tables.
    """
    added = tables.deltas.commit(batch_id, revenue_totals(pairs, RATE_KEY, count_col="clicks"))
    compacted = tables.totals.latest_batch(before=batch_id)
    since = tables.deltas.committed(after=compacted, through=batch_id).drop("batch")
    everything = tables.totals.read(compacted).unionByName(since)
    touched = added.select(*SEGMENT).distinct()
    touched_totals = _sum_totals(everything.join(touched, SEGMENT, "left_semi"))
    refreshed = recommend_from_rates(with_rate(touched_totals), n)
    kept = tables.recommendations.previous(batch_id).join(touched, SEGMENT, "left_anti")
    tables.recommendations.commit(batch_id, kept.unionByName(refreshed))
    if batch_id - (compacted if compacted is not None else -1) >= compact_every:
        tables.totals.commit(batch_id, _sum_totals(everything))


def start_rates_stream(
    impressions: DataFrame,
    clicks: DataFrame,
    root: str,
    n: int = DEFAULT_N,
    trigger: dict | None = None,
    query_name: str | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start the streaming recommender; tables and checkpoint live under ``root``.

    ``impressions`` and ``clicks`` are streaming DataFrames of the raw logs.
    After every micro-batch the running totals and the top-``n`` lists are
    published (read them with :class:`RateTables`).  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: process what is available, then stop).
    """
    spark = impressions.sparkSession
    published = RateTables(spark, root)
    checkpoint = f"{root.rstrip('/')}/checkpoint"
    state = PairState(spark, checkpoint)

    def publish(events: DataFrame, batch_id: int) -> None:
        # Totals over all time need no times, and they are costly to keep.
        new = state.add(batch_id, events.withColumn("event_time", F.lit(None).cast("timestamp")))
        with session_setting(spark, *HASH_JOIN):
            _publish_batch(published, state.new_pairs(batch_id, new), batch_id, n, compact_every)

    writer = (
        cleaned_events(impressions, clicks).writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
