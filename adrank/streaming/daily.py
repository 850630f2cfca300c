"""Daily recommendations over streams, finalised by an event-time watermark.

A pair belongs to the UTC day its impression was served.  The cleaned
impression and click streams carry an event-time watermark (the newest event
time of earlier batches minus ``delay``); rows older than the watermark are
discarded as too late.  A day is final once the watermark has passed its end by
``grace`` (the time a click may still take to arrive); its top-N lists are
then published once and never change, and any later pair for it is
discarded.  Earlier impressions are only read while their day is open, earlier
clicks for ``grace`` beyond the watermark, so the work of a batch covers only
the days that can still change.

Pairs are counted as in :mod:`adrank.streaming.rates` (no pair is written out),
keyed additionally by day.  A ``foreachBatch`` sink
keeps three batch-versioned tables under ``root``: the open days' totals, a
one-row clock (newest event time, last final day) and the log of published
days, each rebuilt from its previous version when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adrank.operators.rates import revenue_totals, with_rate
from adrank.plans.recommend import DEFAULT_N, recommend_from_rates
from adrank.schemas import RATE_KEY, RATES, SEGMENT
from adrank.storage import session_setting, staged
from adrank.streaming.pair_state import HASH_JOIN, PairState, cleaned_events
from adrank.streaming.snapshots import SnapshotStore

DAY_MS = 86_400_000

OPEN_DAYS = T.StructType(
    [T.StructField("day_number", T.LongType())]
    + [f for f in RATES.fields if f.name in RATE_KEY]
    + [
        T.StructField("impression_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

CLOCK = T.StructType(
    [
        T.StructField("max_event_ms", T.LongType()),
        T.StructField("final_through", T.LongType()),
    ]
)

DAILY_RECOMMENDATIONS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("recommended_advertiser_ids", T.ArrayType(T.LongType())),
    ]
)


def _millis(interval: str) -> int:
    """Milliseconds of a duration such as ``"1 hour"`` or ``"90 minutes"``."""
    amount, unit = interval.split()
    unit = unit.rstrip("s").lower()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": DAY_MS}
    return int(float(amount) * scale[unit])


class DailyTables:
    """The published tables of one daily watermark stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        base = root.rstrip("/")
        self.open_days = SnapshotStore(spark, f"{base}/open", OPEN_DAYS)
        self.clock = SnapshotStore(spark, f"{base}/clock", CLOCK)
        self.final = SnapshotStore(spark, f"{base}/final", DAILY_RECOMMENDATIONS)

    def final_days(self) -> DataFrame:
        """Published lists of every final day: day, app_id, country_code, recommended_advertiser_ids."""
        return self.final.committed().drop("batch")


def start_daily_stream(
    impressions: DataFrame,
    clicks: DataFrame,
    root: str,
    n: int = DEFAULT_N,
    delay: str = "1 hour",
    grace: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the daily recommender; tables and checkpoint live under ``root``."""
    spark = impressions.sparkSession
    delay_ms, grace_ms = _millis(delay), _millis(grace)
    tables = DailyTables(spark, root)
    checkpoint = f"{root.rstrip('/')}/checkpoint"
    state = PairState(spark, checkpoint)

    def publish(events: DataFrame, batch_id: int) -> None:
        before = tables.clock.previous(batch_id).first()
        newest_before = before.max_event_ms if before is not None else None
        watermark = max(0, newest_before - delay_ms) if newest_before is not None else 0
        event_ms = F.unix_millis("event_time")
        on_time = state.add(batch_id, events.where(event_ms >= watermark))
        seen = on_time.agg(F.max(event_ms)).first()[0]
        known = [v for v in (seen, newest_before) if v is not None]
        max_event = max(known) if known else None
        final_before = before.final_through if before is not None else None
        final_through = final_before
        if max_event is not None:
            final_through = (max_event - delay_ms - grace_ms) // DAY_MS - 1
            if final_before is not None:
                final_through = max(final_through, final_before)
        day = F.floor(event_ms / DAY_MS)
        first_open = final_before + 1 if final_before is not None else 0
        since = lambda ms: F.col("event_time") >= F.timestamp_millis(F.lit(ms))
        pairs = state.new_pairs(batch_id, on_time, since(first_open * DAY_MS), since(watermark - grace_ms))
        incoming = revenue_totals(pairs.withColumn("day_number", day), ["day_number", *RATE_KEY], count_col="clicks")
        totals = tables.open_days.previous(batch_id).unionByName(incoming).groupBy(
            "day_number", *RATE_KEY
        ).agg(F.sum("impression_count").alias("impression_count"),
              F.sum("total_revenue").alias("total_revenue"))
        # Written once, because both the closing and the open days are taken from it.
        with session_setting(spark, *HASH_JOIN), staged(totals, "day-totals") as merged:
            if final_through is None:
                closing = merged.where(F.lit(False))
                still_open = merged
            else:
                closing = merged.where(F.col("day_number") <= F.lit(final_through))
                still_open = merged.where(F.col("day_number") > F.lit(final_through))
            daily = with_rate(closing.withColumn("day", F.date_from_unix_date(F.col("day_number").cast("int"))))
            tables.final.commit(batch_id, recommend_from_rates(daily, n, segment=["day", *SEGMENT]))
            tables.open_days.commit(batch_id, still_open)
        tables.clock.commit(batch_id, spark.createDataFrame(
            [Row(max_event_ms=max_event, final_through=final_through)], CLOCK))

    return (
        cleaned_events(impressions, clicks).writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
