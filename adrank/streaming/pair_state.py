"""Matching streamed impressions and clicks by impression id, in any order of arrival.

The cleaned rows of both logs are kept beside the query's checkpoint, a folder
per micro-batch.  A batch's new pairs are its impressions with every click so
far, and earlier impressions with its clicks.  Both are the joins of the batch
job (:func:`adrank.operators.matching.matched_clicks`), so an id with very many
rows is folded and split as it is there, and no pair is written out.

Each batch reads the earlier rows once; the first one has none to read.  When
its clicks are few, Spark sends them to the tasks that read, and the earlier
rows are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.operators.cleaning import clean_clicks, clean_impressions
from adrank.operators.matching import matched_clicks
from adrank.schemas import CLICKS, IMPRESSIONS, RATE_KEY
from adrank.streaming.snapshots import SnapshotStore

#: Batches whose rows are put together in one folder, so that long runs don't read very many small files.
MERGE_EVERY = 32

#: The setting with which Spark matches without sorting the impressions, if the clicks of every partition are at most that large.
HASH_JOIN = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")

#: Rows of both logs; those with ``is_click`` have the columns of clicks, others those of impressions.
EVENTS = T.StructType(
    [T.StructField("is_click", T.BooleanType()), *IMPRESSIONS.fields, *(f for f in CLICKS.fields if f.name not in IMPRESSIONS.names)]
)


def cleaned_events(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both cleaned logs as one stream with the columns of :data:`EVENTS`."""
    shown = clean_impressions(impressions).select(
        F.lit(False).alias("is_click"), *IMPRESSIONS.names, F.lit(None).cast("string").alias("impression_id"), F.lit(None).cast("double").alias("revenue")
    )
    return shown.unionByName(clean_clicks(clicks).select(F.lit(True).alias("is_click"), *CLICKS.names), allowMissingColumns=True)


class PairState:
    """The rows of both logs that a streaming query has seen, under its checkpoint folder."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.batches = SnapshotStore(spark, f"{checkpoint}/pairs/batches", EVENTS)
        self.merged = SnapshotStore(spark, f"{checkpoint}/pairs/merged", EVENTS)

    def add(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Keep the rows of a batch and return them read back."""
        merged = self.merged.latest_batch(before=batch_id)
        if batch_id - (merged if merged is not None else -1) > MERGE_EVERY:
            self.merged.commit(batch_id - 1, self.batches.committed(after=merged, through=batch_id - 1))
        return self.batches.commit(batch_id, events)

    def before(self, batch_id: int) -> DataFrame:
        """All rows of earlier batches."""
        merged = self.merged.latest_batch(before=batch_id)
        recent = self.batches.committed(after=merged, through=batch_id - 1)
        return self.merged.committed(through=batch_id - 1).unionByName(recent).drop("batch")

    def new_pairs(
        self, batch_id: int, new: DataFrame, open_impressions: Column | None = None, open_clicks: Column | None = None
    ) -> DataFrame:
        """The pairs that a batch adds, folded per impression row; ``new`` is what :meth:`add` returned for it.

        Columns: the advertiser key, the impression's ``event_time``, ``clicks``
        (number of pairs) and their ``revenue``.  Rows of earlier batches only
        count where ``open_impressions`` and ``open_clicks`` hold.  A replayed
        batch gives the same pairs.
        """
        always = F.lit(True)
        shown, clicked = new.where("not is_click").select(*IMPRESSIONS.names), new.where("is_click").select(*CLICKS.names)
        if self.batches.latest_batch(before=batch_id) is None:
            return matched_clicks(shown, clicked, "event_time")
        earlier = self.before(batch_id)
        shown_before = earlier.where("not is_click").where(always if open_impressions is None else open_impressions).select(*IMPRESSIONS.names)
        clicked_before = earlier.where("is_click").where(always if open_clicks is None else open_clicks).select(*CLICKS.names)
        return matched_clicks(shown, clicked_before.unionByName(clicked), "event_time").unionByName(
            matched_clicks(shown_before, clicked, "event_time")
        )
