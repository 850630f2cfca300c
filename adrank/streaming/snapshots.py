"""Versioned snapshots written from ``foreachBatch``.

A streaming query that publishes a whole table after every micro-batch writes
it to a new folder ``<root>/batch=<id>/attempt=<uuid>`` and then writes the
commit marker ``<root>/_commits/<id>`` naming that folder.  Readers follow
the markers, so they never see a half-written table, and nothing is ever
deleted: a replayed batch writes a fresh attempt and moves the marker.
Writing batch ``id`` always starts from the newest snapshot committed
*before* ``id``, so a replay after a failure rebuilds the same snapshot
from the same input: the sink is idempotent per batch id, which together
with the query's checkpoint gives exactly-once results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.storage import list_dir, read_text_file, write_text_file


class SnapshotStore:
    """Batch-versioned Parquet snapshots of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> list[int]:
        return sorted(int(name) for name in list_dir(self.spark, f"{self.root}/_commits")
                      if name.isdigit())

    def latest_batch(self, before: int | None = None) -> int | None:
        """Newest committed batch id (below ``before`` when given)."""
        ids = [b for b in self._commits() if before is None or b < before]
        return ids[-1] if ids else None

    def path(self, batch_id: int) -> str:
        """Folder of the committed attempt of ``batch_id``."""
        marker = read_text_file(self.spark, f"{self.root}/_commits/{batch_id}")
        if marker is None:
            raise FileNotFoundError(f"batch {batch_id} of {self.root} is not committed")
        return marker.strip()

    def read(self, batch_id: int | None) -> DataFrame:
        """The snapshot of ``batch_id``; an empty table for ``None``."""
        if batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(batch_id))

    def current(self) -> DataFrame:
        """The newest committed snapshot (empty before the first commit)."""
        return self.read(self.latest_batch())

    def previous(self, batch_id: int) -> DataFrame:
        """The snapshot a replay of ``batch_id`` must start from."""
        return self.read(self.latest_batch(before=batch_id))

    def committed(self, after: int | None = None, through: int | None = None) -> DataFrame:
        """Committed batches as one table with their ``batch`` id (an append-only log).

        ``after`` and ``through`` bound the batch ids read (exclusive, inclusive).
        """
        ids = [b for b in self._commits()
               if (after is None or b > after) and (through is None or b <= through)]
        if not ids:
            return self.read(None).withColumn("batch", F.lit(None).cast("long"))
        with_ids = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType()),
                                                      T.StructField("attempt", T.StringType())])
        log = self.spark.read.schema(with_ids).option("basePath", self.root).parquet(
            *[self.path(i) for i in ids]
        )
        return log.drop("attempt")

    def commit(self, batch_id: int, table: DataFrame) -> DataFrame:
        """Write ``table`` as the snapshot of ``batch_id``, mark it committed, return it read back."""
        folder = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        table.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(folder)
        write_text_file(self.spark, f"{self.root}/_commits/{batch_id}", folder)
        return self.read(batch_id)

    def update(self, batch_id: int, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Commit ``step(previous snapshot)`` as the snapshot of ``batch_id``."""
        return self.commit(batch_id, step(self.previous(batch_id)))
