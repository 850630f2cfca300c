"""Arrays of word hashes for vectorised work on texts, and a filter over hashes that never outgrows a broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adrank.storage import session_setting

#: Bits of the largest filter: 32 MB.
MOST_BITS = 28
#: Bits of one block of the filter, which tasks fill and the driver puts together.
BLOCK_BITS = 19


def small_batches(spark: SparkSession):
    """While this block runs, Python workers get a thousand texts at a time, which bounds the memory for their words."""
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def flat_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row that each one belongs to."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ordered pair of hashes."""
    with np.errstate(over="ignore"):
        x = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return x.view(np.int64)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap in which every hash of the single bigint column has its bit set.

    Its size follows the number of hashes up to 32 MB.  Beyond that more of the
    other hashes pass as well, so it only ever saves work.
    """
    bits = min(MOST_BITS, max(BLOCK_BITS, hashes.count().bit_length() + 4))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << (bits - 3), np.uint8)
        for batch in batches:
            place = batch.column(0).to_numpy(zero_copy_only=False) & ((1 << bits) - 1)
            np.bitwise_or.at(held, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))
        packed = held.reshape(-1, 1 << (BLOCK_BITS - 3))
        used = np.flatnonzero(packed.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([packed[i].tobytes() for i in used], pa.binary())], ["block", "bits"]
            )

    def merged(key, group):
        import pandas as pd

        together = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in group["bits"]])
        return pd.DataFrame({"block": [key[0]], "bits": [together.tobytes()]})

    partial = hashes.mapInArrow(blocks, "block bigint, bits binary")
    whole = np.zeros((1 << (bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in partial.groupBy("block").applyInPandas(merged, "block bigint, bits binary").toLocalIterator():
        whole[row.block] = np.frombuffer(row.bits, np.uint8)
    return whole.reshape(-1)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` have their bit set in a :func:`hash_filter`."""
    place = hashes & (8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
