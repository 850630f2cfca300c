"""Exact deduplication of whole texts with counting quotient filters.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  The work is done in three steps:

1.  Every partition builds a counting quotient filter over the 64-bit
    fingerprints of its texts.  The leading bits of a fingerprint are its
    quotient, the other bits its remainder; a quotient's run holds the sorted
    remainders and how often each occurs.  Nothing is rounded or dropped, so
    the filters merge without loss, run by run.
2.  Fingerprints counted more than once are routed to byte verification: only
    their texts are compared, grouped by the text itself.  Copies collapse
    inside every partition before they are shuffled.
3.  All documents are labelled from the verified groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.storage import stage

#: Fingerprints that one run of the merged filter holds on average.
RUN_LENGTH = 1 << 16
#: Fingerprints a task gathers before it closes one filter and starts the next.
FILTER_CAPACITY = 1 << 22

RUN_SCHEMA = "quotient bigint, remainders binary, counts binary"


def normalised(text):
    """``text`` with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(fingerprints: np.ndarray, quotient_bits: int) -> pd.DataFrame:
    """The runs of one filter, in quotient order."""
    values, counts = np.unique(fingerprints, return_counts=True)
    shift = np.uint64(64 - quotient_bits)
    quotients = values >> shift if quotient_bits else np.zeros_like(values)
    remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
    present, starts = np.unique(quotients, return_index=True)
    ends = [*starts[1:], len(values)]
    return pd.DataFrame({
        "quotient": present.astype(np.int64),
        "remainders": [remainders[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
        "counts": [counts[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends, strict=True)],
    })


def partition_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One counting quotient filter per partition of the single bigint column, as runs."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64))
            size += len(held[-1])
            if size >= FILTER_CAPACITY:
                yield _runs(np.concatenate(held), quotient_bits)
                held, size = [], 0
        if size:
            yield _runs(np.concatenate(held), quotient_bits)

    return fingerprints.mapInPandas(build, RUN_SCHEMA)


def merge_filters(runs: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge filters run by run: fingerprint and total count of all that occur more than once."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        remainders = np.frombuffer(b"".join(group["remainders"]), np.uint64)
        counts = np.frombuffer(b"".join(group["counts"]), np.int64)
        order = np.argsort(remainders, kind="stable")
        remainders, counts = remainders[order], counts[order]
        starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
        totals = np.add.reduceat(counts, starts)
        repeated = totals > 1
        high = np.uint64(int(group["quotient"].iloc[0]) << (64 - quotient_bits) if quotient_bits else 0)
        found = remainders[starts][repeated] | high
        return pd.DataFrame({"fingerprint": found.view(np.int64), "copies": totals[repeated]})

    return runs.groupBy("quotient").applyInPandas(merge, "fingerprint bigint, copies bigint")


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints that occur more than once among ``rows`` rows of a bigint column."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / RUN_LENGTH)))
    return merge_filters(partition_filters(fingerprints, bits), bits)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    A null text is an empty one, and all empty texts are equal.  A null id
    comes after all others: such a row is kept only when its whole group has
    no id.  Rows that repeat an id count one by one in ``group_size``; those
    with the kept id are all marked as kept.  Other columns are not read.  An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    marks = stage(
        texts.select("doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")),
        "exact-dedup-marks",
    )
    repeated = stage(
        repeated_fingerprints(marks.select("fingerprint"), marks.count()).select("fingerprint"),
        "exact-dedup-repeated",
    )
    groups = (
        texts.withColumn("fingerprint", F.xxhash64("text"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return marks.join(stage(groups, "exact-dedup-groups"), ["fingerprint", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
