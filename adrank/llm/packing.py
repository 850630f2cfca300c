"""Packing documents into training batches with little padding.

Sequences of a batch are padded to one length.  A histogram of all sequence
lengths goes through a dynamic programme that places the bucket boundaries
where total padding is smallest; inside each bucket, documents are dealt into
batches that fill a token budget.

The histogram's size has a fixed bound: lengths up to ``EXACT_LENGTHS`` have a
bin each, longer ones share bins whose width is under a thousandth of the
length.  Each bin keeps its exact count, sum and largest length, so the
padding is computed without rounding and every document fits its bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.storage import stage

#: Lengths up to this one are told apart exactly when boundaries are placed.
EXACT_LENGTHS = 4096
#: Documents that one task numbers at a time.
DEAL_SIZE = 50_000


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null, empty and blank texts."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, " "))).cast("bigint")


def length_bin(length: Column) -> Column:
    """Bin number of a length: itself up to EXACT_LENGTHS, then steps of 1/2048 to 1/1024 of it."""
    octave = F.floor(F.log2(length.cast("double") / EXACT_LENGTHS) + 1e-12)
    width = F.pow(F.lit(2.0), octave) * (EXACT_LENGTHS / 2048)
    return F.when(length <= EXACT_LENGTHS, length).otherwise(
        EXACT_LENGTHS + octave * 4096 + F.floor(length / width)
    ).cast("bigint")


def optimal_boundaries(longest, counts, totals, buckets: int) -> list[int]:
    """Bucket boundaries with the least total padding.

    The arguments describe the histogram's bins in ascending order: largest
    length, number of sequences and summed length.  Returns at most
    ``buckets`` ascending padded lengths, the last being the largest length.

    With ``b[k][j]`` the least padding of the first j bins in k buckets,
    ``b[k][j] = M_j C_j - S_j + min_i (b[k-1][i] + S_i - M_j C_i)``.  Each i is
    a line in ``M_j``; slopes fall and ``M_j`` grows, so a lower envelope gives
    every minimum in constant time.
    """
    size = len(longest)
    if not size:
        return []
    M = [int(x) for x in longest]
    C = [0, *map(int, np.cumsum(counts))]
    S = [0, *map(int, np.cumsum(totals))]
    best = [0] + [M[j - 1] * C[j] - S[j] for j in range(1, size + 1)]
    choices = [[0] * (size + 1)]
    for _ in range(1, min(buckets, size)):
        after, chosen = best[:], list(range(size + 1))
        chosen[0] = 0
        hull: list[tuple[int, int, int]] = []
        at = 0
        for j in range(1, size + 1):
            line = (-C[j - 1], best[j - 1] + S[j - 1], j - 1)
            while len(hull) >= 2 and (line[1] - hull[-2][1]) * (hull[-2][0] - hull[-1][0]) <= (
                hull[-1][1] - hull[-2][1]
            ) * (hull[-2][0] - line[0]):
                hull.pop()
            hull.append(line)
            at = min(at, len(hull) - 1)
            x = M[j - 1]
            while at + 1 < len(hull) and hull[at + 1][0] * x + hull[at + 1][1] <= hull[at][0] * x + hull[at][1]:
                at += 1
            after[j] = M[j - 1] * C[j] - S[j] + hull[at][0] * x + hull[at][1]
            chosen[j] = hull[at][2]
        best = after
        choices.append(chosen)
    boundaries, j = [], size
    for chosen in reversed(choices):
        if j:
            boundaries.append(M[j - 1])
            j = chosen[j]
    return boundaries[::-1]


def pack(
    docs: DataFrame,
    length: Column,
    id_col: str = "doc_id",
    buckets: int = 16,
    budget: int = 16_384,
) -> DataFrame:
    """Assign every document to a batch of sequences padded to one length.

    Returns ``doc_id``, ``length``, ``padded_length`` (its bucket's boundary),
    ``batch`` (unique across buckets) and ``position`` in the batch.  A batch
    holds ``budget // padded_length`` documents, so its padded size stays
    within ``budget``; a document longer than the budget is a batch by itself
    and stays whole.

    Documents without words are batches of padded length 0, with ``budget``
    documents each.  Repeated rows and null ids are packed like any other row.
    Other columns are not read.  An empty table gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), length.cast("bigint").alias("length"))
    # Written once with a key for each row, so that rows that share an id are dealt apart.
    sized = stage(sized.withColumn("row", F.monotonically_increasing_id()), "lengths")
    bins = (
        sized.groupBy(length_bin(F.col("length")).alias("bin"))
        .agg(F.max("length"), F.count(F.lit(1)), F.sum("length"))
        .orderBy("bin")
        .collect()
    )
    longest, counts, totals = ([row[i] for row in bins] for i in (1, 2, 3))
    boundaries = optimal_boundaries(longest, counts, totals, buckets)
    held = dict.fromkeys(boundaries, 0)
    for top, count in zip(longest, counts, strict=True):
        held[next(b for b in boundaries if b >= top)] += count

    padded, deals = F.lit(None).cast("bigint"), F.lit(1)
    for boundary in reversed(boundaries):
        padded = F.when(F.col("length") <= boundary, F.lit(boundary).cast("bigint")).otherwise(padded)
        deals = F.when(F.col("length") <= boundary, -(-held[boundary] // DEAL_SIZE)).otherwise(deals)
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.col("padded_length"), F.lit(1)))).cast("bigint")
    # A bucket may hold a large share of all documents, so it is dealt into parts of bounded size.
    dealt = sized.withColumn("padded_length", padded).withColumn(
        "part", F.pmod(F.xxhash64("row"), deals)
    )
    order = Window.partitionBy("padded_length", "part").orderBy(F.xxhash64("row"))
    return (
        dealt.withColumn("place", F.row_number().over(order) - 1)
        .select(
            "doc_id",
            "length",
            "padded_length",
            F.concat_ws("-", "padded_length", "part", F.floor(F.col("place") / room)).alias("batch"),
            F.pmod(F.col("place"), room).cast("int").alias("position"),
        )
    )
