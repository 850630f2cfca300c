"""Joining near-duplicate texts by the Jaccard similarity of their word shingles.

This is a chosen-path join.  Every text's set of shingles is summarised by
minimum hashes, each of which is one shingle drawn at random from the set, and
two sets draw the same one with a probability equal to their similarity.
Texts are split recursively by the shingles they draw: texts that draw the
same ones share a path and stay in one bucket.  One run can separate a similar
pair, so several runs with other draws are made, as many as the wanted recall
takes.

The runs find most similar texts again and again.  Buckets are therefore
compared by the short lists of draws first, which joins likely partners into
groups, and the full sets are compared pair by pair once per group.  What is
too large for one task, bucket or group, is cut into blocks, and every pair of
blocks is compared by a task of its own.

Texts with one and the same set of shingles take part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.components import components
from adrank.llm.ngram_filter import small_batches
from adrank.storage import stage

#: Draws that every run's paths start with.
FIRST_DRAWS = 2
#: Texts up to which a bucket is compared in one piece, and of a block on average.
BUCKET_SIZE = 400
#: Further splits of a larger bucket before it is cut into blocks.
MAX_SPLITS = 3
#: Share of a bucket's texts in one child from which they are too alike to split.
ALIKE = 0.8
#: Hash cells that mark the texts to compare; bounds the broadcast that carries them.
CELLS = 1 << 20
#: Cells of the shingle matrix that one comparison holds at a time.
MATRIX_CELLS = 1 << 22


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case, white-space separated words of a text."""
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return F.transform(split, lambda w: F.xxhash64(w))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words; of all words if there are fewer."""
    width = min(width, len(words))
    if not width:
        return np.zeros(0, np.uint32)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
    total ^= total >> np.uint64(29)
    return np.unique((total * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32))


def sketch(docs: DataFrame, id_col: str, text_col: str, width: int, draws: int) -> DataFrame:
    """Per text: ``doc_id``, its ``shingles``, their ``digest`` and the ``drawn`` minimum hashes; null without words."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, draws, dtype=np.uint64) | np.uint64(1)
    shifts = rng.integers(0, 1 << 63, draws, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = batch.column(1), np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            flat = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sets, digests, drawn = [], [], []
            for first, end in zip([0, *ends[:-1]], ends, strict=True):
                shingles = shingle_set(flat[first:end], width)
                if not len(shingles):
                    sets.append(None)
                    digests.append(None)
                    drawn.append(np.zeros(0, np.int32))
                else:
                    mixed = [((shingles * f + s) >> np.uint64(32)).min() for f, s in zip(factors, shifts, strict=True)]
                    sets.append(shingles.tobytes())
                    drawn.append(np.array(mixed, np.uint32).view(np.int32))
                    spread = (shingles + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
                    spread ^= spread >> np.uint64(32)
                    digests.append(np.array([spread.sum(), (spread * spread).sum()]).tobytes())
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *drawn]))
            offsets = pa.array(np.cumsum([0, *map(len, drawn)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, values)],
                ["doc_id", "shingles", "digest", "drawn"],
            )

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words")).mapInArrow(
        run, f"doc_id {ids}, shingles binary, digest binary, drawn array<int>"
    )


def near(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` without nearly all of those that are not among ``members``, ready to be joined to them.

    Most texts are in no group.  A table of the members' hash cells, never more
    than CELLS rows, keeps them out of the join's shuffle.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell")
    return texts.select("*", cell).join(F.broadcast(members.select(cell).distinct()), "cell", "left_semi").drop("cell")


def comparisons(members: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """What to compare at once so that all texts of a node meet: ``doc_id`` and ``column`` as arrays, and ``cut``.

    ``members`` has ``node``, ``doc_id`` and the node's ``size``.  With ``cut``
    0 all texts of the arrays are compared with one another.  Otherwise the
    first ``cut`` texts are one block of a large node and the others another
    one, and only pairs across the cut are meant.  So every pair of a node's
    texts is compared once.
    """
    # A merge join at every size, because the members outgrow a broadcast.
    filled = lambda some: some.join(near(texts, some).hint("merge"), "doc_id")
    gathered = F.sort_array(F.collect_set(F.struct("doc_id", column))).alias("texts")
    whole = filled(members.where(F.col("size") <= BUCKET_SIZE)).groupBy("node").agg(gathered).select("texts", F.lit(0).alias("cut"))

    parts = F.ceil(F.col("size") / BUCKET_SIZE)
    dealt = members.where(F.col("size") > BUCKET_SIZE).select("node", "doc_id", parts.alias("parts"), F.pmod(F.xxhash64("doc_id", "node"), parts).alias("part"))
    blocks = filled(dealt).groupBy("node", "parts", "part").agg(gathered)
    met = blocks.select("node", "part", "texts", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    pairs = (
        met.groupBy("node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("texts").alias("blocks"))
        .where((F.col("low") == F.col("high")) | (F.size("blocks") == 2))
        .select(F.flatten("blocks").alias("texts"), F.when(F.col("low") == F.col("high"), 0).otherwise(F.size(F.col("blocks")[0])).alias("cut"))
    )
    return whole.union(pairs).select("texts.doc_id", f"texts.{column}", "cut")


def buckets(drawn: DataFrame, runs: int, draws: int) -> DataFrame:
    """Split texts by the shingles they draw: rows of ``node``, ``doc_id`` and the node's ``size``, which is 2 or more.

    A node with more than BUCKET_SIZE texts is split again by two further
    draws, each of which gives a child node.  A child that is still large and
    holds the share ALIKE of its parent's texts shows that these are very
    alike, so that more splits would only repeat it.  It stays a large bucket,
    as does any node that is still large after MAX_SPLITS splits.  Other
    buckets with the same texts are given once.
    """
    starts = [
        F.xxhash64(F.lit(run), *(F.col("drawn")[run * FIRST_DRAWS + i] for i in range(FIRST_DRAWS))) for run in range(runs)
    ]
    nodes = drawn.select("doc_id", F.explode(F.array(*starts)).alias("node"), F.lit(None).cast("bigint").alias("parent_size"))
    small, kept = [], []
    for split in range(MAX_SPLITS + 1):
        sizes = stage(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets-sizes")
        sized = stage(nodes.join(sizes, "node"), "buckets-nodes")
        small.append(sized.where(F.col("size") <= BUCKET_SIZE).select("node", "doc_id"))
        large = sized.where(F.col("size") > BUCKET_SIZE)
        alike = F.lit(split == MAX_SPLITS) | F.coalesce(F.col("size") >= F.col("parent_size") * ALIKE, F.lit(False))
        kept.append(large.where(alike).select("node", "doc_id", "size"))
        large = large.where(~alike)
        if large.isEmpty():
            break
        choice = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(draws)).cast("int") for i in range(2)]
        child = [F.xxhash64("node", c, F.get("drawn", c)) for c in choice]
        split_up = large.join(near(drawn, large), "doc_id")
        nodes = stage(split_up.select("doc_id", F.explode(F.array_distinct(F.array(*child))).alias("node"), F.col("size").alias("parent_size")), "buckets-children")
    groups = reduce(DataFrame.union, small).groupBy("node").agg(F.array_sort(F.collect_set("doc_id")).alias("ids"))
    groups = stage(groups.where(F.size("ids") > 1).select("ids").distinct(), "buckets-groups")
    distinct = groups.select(F.xxhash64("ids").alias("node"), F.explode("ids").alias("doc_id"), F.size("ids").cast("bigint").alias("size"))
    return reduce(DataFrame.union, kept, distinct)


def first_connected(similar: np.ndarray) -> np.ndarray:
    """For each row and then each column of a matrix of links, the first of them all that links lead to."""
    rows, total = len(similar), sum(similar.shape)
    label = np.arange(total)
    while True:
        below = np.minimum(label[rows:], np.where(similar, label[:rows, None], total).min(axis=0))
        after = np.concatenate([np.minimum(label[:rows], np.where(similar, below, total).min(axis=1)), below])
        after = after[after]
        if (after == label).all():
            return label
        label = after


def likely_links(members: DataFrame, drawn: DataFrame, draws: int, threshold: float) -> DataFrame:
    """Pairs ``doc_id``, ``linked`` that join the texts of each bucket which draw enough shingles in common.

    A pair at the threshold shares ``threshold * draws`` draws on average.
    Half of that is asked for, which it misses less than once in 10,000 times.
    """
    least = math.ceil(threshold * draws / 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, linked = [], []
            for row in range(len(batch)):
                own = batch.column(0)[row].values
                values = batch.column(1)[row].values.flatten().to_numpy(zero_copy_only=False).reshape(len(own), draws)
                cut = batch.column(2)[row].as_py()
                above, beside = values[: cut or None].T, values[cut:].T
                common = np.zeros((above.shape[1], beside.shape[1]), np.int16)
                for one, other in zip(above, beside, strict=True):
                    common += one[:, None] == other
                first = first_connected(common >= least)[: len(own)]
                found = np.flatnonzero(first != np.arange(len(own)))
                ids.append(own.take(pa.array(found)))
                linked.append(own.take(pa.array(first[found])))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(linked)], ["doc_id", "linked"])

    kind = drawn.schema["doc_id"].dataType.simpleString()
    return comparisons(members, drawn, "drawn").mapInArrow(run, f"doc_id {kind}, linked {kind}")


def compare(sets: list[np.ndarray], threshold: float, cut: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first one it is connected to by similar pairs, and how many sets are similar to it.

    With a ``cut``, only pairs of one of the first ``cut`` sets and one of the others count.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets], float)
    values, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((cut or count, count - cut))
    owner = np.repeat(np.arange(count), sizes.astype(int))
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[places]
    owner, column = owner[column >= 0], column[column >= 0]
    width = max(1, MATRIX_CELLS // count)
    for first in range(0, int((times > 1).sum()), width):
        here = (column >= first) & (column < first + width)
        cells = np.zeros((count, min(width, int(column.max()) + 1 - first)), np.float32)
        cells[owner[here], column[here] - first] = 1
        common += cells[: cut or None] @ cells[cut:].T
    similar = common >= threshold * (sizes[: cut or None, None] + sizes[cut:] - common) - 1e-6
    if cut:
        return first_connected(similar), np.concatenate([similar.sum(axis=1), similar.sum(axis=0)])
    np.fill_diagonal(similar, True)
    return first_connected(similar)[:count], similar.sum(axis=1) - 1


def group_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare each group's texts: ``doc_id``, a ``linked`` one it is connected to, and its ``links``, to be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, linked, links = [], [], []
            for row in range(len(batch)):
                own = batch.column(0)[row].values
                texts = [np.frombuffer(s.as_buffer(), np.uint32) for s in batch.column(1)[row].values]
                first, degree = compare(texts, threshold, batch.column(2)[row].as_py())
                found = np.flatnonzero(degree > 0)
                ids.append(own.take(pa.array(found)))
                linked.append(own.take(pa.array(first[found])))
                links.append(degree[found])
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays(ids), pa.concat_arrays(linked), pa.array(np.concatenate(links).astype(np.int64))],
                    ["doc_id", "linked", "links"],
                )

    kind = sets.schema["doc_id"].dataType.simpleString()
    return comparisons(members, sets, "shingles").mapInArrow(run, f"doc_id {kind}, linked {kind}, links bigint")


def class_links(drawn: DataFrame, sets: DataFrame, runs: int, draws: int, threshold: float) -> DataFrame:
    """Links between similar texts, as ``group_links`` gives them, that join every class of near duplicates."""
    likely = stage(components(likely_links(buckets(drawn, runs, draws), drawn, draws, threshold)), "likely-groups")
    grouped = likely.union(likely.select("component", "component").distinct()).toDF("doc_id", "first")
    sizes = stage(likely.groupBy(F.col("component").alias("first")).agg((F.count(F.lit(1)) + 1).alias("size")), "likely-sizes")
    members = stage(grouped.join(sizes, "first").select(F.xxhash64("first").alias("node"), "doc_id", "size"), "likely-members")
    return stage(group_links(members, sets, threshold), "links")


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its class of near duplicates and how many links it has.

    Texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``threshold`` or more; words are lower-cased and separated by
    white space.  Returns ``doc_id``, ``class_id`` (the smallest id that links
    lead to), ``copies`` (documents with the same set of shingles, itself
    included) and ``links``: texts with another set that are similar to it.
    ``recall`` is the share of pairs at the threshold that are met.

    A text of fewer words than ``width`` has one shingle, all its words.  Texts
    without words, null ones included, are classes of their own.  Rows that
    repeat an id count as one document with several texts, whose links are
    added up.  A row without an id takes the class of its text's copies, or else null.  Other columns are
    not read.  An empty table gives an empty result.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**FIRST_DRAWS))
    draws = runs * FIRST_DRAWS
    with small_batches(docs.sparkSession):
        sketches = stage(sketch(docs, id_col, text_col, width, draws), "shingles")
    copies = stage(
        sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "copies"
    )
    drawn = (
        sketches.select("doc_id", "digest", "drawn")
        .join(copies.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
        .select("doc_id", "drawn")
    )
    with small_batches(docs.sparkSession):
        found = class_links(stage(drawn, "drawn"), sketches.select("doc_id", "shingles"), runs, draws, threshold)
    classes = components(found.select("doc_id", "linked"))
    degrees = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    labels = stage(
        degrees.join(classes, degrees["doc_id"] == classes["vertex"], "left").select(
            F.col("doc_id").alias("first_id"), F.coalesce("component", "doc_id").alias("class_id"), "links"
        ),
        "classes",
    )
    return (
        sketches.select("doc_id", "digest")
        .join(copies, "digest", "left")
        .join(labels, "first_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "first_id", "doc_id").alias("class_id"),
            F.coalesce("copies", F.lit(1).cast("bigint")).alias("copies"),
            F.coalesce("links", F.lit(0).cast("bigint")).alias("links"),
        )
    )
