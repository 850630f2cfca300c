"""Removing passages that an earlier document already has, with suffix automata.

Every window of ``length`` words has an anchor: the five words in it whose
hash is smallest.  Equal windows have equal anchors, so a repeat of a window
can only be found among the places that share its anchor.

1.  Anchors that more than one document has are counted out over the whole
    corpus.  They go into a bitmap of bounded size, which is broadcast.
2.  Each document sends the stretches around such anchors to the shard that
    owns the anchor.
3.  A shard reads its stretches in order of document.  It keeps a suffix
    automaton of what came before, streams each new stretch through it, and
    reports the windows whose matching statistic reaches ``length``.
4.  Stretches around anchors with very many places would fill one shard.
    They are compared in plain aggregations and joins instead, which Spark
    spreads over all tasks: whole stretches first, then the windows of those
    that differ.

The reported windows of a document are its removed words.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.ngram_filter import flat_lists, hash_filter, mixed, passes, small_batches
from adrank.storage import stage

#: Words of an anchor.
ANCHOR_WORDS = 5
#: Bytes of a word's hash that a shard gets; they only tell apart words around one anchor.
WORD_BYTES = 5
#: Places of one anchor that a shard takes at most.
SHARD_PLACES = 5_000
#: The order of rows without an id: after all others.
LAST = (1 << 63) - 1
#: The last word of a run that goes on to the end of its text.
TEXT_END = (1 << 31) - 1


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def symbols(held: bytes) -> list[bytes]:
    """The words of a stretch, each as the bytes of its hash."""
    return [held[i : i + WORD_BYTES] for i in range(0, len(held), WORD_BYTES)]


class SuffixAutomaton:
    """All substrings of the sequences added so far, each state with its transitions, link and length."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence) -> None:
        """Add one sequence; nothing matches across two of them."""
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, symbol, known)
        state = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][symbol]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, symbol, known)
        return state

    def _state(self, transitions: dict, link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, symbol, known: int) -> int:
        """A copy of ``known`` for its shorter substrings, which now occur in other places too."""
        copy = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(symbol) == known:
            self.next[last][symbol] = copy
            last = self.link[last]
        return copy

    def matching_statistics(self, sequence) -> list[int]:
        """For each end in ``sequence``, the length of the longest match with anything added that ends there."""
        state, matched, found = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                matched += 1
            found.append(matched)
        return found


def stretches(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every stretch of windows with one anchor, and its first and last window."""
    windows = len(hashes) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    span = length - ANCHOR_WORDS + 1
    anchors = hashes[: windows + span - 1]
    for i in range(1, ANCHOR_WORDS):
        anchors = mixed(anchors, hashes[i : windows + span - 1 + i])
    place = np.lib.stride_tricks.sliding_window_view(anchors, span).argmin(axis=1) + np.arange(windows)
    whole = np.flatnonzero(rows[:windows] == rows[length - 1 :])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3
    new = (np.diff(place[whole]) != 0) | (np.diff(whole) != 1)
    first = whole[np.r_[True, new]]
    return anchors[place[first]], first, whole[np.r_[new, True]]


def anchor_places(texts: DataFrame, length: int) -> DataFrame:
    """``anchor`` and ``place`` (the document's order) of every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = flat_lists(batch.column(2))
            anchors, first, _ = stretches(hashes, rows, length)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), batch.column(0).take(pa.array(rows[first]))], ["anchor", "place"])

    return texts.mapInArrow(run, "anchor bigint, place bigint")


def shared_stretches(texts: DataFrame, length: int, shared: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """Stretches around anchors in ``shared``, with their ``words`` and whether the anchor is in ``crowded``.

    ``key`` is the anchor; ``place`` and ``text_hash`` tell the document,
    ``start`` the first word.
    """
    filters = texts.sparkSession.sparkContext.broadcast((shared, crowded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = flat_lists(batch.column(2))
            anchors, first, last = stretches(hashes, rows, length)
            kept = passes(filters.value[0], anchors)
            anchors, first, last = anchors[kept], first[kept], last[kept]
            short = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()
            held = [short[a * WORD_BYTES : (b + length) * WORD_BYTES] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            own = pa.array(rows[first])
            start = (first - np.searchsorted(rows, rows[first])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors),
                    batch.column(0).take(own),
                    batch.column(1).take(own),
                    pa.array(start),
                    pa.array(held, pa.binary()),
                    pa.array(passes(filters.value[1], anchors)),
                ],
                ["key", "place", "text_hash", "start", "words", "crowded"],
            )

    return texts.mapInArrow(run, "key bigint, place bigint, text_hash bigint, start int, words binary, crowded boolean")


def crowded_windows(found: DataFrame, length: int) -> DataFrame:
    """Like :func:`repeated_windows`, for anchors with any number of places.

    Equal texts are compared once, by the first document that has them; all words
    of the others are repeated.  A stretch that an earlier document has word by
    word is repeated as a whole.  So windows are only compared between stretches
    that differ, each in the first document that has it.  All windows of a
    stretch hold its anchor, so those that are repeated cover one run of words.
    """
    own = found.select("text_hash", "place").distinct()
    texts = own.groupBy("text_hash").agg(F.min("place").alias("text_place"))
    copies = own.join(texts, "text_hash").where("text_place < place").select("place", "text_hash", F.lit(0).alias("first"), F.lit(TEXT_END).alias("last"))
    found = stage(found.groupBy("text_hash", "key", "start", "words").agg(F.min("place").alias("place")), "distinct-stretches")
    size = F.expr(f"length(words) div {WORD_BYTES}").cast("int")
    holders = stage(found.groupBy("key", "words").agg(F.min("place").alias("earliest")), "stretch-holders")
    windows = holders.withColumn("offset", F.explode(F.sequence(F.lit(0), size - length))).withColumn(
        "window", F.xxhash64(F.substring("words", F.col("offset") * WORD_BYTES + 1, F.lit(length * WORD_BYTES)))
    )
    firsts = stage(windows.groupBy("key", "window").agg(F.min("earliest").alias("window_place")), "window-holders")
    taken = (
        windows.join(firsts, ["key", "window"])
        .where("window_place < earliest")
        .groupBy("key", "words")
        .agg(F.min("offset").alias("from"), F.max("offset").alias("to"))
    )
    judged = stage(holders.join(taken, ["key", "words"], "left"), "judged-stretches")
    copied = F.col("earliest") < F.col("place")
    compared = found.join(judged, ["key", "words"]).where(copied | F.col("from").isNotNull()).select(
        "place",
        "text_hash",
        (F.col("start") + F.when(copied, 0).otherwise(F.col("from"))).alias("first"),
        (F.col("start") + F.when(copied, size - 1).otherwise(F.col("to") + length - 1)).alias("last"),
    )
    return compared.union(copies)


def repeated_windows(found: DataFrame, length: int) -> DataFrame:
    """Windows that an earlier document has: ``place``, ``text_hash``, and ``first`` and ``last`` word of a run of them.

    ``found`` holds stretches with their ``words``.  The rows of one anchor meet
    in one task, in order of document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, automaton = None, SuffixAutomaton()
        seen: dict[bytes, int] = {}
        waiting: deque[tuple[int, bytes]] = deque()
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            columns = [batch.column(i).to_pylist() for i in (0, 1, 3, 4)]
            for row, (key, place, start, held) in enumerate(zip(*columns, strict=True)):
                if key != anchor:
                    anchor, automaton, seen, waiting = key, SuffixAutomaton(), {}, deque()
                earlier = seen.setdefault(held, place)
                if earlier < place:
                    out.append((row, start, start + len(held) // WORD_BYTES - 1))
                    continue
                while waiting and waiting[0][0] < place:
                    automaton.add(symbols(waiting.popleft()[1]))
                ends = [end for end, matched in enumerate(automaton.matching_statistics(symbols(held))) if matched >= length]
                if ends:
                    # They all hold the anchor, so together they cover one run of words.
                    out.append((row, start + ends[0] - length + 1, start + ends[-1]))
                waiting.append((place, held))
            rows, first, last = zip(*out, strict=True) if out else ((), (), ())
            own = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(own), batch.column(2).take(own), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                ["place", "text_hash", "first", "last"],
            )

    return (
        found.repartition("key").sortWithinPartitions("key", "place").mapInArrow(run, "place bigint, text_hash bigint, first int, last int")
    )


def remove_repeated_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages of ``length`` words or more that a document with a smaller id has.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (first and last
    word, from 0, of each removed stretch, in order) and ``text``, the kept
    words joined by single blanks.  Passages are compared word by word as
    written, and judged on the documents as they come in.

    ``id_col`` holds integers.  Rows without an id come after all others.  Rows
    that share an id, or have none, take nothing from each other.  Null texts
    have no words; texts shorter than ``length`` words stay whole.  Other
    columns are not read.  An empty table gives an empty result.
    """
    if length < ANCHOR_WORDS:
        raise ValueError(f"passages need {ANCHOR_WORDS} words at least")
    place, text_hash = F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)), F.xxhash64(text_col)
    texts = docs.select(place.alias("place"), text_hash.alias("text_hash"), F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("hashes"))
    with small_batches(docs.sparkSession):
        shared = stage(
            anchor_places(texts, length)
            .groupBy("anchor")
            .agg(F.min("place").alias("least"), F.max("place").alias("most"), F.count(F.lit(1)).alias("places"))
            .where("least < most")
            .select("anchor", "places"),
            "shared-anchors",
        )
        filters = [hash_filter(anchors.select("anchor")) for anchors in (shared, shared.where(F.col("places") > SHARD_PLACES))]
        found = stage(shared_stretches(texts, length, *filters), "shared-stretches")
    hits = repeated_windows(found.where("not crowded"), length).union(crowded_windows(found.where("crowded"), length))
    removed = stage(
        hits.groupBy("place", "text_hash").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs")), "removed-passages"
    )
    joined = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), place.alias("own_place"), text_hash.alias("own_hash")).join(
        removed, (F.col("own_place") == F.col("place")) & (F.col("own_hash") == F.col("text_hash")), "left"
    )
    ids = docs.schema[id_col].dataType.simpleString()
    return joined.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "runs").mapInArrow(
        without_runs, f"doc_id {ids}, n_words bigint, n_removed bigint, spans array<struct<first:int,last:int>>, text string"
    )


def without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words inside any of a row's runs out of its text."""
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    for batch in batches:
        totals, gone, spans, texts = [], [], [], []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            # Splitting bytes splits at ASCII white space only.
            own, merged = text.as_py().encode().split(), []
            for run in runs.as_py() or []:
                run["last"] = min(run["last"], len(own) - 1)
                if merged and run["first"] <= merged[-1]["last"] + 1:
                    merged[-1]["last"] = max(merged[-1]["last"], run["last"])
                else:
                    merged.append(run)
            kept, at = [], 0
            for run in merged:
                kept += own[at : run["first"]]
                at = run["last"] + 1
            kept += own[at:]
            totals.append(len(own))
            gone.append(len(own) - len(kept))
            spans.append(merged)
            texts.append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "spans", "text"],
        )
