"""Mining collocations: phrases whose words stand together more often than apart.

All phrases of up to four words that occur ``least`` times or more are counted
exactly, without counting the rest:

1.  Words and neighbouring pairs are counted.  Frequent pairs go into a bitmap
    of bounded size, and everything that starts or goes on with another pair is
    left out from here on.
2.  The remaining suffixes, cut to four words, are routed by their leading
    words, so that equal phrases meet in one task.
3.  Each task sorts pointers to its suffixes with a multikey three-way
    quicksort.  The size of a partition of equal words is the count of their
    phrase; partitions below ``least`` are abandoned, whatever follows in them.

A phrase is scored by how often it occurs against its two parts, at the cut
where that is lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.ngram_filter import flat_lists, hash_filter, mixed, passes, small_batches
from adrank.storage import stage

#: Most words of a phrase.
DEPTH = 4
#: Stands between two pieces of a text; no word has this character.
BREAK = "."
#: Parts that a language's phrases are ranked in before the last ranking.
RANKED_PARTS = 64


def words(texts: pa.StringArray) -> pa.ListArray:
    """Lower-case words of texts in order, with BREAK where a phrase can't go on; a text may start and end with an empty one."""
    # Only A to Z change; bytes of other letters stay as they are.
    return pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+", f" {BREAK} "))


def hashed_words(batch: pa.RecordBatch) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words of a batch of ``lang`` and ``text``, their hashes, and the row of each one.

    Hashes differ between languages; those of breaks and empty words are 0.
    """
    split = words(batch.column("text"))
    # A word is hashed once, however often it occurs in the batch.
    coded = split.flatten().dictionary_encode()
    codes, rows = flat_lists(pa.ListArray.from_arrays(split.offsets, coded.indices))
    hashed = lambda strings: pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)
    own, langs = hashed(coded.dictionary), hashed(batch.column("lang"))
    real = pc.invert(pc.is_in(coded.dictionary, pa.array(["", BREAK]))).to_numpy(zero_copy_only=False)
    return split.flatten(), np.where(real[codes], mixed(langs[rows], own[codes]), 0), rows


def neighbours(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of words that the next word follows in the same piece."""
    return np.flatnonzero((hashes[:-1] != 0) & (hashes[1:] != 0) & (rows[:-1] == rows[1:]))


def word_and_pair_counts(texts: DataFrame, least: int) -> DataFrame:
    """Counts by ``length``: 0 for all words of a language, 1 for words, 2 for pairs by their mixed hash.

    Words and pairs below ``least`` are left out.
    """
    names = ["lang", "length", "key", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, hashes, rows = hashed_words(batch)
            real = np.flatnonzero(hashes)
            keys, first, counts = np.unique(hashes[real], return_index=True, return_counts=True)
            first = pa.array(real[first])
            own = batch.column("lang").take(pa.array(rows).take(first))
            yield pa.RecordBatch.from_arrays([own, pa.array(np.ones(len(keys), np.int32)), pa.array(keys), strings.take(first), pa.array(counts)], names)
            totals = own.to_pandas().to_frame("lang").assign(n=counts).groupby("lang")["n"].sum()
            size = len(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals.index, pa.string()), pa.array(np.zeros(size, np.int32)), pa.array(np.zeros(size, np.int64)), pa.nulls(size, pa.string()), pa.array(totals.to_numpy(np.int64))],
                names,
            )
            at = neighbours(hashes, rows)
            keys, counts = np.unique(mixed(hashes[at], hashes[at + 1]), return_counts=True)
            size = len(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(size, pa.string()), pa.array(np.full(size, 2, np.int32)), pa.array(keys), pa.nulls(size, pa.string()), pa.array(counts)], names
            )

    counted = texts.mapInArrow(run, "lang string, length int, key bigint, word string, n bigint")
    return counted.groupBy("lang", "length", "key", "word").agg(F.sum("n").alias("n")).where((F.col("length") == 0) | (F.col("n") >= least))


def suffixes(texts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Suffixes ``w1`` to ``w4`` of frequent pairs, ended by 0 where a pair isn't frequent, with their number ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)
    columns = [f"w{i + 1}" for i in range(DEPTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hashes, rows = hashed_words(batch)
            at = neighbours(hashes, rows)
            at = at[passes(shared.value, mixed(hashes[at], hashes[at + 1]))]
            goes_on = np.zeros(len(hashes) + DEPTH, bool)
            goes_on[at] = True
            padded = np.r_[hashes, np.zeros(DEPTH, np.int64)]
            found, open_ = [padded[at]], np.ones(len(at), bool)
            for i in range(1, DEPTH):
                open_ = open_ & goes_on[at + i - 1]
                found.append(np.where(open_, padded[at + i], 0))
            yield pa.RecordBatch.from_arrays([pa.array(w) for w in found], columns)

    found = texts.mapInArrow(run, ", ".join(f"{c} bigint" for c in columns))
    return found.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def frequent_prefixes(columns: list[np.ndarray], weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to suffixes: (a pointer, words, count) of every frequent prefix.

    ``columns`` hold the suffixes' first, second, ... word, 0 after the last.
    """
    open_ = [(np.arange(len(weights)), 0)]
    while open_:
        pointers, depth = open_.pop()
        if weights[pointers].sum() < least:
            continue
        own = columns[depth][pointers]
        pivot = own[len(own) // 2]
        open_.append((pointers[own < pivot], depth))
        open_.append((pointers[own > pivot], depth))
        equal = pointers[own == pivot]
        count = int(weights[equal].sum())
        if pivot and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < len(columns):
                open_.append((equal, depth + 1))


def longer_phrases(found: DataFrame, least: int) -> DataFrame:
    """Phrases of three words and more: ``words`` (hashes) and their count ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if not held:
            return
        *columns, weights = (np.concatenate(c) for c in zip(*held, strict=True))
        # Only phrases with all of their routed words are complete in this task.
        phrases = [([int(c[p]) for c in columns[:size]], n) for p, size, n in frequent_prefixes(columns, weights, least) if size > 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in phrases], pa.list_(pa.int64())), pa.array([n for _, n in phrases], pa.int64())], ["words", "n"]
        )

    return found.where("w3 != 0").repartition("w1", "w2", "w3").mapInArrow(run, "words array<bigint>, n bigint")


def inner_phrases(words: Column) -> Column:
    """All runs of two words and more inside a phrase of three or four, without itself."""
    runs = [F.when(F.size(words) >= max(3, start + size - 1), F.slice(words, start, size)) for size in (2, 3) for start in range(1, DEPTH - size + 2)]
    return F.filter(F.array(*runs), lambda run: run.isNotNull() & (F.size(run) < F.size(words)))


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` collocations of two to four words in every language.

    A phrase is a run of words without ``. , ; : ! ?`` or a line break between
    them.  Candidates occur ``least`` times or more.  Cut in two parts that
    occur ``l`` and ``r`` times, a candidate with ``a`` occurrences scores
    ``2000000 * a / (l + r)``, rounded down; the lowest score counts, and the
    first cut of equal ones.  A candidate is dropped if a longer one around it
    has at least ``absorbed`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``, ranked by score, then ``a``, then phrase.

    Null texts have no words; rows without a language form the language
    ``und``.  Repeated rows count each time.  Other columns are not read.  An
    empty table gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).alias("text")
    )
    with small_batches(docs.sparkSession):
        counts = stage(word_and_pair_counts(texts, least), "word-and-pair-counts")
        found = stage(suffixes(texts, hash_filter(counts.where("length = 2").select("key"))), "phrase-suffixes")
    single = counts.where("length = 1").select(F.array("key").alias("words"), "n")
    pairs = found.groupBy("w1", "w2").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(F.array("w1", "w2").alias("words"), "n")
    phrases = stage(single.union(pairs).union(longer_phrases(found, least)), "frequent-phrases")

    longer = phrases.where(F.size("words") > 2).select(F.explode(inner_phrases(F.col("words"))).alias("words"), "n")
    around = longer.groupBy("words").agg(F.max("n").alias("around"))
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    candidates = (
        phrases.where(F.size("words") > 1)
        .join(around, "words", "left")
        .where(F.col("around").isNull() | (exact("around") * 100 < exact("n") * absorbed))
        .select("words", F.col("n").alias("a"))
    )
    cuts = candidates.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "words", "a", "cut", F.slice("words", 1, F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, DEPTH).alias("right")
    )
    parts = cuts.join(phrases.toDF("left", "l"), "left").join(phrases.toDF("right", "r"), "right")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    scored = parts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    known = counts.where("length = 1").select("lang", "key", "word")
    spelled = (
        scored.select("words", "a", "lowest", F.posexplode("words").alias("place", "key"))
        .join(known, "key")
        .groupBy("words", "a", "lowest", "lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    best_first = [F.desc("lowest.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    leading = spelled.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best_first))).where(F.col("place") <= top)
    totals = counts.where("length = 0").select("lang", "n")
    return (
        leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("bigint"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
