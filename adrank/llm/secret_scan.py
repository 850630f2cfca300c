"""Finding secrets in texts, with a random forest that removes false positives.

Every long run of characters that credentials are made of is a candidate.
Most candidates are something else: long words, checksums, commit ids,
placeholders.  A random forest trained on labelled findings tells them apart
by the candidate's length, the way its characters follow one another, how much
of it dictionary words cover, the path it was found under and the words beside
it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.sampling import bounded_sample
from adrank.storage import stage

#: "=" only counts as padding at the end, so that NAME=value is two candidates.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}(?:={1,2}(?![A-Za-z0-9_+/=-]))?")
#: Characters of context kept on either side of a candidate.
CONTEXT = 40
#: Hash buckets for the words beside a candidate, per side, and for parts of its path.
WORD_BUCKETS, PATH_BUCKETS = 32, 8
#: Words that the dictionary holds: the most frequent ones of the corpus.
DICTIONARY_SIZE = 5000

CANDIDATE_COLUMNS = "start int, value string, before string, after string, path string"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``start`` (in characters), ``value``, ``before``, ``after``, ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                for m in CANDIDATE.finditer(text):
                    a, b = m.span()
                    rows.append(row)
                    found.append((a, m[0], text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT]))
            start, value, before, after = zip(*found, strict=True) if found else ((), (), (), ())
            place = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(place), pa.array(start, pa.int32()), *(pa.array(c, pa.string()) for c in (value, before, after)), batch.column(2).take(place)],
                ["doc_id", "start", "value", "before", "after", "path"],
            )

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")
    ).mapInArrow(run, f"doc_id {ids}, {CANDIDATE_COLUMNS}")


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_SIZE) -> frozenset[str]:
    """The ``size`` most frequent words of 3 to 12 letters over all texts."""
    words = docs.select(F.explode(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}]+")).alias("word"))
    counted = words.where(F.length("word").between(3, 12)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return frozenset(r.word for r in counted.orderBy(F.desc("n"), "word").limit(size).select("word").collect())


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def _covered(value: str, dictionary: frozenset[str]) -> float:
    """Share of characters inside dictionary words, taking the longest word at each place."""
    lowered, at, covered = value.lower(), 0, 0
    while at < len(lowered):
        length = next((n for n in range(min(12, len(lowered) - at), 2, -1) if lowered[at : at + n] in dictionary), 0)
        covered += length
        at += length or 1
    return covered / max(1, len(value))


def _bucket(text: str, buckets: int) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) % buckets


def features(value: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> np.ndarray:
    """The forest's inputs for one candidate."""
    moves = np.zeros(16)
    kinds = [_kind(c) for c in value]
    for a, b in zip(kinds, kinds[1:], strict=False):
        moves[4 * a + b] += 1 / max(1, len(kinds) - 1)
    beside = np.zeros(2 * WORD_BUCKETS)
    for side, words in enumerate((re.findall(r"\w+", before.lower())[-2:], re.findall(r"\w+", after.lower())[:1])):
        for word in words:
            beside[side * WORD_BUCKETS + _bucket(word, WORD_BUCKETS)] = 1
    places = np.zeros(PATH_BUCKETS)
    for part in re.findall(r"\w+", path.lower()):
        places[_bucket(part, PATH_BUCKETS)] = 1
    first = [len(value), len(set(value)) / max(1, len(value)), _covered(value, dictionary), before[-1:] in ("'", '"'), "=" in before[-4:]]
    return np.concatenate([np.array(first, float), moves, beside, places])


def with_features(found: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """``found`` with its ``features`` as a vector; null context counts as empty."""
    shared = found.sparkSession.sparkContext.broadcast(dictionary)

    @F.pandas_udf("array<double>")
    def computed(value, before, after, path):
        import pandas as pd

        rows = zip(value, before, after, path, strict=True)
        return pd.Series([features(*row, shared.value) for row in rows], index=value.index, dtype=object)

    texts = [F.coalesce(c, F.lit("")) for c in ("value", "before", "after", "path")]
    return found.withColumn("features", array_to_vector(computed(*texts)))


def train_forest(labelled: DataFrame, dictionary: frozenset[str], max_rows: int = 20_000, trees: int = 30) -> RandomForestClassificationModel | None:
    """Fit the forest on at most ``max_rows`` labelled findings, drawn by a hash above that.

    ``labelled`` has the columns of ``candidates`` except ``doc_id``, and
    ``label``: 1 for a secret, 0 for a false positive.  None without labelled rows.
    """
    known = labelled.where("label is not null")
    rows = bounded_sample(known, F.xxhash64("value", "before", "after", "path"), max_rows, "label")
    data = stage(
        with_features(rows, dictionary).select("features", F.col("label").cast("double").alias("label")), "secret-features"
    )
    if data.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5, featureSubsetStrategy="onethird")
    return forest.fit(data)


def scan(
    docs: DataFrame,
    labelled: DataFrame,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Secrets in all texts: ``doc_id``, ``start``, ``length``, ``secret`` and ``score``.

    The forest learns from ``labelled`` (see ``train_forest``).  Findings that
    it scores below ``threshold`` are removed as false positives.  Without a
    labelled secret to learn from, every candidate scores 0.

    Null and empty texts have no findings; a null path is an empty one.
    Repeated rows and null ids report their findings each.  Other columns are
    not read.  An empty table gives an empty result.
    """
    dictionary = frequent_words(docs, text_col)
    forest = train_forest(labelled, dictionary)
    found = with_features(stage(candidates(docs, id_col, text_col, path_col), "secret-candidates"), dictionary)
    scored = forest.transform(found) if forest else found
    score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)) if forest else F.lit(0.0)
    return (
        scored
        .select("doc_id", "start", F.length("value").alias("length"), F.col("value").alias("secret"), score.alias("score"))
        .where(F.col("score") >= threshold)
    )
