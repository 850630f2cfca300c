"""Scoring toxicity with a factorization machine over hashed terms.

A factorization machine adds to a linear model one weight for every pair of
terms, held as the inner product of two short vectors.  It so learns that an
insult next to the mention of a group is worse than both words alone, which
additive weights cannot express.

Terms are hashed to a fixed number of buckets.  Most buckets say nothing about
the label, and in a long text they would drown the few that do, so training
keeps as features those with the strongest association (chi-squared), alone or
beside another telling term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.sampling import bounded_sample

#: Buckets that terms are hashed to.
BUCKETS = 1 << 22
#: Most telling terms whose partners are looked at.
LEADS = 64
#: Association (chi-squared) below which a term's difference counts as chance.
CHANCE = 15.0


def term_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of a text's lower-case words; none for null and empty texts."""
    terms = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(terms, lambda t: F.xxhash64(t).bitwiseAND(F.lit(buckets - 1)).cast("int"))


@dataclass
class FactorizationMachine:
    """Model over ``features``, the hash buckets it knows, in ascending order."""

    features: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        """Probabilities of ``size`` texts; ``terms`` and ``rows`` pair each distinct feature with its text."""
        linear = np.bincount(rows, self.weights[terms], size)
        pairs = np.zeros(size)
        for factor in self.factors.T:
            own = factor[terms]
            pairs += np.bincount(rows, own, size) ** 2 - np.bincount(rows, own**2, size)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def fit_machine(
    features: np.ndarray,
    terms: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    factors: int = 4,
    steps: int = 300,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> FactorizationMachine:
    """Minimise the mean log loss with Adam over all rows at once."""
    size = len(labels)
    base = min(max(labels.mean(), 1e-3), 1 - 1e-3) if size else 0.5
    start = np.random.default_rng(7).normal(0, 0.05, (len(features), factors))
    model = FactorizationMachine(features, float(np.log(base / (1 - base))), np.zeros(len(features)), start)
    state = [np.zeros((len(features), factors + 1)) for _ in range(2)] + [np.zeros(2)]
    for step in range(1, steps + 1 if size else 1):
        error = (model.score(terms, rows, size) - labels) / size
        own = error[rows]
        slopes = [np.bincount(terms, own, len(features)) + decay * model.weights]
        for factor in model.factors.T:
            sums = np.bincount(rows, factor[terms], size)
            slopes.append(np.bincount(terms, own * (sums[rows] - factor[terms]), len(features)) + decay * factor)
        slope = np.stack(slopes, axis=1)
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.999 * state[1] + 0.001 * slope**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)
        model.weights -= move[:, 0]
        model.factors -= move[:, 1:]
        model.bias -= rate * 10 * error.sum()
    return model


def association(rate: Column) -> Column:
    """How far the share of label 1 among ``n`` texts with ``hits`` is from ``rate``, in either direction (chi-squared)."""
    expected = F.col("n") * rate
    return (F.col("hits") - expected) ** 2 / F.greatest(expected * (1 - rate), F.lit(1e-9))


def telling_terms(chosen: DataFrame, size: int, min_rows: int) -> list[int]:
    """The ``size`` terms whose texts differ most from all texts in their share of label 1, strongest first."""
    total, positive = chosen.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counted = chosen.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))
    strength = association(F.lit(positive / max(total, 1)))
    ranked = counted.where((F.col("n") >= min_rows) & (strength >= CHANCE)).orderBy(strength.desc(), "term")
    return [r.term for r in ranked.select("term").limit(size).collect()]


def telling_partners(chosen: DataFrame, leads: list[int], size: int, min_rows: int) -> list[int]:
    """The ``size`` terms that change most what one of ``leads`` says about a text, such as a group named beside an insult."""
    led = chosen.select("label", "terms", F.explode(F.array_intersect("terms", F.lit(leads).cast("array<int>"))).alias("lead"))
    pairs = led.select("label", "lead", F.explode("terms").alias("term")).groupBy("lead", "term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")
    )
    own = F.max(F.when(F.col("term") == F.col("lead"), F.col("hits") / F.col("n"))).over(Window.partitionBy("lead"))
    strongest = pairs.withColumn("own", own).where(F.col("n") >= min_rows).groupBy("term").agg(F.max(association(F.col("own"))).alias("change"))
    return [r.term for r in strongest.where(F.col("change") >= CHANCE).orderBy(F.desc("change"), "term").select("term").limit(size).collect()]


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    features: int = 512,
    min_rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
) -> FactorizationMachine:
    """Fit a machine on at most ``max_rows`` labelled texts.

    ``labels`` has ``id_col`` and ``label_col`` (1 or 0).  The sample is drawn
    from it by a hash of the id, so it is small enough to be sent to the texts
    instead of moving them.  Equal texts count once, so that a text copied many
    times cannot make its words look telling.  Half of the ``features`` are the
    buckets that say most about the label, whichever way; the others change
    most what one of those says.  Each is in ``min_rows`` texts of the sample at
    least.

    Rows without an id or a label are left out; with no labelled text left,
    every text scores 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    drawn = bounded_sample(known, F.xxhash64("id"), max_rows, "id", "label")
    chosen = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(drawn), "id")
        .select(F.xxhash64("text").alias("row"), "label", F.array_distinct(term_buckets(F.col("text"))).alias("terms"))
        .groupBy("row")
        .agg(F.max("label").alias("label"), F.first("terms").alias("terms"))
        .persist()
    )
    try:
        alone = telling_terms(chosen, features // 2, min_rows)
        known = np.union1d(alone, telling_partners(chosen, alone[:LEADS], features - len(alone), min_rows)).astype(np.int64)
        held = chosen.select(
            "label", F.array_intersect("terms", F.lit(known.tolist()).cast("array<int>")).alias("terms")
        ).toPandas()
    finally:
        chosen.unpersist()
    sizes = held["terms"].map(len).to_numpy(np.int64) if len(held) else np.zeros(0, np.int64)
    flat = np.concatenate([np.zeros(0, np.int64), *held["terms"]]).astype(np.int64)
    return fit_machine(known, np.searchsorted(known, flat), np.repeat(np.arange(len(held)), sizes), held["label"].to_numpy(float))


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every text.

    Null, empty and unknown-word texts get the score of a text without any
    telling term.  Repeated rows are scored each.  Other columns are not read.
    An empty table gives an empty result.
    """
    place = np.full(BUCKETS, -1, np.int16)
    place[model.features] = np.arange(len(model.features))
    shared = docs.sparkSession.sparkContext.broadcast((model, place))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, places = shared.value
        width = max(1, len(machine.features))
        for batch in batches:
            terms = batch.column(1)
            found = places[terms.flatten().to_numpy(zero_copy_only=False)]
            owner = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy(zero_copy_only=False))
            known = found >= 0
            pairs = np.unique(owner[known] * width + found[known])
            scores = machine.score(pairs % width, pairs // width, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), term_buckets(F.col(text_col)).alias("terms")).mapInArrow(
        run, f"doc_id {ids}, score double"
    )
