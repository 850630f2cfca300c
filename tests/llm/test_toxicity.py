import random

import numpy as np
from corpora import documents, sentence, vocabulary

from adrank.llm.toxicity import fit_machine, score, train


def made_up(seed=3, size=2000):
    """Made-up texts: "blot" and "grum" are harmless alone and toxic together; "vile" always is."""
    rng = random.Random(seed)
    words = vocabulary(rng, 400)
    rows, labels = [], []
    for i in range(size):
        marks = [w for w in ("blot", "grum") if rng.random() < 0.5] + ["vile"] * (rng.random() < 0.1)
        text = sentence(rng, words, rng.randint(3, 60)).split() + marks
        rng.shuffle(text)
        rows.append((i, " ".join(text).title() if i % 3 else " ".join(text)))
        labels.append((i, int("vile" in marks or len(set(marks)) == 2)))
    return rows, labels


def test_learns_pairs_on_held_out_texts(spark):
    rows, labels = made_up()
    known = [x for x in labels if x[0] % 5] + [(None, 1), (9999, None), (10_000, 1)]
    docs = documents(spark, rows)
    model = train(docs, spark.createDataFrame(known, "doc_id bigint, label int"))
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    held = [(got[i] >= 0.5) == bool(y) for i, y in labels if i % 5 == 0]
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert sum(held) / len(held) >= 0.95


def test_learns_a_group_named_beside_an_insult(spark):
    """Made-up texts: "grum" names a group and is more common in clean texts, "blot" is an insult that only then is toxic."""
    rng = random.Random(11)
    words = vocabulary(rng, 400)
    rows, labels = [], []
    for i in range(3000):
        insult = rng.random() < 0.4
        group = rng.random() < (0.3 if insult else 0.6)
        text = sentence(rng, words, rng.randint(3, 60)).split() + ["blot"] * insult + ["grum"] * group
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(insult and group)))
    assert sum(y for i, y in labels if "grum" in rows[i][1]) < 0.4 * sum("grum" in t for _, t in rows)
    docs = documents(spark, rows)
    model = train(docs, spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id bigint, label int"), max_rows=2000)
    got = {r.doc_id: r.score >= 0.5 for r in score(docs, model).collect()}
    held = [got[i] == bool(y) for i, y in labels if i % 5 == 0 and "blot" in rows[i][1]]
    assert sum(held) / len(held) >= 0.9


def test_interactions_are_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = fit_machine(np.arange(6), np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    model.weights, model.factors = rng.normal(size=6), rng.normal(size=(6, 3))
    present = [0, 2, 5]
    pairs = sum(model.factors[i] @ model.factors[j] for i in present for j in present if i < j)
    want = 1 / (1 + np.exp(-(model.bias + model.weights[present].sum() + pairs)))
    assert np.allclose(model.score(np.array(present), np.zeros(3, int), 2)[0], want)


def test_odd_rows_and_empty_tables(spark):
    rows, labels = made_up(size=100)
    labels = spark.createDataFrame(labels, "doc_id bigint, label int")
    model = train(documents(spark, rows), labels)
    odd = [(None, "vile"), (1, None), (1, ""), (2, "..."), (2, "..."), (3, "vile word " * 100_000)]
    got = score(documents(spark, odd), model).collect()
    assert len(got) == 6 and len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert score(documents(spark, odd).limit(0), model).collect() == []
    untaught = train(documents(spark, rows), labels.limit(0))
    assert [r.score for r in score(documents(spark, odd[:1]), untaught).collect()] == [0.5]
