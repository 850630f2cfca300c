import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpora import sentence, vocabulary
from pyspark.sql import functions as F

from adrank.llm.collocations import collocations, frequent_prefixes, hashed_words

SCHEMA = "doc_id bigint, text string, lang string, words string, n int, key string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    """Counts every phrase of up to four words in memory."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up():
    """Random texts of frequent words with phrases that keep together."""
    rng = random.Random(3)
    words = [*vocabulary(rng, 12), "É", "é", "🙂", "～"]
    phrases = ["New York City", "in spite of", "on the other hand", "as well as the rest", "a a a a a"]
    rows = [(None, "en"), ("", "en"), (" .,\n", None), ("the " * 30_000, "de"), ("x", "fr")]
    for i in range(600):
        parts = [rng.choice([sentence(rng, words, rng.randint(1, 6)), rng.choice(phrases)]) for _ in range(rng.randint(1, 9))]
        rows.append((rng.choice([" ", "  ", "\t", ". ", "\n", "!?"]).join(parts), ["en", "de", None][i % 3]))
    return rows + rows[:50]


def test_equals_brute_force(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, text, lang, "x", 1, "y") for i, (text, lang) in enumerate(rows)], SCHEMA)
    for least, top in ((30, 2000), (5, 40)):
        got = sorted(tuple(r) for r in collocations(docs, least, top).collect())
        want = brute_force(rows, least, top)
        assert got == want and len(got) > 20


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_batches_hash_words_by_language():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en", "en"], "text": ["The É, the\té", " THE.", "", "É"]})
    words, hashes, rows = hashed_words(batch)
    found = {}
    for word, number, row in zip(words.to_pylist(), hashes.tolist(), rows.tolist(), strict=True):
        found.setdefault((batch["lang"][row].as_py(), word), set()).add(number)
    real = {key: numbers for key, numbers in found.items() if key[1] not in ("", ".")}
    assert set(real) == {("en", "the"), ("en", "É"), ("en", "é"), ("de", "the")}
    assert len(set.union(*real.values())) == 4 and 0 not in set.union(*real.values())
    assert all(numbers == {0} for key, numbers in found.items() if key not in real)


def test_broken_characters_stay_in_their_words(spark):
    # Deliberately corrupted text, made up for this test: a lone byte 0xFF and a character cut short.
    docs = spark.range(6).select(F.expr("cast(X'6142FF20C363' as string)").alias("text"), F.lit("en").alias("lang"))
    assert [r.phrase for r in collocations(docs, 5).collect()] == ["ab\ufffd \ufffdc"]


def test_quicksort_counts_every_frequent_prefix():
    rng = np.random.default_rng(5)
    columns = [rng.integers(1, 5, 500) for _ in range(3)]
    columns[2][rng.random(500) < 0.3] = 0
    weights = rng.integers(1, 4, 500)
    want = Counter()
    for *words, n in zip(*columns, weights):
        for size in range(1, 4):
            if words[size - 1]:
                want[tuple(words[:size])] += n
    got = {tuple(c[p] for c in columns[:size]): n for p, size, n in frequent_prefixes(columns, weights, 20)}
    assert got == {k: n for k, n in want.items() if n >= 20}
