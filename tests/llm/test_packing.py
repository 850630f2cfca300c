import random
from collections import defaultdict
from itertools import combinations

from corpora import documents
from pyspark.sql import functions as F

from adrank.llm import packing
from adrank.llm.packing import length_bin, optimal_boundaries, pack, word_count


def padding(lengths, boundaries):
    return sum(min(b for b in boundaries if b >= n) - n for n in lengths)


def test_boundaries_have_the_least_padding():
    rng = random.Random(1)
    for _ in range(60):
        lengths = [rng.choice([1, 2, 3, 5, 8, 13, 40, 41, 90]) * rng.randint(1, 3) for _ in range(rng.randint(1, 30))]
        distinct = sorted(set(lengths))
        counts = [lengths.count(n) for n in distinct]
        for buckets in (1, 2, 3, 4):
            got = optimal_boundaries(distinct, counts, [n * c for n, c in zip(distinct, counts)], buckets)
            best = min(padding(lengths, [*c, distinct[-1]]) for c in combinations(distinct[:-1], min(buckets, len(distinct)) - 1))
            assert padding(lengths, got) == best and len(got) <= buckets


def test_bins_keep_order_and_are_narrow(spark):
    lengths = sorted({*range(4000, 9000, 7), 8191, 8192, 8193, 16384, 10**6, 10**6 + 2000, 10**9})
    df = spark.createDataFrame([(n,) for n in lengths], "n bigint").select("n", length_bin(F.col("n")).alias("b"))
    rows = sorted(map(tuple, df.collect()))
    assert [b for _, b in rows] == sorted(b for _, b in rows)
    by = defaultdict(list)
    for n, b in rows:
        by[b].append(n)
    assert all(max(g) - min(g) <= max(g) / 1000 for g in by.values())


def test_every_row_is_packed_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "DEAL_SIZE", 50)
    rng = random.Random(2)
    texts = ["w " * rng.choice([0, 1, 3, 3, 3, 20, 50, 60, 200, 900]) for _ in range(500)] + [None, "", " \n\t ", "x " * 5000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "a b"), (None, "a b")]
    got = pack(documents(spark, rows), word_count(F.col("text")), buckets=5, budget=1000).collect()
    assert sorted((str(r.doc_id), r.length) for r in got) == sorted((str(i), len((t or "").split())) for i, t in rows)
    batches = defaultdict(list)
    for r in got:
        batches[r.batch].append(r)
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1
        assert sorted(r.position for r in batch) == list(range(len(batch)))
        assert len(batch) * batch[0].padded_length <= 1000 or len(batch) == 1
        assert all(r.length <= r.padded_length for r in batch)


def test_empty_table(spark):
    assert pack(documents(spark, [(1, "a")]).limit(0), word_count(F.col("text"))).collect() == []
