import random

import numpy as np
from corpora import documents, sentence, vocabulary

from adrank.llm import jaccard_join
from adrank.llm.components import components
from adrank.llm.jaccard_join import compare, near_duplicates
from adrank.storage import stage


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, threshold=0.8):
    """Smallest id of every document's component, and its similar documents with another set."""
    sets = {i: shingles(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in sets}
    return label, {i: len({frozenset(sets[j]) for j in near[i]} - {frozenset(sets[i])}) for i in sets}


def edited(rng, words, text, edits):
    out = text.split()
    for _ in range(edits):
        out[rng.randrange(len(out))] = rng.choice(words)
    return " ".join(out)


def made_up(seed, groups=40):
    rng = random.Random(seed)
    words = vocabulary(rng, 3000)
    texts = [None, "", " \n", "one", "One", "one two three", "long word list " * 20_000]
    shared = sentence(rng, words, 12)
    for _ in range(groups):
        base = sentence(rng, words, rng.randint(60, 200)) + " " + shared
        texts += [base] + [edited(rng, words, base, rng.randint(0, 6)) for _ in range(rng.randint(0, 5))]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_classes_and_links_equal_brute_force(spark):
    rows = made_up(2)
    label, links = brute_force(rows)
    got = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == label
    exact = sum(r.links == links[r.doc_id] for r in got)
    assert len(got) == len(rows) and exact >= 0.98 * len(rows)
    assert all(r.links <= links[r.doc_id] for r in got)


def test_large_groups_are_split_and_cut(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_SIZE", 12)
    rng = random.Random(5)
    words = vocabulary(rng, 3000)
    base = sentence(rng, words, 300)
    rows = made_up(3, 10)
    rows += [(1000 + i, edited(rng, words, base, 2)) for i in range(150)]
    label, _ = brute_force(rows)
    assert {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()} == label


def test_every_pair_of_a_large_group_is_compared(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_SIZE", 12)
    rng = random.Random(6)
    words = vocabulary(rng, 3000)
    # A star: each copy is similar to the original, but hardly any to another copy.
    base = sentence(rng, words, 300)
    rows = [(0, base)] + [(i, edited(rng, words, base, 6)) for i in range(1, 120)]
    # A template whose texts are about 0.7 alike, some of them with one near copy.
    template = sentence(rng, words, 250)
    for i in range(1000, 1120):
        rows.append((i, f"{template} {sentence(rng, words, 45)}"))
        if i % 4 == 0:
            rows.append((i + 1000, edited(rng, words, rows[-1][1], 2)))
    label, links = brute_force(rows)
    assert sum(label[i] == 0 for i in range(120)) > 100 and len(set(label.values())) > 80
    got = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == {i: (label[i], links[i]) for i in label}


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = "a b c d e f g"
    docs = documents(spark, [(None, text), (7, text), (7, text), (None, "other words here"), (8, None), (None, None)])
    got = sorted(str((r.doc_id, r.class_id, r.copies)) for r in near_duplicates(docs).collect())
    assert got == sorted(map(str, [(None, 7, 3), (7, 7, 3), (7, 7, 3), (None, None, 1), (8, 8, 1), (None, None, 1)]))
    assert near_duplicates(docs.limit(0)).collect() == []


def test_compare_in_narrow_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 60, 50)).astype(np.uint32) for _ in range(20)]
    want = [[len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.5 for b in sets] for a in sets]
    monkeypatch.setattr(jaccard_join, "MATRIX_CELLS", 100)
    _, degree = compare(sets, 0.5)
    assert degree.tolist() == [sum(row) - 1 for row in want]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3)]
    got = components(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    assert {r.vertex: r.component for r in got} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_workers_get_few_texts_at_a_time(spark, monkeypatch):
    sizes = {}

    def recorded(df, name):
        sizes[name] = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        return stage(df, name)

    monkeypatch.setattr(jaccard_join, "stage", recorded)
    assert near_duplicates(documents(spark, [(1, "a b c d e f"), (2, "a b c d e f")])).count() == 2
    assert sizes["shingles"] == sizes["links"] == "1000"
