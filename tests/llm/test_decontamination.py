import hashlib
import random
import re

from corpora import documents, sentence, vocabulary

from adrank.llm.decontamination import contamination_report, find_passages
from adrank.storage import session_setting

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(rows, items, length=10):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - length + 1) if own else 0):
            windows.setdefault(tuple(own[i : i + length]), set()).add(item_id)
    out = set()
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.add((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return out


def made_up():
    rng = random.Random(8)
    vocab = vocabulary(rng, 40) + ["É", "é", "straße", "x1", "K", "K"]
    items = [(i, sentence(rng, vocab, rng.randint(8, 25))) for i in range(12)]
    items += [(20, "solo"), (21, None), (22, "--- !"), (23, "É a Solo"), (24, items[0][1]), (25, "the the the " * 4)]
    # Capital sigma has another lower case at the end of a word, whatever punctuation follows.
    items += [(30, "ΟΔΟΣ'ΑΒ one two three four five six seven eight nine"), (31, "ΟΔΟΣ.ΑΒ one two three four five six seven eight"), (32, "ΣΑΣ:Σ")]
    texts = [items[-3][1], items[-2][1], "x ΣΑΣ:Σ", "ΟΔΟΣ ΑΒ ONE two three four five six seven eight nine", None, "", "!?", "Solo", "é a solo", "É A SOLO.", "É a solo", "the " * 30, "k K"]
    for _ in range(120):
        own = items[rng.randrange(12)][1].split()
        cut = rng.randint(0, len(own) - 1)
        piece = own[cut : cut + rng.randint(5, 14)]
        glue = rng.choice([" ", ", ", "\n", "--"])
        texts.append(glue.join([sentence(rng, vocab, rng.randint(0, 30)), *piece, sentence(rng, vocab, 5).upper()]))
    texts.append(sentence(rng, vocab, 30_000) + " " + items[3][1] + " " + items[3][1])
    return list(enumerate(texts)), items


def test_report_equals_brute_force(spark):
    rows, items = made_up()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {tuple(r) for r in contamination_report(documents(spark, rows), benchmark).collect()}
    assert got == brute_force(rows, items)


def test_repeated_and_missing_ids(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j"), (None, "only this")], "item_id bigint, text string")
    docs = documents(spark, [(5, "x a b c d e f g h i j"), (5, "nothing"), (None, "A B C D E F G H I J"), (6, "only this")])
    got = sorted(str((r.doc_id, r.n_hit, r.n_items)) for r in contamination_report(docs.where("text != 'nothing'"), benchmark).collect())
    assert got == sorted(map(str, [(5, 10, 1), (None, 10, 1), (6, 2, 0)]))
    assert {r.doc_id for r in find_passages(docs, benchmark).collect()} == {5, 6, None}


def test_report_judges_every_row_by_its_own_text(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id bigint, text string")
    texts = ["x a b c d e f g h i j", "a b c d e f g h i j", "nothing", None]
    docs = documents(spark, [(i, text) for i in (5, None) for text in texts])
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r.contaminated) for r in contamination_report(docs, benchmark).collect())
    assert got == [(i, *row) for i in ("5", "None") for row in [(0, 0, False), (1, 0, False), (10, 10, True), (11, 10, True)]]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    docs = documents(spark, [(5, "a b")])
    assert contamination_report(docs.limit(0), benchmark).collect() == []
    assert [r.contaminated for r in contamination_report(docs, benchmark.limit(0)).collect()] == [False]


def test_proximity_finds_scattered_passages(spark):
    benchmark = spark.createDataFrame([(1, "red green blue black white")], "item_id bigint, text string")
    docs = documents(spark, [(1, "red green blue black white"), (2, "x red and green blue black white y"), (3, "green red blue black white"), (4, "red green blue black"), (5, "red " + "x " * 20 + "green blue black white")])
    exact = {r.doc_id for r in find_passages(docs, benchmark, length=5).collect()}
    near = {r.doc_id for r in find_passages(docs, benchmark, length=5, slack=3).collect()}
    assert exact == {1} and near == {1, 2, 3}


def test_everything_stays_in_the_jvm(spark):
    rows, items = made_up()
    plan = contamination_report(documents(spark, rows[:9]), spark.createDataFrame(items, "item_id bigint, text string"))
    assert "Python" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_only_texts_with_a_candidate_are_shuffled(spark, capsys):
    docs = documents(spark, [(1, "one two three"), (2, "four five six"), (None, "one two three")])
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = find_passages(docs, items, length=2)
        found.explain()
        assert sorted(str(r.doc_id) for r in found.collect()) == ["1", "None"]
    plan = capsys.readouterr().out.splitlines()
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in plan)
