import random

from adrank.llm.chat_format import maximal_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, prefix0 string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def brute_force(rows):
    logs = {}
    for conv, turn, role, text in set(rows):
        logs.setdefault(conv, []).append((turn, role or "", text or ""))
    logs = {c: [t[1:] for t in sorted(turns)] for c, turns in logs.items()}
    out = set()
    for conv, turns in logs.items():
        same = [c for c, other in logs.items() if other == turns]
        longer = any(len(o) > len(turns) and o[: len(turns)] == turns for o in logs.values())
        if conv == min(same) and not longer:
            text = "".join(f"<|turn|>{role}\n{text.replace('<|turn|>', '')}<|end|>\n" for role, text in turns)
            out.add((conv, len(turns), len(same), text))
    return out


def test_snapshots_collapse_into_the_longest(spark):
    # Made-up chats: every log is a random beginning of one of a few conversations.
    rng = random.Random(4)
    chats = [[(("user", "assistant")[i % 2], rng.choice(["yes", "no", "<|turn|>why", "", None])) for i in range(9)] for _ in range(6)]
    rows = []
    for conv in range(150):
        for turn, said in enumerate(rng.choice(chats)[: rng.randint(1, 9)]):
            rows += [(conv, turn * 2, *said)] * rng.choice([1, 1, 2])
    rows += [(500, i, "user", "long " * 20_000) for i in range(3)]
    got = {tuple(r) for r in maximal_conversations(table(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_missing_values_ties_and_empty_table(spark):
    # Made-up turns without ids, numbers, roles and texts.
    rows = [(None, 1, "user", "a"), (1, None, None, "first"), (1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "a")]
    got = {r.conv_id: (r.turns, r.snapshots, r.text) for r in maximal_conversations(table(spark, rows)).collect()}
    a = "<|turn|>user\na<|end|>\n"
    assert got == {1: (3, 1, "<|turn|>\nfirst<|end|>\n" + a + a.replace("\na", "\nb")), 2: (1, 2, a)}
    assert maximal_conversations(table(spark, rows).limit(0)).collect() == []


def test_turns_without_an_id_are_not_merged(spark):
    # Made-up turns; "a" begins a longer conversation, "b" was logged twice.
    rows = [(None, 1, "user", "a"), (None, 1, "user", "b"), (None, 2, "user", "b"), (None, 2, "assistant", "c")]
    rows += [(1, 1, "user", "a"), (1, 2, "assistant", "c")]
    got = {(r.conv_id, r.turns, r.snapshots, r.text) for r in maximal_conversations(table(spark, rows)).collect()}
    b, c = "<|turn|>user\nb<|end|>\n", "<|turn|>assistant\nc<|end|>\n"
    assert got == {(1, 2, 1, b.replace("b", "a") + c), (None, 1, 2, b), (None, 1, 1, c)}
