import random

from corpora import documents, sentence, vocabulary

from adrank.llm.secret_scan import candidates, scan

HEX = "0123456789abcdef"


def made_up(seed, size):
    """Made-up credentials and look-alikes: (text, value, label)."""
    rng = random.Random(seed)
    words = vocabulary(rng, 300)
    out = []
    for _ in range(size):
        value = "".join(rng.choices(HEX, k=32))
        kind = rng.randrange(4)
        if kind == 3:
            value = "".join(rng.choices(words, k=9))[:40]
        middle = ['api_key = "{}"', "fixed in commit {}", 'checksum "{}"', "{}"][kind].format(value)
        out.append((f"{sentence(rng, words, 5)} {middle} {sentence(rng, words, 5)}", value, int(kind == 0)))
    return out


def findings(spark, seed, size):
    rows = []
    for text, value, label in made_up(seed, size):
        at = text.index(value)
        rows.append((at, value, text[max(0, at - 40) : at], text[at + len(value) :][:40], "site0", label))
    return spark.createDataFrame(rows, "start int, value string, before string, after string, path string, label int")


def test_held_out_findings(spark):
    cases = made_up(2, 300)
    docs = documents(spark, [(i, text) for i, (text, _, _) in enumerate(cases)])
    found = {r.doc_id: r for r in scan(docs, findings(spark, 1, 500)).collect()}
    right = [(i in found) == bool(label) for i, (_, _, label) in enumerate(cases)]
    assert sum(right) / len(right) >= 0.97
    assert all(cases[i][0][r.start : r.start + r.length] == r.secret for i, r in found.items())


def test_name_and_value_are_two_candidates(spark):
    # Made-up credentials.
    text = "export AWS_SECRET_ACCESS_KEY=wJalrXUtnFEMIK7MDENGbPxRfi and c2VjcmV0LXZhbHVlLWhlcmU== end"
    found = {r.value: r.start for r in candidates(documents(spark, [(1, text)])).collect()}
    assert found == {v: text.index(v) for v in ("AWS_SECRET_ACCESS_KEY", "wJalrXUtnFEMIK7MDENGbPxRfi", "c2VjcmV0LXZhbHVlLWhlcmU==")}


def test_odd_rows(spark):
    secret = 'api_key = "{}"'.format("0f" * 16)
    odd = [(None, secret, None), (1, None), (2, ""), (3, "word " * 100_000 + secret), (4, secret), (4, secret)]
    labelled = findings(spark, 1, 300)
    got = sorted(str(r.doc_id) for r in scan(documents(spark, odd), labelled).collect())
    assert got == ["3", "4", "4", "None"]
    assert scan(documents(spark, odd).limit(0), labelled).collect() == []


def test_without_labelled_secrets_nothing_is_found(spark):
    docs, labelled = documents(spark, [(1, "0f" * 16)]), findings(spark, 1, 50)
    assert scan(docs, labelled.where("label = 0")).collect() == []
    assert scan(docs, labelled.limit(0)).collect() == []
