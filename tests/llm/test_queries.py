"""What the queries over whole tables add to their operators: folds, limits and digests."""

import hashlib
import zlib

import pytest
from corpora import documents
from test_toxicity import made_up
from tokenizers import Tokenizer

from adrank.llm import queries


def write_tables(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_toxicity_never_learns_from_the_held_out_fold(spark, scratch_dir):
    rows, labels = made_up(size=1500)
    held = {i for i, _ in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    turned = {
        "as_labelled": labels,
        "held_out_turned": [(i, 1 - y if i in held else y) for i, y in labels],
        "others_turned": [(i, y if i in held else 1 - y) for i, y in labels],
    }
    got = {}
    for name, toxic in turned.items():
        base = write_tables(f"{scratch_dir}/{name}", documents=documents(spark, rows), labels=spark.createDataFrame(toxic, "doc_id bigint, toxic int"))
        got[name] = {r.doc_id: r for r in queries.toxicity_scores(spark, base).collect()}
    first = got["as_labelled"]
    assert {i for i, r in first.items() if r.held_out} == held and len(first) == len(rows)
    assert all(r.predicted == (r.score >= 0.5) for r in first.values())
    scores = {name: [r[i].score for i in sorted(r)] for name, r in got.items()}
    assert scores["held_out_turned"] == pytest.approx(scores["as_labelled"], abs=1e-6)
    assert scores["others_turned"] != pytest.approx(scores["as_labelled"], abs=0.1)


def test_token_limit_is_the_last_count_allowed(spark, scratch_dir):
    library = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json"))
    texts = [None, "", *("a" + " a" * n for n in (1022, 1023, 1024))]
    base = write_tables(scratch_dir, documents=documents(spark, list(enumerate(texts))))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, base).collect()}
    counts = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert counts[-3:] == [1023, 1024, 1025]
    assert got == {i: (len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, counts))}


def test_characters_that_fit_within_the_token_limit(spark, scratch_dir):
    library = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json"))
    # Made-up text without blanks, so that the limit falls inside one long word.
    texts = ["short text", "".join(chr(0x4E00 + 7 * i) for i in range(300)), ""]
    base = write_tables(scratch_dir, documents=documents(spark, list(enumerate(texts))))
    got = {r.doc_id: r.n_fitting for r in queries.document_token_counts(spark, base, limit=100).collect()}
    most = max(n for n in range(200) if len(library.encode(texts[1][:n], add_special_tokens=False)) <= 100)
    assert got == {0: 10, 1: most, 2: 0} and most > 20


def test_digest_of_what_repeats_leave(spark, scratch_dir):
    shared = " ".join(f"w{i}" for i in range(13))
    texts = [f"one\t{shared}", f"two  {shared}\nend", shared, "", None]
    left = ["one " + shared, "two end", "", "", ""]
    base = write_tables(scratch_dir, documents=documents(spark, list(enumerate(texts))))
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, base).collect()}
    assert got == {i: (13 if i in (1, 2) else 0, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(left)}
