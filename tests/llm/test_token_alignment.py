import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from corpora import documents, sentence, vocabulary
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adrank.llm import token_alignment
from adrank.llm.token_alignment import align_tokenizers


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_bytes(token):
    """Bytes of a byte-level token, by the library's own decoder."""
    shown = [c for c in range(256) if chr(c).isprintable() and c not in (0x20, 0xA0, 0xAD)]
    hidden = [c for c in range(256) if c not in shown]
    return bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in token)


def brute_force(texts, files):
    """Whole texts encoded at once, links counted one by one."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    linked, counts = [], Counter()
    for text in texts:
        own_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        own_b = b.encode(text) if text else []
        as_bytes = [[plain_bytes(a.id_to_token(i)) for i in own_a]]
        as_bytes.append([bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in own_b for p in [b.id_to_piece(i)]])
        if not text or any(b"".join(x) != (" " + text).encode() for x in as_bytes):
            linked.append(([], [], [], ""))
            continue
        ends = [{end: i for i, end in enumerate(accumulate(map(len, x)))} for x in as_bytes]
        common = sorted(set(ends[0]) & set(ends[1]))
        links = [(own_a[ends[0][e]], own_b[ends[1][e]]) for e in common]
        counts.update(links)
        at, groups = (0, 0), []
        for e in common:
            to = ends[0][e] + 1, ends[1][e] + 1
            groups.append("|".join(",".join(map(str, ids[f:t])) for ids, f, t in zip((own_a, own_b), at, to)))
            at = to
        linked.append((own_a, own_b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    rows = [
        (i, len(x), len(y), len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest)
        for i, (x, y, links, digest) in enumerate(linked)
    ]
    return rows, {(*k, n, n == best[k[1]]) for k, n in counts.items()}


def made_up():
    rng = random.Random(6)
    words = [*vocabulary(rng, 200), "don't", "naïve", "汉字", "🙂", "1234", "x=1;", "<|endoftext|>", "<s>", "</s>", "tokenization", "́"]
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  ", "\n", "a\n b\n\nc", "▁a b", "\x00 \x1c x", "  a", "a　 b", "word " * 20_000, "﻿a", "x" * 3000]
    texts += ["".join(rng.choices("ab  \n\t.é汉'1 ", k=rng.randint(1, 40))) for _ in range(300)]
    return texts + [rng.choice([" ", "  ", "\n"]).join(sentence(rng, words, 8) for _ in range(5)) for _ in range(100)]


@pytest.mark.parametrize("shared", [1 << 20, 50])
def test_equals_brute_force(spark, monkeypatch, files, shared):
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared)
    texts = made_up()
    rows, pairs = brute_force(texts, files)
    linked, got = align_tokenizers(documents(spark, list(enumerate(texts))), *files)
    assert sorted(map(tuple, got.collect())) == rows
    assert {tuple(r) for r in linked.collect()} == pairs


def test_odd_rows_and_empty_table(spark, files):
    docs = documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    got = align_tokenizers(docs, *files)[1].collect()
    assert sorted(str((r.doc_id, r.n_links, r.count_sum)) for r in got) == ["(1, 2, 6)", "(1, 2, 6)", "(None, 2, 6)"]
    linked, none = align_tokenizers(docs.limit(0), *files)
    assert linked.collect() == none.collect() == []


def test_workers_get_few_texts_at_a_time(spark, monkeypatch, files):
    sizes, stage = [], token_alignment.stage

    def watched(table, name):
        sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return stage(table, name)

    monkeypatch.setattr(token_alignment, "stage", watched)
    align_tokenizers(documents(spark, [(1, "a b")]), *files)
    assert len(sizes) == 3 and max(sizes) <= 1000


def test_new_stretches_are_encoded_together(monkeypatch, files):
    aligner, encoded = token_alignment.Aligner(*files), []
    encode = aligner._encode
    monkeypatch.setattr(aligner, "_encode", lambda text: encoded.append(text) or encode(text))
    texts = ["one two\nthree", "two four ▁ five", "six"]
    (n_a, n_b), digests, n_links, links = aligner.align([texts[0], texts[2]])
    assert len(encoded) == 1 and n_links.sum() == len(links) and all(digests)
    # A text with a character that the second tokenizer changes has no tokens; the others keep theirs.
    (more_a, _), more_digests, _, _ = aligner.align(texts)
    assert more_a.tolist() == [n_a[0], 0, n_a[1]] and more_digests == [digests[0], "", digests[1]]
