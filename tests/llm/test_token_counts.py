import os
import random

import pytest
from corpora import documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adrank.llm.token_counts import PieceCounter, cut_for_budget, prefix_counts, token_count, token_length


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def made_up():
    rng = random.Random(9)
    alphabet = list("aab  \n\t.,'‘don't12") + ["é", "ß", "汉", "\u00a0", "\u2028", "\x1c", "\x85", "🙂", "<|endoftext|>", "'ll", "\u0558", "\U00032400", "\u0301"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(800)]
    return [*texts, "", None, " <|endoftext|> ", "x" * 5000, "word " * 30_000]


def test_totals_and_every_prefix_equal_encoding(spark, tokenizer_json):
    texts = made_up()
    library = Tokenizer.from_str(tokenizer_json)
    counted = lambda text: len(library.encode(text or "", add_special_tokens=False))
    got = prefix_counts(documents(spark, list(enumerate(texts))), tokenizer_json)
    rows = got.withColumn("total", token_count(F.col("tokens"))).withColumn("cut", cut_for_budget(F.col("ends"), F.col("tokens"), 7)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.total) == (len(text.encode()), counted(text))
        if len(text) < 100:
            assert [counted(text[:end]) for end in r.ends] == r.tokens
            assert r.cut == max([0, *(end for end, n in zip(r.ends, r.tokens) if n <= 7)])


def test_long_runs_without_blanks_are_cut_to_fit(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    counted = lambda text: len(library.encode(text, add_special_tokens=False))
    rng = random.Random(1)
    text = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(800))
    got = prefix_counts(documents(spark, [(1, text)]), tokenizer_json)
    cut = got.select(cut_for_budget(F.col("ends"), F.col("tokens"), 100)).first()[0]
    assert cut == max(n for n in range(200) if counted(text[:n]) <= 100) > 20


def test_beginnings_of_words_are_encoded_once(tokenizer_json):
    counter, library = PieceCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    # Made-up words that only differ in their last letters.
    for text in (" zqxthlyouble zqxthlyoublé", " zqxthlyoublk"):
        known = set(counter.beginnings)
        ends, tokens = counter.table(text, inside=True)
        assert tokens.tolist() == [len(library.encode(text[:end], add_special_tokens=False)) for end in ends]
    assert len(known) == 12 and set(counter.beginnings) == known


def test_pieces_are_not_cut_again(tokenizer_json):
    counter, library = PieceCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    # Encoding a piece as a text would cut it again, which takes longer than its merges.
    counter.tokenizer = None
    text = "Made-up wörds zqxthlyouble, 123 'tis\n it's."
    ends, tokens = counter.table(text, inside=True)
    assert tokens.tolist() == [len(library.encode(text[:end], add_special_tokens=False)) for end in ends]


def test_totals_need_no_second_cut(tokenizer_json):
    counter, library = PieceCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    counter.tokenizer = None
    for text in ("Made-up wörds zqxthlyouble, 123 'tis\nit's.", "汉字 und\tmore", ""):
        assert counter.total(text) == len(library.encode(text, add_special_tokens=False))


def test_lengths_equal_totals(spark, tokenizer_json):
    docs = documents(spark, list(enumerate(made_up())))
    lengths = {r.doc_id: r.n for r in docs.select("doc_id", token_length(F.col("text"), tokenizer_json).alias("n")).collect()}
    totals = prefix_counts(docs, tokenizer_json, inside=False).select("doc_id", token_count(F.col("tokens")).alias("n"))
    assert lengths == {r.doc_id: r.n for r in totals.collect()}


def test_repeated_and_missing_ids_and_empty_table(spark, tokenizer_json):
    docs = documents(spark, [(None, "a b"), (1, "a"), (1, "a")])
    got = prefix_counts(docs, tokenizer_json).collect()
    assert sorted(str((r.doc_id, r.tokens)) for r in got) == ["(1, [1])", "(1, [1])", "(None, [1, 2])"]
    assert prefix_counts(docs.limit(0), tokenizer_json).collect() == []


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            PieceCounter(file.read())
