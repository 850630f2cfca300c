"""Exact token counts at every prefix of a text, from one encoding pass.

A byte-level BPE tokenizer first cuts a text into pieces (a word with the
blank before it, a number, punctuation, white space) and never merges across
them.  The count of a prefix is therefore the count of the prefix one piece
shorter plus that of the last piece.  This recurrence fills a table per text
that later answers how many tokens a prefix has, or where to cut a text so
that it fits a budget, without encoding anything again.

Inside a piece, the last token of each prefix follows from those of shorter
prefixes: it is the one token that ends there and that the tokenizer keeps apart
from the token before it.

A beginning of a word is a piece itself, so it is given to the tokenizer's
merges as it is.  Pieces repeat a lot, and different words often begin alike,
so each worker keeps the counts of those it has met.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE, to be filled in with the characters that are white space, letters and digits.
PIECES = "'s|'t|'re|'ve|'m|'ll|'d| ?[{1}]+| ?[{2}]+| ?[^{0}{1}{2}]+|[{0}]+(?![^{0}])|[{0}]+"
UNICODE_PIECES = regex.compile(PIECES.format(r"\p{White_Space}", r"\p{L}", r"\p{N}"))
#: The same for ASCII texts, which is faster.
ASCII_PIECES = re.compile(PIECES.format(r"\t-\r ", "A-Za-z", "0-9"))
#: A blank that could belong to the white space before it.
BEFORE_BLANK = re.compile(r"\s ")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: How a piece's length, token count and being white space are kept in one number.
LENGTH, BLANK = 1 << 32, 1 << 31
#: The last character of the Latin blocks, all of which are old.
LATIN = "\u024f"
#: Texts whose tables are sent on together.
OUTPUT_ROWS = 1000
#: Pieces whose counts a worker keeps, and the longest that is kept.
KEPT_PIECES, KEPT_LENGTH = 1_000_000, 40
#: Parts between blanks whose counts a worker keeps.  They are fewer, because they stay in its memory while it does other work.
KEPT_PARTS = 200_000
#: Beginnings of words whose counts a worker keeps.
KEPT_BEGINNINGS = 400_000


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level BPE writes bytes as: printable ones stand for themselves, others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceCounter:
    """Counts tokens piece by piece as ``tokenizers`` does for a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        cut = settings.get("pre_tokenizer") or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or settings.get("normalizer"):
            raise ValueError("only plain byte-level BPE tokenizers count piece by piece")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.model = self.tokenizer.model
        self.known: dict[str, int] = {}
        self.after_blank: dict[str, int] = {}
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        lengths: dict[str, set[int]] = {}
        for token in self.vocabulary:
            lengths.setdefault(token[-1:], set()).add(len(token))
        self.lengths = {last: sorted(sizes) for last, sizes in lengths.items()}
        self.adjoining = lru_cache(KEPT_PIECES)(self._adjoining)
        self.inner: dict[str, bytes] = {}
        self.beginnings: dict[str, bytes] = {}

    def _adjoining(self, before: str, token: str) -> bool:
        """Whether the tokenizer leaves ``token`` whole and apart from the token ``before`` it."""
        return [t.value for t in self.model.tokenize(before + token)] == ([before, token] if before else [token])

    def _spelled(self, piece: str) -> str:
        """A piece in the characters that the merges know, one a byte."""
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self.letters[32])
        return piece.encode().decode("latin-1").translate(self.letters)

    def _count(self, piece: str) -> int:
        """Tokens of one piece; far less work than encoding it as a text, which would cut it again."""
        return len(self.model.tokenize(self._spelled(piece)))

    def _inner(self, piece: str) -> bytes:
        """Token counts of a piece's prefixes by characters, without the whole piece, 32 bits each."""
        text = self._spelled(piece)
        last, counts = [""] * (len(text) + 1), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for size in self.lengths[text[end - 1]]:
                token = text[end - size : end]
                if size <= end and token in self.vocabulary and self.adjoining(last[end - size], token):
                    last[end], counts[end] = token, counts[end - size] + 1
                    break
        if len(text) > len(piece):
            counts = [counts[end] for end in accumulate((len(c.encode()) for c in piece), initial=0)]
        return array("i", counts[1:-1]).tobytes()

    def _learn_inner(self, new: set[str]) -> None:
        """Put the counts inside new pieces into ``inner``, as ``_inner`` gives them."""
        words = [p for p in new if p[0] == " " and len(p) <= KEPT_LENGTH and max(p) <= LATIN and p[1:].isalpha()]
        # For each beginning of a word, the counts of all shorter ones and its own; a blank is one token.
        known = self.beginnings
        known[" "] = (1).to_bytes(4, sys.byteorder)
        for word in words:
            size = len(word) - 1
            while word[:size] not in known:
                size -= 1
            counts, spelled = known[word[:size]], self._spelled(word)
            for end in range(size + 1, len(word)):
                start = word[:end]
                counts += len(self.model.tokenize(spelled[: len(start.encode())])).to_bytes(4, sys.byteorder)
                known[start] = counts
        self.inner.update((word, known[word[:-1]]) for word in words)
        self.inner.update((p, self._inner(p)) for p in new.difference(words))

    def total(self, text: str) -> int:
        """Tokens of the whole text; faster than its table."""
        if BEFORE_BLANK.search(text) or any(s in text for s in self.special):
            return int(self.table(text)[1][-1])
        first, *others = text.split(" ")
        known = self.after_blank
        new = list(set(others).difference(known))
        if new:
            if len(known) > KEPT_PARTS:
                known.clear()
                new = list(set(others))
            known.update((p, self._part(" " + p)) for p in new)
        return self._part(first) + sum(map(known.__getitem__, others))

    def _part(self, part: str) -> int:
        """Tokens of a part of a text without special strings."""
        if part[1:].isalpha() and part[0] == " " and max(part) <= LATIN:
            return self._count(part)
        if _lately_added(part):
            return len(self.tokenizer.encode(part, add_special_tokens=False))
        return sum(map(self._count, (ASCII_PIECES if part.isascii() else UNICODE_PIECES).findall(part)))

    def pieces(self, text: str, split=None) -> list[str]:
        """The pieces of a text; special strings inside it are pieces of their own."""
        split = split or (ASCII_PIECES if text.isascii() else UNICODE_PIECES).findall
        if not any(s in text for s in self.special):
            return split(text)
        parts = self.split_special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else split(part))]

    def _library_split(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, pieces: list[str]) -> list[int]:
        """One number a piece: its length in characters times LENGTH, its token count, and BLANK if white space."""
        return [
            len(p) * LENGTH + (1 if p in self.special else self._count(p)) + (BLANK if p.isspace() and WHITE_SPACE.fullmatch(p) else 0)
            for p in pieces
        ]

    def table(self, text: str, inside: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ends of the text's prefixes in characters, and the token count of each.

        Prefixes that end inside a piece are only there if ``inside`` is set.

        White space before a line's text can be two pieces that would be one
        at the end of a text, so no prefix ends after the second of them.
        """
        pieces = self.pieces(text)
        known = self.known
        new = list(set(pieces).difference(known))
        if new:
            if len(known) > KEPT_PIECES:
                known.clear()
                new = list(set(pieces))
            known.update(zip(new, self._encode(new), strict=True))
            known.update((p, -1) for p in new if _lately_added(p))
        found = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del known[piece]
        if len(found) and found.min() < 0:
            pieces = self.pieces(text, self._library_split)
            found = np.array(self._encode(pieces), np.int64)
        blank = found & BLANK > 0
        own = np.ones(len(found), bool)
        own[1:] = ~(blank[1:] & blank[:-1])
        ends, tokens = np.cumsum(found // LENGTH), np.cumsum(found & (BLANK - 1))
        if not inside:
            return ends[own].astype(np.int32), tokens[own].astype(np.int32)
        cut = np.flatnonzero(~blank & (found & (BLANK - 1) > 1))
        several = list(map(pieces.__getitem__, cut.tolist()))
        if len(self.beginnings) > KEPT_BEGINNINGS or len(self.inner) > KEPT_BEGINNINGS:
            self.beginnings, self.inner = {}, {}
        unknown = set(several).difference(self.inner)
        self._learn_inner(unknown)
        counts = np.frombuffer(b"".join(map(self.inner.__getitem__, several)), np.int32)
        for piece in unknown:
            if len(piece) > KEPT_LENGTH:
                del self.inner[piece]
        sizes = found[cut] // LENGTH - 1
        at = np.arange(len(counts)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        more_ends = np.repeat(ends[cut] - sizes - 1, sizes) + at
        more_tokens = np.repeat(tokens[cut] - (found[cut] & (BLANK - 1)), sizes) + counts
        # A blank that follows other white space would join it.
        joins = (cut > 0) & blank[cut - 1]
        joins[joins] = [pieces[i][0] == " " for i in cut[joins].tolist()]
        apart = (at > 1) | ~np.repeat(joins, sizes)
        at_end = np.zeros(len(text) + 1, np.int32)
        at_end[more_ends[apart]] = more_tokens[apart]
        at_end[ends[own]] = tokens[own]
        all_ends = np.flatnonzero(at_end)
        return all_ends.astype(np.int32), at_end[all_ends]


@lru_cache(maxsize=1)
def piece_counter(tokenizer_json: str) -> PieceCounter:
    """The worker's counter, which keeps what it has met from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceCounter(tokenizer_json)


def _lately_added(text: str) -> bool:
    """Whether libraries may differ on a character, which Unicode has added lately; the tokenizer's own cut decides then."""
    return not text.isascii() and max(text) > LATIN and any(unicodedata.category(c) == "Cn" for c in text)


def prefix_counts(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", inside: bool = True
) -> DataFrame:
    """The prefix table of every text: ``doc_id``, ``n_bytes``, ``ends`` and ``tokens``.

    ``tokens[i]`` is the exact token count of the text's first ``ends[i]``
    characters.  Special strings inside texts are special tokens, as is the
    tokenizer library's default; none are added at either end.
    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Without ``inside``, the table only has prefixes that end between two pieces
    (words, numbers, punctuation), which is smaller.

    Null texts are empty, and empty texts have empty tables.  Repeated rows
    and null ids get a row each.  Other columns are not read.  An empty table
    gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer_json)
        for batch in batches:
            for first in range(0, len(batch), OUTPUT_ROWS):
                part = batch.slice(first, OUTPUT_ROWS)
                tables = [counter.table(t.as_py(), inside) for t in part.column(2)]
                offsets = pa.array(np.cumsum([0, *(len(ends) for ends, _ in tables)]), pa.int32())
                lists = [
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *column])))
                    for column in zip(*tables, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *lists], ["doc_id", "n_bytes", "ends", "tokens"])

    text = F.coalesce(text_col, F.lit(""))
    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text")
    ).mapInArrow(run, f"doc_id {ids}, n_bytes bigint, ends array<int>, tokens array<int>")


def token_count(tokens: Column) -> Column:
    """Tokens of the whole text, from its prefix table."""
    return F.coalesce(F.get(tokens, F.size(tokens) - 1), F.lit(0)).cast("bigint")


def cut_for_budget(ends: Column, tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix in the table that has at most ``budget`` tokens."""
    return F.coalesce(F.array_max(F.zip_with(ends, tokens, lambda end, n: F.when(n <= budget, end))), F.lit(0))


def token_length(text: Column, tokenizer_json: str) -> Column:
    """Tokens of each text as ``prefix_counts`` gives them, without a table; 0 for null."""

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(piece_counter(tokenizer_json).total)

    return counted(F.coalesce(text, F.lit("")))
