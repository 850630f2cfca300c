"""Aligning the tokens of two tokenizers over a corpus.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library, tokenizer B a
BPE model of ``sentencepiece``.  Byte offsets where tokens of both end cut a
text into groups, and the two tokens that end there are linked.  How often a
pair of ids is linked shows which ids can stand for each other, for instance
to carry embeddings from one vocabulary to the other.

Most groups are one token on either side with the same bytes.  For these the
partner is known beforehand from an array that maps A's ids to B's, so they are
counted in vectors as long as the vocabulary.  Only links of other groups are
counted as pairs in a shuffle.

Both tokenizers work on stretches between blanks on their own, so each worker
aligns a stretch once and keeps the result.  New stretches are put one after
the other into one text, which is encoded once and aligned in arrays over all
its tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.ngram_filter import small_batches
from adrank.llm.token_counts import byte_alphabet
from adrank.storage import stage

#: The stretches of a text: a new one starts at each blank or line break that follows something other than white space.
STRETCHES = re.compile(r"\s*+(?:\S++(?:[^\S \n]\s*+)?+)++|\s++")
#: Stretches whose alignment a worker keeps.
KEPT_STRETCHES = 300_000
#: New stretches that are encoded as one text.
JOINED_STRETCHES = 2_000
#: Texts that are looked up and sent on together.
OUTPUT_ROWS = 250
#: Linked pairs whose counts are sent to all tasks at most; the rarer ones are joined.
SHARED_PAIRS = 1 << 20
#: A pair of ids in one number: A's times this, plus B's.
PAIR = 1 << 32


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        cut = settings.get("pre_tokenizer") or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or settings.get("normalizer"):
            raise ValueError("the first tokenizer must be a plain byte-level BPE")
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else b""
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
            raise ValueError("the second tokenizer must not merge across blanks and line breaks")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.blank = self.b.piece_to_id("▁")
        self.sizes = [np.array([len(own) for own in known], np.int64) for known in (self.a_bytes, self.b_bytes)]
        #: Every id as text, followed by what stands after it inside a group, then by what stands after a group's last one.
        self.shown = [
            np.array([f"{i}{after}" for after in (",", last) for i in range(len(known))], object)
            for known, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
        ]
        partner = {own: i for i, own in reversed(list(enumerate(self.b_bytes))) if self.b.is_byte(i)}
        partner |= {own: i for i, own in reversed(list(enumerate(self.b_bytes))) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        #: B's id with the same bytes for every id of A, or -1.
        self.same_bytes = np.array([partner.get(own, -1) if own else -1 for own in self.a_bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        """Start without known stretches."""
        #: Each stretch's number, or -1 if a tokenizer changes its bytes.
        self.known: dict[str, int] = {}
        #: By number: the groups' ids as text, the tokens of A and B, and where the stretch's links end in ``links``.
        self.groups: list[str] = []
        self.tokens = np.zeros((2, 0), np.int32)
        self.ends = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def _encode(self, text: str) -> list[list[int]]:
        """The ids of both tokenizers for a text that starts with white space."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # B puts a blank before what it reads: the text's own, or one to leave out again.
        if text == " ":
            return [a, [self.blank]]
        return [a, self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]]

    def _learn(self, new: list[str]) -> None:
        """Align stretches that are not known yet; only the last may end with white space."""
        text = "".join(new)
        raw, encoded = text.encode(), self._encode(text)
        if any(b"".join(map(known.__getitem__, ids)) != raw for known, ids in zip((self.a_bytes, self.b_bytes), encoded, strict=True)):
            half = len(new) // 2
            if half:
                self._learn(new[:half])
                self._learn(new[half:])
            else:
                self.known[text] = -1
            return

        ids = [np.array(own, np.int64) for own in encoded]
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self.sizes, ids, strict=True)]
        ending = np.zeros((2, len(raw) + 1), bool)
        ending[0, ends[0]] = ending[1, ends[1]] = True
        # Tokens that close a group, and the number of groups closed before each token.
        closes = [ending[1, ends[0]], ending[0, ends[1]]]
        before = [np.cumsum(own) - own for own in closes]
        last = [np.flatnonzero(own) for own in closes]

        # A group's ids stand together: A's after B's of the groups before, B's after A's of the same group.
        shown = np.empty(len(ids[0]) + len(ids[1]), object)
        shown[np.arange(len(ids[0])) + np.r_[0, last[1] + 1][before[0]]] = self.shown[0][ids[0] + closes[0] * len(self.a_bytes)]
        shown[np.arange(len(ids[1])) + last[0][before[1]] + 1] = self.shown[1][ids[1] + closes[1] * len(self.b_bytes)]
        shown = shown.tolist()

        # Both tokenizers end a token where a stretch ends.
        to = np.cumsum(np.fromiter(map(len, map(str.encode, new)), np.int64, len(new)))
        tokens_to = np.stack([np.searchsorted(own, to) + 1 for own in ends])
        bounds = [0, *tokens_to.sum(axis=0).tolist()]
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        self.groups += ["".join(shown[first:end]) for first, end in pairwise(bounds)]
        self.tokens = np.hstack([self.tokens, np.diff(tokens_to, prepend=0).astype(np.int32)])
        self.ends = np.r_[self.ends, len(self.links) + before[0][tokens_to[0] - 1] + 1]
        self.links = np.r_[self.links, ids[0][last[0]] * PAIR + ids[1][last[1]]]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Align a blank and each text: token counts of A and B, digests of the groups, link counts, and all links in a row.

        Empty texts and those whose bytes a tokenizer changes have no tokens.
        """
        cuts = [STRETCHES.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > KEPT_STRETCHES:
            self.forget()
        new = list(set(chain.from_iterable(cuts)).difference(self.known))
        inner = [s for s in new if not s[-1].isspace()]
        for first in range(0, len(inner), JOINED_STRETCHES):
            self._learn(inner[first : first + JOINED_STRETCHES])
        for stretch in new:
            if stretch[-1].isspace():
                self._learn([stretch])

        found = [list(map(self.known.__getitem__, cut)) for cut in cuts]
        found = [[] if -1 in own else own for own in found]
        digests = [hashlib.sha256("".join(map(self.groups.__getitem__, own))[:-1].encode()).hexdigest() if own else "" for own in found]
        numbers = np.fromiter(chain.from_iterable(found), np.int64)
        bounds = np.cumsum([0, *map(len, found)])
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        to = np.r_[0, np.cumsum(sizes)]
        links = self.links[np.arange(to[-1]) + np.repeat(self.ends[numbers] - to[:-1], sizes)]
        tokens = np.pad(np.cumsum(self.tokens[:, numbers], axis=1, dtype=np.int64), ((0, 0), (1, 0)))
        return np.diff(tokens[:, bounds]), digests, np.diff(to[bounds]), links


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The worker's aligner, which keeps what it has met from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(tokenizer_json, piece_model)


def aligned_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's token and group counts, the digest of its groups, and its links.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``,
    ``same`` (A's ids of links between equal bytes) and ``pairs`` (other links,
    A's id times 2**32 plus B's).
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = aligner(tokenizer_json, piece_model)
        for batch in batches:
            for first in range(0, len(batch), OUTPUT_ROWS):
                part = batch.slice(first, OUTPUT_ROWS)
                (n_a, n_b), digests, n_links, links = shared.align(part.column(1).to_pylist())
                a = links // PAIR
                equal = shared.same_bytes[a] == links % PAIR
                to = np.r_[0, np.cumsum(n_links)]
                same_to = np.r_[0, np.cumsum(equal)][to]
                same, pairs = (
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(own))
                    for offsets, own in ((same_to, a[equal].astype(np.int32)), (to - same_to, links[~equal]))
                )
                values = [pa.array(n_a), pa.array(n_b), pa.array(n_links), pa.array(digests, pa.string()), same, pairs]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], columns)

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {ids}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, same array<int>, pairs array<bigint>"
    )


def same_link_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each of A's ``size`` ids is linked to the B id with its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["a", "n"])

    whole = np.zeros(size, np.int64)
    for row in aligned.select("same").mapInArrow(run, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n")).collect():
        whole[row.a] = row.n
    return whole


def align_tokenizers(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all texts: (linked id pairs, documents).

    The first table has ``a``, ``b``, ``links`` (how often the pair is linked
    in the corpus) and ``best`` (whether no other A id is linked to ``b`` more
    often).  The second has a row per document: ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (its links that are best), ``count_sum``
    (the sum of its links' counts) and ``groups_sha256`` (of the ids, groups
    as ``a1,a2|b1`` joined by ``;``).

    A reads a blank and the text, B the text, before which it puts a blank
    itself.  Special tokens are neither added nor found in texts.  Null and
    empty texts, and texts whose bytes one tokenizer changes, have no tokens:
    zeros and an empty digest.  Repeated rows and null ids count like any
    other.  Other columns are not read.  Empty tables give empty results.
    """
    # A text has about a link for every four bytes, so few texts at a time bound a worker's memory.
    with small_batches(docs.sparkSession):
        return _align_tokenizers(docs, tokenizer_json, piece_model, id_col, text_col)


def _align_tokenizers(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    shared = aligner(tokenizer_json, piece_model)
    partners = shared.same_bytes
    aligned = stage(
        aligned_texts(docs, tokenizer_json, piece_model, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "aligned-texts"
    )
    same = same_link_counts(aligned, len(partners))
    pairs = stage(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("links")), "linked-pairs")

    best = np.zeros(len(shared.b_bytes), np.int64)
    used = np.flatnonzero(same)
    np.maximum.at(best, partners[used], same[used])
    b_id = F.col("pair").bitwiseAND(F.lit(PAIR - 1))
    for row in pairs.groupBy(b_id.alias("b")).agg(F.max("links").alias("most")).collect():
        best[row.b] = max(best[row.b], row.most)
    spark = docs.sparkSession
    highest = spark.createDataFrame([(i, int(n)) for i, n in enumerate(best) if n], "b bigint, most bigint")
    judged = pairs.withColumn("b", b_id).join(F.broadcast(highest), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))

    # Counts of the most frequent pairs go to every task, as many as fit the bound.
    sizes = {r.octave: r["count"] for r in pairs.groupBy(F.floor(F.log2("links")).alias("octave")).count().collect()}
    octaves = sorted(sizes, reverse=True)
    fitting = [o for i, o in enumerate(octaves) if sum(sizes[p] for p in octaves[: i + 1]) <= SHARED_PAIRS]
    floor = 1 << fitting[-1] if fitting else 1 << 62
    frequent = judged.where(F.col("links") >= floor).toArrow()
    keys = frequent.column("pair").to_numpy()
    order = np.argsort(keys)
    counts = frequent.column("links").to_numpy()[order], frequent.column("best").to_numpy()[order]
    tables = spark.sparkContext.broadcast((same, (same == best[partners]) & (partners >= 0), keys[order], *counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_links, same_best, keys, links, is_best = tables.value
        for batch in batches:
            size = len(batch)
            owners = [np.repeat(np.arange(size), batch.column(i).value_lengths().to_numpy(zero_copy_only=False)) for i in (1, 2)]
            ids, own = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (1, 2))
            total, most = np.zeros(size, np.int64), np.zeros(size, np.int64)
            np.add.at(total, owners[0], same_links[ids])
            np.add.at(most, owners[0], same_best[ids])
            place = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
            found = keys[place] == own if len(keys) else np.zeros(len(own), bool)
            np.add.at(total, owners[1][found], links[place[found]])
            np.add.at(most, owners[1][found], is_best[place[found]])
            offsets = np.searchsorted(owners[1][~found], np.arange(size + 1)).astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(offsets), pa.array(own[~found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(most), pa.array(total), rest], ["row", "n_best", "count_sum", "rest"])

    summed = aligned.select("row", "same", "pairs").mapInArrow(run, "row bigint, n_best bigint, count_sum bigint, rest array<bigint>")
    summed = stage(summed, "link-sums")
    rare = (
        summed.select("row", F.explode("rest").alias("pair"))
        .join(judged.where(F.col("links") < floor), "pair")
        .groupBy("row")
        .agg(F.count_if("best").alias("more_best"), F.sum("links").alias("more_links"))
    )
    more = lambda column: F.coalesce(column, F.lit(0).cast("bigint"))
    documents = (
        aligned.drop("same", "pairs")
        .join(summed.drop("rest"), "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            F.col("n_groups").alias("n_links"),
            (F.col("n_best") + more("more_best")).alias("n_best"),
            (F.col("count_sum") + more("more_links")).alias("count_sum"),
            "groups_sha256",
        )
    )
    equal = spark.createDataFrame(
        [(int(i), int(partners[i]), int(same[i]), bool(same[i] == best[partners[i]])) for i in used], "a bigint, b bigint, links bigint, best boolean"
    )
    others = judged.select(F.expr(f"pair div {PAIR}").alias("a"), b_id.alias("b"), "links", "best")
    return equal.union(others), documents
