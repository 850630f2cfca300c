"""Small made-up corpora for the tests, with odd rows."""

from __future__ import annotations

import random

SYLLABLES = "an be co du el fi go ha in ju ka lo mi nu or pa qu re su ta".split()


def vocabulary(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(size)]


def sentence(rng: random.Random, words: list[str], length: int) -> str:
    return " ".join(rng.choices(words, k=length))


def documents(spark, texts, **columns):
    """Rows (doc_id, text, source) plus columns whose names clash with those operators use inside."""
    rows = [
        (*(row if len(row) == 3 else (*row, f"site{i % 3}")), "x", 1, "y", "z") for i, row in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, line string, size int, fingerprint string, node string"
    )
