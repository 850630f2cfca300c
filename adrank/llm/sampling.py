"""Bounded samples that do not depend on how a table is laid out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

#: Hash classes that rows are drawn from.
CLASSES = 1 << 30


def bounded_sample(df: DataFrame, key: Column, rows: int, *ties: str) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest hash ``key``; all if there are no more.

    ``ties`` order rows of one hash.  A threshold from the row count leaves
    little more than ``rows`` rows before they are put in order.
    """
    size = df.count()
    if size <= rows:
        return df
    share = min(1.0, 1.2 * rows / size + 100 / size)
    below = min((1 << 63) - 1, int((2 * share - 1) * (1 << 63)))
    return df.where(key <= below).orderBy(key, *ties).limit(rows)
