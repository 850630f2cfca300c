"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed into file scans where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(df: DataFrame, column: str) -> Column:
    """True when ``column`` holds a usable value: not NULL and, for floats, not NaN."""
    col = F.col(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Conjunction of :func:`present` over ``columns``; what ``na.drop(how="any")`` keeps.

    Written as plain ``IS NOT NULL`` predicates so Parquet scans receive them
    as pushed filters.
    """
    cond = F.lit(True)
    for column in columns:
        cond = cond & present(df, column)
    return cond


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(F.col(numerator) if isinstance(numerator, str) else numerator,
                        F.col(denominator) if isinstance(denominator, str) else denominator)


def is_alpha2_code(column: str | Column) -> Column:
    """Whether a country code is exactly two ASCII upper-case letters."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(r"^[A-Z]{2}\z")


def latest_version(received_at: str = "received_at", file_id: str = "file_id") -> Column:
    """Orderable struct picking the current version of a file: latest time, then larger id."""
    return F.struct(F.col(received_at).alias("received_at"), F.col(file_id).alias("file_id"))


def utc_day(column: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(column) if isinstance(column, str) else column
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / micros_per_day).cast("int"))
