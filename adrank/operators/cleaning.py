"""Cleaning stage: drop records the recommender cannot use.

An impression needs an id, an app, a country and an advertiser, and its
country must not be the empty string; a click needs an impression id and a
revenue that is neither NULL nor NaN.  Nothing else is repaired: padded,
lower-case or non-ASCII country codes pass unchanged, zero, negative and
infinite revenues are kept, and repeated rows stay repeated.  All predicates
are plain ``IS NOT NULL`` / ``isnan`` / ``<>`` filters, so Spark pushes them
into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.columns import all_present
from adrank.schemas import CLICK_FIELDS, IMPRESSION_FIELDS


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any column of ``subset`` (default: all columns) is NULL or NaN.

    Same rows as ``df.na.drop(how="any", subset=subset)``, but expressed as
    filters Spark can push down.  Pass ``subset`` when the input carries sparse
    extra columns that should not decide whether a record is complete.
    """
    columns = list(subset) if subset is not None else df.columns
    return df.where(all_present(df, columns))


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not exactly the empty string (NULL is dropped too)."""
    return df.where(F.col(column) != "")


def clean_impressions(
    impressions: DataFrame,
    keep_empty_country: bool = False,
    subset: Sequence[str] | None = IMPRESSION_FIELDS,
) -> DataFrame:
    """Impressions with every recommender field present and, by default, a non-empty country.

    With ``keep_empty_country=True`` the empty string is a country of its own;
    NULL countries are dropped either way.  Columns are returned unchanged.
    """
    cleaned = drop_incomplete(impressions, subset)
    if not keep_empty_country:
        cleaned = drop_empty(cleaned, "country_code")
    return cleaned


def clean_clicks(clicks: DataFrame, subset: Sequence[str] | None = CLICK_FIELDS) -> DataFrame:
    """Clicks with an impression id and a revenue that is neither NULL nor NaN."""
    return drop_incomplete(clicks, subset)


def clean_inputs(
    impressions: DataFrame, clicks: DataFrame, keep_empty_country: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Both cleaning steps at once, returned as ``(impressions, clicks)``."""
    return clean_impressions(impressions, keep_empty_country), clean_clicks(clicks)
