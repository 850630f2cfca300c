"""Ranking advertisers within a segment and keeping the best N.

Three tie policies are offered:

* ``row_number`` (default): every advertiser gets its own position; equal rates
  are broken by the smaller ``advertiser_id`` so the result is deterministic.
* ``rank``: equal rates share a rank and leave gaps, so everyone tied with the
  Nth advertiser stays.
* ``dense_rank``: equal rates share a rank without gaps, so the N best distinct
  rates are kept.

Rates are ordered descending with Spark's float ordering (+Infinity above
every number).  A rank filter over a window is planned by Spark as
``WindowGroupLimit``: each task keeps only its best N per segment before the
shuffle, so even a segment holding a large share of the data sends only N
rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.schemas import SEGMENT

TIE_POLICIES = {
    "row_number": F.row_number,
    "rank": F.rank,
    "dense_rank": F.dense_rank,
}


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_rank(
    df: DataFrame,
    partition_by: Sequence[str] = SEGMENT,
    order_by: Sequence[str | Column] | None = None,
    ties: str = "row_number",
    tie_breaker: Sequence[str | Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank`` within each ``partition_by`` group.

    ``order_by`` defaults to ``rate`` descending.
    ``tie_breaker`` is appended to the ordering for ``row_number`` only; giving
    it to ``rank`` or ``dense_rank`` would silently turn them into row numbers.
    """
    if ties not in TIE_POLICIES:
        raise ValueError(f"ties must be one of {sorted(TIE_POLICIES)}, not {ties!r}")
    order = _order(order_by if order_by is not None else [F.desc("rate")])
    if ties == "row_number" and tie_breaker:
        order += _order(tie_breaker)
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, TIE_POLICIES[ties]().over(window))


def rank_advertisers(rates: DataFrame, ties: str = "row_number",
                     partition_by: Sequence[str] = SEGMENT) -> DataFrame:
    """Rank rate rows by rate descending, smaller advertiser id first on ties."""
    return with_rank(
        rates, partition_by, (F.desc("rate"),), ties, tie_breaker=(F.asc("advertiser_id"),)
    )


def top_n(df: DataFrame, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``n``; ``n <= 0`` keeps nothing."""
    return df.where(F.col(rank_col) <= F.lit(int(n)))


def collect_ordered(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    order_by: Sequence[str] | None = None,
    alias: str | None = None,
) -> DataFrame:
    """One row per ``keys`` with the list of ``item`` values sorted by ``order_by``.

    Without ``order_by`` the list is sorted by the item itself.  Duplicates are
    kept.  The sort happens on a struct of the order columns and the item, so
    the result does not depend on how rows reached the aggregate.
    """
    order = list(order_by or [])
    parts = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(item).alias("_item")]
    collected = F.sort_array(F.collect_list(F.struct(*parts)))
    return df.groupBy(*keys).agg(
        F.transform(collected, lambda s: s["_item"]).alias(alias or f"{item}s")
    )


def recommendation_lists(ranked: DataFrame, n: int, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """``recommended_advertiser_ids`` per segment: kept advertisers best first.

    Advertisers sharing a rank (``rank`` and ``dense_rank`` policies) have equal
    rates; among them the smaller advertiser id comes first.
    """
    return collect_ordered(
        top_n(ranked, n), keys, "advertiser_id", order_by=["rank"],
        alias="recommended_advertiser_ids",
    )
