"""Broadcasting a join side only when its size has been checked.

Spark broadcasts on its own estimate; for a side derived from an aggregate
that estimate can be far off.  ``broadcast_if_small`` counts at most
``max_rows + 1`` rows of the candidate (a cheap, early-stopping job over an
already reduced side) and hints a broadcast only under the bound.  Above it
the DataFrame is returned unchanged and Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
