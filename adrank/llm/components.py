"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.storage import stage


def _to_smallest(links: DataFrame, name: str) -> DataFrame:
    """``links`` (a, b) with the smallest b of every a as ``least``, never above a itself.

    The minima are written out first, so that the join has a plain shuffle on
    either side and Spark can split a vertex with very many links.
    """
    least = stage(links.groupBy("a").agg(F.min("b").alias("least")), name)
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every a of ``links`` (a, b) has a single b, which is not an a itself."""
    ends = links.union(links.select("b", "b")).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    return ends.where("least < most").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Smallest vertex of each vertex's component: columns ``vertex`` and ``component``.

    ``links`` has two columns of one ordered type; direction, repeats and links
    of a vertex to itself do not matter.  Vertices without another one to link
    to are left out, as are links with a null end.
    """
    first, second = links.columns
    now = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    now = stage(now.where(F.col(first) != F.col(second)).distinct(), "components")
    while not _all_stars(now):
        # Large star: neighbours above a vertex move to the smallest vertex it knows.
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, "components-large").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stage(large.distinct(), "components")
        # Small star: a vertex and those below it move to the smallest of them.
        small = _to_smallest(large, "components-small")
        moved = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = stage(moved.where("a != b").distinct(), "components")
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
