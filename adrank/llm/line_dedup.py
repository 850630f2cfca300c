"""Removing boilerplate lines that many sites share.

A line counts as boilerplate when it stands on at least ``min_sites``
different sites.  How many sites a line has is estimated with one HyperLogLog
sketch per line, which Spark merges while it aggregates.  Lines whose estimate
lies near the threshold get an exact distinct count, so every decision is the
one that exact counts would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.storage import stage

#: Sketch precision: 2**LG_K registers, a relative standard error of about 0.8 / sqrt(2**LG_K).
LG_K = 10
#: Share by which an estimate may be off before the exact count is skipped: over 6 standard errors.
MARGIN = 0.2


def lines(text: Column) -> Column:
    """The lines of a text; none for null."""
    return F.when(text.isNotNull(), F.split(text, "\n"))


def line_key(line: Column) -> Column:
    """128-bit hash of a line without surrounding blanks; null for blank lines, which are never boilerplate."""
    bare = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(bare != "", F.unhex(F.md5(bare)))


def shared_lines(keys: DataFrame, min_sites: int) -> DataFrame:
    """``line`` keys found on ``min_sites`` sites or more; ``keys`` has one row per ``line`` and ``site``."""
    spread = stage(
        keys.groupBy("line")
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("site", LG_K).alias("sites"))
        # Fewer rows than sites needed: no sketch has to tell.
        .where(F.col("rows") >= min_sites)
        .select("line", F.hll_sketch_estimate("sites").alias("estimate"))
        .where(F.col("estimate") >= min_sites * (1 - MARGIN)),
        "line-spread",
    )
    sure = F.col("estimate") > min_sites * (1 + MARGIN)
    exact = (
        keys.join(spread.where(~sure).select("line"), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.lit(1))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return stage(spread.where(sure).select("line").union(exact.select("line")), "shared-lines")


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Every document's text without the lines that ``min_sites`` sites or more share.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and ``text``, the remaining
    lines in order.  Lines are compared without surrounding blanks; blank lines
    always stay.

    Null texts stay null and have no lines.  Rows without a site count towards
    no line's sites but are cleaned like others.  Rows that repeat an id are
    cleaned each by its own text.  Other columns are not read.  An empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(site_col).cast("string").alias("site"))
    found = texts.select("doc_id", "site", F.explode(lines(F.col("text"))).alias("line"))
    found = stage(
        found.select("doc_id", "site", line_key(F.col("line")).alias("line")).where("line is not null"), "line-keys"
    )
    shared = shared_lines(found.where("site is not null").select("line", "site"), min_sites)
    affected = stage(
        found.select("doc_id", "line").join(shared, "line").groupBy("doc_id").agg(F.collect_set("line").alias("drop")),
        "affected-documents",
    ).withColumnRenamed("doc_id", "affected_id")
    every = F.coalesce(lines(F.col("text")), F.array().cast("array<string>"))
    kept = F.filter(every, lambda x: ~F.coalesce(F.array_contains("drop", line_key(x)), F.lit(False)))
    # The lists of lines to drop outgrow a broadcast with the corpus, so this is a merge join at every size.
    return (
        texts.join(affected.hint("merge"), F.col("doc_id").eqNullSafe(F.col("affected_id")), "left")
        .select("doc_id", "text", "drop", every.alias("every"), F.when(F.col("drop").isNull(), every).otherwise(kept).alias("kept"))
        .select(
            "doc_id",
            F.size("every").cast("bigint").alias("n_lines"),
            (F.size("every") - F.size("kept")).cast("bigint").alias("n_removed"),
            F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        )
    )
