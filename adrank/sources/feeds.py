"""Delivered feed files: versions, validation, ingest and quarantine.

Upstream systems drop JSON files into a landing area; the ``feed_files``
table holds one row per delivery (file_id, feed, path, received_at, body).
Files sharing a path are versions of one file and only the latest
``received_at`` counts (equal times: larger ``file_id``).

Everything here runs inside the JVM: the current version per path is a
partial/final aggregate over three narrow columns, the bodies are parsed with
``from_json`` in the scan's tasks, and records come out through ``explode``.
Bodies are never collected and never grouped; the only join that sees them is
the anti-join that takes out superseded versions, the few files that were
delivered again, which are broadcast only after their number has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.columns import latest_version
from adrank.functions.json_bodies import (
    array_ok,
    array_parse,
    array_records,
    lines_ok,
    lines_parse,
    lines_records,
)
from adrank.operators.sizing import broadcast_if_small
from adrank.schemas import CLICK_RECORD, IMPRESSION_RECORD

FEED_RECORDS = {"impressions": IMPRESSION_RECORD, "clicks": CLICK_RECORD}
#: The fields of both feeds, so that one parse serves either.
_ANY_RECORD = T.StructType([field for record in FEED_RECORDS.values() for field in record.fields])


def current_files(feed_files: DataFrame, feed: str | None = None) -> DataFrame:
    """Rows of ``feed_files`` that are the current version of their path.

    With ``feed`` given, only that feed's files are considered.
    """
    files = feed_files if feed is None else feed_files.where(F.col("feed") == feed)
    return files.join(broadcast_if_small(superseded_file_ids(files)), "file_id", "left_anti")


def _complete(record: T.StructType, feed: str):
    """Predicate on one parsed record: usable by the recommender."""

    def check(r):
        cond = F.lit(True)
        for field in record.fields:
            cond = cond & r[field.name].isNotNull()
            if isinstance(field.dataType, T.DoubleType):
                cond = cond & ~F.isnan(r[field.name])
        if feed == "impressions":
            cond = cond & (r["country_code"] != "")
        return cond

    return check


def parsed_files(files: DataFrame, record: T.StructType, allow_json_lines: bool = False) -> DataFrame:
    """``files`` with ``well_formed`` and ``records`` (NULL when malformed) added.

    Each body is parsed once as a JSON array; with ``allow_json_lines`` the
    bodies that are not an array are parsed again line by line.
    """
    cols = files.columns
    parsed = files.withColumn("_parsed", array_parse(F.col("body"), record))
    parsed = parsed.withColumn("_ok", array_ok(F.col("_parsed")))
    parsed = parsed.select(
        *cols, F.col("_ok").alias("well_formed"),
        array_records(F.col("_parsed"), F.col("_ok"), record).alias("records"),
    )
    if not allow_json_lines:
        return parsed
    parsed = parsed.withColumn(
        "_lines", F.when(~F.col("well_formed"), lines_parse(F.col("body"), record))
    ).withColumn("_lines_ok", lines_ok(F.col("_lines")))
    return parsed.select(
        *cols,
        (F.col("well_formed") | F.col("_lines_ok")).alias("well_formed"),
        F.coalesce(F.col("records"), lines_records(F.col("_lines"), F.col("_lines_ok"), record)).alias("records"),
    )


def _feed_columns(feed_files: DataFrame) -> DataFrame:
    return feed_files.select("file_id", "feed", "path", "received_at", "body")


def parsed_current_files(feed_files: DataFrame, feed: str, allow_json_lines: bool = False) -> DataFrame:
    """The current files of ``feed`` parsed once: file_id, feed, path, well_formed, records, body.

    ``body`` is kept only for malformed files (for quarantine); well-formed
    files carry their typed ``records`` instead.
    """
    files = current_files(_feed_columns(feed_files), feed)
    parsed = parsed_files(files, FEED_RECORDS[feed], allow_json_lines)
    return parsed.select(
        "file_id", "feed", "path", "well_formed", "records",
        F.when(~F.col("well_formed"), F.col("body")).alias("body"),
    )


def records_of(parsed: DataFrame, feed: str) -> DataFrame:
    """One row per record of the well-formed files of :func:`parsed_current_files` output."""
    exploded = parsed.where("well_formed").select("file_id", F.explode("records").alias("_r"))
    return exploded.select(
        "file_id", *[F.col(f"_r.{f.name}").alias(f.name) for f in FEED_RECORDS[feed].fields]
    )


def superseded_file_ids(feed_files: DataFrame) -> DataFrame:
    """``file_id`` of every version that a later one of the same path replaces."""
    newest_first = Window.partitionBy("path").orderBy(latest_version().desc())
    versions = feed_files.select("path", "received_at", "file_id").withColumn("_age", F.row_number().over(newest_first))
    return versions.where("_age > 1").select("file_id")


def current_file_ids(feed_files: DataFrame) -> DataFrame:
    """``file_id`` of the current version of every path, across feeds (a narrow aggregate)."""
    return feed_files.groupBy("path").agg(F.max(latest_version()).alias("_v")).select(
        F.col("_v.file_id").alias("file_id")
    )


def ingest_records(
    feed_files: DataFrame, feed: str, allow_json_lines: bool = False
) -> DataFrame:
    """Typed records of the current, well-formed files of ``feed``.

    One row per array element (or JSON line): file_id and the feed's record
    fields.  Malformed and superseded files contribute nothing; repeated
    records are kept.
    """
    return records_of(parsed_current_files(feed_files, feed, allow_json_lines), feed)


def ingest_impression_files(feed_files: DataFrame, allow_json_lines: bool = False) -> DataFrame:
    """Impression records (file_id, id, app_id, country_code, advertiser_id)."""
    return ingest_records(feed_files, "impressions", allow_json_lines)


def ingest_click_files(feed_files: DataFrame) -> DataFrame:
    """Click records (file_id, impression_id, revenue)."""
    return ingest_records(feed_files, "clicks")


def file_validation(feed_files: DataFrame) -> DataFrame:
    """Per current file of either feed: well_formed, records and complete_records, with the body.

    ``records`` counts array elements (0 when malformed); ``complete_records``
    counts those whose fields all parse to non-NULL values, with a non-empty
    country for impressions and a non-NaN revenue for clicks.  Files of any
    other feed are only checked for being an array of objects.  One schema has
    the fields of both feeds, so a single pass parses every body once.
    """
    parsed = parsed_files(current_files(_feed_columns(feed_files)), _ANY_RECORD)
    complete = F.lit(0)
    for feed, record in FEED_RECORDS.items():
        complete = F.when(F.col("feed") == feed, F.size(F.filter("records", _complete(record, feed)))).otherwise(complete)
    return parsed.select(
        "file_id", "feed", "path", "body", "well_formed",
        F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(complete, F.lit(0)).cast("bigint").alias("complete_records"),
    )


def feed_file_report(feed_files: DataFrame) -> DataFrame:
    """Validation output per current file: file_id, feed, path, well_formed, records, complete_records."""
    return file_validation(feed_files).drop("body")


def quarantined_files(feed_files: DataFrame) -> DataFrame:
    """Current files that are not a JSON array of objects, with their bodies for inspection."""
    return file_validation(feed_files).where(~F.col("well_formed")).select(
        "file_id", "feed", "path", "body"
    )


def quarantine_feed_files(feed_files: DataFrame) -> DataFrame:
    """Listing of quarantined current files: file_id, feed, path."""
    return quarantined_files(feed_files).drop("body")


def feed_file_versions(feed_files: DataFrame) -> DataFrame:
    """Paths delivered more than once: versions, current_file_id, same_body.

    ``same_body`` holds when every version has the same text, a NULL body
    being equal only to another NULL body.  Uses min/max of the body per
    path, so no group's bodies are ever collected together.
    """
    body = F.col("body")
    per_path = feed_files.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max(latest_version()).alias("_v"),
        F.count_if(body.isNull()).alias("_nulls"),
        F.min(body).alias("_min"),
        F.max(body).alias("_max"),
    )
    same = ((F.col("_nulls") == 0) & (F.col("_min") == F.col("_max"))) | (
        F.col("_nulls") == F.col("versions")
    )
    return per_path.where(F.col("versions") >= 2).select(
        "path", "versions", F.col("_v.file_id").alias("current_file_id"),
        F.coalesce(same, F.lit(False)).alias("same_body"),
    )
