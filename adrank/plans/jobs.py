"""Batch jobs: inputs in, recommendation files out.

Each job writes two forms of the same rows under one output location:

* ``<output>/lines`` - compact JSON lines, one object per app and country;
* ``<output>/array`` - indented JSON arrays of those objects.

The recommendation is computed once: the JSON-lines output is written from
the plan, then read back (a small scan) to render the array form, so the
expensive join and aggregation never run twice.  Both writes replace their
targets, so a rerun after a stop leaves one complete result and nothing of
the interrupted attempt.  Jobs return the JSON-lines output read back.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.columns import utc_day
from adrank.operators.cleaning import clean_inputs
from adrank.plans.recommend import DEFAULT_N, recommend
from adrank.schemas import CLICKS, IMPRESSIONS, RECOMMENDATIONS, SEGMENT
from adrank.sources import feeds, sinks
from adrank.sources.tables import read_json, read_table
from adrank.storage import staged


def lines_path(output: str) -> str:
    return f"{output.rstrip('/')}/lines"


def array_path(output: str) -> str:
    return f"{output.rstrip('/')}/array"


def write_recommendations(recommendations: DataFrame, output: str, num_files: int = 1) -> DataFrame:
    """Write both output forms of ``recommendations``; return the JSON lines read back."""
    spark = recommendations.sparkSession
    sinks.write_json_lines(recommendations, lines_path(output))
    written = sinks.read_json_lines(spark, lines_path(output), RECOMMENDATIONS)
    sinks.write_json_array(written, array_path(output), SEGMENT, num_files)
    return written


def run_tables_job(
    spark: SparkSession,
    impressions_path: str,
    clicks_path: str,
    output: str,
    n: int = DEFAULT_N,
    fmt: str = "parquet",
    num_files: int = 1,
) -> DataFrame:
    """Recommend from two stored tables and write both output forms at ``output``.

    Incomplete rows are dropped before the join; ``n <= 0`` writes empty
    outputs (an empty array file ``[]``).
    """
    impressions = read_table(spark, impressions_path, fmt)
    clicks = read_table(spark, clicks_path, fmt)
    return write_recommendations(recommend(impressions, clicks, n), output, num_files)


def run_json_files_job(
    spark: SparkSession,
    impressions_path: str,
    clicks_path: str,
    output: str,
    n: int = DEFAULT_N,
    multi_line: bool = True,
    num_files: int = 1,
) -> DataFrame:
    """Recommend from folders of JSON files (whole-file arrays by default).

    Every file below each folder is read (nested date folders included) with
    the fixed schemas and ``FAILFAST``, so a malformed file stops the job
    instead of silently emptying the input.  With ``multi_line`` each file must be
    one array: of a JSON-lines file Spark would read the first record only.  Keys other than the schema's are
    ignored and do not make a record incomplete.
    """
    impressions = read_json(spark, impressions_path, IMPRESSIONS, multi_line, recursive=True)
    clicks = read_json(spark, clicks_path, CLICKS, multi_line, recursive=True)
    return write_recommendations(recommend(impressions, clicks, n), output, num_files)


def run_ingest_job(
    spark: SparkSession,
    feed_files: DataFrame,
    feed: str,
    output: str,
    allow_json_lines: bool = False,
    mode: str = "overwrite",
) -> DataFrame:
    """Ingest one feed's delivered files into ``<output>/records``; quarantine the rest.

    The current files of ``feed`` are parsed once into a stage; the typed
    records go to the Parquet table ``<output>/records`` and every malformed
    current file, with its body, to ``<output>/quarantine``.  Existing
    targets are replaced, so a job that stopped can run again; pass
    ``mode="errorifexists"`` to refuse that.
    Returns the records table read back.
    """
    base = output.rstrip("/")
    with staged(feeds.parsed_current_files(feed_files, feed, allow_json_lines), "ingest-parsed") as parsed:
        malformed = parsed.where(~F.col("well_formed")).select("file_id", "feed", "path", "body")
        sinks.write_table(malformed, f"{base}/quarantine", mode=mode)
        sinks.write_table(feeds.records_of(parsed, feed), f"{base}/records", mode=mode)
    return spark.read.parquet(f"{base}/records")


def run_ingest_feeds_job(spark: SparkSession, feed_files: DataFrame, output: str) -> DataFrame:
    """Ingest both feeds below ``output`` and report what each day brought.

    Each feed gets the record and quarantine tables of :func:`run_ingest_job`
    in a folder of its own.  Returns one row per feed and UTC day on which
    current files were received, counted from the written tables:
    ``loaded_files``, ``quarantined_files`` and ``records``.  Every table is
    replaced as a whole, so running the job again gives the same result.
    """
    reports = []
    for feed in feeds.FEED_RECORDS:
        base = f"{output.rstrip('/')}/{feed}"
        records = run_ingest_job(spark, feed_files, feed, base).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        quarantined = spark.read.parquet(f"{base}/quarantine").select("file_id", F.lit(1).alias("bad"))
        files = feeds.current_files(feed_files.select("file_id", "feed", "path", "received_at"), feed)
        reports.append(
            files.join(records, "file_id", "left").join(quarantined, "file_id", "left")
            .groupBy("feed", utc_day("received_at").alias("day"))
            .agg(
                F.count_if(F.col("bad").isNull()).alias("loaded_files"),
                F.count("bad").alias("quarantined_files"),
                F.coalesce(F.sum("rows"), F.lit(0).cast("bigint")).alias("records"),
            )
        )
    return reports[0].unionByName(reports[1])


def run_feed_job(
    spark: SparkSession,
    feed_files: DataFrame,
    output: str,
    n: int = DEFAULT_N,
    quarantine: str | None = None,
    num_files: int = 1,
) -> DataFrame:
    """Recommend from delivered feed files; list malformed ones at ``quarantine``.

    Records come from the current, well-formed file of every path (fixed
    schemas); malformed or replaced files contribute nothing.  The quarantine
    table keeps each malformed current file with its body, replacing earlier
    content, at ``quarantine`` (default ``<output>/quarantine``).

    Each feed's current files are parsed once and staged (records, and the
    body of malformed files only) in a fresh folder under the checkpoint
    folder; the quarantine and the records are both read from that stage.
    """
    quarantine = quarantine or f"{output.rstrip('/')}/quarantine"
    with ExitStack() as stack:
        parsed = {
            feed: stack.enter_context(staged(feeds.parsed_current_files(feed_files, feed), f"feed-job-{feed}"))
            for feed in ("impressions", "clicks")
        }
        listing = ["file_id", "feed", "path", "body"]
        malformed = parsed["impressions"].where(~F.col("well_formed")).select(*listing).unionByName(
            parsed["clicks"].where(~F.col("well_formed")).select(*listing)
        )
        current = feeds.current_file_ids(feed_files.select("path", "received_at", "file_id"))
        sinks.write_table(
            malformed.join(current, "file_id", "left_semi"),
            quarantine,
        )
        impressions, clicks = clean_inputs(
            feeds.records_of(parsed["impressions"], "impressions"),
            feeds.records_of(parsed["clicks"], "clicks"),
        )
        recs = recommend(impressions, clicks, n, clean=False)
        return write_recommendations(recs, output, num_files)
