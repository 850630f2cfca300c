"""Command-line entry point for the batch jobs.

Run as ``python -m adrank ...`` or ``spark-submit --py-files adrank.zip adrank/__main__.py ...``:

    python -m adrank tables --impressions PATH --clicks PATH --output PATH [-n 5] [--format parquet]
    python -m adrank json   --impressions PATH --clicks PATH --output PATH [-n 5] [--json-lines]
    python -m adrank feed   --feed-files PATH --output PATH [-n 5] [--quarantine PATH]

Each writes ``<output>/lines`` (JSON lines) and ``<output>/array`` (indented
JSON arrays), replacing what was there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adrank.plans import jobs
from adrank.plans.recommend import DEFAULT_N


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adrank", description="Top-N advertisers per app and country.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("tables", "json"):
        job = sub.add_parser(name)
        job.add_argument("--impressions", required=True)
        job.add_argument("--clicks", required=True)
    sub.choices["tables"].add_argument("--format", default="parquet")
    sub.choices["json"].add_argument("--json-lines", action="store_true",
                                     help="inputs hold one object per line instead of one array per file")
    feed = sub.add_parser("feed")
    feed.add_argument("--feed-files", required=True, help="table of delivered files (Parquet)")
    feed.add_argument("--quarantine", default=None)
    for job in sub.choices.values():
        job.add_argument("--output", required=True)
        job.add_argument("-n", type=int, default=DEFAULT_N)
        job.add_argument("--num-files", type=int, default=1, help="data files of the JSON-array output")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"adrank-{args.job}").getOrCreate()
    if args.job == "tables":
        jobs.run_tables_job(spark, args.impressions, args.clicks, args.output, args.n,
                            args.format, args.num_files)
    elif args.job == "json":
        jobs.run_json_files_job(spark, args.impressions, args.clicks, args.output, args.n,
                                not args.json_lines, args.num_files)
    else:
        jobs.run_feed_job(spark, spark.read.parquet(args.feed_files), args.output, args.n,
                          args.quarantine, args.num_files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
