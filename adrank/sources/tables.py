"""Reading inputs.

``read_table`` loads any Spark data source; a bad path fails with Spark's own
error.  The log tables are read with only the columns a job needs, so Parquet
scans prune the rest and receive the cleaning filters as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Load ``path`` in format ``fmt`` with reader ``options`` and an optional schema."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multi_line: bool = True,
    mode: str = "FAILFAST",
    recursive: bool = False,
) -> DataFrame:
    """Read JSON files, by default whole-file documents (one row per array element).

    ``FAILFAST`` makes a malformed file an error instead of an extra
    ``_corrupt_record`` column that would empty the table after cleaning.
    Pass ``multi_line=False`` for JSON-lines files and ``recursive=True`` to
    read every file below ``path`` (nested date folders, say) without
    partition inference.  With an explicit schema an empty array gives an
    empty table instead of failing analysis.
    """
    options = {"multiLine": str(multi_line).lower(), "mode": mode}
    if recursive:
        options["recursiveFileLookup"] = "true"
    return read_table(spark, path, "json", options, schema)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The impression log: id, app_id, country_code, advertiser_id, event_time."""
    return spark.read.parquet(table_path(base_dir, "impressions"))


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log: impression_id, revenue, event_time."""
    return spark.read.parquet(table_path(base_dir, "ad_clicks"))


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered raw files: file_id, feed, path, received_at, body."""
    return spark.read.parquet(table_path(base_dir, "feed_files"))


def collector_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impression and click lines as one collector received them, with both times."""
    return spark.read.parquet(table_path(base_dir, "ad_log"))
