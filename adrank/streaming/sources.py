"""Streaming readers for the stored log tables and for landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adrank.storage import is_dir


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files landing in ``folder`` (optionally only names matching ``file_glob``).

    Files are taken in order of modification time; ``max_files_per_trigger``
    bounds how many go into one micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table stored as ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return folder_stream(spark, base_dir, schema, file_glob=f"{name}.parquet",
                         max_files_per_trigger=max_files_per_trigger)
