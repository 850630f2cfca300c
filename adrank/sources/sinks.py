"""Writing results.

Every writer replaces what the target held (``mode="overwrite"`` by default),
so a repeated or restarted run leaves exactly one complete copy: Spark clears
the target when the new job starts and commits files only when every task has
finished.

* :func:`write_table` - any Spark format.
* :func:`write_json_lines` - one compact JSON object per line.
* :func:`write_json_array` - indented JSON arrays of objects, ``num_files``
  files, each a well-formed array, built without the driver: rows are
  rendered with ``to_json``, spread over shards by a hash of the keys, and a
  window per shard decides where commas go; the brackets are rows of their
  own.  Each shard goes to its own sub-folder ``shard=<i>``.
* :func:`write_single_file` - ``num_files`` range-partitioned, sorted data
  files (one by default), for CSV with a header line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Save ``df`` at ``path`` in format ``fmt`` (replacing it by default)."""
    writer = df.write.format(fmt).mode(mode).options(**{"partitionOverwriteMode": "static", **dict(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one compact JSON object per row and line."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON-lines output back with a fixed schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _indent(text):
    return F.concat(F.lit("  "), F.regexp_replace(text, "\n", "\n  "))


def write_json_array(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_files: int = 1,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as ``num_files`` indented JSON arrays of objects.

    Every row lands in exactly one file, chosen by a hash of ``keys``;
    inside a file the objects are sorted by ``keys``.  Only shards with rows
    get a file; an empty input gives a single file holding ``[]``.  Byte
    layout follows Spark's pretty printer.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    spark = df.sparkSession
    key_cols = [f"_k{i}" for i in range(len(keys))]
    shard = F.pmod(F.xxhash64(*keys), F.lit(num_files)) if num_files > 1 else F.lit(0).cast("long")
    body = df.select(
        shard.alias("shard"),
        F.lit(1).alias("section"),
        *[F.col(k).alias(c) for k, c in zip(keys, key_cols)],
        F.to_json(F.struct(*df.columns), {"pretty": "true"}).alias("_json"),
    )
    present = body.select("shard").distinct()
    nulls = [F.lit(None).cast(df.schema[k].dataType).alias(c) for k, c in zip(keys, key_cols)]
    brackets = [
        present.select("shard", F.lit(section).alias("section"), *nulls, F.lit(text).alias("_json"))
        for section, text in ((0, "["), (2, "]"))
    ]
    # A single "[]" in shard 0 when no row exists at all (a one-row anti-join).
    anything = present.select(F.lit(0).cast("long").alias("shard")).distinct()
    empty = spark.range(1).select(F.lit(0).cast("long").alias("shard")).join(
        anything, "shard", "left_anti"
    ).select("shard", F.lit(0).alias("section"), *nulls, F.lit("[]").alias("_json"))
    rows = body.unionByName(brackets[0]).unionByName(brackets[1]).unionByName(empty)
    in_file = Window.partitionBy("shard").orderBy("section", *key_cols, "_json")
    comma = F.when(F.lead("section").over(in_file) == 1, F.lit(",")).otherwise(F.lit(""))
    text = F.when(F.col("section") == 1, F.concat(_indent(F.col("_json")), comma)).otherwise(
        F.col("_json")
    )
    # Static: a session in dynamic mode would keep the shards that this run has no rows for.
    rows.select("shard", text.alias("value")).write.mode(mode).option(
        "partitionOverwriteMode", "static"
    ).partitionBy("shard").text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All array elements of every file under ``path`` (as written by :func:`write_json_array`)."""
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_single_file(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order_by: Sequence[str] = (),
    num_files: int = 1,
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``num_files`` data files (one by default), rows sorted by ``order_by``.

    With several files the rows are range-partitioned on ``order_by``, so the
    files concatenated in name order are sorted too.  Use ``mode="errorifexists"``
    to refuse to replace an existing target.
    """
    if num_files == 1:
        arranged = df.repartition(1)
    elif order_by:
        arranged = df.repartitionByRange(num_files, *order_by)
    else:
        arranged = df.repartition(num_files)
    if order_by:
        arranged = arranged.sortWithinPartitions(*order_by)
    arranged.write.format(fmt).mode(mode).options(**dict(options or {})).save(path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
}


def _each_text(df: DataFrame, change) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(F.col(name)) for name in texts})


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), num_files: int = 1,
              mode: str = "overwrite") -> None:
    """One CSV file with a header line; blanks kept, quotes doubled, arrays rejected.

    NULL is written as ``\\N``.  A text that is itself ``\\N``, with any number
    of backslashes, gets one more, so no value can equal the mark.
    """
    marked = _each_text(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    write_single_file(marked, path, "csv", order_by, num_files, mode, CSV_WRITE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a fixed schema."""
    written = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _each_text(written, lambda c: F.when(c.rlike(r"^\\\\+N$"), F.substr(c, F.lit(2))).otherwise(c))
