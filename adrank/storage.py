"""Where jobs put the files they write for themselves.

Outputs that a caller names are always written where the caller says.  Jobs
that need a place of their own (streaming checkpoints, staged tables, the
export folders of the table-level entry points) use a fresh folder under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  A machine-local
temporary folder is only used when that setting is missing and Spark runs in
local mode; on a cluster a missing setting is an error, because executors on
other machines could not see a local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="adrank-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_KEY, root)
    return spark.conf.get(CHECKPOINT_KEY).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/adrank/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage: what follows reads finished files, so a lost
    executor costs a re-read and not a recomputation, and the planner knows
    the table's true size.  The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    fs, jpath = _fs_and_path(spark, path)
    fs.deleteOnExit(jpath)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stage` for the duration of a block; the folder is removed when it ends."""
    path = fresh_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        fs, jpath = _fs_and_path(df.sparkSession, path)
        fs.delete(jpath, True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system its URI names."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a directory."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file, replacing it if present."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
