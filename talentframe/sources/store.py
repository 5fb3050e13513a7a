"""Stored tables that are replaced by writing a new version, never by deleting.

A stored table is a folder of versions, `<root>/v=<number>-<token>/`, each a
complete Parquet dataset. A version counts once Spark's committer has
written its `_SUCCESS` marker, so a job stopped half way leaves an
uncommitted folder that readers ignore, and a rerun simply writes another
version. Readers take the committed version with the highest number.
Replacing a table therefore never removes files, and a restart after a stop
cannot expose a half-written table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of the committed versions under `root`, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append((int(m.group(1)), status.getPath().toString()))
    return sorted(out)


def _all_numbers(spark: SparkSession, root: str) -> list[int]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [int(m.group(1)) for s in fs.listStatus(p) if (m := _VERSION.match(s.getPath().getName()))]


def latest_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1][1] if versions else None


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The latest committed version, or None when the table has none yet."""
    path = latest_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def commit_version(df: DataFrame, root: str) -> str:
    """Write `df` as a new version of the table at `root` and return its path.

    The version follows every folder already present, committed or not, so a
    retried job never collides with a failed attempt.
    """
    number = max(_all_numbers(df.sparkSession, root), default=0) + 1
    path = f"{root.rstrip('/')}/v={number:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path
