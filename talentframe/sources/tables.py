"""Typed access to the workforce tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentframe.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The workforce tables as lazily read DataFrames.

    `Tables.read(spark, root)` scans `<root>/<name>.parquet` on first use of
    each attribute; `Tables(spark, frames)` wraps frames built elsewhere, such
    as rows made up in a test. Nothing is read until a query needs it, so a
    query that touches three tables scans three.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 root: str | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root=root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
