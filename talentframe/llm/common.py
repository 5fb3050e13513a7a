"""What the training-data operators share: stored intermediates, Arrow
batches of bounded size, and running totals that no single task has to add up."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.session import fresh_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_go(spark: SparkSession):
    """Has Spark delete the shuffle files of a job as soon as it ends, so that
    a chain of stored steps never holds the files of more than one."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class Steps:
    """Intermediate tables of one job, in new folders under the shared
    checkpoint folder. `keep` writes a table and returns it read back: later
    steps start from files that survive a lost executor; with `by`, in a folder
    for each value of that column. `drop` deletes tables that this object wrote,
    once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        self._paths[name] = path = fresh_dir(self.spark, name)
        with _shuffle_files_go(self.spark):
            df.write.partitionBy(*[by] if by else []).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(conf).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most `rows`, so that what Python makes of a
    piece stays small however many rows Spark puts into a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def dealt(order: list[str], blocks: int = 512) -> tuple[Column, Column]:
    """The block and the hash by which `running_totals` orders rows."""
    h = F.xxhash64(*order)
    return F.pmod(F.shiftright(h, 20), F.lit(blocks)), h


def running_totals(df: DataFrame, steps: Steps, name: str, group: str, order: list[str], sums: dict[str, str],
                   blocks: int = 512) -> DataFrame:
    """Adds columns `sums[c]`: the total of `c` over the rows of the same
    `group` that come before a row. Rows are ordered by a hash of `order`, then
    by `order`, whose values must be unique within a group.

    The hash deals every group into `blocks` blocks. Each block is added up in
    a task of its own and starts from the total of the blocks before it, so a
    group that holds most rows is no slower than others. `df` is read twice."""
    block, h = dealt(order, blocks)
    df_dealt = df.withColumns({"_h": h, "_block": block})
    by_block = df_dealt.groupBy(group, "_block").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_block.select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                             *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_from_{c}") for c in sums])
    starts = steps.keep(starts, f"{name}-starts")
    within = Window.partitionBy(group, "_block").orderBy("_h", *order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df_dealt.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{c}") for c in sums])
    joined = inside.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")), "left")
    return joined.select(*df.columns, *[(F.col(f"_from_{c}") + F.col(f"_in_{c}")).alias(out) for c, out in sums.items()])
