"""Gapless numbers for the rows of a table, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentframe.session import materialize

#: Spark numbers rows within a partition in this many bits.
_BITS = 33


def numbered(df: DataFrame, id_col: str, *by: str) -> DataFrame:
    """Adds `id_col`: 1, 2, 3 and so on in ascending order of the columns `by`, nulls
    first. If these tell rows apart, the numbers don't depend on the order of
    the input and are the same again on a rerun.

    The rows are dealt out by ranges and stored sorted. The number of a row is its
    place in its partition, plus the rows of the partitions before; only one count
    per partition is ever added up in one place."""
    by = by or tuple(df.columns)
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    rows = materialize(rows, f"ordered-{id_col}").withColumn("_part", F.shiftright("_at", _BITS))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_from"))
    number = F.col("_from") + F.col("_at").bitwiseAND(F.lit((1 << _BITS) - 1)) + 1
    return rows.join(starts, "_part").select(*df.columns, number.cast("bigint").alias(id_col))
