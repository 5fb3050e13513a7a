"""Keep every row at the maximum or minimum of a column, ties included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extreme_rows(df: DataFrame, value: str, largest: bool = True,
                 by: Sequence[str] = ()) -> DataFrame:
    """Rows whose `value` equals the extreme over the frame or per `by` group.

    NULL values never win. Without `by`, the extreme is an uncorrelated scalar
    subquery, so no row is moved to a single partition; with `by`, a window
    over the group keys compares each row with its group's extreme.
    """
    agg = F.max if largest else F.min
    if by:
        best = agg(value).over(Window.partitionBy(*by))
        return df.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")
    return df.where(F.col(value) == df.select(agg(value)).scalar())
