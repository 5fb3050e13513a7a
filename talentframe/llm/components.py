"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentframe.llm.common import Steps


def components(links: DataFrame, steps: Steps, name: str = "links") -> DataFrame:
    """(id, component): for every id in `links` (columns a and b, bigint), the
    smallest id that links reach from it.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours and itself. The
    number of rounds grows with the logarithm of the longest path. Per node only
    a minimum is shuffled, and the joins are ones that Spark splits where a node
    has very many links."""

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        least = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.col("_a")).alias("least"))
        told = both.join(least, F.col("a") == F.col("_a"))
        told = told.where("b > a") if large else told
        out = told.select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = out if large else out.union(least.select("_a", "least"))
        return out.where("a <> b").distinct()

    turned = links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    now, before, turn, written = turned.where("a <> b").distinct(), None, 0, []
    while True:
        now = steps.keep(star(star(now, True), False) if turn else now, f"{name}-{turn}")
        written.append(f"{name}-{turn}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if len(written) > 2:
            steps.drop(written.pop(0))
        if tuple(seen) == before or not seen[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before, turn = tuple(seen), turn + 1
