"""Exact top-k search by inner product over integer vectors, pruned by
multi-resolution segment statistics.

A vector is cut into equal segments, and each segment is summed up by its mean
and deviation. From these follows a lower bound of the distance between two
vectors, and with their lengths an upper bound of their inner product. The
bounds are taken from coarse (one segment) to fine. Only vectors that no bound
rules out get an exact product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.llm.common import Steps

SEGMENTS = (1, 4, 16)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment its mean and deviation, each times the root of the
    segment's length: the product of two such rows bounds that of the vectors."""
    parts = [p for p in np.array_split(x, segments, axis=1) if p.shape[1]]
    return np.hstack([np.column_stack([p.mean(1), p.std(1)]) * np.sqrt(p.shape[1]) for p in parts] or [np.zeros((len(x), 1))])


def best_products(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every query the `k` rows of `x` with the highest products, but for
    the row with its own id: (query ids, ids, products). Ties go to smaller ids.
    Queries are taken together, 256 at a time, so that bounds and products are of whole
    matrices. Rows that share an id count once, with their highest product; bounds say
    nothing about `k` different ids then, so all products are made."""
    single = len(np.unique(ids)) == len(ids)
    levels = [(segment_statistics(queries, s), segment_statistics(x, s)) for s in SEGMENTS]
    slack, out = 1e-9 * (1 + np.abs(queries).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1]), []
    for at in range(0, len(queries), 256):
        asking, asking_ids = queries[at:at + 256], query_ids[at:at + 256]
        likely = np.arange(len(x))  # rows that some query of these may still want
        least = np.full(len(asking), -np.inf)  # what k rows of each query reach
        for of_queries, of_rows in levels if single else ():
            if len(likely) <= k:
                break
            upper = of_queries[at:at + 256] @ of_rows[likely].T
            upper[asking_ids[:, None] == ids[likely]] = -np.inf
            top = likely[np.argpartition(upper, len(likely) - k, axis=1)[:, -k:]]
            least = np.maximum(least, np.einsum("qkd,qd->qk", x[top], asking).min(1) - slack)
            likely = likely[(upper >= least[:, None]).any(0)]
        exact = asking @ x[likely].T
        exact[asking_ids[:, None] == ids[likely]] = -np.inf
        if single and len(likely) > k:
            least = np.partition(exact, len(likely) - k, axis=1)[:, -k]
        for query, products, low in zip(asking_ids, exact, least):
            best = np.flatnonzero((products >= low) & (products > -np.inf))
            best = best[np.lexsort((ids[likely[best]], -products[best]))]
            if not single:
                best = best[np.sort(np.unique(ids[likely[best]], return_index=True)[1])]
            best = best[:k]
            out.append((np.full(len(best), query), ids[likely[best]], products[best]))
    return out


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id: str = "vec_id", vector: str = "embedding",
                block: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `vectors` where `is_query`
    holds, the `k` other rows with the highest inner product of the components'
    floor(scale * x), or all if there are fewer. Ties go to the smaller id.

    Vectors that are null, or hold null or non-finite components, take no part,
    and only vectors of equal length are compared. Queries meet all rows block by
    block, so a task holds two blocks whatever the size of the table; a block's
    `k` best are merged per query. Products must stay below 2^53."""
    steps = Steps(vectors.sparkSession)
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("x"))
    rows = steps.keep(rows.withColumn("size", F.size("x")), "whole-vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    of_rows, of_queries = -(-n // block) or 1, -(-asking // block) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").withColumn("q", spread(of_queries)).withColumn("r", every(of_rows))
    against = rows.withColumn("r", spread(of_rows)).withColumn("q", every(of_queries))

    def search(queries: pa.Table, against: pa.Table) -> pa.Table:
        matrix = lambda t: t["x"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        found = best_products(matrix(queries), queries["id"].to_numpy(), matrix(against), against["id"].to_numpy(), k) if len(queries) and len(against) else []
        a, b, c = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(np.asarray(c, np.int64), pa.int64())})

    keys = ["size", "q", "r"]
    found = queries.select("id", "x", *keys).groupBy(*keys).cogroup(against.select("id", "x", *keys).groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    # The rows of a query whose id repeats each bring a list.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return exact_top_k(spark.read.parquet(f"{path}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
