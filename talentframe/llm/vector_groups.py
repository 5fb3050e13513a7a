"""Near-duplicate vectors, found by an inverted multi-index.

The halves of the vectors have a codebook each, learnt apart. Every pair of
centres, one of each half, is a cell of a grid. A vector lies in the cell of its
two nearest centres and looks for its likes there and in the nearest other
cells, which a multi-sequence traversal names in order, until the share of
duplicates expected beyond them is below the target. Pairs are then verified."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.llm.common import Steps, slices
from talentframe.llm.components import components

#: The most vectors that the codebooks are learnt from.
MAX_FIT_ROWS = 20_000
#: How far a duplicate may stray, in deviations. Of those that do, under 1 % lie beyond this.
REACH = 3.4


def codebook(x: np.ndarray, centres: int, rounds: int = 12) -> np.ndarray:
    """Centres of `x` by k-means."""
    found = x[np.random.default_rng(5).permutation(len(x))[:centres]]
    for _ in range(rounds):
        nearest = ((found**2).sum(1) - 2 * x @ found.T).argmin(1)
        found = np.stack([x[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(found)])
    return found


def strays(x: np.ndarray, centres: np.ndarray, spread: float) -> np.ndarray:
    """Per vector and centre, the distance to where that centre becomes the
    nearest, squared, in units of the `spread` of a duplicate in one direction."""
    far = np.maximum(0, (x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T)
    near = far.argmin(1)
    apart = np.sqrt(((centres[near][:, None] - centres[None]) ** 2).sum(2))
    return (np.divide(far - far.min(1)[:, None], 2 * apart, out=np.zeros_like(far), where=apart > 0) / max(spread, 1e-12)) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, within: float) -> list[int]:
    """The grid cells of a vector, nearest first, up to a distance of `within`:
    a cell is queued once its neighbours towards the nearest have been visited."""
    a, b, queue, seen, found = first.argsort(kind="stable"), second.argsort(kind="stable"), [(0.0, 0, 0)], {(0, 0)}, []
    while queue:
        far, i, j = heapq.heappop(queue)
        if far > within and found:
            break
        found.append(int(a[i]) * len(b) + int(b[j]))
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(queue, (float(first[a[i]] + second[b[j]]), i, j))
    return found


def linked_groups(vectors: DataFrame, threshold: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                  block: int = 4096, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept), a row for each row of `vectors`: the
    other vectors found with the same label and a cosine of at least `threshold`,
    the smallest id that such links reach, and whether it is the row's own.

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, nor do those with a null label or of another length. Equal vectors
    count as one until the end. Rows that share an id all get the most links and the
    smallest component among them. The other likes of a vector are counted within
    tasks that hold two blocks of a cell: pairs never leave a task, only counts
    and one link for each vector do."""
    steps = Steps(vectors.sparkSession)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.transform(vector, lambda x: x.cast("double")).alias("x"))
    whole = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("x", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    # -0.0 and 0.0 are equal; adding 0.0 makes them so.
    usable = usable.withColumn("x", F.transform("x", lambda x: x + 0.0))
    classes = steps.keep(usable.groupBy("label", "x").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    of = usable.join(classes.select("label", "x", "first"), ["label", "x"]).select("id", "first")
    n = classes.count()
    sample = classes.orderBy(F.xxhash64("first")).limit(max_fit_rows).select("x").toPandas()["x"]
    size = max(map(len, sample), default=2)
    x = np.array([v for v in sample if len(v) == size] or [[1.0] * size])
    x /= np.abs(x).max(1)[:, None]
    x /= np.linalg.norm(x, axis=1)[:, None]
    half, centres = max(1, size // 2), int(np.clip(np.sqrt(n / 1000), 2, 128))
    books = codebook(x[:, :half], centres), codebook(x[:, half:], centres)
    spread = np.sqrt(2 * (1 - threshold) / size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            for n in {len(v) for v in batch["x"]}:
                part = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch["x"]), n))
                x = np.array(part["x"].flatten()).reshape(-1, n)
                x = x / np.abs(x).max(1)[:, None]
                x /= np.linalg.norm(x, axis=1)[:, None]
                if n == size:
                    far = strays(x[:, :half], books[0], spread), strays(x[:, half:], books[1], spread)
                    cells = [nearest_cells(a, b, REACH**2) for a, b in zip(*far)]
                else:
                    cells = [[-n]] * len(x)
                yield pa.RecordBatch.from_arrays([part["first"], part["label"], part["copies"], pa.array(x.tolist(), pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int32()))],
                                                 names=["first", "label", "copies", "x", "cells"])

    kind = dict(classes.dtypes)["label"]
    placed = steps.keep(classes.mapInArrow(place, f"first long, label {kind}, copies long, x array<double>, cells array<int>"), "placed-vectors")
    placed = placed.withColumn("cell", F.col("cells")[0])
    parts = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    homes = placed.join(parts, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
    asks = placed.withColumnRenamed("cell", "home").withColumn("cell", F.explode("cells")).join(parts, ["label", "cell"])
    asks = asks.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Those who ask in one cell come in blocks too.
    queues = asks.groupBy("label", "cell", "part").agg(F.ceil(F.count("*") / block).cast("int").alias("queues"))
    asks = asks.join(queues, ["label", "cell", "part"]).withColumn("turn", F.pmod(F.xxhash64("first", F.lit(1)), F.col("queues")).cast("int"))
    homes = homes.join(queues, ["label", "cell", "part"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("queues") - 1)))
    keys = ["label", "cell", "part", "turn"]

    def verify(asks: pa.Table, homes: pa.Table) -> pa.Table:
        none = pa.table({"first": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "least": pa.array([], pa.int64())})
        if not len(asks) or not len(homes):
            return none
        matrix = lambda t: t["x"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        a, b, ids, own = matrix(asks), matrix(homes), asks["first"].to_numpy(), homes["first"].to_numpy()
        copies, weights = asks["copies"].to_numpy(), homes["copies"].to_numpy()
        cells, cell = [set(c) for c in homes["cells"].to_pylist()], asks["home"].to_numpy()
        # A home that doesn't ask in the cell of a vector which found it learns of the link here.
        unasked = {c: np.array([c not in v for v in cells]) for c in np.unique(cell).tolist()}
        group, counts, told = np.arange(len(own)), np.zeros(len(ids), np.int64), np.zeros(len(own), np.int64)
        joins = np.full(len(ids), -1)
        for at in range(0, len(a), 256):
            near = a[at:at + 256] @ b.T >= threshold
            near &= ids[at:at + 256, None] != own
            counts[at:at + 256] = near @ weights
            for i in np.flatnonzero(near.any(1)):
                told += near[i] * unasked[int(cell[at + i])] * copies[at + i]
                merged = np.unique(group[near[i]])
                if len(merged) > 1:
                    group[np.isin(group, merged)] = merged[0]
                joins[at + i] = np.flatnonzero(near[i])[0]
        of_group = own[group]
        linked = joins >= 0
        shared = group != np.arange(len(own))
        first = np.concatenate([ids[linked], own[shared | (told > 0)]])
        return pa.table({"first": pa.array(first), "links": pa.array(np.concatenate([counts[linked], told[shared | (told > 0)]])),
                         "least": pa.array(np.concatenate([of_group[joins[linked]], of_group[shared | (told > 0)]]))})

    asking, at_home = ["first", "copies", "x", "home", *keys], ["first", "copies", "x", "cells", *keys]
    # toDF gives the two sides, which stem from one table, columns of their own.
    found = steps.keep(asks.select(asking).toDF(*asking).groupBy(*keys).cogroup(homes.select(at_home).toDF(*at_home).groupBy(*keys))
                       .applyInArrow(verify, "first long, links long, least long"), "vector-links")
    groups = components(found.select(F.col("first").alias("a"), F.col("least").alias("b")), steps, "vector-groups")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    whole = (classes.select("first", "copies").join(links, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
             .select("first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    known = of.join(whole, "first").groupBy(F.col("id").alias("_id")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    own = F.col(id).cast("long")
    return vectors.select(id).join(known, own == F.col("_id"), "left").select(
        id, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", own).alias("component_id"),
    ).withColumn("kept", F.col(id) == F.col("component_id"))


def embedding_groups(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate group of every vector."""
    return linked_groups(spark.read.parquet(f"{path}/embeddings.parquet"))
