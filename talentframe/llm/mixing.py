"""Mixing sources to target weights, in shards that are each a fair sample.

Every source is put into a random order and cut into blocks. A splitting tree
shares the blocks out: at each node a multivariate hypergeometric draw says how
many blocks of each source go to the left half of the shards, so the quotas of
all shards add up exactly. Each shard then gets blocks of its own, drawn without
replacement, and shuffles their documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.llm.common import Steps, running_totals

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], most: int = 3) -> list[float]:
    """What each source gives to a mix as large as all of them: in proportion to
    its weight, but `most` times its size at most. The excess goes to the others
    by weight, until none is above."""
    found, free, rest = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, float(sum(sizes))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            found[i] = float(most * sizes[i]) if full else unit * weights[i]
        rest -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows)."""
    if shards == 1:
        return blocks[None]
    half = shards // 2
    left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(left, half, rng), split_quotas(blocks - left, shards - half, rng)])


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_plan(docs: DataFrame, steps: Steps, shards: int = 16, blocks: int = 8192, seed: int = 11, id: str = "doc_id", source: str = "source",
             size: str = "size") -> DataFrame:
    """Adds `source_size`, `target` (of the document's source), `taken`, the words
    that the mix takes of the document, repeats counted, and `shards`, the shard
    of each copy. A source goes round its documents as often as its target asks.
    Documents are taken whole: the one in which the last round ends is taken if at
    least half of it lies before that end, so that the source comes nearest to its target.

    Sources weigh 5, 2, 1, repeating, by code point, null last. The driver sees
    one total for each source, and deals out about `blocks` blocks."""
    of = sorted(docs.groupBy(source).agg(F.sum(size).alias("n")).collect(), key=lambda r: (r[source] is None, r[source] or ""))
    sizes = [r["n"] for r in of]
    aims = targets(sizes, [WEIGHTS[i % 3] for i in range(len(of))])
    takes = [round(a) for a in aims]
    width = max(1, -(-sum(takes) // blocks))
    counts = np.array([-(-t // width) for t in takes], np.int64)
    rng = np.random.default_rng(seed)
    quotas = split_quotas(counts, shards, rng) if len(of) else np.zeros((shards, 0), np.int64)
    dealt = [rng.permutation(np.repeat(np.arange(shards), quotas[:, i])).tolist() for i in range(len(of))]
    table = docs.sparkSession.createDataFrame([(r[source], n, a, t, d) for r, n, a, t, d in zip(of, sizes, aims, takes, dealt)],
                                              "_source string, source_size long, target double, _take long, _dealt array<int>")
    placed = running_totals(docs, steps, "words", source, [id, size], {size: "_before"})
    # The table holds the sources, and about `blocks` numbers in all.
    placed = placed.join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")))
    # The places where the copies of a document start in its source's rounds, as far as the mix takes them.
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: i * F.col("source_size") + F.col("_before")), lambda at: 2 * at + F.col(size) <= 2 * F.col("_take"))
    taken = F.when(F.col(size) > 0, F.size(starts) * F.col(size)).otherwise(0).cast("long")
    return placed.select(*docs.columns, "source_size", "target", taken.alias("taken"),
                         F.when(F.col(size) > 0, F.transform(starts, lambda at: F.get("_dealt", F.floor(at / width).cast("int")))).otherwise(F.array().cast("array<int>")).alias("shards"))


def mix(docs: DataFrame, steps: Steps, **how) -> DataFrame:
    """The documents of the mix with all their columns: a row for each copy taken,
    in a random order within each shard.

    Each row counts as a document of its own, also where its doc_id is null or
    repeats. Documents without words aren't taken."""
    columns = docs.columns
    # Stored, so that a row has the same key whenever it is read.
    docs = steps.keep(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    plan = mix_plan(steps.keep(docs.select("_row", "source", word_count().alias("size")), "word-counts"), steps, id="_row", **how)
    copies = steps.keep(plan.where("taken > 0").select(F.col("_row").alias("_id"), F.posexplode("shards").alias("_copy", "_shard")), "mix-copies")
    rows = docs.join(copies, F.col("_row") == F.col("_id"))
    order = F.xxhash64("_row", "_copy", F.lit(how.get("seed", 11)))
    return rows.repartition("_shard", F.pmod(order, F.lit(8))).sortWithinPartitions("_shard", order).select(columns)


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    steps = Steps(spark)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source", word_count().alias("size"))
    return mix_plan(steps.keep(docs, "word-counts"), steps).select("doc_id", "size", "source_size", "target", "taken", "shards")
