"""Near-duplicate documents by min-max hashing.

Each of a document's hash permutations gives two values, the smallest and the
largest, so a signature takes half the hash evaluations. Bands of the signature
bring likely pairs together, and a pair is linked if the full shingle sets are
as similar as asked for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.llm.common import Steps, slices
from talentframe.llm.components import components
from talentframe.llm.words import mixed, runs, word_hashes

#: 24 bands of 5 values miss one of 14,000 pairs with a similarity of 0.8.
BANDS, ROWS = 24, 5
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTORS = np.random.default_rng(3).integers(0, 1 << 63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The set of a text's `words`-word shingles, as sorted 64-bit hashes. A-Z are
    lower-cased. A shorter text is one shingle, a text without words has none."""
    hashes = word_hashes((text or "").encode().translate(_LOWER))[0]
    return np.unique(runs(hashes, min(words, len(hashes)) or 1))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which mustn't be empty, a hash of every band of its min-max signature."""
    if not sets:
        return np.zeros((0, BANDS), np.int64)
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2, len(_FACTORS)), np.uint64)
    for i, factor in enumerate(_FACTORS):
        permuted = every * factor
        values[:, 0, i], values[:, 1, i] = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)
    bands = mixed(values.reshape(len(sets), BANDS, ROWS)) * _FACTORS[:ROWS]
    return mixed(bands.sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def near_duplicate_groups(docs: DataFrame, steps: Steps, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text",
                          block: int = 2048) -> DataFrame:
    """(id, n_shingles, component_id), a row for each row of `docs`: the size of
    its set of `words`-word shingles, and the smallest id that links reach. Texts
    are linked if their sets share `percent` of their union or more. Null texts
    and texts without words are linked with nothing.

    Documents with equal sets count as one until the end. The members of a band
    are first compared with the band's smallest id alone, so a group of n copies
    costs n comparisons. Where this leaves members of a band in different groups,
    they meet each other in tasks of two blocks, which return the groups to join
    and no pairs. A block holds about `block` texts, or fewer if they are long.

    Equal sets are known by the smallest id that has them. Where rows share an id,
    each goes with its own text; different texts known by one id count as linked.
    Rows without an id go with texts equal to theirs."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            bands = iter(signatures([s for s in sets if len(s)]).tolist())
            marks = [(int(mixed(s).sum(dtype=np.uint64).view(np.int64)), int(mixed(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64))) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), *[pa.array([m[i] for m in marks], pa.int64()) for i in (0, 1)],
                 pa.array([next(bands) if len(s) else [] for s in sets], pa.list_(pa.int64()))], names=["id", "n", "m1", "m2", "bands"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[int | None, np.ndarray] = None, np.zeros(0, np.uint64)
        for batch in slices(batches, 128):
            linked = []
            for a, one, other in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
                if known[0] != a:
                    known = a, shingles(one, words)
                there = shingles(other, words)
                both = len(np.intersect1d(known[1], there, assume_unique=True))
                linked.append(100 * both >= percent * (len(known[1]) + len(there) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def meet(members: pa.Table) -> pa.Table:
        """The groups that links between `members` join, found by counting
        for each member the shingles it shares with all others at once."""
        groups, sets = members["component"].to_numpy(), [shingles(t, words) for t in members["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        every, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        every, owners, joined = every[order], owners[order], set()
        for group, own in zip(groups.tolist(), sets):
            starts, ends = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
            lengths = ends - starts
            at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            both = np.bincount(owners[at], minlength=len(sets))
            linked = groups[100 * both >= percent * (len(own) + sizes - both)]
            joined |= {(group, other) for other in np.unique(linked).tolist() if other < group}
        return pa.table({"a": pa.array([a for a, _ in joined], pa.int64()), "b": pa.array([b for _, b in joined], pa.int64())})

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = steps.keep(texts.mapInArrow(sign, "id long, n long, m1 long, m2 long, bands array<long>"), "signatures")
    same = ["n", "m1", "m2"]
    # Equal rows would meet each other's near copies once for each repeat.
    again = steps.keep(signed.groupBy("id").count().where("count > 1 and id is not null").select("id"), "repeated-ids")
    if not again.isEmpty():
        texts = texts.join(again, "id", "left_anti").union(texts.join(again, "id", "left_semi").distinct())
    classes = signed.where("n > 0 and id is not null").groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("c"))
    classes = steps.keep(classes.select(*same, F.col("c.id").alias("first"), "c.bands"), "shingle-classes")
    members = classes.select(F.col("first").alias("id"), "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("many")).where("many > 1")
    shared = steps.keep(members.join(shared.drop("many"), "band"), "shared-bands")

    sizes = classes.select(F.col("first").alias("a"), F.col("n").alias("of_a"))
    led = shared.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b"), "n").distinct()
    likely = led.join(sizes, "a").where(F.least("n", "of_a") * 100 >= F.greatest("n", "of_a") * percent).select("a", "b")
    of = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    likely = likely.join(of("b"), "b").join(of("a"), "a").select("a", "b", "text_a", "text_b")
    led = steps.keep(likely.mapInArrow(alike, "a long, b long"), "led-links")
    groups = components(led, steps, "led-groups")
    # What the leaders leave apart: members of one band that are in different groups.
    apart = shared.join(groups, "id", "left").select("band", "id", "n", F.coalesce("component", "id").alias("component"))
    open_bands = apart.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.ceil(F.greatest(F.count("*") / block, F.sum("n") / (block * 1024))).cast("int").alias("parts"))
    apart = apart.join(open_bands.where("low < high").select("band", "parts"), "band").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # Every two parts of a band meet in a task.
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))))
    apart = apart.withColumn("_other", other).withColumns({"i": F.least("part", "_other"), "j": F.greatest("part", "_other")})
    apart = apart.select("id", "component", "band", "i", "j").join(texts, "id")
    more = steps.keep(apart.groupBy("band", "i", "j").applyInArrow(meet, "a long, b long").distinct(), "other-links")
    groups = components(led.union(more), steps, "groups")
    found = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    # A set without shingles has no class, and its document is alone.
    return signed.select("id", *same).join(found, same, "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    groups = near_duplicate_groups(spark.read.parquet(f"{path}/documents.parquet"), Steps(spark), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
