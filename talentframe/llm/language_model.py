"""Scores texts with an interpolated modified Kneser-Ney n-gram model.

Spark counts the n-grams. Their counts are stored as arrays sorted by hash, in
files that the workers map into memory: a task holds only the parts it looks up,
however large the model is. This needs a checkpoint folder that all workers mount."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import Steps, slices
from talentframe.llm.words import hashed_words, mixed
from talentframe.session import fresh_dir

#: What stands before a text's first word, and its last token.
START, END = mixed(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class HashArrays:
    """Numbers by 64-bit key, in files by the keys' first `bits` bits. Each part has
    a file of its sorted keys and one for every column."""

    path: str
    bits: int
    columns: tuple[str, ...]

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The columns' values for each key, 0 where it isn't known."""
        order = np.argsort(keys)
        wanted, found = keys[order], [np.zeros(len(keys)) for _ in self.columns]
        part = (wanted >> np.uint64(64 - self.bits)) if self.bits else np.zeros(len(wanted), np.uint64)
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])[:len(part) + 1]) if len(part) else []
        for a, b in zip(edges[:-1], edges[1:]):
            name = f"{self.path}/{part[a]}"
            if not os.path.exists(f"{name}.keys.npy"):
                continue
            known = np.load(f"{name}.keys.npy", mmap_mode="r")
            at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
            hit = np.flatnonzero(known[at] == wanted[a:b])
            for column, out in zip(self.columns, found):
                out[order[a + hit]] = np.load(f"{name}.{column}.npy", mmap_mode="r")[at[hit]]
        return found


def write_arrays(table: DataFrame, name: str, part: int = 1 << 20) -> HashArrays:
    """Stores a table of `key`, a long that is a hash, and columns of numbers. Each
    part is about `part` rows, sorted in a task of its own. A repeated task
    writes the same files again, each in one move."""
    spark, columns = table.sparkSession, tuple(c for c in table.columns if c != "key")
    url = urlparse(fresh_dir(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's files can't be mapped into memory from {url.scheme}: mount the folder in spark.checkpoint.dir")
    bits, path = max(0, int(table.count() // part).bit_length()), url.path

    def save(rows: pa.Table) -> pa.Table:
        keys, at = rows["key"].to_numpy().view(np.uint64), int(rows["part"][0].as_py())
        order = np.argsort(keys)
        os.makedirs(path, exist_ok=True)
        for column in ("keys", *columns):
            values = (keys if column == "keys" else rows[column].to_numpy())[order]
            if values.dtype == np.int64:
                values = values.astype(np.min_scalar_type(int(values.max())))
            own = f"{path}/.{at}.{column}-{uuid.uuid4().hex}.npy"
            np.save(own, values)
            os.replace(own, f"{path}/{at}.{column}.npy")
        return pa.table({"part": [at]})

    parts = table.withColumn("part", F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long"))
    parts.groupBy("part").applyInArrow(save, "part long").write.format("noop").mode("overwrite").save()
    return HashArrays(path, bits, columns)


def ngram_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context << np.uint64(1) | context >> np.uint64(63)) ^ word


def _ngram_key(context: str, word: str) -> Column:
    """As `ngram_key`, in Spark."""
    turned = F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63))
    return turned.bitwiseXOR(F.col(word)).alias("key")


def tokens(texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The hashes of all texts' tokens: words with A-Z in lower case, and an end.
    Then hashes of the 1, 2, up to order - 1 tokens before each, and the number of
    tokens of every text."""
    words, bounds = hashed_words([t.lower() for t in texts])
    word, sizes = np.insert(words, bounds[1:], END), np.diff(bounds) + 1
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before: list[np.ndarray] = []
    for back in range(1, order):
        last = np.where(place >= back, np.roll(word, back), START)
        before.append(last if back == 1 else mixed(before[-1] + mixed(last ^ np.uint64(back))))
    return word, before, sizes


def _texts(batch: pa.RecordBatch, at: int) -> list[bytes]:
    return [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]


@dataclass(frozen=True)
class Level:
    """What the model knows of n-grams of one length: `counts` by n-gram, `totals`
    (all counts, and the weight left to shorter contexts) by context, and what is
    taken off counts of 1, 2 and more."""

    counts: HashArrays
    totals: HashArrays
    discounts: tuple[float, float, float]


@dataclass(frozen=True)
class LanguageModel:
    """`levels` go from two words to the longest n-grams. `words` gives a word's
    count in the texts (`c`) and how many words it follows (`n`)."""

    levels: tuple[Level, ...]
    words: HashArrays
    discounts: tuple[float, float, float]
    rest: float
    follows: int
    tokens: int
    vocabulary: int


def discounts_of(counts: DataFrame) -> tuple[float, float, float]:
    """The discounts for counts of 1, 2 and more by how many n-grams have counts of
    1 to 4. Where some of these are missing, 0.5, 1 and 1.5."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(i - (i + 1) * y * b / a, 0.0), float(i)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _discount(discounts: tuple[float, float, float]) -> Column:
    return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


def train(docs: DataFrame, steps: Steps, text: str = "text", order: int = 2) -> LanguageModel:
    """Learns from every whole text of `docs`; a null text counts as empty.

    The longest n-grams have the times they were seen as count, shorter ones how
    many different words they follow. Words are known by 64-bit hashes."""
    contexts = [f"before{k}" for k in range(1, order)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, before, _ = tokens(_texts(batch, 0), order)
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)) for h in (*before, word)], names=[*contexts, "word"])

    seen = docs.select(text).mapInArrow(read, ", ".join(f"{c} long" for c in [*contexts, "word"]))
    grams = steps.keep(seen.groupBy(*contexts, "word").agg(F.count("*").alias("n")), "ngrams-1").withColumn("c", F.col("n"))
    levels: list[Level] = []
    for k in range(order - 1, 0, -1):
        context, off = contexts[k - 1], discounts_of(grams)
        totals = grams.groupBy(context).agg(F.sum("n").alias("total"), F.sum(_discount(off)).alias("off"))
        levels.insert(0, Level(write_arrays(grams.select(_ngram_key(context, "word"), "n"), "lm-counts"),
                               write_arrays(totals.select(F.col(context).alias("key"), "total", (F.col("off") / F.col("total")).alias("rest")), "lm-totals"), off))
        shorter = grams.groupBy(*contexts[:k - 1], "word").agg(F.count("*").alias("n"), F.sum("c").alias("c"))
        grams = steps.keep(shorter, f"ngrams-{order - k + 1}")
        steps.drop(f"ngrams-{order - k}")
    off = discounts_of(grams)
    sums = grams.agg(F.sum("n"), F.sum("c"), F.count("*"), F.sum(_discount(off))).first()
    follows, all_tokens, vocabulary, rest = (x or 0 for x in sums)
    words = write_arrays(grams.select(F.col("word").alias("key"), "n", "c"), "lm-words")
    return LanguageModel(tuple(levels), words, off, rest, follows, all_tokens, vocabulary)


def taken_off(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def log_chances(model: LanguageModel, word: np.ndarray, before: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each token the log10 of its probability after those before it, and its
    count in the texts the model has learnt from. The probabilities of all known
    words and of one that stands for all others add up to 1."""
    n, c = model.words.find(word)
    chance = np.full(len(word), 1 / (model.vocabulary + 1))
    if model.follows:
        chance = (taken_off(n, model.discounts) + model.rest * chance) / model.follows
    for level, context in zip(model.levels, before):
        total, rest = level.totals.find(context)
        n, = level.counts.find(ngram_key(context, word))
        chance = np.where(total > 0, taken_off(n, level.discounts) / np.maximum(total, 1) + rest * chance, chance)
    return np.log10(chance), c


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds to every row `n_tokens` (words and the end), `n_known` (those that the
    model has seen), `score`, the log10 probability of the whole text, and
    `base_score`, the same by single words with 0.5 added to every count. They take
    the place of columns with these names. A null text counts as empty: its end
    is scored. Perplexity is 10 ** (-score / n_tokens)."""
    added = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    docs = docs.drop(*added.keys() - {text})
    at, schema = docs.columns.index(text), T.StructType([*docs.schema.fields, *[T.StructField(c, t) for c, t in added.items()]])
    every = model.tokens + 0.5 * (model.vocabulary + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, before, sizes = tokens(_texts(batch, at), len(model.levels) + 1)
            chances, seen = log_chances(model, word, before)
            per_text = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
            sums = sizes, per_text((seen > 0).astype(np.int64)), per_text(np.log10((seen + 0.5) / every)), per_text(chances)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """The probability of every document, by a model that has learnt from four
    fifths of them; the others are held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train(docs.where(F.coalesce(~held_out, F.lit(True))), Steps(spark))
    return score_texts(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
