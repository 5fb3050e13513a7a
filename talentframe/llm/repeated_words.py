"""Removes passages that a document repeats from earlier ones, word by word,
with prefix-partitioned suffix trees.

Suffixes around a common run of words, the seed, form a group. Where a group would
not fit a task, it is split by longer prefixes: whole windows, each of which is a
node of the tree by itself. In a task, the tree of the group's suffixes grows from
the root: nodes at one depth are split by the next word, and those with a single
suffix are leaves. Internal nodes as deep as a window or deeper give the maximal
repeats, and name the smallest document below them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import Steps, slices
from talentframe.llm.repeats import Units, kept_parts, merged, repeated_spans, with_spans
from talentframe.llm.words import hashed_words, mixed


def split_words(texts: list[bytes]) -> tuple:
    words = b"\n".join(texts).split()
    return *hashed_words(texts), lambda a, b: b" ".join(words[a:b])


def word_units(length: int) -> Units:
    window = lambda region, i: F.array_join(F.slice(F.split(region.cast("string"), " "), i + 1, length), " ")
    return Units(length, max(1, length // 3), split_words, window)


def maximal_repeats(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, fresh: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Grows the tree of the suffixes hashes[starts:ends], each `least` words long or
    longer. Gives the maximal repeats of `least` words or more by length: the length,
    the suffixes that begin with one, and a number for each's repeat.

    A repeat is an internal node. It is maximal if its suffixes don't all go on with
    the same word, nor all follow the same one; otherwise a longer repeat covers
    it. What comes before a `fresh` suffix counts as different from all else."""
    before = hashes[starts - 1]
    below, node, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    while len(below):
        on = starts[below] + depth < ends[below]
        longer, parent = below[on], node[on]
        _, child, sizes = np.unique(mixed(parent.astype(np.uint64)) ^ hashes[starts[longer] + depth], return_inverse=True, return_counts=True)
        if depth >= least:
            many = np.bincount(node)
            splits, varied, sample = many > 0, np.zeros(len(many), bool), np.zeros(len(many), np.uint64)
            splits[parent[sizes[child] == many[parent]]] = False
            sample[node] = before[below]
            varied[node[fresh[below] | (before[below] != sample[node])]] = True
            found = (splits & varied)[node]
            if found.any():
                yield depth, below[found], node[found]
        inner = sizes[child] > 1
        below, node, depth = longer[inner], child[inner], depth + 1


def word_finder(length: int):
    def find(regions: list[bytes], low: np.ndarray) -> list[np.ndarray]:
        hashes, bounds = hashed_words(regions)
        windows = np.diff(bounds) - length + 1
        upto = np.cumsum(windows)
        starts = np.arange(upto[-1]) + np.repeat(bounds[:-1] - upto + windows, windows)
        held = np.repeat(low, windows)
        lows = held.copy()
        for size, suffix, repeat in maximal_repeats(hashes, starts, np.repeat(bounds[1:], windows), np.isin(starts, bounds), length):
            least = np.full(repeat.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, repeat, held[suffix])
            # Each occurrence has all its windows in the smallest document that holds the repeat.
            for window in range(size - length + 1):
                lows[suffix + window] = np.minimum(lows[suffix + window], least[repeat])
        return np.split(lows, upto[:-1])

    return find


def remove_repeats(docs: DataFrame, steps: Steps, length: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `text` freed of each word in a run of `length` words that also
    starts in a document with a smaller id, and with `n_words`, `n_removed` and
    `removed`, the spans of words. Words are runs of anything but ASCII white
    space. What is left of a changed text is joined by one space; other texts stay
    as they are. Null texts stay null and have no words. Rows without an id are
    left alone. Rows that share an id count as one document's."""
    spans = repeated_spans(docs, steps, word_units(length), word_finder(length), id, text)
    docs = docs.drop("n_words", "n_removed", "removed")
    joined = with_spans(docs, spans, id, text)
    at, span = docs.columns.index(text), T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", T.ArrayType(span))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts, counts, gone, parts = [], [], [], []
            for t, spans in zip(batch.column(at).to_pylist(), batch.column(len(schema) - 3).to_pylist()):
                words = (t or "").encode().split()
                removed = [(a, min(b, len(words))) for a, b in merged(spans)]
                texts.append(b" ".join([w for a, b in kept_parts(len(words), removed) for w in words[a:b]]).decode() if removed else t)
                counts.append(len(words))
                gone.append(sum(b - a for a, b in removed))
                parts.append([{"start": a, "end": b} for a, b in removed])
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(parts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=schema.names)

    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Per document how many words it has, how many of them repeat an earlier
    document, and a digest of the others."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    space = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), rf"^{space}|{space}\z", ""), space, " ")
    return remove_repeats(docs, Steps(spark)).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
