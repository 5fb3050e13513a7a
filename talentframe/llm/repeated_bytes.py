"""Removes strings that a document repeats from earlier ones, byte by byte, with
enhanced suffix arrays.

The suffixes around common seeds are sorted, and the common prefixes of
neighbours form a tree of intervals, which one scan with a stack lists. An
interval is a string and all its occurrences. It is a maximal repeat if not all
of them follow the same byte; otherwise a longer string covers it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import Steps, slices
from talentframe.llm.repeats import Units, kept_parts, merged, repeated_spans, with_spans
from talentframe.llm.words import byte_hashes, runs


def split_bytes(texts: list[bytes]) -> tuple:
    data = b"".join(texts)
    return byte_hashes(data), np.cumsum([0, *map(len, texts)]), lambda a, b: data[a:b]


def byte_units(length: int) -> Units:
    return Units(length, max(1, 2 * length // 5), split_bytes, lambda region, i: F.substring(region, i + 1, F.lit(length)))


def intervals(common: list[int], least: int) -> list[tuple[int, int, int]]:
    """The intervals of a suffix array whose suffixes share `least` bytes or more:
    (shared, first, last). common[i] is what suffix i shares with the one before."""
    found, open_ = [], []
    for i, shared in enumerate([*common, 0]):
        first = i - 1
        while open_ and open_[-1][0] > shared:
            length, first = open_.pop()
            found.append((length, first, i - 1))
        if shared >= least and (not open_ or open_[-1][0] < shared):
            open_.append((shared, first))
    return found


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fresh: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal repeats among the suffixes data[starts:ends]: an order of the
    suffixes, and rows (length, first, last) of places in it. What comes before a
    `fresh` suffix counts as different from all else."""
    width = int((ends - starts).max())
    suffixes = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)[starts]
    suffixes[np.arange(width) >= (ends - starts)[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, sizes = suffixes[order], (ends - starts)[order]
    same = suffixes[1:] == suffixes[:-1]
    common = np.minimum(np.where(same.all(1), width, same.argmin(1)), np.minimum(sizes[1:], sizes[:-1]))
    found = np.array(intervals([0, *common.tolist()], least), np.int64).reshape(-1, 3)
    before = np.where(fresh, -1 - np.arange(len(starts)), data[starts - 1])[order]
    changes = np.cumsum(np.concatenate([[False], before[1:] != before[:-1]]))
    return order, found[changes[found[:, 1]] < changes[found[:, 2]]]


def byte_finder(length: int):
    def find(regions: list[bytes], low: np.ndarray) -> list[np.ndarray]:
        data, sizes = b"".join(regions), np.fromiter(map(len, regions), np.int64, len(regions))
        windows, ends = sizes - length + 1, np.cumsum(sizes)
        upto = np.cumsum(windows)
        starts = np.arange(upto[-1]) + np.repeat(ends - sizes - upto + windows, windows)
        lows = np.repeat(low, windows)
        # Only windows found more than once have a place in the array.
        _, kind, many = np.unique(runs(byte_hashes(data), length)[starts], return_inverse=True, return_counts=True)
        shared = np.flatnonzero(many[kind] > 1)
        if len(shared):
            region = np.repeat(np.arange(len(regions)), windows)[shared]
            order, found = maximal_repeats(np.frombuffer(data, np.uint8), starts[shared], ends[region], starts[shared] == (ends - sizes)[region], length)
            # Each occurrence of a repeat has its windows in the smallest document of the interval.
            held, count = lows[shared][order], found[:, 2] - found[:, 1] + 1
            least = np.minimum.reduceat(np.append(held, 0), found[:, 1:].ravel() + np.tile([0, 1], len(found)))[::2] if len(found) else held[:0]
            place = np.arange(count.sum()) + np.repeat(found[:, 1] - np.cumsum(count) + count, count)
            wide, least = np.repeat(found[:, 0] - length + 1, count), np.repeat(least, count)
            window = np.arange(wide.sum()) + np.repeat(shared[order[place]] - np.cumsum(wide) + wide, wide)
            np.minimum.at(lows, window, np.repeat(least, wide))
        return np.split(lows, upto[:-1])

    return find


def remove_repeated_bytes(docs: DataFrame, steps: Steps, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `kept`, the UTF-8 bytes of the text but for those in a string of
    `length` bytes that also starts in a document with a smaller id, `n_bytes` of
    the text, and `removed`, the maximal spans of removed bytes. A cut may fall
    within a character, so `kept` is binary. Null texts count as empty. Rows
    without an id are left alone. Rows that share an id count as one document's."""
    spans = repeated_spans(docs, steps, byte_units(length), byte_finder(length), id, text)
    docs = docs.drop("kept", "n_bytes", "removed")
    joined = with_spans(docs, spans, id, text)
    at, span = docs.columns.index(text), T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(span))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            removed = [[(a, min(b, len(t))) for a, b in merged(spans)] for t, spans in zip(texts, batch.column(batch.num_columns - 1).to_pylist())]
            kept = [b"".join([t[a:b] for a, b in kept_parts(len(t), r)]) for t, r in zip(texts, removed)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(kept, pa.binary()), pa.array(map(len, texts), pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in r] for r in removed], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=schema.names)

    return joined.mapInArrow(cut, schema)


def document_bytes_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Per document its bytes, how many repeat an earlier document, in how many
    spans, and a digest of the others."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_bytes(docs, Steps(spark)).select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
