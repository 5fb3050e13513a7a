"""Finds where texts say the same few words over and over, and keeps them once.

A dictionary of basic factors gives every stretch of 1, 2, 4, 8 and so on words a
number, equal for equal stretches; that of a stretch is made from those of its
halves. Where a stretch comes again so soon that both fit into twice its length,
the distance is a period. Neighbouring places with the same distance form one run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from talentframe.llm.common import slices
from talentframe.llm.repeats import kept_parts
from talentframe.llm.words import hashed_words, mixed

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def find_runs(hashes: np.ndarray, bounds: np.ndarray, shortest: int = 6, rounds: int = 4) -> np.ndarray:
    """The runs of some texts: rows (start, length, period), by start and period.
    `hashes` holds all texts' words and `bounds` where each begins and the last
    ends. A run has `shortest` words and `rounds` periods (3 or more) at least.

    A run of period q is found with stretches of q to 2q words. Each of them comes
    again q words later and not before, so that its places are the whole run."""
    n, longest, size, found = len(hashes), int(np.diff(bounds).max(initial=0)), 1, []
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Places still in play, ascending, and what tells their stretches apart.
    at, key = np.arange(n), hashes ^ mixed(text.astype(np.uint64))
    while len(at) and rounds * (size // 2 + 1) <= longest:
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
        near = np.flatnonzero((gap > size // 2) & (gap <= size))
        place, period = at[near], gap[near]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(period) != 0)])[:len(near)])
        last = np.append(first[1:], len(near))[:len(first)] - 1
        length = place[last] - place[first] + size + period[first]
        long = length >= np.maximum(shortest, rounds * period[first])
        found.append(np.column_stack([place[first], length, period[first]])[long])
        # A stretch twice as long can only come again where both of its halves do.
        again = np.zeros(len(at), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        name = np.full(n + size, -1, np.int64)
        name[at[order]] = np.cumsum(np.concatenate([[0], ~same]))
        name[at[~again]] = -1
        at = at[again]
        at = at[name[at + size] >= 0]
        at = at[text[at + size] == text[at]]
        key, size = name[at] * n + name[at + size], 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 6, rounds: int = 4) -> DataFrame:
    """Adds `runs`, an array of (start, length, period) in words, and `collapsed`,
    the text's words joined by one space without those that only go on with a run:
    its first period stays. They take the place of columns with these names.

    A run is a stretch whose words equal those `period` words on, as far as that
    holds, for the smallest such period. Words are anything but ASCII white space,
    compared by 64-bit hashes. A null text has no words. Every row stands for
    itself, so repeated rows and ids do no harm."""
    docs = docs.drop(*{"runs", "collapsed"} - {text})
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            hashes, bounds = hashed_words(texts)
            runs = find_runs(hashes, bounds, shortest, rounds)
            of = np.searchsorted(runs[:, 0], bounds)
            runs[:, 0] -= np.repeat(bounds[:-1], np.diff(of))
            kept = []
            for t, a, b in zip(texts, of[:-1].tolist(), of[1:].tolist()):
                words, gone = t.split(), []
                for start, length, period in runs[a:b].tolist():
                    gone.append((start + period, start + length))
                kept.append(b" ".join([w for x, y in kept_parts(len(words), joined(gone)) for w in words[x:y]]) if gone else b" ".join(words))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=RUN.names)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(of, pa.int32()), rows), pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.mapInArrow(collapse, schema)


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that meet or overlap as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], b)
        else:
            out.append((a, b))
    return out
