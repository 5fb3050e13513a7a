"""Finds what documents repeat from documents with smaller ids, to any length.

A window is a run of `length` units (words or bytes) of one document. Every
window names one of the short runs in it, its seed: the one with the lowest
hash. Equal windows name equal seeds, and neighbours mostly share theirs, so
there are far fewer seeds than windows. Only where a seed is found in several
documents do the windows around it, a region, travel. Equal regions travel as
one. Regions around the same seed meet in a task, where a suffix structure finds
the windows they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentframe.llm.common import Steps, slices
from talentframe.llm.words import mixed, runs

#: Windows whose seeds are sought at once.
_PIECE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Units:
    """What texts are made of. For some texts, `split` gives the hashes of all
    their units, where each text's begin and the last one's end, and a function
    that cuts out units as bytes; `window` is the column of a region's i-th window."""

    length: int
    seed: int
    split: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, Callable[[int, int], bytes]]]
    window: Callable[[Column, Column], Column]


#: For the regions of a task and the smallest document that holds each: per window, the smallest document that holds it.
Finder = Callable[[list[bytes], np.ndarray], list[np.ndarray]]


def regions(hashes: np.ndarray, bounds: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of some texts, as hashes, and for each its text and the first and
    the last window that names it, as `hashes` counts. `bounds` is where texts begin."""
    grams, found = runs(hashes, units.seed), []
    wide, n = units.length - units.seed + 1, len(hashes) - units.length + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for at in range(0, n, _PIECE):
        here = grams[at:at + _PIECE + wide - 1]
        # The lowest 24 bits hold the place, so that the smallest value names it and ties go to the first.
        low, done = (here & ~_PLACE) | np.arange(len(here), dtype=np.uint64), 1
        while done < wide:
            step = min(done, wide - done)
            low, done = np.minimum(low[:-step], low[step:]), done + step
        # Windows that reach into the next text name nothing.
        place = np.where(text[at:at + len(low)] == text[at + units.length - 1:at + units.length - 1 + len(low)], (low & _PLACE).astype(np.int64), -1)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(starts[1:], len(place)) - 1
        starts, last = starts[inside := place[starts] >= 0], last[inside]
        found.append((here[place[starts]], text[starts + at], starts + at, last + at))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def _binary(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def repeated_spans(docs: DataFrame, steps: Steps, units: Units, find: Finder, id: str = "doc_id", text: str = "text", group: int = 20_000) -> DataFrame:
    """(id, row, spans), a row for each document that repeats something: the parts,
    as [start, end) in units, covered by windows that a document with a smaller
    id has too. `group` is about how many regions a task takes. Seeds with more
    different regions than that, such as the first words of a passage that many
    documents quote, have their windows compared one by one by Spark.

    `row` is 0. Where several rows share an id, it is the CRC-32 of the text that the
    spans are from, so that none is cut by another's."""
    texts = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            hashes, bounds, _ = units.split(_binary(batch.column(1)))
            keys, text, _, _ = regions(hashes, bounds, units)
            order = np.lexsort((keys, text))
            keys, text = keys[order], text[order]
            first = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])[:len(keys)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(batch.column(0).to_numpy()[text[first]])], names=["seed", "id"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            hashes, bounds, cut = units.split(_binary(batch.column(1)))
            keys, text, first, last = regions(hashes, bounds, units)
            # Numbers the seeds, to look them up by text.
            wanted = batch.column(2).flatten().to_numpy().view(np.uint64)
            of = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy()).astype(np.uint64)
            at = np.isin(keys ^ mixed(text.astype(np.uint64)), wanted ^ mixed(of))
            keys, text, first, last = keys[at], text[at], first[at], last[at]
            ends = (last + units.length).tolist()
            marks = np.array([crc32(t) if again else 0 for t, again in zip(_binary(batch.column(1)), batch.column(3).to_pylist())], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(batch.column(0).to_numpy()[text]), pa.array(marks[text]), pa.array(first - bounds[text]), pa.array(last - first + 1),
                 pa.array(map(cut, first.tolist(), ends), pa.binary())], names=["seed", "id", "row", "start", "n", "region"])

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each region's windows, the runs that a smaller document has."""
        for batch in slices(batches, 1 << 16):
            sizes, lows = batch.column(2).value_lengths().to_numpy(), batch.column(2).flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            hit = np.concatenate([[False], lows < batch.column(0).to_numpy()[row], [False]])
            begins = np.concatenate([[True], row[1:] != row[:-1], [True]])[:len(row) + 1]
            starts, ends = np.flatnonzero(hit[1:-1] & (begins[:-1] | ~hit[:-2])), np.flatnonzero(hit[1:-1] & (begins[1:] | ~hit[2:]))
            base = batch.column(1).to_numpy()[row[starts]] - (np.cumsum(sizes) - sizes)[row[starts]]
            own = [pa.array(batch.column(i).to_numpy()[row[starts]]) for i in (0, 3)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(base + starts), pa.array(base + ends + units.length)], names=["id", "row", "start", "end"])

    sown = steps.keep(texts.mapInArrow(seeds, "seed long, id long"), "seeds")
    # Written on its own, so that the shuffle files of the two steps never lie side by side.
    shared = steps.keep(sown.groupBy("seed").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("seed"), "common-seeds")
    wanted = steps.keep(sown.join(shared.hint("shuffle_hash"), "seed").groupBy("id").agg(F.collect_list("seed").alias("seeds")), "shared-seeds")
    steps.drop("seeds", "common-seeds")
    again = steps.keep(texts.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("again")), "repeated-ids")
    found = texts.join(wanted.join(again, "id", "left"), "id").mapInArrow(around, "seed long, id long, row long, start long, n long, region binary")
    found = steps.keep(found, "regions")
    steps.drop("shared-seeds")
    distinct = steps.keep(found.groupBy("seed", "n", "region").agg(F.min("id").alias("low")), "distinct-regions")
    # From here on a region is known by its seed and a hash, which is cheaper made again than stored.
    mark = F.xxhash64("region").alias("mark")
    total = distinct.count()
    # Stored, so that Spark knows its size: mostly a few rows, which it broadcasts, and the regions stay where they are.
    common = steps.keep(distinct.groupBy("seed").agg(F.count("*").alias("many")).where(F.col("many") > group).select("seed"), "crowded-seeds")
    known = distinct.select("*", mark)

    def meet(of: pa.Table) -> pa.Table:
        lows = find(of["region"].to_pylist(), of["low"].to_numpy())
        return pa.table({"seed": of["seed"], "mark": of["mark"], "lows": pa.array(lows, pa.list_(pa.int64()))})

    some = known.join(common, "seed", "left_anti").select("seed", "mark", "low", "region", F.pmod(F.xxhash64("seed"), F.lit(total // group + 1)).alias("task"))
    met = some.groupBy("task").applyInArrow(meet, "seed long, mark long, lows array<long>")
    each = known.join(common, "seed", "left_semi").select("seed", "mark", "low", F.posexplode(F.transform(F.sequence(F.lit(0), F.col("n").cast("int") - 1), lambda i: units.window(F.col("region"), i))).alias("i", "window"))
    least = each.groupBy("seed", "window").agg(F.min("low").alias("least"))
    single = (each.drop("low").join(least, ["seed", "window"]).groupBy("seed", "mark").agg(F.array_sort(F.collect_list(F.struct("i", "least"))).alias("lows"))
              .select("seed", "mark", F.col("lows.least").alias("lows")))
    lows = steps.keep(met.union(single), "window-origins")
    steps.drop("distinct-regions", "crowded-seeds")
    placed = found.select("seed", mark, "id", "row", "start").join(lows, ["seed", "mark"]).select("id", "start", "lows", "row")
    spans = placed.mapInArrow(overlaps, "id long, row long, start long, end long").select("id", "row", F.struct("start", "end").alias("span"))
    spans = steps.keep(spans.groupBy("id", "row").agg(F.array_sort(F.collect_list("span")).alias("spans")), "repeated-spans")
    steps.drop("regions", "window-origins")
    return spans


def with_spans(docs: DataFrame, spans: DataFrame, id: str, text: str) -> DataFrame:
    """`docs` with a last column, the row's spans from `repeated_spans`."""
    spans = spans.toDF("-id", "-row", "-spans")
    own = (F.col(f"`{id}`") == F.col("`-id`")) & ((F.col("`-row`") == 0) | (F.col("`-row`") == F.crc32(text)))
    return docs.join(spans, own, "left").drop("-id", "-row")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans, with those that meet or overlap as one."""
    out: list[tuple[int, int]] = []
    for s in spans or ():
        if out and s["start"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], s["end"])
        else:
            out.append((s["start"], s["end"]))
    return out


def kept_parts(n: int, removed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of `n` units."""
    return [(a, b) for a, b in zip([0, *[e for _, e in removed]], [*[s for s, _ in removed], n]) if a < b]
