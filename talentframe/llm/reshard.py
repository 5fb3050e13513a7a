"""Resharding that moves the fewest bytes.

A minimum-cost flow from the old shards' sizes to the new shards' capacities
says how many bytes go from where to where. The documents of an old shard,
dealt into blocks, are cut at those amounts; only shards that lose or gain
documents have to be written anew."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import Steps, dealt, running_totals
from talentframe.session import fresh_dir


def cheapest_transfers(sizes: list[int], capacities: list[int], cost: dict[tuple[int, int], int] | None = None) -> dict[tuple[int, int], int]:
    """Units to send from each source to each target so that all of `sizes` is
    placed within `capacities` (whose sum must suffice) at the least cost. A unit
    costs 0 from i to i and 1 elsewhere, unless `cost` says otherwise.

    Sends units along the cheapest path that has room, until all are placed. A
    path may take back units that were sent before."""
    n, m, flow, left, room = len(sizes), len(capacities), {}, list(sizes), list(capacities)
    price = lambda i, j: (cost or {}).get((i, j), int(i != j))
    while any(left):
        far = [0 if left[i] else None for i in range(n)] + [None] * m
        via, queue = [None] * (n + m), [i for i in range(n) if left[i]]
        while queue:
            at = queue.pop(0)
            steps = ([(n + j, price(at, j)) for j in range(m)] if at < n else [(i, -price(i, at - n)) for i in range(n) if flow.get((i, at - n))])
            for to, c in steps:
                if far[to] is None or far[at] + c < far[to]:
                    far[to], via[to] = far[at] + c, at
                    if to not in queue:
                        queue.append(to)
        end = min((n + j for j in range(m) if room[j]), key=lambda j: (far[j], j))
        path = [end]
        while via[path[-1]] is not None:
            path.append(via[path[-1]])
        path.reverse()
        back = [flow[(b, a - n)] for a, b in zip(path, path[1:]) if a >= n]
        sent = min(left[path[0]], room[end - n], *back)
        for a, b in zip(path, path[1:]):
            i, j, more = (a, b - n, sent) if a < n else (b, a - n, -sent)
            flow[(i, j)] = flow.get((i, j), 0) + more
        left[path[0]] -= sent
        room[end - n] -= sent
    return {k: v for k, v in flow.items() if v}


def size_power(size: str) -> Column:
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.col(size), F.lit(1)) / F.lit(1.0)))).cast("int")


def slots(placed: DataFrame, steps: Steps, id: str = "doc_id") -> DataFrame:
    """Adds `slot`, gapless from 0 within each `shard`. `placed` is read twice."""
    return running_totals(placed.withColumn("_one", F.lit(1)), steps, "slots", "shard", [id], {"_one": "slot"}).drop("_one")


def reshard(rows: DataFrame, shards: int, steps: Steps, id: str = "doc_id", size: str = "size", old: str = "old_shard") -> DataFrame:
    """The rows as `place` deals them out, with their `slot` in the new shard."""
    return slots(place(rows, shards, steps, id, size, old), steps, id)


def place(rows: DataFrame, shards: int, steps: Steps, id: str = "doc_id", size: str = "size", old: str = "old_shard") -> DataFrame:
    """Adds `shard` (0 to `shards` - 1), so that the shards' sums of `size` are near
    equal and the fewest bytes leave their `old` shard. The sizes differ by no more
    than a few of the smallest documents that a shard holds: large ones stay where
    they are. Every row needs an `id` of its own.

    The driver sees a total for each old shard and power of two of the size."""
    # Rows that are large for a shard come first in their old shard, so that the cuts fall between small ones.
    power = size_power(size)
    totals = rows.groupBy(old, power.alias("power")).agg(F.sum(size).alias("total")).collect()
    total = sum(r["total"] for r in totals)
    small = max(0, (total // (shards * 4096)).bit_length())  # sizes below this power are all alike
    power = F.greatest(power, F.lit(small))
    olds = sorted({r[old] for r in totals})
    by = {}
    for r in totals:
        key = r[old], max(r["power"], small)
        by[key] = by.get(key, 0) + r["total"]
    flows = cheapest_transfers([sum(v for (o, _), v in by.items() if o == x) for x in olds], [total // shards + (j < total % shards) for j in range(shards)],
                               {(i, j): int(x != j) for i, x in enumerate(olds) for j in range(shards)})
    cuts = []
    for i, x in enumerate(olds):
        # What stays comes first, and with it the large rows.
        to = sorted((j for a, j in flows if a == i), key=lambda j: (j != x, j)) or [x % shards]
        ends, start = list(accumulate(flows.get((i, j), 0) for j in to)), 0
        for p in sorted((p for o, p in by if o == x), reverse=True):
            cuts.append((x, p, start, ends[:-1], to))
            start += by[x, p]
    kind = dict(rows.dtypes)[old]
    cuts = rows.sparkSession.createDataFrame(cuts, f"_old {kind}, _power int, _start long, _ends array<long>, _to array<int>")
    cells = rows.withColumn("_cell", F.struct(F.col(old), power.alias("power")))
    placed = running_totals(cells, steps, "bytes", "_cell", [id], {size: "_before"})
    middle = F.col("_start") + F.col("_before") + F.col(size) / 2
    # A row for each old shard and power of two at most: a few thousand small ones.
    placed = placed.join(F.broadcast(cuts), (F.col("_cell")[old] == F.col("_old")) & (F.col("_cell.power") == F.col("_power")))
    shard = F.element_at("_to", F.size(F.filter("_ends", lambda e: e <= middle)) + 1)
    return steps.keep(placed.select(*rows.columns, shard.alias("shard")), "placed-documents")


def rewrite_affected(docs: DataFrame, placed: DataFrame, path: str, id: str = "doc_id", size: str = "size", old: str = "old_shard") -> DataFrame:
    """Writes every shard that lost or gained documents anew, to `path`/shard=N,
    and returns the shards written. The files of other shards stay as they are.

    `placed` comes from `place` or `reshard`, and `docs` has its `id`, `size` and
    `old`. Rows of an old shard and power of two of the size go to their new
    shards in stretches of one order, so the last row of each stretch tells where
    a document goes, and no text is shuffled."""
    moved = placed.where(F.col(old) != F.col("shard"))
    affected = moved.select("shard").union(moved.select(old)).distinct()
    block, h = dealt([id])
    at = F.struct(block.alias("block"), h.alias("h"), F.col(id).alias("id"))
    cell = [F.col(old).alias("_old"), size_power(size).alias("_power")]
    ends = placed.groupBy(*cell, "shard").agg(F.max(at).alias("last")).groupBy("_old", "_power").agg(F.array_sort(F.collect_list(F.struct("last", "shard"))).alias("_ends"))
    # A row for each old shard and power of two at most: a few thousand small ones.
    found = docs.drop("shard").join(F.broadcast(ends), (F.col(old) == F.col("_old")) & (size_power(size) == F.col("_power")))
    found = found.withColumn("_at", at).withColumn("shard", F.filter("_ends", lambda e: e["last"] >= F.col("_at"))[0]["shard"]).drop("_old", "_power", "_ends", "_at")
    found.join(F.broadcast(affected), "shard", "left_semi").write.partitionBy("shard").parquet(path)
    return affected


def text_size(text: str = "text") -> Column:
    """A document's size in a shard: its text in UTF-8 and 8 bytes for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def document_shards(spark: SparkSession, path: str, old_shards: int = 16, shards: int = 24) -> DataFrame:
    """Writes documents into `old_shards` shards by a hash of their id, spreads them
    over `shards` shards of near equal bytes, and lists what these hold."""
    steps = Steps(spark)
    docs = spark.read.parquet(f"{path}/documents.parquet").withColumns({
        "size": text_size(), "old_shard": F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)).cast("int"),
        # Ids may be null or repeat.
        "row": F.monotonically_increasing_id()})
    docs = steps.keep(docs, "old-shards", by="old_shard")
    placed = place(docs.select("row", "size", "old_shard"), shards, steps, "row")
    new = fresh_dir(spark, "new-shards")
    affected = rewrite_affected(docs, placed, new, "row")
    written = spark.read.schema(T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType())])).parquet(new)
    same = docs.join(F.broadcast(affected), F.col("old_shard") == F.col("shard"), "left_anti").withColumn("shard", F.col("old_shard"))
    held = written.unionByName(same).select("doc_id", "row", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "old_shard")
    return slots(steps.keep(held, "shard-contents"), steps, "row").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
