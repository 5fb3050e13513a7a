"""Appending one linked batch to all stored tables at once.

New rows may refer to each other: a position to its new company, an industry to
its new parent. So the tables are checked from parents to children, and a table
that refers to itself from its roots down. A row that is turned away takes all
that depends on it along."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentframe.session import TASK_ROWS, deal, materialize
from talentframe.sources.schemas import ALL_KEYS, LIMITS, NOT_NULL, REFERENCES, SCHEMAS
from talentframe.sources.tables import Tables
from talentframe.sources.validate import too_long

REASONS = ("column", "stored_key", "repeated_key", "orphan")


def parents_first() -> list[str]:
    """All tables, each after those that it refers to."""
    order: list[str] = []
    while len(order) < len(SCHEMAS):
        order += [name for name in SCHEMAS if name not in order
                  and all(parent in (name, *order) for child, _, parent, _ in REFERENCES if child == name)]
    return order


def _any(conditions: list[F.Column]) -> F.Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _all_set(columns: tuple[str, ...]) -> F.Column:
    return ~_any([F.col(c).isNull() for c in columns])


def check_rows(rows: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """The rows of a batch for table `name` with the first `reason` that speaks
    against each by itself: 'column' (NULL, too long or too many digits),
    'stored_key' or 'repeated_key' (a different row of the batch has its key).
    Exact repeats count once where the table has a key."""
    columns, key = SCHEMAS[name].names, ALL_KEYS.get(name)
    rows, taken, shared = rows.select(*columns), F.lit(False), F.lit(False)
    if key:
        # Dealt out by key once: equal rows, those that share a key and the stored key all meet there.
        many = rows.count()
        rows = deal(rows, many, *key) if many > TASK_ROWS else rows.repartition(*key)
        rows = rows.distinct().withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        rows = rows.join(stored.select(*key).distinct().withColumn("_stored", F.lit(True)), list(key), "left")
        taken, shared = F.col("_stored").isNotNull(), _all_set(key) & (F.col("_same") > 1)
    broken = _any([F.col(c).isNull() for c in NOT_NULL.get(name, ())] + [F.coalesce(too_long(c, n), F.lit(False)) for c, n in LIMITS.get(name, {}).items()])
    return rows.select(*columns, F.when(broken, "column").when(taken, "stored_key").when(shared, "repeated_key").alias("reason"))


def grown_from(rows: DataFrame, roots: DataFrame, key: str, parent: str) -> DataFrame:
    """(key) of the `rows` that hang from `roots` (key) or from no parent at all, by
    any number of rows between. Rows in a loop hang from nothing. One round for
    each level of the tree."""
    found = [materialize(rows.where(F.col(parent).isNull()).select(key), "tree-roots")]
    level = roots.select(key).unionByName(found[0])
    while True:
        level = rows.join(level.select(F.col(key).alias(parent)).distinct(), parent, "left_semi").select(key)
        level = materialize(level, "tree-level")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(level)


def append_batch(batch: Tables, stored: dict[str, str], rejects: str) -> DataFrame:
    """Appends the sound rows of `batch` to the tables at the paths `stored`, a
    Parquet folder for each table. Returns a row for each table: how many rows were
    appended, and how many rejected for each reason. Besides those of
    `check_rows`, that is 'orphan': a non-null reference matches neither a stored
    nor an accepted row.

    All tables are checked before the first is written. Then the rejected rows go
    to a new folder under `rejects`, as (table, reason, row), and the others to
    their tables; stored rows never change. After a stop, running the batch again
    appends what is missing."""
    spark = batch.spark
    before = {name: spark.read.schema(SCHEMAS[name]).parquet(path) for name, path in stored.items()}
    checked: dict[str, DataFrame] = {}
    for name in parents_first():
        rows = check_rows(batch.get(name), before[name], name)
        columns, orphan, own = rows.columns, [], None
        for i, (_, here, parent, there) in enumerate(r for r in REFERENCES if r[0] == name):
            if parent == name:
                own = here[0], there[0]
                continue
            known = before[parent].select(*there).unionByName(checked[parent].where("reason is null").select(*there)).distinct()
            rows = rows.join(known.select(*[F.col(b).alias(a) for a, b in zip(here, there)], F.lit(True).alias(f"_known{i}")), list(here), "left")
            orphan.append(_all_set(here) & F.col(f"_known{i}").isNull())
        rows = rows.select(*columns[:-1], F.coalesce("reason", F.when(_any(orphan), "orphan")).alias("reason"))
        checked[name] = materialize(rows, f"checked-{name}")
        if own:
            parent, key = own
            found = grown_from(checked[name].where("reason is null").select(key, parent), before[name], key, parent)
            rows = checked[name].join(found.withColumn("_found", F.lit(True)), key, "left")
            rows = rows.select(*columns[:-1], F.coalesce("reason", F.when(F.col("_found").isNull(), "orphan")).alias("reason"))
            checked[name] = materialize(rows, f"checked-{name}")
    rejected = [df.where("reason is not null").select(F.lit(name).alias("table"), "reason", F.to_json(F.struct(*df.columns[:-1])).alias("row"))
                for name, df in checked.items()]
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{rejects}/{uuid.uuid4().hex}")
    counts = [df.agg(F.count_if(F.col("reason").isNull()).alias("appended"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
              .select(F.lit(name).alias("table"), "*") for name, df in checked.items()]
    summary = materialize(reduce(DataFrame.unionByName, counts), "append-summary")
    for name, df in checked.items():
        df.where("reason is null").select(*SCHEMAS[name].names).write.mode("append").parquet(stored[name])
    return summary.select("table", "appended", *[F.coalesce(r, F.lit(0)).cast("bigint").alias(r) for r in REASONS])
