"""Vector search, vector groups, resharding and mixing against brute force.
All vectors and sizes here are made up for the tests."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talentframe.llm import mixing, nearest, reshard, vector_groups
from talentframe.llm.common import Steps
from talentframe.llm.components import components


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    r = np.random.default_rng(1)
    centres = r.normal(size=(6, 16))
    near = [(c + r.normal(size=16) * 0.06).tolist() for c in centres for _ in range(25)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, near[0], near[0], [None] + [1.0] * 15]
    return [(i, v, None if i % 40 == 9 else i % 2) for i, v in enumerate(near + odd)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")


def usable(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("block", [8192, 20])
def test_top_k_is_exact(table, vectors, block):
    x = {i: np.floor(np.array(v) * 64) for i, v, _ in vectors if usable(v)}
    want = {(q, n, i, int(-s)) for q in x if q % 20 == 0 for n, (s, i) in enumerate(sorted((-(x[q] @ x[i]), i) for i in x if i != q)[:20], 1)}
    assert {tuple(r) for r in nearest.exact_top_k(table, F.col("vec_id") % 20 == 0, block=block).collect()} == want


@pytest.mark.parametrize("block", [4096, 7])
def test_vector_groups_find_all_links(table, vectors, block):
    x = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in vectors if usable(v) and any(v) and label is not None}
    group, links = {i: i for i, _, _ in vectors}, dict.fromkeys((i for i, _, _ in vectors), 0)
    for a, b in itertools.combinations(sorted(x), 2):
        if x[a][1] == x[b][1] and x[a][0] @ x[b][0] >= 0.98:
            links[a], links[b], (low, high) = links[a] + 1, links[b] + 1, sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.vec_id: r for r in vector_groups.linked_groups(table, block=block).collect()}
    assert sum(links.values()) > 100 and got.keys() == links.keys()
    assert all(got[i].n_links <= n for i, n in links.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(links.values())
    assert sum(got[i].component_id == g for i, g in group.items()) >= 0.95 * len(group)


def test_vectors_that_share_an_id(spark):
    r = np.random.default_rng(3)
    rows = [(i // 3 if i < 30 else i, r.normal(size=8).tolist(), 1) for i in range(90)]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>, label int")
    x = [(i, np.floor(np.array(v) * 64)) for i, v, _ in rows]
    best = lambda q: sorted({i: -max(int(a @ b) for p, a in x if p == q for j, b in x if j == i) for i, _ in x if i != q}.items(), key=lambda s: (s[1], s[0]))[:20]
    want = {(q, n, i, -s) for q in {i for i, _ in x if i % 20 == 0} for n, (i, s) in enumerate(best(q), 1)}
    assert {tuple(r) for r in nearest.exact_top_k(table, F.col("vec_id") % 20 == 0).collect()} == want
    groups = vector_groups.linked_groups(table).collect()
    assert len(groups) == 93 and len(set(groups)) == len({i for i, _ in x})


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long"), Steps(spark)).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}


def test_cheapest_transfers_may_take_back():
    assert sum(n for (i, j), n in reshard.cheapest_transfers([30, 0, 12], [14, 14, 14]).items() if i != j) == 16
    # The first choice, 0 to 0, has to yield to source 1, which can go nowhere else cheaply.
    cost = {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 9}
    flow = reshard.cheapest_transfers([5, 5], [5, 5], cost)
    assert sum(cost[k] * n for k, n in flow.items()) == 5


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(300)) + 8).alias("size"),
                                    F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 4).cast("int").alias("old_shard"))
    steps = Steps(spark)
    placed = steps.keep(reshard.reshard(rows, 6, steps), "placed")
    by = placed.groupBy("shard").agg(F.sum("size").alias("n"), F.count("*").alias("rows"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(by) == 6 and max(r.n for r in by) - min(r.n for r in by) < 900
    assert all(r.rows == r.slots == r.last + 1 for r in by)
    written = reshard.rewrite_affected(rows.withColumn("text", F.lit("t")), placed, str(tmp_path / "new")).count()
    assert written == 6 and spark.read.parquet(str(tmp_path / "new")).count() == 5000


def test_documents_are_written_to_their_new_shards(spark, scratch, monkeypatch):
    texts = [(None if i % 50 == 0 else i - i % 7 % 2, None if i == 3 else f"t{i} " * (i % 90)) for i in range(3000)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    paths, plain = [], reshard.fresh_dir
    monkeypatch.setattr(reshard, "fresh_dir", lambda *a: paths.append(plain(*a)) or paths[-1])
    got = reshard.document_shards(spark, scratch, 4, 6).collect()
    crc = lambda t: zlib.crc32((t or "").encode())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(t or "") + 8, crc(t)) for i, t in texts)
    assert Counter((r.doc_id, crc(r.text), r.shard) for r in spark.read.parquet(*paths).collect()) == Counter((r.doc_id, r.text_crc32, r.shard) for r in got)
    by = {s: [r for r in got if r.shard == s] for s in range(6)}
    sizes = [sum(r.size for r in rows) for rows in by.values()]
    assert max(sizes) - min(sizes) < 1500 and all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by.values())


def test_shards_that_keep_their_documents_are_not_rewritten(spark, scratch):
    rows = spark.createDataFrame([(i, 10, i % 3) for i in range(300)] + [(300 + i, 10, 0) for i in range(40)], "doc_id long, size long, old_shard int")
    placed = reshard.place(rows, 3, Steps(spark)).withColumn("shard", F.when(F.col("old_shard") == 2, 2).otherwise(F.least("shard", F.lit(1))))
    assert {r.shard for r in reshard.rewrite_affected(rows, placed, f"{scratch}/new").collect()} == {0, 1}
    new = spark.read.parquet(f"{scratch}/new")
    assert new.count() == 240 and new.exceptAll(placed.select(new.columns)).count() == 0


def test_targets_and_quotas_add_up():
    assert mixing.targets([10, 100, 0], [5, 2, 1]) == [30.0, 80.0, 0.0]
    assert mixing.targets([], []) == []
    blocks = np.array([40, 7, 0, 1])
    quotas = mixing.split_quotas(blocks, 5, np.random.default_rng(1))
    assert (quotas.sum(0) == blocks).all() and np.ptp(quotas.sum(1)) <= 1


def test_rows_without_an_id_are_mixed_and_equal_rows_count_once(spark):
    rows = [(None, f"none {i}", "a") for i in range(5)] + [(1, "same row", "a")] * 4 + [(2, "one text", "a"), (2, "another one", "a"), (3, "last", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(str, once.collect())) == sorted(map(str, docs.distinct().collect()))
    # The only source gives each of its rows once.
    mixed = mixing.mix(docs, Steps(spark), shards=2, blocks=8)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
