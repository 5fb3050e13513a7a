"""The linked append to all tables, on rows made up for the tests."""

from __future__ import annotations

from talentframe.sources import append
from talentframe.sources.schemas import SCHEMAS
from talentframe.sources.tables import Tables


def test_tables_come_after_their_parents():
    order = append.parents_first()
    assert sorted(order) == sorted(SCHEMAS) and order.index("company") < order.index("job_position") < order.index("works")


def test_rejected_rows_take_their_descendants_along(spark, scratch):
    industry = lambda ind_id, parent, title="t": (ind_id, title, "sector", None, parent)
    position = lambda code, comp: (code, "t", None, 10, "wage", None, comp)
    stored = {"gics": [industry(1, None)], "company": [("C1", None, None)], "job_position": [position("X1", "C1")]}
    batch = {
        # 3 hangs from 2, which is new; 5 and 6 form a loop; 8 hangs from 7, whose title is too long.
        "gics": [industry(1, None), industry(2, 1), industry(3, 2), industry(3, 2), industry(4, None), industry(5, 6), industry(6, 5), industry(7, 1, "t" * 51), industry(8, 7)],
        "company": [("C2", None, None), ("C3", "1", None), ("C3", "2", None), (None, None, None)],
        "job_position": [position("X2", "C2"), position("X3", "C3"), position("X4", None)],
        "industry_company": [(3, "C2"), (8, "C2"), (4, "C3")],
        "person": [("P1", "Ann", None, None, None), ("P2", None, None, None, None)],
        "works": [("P1", "X2", None, None, None), ("P1", "X3", None, None, None), ("P2", "X1", None, None, None), ("P1", "X1", None, None, None)],
        "has_skill": [("P1", None), ("P1", None), ("P2", None), (None, None)],
        "core_skill": [("J", "CC", "f")],
    }
    paths = {name: f"{scratch}/{name}" for name in SCHEMAS}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(stored.get(name, []), schema).coalesce(1).write.parquet(paths[name])
    new = Tables(spark, {name: spark.createDataFrame(batch.get(name, []), schema) for name, schema in SCHEMAS.items()})
    got = {r[0]: tuple(r)[1:] for r in append.append_batch(new, paths, f"{scratch}/rejects").collect()}
    #                         appended, column, stored_key, repeated_key, orphan
    want = {"gics": (3, 1, 1, 0, 3), "company": (1, 1, 0, 2, 0), "job_position": (2, 0, 0, 0, 1), "industry_company": (1, 0, 0, 0, 2),
            "person": (1, 1, 0, 0, 0), "works": (2, 0, 0, 0, 2), "has_skill": (3, 0, 0, 0, 1), "core_skill": (0, 0, 0, 0, 1)}
    assert got == {name: want.get(name, (0,) * 5) for name in SCHEMAS}
    assert sorted(r[0] for r in spark.read.parquet(paths["gics"]).collect()) == [1, 2, 3, 4]
    assert spark.read.parquet(f"{scratch}/rejects/*").count() == sum(sum(w[1:]) for w in want.values())
