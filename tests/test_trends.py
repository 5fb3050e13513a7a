"""Pay of women and men and revised headcounts against their SQL statements, and
employers' scores against a solved system of equations."""

from __future__ import annotations

import numpy as np
import pytest

from talentframe.plans import trends as T
from talentframe.plans.lookups import SPELLS_CTE
from talentframe.sources.schemas import SCHEMAS
from talentframe.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (T.gender_pay_gap_job, T.GENDER_PAY_GAP_SQL),
    (T.headcount_revisions_job, T.HEADCOUNT_REVISIONS_SQL),
]

MOVES_SQL = f"""WITH {SPELLS_CTE},
held AS (SELECT per_id, comp_id, row_number() OVER (PARTITION BY per_id ORDER BY start_date, s.pos_code) AS i
  FROM spells s JOIN job_position p ON p.pos_code = s.pos_code WHERE start_date IS NOT NULL AND comp_id IS NOT NULL)
SELECT a.comp_id, b.comp_id, count(*) FROM held a JOIN held b ON b.per_id = a.per_id AND b.i = a.i + 1 AND b.comp_id <> a.comp_id GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), sql, duck_connection(root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_solve_their_equations(spark, data_root, folder):
    moves = duck_connection(f"{data_root}/{folder}").execute(MOVES_SQL).fetchall()
    names = sorted({c for a, b, _ in moves for c in (a, b)})
    at, n = {c: i for i, c in enumerate(names)}, len(names)
    counts = np.zeros((n, n))
    for a, b, k in moves:
        counts[at[b], at[a]] = k
    out = counts.sum(axis=0)
    passed = np.where(out > 0, counts / np.where(out > 0, out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r.comp_id: r for r in T.employer_rank_job(spark, f"{data_root}/{folder}").collect()}
    assert sorted(got) == names
    assert np.allclose([got[c].score for c in names], want, rtol=1e-9, atol=0)
    assert [(got[c].moves_in, got[c].moves_out) for c in names] == list(zip(counts.sum(axis=1), out))


def test_empty_tables(spark):
    t = Tables(spark, {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
    for query in (T.gender_pay_gap, T.headcount_revisions, T.employer_rank):
        assert query(t).collect() == []


def test_moves_stay_in_place_between_steps(spark, data_root, monkeypatch):
    plans, store = {}, T.materialize
    monkeypatch.setattr(T, "materialize", lambda df, name: plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString()) and store(df, name))
    scores = T.employer_rank_job(spark, f"{data_root}/sf0.001").collect()
    assert abs(sum(r.score for r in scores) - 1) < 1e-9
    assert "InMemoryTableScan" in plans["employer-scores"]
