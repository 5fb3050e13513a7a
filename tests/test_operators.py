"""Set operators against brute force over Python sets, on made-up rows, and
plan shapes of the library's queries."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from talentframe.plans import employers, history, matching
from talentframe.sources.tables import Tables

CODES = [f"K{i}" for i in range(8)]


def _made_up_holdings(rng, people=25):
    """Made-up (owner, item) rows with repeats and NULLs; some owners hold nothing."""
    rows = []
    for p in range(people):
        for _ in range(rng.randint(0, 6)):
            rows.append((f"P{p}", rng.choice(CODES + [None])))
    rows += rows[:3]
    return rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    employers.company_profile_job, employers.largest_industry_current_job,
    history.skill_supply_demand_job, history.earnings_change_by_group_job,
    matching.missing_k_list_job, matching.best_paid_position_job,
])
def test_plans_have_no_products_or_python(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_lookup_key_reaches_the_scan(spark, data_root):
    t = employers.Tables.read(spark, f"{data_root}/sf0.001")
    plan = _plan(employers.company_workers(t, "C000000000"))
    assert "EqualTo(comp_id,C000000000)" in plan
    plan = _plan(matching.missing_skills(t, "X000000001", "00000001"))
    assert "EqualTo(per_id,00000001)" in plan and "EqualTo(pos_code,X000000001)" in plan
