"""More rows make more tasks: how the rows of large tables meet in joins."""

from __future__ import annotations

import re

import pytest

from talentframe import session
from talentframe.plans import employers
from talentframe.sources import append
from talentframe.sources.tables import Tables


@pytest.mark.parametrize("query", [employers.largest_industry_current, employers.largest_industry_group_current])
def test_many_positions_are_not_sent_to_every_task(spark, data_root, monkeypatch, query):
    monkeypatch.setattr(session, "FEW", 0)
    plan = query(Tables.read(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[pos_code", plan)


@pytest.mark.parametrize("usual,rows,tasks", [(8, 10, 9), (8, 5_000_000, 25), (200, 10, 199), (200, 300_000_000, 199), (8, 300_000_000, 200), (8, 3_200_000_000, 1000)])
def test_rows_are_handed_out_unsorted_while_tasks_stay_small(spark, monkeypatch, usual, rows, tasks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    try:
        plan = session.deal(spark.range(3), rows, "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(rf"hashpartitioning\(id#\d+L, {tasks}\)", plan)


def test_rows_of_a_batch_are_shuffled_once(spark, data_root):
    people = Tables.read(spark, f"{data_root}/sf0.001").person
    plan = append.check_rows(people, people, "person")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(per_id", plan)) == 2 and not re.search(r"hashpartitioning\([^)]*email", plan)
