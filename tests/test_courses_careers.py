"""Course planning and careers against their SQL statements, and periods
without a job against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from talentframe.plans import careers as C
from talentframe.plans import courses as P
from talentframe.sources.schemas import SCHEMAS
from talentframe.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection, spark_rows

CASES = [
    (P.category_core_skills_job, P.CATEGORY_CORE_SKILLS_SQL),
    (P.prerequisite_closure_job, P.PREREQUISITE_CLOSURE_SQL),
    (P.course_path_costs_job, P.COURSE_PATH_COSTS_SQL),
    (P.cheapest_gap_course_by_section_job, P.CHEAPEST_GAP_COURSE_BY_SECTION_SQL),
    (C.occupation_moves_job, C.OCCUPATION_MOVES_SQL),
    (C.jobless_periods_job, C.JOBLESS_PERIODS_SQL),
    (C.company_yearly_flows_job, C.COMPANY_YEARLY_FLOWS_SQL),
    (C.occupation_similarity_job, C.OCCUPATION_SIMILARITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), sql, duck_connection(root))


def test_periods_without_a_job(spark):
    d, seen = dt.date, dt.datetime(2024, 1, 1)
    # Made-up spells: a gap and an end; jobs that touch; a long job around a short one; a job without a start.
    works = spark.createDataFrame([
        ("P1", "X1", d(2020, 1, 1), d(2020, 1, 31), seen), ("P1", "X2", d(2020, 3, 1), d(2020, 3, 31), seen),
        ("P2", "X1", d(2020, 1, 1), d(2020, 1, 31), seen), ("P2", "X2", d(2020, 2, 1), None, seen),
        ("P3", "X1", d(2020, 1, 1), d(2020, 12, 31), seen), ("P3", "X2", d(2020, 2, 1), d(2020, 2, 2), seen),
        ("P4", "X1", d(2020, 1, 1), d(2020, 1, 31), seen), ("P4", "X2", None, None, seen)], SCHEMAS["works"])
    assert sorted(spark_rows(C.jobless_periods(Tables(spark, {"works": works})))) == [
        ("P1", d(2020, 2, 1), d(2020, 2, 29), 29), ("P1", d(2020, 4, 1), None, None), ("P3", d(2021, 1, 1), None, None)]


def test_courses_that_only_loop_back(spark):
    # Made-up courses: A needs B, B needs A and itself, and C needs nothing known.
    course = spark.createDataFrame([(c, c.lower(), None, "Active", 1) for c in "ABC"], SCHEMAS["course"])
    needs = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "B"), ("C", "none")], SCHEMAS["prerequisite"])
    section = spark.createDataFrame([("A", "1", 2024, None, None, None, 10), ("A", "2", 2024, None, None, None, 7)], SCHEMAS["section"])
    t = Tables(spark, {"course": course, "prerequisite": needs, "section": section})
    assert spark_rows(P.prerequisite_closure(t, "A")) == [("B", "b", 1)]
    assert sorted(spark_rows(P.course_path_costs(t))) == [("A", 1, 7, 1), ("B", 1, 7, 1), ("C", 0, None, 1)]
