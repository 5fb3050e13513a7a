"""Skill-gap and matching lookups against their SQL statements."""

from __future__ import annotations

import pytest

from talentframe.plans import matching as M
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (M.missing_skills_job, M.MISSING_SKILLS_SQL),
    (M.gap_courses_job, M.GAP_COURSES_SQL),
    (M.gap_courses_covering_all_job, M.GAP_COURSES_COVERING_ALL_SQL),
    (M.cheapest_gap_course_job, M.CHEAPEST_GAP_COURSE_SQL),
    (M.best_paid_position_job, M.BEST_PAID_POSITION_SQL),
    (M.best_paid_qualified_position_job, M.BEST_PAID_QUALIFIED_POSITION_SQL),
    (M.qualified_people_job, M.QUALIFIED_PEOPLE_SQL),
    (M.missing_k_list_job, M.MISSING_K_LIST_SQL),
    (M.closest_candidates_job, M.CLOSEST_CANDIDATES_SQL),
    (M.missing_skill_counts_job, M.MISSING_SKILL_COUNTS_SQL),
    (M.course_sets_job, M.COURSE_SETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), sql, duck_connection(root))
