"""Profile, history and earnings queries against their SQL statements."""

from __future__ import annotations

import pytest

from talentframe.plans import history as H
from talentframe.plans import profiles as P
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (P.job_history_job, P.JOB_HISTORY_SQL),
    (P.person_skills_job, P.PERSON_SKILLS_SQL),
    (P.skill_distribution_job, P.SKILL_DISTRIBUTION_SQL),
    (P.cluster_skill_counts_job, P.CLUSTER_SKILL_COUNTS_SQL),
    (P.position_requirements_job, P.POSITION_REQUIREMENTS_SQL),
    (P.category_holders_job, P.CATEGORY_HOLDERS_SQL),
    (P.category_holders_years_job, P.CATEGORY_HOLDERS_YEARS_SQL),
    (H.earnings_changes_job, H.EARNINGS_CHANGES_SQL),
    (H.earnings_increased_job, H.EARNINGS_INCREASED_SQL),
    (H.earnings_decreased_job, H.EARNINGS_DECREASED_SQL),
    (H.earnings_change_ratio_job, H.EARNINGS_CHANGE_RATIO_SQL),
    (H.average_earnings_change_job, H.AVERAGE_EARNINGS_CHANGE_SQL),
    (H.average_earnings_change_in_group_job, H.AVERAGE_EARNINGS_CHANGE_IN_GROUP_SQL),
    (H.earnings_change_by_group_job, H.EARNINGS_CHANGE_BY_GROUP_SQL),
    (H.unemployed_people_job, H.UNEMPLOYED_PEOPLE_SQL),
    (H.vacant_positions_job, H.VACANT_POSITIONS_SQL),
    (H.unemployed_former_holders_job, H.UNEMPLOYED_FORMER_HOLDERS_SQL),
    (H.unemployed_former_holders_all_job, H.UNEMPLOYED_FORMER_HOLDERS_ALL_SQL),
    (H.skill_supply_demand_job, H.SKILL_SUPPLY_DEMAND_SQL),
    (H.occupation_rollup_headcount_job, H.OCCUPATION_ROLLUP_HEADCOUNT_SQL),
    (H.leaf_occupations_job, H.LEAF_OCCUPATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), sql, duck_connection(root))
