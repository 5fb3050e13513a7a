"""Employer, pay and industry queries against their SQL statements."""

from __future__ import annotations

import pytest

from talentframe.plans import employers as E
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (E.annual_pay_job, E.ANNUAL_PAY_TABLE_SQL),
    (E.company_average_pay_job, E.COMPANY_AVERAGE_PAY_SQL),
    (E.company_average_pay_per_position_job, E.COMPANY_AVERAGE_PAY_PER_POSITION_SQL),
    (E.industry_pay_stats_job, E.INDUSTRY_PAY_STATS_SQL),
    (E.industry_pay_stats_per_position_job, E.INDUSTRY_PAY_STATS_PER_POSITION_SQL),
    (E.occupation_pay_stats_job, E.OCCUPATION_PAY_STATS_SQL),
    (E.industry_rollup_pay_job, E.INDUSTRY_ROLLUP_PAY_SQL),
    (E.company_workers_job, E.COMPANY_WORKERS_SQL),
    (E.company_workers_current_job, E.COMPANY_WORKERS_CURRENT_SQL),
    (E.salaried_staff_job, E.SALARIED_STAFF_SQL),
    (E.salaried_staff_current_job, E.SALARIED_STAFF_CURRENT_SQL),
    (E.largest_employer_job, E.LARGEST_EMPLOYER_SQL),
    (E.largest_employer_current_job, E.LARGEST_EMPLOYER_CURRENT_SQL),
    (E.largest_industry_job, E.LARGEST_INDUSTRY_SQL),
    (E.largest_industry_current_job, E.LARGEST_INDUSTRY_CURRENT_SQL),
    (E.largest_industry_group_job, E.LARGEST_INDUSTRY_GROUP_SQL),
    (E.largest_industry_group_current_job, E.LARGEST_INDUSTRY_GROUP_CURRENT_SQL),
    (E.industry_job_distribution_job, E.INDUSTRY_JOB_DISTRIBUTION_SQL),
    (E.industry_job_distribution_current_job, E.INDUSTRY_JOB_DISTRIBUTION_CURRENT_SQL),
    (E.company_profile_job, E.COMPANY_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), sql, duck_connection(root))
