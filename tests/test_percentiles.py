"""Approximate pay percentiles against exact nearest-rank percentiles."""

from __future__ import annotations

import math

import pytest

from talentframe.plans import employers


def _nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(p * len(ordered))) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_within_five_percent(spark, data_root, folder):
    t = employers.Tables.read(spark, f"{data_root}/{folder}")
    pays = {}
    for r in employers.annual_pay_table(t).where("job_cate IS NOT NULL").collect():
        pays.setdefault(r["job_cate"], []).append(r["annual_pay"])
    got = {r["job_cate"]: r for r in employers.pay_percentiles_by_occupation(t).collect()}
    assert set(got) == set(pays)
    for cate, values in pays.items():
        row = got[cate]
        assert row["positions"] == len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            exact = _nearest_rank(values, p)
            assert abs(row[col] - exact) <= 0.05 * abs(exact), (cate, col, row[col], exact)
