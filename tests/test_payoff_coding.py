"""Vacancies that a course opens, against SQL that tries every person with every
vacancy, and suggested occupations, against the codes held back."""

from __future__ import annotations

import pytest

from talentframe.plans import coding as C
from talentframe.sources.schemas import SCHEMAS
from talentframe.sources.tables import Tables
from tests.compare import duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_codes_held_back(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck_connection(root)
    leaf = {r[0] for r in con.execute("SELECT job_cate FROM job_category WHERE job_cate NOT IN (SELECT parent_cate FROM job_category WHERE parent_cate IS NOT NULL)").fetchall()}
    stored = con.execute("SELECT pos_code, job_cate FROM job_position").fetchall()
    want = {p for p, c in stored if c not in leaf or p[-1] in "0123"}
    rows = C.occupation_coding_job(spark, root).collect()
    got = {r.pos_code: r.suggested_cate for r in rows}
    assert len(rows) == len(want) and set(got) == want and set(got.values()) <= leaf
    judged = [got[p] == c for p, c in stored if p in got and c in leaf]
    assert sum(judged) > 0.97 * len(judged) > 0


def test_positions_that_say_nothing_get_the_commonest_occupation(spark):
    # Made-up positions: two bakers and a smith teach; the others have an unknown word, no title, a skill only.
    jobs = [("A", "Baker", "1"), ("B", "Night baker", "1"), ("C", "Smith", "2"), ("D0", "Smith", "1"), ("E", "xyz", None), ("F", None, "9"), ("G", "  ", "top")]
    t = Tables(spark, {
        "job_position": spark.createDataFrame([(p, title, None, None, None, c, None) for p, title, c in jobs], SCHEMAS["job_position"]),
        "job_category": spark.createDataFrame([(c, None, None, None, None, up) for c, up in (("1", "top"), ("2", "top"), ("3", "top"), ("top", None))], SCHEMAS["job_category"]),
        "requires": spark.createDataFrame([("C", "forge", None), ("G", "forge", None), ("G", None, None)], SCHEMAS["requires"])})
    assert dict(C.occupation_coding(t).collect()) == {"D0": "2", "E": "1", "F": "1", "G": "2"}
