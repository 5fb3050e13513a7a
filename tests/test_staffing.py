"""Gaps of many people at once and numbered spells, against their SQL statements."""

from __future__ import annotations

import pytest

from talentframe.operators.numbering import numbered


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = spark.createDataFrame([(f"c{i * 7 % 100:02d}",) for i in range(100)] + [(None,)], "code string")
    for mixed in (rows.repartition(7), rows.orderBy("code")):
        assert [(r.code, r.id) for r in numbered(mixed, "id", "code").orderBy("id").collect()] == [
            (None, 1), *[(f"c{i:02d}", i + 2) for i in range(100)]]
    assert numbered(rows.limit(0), "id", "code").count() == 0
