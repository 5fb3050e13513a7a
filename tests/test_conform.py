"""Typed conversion of text extracts."""

from __future__ import annotations

import datetime as dt

from talentframe.sources.conform import conform


def test_converts_and_reports(spark):
    # Made-up text rows as a text extract would deliver them: a good row, a
    # padded number, an impossible date, a word in a number column.
    raw = spark.createDataFrame(
        [("P1", "X1", "2020-01-31", None, "2020-02-01 10:00:00"),
         ("P2", "X2", " 2021-05-01 ", "2021-13-40", "2021-05-02 00:00:00"),
         ("P3", "X3", "yesterday", None, None)],
        "per_id string, pos_code string, start_date string, end_date string, recorded_at string")
    typed, failures = conform(raw, "works")
    rows = {r["per_id"]: r for r in typed.collect()}
    assert rows["P1"]["start_date"] == dt.date(2020, 1, 31)
    assert rows["P2"]["start_date"] == dt.date(2021, 5, 1) and rows["P2"]["end_date"] is None
    assert sorted(tuple(r) for r in failures.collect()) == [
        ("works", "end_date", "2021-13-40", 1), ("works", "start_date", "yesterday", 1)]
    positions = spark.createDataFrame([("X1", "t", None, " 42 ", "wage", None, None),
                                       ("X2", "t", None, "lots", "wage", None, None)],
                                      "pos_code string, title string, emp_mode string, pay_rate string, "
                                      "pay_type string, job_cate string, comp_id string")
    typed, failures = conform(positions, "job_position")
    assert [r["pay_rate"] for r in typed.orderBy("pos_code").collect()] == [42, None]
    assert [tuple(r) for r in failures.collect()] == [("job_position", "pay_rate", "lots", 1)]
