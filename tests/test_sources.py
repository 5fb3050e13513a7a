"""Audits, loading, merging and streaming of the workforce tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from talentframe.sources import validate
from talentframe.sources.schemas import SCHEMAS, TABLE_NAMES
from talentframe.sources.tables import Tables
from talentframe.streaming import works_stream
from tests.compare import  normalized, spark_rows


def test_audits_find_planted_defects(spark):
    # Made-up rows: a repeated key, an orphan reference, a NULL reference,
    # a name over 30 characters and a price with four digits.
    person = spark.createDataFrame(
        [("P1", "Ann", None, None, None), ("P1", "Ann", None, None, None),
         ("P2", "x" * 31, None, None, None)], SCHEMAS["person"])
    has_skill = spark.createDataFrame([("P9", "K1"), (None, "K1")], SCHEMAS["has_skill"])
    course = spark.createDataFrame([("C1", "t", None, "Active", 1000)], SCHEMAS["course"])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in TABLE_NAMES}
    t = Tables(spark, {**empty, "person": person, "has_skill": has_skill, "course": course})
    dups = spark_rows(validate.duplicate_keys(t))
    assert dups == [("person", "P1", 2)]
    orphans = sorted(spark_rows(validate.orphan_rows(t)))
    assert orphans == [("has_skill", "ks_code", "K1", 2), ("has_skill", "per_id", "P9", 1)]
    rules = sorted(spark_rows(validate.column_violations(t)))
    assert ("person", "name", "length", 1) in rules and ("course", "price", "digits", 1) in rules
    assert ("has_skill", "per_id", "not_null", 1) not in rules


def _made_up_works(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["works"])


def test_headcount_follows_closing_and_reopening(spark, data_root, scratch):
    d, ts = dt.date, dt.datetime
    pos = spark.createDataFrame([("X1", "t", None, 10, "wage", None, "C1"),
                                 ("X2", "t", None, 10, "wage", None, "C2")], SCHEMAS["job_position"])
    # Made-up records in three files: two people start at C1, one closes
    # (recorded late, in the last file), one moves to C2 and the late
    # re-recording of an older version must not reopen anything.
    files = [
        [("P1", "X1", d(2020, 1, 1), None, ts(2020, 1, 1)), ("P2", "X1", d(2020, 1, 1), None, ts(2020, 1, 1))],
        [("P2", "X1", d(2020, 1, 1), d(2021, 1, 1), ts(2021, 1, 1)), ("P2", "X2", d(2021, 2, 1), None, ts(2021, 2, 1))],
        [("P1", "X1", d(2020, 1, 1), d(2022, 1, 1), ts(2022, 1, 1)), ("P2", "X1", d(2020, 1, 1), None, ts(2020, 1, 1))],
    ]
    landing = f"{scratch}/landing"
    for i, rows in enumerate(files):
        _made_up_works(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    for progress in ("progress", "progress", "lost-progress"):
        works_stream.merge_stream(spark, landing, f"{scratch}/spells", f"{scratch}/{progress}", pattern="*.parquet")
        assert sorted(spark_rows(works_stream.headcount(spark, f"{scratch}/spells", pos))) == [("C2", 1)]


def _people(table) -> list[str]:
    return sorted(r["per_id"] for r in table.select("per_id").collect())


def test_stream_jobs_read_tables_of_several_files_and_empty_ones(spark, data_root, scratch):
    # Only the file's content: the data folder may be read-only.
    os.mkdir(f"{scratch}/split")
    shutil.copyfile(f"{data_root}/sf0.001/job_position.parquet", f"{scratch}/split/job_position.parquet")
    works = Tables.read(spark, f"{data_root}/sf0.001").works
    works.repartition(3).write.parquet(f"{scratch}/split/works.parquet")
    for job in (works_stream.works_stream_merge_job, works_stream.company_headcount_stream_job):
        assert normalized(spark_rows(job(spark, f"{scratch}/split"))) == normalized(spark_rows(job(spark, f"{data_root}/sf0.001")))
    works.limit(0).write.parquet(f"{scratch}/none/works.parquet")
    assert works_stream.works_stream_merge_job(spark, f"{scratch}/none").count() == 0
