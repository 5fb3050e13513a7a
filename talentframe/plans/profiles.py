"""Profiles of one person, position or occupation: job history, skills held,
skills required and the holders of an occupation's positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.operators.spells import spells
from talentframe.plans.lookups import (
    LARGEST_OCCUPATION_SQL, MOST_HELD_POSITION_SQL, MOST_SKILLED_PERSON_SQL, SPELLS_CTE,
    largest_occupation, most_held_position, most_skilled_person,
)
from talentframe.sources.tables import Tables


def job_history(t: Tables, per_id: str) -> DataFrame:
    """Every position the person holds or held, with its title; no rows for
    an id that is not a person. The person filter reaches the works scan."""
    who = t.person.where(F.col("per_id") == F.lit(per_id)).select("per_id")
    mine = spells(t.works.where(F.col("per_id") == F.lit(per_id))).join(who, "per_id", "left_semi")
    return mine.join(t.job_position.select("pos_code", "title"), "pos_code").select("pos_code", "title")


JOB_HISTORY_SQL = f"""
WITH {SPELLS_CTE}
SELECT s.pos_code, p.title FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
JOIN person pe ON pe.per_id = s.per_id WHERE s.per_id = {MOST_SKILLED_PERSON_SQL}"""


def _holdings(t: Tables, per_id: str) -> DataFrame:
    return (t.has_skill.where(F.col("per_id") == F.lit(per_id)).select("ks_code")
            .join(t.knowledge_skill, "ks_code"))


def person_skills(t: Tables, per_id: str) -> DataFrame:
    """The person's skills with title, code and level; repeated holdings repeat."""
    return _holdings(t, per_id).select("title", "ks_code", "experience")


PERSON_SKILLS_SQL = f"""
SELECT k.title, k.ks_code, k.experience FROM has_skill h JOIN knowledge_skill k ON k.ks_code = h.ks_code
WHERE h.per_id = {MOST_SKILLED_PERSON_SQL}"""


def skill_distribution(t: Tables, per_id: str) -> DataFrame:
    """Holdings per (career cluster, skill title), repeats and every experience
    level counted; `cluster_skill_counts` counts distinct skills per cluster."""
    return (_holdings(t, per_id).groupBy("cc_code", "title")
            .agg(F.count(F.lit(1)).alias("skill_count"))
            .select("skill_count", "cc_code", "title"))


SKILL_DISTRIBUTION_SQL = f"""
SELECT count(*) AS skill_count, k.cc_code, k.title FROM has_skill h
JOIN knowledge_skill k ON k.ks_code = h.ks_code WHERE h.per_id = {MOST_SKILLED_PERSON_SQL}
GROUP BY k.cc_code, k.title"""


def cluster_skill_counts(t: Tables, per_id: str) -> DataFrame:
    """Distinct skills the person holds per career cluster."""
    held = (t.has_skill.where(F.col("per_id") == F.lit(per_id)).select("ks_code").distinct()
            .join(t.knowledge_skill.select("ks_code", "cc_code"), "ks_code"))
    return held.groupBy("cc_code").agg(F.count(F.lit(1)).alias("skill_count")).select("skill_count", "cc_code")


CLUSTER_SKILL_COUNTS_SQL = f"""
SELECT count(DISTINCT k.ks_code) AS skill_count, k.cc_code FROM has_skill h
JOIN knowledge_skill k ON k.ks_code = h.ks_code WHERE h.per_id = {MOST_SKILLED_PERSON_SQL}
GROUP BY k.cc_code"""


def position_requirements(t: Tables, pos_code: str) -> DataFrame:
    """Skills the position requires, with titles; repeated rows repeat."""
    return (t.requires.where(F.col("pos_code") == F.lit(pos_code)).select("ks_code")
            .join(t.knowledge_skill.select("ks_code", "title"), "ks_code").select("title", "ks_code"))


POSITION_REQUIREMENTS_SQL = f"""
SELECT k.title, k.ks_code FROM requires r JOIN knowledge_skill k ON k.ks_code = r.ks_code
WHERE r.pos_code = {MOST_HELD_POSITION_SQL}"""


def _category_spells(t: Tables, job_cate: str) -> DataFrame:
    pos = t.job_position.where(F.col("job_cate") == F.lit(job_cate)).select("pos_code", "title")
    return (spells(t.works, pos_codes=pos).join(pos, "pos_code")
            .join(t.person.select("per_id", "name"), "per_id"))


def category_holders(t: Tables, job_cate: str) -> DataFrame:
    """Everyone who holds or held a position in exactly this occupation (its
    descendants are not searched), with dates; `category_holders_years`
    gives calendar years instead."""
    return _category_spells(t, job_cate).select("per_id", "name", "title", "start_date", "end_date")


CATEGORY_HOLDERS_SQL = f"""
WITH {SPELLS_CTE}
SELECT s.per_id, pe.name, p.title, s.start_date, s.end_date FROM spells s
JOIN job_position p ON p.pos_code = s.pos_code JOIN person pe ON pe.per_id = s.per_id
WHERE p.job_cate = {LARGEST_OCCUPATION_SQL}"""


def category_holders_years(t: Tables, job_cate: str) -> DataFrame:
    """As `category_holders`, with start and end years (NULL while current)."""
    return _category_spells(t, job_cate).select(
        "per_id", "name", "title", F.year("start_date").alias("start_year"),
        F.year("end_date").alias("end_year"))


CATEGORY_HOLDERS_YEARS_SQL = f"""
WITH {SPELLS_CTE}
SELECT s.per_id, pe.name, p.title, CAST(year(s.start_date) AS INT) AS start_year,
       CAST(year(s.end_date) AS INT) AS end_year FROM spells s
JOIN job_position p ON p.pos_code = s.pos_code JOIN person pe ON pe.per_id = s.per_id
WHERE p.job_cate = {LARGEST_OCCUPATION_SQL}"""


# ------------------------------------------------------------------ jobs

def job_history_job(spark: SparkSession, path: str, per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return job_history(t, per_id if per_id is not None else most_skilled_person(t))


def person_skills_job(spark: SparkSession, path: str, per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return person_skills(t, per_id if per_id is not None else most_skilled_person(t))


def skill_distribution_job(spark: SparkSession, path: str, per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return skill_distribution(t, per_id if per_id is not None else most_skilled_person(t))


def cluster_skill_counts_job(spark: SparkSession, path: str, per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return cluster_skill_counts(t, per_id if per_id is not None else most_skilled_person(t))


def position_requirements_job(spark: SparkSession, path: str,
                              pos_code: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return position_requirements(t, pos_code if pos_code is not None else most_held_position(t))


def category_holders_job(spark: SparkSession, path: str, job_cate: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return category_holders(t, job_cate if job_cate is not None else largest_occupation(t))


def category_holders_years_job(spark: SparkSession, path: str,
                               job_cate: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return category_holders_years(t, job_cate if job_cate is not None else largest_occupation(t))
