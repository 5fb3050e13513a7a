"""Default keys for the single-entity lookups, and SQL fragments shared by the
SQL statements that state the same results as the queries.

A lookup such as "the workers of company X" needs a key. When a job is run
without one, it looks up a representative entity chosen from the data by a
fixed rule (the busiest company, the person holding the most skills, ...), so
that a run over any table set gives a non-trivial, reproducible answer. Each
rule exists twice: as a one-value Spark aggregate and as SQL text, so the
SQL statements choose the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentframe.functions.pay import group_id
from talentframe.sources.tables import Tables


def top_key(df: DataFrame, key: str):
    """The most frequent non-null `key`, ties broken by the smallest value."""
    row = (df.where(F.col(key).isNotNull()).groupBy(key).count()
           .orderBy(F.col("count").desc(), F.col(key).asc()).select(key).first())
    return None if row is None else row[0]


def busiest_company(t: Tables) -> str | None:
    """The company row with the most positions."""
    pos = t.job_position.select("comp_id").join(t.company.select("comp_id"), "comp_id", "left_semi")
    return top_key(pos, "comp_id")


def most_skilled_person(t: Tables) -> str | None:
    """The person row with the most skill-holding rows."""
    held = t.has_skill.select("per_id").join(t.person.select("per_id"), "per_id", "left_semi")
    return top_key(held, "per_id")


def most_held_position(t: Tables) -> str | None:
    """The position row with the most employment records."""
    recs = (t.works.where(F.col("per_id").isNotNull()).select("pos_code")
            .join(t.job_position.select("pos_code"), "pos_code", "left_semi"))
    return top_key(recs, "pos_code")


def largest_occupation(t: Tables) -> str | None:
    """The occupation code carried by the most positions."""
    return top_key(t.job_position.select("job_cate"), "job_cate")


def common_industry_code(t: Tables) -> str | None:
    """The most common industry code text among companies."""
    return top_key(t.company.select("ind_id"), "ind_id")


def common_group_id(t: Tables) -> int | None:
    """The most common numeric industry-group id among companies."""
    return top_key(t.company.select(group_id().alias("gid")), "gid")


# ---- SQL fragments (DuckDB dialect) shared by the SQL statements ----

SPELLS_CTE = """spells AS (
  SELECT per_id, pos_code, start_date, end_date, recorded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY per_id, pos_code
      ORDER BY recorded_at DESC NULLS LAST, end_date DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
    FROM works WHERE per_id IS NOT NULL AND pos_code IS NOT NULL)
  WHERE rn = 1)"""

ANNUAL_PAY_SQL = ("CASE WHEN pay_type = 'wage' THEN CAST(pay_rate AS BIGINT) * 1920 "
                  "WHEN pay_type = 'salary' THEN CAST(pay_rate AS BIGINT) END")

GROUP_ID_SQL = ("CASE WHEN regexp_full_match(regexp_replace(ind_id, '^[ \\t]+|[ \\t]+$', '', 'g'), "
                "'[0-9]{1,8}') THEN CAST(regexp_replace(ind_id, '^[ \\t]+|[ \\t]+$', '', 'g') AS BIGINT) END")

BUSIEST_COMPANY_SQL = """(SELECT p.comp_id FROM job_position p JOIN company c ON c.comp_id = p.comp_id
  GROUP BY p.comp_id ORDER BY count(*) DESC, p.comp_id LIMIT 1)"""

MOST_SKILLED_PERSON_SQL = """(SELECT h.per_id FROM has_skill h JOIN person p ON p.per_id = h.per_id
  GROUP BY h.per_id ORDER BY count(*) DESC, h.per_id LIMIT 1)"""

MOST_HELD_POSITION_SQL = """(SELECT w.pos_code FROM works w JOIN job_position p ON p.pos_code = w.pos_code
  WHERE w.per_id IS NOT NULL GROUP BY w.pos_code ORDER BY count(*) DESC, w.pos_code LIMIT 1)"""

LARGEST_OCCUPATION_SQL = """(SELECT job_cate FROM job_position WHERE job_cate IS NOT NULL
  GROUP BY job_cate ORDER BY count(*) DESC, job_cate LIMIT 1)"""

COMMON_INDUSTRY_CODE_SQL = """(SELECT ind_id FROM company WHERE ind_id IS NOT NULL
  GROUP BY ind_id ORDER BY count(*) DESC, ind_id LIMIT 1)"""

COMMON_GROUP_ID_SQL = f"""(SELECT gid FROM (SELECT {GROUP_ID_SQL} AS gid FROM company)
  WHERE gid IS NOT NULL GROUP BY gid ORDER BY count(*) DESC, gid LIMIT 1)"""
