"""Skill gaps and matching for one person or one position: what a person
lacks for a job, which courses close the gap, who qualifies for a job and
who nearly does.

Required skills of a position and held skills of a person are the distinct
non-null codes of their `requires` / `has_skill` rows, compared exactly, so
repeated rows never change an answer. An unknown person holds nothing and an
unknown position requires nothing. For a lookup both sides are tiny, so the
set differences below are broadcast anti- and semi-joins over one scan of
the large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.functions.pay import annual_pay
from talentframe.operators.covers import course_catalogue, smallest_covers, spread_members
from talentframe.operators.extremes import extreme_rows
from talentframe.operators.numbering import numbered
from talentframe.plans.lookups import (
    ANNUAL_PAY_SQL, MOST_HELD_POSITION_SQL, MOST_SKILLED_PERSON_SQL, most_held_position,
    most_skilled_person,
)
from talentframe.session import fresh_dir
from talentframe.sources.tables import Tables


def required_skills(t: Tables, pos_code: str) -> DataFrame:
    """(ks_code): distinct non-null skills the position requires."""
    return (t.requires.where((F.col("pos_code") == F.lit(pos_code)) & F.col("ks_code").isNotNull())
            .select("ks_code").distinct())


def held_skills(t: Tables, per_id: str) -> DataFrame:
    """(ks_code): distinct non-null skills the person holds."""
    return (t.has_skill.where((F.col("per_id") == F.lit(per_id)) & F.col("ks_code").isNotNull())
            .select("ks_code").distinct())


def skill_gap(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    """(ks_code): required skills of the position the person does not hold."""
    return required_skills(t, pos_code).join(held_skills(t, per_id), "ks_code", "left_anti")


def _gap_course_codes(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    return t.teaches.join(skill_gap(t, pos_code, per_id), "ks_code", "left_semi").select("c_code").distinct()


def missing_skills(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    """Skills the position requires that the person lacks, with title and
    description."""
    return (skill_gap(t, pos_code, per_id).join(t.knowledge_skill, "ks_code")
            .select("ks_code", "title", "description"))


def gap_courses(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    """Courses teaching at least one missing skill, expired ones included;
    `gap_courses_covering_all` asks each course to teach all of them."""
    return (t.course.join(_gap_course_codes(t, pos_code, per_id), "c_code", "left_semi")
            .select("c_code", "title"))


def gap_courses_covering_all(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    """Courses that alone teach every missing skill; no rows for an empty gap."""
    gap = skill_gap(t, pos_code, per_id)
    size = gap.select(F.count(F.lit(1))).scalar()
    covering = (t.teaches.join(gap, "ks_code", "left_semi").groupBy("c_code")
                .agg(F.count_distinct("ks_code").alias("_n")).where(F.col("_n") == size))
    return t.course.join(covering, "c_code", "left_semi").select("c_code", "title")


def cheapest_gap_course(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    """Courses teaching at least one missing skill at the lowest list price,
    ties kept; a NULL price never wins."""
    candidates = (t.course.join(_gap_course_codes(t, pos_code, per_id), "c_code", "left_semi")
                  .select("c_code", "title", "price"))
    return extreme_rows(candidates, "price", largest=False)


def qualified_positions(t: Tables, per_id: str) -> DataFrame:
    """Position rows whose every required skill the person holds (a position
    requiring nothing admits everyone): one broadcast anti-join of the
    requirements against the person's skills, then an anti-join of positions
    against those with a lacking skill."""
    lacking = (t.requires.where(F.col("ks_code").isNotNull()).select("pos_code", "ks_code")
               .join(held_skills(t, per_id), "ks_code", "left_anti").select("pos_code"))
    return t.job_position.join(lacking, "pos_code", "left_anti")


def best_paid_position(t: Tables, per_id: str) -> DataFrame:
    """Every position, qualified or not, whose raw pay rate equals the top raw
    rate among the positions the person qualifies for (hourly and yearly rates
    compared as raw numbers). `best_paid_qualified_position` compares annual
    pay and keeps qualified positions only."""
    top = qualified_positions(t, per_id).select(F.max("pay_rate")).scalar()
    return t.job_position.where(F.col("pay_rate") == top).select("pos_code", "pay_rate")


def best_paid_qualified_position(t: Tables, per_id: str) -> DataFrame:
    """The qualified positions with the highest annual pay, ties kept."""
    paid = (qualified_positions(t, per_id)
            .select("pos_code", "pay_rate", annual_pay().alias("annual_pay"))
            .where(F.col("annual_pay").isNotNull()))
    return extreme_rows(paid, "annual_pay")


def _misses(t: Tables, pos_code: str) -> DataFrame:
    """(per_id, name, misses) for every person row: required skills not held."""
    req = required_skills(t, pos_code)
    size = req.select(F.count(F.lit(1))).scalar()
    matches = (t.has_skill.where(F.col("per_id").isNotNull()).select("per_id", "ks_code")
               .join(req, "ks_code", "left_semi").distinct()
               .groupBy("per_id").agg(F.count(F.lit(1)).alias("_m")))
    return (t.person.select("per_id", "name", "email").join(matches, "per_id", "left")
            .withColumn("misses", (size - F.coalesce("_m", F.lit(0))).cast("bigint")).drop("_m"))


def qualified_people(t: Tables, pos_code: str) -> DataFrame:
    """Names and emails of the people holding every required skill; everyone
    when the position requires nothing or is unknown."""
    return _misses(t, pos_code).where(F.col("misses") == 0).select("name", "email")


def missing_k_list(t: Tables, pos_code: str, k: int = 3) -> DataFrame:
    """People lacking 1 to k required skills, with their number of misses;
    people holding no skills miss them all."""
    return (_misses(t, pos_code).where(F.col("misses").between(1, k))
            .select("per_id", "name", "misses"))


def closest_candidates(t: Tables, pos_code: str) -> DataFrame:
    """People with the smallest non-zero number of misses, ties kept."""
    return extreme_rows(_misses(t, pos_code).where(F.col("misses") >= 1), "misses",
                        largest=False).select("per_id", "name", "misses")


def missing_skill_counts(t: Tables, pos_code: str, k: int = 3) -> DataFrame:
    """Per required skill, how many nearly qualified people (1 to k misses)
    lack it, ascending. Counted as near people minus near holders, so no
    people-by-skills product is formed."""
    req = required_skills(t, pos_code)
    near = _misses(t, pos_code).where(F.col("misses").between(1, k)).select("per_id")
    n_near = near.select(F.count(F.lit(1))).scalar()
    holding = (t.has_skill.select("per_id", "ks_code").join(req, "ks_code", "left_semi")
               .join(near, "per_id", "left_semi").distinct()
               .groupBy("ks_code").agg(F.count(F.lit(1)).alias("_h")))
    return (req.join(holding, "ks_code", "left")
            .select("ks_code", (n_near - F.coalesce("_h", F.lit(0))).cast("bigint").alias("lacking_ks_code"))
            .where(F.col("lacking_ks_code") > 0).orderBy("lacking_ks_code"))


def course_sets(t: Tables, pos_code: str, per_id: str, store: str | None = None) -> DataFrame:
    """Smallest sets of two or three courses that together teach every skill
    the person lacks for the position, cheapest first.

    No rows when the gap is empty, when one course closes it, or when three
    cannot. Codes ascend within a row; the cost is NULL if any price is. When
    `store` is given, the candidate sets are written there first, with set ids
    1, 2, 3 and so on by size and member codes, and the result is read back from
    that table.
    """
    target = skill_gap(t, pos_code, per_id).agg(F.array_sort(F.collect_set("ks_code")).alias("target"))
    covers = smallest_covers(target.withColumn("_t", F.lit(1)), ["_t"],
                             course_catalogue(t.teaches, t.course))
    sets = covers.where(F.col("size") >= 2).select("size", "members", "total_cost")
    if store is not None:
        numbered(sets, "set_id", "size", "members").write.mode("errorifexists").parquet(store)
        sets = t.spark.read.parquet(store)
    return (spread_members(sets, []).orderBy(F.col("total_cost").asc_nulls_last()))


_LOOKUP_CTE = f"""req AS (SELECT DISTINCT ks_code FROM requires WHERE pos_code = {MOST_HELD_POSITION_SQL} AND ks_code IS NOT NULL),
held AS (SELECT DISTINCT ks_code FROM has_skill WHERE per_id = {MOST_SKILLED_PERSON_SQL} AND ks_code IS NOT NULL),
gap AS (SELECT ks_code FROM req EXCEPT SELECT ks_code FROM held),
gap_course AS (SELECT c.c_code, c.title, c.price FROM course c
               WHERE c.c_code IN (SELECT t.c_code FROM teaches t JOIN gap g ON g.ks_code = t.ks_code))"""

MISSING_SKILLS_SQL = f"""WITH {_LOOKUP_CTE}
SELECT k.ks_code, k.title, k.description FROM gap JOIN knowledge_skill k ON k.ks_code = gap.ks_code"""

GAP_COURSES_SQL = f"WITH {_LOOKUP_CTE}\nSELECT c_code, title FROM gap_course"

GAP_COURSES_COVERING_ALL_SQL = f"""WITH {_LOOKUP_CTE}
SELECT c.c_code, c.title FROM course c WHERE (SELECT count(*) FROM gap) > 0
AND NOT EXISTS (SELECT ks_code FROM gap EXCEPT SELECT ks_code FROM teaches t WHERE t.c_code = c.c_code)"""

CHEAPEST_GAP_COURSE_SQL = f"""WITH {_LOOKUP_CTE}
SELECT c_code, title, price FROM gap_course WHERE price = (SELECT min(price) FROM gap_course)"""

_QUALIFIED_CTE = f"""held AS (SELECT DISTINCT ks_code FROM has_skill WHERE per_id = {MOST_SKILLED_PERSON_SQL} AND ks_code IS NOT NULL),
qual AS (SELECT p.* FROM job_position p WHERE NOT EXISTS (
  SELECT r.ks_code FROM requires r WHERE r.pos_code = p.pos_code AND r.ks_code IS NOT NULL
  EXCEPT SELECT ks_code FROM held))"""

BEST_PAID_POSITION_SQL = f"""WITH {_QUALIFIED_CTE}
SELECT pos_code, pay_rate FROM job_position WHERE pay_rate = (SELECT max(pay_rate) FROM qual)"""

BEST_PAID_QUALIFIED_POSITION_SQL = f"""WITH {_QUALIFIED_CTE},
paid AS (SELECT pos_code, pay_rate, {ANNUAL_PAY_SQL} AS annual_pay FROM qual)
SELECT * FROM paid WHERE annual_pay = (SELECT max(annual_pay) FROM paid)"""

_MISSES_CTE = f"""req AS (SELECT DISTINCT ks_code FROM requires WHERE pos_code = {MOST_HELD_POSITION_SQL} AND ks_code IS NOT NULL),
m AS (SELECT pe.per_id, pe.name, pe.email, (SELECT count(*) FROM (
        SELECT ks_code FROM req EXCEPT SELECT ks_code FROM has_skill h WHERE h.per_id = pe.per_id)) AS misses
      FROM person pe)"""

QUALIFIED_PEOPLE_SQL = f"WITH {_MISSES_CTE}\nSELECT name, email FROM m WHERE misses = 0"

MISSING_K_LIST_SQL = f"WITH {_MISSES_CTE}\nSELECT per_id, name, misses FROM m WHERE misses BETWEEN 1 AND 3"

CLOSEST_CANDIDATES_SQL = f"""WITH {_MISSES_CTE}
SELECT per_id, name, misses FROM m WHERE misses >= 1 AND misses = (SELECT min(misses) FROM m WHERE misses >= 1)"""

MISSING_SKILL_COUNTS_SQL = f"""WITH {_MISSES_CTE},
near AS (SELECT per_id FROM m WHERE misses BETWEEN 1 AND 3)
SELECT r.ks_code, count(*) AS lacking_ks_code FROM req r, near n
WHERE NOT EXISTS (SELECT 1 FROM has_skill h WHERE h.per_id = n.per_id AND h.ks_code = r.ks_code)
GROUP BY r.ks_code ORDER BY lacking_ks_code"""

COURSE_SETS_SQL = f"""WITH {_LOOKUP_CTE},
n AS (SELECT count(*) AS n FROM gap),
ct AS (SELECT t.c_code, t.ks_code FROM teaches t JOIN course c ON c.c_code = t.c_code
       WHERE t.ks_code IN (SELECT ks_code FROM gap)),
cand AS (SELECT DISTINCT c.c_code, c.price FROM course c JOIN ct ON ct.c_code = c.c_code),
one AS (SELECT a.c_code FROM cand a
        WHERE (SELECT count(DISTINCT ks_code) FROM ct WHERE ct.c_code = a.c_code) = (SELECT n FROM n)),
two AS (SELECT a.c_code AS c1, b.c_code AS c2, CAST(a.price + b.price AS BIGINT) AS cost
        FROM cand a JOIN cand b ON a.c_code < b.c_code
        WHERE (SELECT count(DISTINCT ks_code) FROM ct WHERE ct.c_code IN (a.c_code, b.c_code)) = (SELECT n FROM n)),
three AS (SELECT a.c_code AS c1, b.c_code AS c2, c.c_code AS c3, CAST(a.price + b.price + c.price AS BIGINT) AS cost
          FROM cand a JOIN cand b ON a.c_code < b.c_code JOIN cand c ON b.c_code < c.c_code
          WHERE (SELECT count(DISTINCT ks_code) FROM ct
                 WHERE ct.c_code IN (a.c_code, b.c_code, c.c_code)) = (SELECT n FROM n))
SELECT * FROM (
  SELECT c1 AS c_code1, c2 AS c_code2, CAST(NULL AS VARCHAR) AS c_code3, cost AS total_cost FROM two
  WHERE (SELECT n FROM n) > 0 AND NOT EXISTS (SELECT 1 FROM one)
  UNION ALL
  SELECT c1, c2, c3, cost FROM three
  WHERE (SELECT n FROM n) > 0 AND NOT EXISTS (SELECT 1 FROM one) AND NOT EXISTS (SELECT 1 FROM two))
ORDER BY total_cost NULLS LAST"""


# ------------------------------------------------------------------ jobs

def _pair(t: Tables, pos_code: str | None, per_id: str | None) -> tuple[str, str]:
    return (pos_code if pos_code is not None else most_held_position(t),
            per_id if per_id is not None else most_skilled_person(t))


def missing_skills_job(spark: SparkSession, path: str, pos_code: str | None = None,
                       per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return missing_skills(t, *_pair(t, pos_code, per_id))


def gap_courses_job(spark: SparkSession, path: str, pos_code: str | None = None,
                    per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return gap_courses(t, *_pair(t, pos_code, per_id))


def gap_courses_covering_all_job(spark: SparkSession, path: str, pos_code: str | None = None,
                                 per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return gap_courses_covering_all(t, *_pair(t, pos_code, per_id))


def cheapest_gap_course_job(spark: SparkSession, path: str, pos_code: str | None = None,
                            per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return cheapest_gap_course(t, *_pair(t, pos_code, per_id))


def best_paid_position_job(spark: SparkSession, path: str, per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return best_paid_position(t, per_id if per_id is not None else most_skilled_person(t))


def best_paid_qualified_position_job(spark: SparkSession, path: str,
                                     per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return best_paid_qualified_position(t, per_id if per_id is not None else most_skilled_person(t))


def qualified_people_job(spark: SparkSession, path: str, pos_code: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return qualified_people(t, pos_code if pos_code is not None else most_held_position(t))


def missing_k_list_job(spark: SparkSession, path: str, pos_code: str | None = None,
                       k: int = 3) -> DataFrame:
    t = Tables.read(spark, path)
    return missing_k_list(t, pos_code if pos_code is not None else most_held_position(t), k)


def closest_candidates_job(spark: SparkSession, path: str, pos_code: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return closest_candidates(t, pos_code if pos_code is not None else most_held_position(t))


def missing_skill_counts_job(spark: SparkSession, path: str, pos_code: str | None = None,
                             k: int = 3) -> DataFrame:
    t = Tables.read(spark, path)
    return missing_skill_counts(t, pos_code if pos_code is not None else most_held_position(t), k)


def course_sets_job(spark: SparkSession, path: str, pos_code: str | None = None,
                    per_id: str | None = None, store: str | None = None) -> DataFrame:
    """Course sets for one gap; candidate sets are stored under `store`, or a
    new folder under the checkpoint root when none is given."""
    t = Tables.read(spark, path)
    return course_sets(t, *_pair(t, pos_code, per_id),
                       store=store if store is not None else fresh_dir(spark, "course-sets"))
