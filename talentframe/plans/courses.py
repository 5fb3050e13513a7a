"""Course planning: what an occupation needs, which courses come before a
course, and what they cost in the sections on offer.

The catalogues of courses, prerequisites and work functions have a fixed size;
sections grow and are reduced to one price per course before anything else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.operators.hierarchy import reachable
from talentframe.plans.lookups import (
    MOST_HELD_POSITION_SQL, MOST_SKILLED_PERSON_SQL, most_held_position, most_skilled_person, top_key,
)
from talentframe.plans.matching import gap_courses_covering_all
from talentframe.sources.tables import Tables


def category_core_skills(t: Tables, job_cate: str) -> DataFrame:
    """The work functions that an occupation needs. Those of its parent and
    child occupations are not added; codes that name no function are absent."""
    needed = t.core_skill.where(F.col("job_cate") == F.lit(job_cate))
    return (t.skill_category.join(needed, ["cc_code", "func_code"], "left_semi")
            .select("work_function", "cc_code", "func_code"))


def _prerequisites(t: Tables) -> DataFrame:
    """(source, target): a course and one that must be taken before it."""
    courses = t.course.select(F.col("c_code").alias("required_code"))
    return (t.prerequisite.join(courses, "required_code", "left_semi")
            .select(F.col("c_code").alias("source"), F.col("required_code").alias("target")))


def section_prices(t: Tables) -> DataFrame:
    """(c_code, price): the lowest price of a course's sections, where one has a price."""
    return t.section.where(F.col("price").isNotNull()).groupBy("c_code").agg(F.min("price").alias("price"))


def prerequisite_closure(t: Tables, c_code: str) -> DataFrame:
    """Every course that must be taken before the given one, at any depth, with
    the fewest links that lead to it. Loops never list the course itself."""
    start = t.spark.range(1).select(F.lit(c_code).alias("node"))
    found = reachable(start, _prerequisites(t)).where(F.col("depth") > 0)
    return (found.select(F.col("node").alias("c_code"), "depth").join(t.course, "c_code")
            .select("c_code", "title", "depth"))


def course_path_costs(t: Tables) -> DataFrame:
    """For every course, how many others must come before it, the lowest price of
    taking them all, and how many of them have no price."""
    paths = reachable(t.course.select(F.col("c_code").alias("node")), _prerequisites(t))
    priced = paths.join(section_prices(t), F.col("node") == F.col("c_code"), "left").select("start", "price")
    totals = priced.groupBy(F.col("start").alias("c_code")).agg(
        (F.count(F.lit(1)) - 1).alias("prerequisites"), F.sum("price").alias("total_price"),
        F.count_if(F.col("price").isNull()).alias("unpriced"))
    return t.course.select("c_code").join(totals, "c_code")


def cheapest_gap_course_by_section(t: Tables, pos_code: str, per_id: str) -> DataFrame:
    """The courses that alone teach all that a person lacks for a position, by the
    lowest price of their sections, cheapest first and unpriced last. Courses at
    one price share a rank. The ranking sees the course catalogue at most."""
    fit = gap_courses_covering_all(t, pos_code, per_id)
    rank = F.rank().over(Window.orderBy(F.col("price").asc_nulls_last()))
    return (fit.join(section_prices(t), "c_code", "left")
            .select("c_code", "title", "price", F.when(F.col("price").isNotNull(), rank).cast("long").alias("price_rank"))
            .orderBy(F.col("price").asc_nulls_last(), "c_code"))


_NEEDIEST_OCCUPATION_SQL = """(SELECT job_cate FROM core_skill WHERE job_cate IS NOT NULL
  GROUP BY job_cate ORDER BY count(*) DESC, job_cate LIMIT 1)"""

CATEGORY_CORE_SKILLS_SQL = f"""SELECT work_function, cc_code, func_code FROM skill_category s WHERE EXISTS (
  SELECT 1 FROM core_skill c WHERE c.cc_code = s.cc_code AND c.func_code = s.func_code AND c.job_cate = {_NEEDIEST_OCCUPATION_SQL})"""

_LINK_CTE = "link AS (SELECT DISTINCT c_code, required_code FROM prerequisite WHERE required_code IN (SELECT c_code FROM course))"

# No shortest chain has more links than there are courses on the longest one; 40 is beyond it.
PREREQUISITE_CLOSURE_SQL = f"""WITH RECURSIVE {_LINK_CTE},
first AS (SELECT c_code FROM prerequisite WHERE c_code IS NOT NULL AND required_code <> 'none' GROUP BY c_code ORDER BY count(*) DESC, c_code LIMIT 1),
walk AS (SELECT c_code, 0 AS depth FROM first
  UNION SELECT l.required_code, w.depth + 1 FROM walk w JOIN link l ON l.c_code = w.c_code WHERE w.depth < 40)
SELECT w.c_code, c.title, w.depth FROM (SELECT c_code, min(depth) AS depth FROM walk GROUP BY c_code) w
JOIN course c ON c.c_code = w.c_code WHERE w.depth > 0"""

COURSE_PATH_COSTS_SQL = f"""WITH RECURSIVE {_LINK_CTE},
walk AS (SELECT DISTINCT c_code AS start, c_code AS node FROM course
  UNION SELECT w.start, l.required_code FROM walk w JOIN link l ON l.c_code = w.node),
cost AS (SELECT c_code, min(price) AS price FROM section GROUP BY c_code),
total AS (SELECT w.start, count(*) - 1 AS prerequisites, CAST(sum(k.price) AS BIGINT) AS total_price,
    count(*) - count(k.price) AS unpriced
  FROM walk w LEFT JOIN cost k ON k.c_code = w.node GROUP BY w.start)
SELECT c.c_code, prerequisites, total_price, unpriced FROM course c JOIN total ON start = c.c_code"""

CHEAPEST_GAP_COURSE_BY_SECTION_SQL = f"""WITH gap AS (
  SELECT ks_code FROM requires WHERE ks_code IS NOT NULL AND pos_code = {MOST_HELD_POSITION_SQL}
  EXCEPT SELECT ks_code FROM has_skill WHERE per_id = {MOST_SKILLED_PERSON_SQL}),
fit AS (SELECT c_code, title, (SELECT min(price) FROM section s WHERE s.c_code = c.c_code) AS price FROM course c
  WHERE (SELECT count(*) FROM gap) > 0
    AND NOT EXISTS (SELECT ks_code FROM gap EXCEPT SELECT ks_code FROM teaches t WHERE t.c_code = c.c_code))
SELECT c_code, title, price, CASE WHEN price IS NOT NULL THEN 1 + (SELECT count(*) FROM fit g WHERE g.price < f.price) END AS price_rank
FROM fit f ORDER BY price NULLS LAST, c_code"""


# ------------------------------------------------------------------ jobs

def category_core_skills_job(spark: SparkSession, path: str, job_cate: str | None = None) -> DataFrame:
    """Without an occupation, that with the most core skills."""
    t = Tables.read(spark, path)
    return category_core_skills(t, job_cate if job_cate is not None else top_key(t.core_skill, "job_cate"))


def prerequisite_closure_job(spark: SparkSession, path: str, c_code: str | None = None) -> DataFrame:
    """Without a course, that with the most direct prerequisites."""
    t = Tables.read(spark, path)
    real = t.prerequisite.where(F.col("required_code") != "none")
    return prerequisite_closure(t, c_code if c_code is not None else top_key(real, "c_code"))


def course_path_costs_job(spark: SparkSession, path: str) -> DataFrame:
    return course_path_costs(Tables.read(spark, path))


def cheapest_gap_course_by_section_job(spark: SparkSession, path: str, pos_code: str | None = None,
                                       per_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return cheapest_gap_course_by_section(t, pos_code if pos_code is not None else most_held_position(t),
                                          per_id if per_id is not None else most_skilled_person(t))
