"""Employers, pay and industries: who works where, what positions pay, and
which companies, industries and industry groups employ the most people.

Each query is a function of `Tables` (plus its key, for lookups) returning a
lazy DataFrame; `<query>_job(spark, path)` reads the tables under `path`
first. `<QUERY>_SQL` states the same result in SQL over tables registered
under their names; the tests run it in DuckDB as an independent check.

Two families answer related questions differently, on purpose:
- the plain queries compute what the original statements computed (spells
  ever recorded, distinct pay levels, industry titles merged);
- the `_current` and `_per_position` variants answer the stated question
  (people employed now, every position counted once, nodes kept apart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.functions.pay import annual_pay, group_id, is_priced_type
from talentframe.operators.extremes import extreme_rows
from talentframe.operators.grouping import count_distinct_by
from talentframe.operators.hierarchy import descendants
from talentframe.operators.spells import current, spells
from talentframe.plans.lookups import (
    ANNUAL_PAY_SQL, BUSIEST_COMPANY_SQL, GROUP_ID_SQL, SPELLS_CTE, busiest_company,
)
from talentframe.session import deal, join_hint
from talentframe.sources.tables import Tables


# ---------------------------------------------------------------- helpers

def priced_positions(t: Tables) -> DataFrame:
    """Positions whose pay type has a yearly scale, with `pay` (may be NULL)."""
    return (t.job_position.where(is_priced_type())
            .select("pos_code", "comp_id", "job_cate", "pay_rate", annual_pay().alias("pay")))


def spells_per_position(t: Tables) -> DataFrame:
    """(pos_code, n): spells ever recorded per position, aggregated before any
    join so that later joins carry one row per position, not per spell."""
    return spells(t.works).groupBy("pos_code").agg(F.count(F.lit(1)).alias("n"))


def spells_per_company(t: Tables) -> DataFrame:
    """(comp_id, n): spells ever recorded at each company's positions."""
    return (spells_per_position(t).join(t.job_position.select("pos_code", "comp_id"), "pos_code")
            .groupBy("comp_id").agg(F.sum("n").alias("n")))


def current_company_workers(t: Tables) -> DataFrame:
    """(comp_id, per_id) for every person with a current spell at the company."""
    return (current(spells(t.works)).select("per_id", "pos_code")
            .join(t.job_position.select("pos_code", "comp_id"), "pos_code")
            .select("comp_id", "per_id"))


def company_groups(t: Tables) -> DataFrame:
    """(comp_id, gid): each company's numeric industry-group id, where it has one."""
    return (t.company.select("comp_id", group_id().alias("gid"))
            .where(F.col("gid").isNotNull()))


def _company_positions(t: Tables, comp_id: str) -> DataFrame:
    """Positions of one company, provided the company itself exists."""
    return (t.job_position.where(F.col("comp_id") == F.lit(comp_id))
            .join(t.company.where(F.col("comp_id") == F.lit(comp_id)).select("comp_id"),
                  "comp_id", "left_semi"))


# ------------------------------------------------------------ annual pay

def annual_pay_table(t: Tables) -> DataFrame:
    """Every priced position on one yearly scale: wage x 1920, salary as is."""
    return (priced_positions(t).where(F.col("pay").isNotNull())
            .select("pos_code", "comp_id", "job_cate", F.col("pay").alias("annual_pay")))


ANNUAL_PAY_TABLE_SQL = f"""
SELECT pos_code, comp_id, job_cate, {ANNUAL_PAY_SQL} AS annual_pay FROM job_position
WHERE pay_type IN ('wage', 'salary') AND pay_rate IS NOT NULL"""


def company_average_pay(t: Tables) -> DataFrame:
    """Mean of each company's distinct annual pay levels, highest first.

    Equally paid positions of one company merge into one level, so the mean
    is over levels, not positions; `company_average_pay_per_position` counts
    every position. One shuffle: the distinct aggregate is planned as a
    partial (company, pay) dedupe followed by a per-company mean.
    """
    return (priced_positions(t).groupBy("comp_id")
            .agg(F.expr("avg(DISTINCT pay)").alias("average"))
            .orderBy(F.col("average").desc_nulls_last()))


COMPANY_AVERAGE_PAY_SQL = f"""
SELECT comp_id, CAST(avg(pay) AS DOUBLE) AS average FROM (
  SELECT DISTINCT comp_id, {ANNUAL_PAY_SQL} AS pay FROM job_position WHERE pay_type IN ('wage', 'salary'))
GROUP BY comp_id ORDER BY average DESC NULLS LAST"""


def company_average_pay_per_position(t: Tables) -> DataFrame:
    """Mean annual pay per company with every priced position counted once."""
    return (priced_positions(t).groupBy("comp_id").agg(F.avg("pay").alias("average"))
            .orderBy(F.col("average").desc_nulls_last()))


COMPANY_AVERAGE_PAY_PER_POSITION_SQL = f"""
SELECT comp_id, CAST(avg({ANNUAL_PAY_SQL}) AS DOUBLE) AS average FROM job_position
WHERE pay_type IN ('wage', 'salary') GROUP BY comp_id ORDER BY average DESC NULLS LAST"""


def _industries(t: Tables) -> DataFrame:
    return t.gics.where(F.col("hierarchy") == "industry").select("ind_id", "ind_title")


def industry_pay_stats(t: Tables) -> DataFrame:
    """Average, minimum and maximum annual pay per industry title.

    Works on distinct (company, pay level) pairs, joins every industry link
    (repeated links repeat pairs) and merges industry nodes that share a
    title. `industry_pay_stats_per_position` keeps nodes apart and counts
    positions instead of pay levels.
    """
    pairs = priced_positions(t).select("comp_id", "pay").distinct()
    return (pairs.join(t.industry_company.select("ind_id", "comp_id"), "comp_id")
            .join(_industries(t), "ind_id")
            .groupBy("ind_title")
            .agg(F.avg("pay").alias("avg_pay"), F.min("pay").alias("min_pay"),
                 F.max("pay").alias("max_pay"))
            .orderBy("ind_title"))


INDUSTRY_PAY_STATS_SQL = f"""
WITH pairs AS (SELECT DISTINCT comp_id, {ANNUAL_PAY_SQL} AS pay FROM job_position
               WHERE pay_type IN ('wage', 'salary'))
SELECT g.ind_title, CAST(avg(pay) AS DOUBLE) AS avg_pay, min(pay) AS min_pay, max(pay) AS max_pay
FROM pairs p JOIN industry_company ic ON ic.comp_id = p.comp_id
JOIN gics g ON g.ind_id = ic.ind_id WHERE g.hierarchy = 'industry'
GROUP BY g.ind_title ORDER BY g.ind_title"""


def industry_pay_stats_per_position(t: Tables) -> DataFrame:
    """Average, minimum and maximum annual pay per industry node, each linked
    position once; a company in two industries counts fully in both."""
    priced = priced_positions(t).where(F.col("pay").isNotNull()).select("pos_code", "comp_id", "pay")
    links = t.industry_company.select("ind_id", "comp_id").distinct()
    return (priced.join(links, "comp_id").join(_industries(t), "ind_id")
            .groupBy("ind_id", "ind_title")
            .agg(F.avg("pay").alias("avg_pay"), F.min("pay").alias("min_pay"),
                 F.max("pay").alias("max_pay")))


INDUSTRY_PAY_STATS_PER_POSITION_SQL = f"""
WITH priced AS (SELECT pos_code, comp_id, {ANNUAL_PAY_SQL} AS pay FROM job_position
                WHERE pay_type IN ('wage', 'salary')),
links AS (SELECT DISTINCT ind_id, comp_id FROM industry_company)
SELECT g.ind_id, g.ind_title, CAST(avg(pay) AS DOUBLE) AS avg_pay, min(pay) AS min_pay, max(pay) AS max_pay
FROM priced p JOIN links l ON l.comp_id = p.comp_id JOIN gics g ON g.ind_id = l.ind_id
WHERE g.hierarchy = 'industry' AND p.pay IS NOT NULL GROUP BY g.ind_id, g.ind_title"""


def occupation_pay_stats(t: Tables) -> DataFrame:
    """Count, mean, minimum and maximum annual pay of positions per occupation
    code as stored, known or not."""
    return (annual_pay_table(t).where(F.col("job_cate").isNotNull())
            .groupBy("job_cate")
            .agg(F.count(F.lit(1)).alias("positions"), F.avg("annual_pay").alias("avg_pay"),
                 F.min("annual_pay").alias("min_pay"), F.max("annual_pay").alias("max_pay")))


OCCUPATION_PAY_STATS_SQL = f"""
SELECT job_cate, count(*) AS positions, CAST(avg(pay) AS DOUBLE) AS avg_pay, min(pay) AS min_pay,
       max(pay) AS max_pay
FROM (SELECT job_cate, {ANNUAL_PAY_SQL} AS pay FROM job_position WHERE pay_type IN ('wage', 'salary'))
WHERE pay IS NOT NULL AND job_cate IS NOT NULL GROUP BY job_cate"""


def pay_percentiles_by_occupation(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of annual pay per occupation.

    `percentile_approx` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so no occupation's pays are ever gathered in one
    place; its rank error is at most 1/`accuracy` of the group size.
    """
    pct = F.percentile_approx("annual_pay", [0.5, 0.9], accuracy)
    return (annual_pay_table(t).where(F.col("job_cate").isNotNull())
            .groupBy("job_cate")
            .agg(F.count(F.lit(1)).alias("positions"), pct.alias("_p"))
            .select("job_cate", "positions", F.col("_p")[0].cast("double").alias("p50"),
                    F.col("_p")[1].cast("double").alias("p90")))


def industry_rollup_pay(t: Tables) -> DataFrame:
    """Mean annual pay and position count per industry node, counting every
    company linked to the node or to any node below it."""
    closure = descendants(t.gics, "ind_id", "parent_id")
    priced = annual_pay_table(t).select("pos_code", "comp_id", "annual_pay")
    linked = (priced.join(t.industry_company.select("ind_id", "comp_id").distinct(), "comp_id")
              .join(closure, F.col("ind_id") == F.col("descendant"))
              .select(F.col("ancestor").alias("ind_id"), "pos_code", "annual_pay").distinct())
    return (linked.groupBy("ind_id")
            .agg(F.count(F.lit(1)).alias("positions"), F.avg("annual_pay").alias("avg_pay")))


INDUSTRY_ROLLUP_PAY_SQL = f"""
WITH RECURSIVE closure(ancestor, descendant) AS (
  SELECT ind_id, ind_id FROM gics
  UNION
  SELECT c.ancestor, g.ind_id FROM closure c JOIN gics g ON g.parent_id = c.descendant),
priced AS (SELECT pos_code, comp_id, {ANNUAL_PAY_SQL} AS pay FROM job_position
           WHERE pay_type IN ('wage', 'salary') AND pay_rate IS NOT NULL),
linked AS (SELECT DISTINCT c.ancestor AS ind_id, p.pos_code, p.pay FROM priced p
           JOIN industry_company ic ON ic.comp_id = p.comp_id JOIN closure c ON c.descendant = ic.ind_id)
SELECT ind_id, count(*) AS positions, CAST(avg(pay) AS DOUBLE) AS avg_pay FROM linked GROUP BY ind_id"""


# ------------------------------------------------------ company lookups

def company_workers(t: Tables, comp_id: str) -> DataFrame:
    """Names of everyone who holds or held a position at the company, one row
    per spell; `company_workers_current` lists current workers once each."""
    pos = _company_positions(t, comp_id).select("pos_code")
    return (spells(t.works, pos_codes=pos).join(pos, "pos_code")
            .join(t.person.select("per_id", "name"), "per_id").select("name"))


COMPANY_WORKERS_SQL = f"""
WITH {SPELLS_CTE}
SELECT pe.name FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
JOIN person pe ON pe.per_id = s.per_id JOIN company c ON c.comp_id = p.comp_id
WHERE p.comp_id = {BUSIEST_COMPANY_SQL}"""


def company_workers_current(t: Tables, comp_id: str) -> DataFrame:
    """People with a current spell at the company, once each."""
    pos = _company_positions(t, comp_id).select("pos_code")
    workers = current(spells(t.works, pos_codes=pos)).select("per_id").distinct()
    return t.person.select("per_id", "name").join(workers, "per_id", "left_semi")


COMPANY_WORKERS_CURRENT_SQL = f"""
WITH {SPELLS_CTE}
SELECT pe.per_id, pe.name FROM person pe WHERE pe.per_id IN (
  SELECT s.per_id FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
  JOIN company c ON c.comp_id = p.comp_id
  WHERE s.end_date IS NULL AND p.comp_id = {BUSIEST_COMPANY_SQL})"""


def salaried_staff(t: Tables, comp_id: str) -> DataFrame:
    """Distinct (name, pay type, rate) of the company's salaried spells, past
    and current, highest rate first. Two people sharing a name and a rate
    give one row; `salaried_staff_current` keeps people apart."""
    pos = _company_positions(t, comp_id).where(F.col("pay_type") == "salary")
    return (spells(t.works, pos_codes=pos.select("pos_code"))
            .join(pos.select("pos_code", "pay_type", "pay_rate"), "pos_code")
            .join(t.person.select("per_id", "name"), "per_id")
            .select("name", "pay_type", "pay_rate").distinct()
            .orderBy(F.col("pay_rate").desc_nulls_last()))


SALARIED_STAFF_SQL = f"""
WITH {SPELLS_CTE}
SELECT DISTINCT pe.name, p.pay_type, p.pay_rate FROM spells s
JOIN job_position p ON p.pos_code = s.pos_code JOIN person pe ON pe.per_id = s.per_id
JOIN company c ON c.comp_id = p.comp_id
WHERE p.pay_type = 'salary' AND p.comp_id = {BUSIEST_COMPANY_SQL}
ORDER BY p.pay_rate DESC NULLS LAST"""


def salaried_staff_current(t: Tables, comp_id: str) -> DataFrame:
    """Current salaried workers of the company, one row per person and rate."""
    pos = _company_positions(t, comp_id).where(F.col("pay_type") == "salary")
    return (current(spells(t.works, pos_codes=pos.select("pos_code")))
            .join(pos.select("pos_code", "pay_type", "pay_rate"), "pos_code")
            .join(t.person.select("per_id", "name"), "per_id")
            .select("per_id", "name", "pay_type", "pay_rate").distinct()
            .orderBy(F.col("pay_rate").desc_nulls_last()))


SALARIED_STAFF_CURRENT_SQL = f"""
WITH {SPELLS_CTE}
SELECT DISTINCT pe.per_id, pe.name, p.pay_type, p.pay_rate FROM spells s
JOIN job_position p ON p.pos_code = s.pos_code JOIN person pe ON pe.per_id = s.per_id
JOIN company c ON c.comp_id = p.comp_id
WHERE s.end_date IS NULL AND p.pay_type = 'salary' AND p.comp_id = {BUSIEST_COMPANY_SQL}
ORDER BY p.pay_rate DESC NULLS LAST"""


# --------------------------------------------------- largest employers

def largest_employer(t: Tables) -> DataFrame:
    """Companies (as named on positions, NULL included) with the most spells
    ever recorded, ties kept; see `largest_employer_current`."""
    by_company = spells_per_company(t).select("comp_id", F.col("n").alias("employment"))
    return extreme_rows(by_company, "employment")


LARGEST_EMPLOYER_SQL = f"""
WITH {SPELLS_CTE},
e AS (SELECT p.comp_id, count(*) AS employment FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
      GROUP BY p.comp_id)
SELECT comp_id, employment FROM e WHERE employment = (SELECT max(employment) FROM e)"""


def largest_employer_current(t: Tables) -> DataFrame:
    """Companies with the most people employed now, ties kept."""
    counts = count_distinct_by(current_company_workers(t), ["comp_id"], "per_id", "employment")
    return extreme_rows(counts.join(t.company.select("comp_id"), "comp_id", "left_semi"), "employment")


LARGEST_EMPLOYER_CURRENT_SQL = f"""
WITH {SPELLS_CTE},
e AS (SELECT p.comp_id, count(DISTINCT s.per_id) AS employment FROM spells s
      JOIN job_position p ON p.pos_code = s.pos_code JOIN company c ON c.comp_id = p.comp_id
      WHERE s.end_date IS NULL GROUP BY p.comp_id)
SELECT comp_id, employment FROM e WHERE employment = (SELECT max(employment) FROM e)"""


def largest_industry(t: Tables) -> DataFrame:
    """Industry titles with the most spells ever, through every industry link
    at any taxonomy level (titles merge), ties kept."""
    by_title = (spells_per_company(t).join(t.industry_company.select("ind_id", "comp_id"), "comp_id")
                .join(t.gics.select("ind_id", "ind_title"), "ind_id")
                .groupBy("ind_title").agg(F.sum("n").alias("employment")))
    return extreme_rows(by_title, "employment")


LARGEST_INDUSTRY_SQL = f"""
WITH {SPELLS_CTE},
e AS (SELECT g.ind_title, count(*) AS employment FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
      JOIN industry_company ic ON ic.comp_id = p.comp_id JOIN gics g ON g.ind_id = ic.ind_id
      GROUP BY g.ind_title)
SELECT ind_title, employment FROM e WHERE employment = (SELECT max(employment) FROM e)"""


def _people_per_node(t: Tables, links: DataFrame) -> DataFrame:
    """(ind_id, employment): the distinct people employed now by companies that
    `links` (ind_id, comp_id) ties to each taxonomy node.

    A position carries its company's nodes as one array, and a person's arrays
    meet in one task, which leaves each node once. So one row per spell is
    shuffled however many nodes a company has, and after that counts only."""
    nodes = links.where(F.col("ind_id").isNotNull()).groupBy("comp_id").agg(F.collect_set("ind_id").alias("nodes"))
    positions = t.job_position.select("pos_code", "comp_id").join(nodes, "comp_id").select("pos_code", "nodes")
    records = t.works.count()
    positions = deal(positions, records, "pos_code").hint(join_hint(t.job_position.count()))
    jobs = current(spells(deal(t.works, records, "per_id"))).select("per_id", "pos_code").join(positions, "pos_code")
    people = (deal(jobs.select("per_id", "nodes"), records, "per_id").groupBy("per_id").agg(F.collect_set("nodes").alias("sets")))
    return (people.select(F.explode(F.array_distinct(F.flatten("sets"))).alias("ind_id"))
            .groupBy("ind_id").agg(F.count(F.lit(1)).alias("employment")))


def _industry_links(t: Tables) -> DataFrame:
    return t.industry_company.select("ind_id", "comp_id")


def largest_industry_current(t: Tables) -> DataFrame:
    """Industry nodes (any level) with the most people employed now, ties kept."""
    counts = _people_per_node(t, _industry_links(t))
    nodes = counts.join(t.gics.select("ind_id", "ind_title"), "ind_id")
    return extreme_rows(nodes, "employment").select("ind_id", "ind_title", "employment")


LARGEST_INDUSTRY_CURRENT_SQL = f"""
WITH {SPELLS_CTE},
e AS (SELECT g.ind_id, g.ind_title, count(DISTINCT s.per_id) AS employment FROM spells s
      JOIN job_position p ON p.pos_code = s.pos_code JOIN industry_company ic ON ic.comp_id = p.comp_id
      JOIN gics g ON g.ind_id = ic.ind_id WHERE s.end_date IS NULL GROUP BY g.ind_id, g.ind_title)
SELECT ind_id, ind_title, employment FROM e WHERE employment = (SELECT max(employment) FROM e)"""


def largest_industry_group(t: Tables) -> DataFrame:
    """Industry-group titles with the most spells ever, through each company's
    group code, ties kept."""
    by_title = (spells_per_company(t).join(company_groups(t), "comp_id")
                .join(t.gics.select(F.col("ind_id").alias("gid"), "ind_title"), "gid")
                .groupBy("ind_title").agg(F.sum("n").alias("employment")))
    return extreme_rows(by_title, "employment")


LARGEST_INDUSTRY_GROUP_SQL = f"""
WITH {SPELLS_CTE},
cg AS (SELECT comp_id, {GROUP_ID_SQL} AS gid FROM company),
e AS (SELECT g.ind_title, count(*) AS employment FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
      JOIN cg ON cg.comp_id = p.comp_id JOIN gics g ON g.ind_id = cg.gid GROUP BY g.ind_title)
SELECT ind_title, employment FROM e WHERE employment = (SELECT max(employment) FROM e)"""


def largest_industry_group_current(t: Tables) -> DataFrame:
    """Industry groups with the most people employed now, ties kept."""
    counts = _people_per_node(t, company_groups(t).withColumnRenamed("gid", "ind_id"))
    groups = t.gics.where(F.col("hierarchy") == "industry group").select("ind_id", "ind_title")
    nodes = counts.join(groups, "ind_id").select("ind_id", "ind_title", "employment")
    return extreme_rows(nodes, "employment")


LARGEST_INDUSTRY_GROUP_CURRENT_SQL = f"""
WITH {SPELLS_CTE},
cg AS (SELECT comp_id, {GROUP_ID_SQL} AS gid FROM company),
e AS (SELECT g.ind_id, g.ind_title, count(DISTINCT s.per_id) AS employment FROM spells s
      JOIN job_position p ON p.pos_code = s.pos_code JOIN cg ON cg.comp_id = p.comp_id
      JOIN gics g ON g.ind_id = cg.gid
      WHERE s.end_date IS NULL AND g.hierarchy = 'industry group' GROUP BY g.ind_id, g.ind_title)
SELECT ind_id, ind_title, employment FROM e WHERE employment = (SELECT max(employment) FROM e)"""


def industry_job_distribution(t: Tables) -> DataFrame:
    """Spells ever recorded per node at the industry level, largest first."""
    return (spells_per_company(t).join(t.industry_company.select("ind_id", "comp_id"), "comp_id")
            .join(_industries(t), "ind_id")
            .groupBy("ind_id", "ind_title").agg(F.sum("n").alias("employment"))
            .orderBy(F.col("employment").desc()))


INDUSTRY_JOB_DISTRIBUTION_SQL = f"""
WITH {SPELLS_CTE}
SELECT g.ind_id, g.ind_title, count(*) AS employment FROM gics g
JOIN industry_company ic ON ic.ind_id = g.ind_id JOIN job_position p ON p.comp_id = ic.comp_id
JOIN spells s ON s.pos_code = p.pos_code WHERE g.hierarchy = 'industry'
GROUP BY g.ind_id, g.ind_title ORDER BY employment DESC"""


def industry_job_distribution_current(t: Tables) -> DataFrame:
    """People employed now per node at the industry level, largest first."""
    counts = _people_per_node(t, _industry_links(t))
    return (counts.join(_industries(t), "ind_id").select("ind_id", "ind_title", "employment")
            .orderBy(F.col("employment").desc()))


INDUSTRY_JOB_DISTRIBUTION_CURRENT_SQL = f"""
WITH {SPELLS_CTE}
SELECT g.ind_id, g.ind_title, count(DISTINCT s.per_id) AS employment FROM gics g
JOIN industry_company ic ON ic.ind_id = g.ind_id JOIN job_position p ON p.comp_id = ic.comp_id
JOIN spells s ON s.pos_code = p.pos_code WHERE g.hierarchy = 'industry' AND s.end_date IS NULL
GROUP BY g.ind_id, g.ind_title ORDER BY employment DESC"""


def company_profile(t: Tables) -> DataFrame:
    """Per company: positions, vacant positions, current workers and mean
    annual pay (each priced position once). Companies without positions
    show zeros."""
    cur = current(spells(t.works)).select("per_id", "pos_code")
    held = cur.select("pos_code").distinct().withColumn("_held", F.lit(True))
    pos = (t.job_position.select("pos_code", "comp_id", annual_pay().alias("pay"))
           .join(held, "pos_code", "left"))
    per_company = pos.groupBy("comp_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("_held").isNull()).alias("vacant_positions"),
        F.avg("pay").alias("avg_annual_pay"))
    workers = count_distinct_by(current_company_workers(t), ["comp_id"], "per_id", "current_workers")
    return (t.company.select("comp_id").join(per_company, "comp_id", "left")
            .join(workers, "comp_id", "left")
            .select("comp_id",
                    F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
                    F.coalesce("vacant_positions", F.lit(0)).cast("bigint").alias("vacant_positions"),
                    F.coalesce("current_workers", F.lit(0)).cast("bigint").alias("current_workers"),
                    "avg_annual_pay"))


COMPANY_PROFILE_SQL = f"""
WITH {SPELLS_CTE},
cur AS (SELECT * FROM spells WHERE end_date IS NULL),
pos AS (SELECT p.pos_code, p.comp_id, {ANNUAL_PAY_SQL} AS pay,
               EXISTS (SELECT 1 FROM cur WHERE cur.pos_code = p.pos_code) AS held FROM job_position p)
SELECT c.comp_id,
       (SELECT count(*) FROM pos WHERE pos.comp_id = c.comp_id) AS positions,
       (SELECT count(*) FROM pos WHERE pos.comp_id = c.comp_id AND NOT held) AS vacant_positions,
       (SELECT count(DISTINCT cur.per_id) FROM cur JOIN pos ON pos.pos_code = cur.pos_code
        WHERE pos.comp_id = c.comp_id) AS current_workers,
       (SELECT CAST(avg(pay) AS DOUBLE) FROM pos WHERE pos.comp_id = c.comp_id) AS avg_annual_pay
FROM company c"""


# ------------------------------------------------------------------ jobs

def annual_pay_job(spark: SparkSession, path: str) -> DataFrame:
    return annual_pay_table(Tables.read(spark, path))


def company_average_pay_job(spark: SparkSession, path: str) -> DataFrame:
    return company_average_pay(Tables.read(spark, path))


def company_average_pay_per_position_job(spark: SparkSession, path: str) -> DataFrame:
    return company_average_pay_per_position(Tables.read(spark, path))


def industry_pay_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return industry_pay_stats(Tables.read(spark, path))


def industry_pay_stats_per_position_job(spark: SparkSession, path: str) -> DataFrame:
    return industry_pay_stats_per_position(Tables.read(spark, path))


def occupation_pay_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return occupation_pay_stats(Tables.read(spark, path))


def pay_percentiles_by_occupation_job(spark: SparkSession, path: str) -> DataFrame:
    return pay_percentiles_by_occupation(Tables.read(spark, path))


def industry_rollup_pay_job(spark: SparkSession, path: str) -> DataFrame:
    return industry_rollup_pay(Tables.read(spark, path))


def company_workers_job(spark: SparkSession, path: str, comp_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return company_workers(t, comp_id if comp_id is not None else busiest_company(t))


def company_workers_current_job(spark: SparkSession, path: str,
                                comp_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return company_workers_current(t, comp_id if comp_id is not None else busiest_company(t))


def salaried_staff_job(spark: SparkSession, path: str, comp_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return salaried_staff(t, comp_id if comp_id is not None else busiest_company(t))


def salaried_staff_current_job(spark: SparkSession, path: str,
                               comp_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return salaried_staff_current(t, comp_id if comp_id is not None else busiest_company(t))


def largest_employer_job(spark: SparkSession, path: str) -> DataFrame:
    return largest_employer(Tables.read(spark, path))


def largest_employer_current_job(spark: SparkSession, path: str) -> DataFrame:
    return largest_employer_current(Tables.read(spark, path))


def largest_industry_job(spark: SparkSession, path: str) -> DataFrame:
    return largest_industry(Tables.read(spark, path))


def largest_industry_current_job(spark: SparkSession, path: str) -> DataFrame:
    return largest_industry_current(Tables.read(spark, path))


def largest_industry_group_job(spark: SparkSession, path: str) -> DataFrame:
    return largest_industry_group(Tables.read(spark, path))


def largest_industry_group_current_job(spark: SparkSession, path: str) -> DataFrame:
    return largest_industry_group_current(Tables.read(spark, path))


def industry_job_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return industry_job_distribution(Tables.read(spark, path))


def industry_job_distribution_current_job(spark: SparkSession, path: str) -> DataFrame:
    return industry_job_distribution_current(Tables.read(spark, path))


def company_profile_job(spark: SparkSession, path: str) -> DataFrame:
    return company_profile(Tables.read(spark, path))
