"""Employment history: who is out of work, which positions are open, how
people's earnings changed between their last job and their current ones,
and how supply and demand of each skill and occupation compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.functions.pay import annual_pay
from talentframe.operators.grouping import count_distinct_by
from talentframe.operators.hierarchy import descendants, leaves
from talentframe.operators.spells import current, spells, unemployed, vacant
from talentframe.plans.employers import company_groups
from talentframe.plans.lookups import (
    ANNUAL_PAY_SQL, COMMON_GROUP_ID_SQL, COMMON_INDUSTRY_CODE_SQL, GROUP_ID_SQL,
    MOST_HELD_POSITION_SQL, SPELLS_CTE, common_group_id, common_industry_code, most_held_position,
)
from talentframe.sources.tables import Tables


# ------------------------------------------------------ earnings change

def earnings_changes(t: Tables) -> DataFrame:
    """Per person, the pay of each spell ending on their latest end date set
    against the summed pay of their current spells.

    A row needs both amounts, so people with only open or only closed spells
    are absent, and two spells ending on the same latest date give two rows.
    The latest end date is a window over the person, not a self-join; the
    income is a partial-then-final sum per person.
    """
    sp = spells(t.works)
    pay = t.job_position.select("pos_code", annual_pay().alias("pay")).where(F.col("pay").isNotNull())
    last = (sp.withColumn("_last", F.max("end_date").over(Window.partitionBy("per_id")))
            .where(F.col("end_date") == F.col("_last")).select("per_id", "pos_code"))
    income = (current(sp).select("per_id", "pos_code").join(pay, "pos_code")
              .groupBy("per_id").agg(F.sum("pay").alias("income")))
    return (last.join(pay, "pos_code").join(income, "per_id")
            .select("per_id", "pos_code", "pay", "income",
                    (F.col("income") - F.col("pay")).alias("difference")))


EARNINGS_CTE = f"""{SPELLS_CTE},
pay AS (SELECT pos_code, {ANNUAL_PAY_SQL} AS pay FROM job_position),
last AS (SELECT per_id, max(end_date) AS last_end FROM spells GROUP BY per_id),
ended AS (SELECT s.per_id, s.pos_code, p.pay FROM spells s
          JOIN last l ON l.per_id = s.per_id AND s.end_date = l.last_end
          JOIN pay p ON p.pos_code = s.pos_code WHERE p.pay IS NOT NULL),
income AS (SELECT s.per_id, CAST(sum(p.pay) AS BIGINT) AS income FROM spells s
           JOIN pay p ON p.pos_code = s.pos_code
           WHERE s.end_date IS NULL AND p.pay IS NOT NULL GROUP BY s.per_id),
earnings AS (SELECT e.per_id, e.pos_code, e.pay, i.income, i.income - e.pay AS difference
             FROM ended e JOIN income i ON i.per_id = e.per_id)"""

EARNINGS_CHANGES_SQL = f"WITH {EARNINGS_CTE}\nSELECT * FROM earnings"


def earnings_increased(t: Tables) -> DataFrame:
    """Number of earnings rows whose current income exceeds the last pay."""
    return earnings_changes(t).agg(F.count_if(F.col("income") > F.col("pay")).alias("earn_more"))


EARNINGS_INCREASED_SQL = f"WITH {EARNINGS_CTE}\nSELECT count(*) FILTER (WHERE income > pay) AS earn_more FROM earnings"


def earnings_decreased(t: Tables) -> DataFrame:
    """Number of earnings rows whose current income is below the last pay."""
    return earnings_changes(t).agg(F.count_if(F.col("income") < F.col("pay")).alias("earn_less"))


EARNINGS_DECREASED_SQL = f"WITH {EARNINGS_CTE}\nSELECT count(*) FILTER (WHERE income < pay) AS earn_less FROM earnings"


def earnings_change_ratio(t: Tables) -> DataFrame:
    """Rises divided by falls, from one pass; NULL when nobody's pay fell."""
    counts = earnings_changes(t).agg(
        F.count_if(F.col("income") > F.col("pay")).cast("double").alias("up"),
        F.count_if(F.col("income") < F.col("pay")).cast("double").alias("down"))
    return counts.select(F.try_divide("up", "down").alias("ratio"))


EARNINGS_CHANGE_RATIO_SQL = f"""WITH {EARNINGS_CTE}
SELECT CAST(count(*) FILTER (WHERE income > pay) AS DOUBLE)
       / NULLIF(count(*) FILTER (WHERE income < pay), 0) AS ratio FROM earnings"""


def average_earnings_change(t: Tables, ind_id: str) -> DataFrame:
    """Mean change over *all* earnings rows, returned only if some company
    carries exactly this industry code (else NULL). The code restricts no
    worker; `average_earnings_change_in_group` restricts to the group."""
    carried = t.company.where(F.col("ind_id") == F.lit(ind_id)).select(F.count(F.lit(1))).scalar()
    return (earnings_changes(t).agg(F.avg("difference").alias("_avg"))
            .select(F.when(carried > 0, F.col("_avg")).alias("avg_difference")))


AVERAGE_EARNINGS_CHANGE_SQL = f"""WITH {EARNINGS_CTE}
SELECT CASE WHEN EXISTS (SELECT 1 FROM company WHERE ind_id = {COMMON_INDUSTRY_CODE_SQL})
            THEN CAST(avg(difference) AS DOUBLE) END AS avg_difference FROM earnings"""


def _group_members(t: Tables) -> DataFrame:
    """(gid, per_id): people with a current spell at a company of the group."""
    return (current(spells(t.works)).select("per_id", "pos_code")
            .join(t.job_position.select("pos_code", "comp_id"), "pos_code")
            .join(company_groups(t), "comp_id").select("gid", "per_id").distinct())


def _rate() -> F.Column:
    return F.when(F.col("pay") != 0, F.col("difference") / F.col("pay"))


def average_earnings_change_in_group(t: Tables, gid: int) -> DataFrame:
    """Mean change and mean rate of change among people currently employed by
    a company of the industry group."""
    members = _group_members(t).where(F.col("gid") == F.lit(gid)).select("per_id")
    return (earnings_changes(t).join(members, "per_id", "left_semi")
            .agg(F.avg("difference").alias("avg_difference"), F.avg(_rate()).alias("avg_rate")))


GROUP_MEMBERS_CTE = f"""members AS (
  SELECT DISTINCT cg.gid, s.per_id FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
  JOIN (SELECT comp_id, {GROUP_ID_SQL} AS gid FROM company) cg ON cg.comp_id = p.comp_id
  WHERE s.end_date IS NULL AND cg.gid IS NOT NULL)"""

AVERAGE_EARNINGS_CHANGE_IN_GROUP_SQL = f"""WITH {EARNINGS_CTE}, {GROUP_MEMBERS_CTE}
SELECT CAST(avg(difference) AS DOUBLE) AS avg_difference,
       avg(CASE WHEN pay <> 0 THEN CAST(difference AS DOUBLE) / pay END) AS avg_rate
FROM earnings WHERE per_id IN (SELECT per_id FROM members WHERE gid = {COMMON_GROUP_ID_SQL})"""


def earnings_change_by_group(t: Tables) -> DataFrame:
    """Per industry group: earnings rows of its current workers, their mean
    change and mean rate; a person in two groups counts in both."""
    return (earnings_changes(t).join(_group_members(t), "per_id")
            .groupBy(F.col("gid").alias("group_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("difference").alias("avg_difference"),
                 F.avg(_rate()).alias("avg_rate")))


EARNINGS_CHANGE_BY_GROUP_SQL = f"""WITH {EARNINGS_CTE}, {GROUP_MEMBERS_CTE}
SELECT m.gid AS group_id, count(*) AS rows, CAST(avg(difference) AS DOUBLE) AS avg_difference,
       avg(CASE WHEN pay <> 0 THEN CAST(difference AS DOUBLE) / pay END) AS avg_rate
FROM earnings e JOIN members m ON m.per_id = e.per_id GROUP BY m.gid"""


# ------------------------------------------------ unemployed and vacant

def unemployed_people(t: Tables) -> DataFrame:
    """Every person row with no current spell, including people who never worked."""
    return unemployed(t.person.select("per_id", "name"), spells(t.works))


UNEMPLOYED_PEOPLE_SQL = f"""WITH {SPELLS_CTE}
SELECT per_id, name FROM person WHERE per_id NOT IN (SELECT per_id FROM spells WHERE end_date IS NULL)"""


def vacant_positions(t: Tables) -> DataFrame:
    """Every position row nobody currently holds, including positions never held."""
    return vacant(t.job_position.select("pos_code", "job_cate", "comp_id"), spells(t.works))


VACANT_POSITIONS_SQL = f"""WITH {SPELLS_CTE}
SELECT pos_code, job_cate, comp_id FROM job_position
WHERE pos_code NOT IN (SELECT pos_code FROM spells WHERE end_date IS NULL)"""


def unemployed_former_holders(t: Tables, pos_code: str) -> DataFrame:
    """People who once held the position and now hold no job at all.

    Only the spells of people with a record at this position are reduced,
    so a lookup shuffles their records, not the whole works table.
    """
    there = (t.works.where((F.col("pos_code") == F.lit(pos_code)) & F.col("per_id").isNotNull())
             .select("per_id"))
    sp = spells(t.works, per_ids=there)
    held = sp.where(F.col("pos_code") == F.lit(pos_code)).select("per_id")
    return unemployed(t.person.select("per_id", "name"), sp).join(held, "per_id", "left_semi")


UNEMPLOYED_FORMER_HOLDERS_SQL = f"""WITH {SPELLS_CTE}
SELECT per_id, name FROM person
WHERE per_id IN (SELECT per_id FROM spells WHERE pos_code = {MOST_HELD_POSITION_SQL})
  AND per_id NOT IN (SELECT per_id FROM spells WHERE end_date IS NULL)"""


def unemployed_former_holders_all(t: Tables) -> DataFrame:
    """(pos_code, per_id, name) for every position and every person who held
    it once and now holds no job."""
    sp = spells(t.works)
    out = unemployed(t.person.select("per_id", "name"), sp)
    return sp.select("pos_code", "per_id").join(out, "per_id").select("pos_code", "per_id", "name")


UNEMPLOYED_FORMER_HOLDERS_ALL_SQL = f"""WITH {SPELLS_CTE}
SELECT s.pos_code, pe.per_id, pe.name FROM spells s JOIN person pe ON pe.per_id = s.per_id
WHERE pe.per_id NOT IN (SELECT per_id FROM spells WHERE end_date IS NULL)"""


# -------------------------------------------------- supply and demand

def skill_supply_demand(t: Tables) -> DataFrame:
    """Per skill: holders, unemployed holders, positions requiring it and
    vacant positions requiring it; zeros shown.

    Holdings are deduplicated on (person, skill) first, which spreads the
    hottest skill over many tasks; the per-skill counts are then partial
    aggregates, so a skill held by most people costs no more than any other.
    """
    sp = spells(t.works)
    people = t.person.select("per_id")
    idle = unemployed(people, sp).withColumn("_idle", F.lit(True))
    held = (t.has_skill.where(F.col("per_id").isNotNull() & F.col("ks_code").isNotNull())
            .select("per_id", "ks_code").distinct().join(people, "per_id", "left_semi")
            .join(idle, "per_id", "left"))
    supply = held.groupBy("ks_code").agg(F.count(F.lit(1)).alias("holders"),
                                         F.count_if(F.col("_idle").isNotNull()).alias("unemployed_holders"))
    positions = t.job_position.select("pos_code")
    open_ = vacant(positions, sp).withColumn("_open", F.lit(True))
    needed = (t.requires.select("pos_code", "ks_code").distinct()
              .join(positions, "pos_code", "left_semi").join(open_, "pos_code", "left"))
    demand = needed.groupBy("ks_code").agg(F.count(F.lit(1)).alias("requiring_positions"),
                                           F.count_if(F.col("_open").isNotNull()).alias("vacant_requiring"))
    zero = F.lit(0).cast("bigint")
    return (t.knowledge_skill.select("ks_code").join(supply, "ks_code", "left").join(demand, "ks_code", "left")
            .select("ks_code", *[F.coalesce(c, zero).alias(c) for c in
                                 ("holders", "unemployed_holders", "requiring_positions", "vacant_requiring")]))


SKILL_SUPPLY_DEMAND_SQL = f"""WITH {SPELLS_CTE},
idle AS (SELECT per_id FROM person WHERE per_id NOT IN (SELECT per_id FROM spells WHERE end_date IS NULL)),
open AS (SELECT pos_code FROM job_position WHERE pos_code NOT IN (SELECT pos_code FROM spells WHERE end_date IS NULL)),
held AS (SELECT DISTINCT h.per_id, h.ks_code FROM has_skill h JOIN person p ON p.per_id = h.per_id),
needed AS (SELECT DISTINCT r.pos_code, r.ks_code FROM requires r JOIN job_position p ON p.pos_code = r.pos_code)
SELECT k.ks_code,
  (SELECT count(*) FROM held WHERE held.ks_code = k.ks_code) AS holders,
  (SELECT count(*) FROM held WHERE held.ks_code = k.ks_code AND per_id IN (SELECT per_id FROM idle)) AS unemployed_holders,
  (SELECT count(*) FROM needed WHERE needed.ks_code = k.ks_code) AS requiring_positions,
  (SELECT count(*) FROM needed WHERE needed.ks_code = k.ks_code AND pos_code IN (SELECT pos_code FROM open)) AS vacant_requiring
FROM knowledge_skill k"""


def occupation_rollup_headcount(t: Tables) -> DataFrame:
    """Per occupation node, people employed now and positions in the node and
    all its descendants; zeros shown."""
    closure = descendants(t.job_category, "job_cate", "parent_cate")
    pos = t.job_position.select("pos_code", "job_cate")
    below = closure.select("ancestor", F.col("descendant").alias("job_cate"))
    positions = pos.join(below, "job_cate").groupBy("ancestor").agg(F.count(F.lit(1)).alias("positions"))
    here = (current(spells(t.works)).select("per_id", "pos_code").join(pos, "pos_code")
            .select("job_cate", "per_id").distinct())
    workers = count_distinct_by(here.join(below, "job_cate"), ["ancestor"], "per_id", "current_workers")
    zero = F.lit(0).cast("bigint")
    return (t.job_category.select(F.col("job_cate").alias("ancestor"))
            .join(workers, "ancestor", "left").join(positions, "ancestor", "left")
            .select(F.col("ancestor").alias("job_cate"),
                    F.coalesce("current_workers", zero).alias("current_workers"),
                    F.coalesce("positions", zero).alias("positions")))


OCCUPATION_ROLLUP_HEADCOUNT_SQL = f"""WITH RECURSIVE closure(ancestor, descendant) AS (
  SELECT job_cate, job_cate FROM job_category
  UNION
  SELECT c.ancestor, j.job_cate FROM closure c JOIN job_category j ON j.parent_cate = c.descendant),
{SPELLS_CTE}
SELECT j.job_cate,
  (SELECT count(DISTINCT s.per_id) FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
   JOIN closure c ON c.descendant = p.job_cate WHERE c.ancestor = j.job_cate AND s.end_date IS NULL) AS current_workers,
  (SELECT count(*) FROM job_position p JOIN closure c ON c.descendant = p.job_cate
   WHERE c.ancestor = j.job_cate) AS positions
FROM job_category j"""


def leaf_occupations(t: Tables) -> DataFrame:
    """Occupation nodes that are no row's parent."""
    return leaves(t.job_category, "job_cate", "parent_cate").select("job_cate", "title")


LEAF_OCCUPATIONS_SQL = """SELECT job_cate, title FROM job_category j
WHERE NOT EXISTS (SELECT 1 FROM job_category c WHERE c.parent_cate = j.job_cate)"""


# ------------------------------------------------------------------ jobs

def earnings_changes_job(spark: SparkSession, path: str) -> DataFrame:
    return earnings_changes(Tables.read(spark, path))


def earnings_increased_job(spark: SparkSession, path: str) -> DataFrame:
    return earnings_increased(Tables.read(spark, path))


def earnings_decreased_job(spark: SparkSession, path: str) -> DataFrame:
    return earnings_decreased(Tables.read(spark, path))


def earnings_change_ratio_job(spark: SparkSession, path: str) -> DataFrame:
    return earnings_change_ratio(Tables.read(spark, path))


def average_earnings_change_job(spark: SparkSession, path: str, ind_id: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return average_earnings_change(t, ind_id if ind_id is not None else common_industry_code(t))


def average_earnings_change_in_group_job(spark: SparkSession, path: str,
                                         gid: int | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return average_earnings_change_in_group(t, gid if gid is not None else common_group_id(t))


def earnings_change_by_group_job(spark: SparkSession, path: str) -> DataFrame:
    return earnings_change_by_group(Tables.read(spark, path))


def unemployed_people_job(spark: SparkSession, path: str) -> DataFrame:
    return unemployed_people(Tables.read(spark, path))


def vacant_positions_job(spark: SparkSession, path: str) -> DataFrame:
    return vacant_positions(Tables.read(spark, path))


def unemployed_former_holders_job(spark: SparkSession, path: str,
                                  pos_code: str | None = None) -> DataFrame:
    t = Tables.read(spark, path)
    return unemployed_former_holders(t, pos_code if pos_code is not None else most_held_position(t))


def unemployed_former_holders_all_job(spark: SparkSession, path: str) -> DataFrame:
    return unemployed_former_holders_all(Tables.read(spark, path))


def skill_supply_demand_job(spark: SparkSession, path: str) -> DataFrame:
    return skill_supply_demand(Tables.read(spark, path))


def occupation_rollup_headcount_job(spark: SparkSession, path: str) -> DataFrame:
    return occupation_rollup_headcount(Tables.read(spark, path))


def leaf_occupations_job(spark: SparkSession, path: str) -> DataFrame:
    return leaf_occupations(Tables.read(spark, path))
