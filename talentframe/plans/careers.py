"""Careers over time: moves between occupations, periods without a job, how each
company's workforce changes, and how alike occupations are.

What happens to a person or within a company is found in windows over one person
(of one company), so that no window holds a large employer; only counts per
company or occupation meet afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.functions.pay import annual_pay
from talentframe.operators.spells import spells
from talentframe.plans.lookups import ANNUAL_PAY_SQL, SPELLS_CTE
from talentframe.session import materialize
from talentframe.sources.tables import Tables


def _spells_by_person(t: Tables) -> DataFrame:
    """The spells, with all of a person's in one partition: the windows that
    follow need no further shuffle."""
    return spells(t.works.repartition("per_id"))


def occupation_moves(t: Tables) -> DataFrame:
    """How often people's next job, by start date, was in each occupation, how many
    people moved so, and the mean change of annual pay where both jobs have one."""
    jobs = (t.job_position.where(F.col("job_cate").isNotNull())
            .select("pos_code", F.col("job_cate").alias("from_cate"), annual_pay().alias("pay")))
    held = _spells_by_person(t).where(F.col("start_date").isNotNull()).join(jobs, "pos_code")
    later = Window.partitionBy("per_id").orderBy("start_date", "pos_code")
    moves = held.select("per_id", "from_cate", F.lead("from_cate").over(later).alias("to_cate"),
                        (F.lead("pay").over(later) - F.col("pay")).alias("change")).where(F.col("to_cate").isNotNull())
    people = moves.groupBy("per_id", "from_cate", "to_cate").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("change").alias("change"), F.count("change").alias("paid"))
    return people.groupBy("from_cate", "to_cate").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("people"),
        F.try_divide(F.sum("change"), F.sum("paid")).cast("double").alias("avg_pay_change"))


def jobless_periods(t: Tables) -> DataFrame:
    """Every run of days on which a person who had worked held no job. The last day
    and the length are NULL while it lasts. Spells without a start, or that end
    before it, are left out, but who holds one without an end isn't jobless now."""
    person = Window.partitionBy("per_id")
    ordered = person.orderBy("start_date", "pos_code")
    known = _spells_by_person(t).withColumn("employed", F.max(F.col("end_date").isNull()).over(person))
    held = known.where(F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    runs = held.select(
        "per_id", "employed", F.max(F.col("end_date").isNull()).over(so_far).alias("open"),
        F.date_add(F.max("end_date").over(so_far), 1).alias("first_day"),
        F.date_sub(F.lead("start_date").over(ordered), 1).alias("last_day"))
    found = runs.where(~F.col("open") & F.when(F.col("last_day").isNull(), ~F.col("employed")).otherwise(F.col("first_day") <= F.col("last_day")))
    return found.select("per_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"))


def company_yearly_flows(t: Tables) -> DataFrame:
    """Hires, leavers and headcount at year end, for each company and year in which
    a spell there starts or ends.

    A person counts from the year in which they start up to that in which they
    leave. Overlapping spells at one company are cut to what they add, so each
    changes the headcount once up and once down, and a running sum over the few
    years of a company gives it.
    """
    jobs = t.job_position.where(F.col("comp_id").isNotNull()).select("pos_code", "comp_id")
    held = (_spells_by_person(t).where(F.col("end_date").isNull() | F.col("start_date").isNull() | (F.col("end_date") >= F.col("start_date")))
            .join(jobs, "pos_code").select("comp_id", "per_id", F.year("start_date").alias("start"), F.year("end_date").alias("end")))
    # A spell without an end lasts beyond any year.
    held = held.withColumn("until", F.when(F.col("start").isNotNull(), F.coalesce("end", F.lit(1 << 30))))
    before = Window.partitionBy("comp_id", "per_id").orderBy("start", "until").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("since", F.greatest("start", F.max("until").over(before)))
    adds = F.col("since") < F.col("until")

    def change(year, when, hires=0, leavers=0, staff=0):
        return F.when(when, F.struct(year.alias("year"), *[F.lit(v).cast("long").alias(k) for k, v in
                                                          (("hires", hires), ("leavers", leavers), ("staff", staff))]))

    changes = F.array(
        change(F.col("start"), F.col("start").isNotNull(), hires=1), change(F.col("end"), F.col("end").isNotNull(), leavers=1),
        change(F.col("since"), adds, staff=1), change(F.col("until"), adds & F.col("end").isNotNull(), staff=-1))
    years = (held.select("comp_id", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("comp_id", "c.*")
             .groupBy("comp_id", "year").agg(*[F.sum(c).alias(c) for c in ("hires", "leavers", "staff")]))
    return years.select("comp_id", "year", "hires", "leavers",
                        F.sum("staff").over(Window.partitionBy("comp_id").orderBy("year")).alias("headcount"))


def occupation_similarity(t: Tables) -> DataFrame:
    """For every two occupations that share a required skill, how many they share and
    the cosine of how many of their positions require each.

    Positions are counted per occupation and skill first. Those counts, and so the
    pairs, are bounded by the two catalogues, not by the positions."""
    jobs = t.job_position.where(F.col("job_cate").isNotNull()).select("pos_code", "job_cate")
    needed = t.requires.where(F.col("ks_code").isNotNull()).select("pos_code", "ks_code").distinct()
    counts = materialize(jobs.join(needed, "pos_code").groupBy("job_cate", "ks_code").agg(F.count(F.lit(1)).cast("double").alias("n")), "occupation-skills")
    norms = counts.groupBy("job_cate").agg(F.sum(F.col("n") * F.col("n")).alias("norm"))
    a, b = [counts.join(norms, "job_cate").select("ks_code", *[F.col(c).alias(f"{c}_{side}") for c in ("job_cate", "n", "norm")]) for side in "ab"]
    return (a.join(b, "ks_code").where(F.col("job_cate_a") < F.col("job_cate_b"))
            .groupBy("job_cate_a", "job_cate_b", "norm_a", "norm_b")
            .agg(F.count(F.lit(1)).alias("shared_skills"), F.sum(F.col("n_a") * F.col("n_b")).alias("dot"))
            .select("job_cate_a", "job_cate_b", "shared_skills",
                    F.least(F.lit(1.0), F.col("dot") / F.sqrt(F.col("norm_a") * F.col("norm_b"))).alias("similarity")))


OCCUPATION_MOVES_SQL = f"""WITH {SPELLS_CTE},
held AS (SELECT per_id, job_cate, {ANNUAL_PAY_SQL} AS pay, row_number() OVER (PARTITION BY per_id ORDER BY start_date, s.pos_code) AS i
  FROM spells s JOIN job_position p ON p.pos_code = s.pos_code WHERE start_date IS NOT NULL AND job_cate IS NOT NULL)
SELECT a.job_cate AS from_cate, b.job_cate AS to_cate, count(*) AS moves, count(DISTINCT a.per_id) AS people, avg(b.pay - a.pay) AS avg_pay_change
FROM held a JOIN held b ON b.per_id = a.per_id AND b.i = a.i + 1 GROUP BY a.job_cate, b.job_cate"""

# A run begins after an end date that no other spell covers or follows at once.
JOBLESS_PERIODS_SQL = f"""WITH {SPELLS_CTE},
held AS (SELECT * FROM spells WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
run AS (SELECT DISTINCT per_id, end_date + 1 AS first_day,
    (SELECT min(n.start_date) FROM held n WHERE n.per_id = h.per_id AND n.start_date > h.end_date) - 1 AS last_day
  FROM held h WHERE end_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held o WHERE o.per_id = h.per_id
    AND o.start_date <= h.end_date + 1 AND (o.end_date IS NULL OR o.end_date > h.end_date)))
SELECT per_id, CAST(first_day AS DATE) AS first_day, CAST(last_day AS DATE) AS last_day, CAST(last_day - first_day + 1 AS BIGINT) AS days FROM run
WHERE last_day IS NOT NULL OR per_id NOT IN (SELECT per_id FROM spells WHERE end_date IS NULL)"""

COMPANY_YEARLY_FLOWS_SQL = f"""WITH {SPELLS_CTE},
held AS (SELECT comp_id, per_id, start_date, end_date FROM spells s JOIN job_position p ON p.pos_code = s.pos_code
  WHERE comp_id IS NOT NULL AND (end_date >= start_date OR end_date IS NULL OR start_date IS NULL)),
active AS (SELECT comp_id, year(start_date) AS y FROM held WHERE start_date IS NOT NULL
  UNION SELECT comp_id, year(end_date) FROM held WHERE end_date IS NOT NULL)
SELECT a.comp_id, CAST(y AS INTEGER) AS year, count(*) FILTER (year(start_date) = y) AS hires, count(*) FILTER (year(end_date) = y) AS leavers,
  count(DISTINCT per_id) FILTER (start_date <= make_date(y, 12, 31) AND (end_date IS NULL OR end_date > make_date(y, 12, 31))) AS headcount
FROM active a JOIN held h ON h.comp_id = a.comp_id GROUP BY a.comp_id, y"""

OCCUPATION_SIMILARITY_SQL = """WITH n AS (SELECT job_cate, ks_code, CAST(count(*) AS DOUBLE) AS n FROM job_position p
  JOIN (SELECT DISTINCT pos_code, ks_code FROM requires WHERE ks_code IS NOT NULL) r ON r.pos_code = p.pos_code
  WHERE job_cate IS NOT NULL GROUP BY job_cate, ks_code),
size AS (SELECT job_cate, sum(n * n) AS s FROM n GROUP BY job_cate)
SELECT a.job_cate AS job_cate_a, b.job_cate AS job_cate_b, count(*) AS shared_skills, sum(a.n * b.n) / sqrt(any_value(x.s) * any_value(y.s)) AS similarity
FROM n a JOIN n b ON a.ks_code = b.ks_code AND a.job_cate < b.job_cate
JOIN size x ON x.job_cate = a.job_cate JOIN size y ON y.job_cate = b.job_cate GROUP BY a.job_cate, b.job_cate"""


# ------------------------------------------------------------------ jobs

def occupation_moves_job(spark: SparkSession, path: str) -> DataFrame:
    return occupation_moves(Tables.read(spark, path))


def jobless_periods_job(spark: SparkSession, path: str) -> DataFrame:
    return jobless_periods(Tables.read(spark, path))


def company_yearly_flows_job(spark: SparkSession, path: str) -> DataFrame:
    return company_yearly_flows(Tables.read(spark, path))


def occupation_similarity_job(spark: SparkSession, path: str) -> DataFrame:
    return occupation_similarity(Tables.read(spark, path))
