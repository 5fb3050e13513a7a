"""How the workforce fares as a whole: the pay of women and men, how late records
revise the headcount, and which employers people move to."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.functions.pay import annual_pay
from talentframe.operators.spells import current, spells
from talentframe.plans.lookups import ANNUAL_PAY_SQL, SPELLS_CTE
from talentframe.session import deal, materialize
from talentframe.sources.tables import Tables

#: Later than any quarter: the end of what lasts.
_EVER = 1 << 30


def gender_pay_gap(t: Tables) -> DataFrame:
    """Per occupation the jobs that women and men hold now, their mean annual pay, and
    by which part of men's pay women earn less. Jobs without an annual pay, and
    people of other or unknown gender, are left out."""
    said = F.lower(F.trim("gender"))
    woman = F.when(said.isin("female", "f"), True).when(said.isin("male", "m"), False)
    people = t.person.select("per_id", woman.alias("woman")).where(F.col("woman").isNotNull())
    jobs = t.job_position.select("pos_code", "job_cate", annual_pay().alias("pay")).where(F.col("job_cate").isNotNull() & F.col("pay").isNotNull())
    held = current(spells(t.works)).select("per_id", "pos_code").join(jobs, "pos_code").join(people, "per_id")

    def of(women: bool) -> Column:
        return F.when(F.col("woman") == women, F.col("pay"))

    means = held.groupBy("job_cate").agg(
        F.count(of(True)).alias("jobs_women"), F.count(of(False)).alias("jobs_men"),
        F.avg(of(True)).alias("avg_pay_women"), F.avg(of(False)).alias("avg_pay_men"))
    return means.withColumn("gap", F.try_divide(F.col("avg_pay_men") - F.col("avg_pay_women"), F.col("avg_pay_men")))


def _day(instant: str) -> Column:
    """The UTC day, whatever the time zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def _quarter(day: Column) -> Column:
    """A number for the calendar quarter: the first one that ends on the day or later."""
    return F.year(day) * 4 + F.quarter(day) - 1


def headcount_revisions(t: Tables) -> DataFrame:
    """Per quarter end, how many people were employed by what was on record that day,
    and how many by what is on record now.

    A record is what is known of its spell until the next one comes, so each gives
    a run of quarters in which its person counted. A person's runs are cut
    to what they add to earlier ones; then each changes the headcount once up and
    once down, and a running sum over the quarters gives it."""
    seen = t.works.where(F.col("per_id").isNotNull() & F.col("pos_code").isNotNull()).withColumn("day", _day("recorded_at")).repartition("per_id")
    versions = Window.partitionBy("per_id", "pos_code").orderBy("recorded_at", F.col("end_date").asc_nulls_first(), F.col("start_date").asc_nulls_first())
    seen = seen.select("per_id", "start_date", "end_date", "day", F.lead("day").over(versions).alias("next"))
    start, end = _quarter(F.col("start_date")), F.coalesce(_quarter(F.date_add("end_date", 1)), F.lit(_EVER))

    def run(then: bool, since: Column, until: Column) -> Column:
        return F.struct(F.lit(then).alias("then"), since.alias("since"), until.alias("until"))

    replaced = F.coalesce(_quarter(F.col("next")), F.lit(_EVER))
    known = F.array(run(True, F.greatest(start, _quarter(F.col("day"))), F.least(end, replaced)),
                    run(False, start, F.when(F.col("next").isNull(), end)))
    runs = seen.where(F.col("start_date").isNotNull()).select("per_id", F.explode(known).alias("run")).select("per_id", "run.*").where("since < until")
    before = Window.partitionBy("per_id", "then").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("since", F.greatest("since", F.max("until").over(before))).where("since < until")
    changes = runs.select("then", F.explode(F.array(*[F.struct(F.col(at).alias("quarter"), F.lit(by).alias("by"))
                                                      for at, by in (("since", 1), ("until", -1))])).alias("c")).select("then", "c.*")
    changes = changes.groupBy("quarter").agg(*[F.sum(F.when(F.col("then") == then, F.col("by"))).alias(name)
                                               for name, then in (("known_then", True), ("known_now", False))])
    # The quarters that end between the first record and the last: a few hundred rows, which one task adds up.
    span = seen.agg(_quarter(F.min("day")).alias("first"), _quarter(F.date_add(F.max("day"), 1)).alias("end")).where("first < end")
    span = span.select(F.explode(F.sequence("first", F.col("end") - 1)).alias("quarter"), F.lit(True).alias("shown"))
    so_far = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.join(span, "quarter", "full").select(
        "quarter", "shown", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("known_then", "known_now")])
    last_day = F.last_day(F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 3, F.lit(1)))
    return totals.where("shown").select(last_day.alias("quarter_end"), "known_then", "known_now")


def employer_rank(t: Tables, follow: float = 0.85, error: float = 1e-12) -> DataFrame:
    """Companies by where people go when they change employer. A company passes the
    part `follow` of its score on to those that its people left for, by the number
    of moves, or to all alike if nobody left; the rest of all scores is spread evenly.

    What is spread evenly is the same for every company. So scores are in proportion
    to y = 1 + follow * (what y passes on), which needs no total while it is
    iterated. Every few steps y is stored and scaled to the sum it must have,
    until no more than `error` of it changes in a step.

    The moves stay where they are, dealt out by the company left; only numbers
    of companies and parts of y travel from step to step."""
    jobs = t.job_position.where(F.col("comp_id").isNotNull()).select("pos_code", F.col("comp_id").alias("left"))
    held = spells(t.works.repartition("per_id")).where(F.col("start_date").isNotNull()).join(jobs, "pos_code")
    joined = F.lead("left").over(Window.partitionBy("per_id").orderBy("start_date", "pos_code"))
    moves = held.select("left", joined.alias("joined")).where(F.col("left") != F.col("joined")).groupBy("left", "joined").agg(F.count(F.lit(1)).alias("moves"))
    moves = materialize(moves, "employer-moves")
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("comp_id"), F.lit(c).alias("end")) for c in ("left", "joined")]))
    companies = materialize(moves.select("moves", ends.alias("e")).groupBy("e.comp_id").agg(
        *[F.sum(F.when(F.col("e.end") == end, F.col("moves")).otherwise(0)).alias(name) for name, end in (("moves_in", "joined"), ("moves_out", "left"))]).withColumn("no", F.monotonically_increasing_id()), "moved-companies")
    shares = (moves.join(companies.select(F.col("comp_id").alias("left"), "no", "moves_out"), "left")
              .join(companies.select(F.col("comp_id").alias("joined"), F.col("no").alias("to")), "joined")
              .select("no", "to", (follow * F.col("moves") / F.col("moves_out")).alias("share")))
    shares = deal(shares, moves.count(), "no").persist(StorageLevel.MEMORY_AND_DISK)
    one = companies.select("no", (F.col("moves_out") > 0).alias("passes"), F.lit(1.0).alias("y"))

    y, scale, change = one, 1.0, 1.0
    while change > error:
        for _ in range(4):
            before, y = y, y.join(shares, "no").select(F.col("to").alias("no"), F.lit(None).cast("boolean").alias("passes"), (scale * F.col("y") * F.col("share")).alias("y"))
            y, scale = y.unionByName(one).groupBy("no").agg(F.max("passes").alias("passes"), F.sum("y").alias("y")), 1.0
        y = materialize(y.join(before.select("no", F.col("y").alias("was")), "no"), "employer-scores")
        n, total, passed, moved = y.agg(F.count(F.lit(1)), F.sum("y"), F.sum(F.when(F.col("passes"), F.col("y"))), F.sum(F.abs(F.col("y") - F.col("was")))).first()
        if not n:
            break
        scale, change, y = n / (total - follow * passed), moved / total, y.drop("was")
    shares.unpersist()
    total = y.select(F.sum("y")).scalar()
    return companies.join(y, "no").select("comp_id", "moves_in", "moves_out", (F.col("y") / total).alias("score"))


GENDER_PAY_GAP_SQL = f"""WITH {SPELLS_CTE},
held AS (SELECT job_cate, {ANNUAL_PAY_SQL} AS pay, CASE WHEN lower(trim(gender)) IN ('female', 'f') THEN 'w' WHEN lower(trim(gender)) IN ('male', 'm') THEN 'm' END AS g
  FROM spells s JOIN job_position p ON p.pos_code = s.pos_code JOIN person q ON q.per_id = s.per_id WHERE end_date IS NULL AND job_cate IS NOT NULL),
means AS (SELECT job_cate, count(*) FILTER (g = 'w') AS jobs_women, count(*) FILTER (g = 'm') AS jobs_men,
    avg(pay) FILTER (g = 'w') AS avg_pay_women, avg(pay) FILTER (g = 'm') AS avg_pay_men
  FROM held WHERE pay IS NOT NULL AND g IS NOT NULL GROUP BY job_cate)
SELECT *, (avg_pay_men - avg_pay_women) / nullif(avg_pay_men, 0) AS gap FROM means"""

# Looks at all records anew for every quarter end.
HEADCOUNT_REVISIONS_SQL = """WITH w AS (SELECT *, CAST(recorded_at AS DATE) AS day FROM works WHERE per_id IS NOT NULL AND pos_code IS NOT NULL),
ends AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS q FROM range(TIMESTAMP '1900-03-01', TIMESTAMP '2200-01-01', INTERVAL 3 MONTH) r(d)),
shown AS (SELECT q FROM ends WHERE q BETWEEN (SELECT min(day) FROM w) AND (SELECT max(day) FROM w)),
known AS (SELECT q, known_on, per_id, start_date, end_date FROM (SELECT q, known_on, w.*, row_number() OVER (PARTITION BY q, known_on, per_id, pos_code
      ORDER BY recorded_at DESC, end_date DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
    FROM shown, (VALUES ('then'), ('now')) k(known_on), w WHERE known_on = 'now' OR day <= q) WHERE rn = 1)
SELECT q AS quarter_end, count(DISTINCT per_id) FILTER (known_on = 'then' AND start_date <= q AND (end_date IS NULL OR end_date >= q)) AS known_then,
  count(DISTINCT per_id) FILTER (known_on = 'now' AND start_date <= q AND (end_date IS NULL OR end_date >= q)) AS known_now
FROM known GROUP BY q"""


# ------------------------------------------------------------------ jobs

def gender_pay_gap_job(spark: SparkSession, path: str) -> DataFrame:
    return gender_pay_gap(Tables.read(spark, path))


def headcount_revisions_job(spark: SparkSession, path: str) -> DataFrame:
    return headcount_revisions(Tables.read(spark, path))


def employer_rank_job(spark: SparkSession, path: str) -> DataFrame:
    return employer_rank(Tables.read(spark, path))
