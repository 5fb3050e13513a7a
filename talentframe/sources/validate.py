"""Audits of the raw tables against their declared keys, references and
column limits, each a whole-table Spark job producing a report.

Every check is one aggregation per table (or one anti-join per reference),
so the reports cost a scan of each table and a shuffle by the checked key,
whatever the number of violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.functions.pay import group_id
from talentframe.plans.lookups import GROUP_ID_SQL
from talentframe.session import deal
from talentframe.sources.schemas import FOREIGN_KEYS, KEYS, LIMITS, NOT_NULL
from talentframe.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_text(cols) -> F.Column:
    """Key values as text in key order (numbers in plain decimal), joined by '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(t: Tables) -> DataFrame:
    """(table, key_value, rows) for every complete key value carried by two or
    more rows, exact repeats included. Spells are keyed once reduced, so the
    works table is not checked here."""
    frames = []
    for table, key in KEYS.items():
        if table == "works":
            continue
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        frames.append(t.get(table).where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
                      .where(F.col("rows") > 1)
                      .select(F.lit(table).alias("table"), key_text(key).alias("key_value"), "rows"))
    return _union(frames)


def orphan_rows(t: Tables) -> DataFrame:
    """(table, column, value, rows) for every non-null reference value that
    matches no parent key exactly."""
    frames = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        values = (t.get(child).where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("rows")))
        keys = t.get(parent).select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        frames.append(values.join(keys, col, "left_anti")
                      .select(F.lit(child).alias("table"), F.lit(col).alias("column"),
                              F.col(col).cast("string").alias("value"), "rows"))
    return _union(frames)


def too_long(column: str, limit: int | tuple[str, int]) -> F.Column:
    """Whether a value has more characters, or a number more digits, than its limit."""
    if isinstance(limit, tuple):
        return F.length(F.regexp_replace(F.col(column).cast("string"), "-", "")) > limit[1]
    return F.char_length(column) > limit


def _violation_terms(table: str) -> list[tuple[str, str, F.Column]]:
    terms = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in NOT_NULL[table]]
    for c, limit in LIMITS[table].items():
        terms.append((c, "digits" if isinstance(limit, tuple) else "length", F.count_if(too_long(c, limit))))
    return terms


def column_violations(t: Tables) -> DataFrame:
    """(table, column, rule, rows) for NOT NULL, text-length and digit-limit
    violations; one aggregate pass per table, unpivoted to rows."""
    frames = []
    for table in LIMITS:
        terms = _violation_terms(table)
        counts = t.get(table).agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(terms)])
        cells = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                                   F.lit(rule).alias("rule"), F.col(f"_v{i}").alias("rows"))
                          for i, (c, rule, _) in enumerate(terms)])
        frames.append(counts.select(F.explode(cells).alias("_c")).select("_c.*").where(F.col("rows") > 0))
    return _union(frames)


def conform_group_codes(t: Tables) -> DataFrame:
    """Each company's group code as a number, with a status: 'null',
    'not_numeric', 'unknown' (no such industry group) or 'ok'. No company is
    dropped."""
    groups = (t.gics.where(F.col("hierarchy") == "industry group")
              .select(F.col("ind_id").alias("group_id"), F.lit(True).alias("_known")).distinct())
    coded = t.company.select("comp_id", "ind_id", group_id().alias("group_id"))
    return (coded.join(groups, "group_id", "left")
            .select("comp_id", "ind_id", "group_id",
                    F.when(F.col("ind_id").isNull(), "null")
                    .when(F.col("group_id").isNull(), "not_numeric")
                    .when(F.col("_known").isNull(), "unknown")
                    .otherwise("ok").alias("status")))


def distinct_skill_holdings(t: Tables) -> DataFrame:
    """Distinct (per_id, ks_code) pairs whose person and skill both exist."""
    held = t.has_skill.where(F.col("per_id").isNotNull() & F.col("ks_code").isNotNull()).select("per_id", "ks_code")
    held = (held.join(t.person.select("per_id").hint("merge"), "per_id", "left_semi")
            .join(t.knowledge_skill.select("ks_code"), "ks_code", "left_semi").select("per_id", "ks_code"))
    return deal(held, t.has_skill.count(), "per_id").distinct()


# ------------------------------------------------------------------ jobs

def duplicate_keys_job(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_keys(Tables.read(spark, path))


def orphan_rows_job(spark: SparkSession, path: str) -> DataFrame:
    return orphan_rows(Tables.read(spark, path))


def column_violations_job(spark: SparkSession, path: str) -> DataFrame:
    return column_violations(Tables.read(spark, path))


def conform_group_codes_job(spark: SparkSession, path: str) -> DataFrame:
    return conform_group_codes(Tables.read(spark, path))


# ------------------------------------------------ SQL statements

def _duplicate_keys_sql() -> str:
    parts = []
    for table, key in KEYS.items():
        if table == "works":
            continue
        cols = ", ".join(key)
        text = ", ".join(f"CAST({c} AS VARCHAR)" for c in key)
        complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(f"SELECT '{table}' AS \"table\", concat_ws('|', {text}) AS key_value, count(*) AS rows "
                     f"FROM {table} WHERE {complete} GROUP BY {cols} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _orphan_rows_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", CAST({col} AS VARCHAR) AS value, count(*) AS rows "
        f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
        f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {col}"
        for child, col, parent, pcol in FOREIGN_KEYS)


def _column_violations_sql() -> str:
    parts = []
    for table, limits in LIMITS.items():
        rules = [(c, "not_null", f"{c} IS NULL") for c in NOT_NULL[table]]
        for c, limit in limits.items():
            if isinstance(limit, tuple):
                rules.append((c, "digits", f"length(replace(CAST({c} AS VARCHAR), '-', '')) > {limit[1]}"))
            else:
                rules.append((c, "length", f"length({c}) > {limit}"))
        parts += [f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", '{rule}' AS rule, count(*) AS rows "
                  f"FROM {table} WHERE {cond} HAVING count(*) > 0" for c, rule, cond in rules]
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
ORPHAN_ROWS_SQL = _orphan_rows_sql()
COLUMN_VIOLATIONS_SQL = _column_violations_sql()

CONFORM_GROUP_CODES_SQL = f"""
SELECT comp_id, ind_id, gid AS group_id,
  CASE WHEN ind_id IS NULL THEN 'null' WHEN gid IS NULL THEN 'not_numeric'
       WHEN gid NOT IN (SELECT ind_id FROM gics WHERE hierarchy = 'industry group') THEN 'unknown'
       ELSE 'ok' END AS status
FROM (SELECT comp_id, ind_id, {GROUP_ID_SQL} AS gid FROM company)"""

DISTINCT_SKILL_HOLDINGS_SQL = """
SELECT DISTINCT per_id, ks_code FROM has_skill
WHERE per_id IN (SELECT per_id FROM person) AND ks_code IN (SELECT ks_code FROM knowledge_skill)"""
