"""Typed conversion of text extracts: turn a table whose columns arrive as
text (CSV, literal inserts) into its declared types, reporting every value
that does not convert instead of failing the job or silently nulling it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.sources.schemas import SCHEMAS


def _convert(name: str, dtype: T.DataType, padded_dates: bool) -> F.Column:
    text = F.trim(name)
    if isinstance(dtype, T.DateType):
        text = text if padded_dates else F.col(name)
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(text)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Whole numbers of the tables have at most eight digits.
        return F.when(text.rlike(r"^-?[0-9]{1,8}\z"), text.cast(dtype))
    return F.col(name)


def conform(raw: DataFrame, table: str, padded_dates: bool = True) -> tuple[DataFrame, DataFrame]:
    """(typed, failures): `raw` converted to the declared schema of `table`,
    and (table, column, value, rows) for non-null text that did not convert.
    Text columns are kept exactly as given. Blanks around numbers are ignored,
    around dates only with `padded_dates`."""
    fields = SCHEMAS[table].fields
    raw = raw.select(*[F.col(f.name).cast("string").alias(f.name) for f in fields])
    typed = {f.name: _convert(f.name, f.dataType, padded_dates) for f in fields}
    lost = [F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("value")))
            for f in fields if not isinstance(f.dataType, T.StringType)]
    cells = F.filter(F.array(*lost), lambda c: c.isNotNull()) if lost else F.expr("cast(array() AS array<struct<column: string, value: string>>)")
    failures = (raw.select(F.explode(cells).alias("c")).groupBy("c.column", "c.value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table"), "column", "value", "rows"))
    return raw.select(*[c.alias(name) for name, c in typed.items()]), failures


def convert_feed(feed: dict[str, DataFrame], out: str) -> DataFrame:
    """Store the tables of a text feed typed, with every row, as `out`/<table>,
    and what did not convert as `out`/_failures, which is returned: (table,
    column, value, rows). Dates must be exactly YYYY-MM-DD. `out` must be new."""
    reports = []
    for name, raw in feed.items():
        typed, failures = conform(raw, name, padded_dates=False)
        typed.write.parquet(f"{out}/{name}")
        reports.append(failures)
    report = reduce(DataFrame.unionByName, reports)
    report.write.parquet(f"{out}/_failures")
    return report.sparkSession.read.schema(report.schema).parquet(f"{out}/_failures")
