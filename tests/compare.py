"""Compare a Spark result with the same query stated in SQL and run in DuckDB:
its column names, its rows and, where the SQL ends by ordering them, their order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

from talentframe.sources.schemas import SCHEMAS
from talentframe.sources.tables import table_path


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def order_columns(sql: str) -> list[str]:
    """The columns by which a statement orders its result, without table names."""
    last = re.search(r"ORDER BY ([^()]*)$", sql.strip())
    return [part.split()[0].split(".")[-1] for part in last[1].split(",")] if last else []


def assert_same_rows(spark_df, sql: str, con: duckdb.DuckDBPyConnection, rel_tol: float = 1e-9):
    found = con.execute(sql)
    names = [c[0] for c in found.description]
    assert spark_df.columns == names
    rows, expected = spark_rows(spark_df), found.fetchall()
    got, want = normalized(rows), normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
    for at in map(names.index, order_columns(sql)):
        assert [_norm(r[at]) for r in rows] == [_norm(r[at]) for r in expected], f"rows are not ordered by {names[at]}"
