"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Money rounded to cents may differ by one cent where a double sits on a half cent:
# Spark rounds the value's exact decimal form, DuckDB its product by 100.
CENT = 0.0100001

LENDING_TABLES = ("markets", "indicators", "institutions", "customers", "loans", "payments")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LENDING_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v if not isinstance(v, float) else round(v, 4))) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return columns, [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in index) for r in rows]


def assert_same_rows(spark_df, con, sql, columns=None, rel=1e-9, ordered=False, abs_tol=1e-6, cents=None):
    """Assert the Spark frame and the SQL return the same multiset of rows (or sequence when ``ordered``).

    Columns whose name the pattern ``cents`` finds may differ by one cent.
    """
    columns, left = spark_rows(spark_df, columns)
    right = duck_rows(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            allowed = CENT if cents and cents.search(c) else abs_tol
            assert _close(x, y, rel, allowed), f"row {i} column {c}: spark {x!r} vs sql {y!r}\nspark {a}\nsql   {b}"
