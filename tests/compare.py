"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = (
    "txn_export",
    "fraud_key",
    "fact_loaded",
    "customer_loaded",
    "merchant_loaded",
    "location_loaded",
    "channel_loaded",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables below TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
