"""Run a job and its reference SQL on one tables folder and compare the rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from wattflow.plans import jobs
from wattflow.plans.reference import reference_sql
from wattflow.sources.tables import FEED_TABLES


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_rows(spark, name: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def compare(spark, name: str, tables_dir: str) -> tuple[bool, str]:
    cols, srows = spark_rows(spark, name, tables_dir)
    con = duck_connection(tables_dir)
    cur = con.execute(reference_sql()[name])
    dcols = [d[0] for d in cur.description]
    if dcols != cols:
        return False, f"columns differ: spark {cols} sql {dcols}"
    drows = sorted(
        (tuple(_norm(x) for x in r) for r in cur.fetchall()),
        key=lambda r: tuple("" if x is None else str(x) for x in r),
    )
    if srows == drows:
        return True, f"{len(srows)} rows"
    only_s = [r for r in srows if r not in set(drows)]
    only_d = [r for r in drows if r not in set(srows)]
    return False, f"spark {len(srows)} sql {len(drows)}; only spark {only_s[:3]}; only sql {only_d[:3]}"
