"""Run a DuckDB statement over a table folder and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, root: str, sql: str) -> list[str]:
    """Differences between a DataFrame and a statement, as readable lines."""
    cols, expected = duck_rows(root, sql)
    if list(df.columns) != cols:
        return [f"columns {df.columns} != {cols}"]
    got = normalize(df.collect())
    want = normalize(expected)
    if got == want:
        return []
    gs, ws = set(got), set(want)
    out = [f"rows {len(got)} vs {len(want)}"]
    out += [f"only spark: {r}" for r in list(gs - ws)[:5]]
    out += [f"only duckdb: {r}" for r in list(ws - gs)[:5]]
    return out
