"""Comparison helpers for tests: rows as hashable, order-free multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "patent", "assignee", "patent_assignee", "graph_vertices", "graph_edges",
    "vertex_changes", "edge_changes", "graph_keys", "graph_pairs",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return Counter(tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall())


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
