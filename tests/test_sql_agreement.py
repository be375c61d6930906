"""Every query with a SQL statement of its result agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from grantgraph.plans import graph, patent_graph, patents
from grantgraph.plans.sql import result_sql
from tests.helpers import duck, duck_rows, rows

SQL = result_sql()


def query(name):
    for module in (patents, graph, patent_graph):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    df = query(name)(spark, path)
    assert rows(df) == duck_rows(con, SQL[name], df.columns)


def test_flagship_values_at_sf001(spark, data_dir):
    top = patents.top_assignees(spark, f"{data_dir}/sf0.01").collect()
    assert len(top) == 10
    counts = [r["count"] for r in top]
    assert counts == sorted(counts, reverse=True)
