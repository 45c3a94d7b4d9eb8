"""Queries with reference SQL agree with DuckDB over the same tables (sf0.01 and odd)."""

from __future__ import annotations

import duckdb
import pytest

from crosslink import jobs
from crosslink.sql import ORACLE_SQL

# Query names whose job function is named differently.
JOB_FOR = {"match_text": jobs.match_texts}


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("listing_events", "board_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    """Nested values in one shape: structs as sorted (field, value) pairs, lists as tuples."""
    if hasattr(v, "asDict"):
        return _canon(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, sf_medium, odd, name, which):
    folder = sf_medium if which == "sf0.01" else odd
    cols, expected = _duck(folder, ORACLE_SQL[name])
    job = JOB_FOR.get(name) or getattr(jobs, name)
    got = job(spark, folder).select(*cols).collect()
    spark_rows = sorted(repr(tuple(_canon(x) for x in r)) for r in got)
    duck_rows = sorted(repr(tuple(_canon(x) for x in r)) for r in expected)
    assert spark_rows == duck_rows
