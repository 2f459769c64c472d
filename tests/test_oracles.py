"""Every exact job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from ticketlens.plans import directory as dj
from ticketlens.plans import enrichment as ej
from ticketlens.plans import reference_sql
from ticketlens.plans import issues as ij
from ticketlens.plans import transcripts as tj
from ticketlens.streaming import jobs as sj

JOBS = {name: next(getattr(m, name) for m in (dj, tj, ij, ej, sj) if hasattr(m, name))
        for name in reference_sql.all_sql()}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no tables at {base}")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{base}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return base, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    base, con = tables
    df = JOBS[name](spark, base)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    res = con.execute(reference_sql.all_sql()[name])
    assert [d[0] for d in res.description] == df.columns
    want = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    assert got == want
