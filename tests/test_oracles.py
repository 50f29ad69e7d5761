"""Every job that has reference SQL gives the same rows as DuckDB running it.

The SQL states independently what each job computes; it runs over the same
Parquet tables, registered as DuckDB views under their table names.  Both
the small scale and the odd tables (nulls, repeats, untidy labels) are used.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tidewater.plans import dashboard, files, manifest, modeling, series, streams
from tidewater.plans.oracles import oracle_queries

TABLES = ["passengers", "voyages", "readings", "stations", "selections"]
MODULES = [manifest, series, dashboard, files, modeling, streams]
ORACLES = oracle_queries()
# Checked on an export the test writes itself (see test_sources.py).
BUILT_INPUT = {"csv_ingest_manifest"}


def job_for(name):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "passengers.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.mark.parametrize("name", sorted(n for n in ORACLES if n not in BUILT_INPUT))
def test_job_matches_reference_sql(spark, folder, name):
    got_df = job_for(name)(spark, folder)
    res = duck(folder).execute(ORACLES[name])
    want = res.fetchall()
    assert got_df.columns == [c[0] for c in res.description]
    assert_same_rows([tuple(r) for r in got_df.collect()], want)


def test_every_oracle_has_a_job():
    for name in ORACLES:
        if name not in BUILT_INPUT:
            assert callable(job_for(name))
