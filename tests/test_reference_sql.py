"""Batch jobs against the reference SQL, run by DuckDB on the same tables."""

import os

import pytest

from frames import compare, duck
from txwatch import jobs
from txwatch.plans.reference_sql import BY_JOB


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(os.path.join(data_root, name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    base = os.path.join(data_root, folder)
    problem = compare(getattr(jobs, name)(spark, base), connections[folder], BY_JOB[name])
    assert problem is None, problem


def test_reference_sql_is_not_empty(connections):
    con = connections["sf0.01"]
    for name in ("window_counts", "all_alerts", "travel_legs", "alert_store_merge"):
        assert con.execute(f"SELECT count(*) FROM ({BY_JOB[name]})").fetchone()[0] > 0
