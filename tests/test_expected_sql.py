"""Every job with expected-result SQL returns the rows that the SQL states, at two sample scales."""

from __future__ import annotations

import pytest

from strata.plans import catalog_jobs, jobs
from strata.plans.sql import available, expected_sql
from tests.oracle import assert_same_rows, duckdb_rows

JOBS = {name: getattr(jobs, name, None) or getattr(catalog_jobs, name, None) for name in available()}
JOBS = {name: job for name, job in JOBS.items() if job is not None}

# Jobs that pick any one of several different rows tied on time; the tables with
# repeated keys hold such ties, so only the tie-free sample is compared row by row.
TIE_DEPENDENT = {"latest_reading_version"}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_expected_sql(spark, request, scale, name):
    if scale == "odd" and name in TIE_DEPENDENT:
        pytest.skip("the result among rows tied on time is any one of them")
    folder = request.getfixturevalue(scale)
    df = JOBS[name](spark, folder)
    cols, expected = duckdb_rows(folder, expected_sql(name))
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(df.collect(), expected, cols)
