"""Each job with a DuckDB statement beside its code returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from seismolake import jobs
from seismolake.oracle import oracle_statements

from .compare import assert_same, duck

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf_small, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf_small), duck(sf_small), STATEMENTS[name], name)
