"""Jobs compared with their reference SQL on the sf0.01 tables and the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from vecsift.plans import jobs
from vecsift.plans import sql as reference_sql


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables")
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql.load(name))
