"""The command-line runner."""

from __future__ import annotations

import os

from vecsift.__main__ import job_names, main
from vecsift.plans import jobs


def test_lists_every_job():
    names = job_names()
    assert "semantic_search" in names and "top_stories" in names
    assert "attach_folder" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "stories")
    main(["top_stories", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == jobs.top_stories(spark, sf0001).count()
