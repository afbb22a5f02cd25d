"""The command-line runner and the job catalog."""

from __future__ import annotations

import os

from rollcall.__main__ import main
from rollcall.jobs import catalog


def test_catalog_lists_jobs_with_the_job_signature():
    jobs = catalog()
    assert "daily_registrations_suppressed" in jobs and "run_daily" in jobs
    assert "gold" not in jobs and "inputs" not in jobs


def test_runs_a_job_with_a_salt_file(spark, small_dir, scratch_dir):
    salt = os.path.join(scratch_dir, "salt")
    with open(salt, "w") as fh:
        fh.write("test-salt\n")  # made up for the test
    out = os.path.join(scratch_dir, "fact")
    assert main(["build_fact_registrations", small_dir, "--salt-file", salt, "--out", out]) == 0
    fact = spark.read.parquet(out)
    assert fact.count() > 0
    keys = {r["player_key"] for r in fact.select("player_key").collect()}
    assert len(keys) == fact.count()
