"""Job entry points: ``job(spark, tables_dir, settings=DEFAULT) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name, for command-line and scheduler use."""
    from rollcall.jobs import audits, checks, daily, ingest, maintenance, privacy, reports, streams, warehouse

    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (warehouse, checks, reports, audits, ingest, maintenance, daily, privacy, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs[name] = fn
    for helper in ("inputs", "gold", "silver", "source_snapshots", "merged_silver", "silver_runs"):
        jobs.pop(helper, None)
    return jobs
