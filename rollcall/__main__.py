"""Run one job from the command line.

    python -m rollcall JOB TABLES_DIR [--out PATH] [--as-of 2024-07-01T08:00:00Z]
                       [--salt-file FILE] [--show N]

Under spark-submit the session takes the cluster's settings. The salt is read
from a file so that it never appears on a command line; without it, the
demo salt of the sample tables is used.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from rollcall.jobs import catalog
from rollcall.settings import DEFAULT, UTC


def _parse_time(text: str) -> datetime:
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def main(argv: list[str] | None = None) -> int:
    jobs = catalog()
    parser = argparse.ArgumentParser(prog="rollcall", description="Run one rollcall job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the named Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--as-of", help="run time, ISO 8601 (default: the settings' clock)")
    parser.add_argument("--salt-file", help="file whose first line is the player-id salt")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    settings = DEFAULT
    if args.as_of:
        settings = settings.at(_parse_time(args.as_of))
    if args.salt_file:
        with open(args.salt_file, encoding="utf-8") as fh:
            settings = replace(settings, salt=fh.readline().rstrip("\n"))

    spark = (
        SparkSession.builder.appName(f"rollcall-{args.job}")
        .config("spark.ui.enabled", "false")  # a batch job needs no web UI
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.tables_dir, settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
