"""rollcall: a Spark-native warehouse for game account sign-ups.

The library turns raw account sign-up rows into checked, privacy-aware
reporting tables:

    source table -> dated landing files -> bronze (append-only, with lineage)
      -> silver (one clean row per player) + quarantine
      -> gold (dimensions, a fact, a suppressed aggregate and a status row)

Every step is an ordinary function over DataFrames and Columns, so Catalyst
plans the whole flow and the work runs on the executors.

Subpackages:

* ``functions``  Column expressions (text standardisation, keys, calendar).
* ``operators``  Reusable DataFrame operators (cleaning, dedup, joins,
  aggregation, data-quality checks, disclosure control).
* ``sources``    Reads, the watermarked extract, landing files and table storage.
* ``plans``      Compositions that build the warehouse tables.
* ``streaming``  Structured Streaming ingest and stream-maintained tables.
* ``jobs``       Entry points ``job(spark, tables_dir)`` that read the named
  tables from a folder and return a DataFrame.
"""

from rollcall.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
