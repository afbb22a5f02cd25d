"""A small warehouse made up for tests: few players, whose place in every report can be worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from rollcall.settings import UTC
from rollcall.sources.tables import ACCOUNT_SCHEMA, BRONZE_SCHEMA, LOOKUP_SCHEMAS

LOOKUPS = {
    "country_codes": [("US", "USA", "United States", "NA"), ("JP", "JPN", "Japan", "APAC"), ("XX", "XXX", "Unknown", "Unknown")],
    "platforms": [("pc", "PC", "PC"), ("ios", "iOS", "Mobile"), ("unknown", "Unknown", "Unknown")],
    "age_bands": [("Child", 0, 17, True, 1), ("Adult", 18, 120, False, 2), ("Unknown", None, None, False, 99)],
    "campaigns": [("c1", "Paid", "Alpha"), ("c2", "Paid", "Beta")],
}


def at(month: int, day: int, hour: int = 12, year: int = 2024) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def account(player, created, platform="PC ", country="us", source="billing", born=1990, campaign=None, version="1.0", internal=False, consent=True):
    return (player, created, platform, country, source, born, campaign, version, internal, consent, None)


def copy(row: tuple, loaded: datetime | None = None) -> tuple:
    """A bronze copy of an account, loaded at five the morning after its sign-up unless told otherwise."""
    loaded = loaded or (row[1] + timedelta(days=1)).replace(hour=5)
    return (*row, loaded, f"/landing/{loaded:%Y%m%dT%H}", loaded.date())


# Twelve alike on a Monday, two Japanese children the day after, one of whom nothing is known a week later,
# and one on the last evening before the calendar starts.
MONDAY = [account(f"a{n}", at(6, 3)) for n in range(12)]
CHILDREN = [account(f"b{n}", at(6, 4), "iPhone", "JPN", "IP_GEO", 2010, "c1", consent=False) for n in range(2)]
STRANGER = account("c", at(6, 10), "stadia", "??", None, 1850, "other", None, None, None)
EARLY = account("d", at(12, 31, 23, 2023))
STAFF = account("e", at(6, 5), internal=True)

BRONZE = [
    *map(copy, [*MONDAY, *CHILDREN, STRANGER, EARLY, STAFF]),
    copy(account("a0", at(6, 3), "ios", "jp"), at(6, 20, 5)),  # a later copy with other values
    copy(account("e", at(6, 5)), at(6, 20, 5)),  # no longer flagged, but the first copy was
    copy(account(None, at(6, 6))),
    copy(account("f", None), at(6, 20, 5)),
]


def write_tables(spark, folder: str, bronze=BRONZE, accounts=None) -> str:
    """Write the tables to ``folder``; the source has each bronze player once unless told otherwise."""
    accounts = accounts if accounts is not None else [*MONDAY, *CHILDREN, STRANGER, EARLY, STAFF]
    frames = {"raw_registrations": (bronze, BRONZE_SCHEMA), "accounts": (accounts, ACCOUNT_SCHEMA)}
    frames |= {name: (rows, LOOKUP_SCHEMAS[name]) for name, rows in LOOKUPS.items()}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
