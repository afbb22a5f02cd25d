"""Run parameters in one place.

Every job takes its clock from ``Settings.as_of`` instead of calling ``now()``,
so a rerun over the same inputs gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

UTC = timezone.utc


@dataclass(frozen=True)
class Settings:
    """Parameters of the daily sign-up run.

    ``as_of`` defaults to the close of the bundled sample period; production
    runs pass the real run time. ``salt`` defaults to the public demo salt of
    the sample tables; production runs must pass their own secret.
    """

    as_of: datetime = datetime(2024, 7, 1, 8, 0, 0, tzinfo=UTC)
    # Extract: re-read this much before the stored watermark.
    extract_overlap: timedelta = timedelta(hours=1)
    # Extract start when no watermark is stored yet (no overlap applied).
    extract_start: datetime = datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)
    # Reconciliation: complete days checked and the relative tolerance.
    reconcile_days: int = 7
    reconcile_tolerance: Decimal = Decimal("0.005")
    # Silver: bronze re-read window, by ingestion time.
    lookback_days: int = 3
    # Disclosure control: smallest published cell.
    min_cell_size: int = 10
    # Calendar dimension: first day and days after as_of's date.
    calendar_start: date = date(2024, 1, 1)
    calendar_days_ahead: int = 365
    # Quarantine: rows kept (days before as_of's midnight) and warning window.
    quarantine_retention_days: int = 30
    quarantine_warning_days: int = 1
    # Freshness grades of the newest bronze load, in hours.
    freshness_warn_hours: float = 26.0
    freshness_error_hours: float = 48.0
    # Salt appended to player ids before hashing.
    salt: str = "demo-salt"

    def at(self, as_of: datetime) -> "Settings":
        """The same settings with another run time."""
        return replace(self, as_of=as_of)

    @property
    def as_of_date(self) -> date:
        return self.as_of.astimezone(UTC).date()

    def midnight_days_before(self, days: int) -> datetime:
        """Midnight UTC ``days`` days before as_of's date."""
        d = self.as_of_date - timedelta(days=days)
        return datetime(d.year, d.month, d.day, tzinfo=UTC)


DEFAULT = Settings()
