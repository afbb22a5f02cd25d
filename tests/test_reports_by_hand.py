"""Every report over the made-up warehouse, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from datetime import date
from hashlib import md5

import pytest

from rollcall.jobs import audits, checks, ingest, privacy, reports, warehouse
from tests.made_up import account, at, copy, write_tables

WEEK = {n: dt.datetime(2024, 6, n) for n in (3, 10)} | {25: dt.datetime(2023, 12, 25)}
FIRST, SECOND, THIRD, LAST_YEAR = date(2024, 6, 3), date(2024, 6, 4), date(2024, 6, 10), date(2023, 12, 31)
US = ("United States", "PC", "Adult", "Organic")
JP = ("Japan", "iOS", "Child", "Paid")
XX = ("Unknown",) * 4

WANT = {
    reports.weekly_registrations_by_region: [(WEEK[25], "NA", 1), (WEEK[3], "NA", 12), (WEEK[3], "APAC", 2), (WEEK[10], "Unknown", 1)],
    reports.monthly_registrations_by_channel: [("2023-12", "Organic", "None", 1), ("2024-06", "Organic", "None", 12), ("2024-06", "Paid", "Alpha", 2), ("2024-06", "Unknown", "Unknown", 1)],
    reports.minor_share_by_country: [("Japan", 2, 2, 1.0), ("United States", 13, 0, 0.0), ("Unknown", 1, 0, 0.0)],
    reports.consent_rate_by_platform: [("2023-12", "PC", 1, 1, 0, 0), ("2024-06", "PC", 12, 12, 0, 0), ("2024-06", "Unknown", 1, 0, 0, 1), ("2024-06", "iOS", 2, 0, 2, 0)],
    reports.channel_mix_daily_share: [(LAST_YEAR, "Organic", 1, 1.0), (FIRST, "Organic", 12, 1.0), (SECOND, "Paid", 2, 1.0), (THIRD, "Unknown", 1, 1.0)],
    reports.top_countries_per_day: [(LAST_YEAR, "United States", 1, 1), (FIRST, "United States", 12, 1), (SECOND, "Japan", 2, 1), (THIRD, "Unknown", 1, 1)],
    reports.hourly_signup_profile: [(12, "Mobile", 2), (12, "PC", 12), (12, "Unknown", 1), (23, "PC", 1)],
    reports.app_version_adoption: [(WEEK[25], "1.0", 1, 1.0), (WEEK[3], "1.0", 14, 1.0), (WEEK[10], None, 1, 1.0)],
    reports.campaign_lifetime: [("c1", "Paid", dt.datetime(2024, 6, 4, 12), dt.datetime(2024, 6, 4, 12), 2)],
    reports.country_source_mix: [("JP", 2, 0, 2, 0, 0), ("US", 13, 13, 0, 0, 0), ("XX", 1, 0, 0, 1, 0)],
    reports.monthly_age_band_mix: [("2023-12", "Adult", 2, 1, 1.0), ("2024-06", "Adult", 2, 12, 12 / 15), ("2024-06", "Child", 1, 2, 2 / 15), ("2024-06", "Unknown", 99, 1, 1 / 15)],
    audits.birth_year_rejections: [("too_early", 1)],
    privacy.quasi_identifier_risk: [(1, 2, 2), (2, 1, 2)],
    privacy.aggregate_restatements: [(FIRST, *US, None, 12, None, False), (SECOND, *JP, None, None, None, True), (THIRD, *XX, None, None, None, True)],
    privacy.suppression_rate_by_day: [(LAST_YEAR, 1, 1, 1, 1, 1.0), (FIRST, 1, 0, 12, 0, 0.0), (SECOND, 1, 1, 2, 2, 1.0), (THIRD, 1, 1, 1, 1, 1.0)],
    privacy.suppression_disclosure_audit: [(LAST_YEAR, *US, 1), (SECOND, *JP, 2), (THIRD, *XX, 1)],
    # At level 0 the row of 2023-12-31 joins the day's total only; all small cells of a day become one hidden row.
    privacy.coarsened_daily_registrations: [
        (LAST_YEAR, 4, *[None] * 6, None, True), (FIRST, 0, "NA", "United States", "PC", "PC", "Adult", "Organic", 12, False), (SECOND, 4, *[None] * 6, None, True), (THIRD, 4, *[None] * 6, None, True),
    ],
    checks.fact_quality_checks: [("relationships", "date_key", "20231231", 1)],  # before the calendar starts
    checks.aggregate_grain_check: [],
    warehouse.build_dim_channel: [
        (md5(member[0].encode()).hexdigest(), *member)
        for member in (("c1", "Paid", "Alpha"), ("c2", "Paid", "Beta"), ("__organic__", "Organic", "None"), ("__unknown__", "Unknown", "Unknown"))
    ],
    warehouse.silver_as_of: [("d", dt.datetime(2023, 12, 31, 23), LAST_YEAR, "pc", "US", "billing", 1990, None, "1.0", False, True, dt.datetime(2024, 1, 1, 5), "/landing/20240101T05", dt.datetime(2024, 4, 1))],
}


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("made-up") / "tables"))


@pytest.mark.parametrize("job", WANT, ids=lambda job: job.__name__)
def test_report(spark, made_up, job):
    assert rows(job(spark, made_up)) == sorted(WANT[job], key=str)


def test_cube_has_every_subtotal_and_hides_small_ones(spark, made_up):
    cube = rows(reports.registration_rollup_cube(spark, made_up))
    shown = [("NA", "PC", "Adult", 0, 13), ("NA", "PC", None, 4, 13), ("NA", None, "Adult", 2, 13), ("NA", None, None, 6, 13), (None, "PC", "Adult", 1, 13), (None, "PC", None, 5, 13), (None, None, "Adult", 3, 13), (None, None, None, 7, 16)]
    assert len(cube) == 3 * 7 + 1
    assert sorted((r[:5] for r in cube if not r[5]), key=str) == sorted(shown, key=str)


def test_calendars_have_no_gaps(spark, made_up):
    daily = {(r["date_day"], r["region"]): (r["daily"], r["rolling_7d"]) for r in reports.rolling_7day_registrations(spark, made_up).collect()}
    assert len(daily) == 162 * 3  # 2024-01-01 to 2024-06-10
    assert [daily[date(2024, 6, n), "NA"] for n in (2, 3, 9, 10)] == [(0, 0), (12, 12), (0, 12), (0, 0)]
    weekly = {(r["week_start"], r["platform_family"]): tuple(r)[2:] for r in reports.week_over_week_growth(spark, made_up).collect()}
    assert len(weekly) == 24 * 3
    assert (weekly[WEEK[3], "PC"], weekly[WEEK[10], "PC"]) == ((12, 0, None), (0, 12, -1.0))


def test_merge_differs_where_the_first_copy_is_out_of_reach(spark, scratch_dir):
    bronze = [copy(account("g", at(5, 10)), at(5, 11)), copy(account("h", at(5, 29))), copy(account("g", at(5, 12), "ios"), at(6, 20)), copy(account("i", at(6, 19)))]
    folder = write_tables(spark, f"{scratch_dir}/t", bronze)
    assert rows(ingest.incremental_vs_full_diff(spark, folder)) == [("g", "different", dt.datetime(2024, 5, 10, 12), dt.datetime(2024, 5, 12, 12))]


