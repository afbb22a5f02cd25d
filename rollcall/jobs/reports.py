"""Analytics reports over the star schema and silver.

Reports on the fact start from ``star_cells``: fact rows counted per key
combination and then joined to the dimensions, so every join and the final
grouping work on cells instead of players. Calendar grids (every day or week
by every region or family) are generated with ``sequence`` up to the data's
own last date, never by pairing tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.jobs.warehouse import gold, inputs, silver
from rollcall.operators.aggregates import suppress_small_cells
from rollcall.plans.marts import star_cells
from rollcall.settings import DEFAULT, Settings

# First day of the reporting calendar grids.
GRID_START = date(2024, 1, 1)


def _week(col: str) -> Column:
    """Monday 00:00 (session time zone, UTC) of the week holding the date."""
    return F.date_trunc("week", F.col(col))


def _month(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def _n(col: str = "n") -> Column:
    return F.sum(col).cast("bigint")


def _share(part: str, partition: list[str]) -> Column:
    return (F.col(part) / F.sum(part).over(Window.partitionBy(*partition))).cast("double")


def filled_series(
    counts: DataFrame,
    labels: DataFrame,
    label: str,
    time_col: str,
    value: str,
    start: Column,
    step: Column,
    last: DataFrame,
) -> DataFrame:
    """``counts`` on a complete grid: every time from ``start`` to the latest time in
    ``last`` by every label in ``labels``; missing counts are 0.

    ``last`` is reduced to its latest time by a global aggregate (partial
    maxima per task, so one row crosses the network); that row and one row
    per label are then combined with a window over a single partition. This
    keeps the heavy input in one plan, where a scalar subquery would be
    planned and computed again.
    """
    marks = labels.select(
        F.col(label), F.lit(None).cast(last.schema[time_col].dataType).alias(time_col), F.lit(True).alias("_grid")
    )
    ends = last.agg(F.max(time_col).alias(time_col)).select(
        F.lit(None).cast("string").alias(label), F.col(time_col), F.lit(False).alias("_grid")
    )
    stacked = marks.unionByName(ends).withColumn("_last", F.max(time_col).over(Window.partitionBy()))
    times = F.when(F.col("_last") >= start, F.sequence(start, F.col("_last"), step))
    grid = stacked.where("_grid").select(label, F.explode(times).alias(time_col))
    return grid.join(counts, [time_col, label], "left").select(
        time_col, label, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )


def weekly_registrations_by_region(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Registrations per calendar week, from its Monday, and region; sign-ups before the calendar's first day count too."""
    cells = star_cells(gold(spark, tables_dir, settings))
    return cells.groupBy(_week("registration_date").alias("week_start"), "region").agg(_n().alias("registrations"))


def monthly_registrations_by_channel(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Registrations per month, channel and partner, organic and unknown included."""
    cells = star_cells(gold(spark, tables_dir, settings))
    return cells.groupBy(_month("registration_date").alias("year_month"), "channel", "partner").agg(
        _n().alias("registrations")
    )


def registration_rollup_cube(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Registrations by region, platform family and age band with all subtotals, small cells hidden.

    ``level`` is a bitmask of the rolled-up attributes: 1 region, 2 platform
    family, 4 age band; 7 is the grand total.
    """
    cells = star_cells(gold(spark, tables_dir, settings), fact_cols=())
    cube = cells.cube("region", "platform_family", "age_band_label").agg(
        _n().alias("n"),
        (
            F.grouping("region") + F.grouping("platform_family") * 2 + F.grouping("age_band_label") * 4
        ).cast("int").alias("level"),
    )
    out = suppress_small_cells(cube, "n", settings.min_cell_size)
    return out.select("region", "platform_family", "age_band_label", "level", "registration_count", "is_suppressed")


def minor_share_by_country(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Share of new players in a minor age band, per country (the Unknown band is not a minor)."""
    cells = star_cells(gold(spark, tables_dir, settings), fact_cols=())
    return cells.groupBy("country_name").agg(
        _n().alias("players"),
        F.sum(F.when(F.col("is_minor"), F.col("n")).otherwise(0)).cast("bigint").alias("minors"),
    ).withColumn("minor_share", (F.col("minors") / F.col("players")).cast("double"))


def consent_rate_by_platform(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Analytics consent per month and platform: consented, declined and not asked (NULL)."""
    cells = star_cells(gold(spark, tables_dir, settings), fact_cols=("registration_date", "consent_analytics"))
    c = F.col("consent_analytics")
    out = cells.groupBy(_month("registration_date").alias("year_month"), "platform_name").agg(
        F.sum(F.when(c, F.col("n")).otherwise(0)).cast("bigint").alias("consented"),
        F.sum(F.when(~c, F.col("n")).otherwise(0)).cast("bigint").alias("declined"),
        F.sum(F.when(c.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("not_asked"),
    )
    players = (F.col("consented") + F.col("declined") + F.col("not_asked")).cast("bigint")
    return out.select("year_month", "platform_name", players.alias("players"), "consented", "declined", "not_asked")


def channel_mix_daily_share(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Each channel's registrations and share of the day's registrations."""
    cells = star_cells(gold(spark, tables_dir, settings))
    daily = cells.groupBy("registration_date", "channel").agg(_n().alias("registrations"))
    return daily.withColumn("share", _share("registrations", ["registration_date"]))


def rolling_7day_registrations(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Daily and trailing seven-day registrations per region, days without sign-ups as zero.

    The grid runs from the calendar start to the fact's last registration
    date for every region in the country lookup.
    """
    g = gold(spark, tables_dir, settings)
    cells = star_cells(g)
    daily = cells.groupBy(F.col("registration_date").alias("date_day"), "region").agg(_n().alias("daily"))
    regions = inputs(spark, tables_dir).country_codes.select("region").distinct()
    fact_days = g.fact.select(F.col("registration_date").alias("date_day"))
    filled = filled_series(
        daily, regions, "region", "date_day", "daily", F.lit(GRID_START), F.expr("INTERVAL 1 DAY"), fact_days
    )
    w = Window.partitionBy("region").orderBy("date_day").rowsBetween(-6, 0)
    return filled.withColumn("rolling_7d", F.sum("daily").over(w).cast("bigint"))


def week_over_week_growth(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Weekly registrations per platform family and growth against the previous week.

    Weeks run from the week of the calendar start to the week of the last
    registration, for every family in the platform lookup; empty weeks are 0.
    """
    g = gold(spark, tables_dir, settings)
    cells = star_cells(g)
    weekly = cells.groupBy(_week("registration_date").alias("week_start"), "platform_family").agg(
        _n().alias("registrations")
    )
    families = inputs(spark, tables_dir).platforms.select("platform_family").distinct()
    fact_weeks = g.fact.select(_week("registration_date").alias("week_start"))
    filled = filled_series(
        weekly,
        families,
        "platform_family",
        "week_start",
        "registrations",
        F.date_trunc("week", F.lit(GRID_START)),
        F.expr("INTERVAL 7 DAYS"),
        fact_weeks,
    )
    w = Window.partitionBy("platform_family").orderBy("week_start")
    prev = F.lag("registrations").over(w)
    out = filled.withColumn("prev_registrations", prev.cast("bigint"))
    p = F.col("prev_registrations")
    growth = F.when(p.isNull() | (p == 0), F.lit(None)).otherwise(F.col("registrations") / p - 1)
    return out.withColumn("growth", growth.cast("double"))


def top_countries_per_day(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """The three countries with most registrations each day; ties share a rank and are all kept."""
    cells = star_cells(gold(spark, tables_dir, settings))
    daily = cells.groupBy("registration_date", "country_name").agg(_n().alias("registrations"))
    w = Window.partitionBy("registration_date").orderBy(F.col("registrations").desc())
    ranked = daily.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= 3)


def hourly_signup_profile(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Silver sign-ups per UTC hour of day and platform family."""
    s = silver(spark, tables_dir, settings)
    per_code = s.groupBy(F.hour("registered_at").alias("hour"), "platform_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    platforms = inputs(spark, tables_dir).platforms.select("platform_code", "platform_family")
    return (
        per_code.join(platforms, "platform_code")
        .groupBy(F.col("hour").cast("int").alias("hour"), "platform_family")
        .agg(_n().alias("players"))
    )


def app_version_adoption(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Client version mix of new players per week (a NULL version is its own group)."""
    s = silver(spark, tables_dir, settings)
    weekly = s.groupBy(_week("registration_date").alias("week_start"), "app_version").agg(
        F.count(F.lit(1)).alias("players")
    )
    return weekly.withColumn("share", _share("players", ["week_start"]))


def campaign_lifetime(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """First and last sign-up and player count per listed campaign (exact id match)."""
    s = silver(spark, tables_dir, settings)
    per_id = s.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.min("registered_at").alias("first_at"),
        F.max("registered_at").alias("last_at"),
        F.count(F.lit(1)).alias("players"),
    )
    campaigns = inputs(spark, tables_dir).campaigns.select("campaign_id", "channel")
    return per_id.join(campaigns, "campaign_id").select("campaign_id", "channel", "first_at", "last_at", "players")


def internal_account_report(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Source accounts per sign-up day: flagged internal, flagged external and unflagged."""
    accounts = inputs(spark, tables_dir).accounts
    flag = F.col("is_internal")
    return (
        accounts.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("created_date"))
        .agg(
            F.count_if(flag).cast("bigint").alias("internal"),
            F.count_if(~flag).cast("bigint").alias("external"),
            F.count_if(flag.isNull()).cast("bigint").alias("unflagged"),
            F.count(F.lit(1)).cast("bigint").alias("total"),
        )
    )


def country_source_mix(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """How each resolved country was determined: billing, IP location, unknown or other."""
    s = silver(spark, tables_dir, settings)
    src = F.col("country_source")
    known = ("billing", "ip_geo", "unknown")
    return s.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.count_if(src == F.lit(k)).cast("bigint").alias(k) for k in known],
        F.count_if(~src.isin(*known) | src.isNull()).cast("bigint").alias("other"),
    )


def monthly_age_band_mix(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Age band mix of new players per month, with the band's display order."""
    cells = star_cells(gold(spark, tables_dir, settings))
    monthly = cells.groupBy(
        _month("registration_date").alias("year_month"),
        "age_band_label",
        F.col("age_band_sort").alias("sort_order"),
    ).agg(_n().alias("players"))
    return monthly.withColumn("share", _share("players", ["year_month"]))
