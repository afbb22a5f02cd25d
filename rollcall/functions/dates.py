"""Calendar expressions: date spine, calendar attributes, age at an event."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_spine(spark: SparkSession, start: date, end: date, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both inclusive.

    Built from ``spark.range`` so the days are generated across tasks.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(start).cast("date").alias(name)).limit(0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )


def date_key(col: Column | str) -> Column:
    """The yyyyMMdd integer of a date."""
    d = _col(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_attributes(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add the calendar columns of the date dimension.

    ``week_start`` is the Monday of the week as a timestamp (midnight, session
    time zone) and ``is_weekend`` flags Saturday and Sunday.
    """
    d = F.col(date_col)
    return df.select(
        date_key(d).alias("date_key"),
        d.alias(date_col),
        F.date_trunc("week", d).alias("week_start"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def age_at_event(ts: Column | str, birth_year: Column | str) -> Column:
    """Whole years between the birth year and the event's year; birthdays are ignored."""
    return F.year(_col(ts)) - _col(birth_year)
