"""ISO-8601 week arithmetic as column expressions, plus the scalar helpers for parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week_start(year: Column, week: Column) -> Column:
    """Monday of ISO week `week` of ISO year `year`; null if that week does not exist.

    The Monday is counted from 4 January, which always lies in week 1. A week
    number past the year's last week lands in the next ISO year and is rejected.
    """
    ok = year.between(1, 9999) & week.between(1, 53)
    jan4 = F.make_date(F.when(ok, year), F.lit(1), F.lit(4))
    monday = F.date_add(jan4, (week - 1) * 7 - F.weekday(jan4))
    return F.when(F.extract(F.lit("YEAROFWEEK"), monday) == year, monday)


def iso_week_label(year: Column, week: Column, week_start: Column) -> Column:
    """Display label: "Week 1  ·  Dec 29, 2026", or "Week 53 / 2025" for a week that does not exist."""
    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("nan"))

    valid = F.concat(
        F.lit("Week "), txt(week), F.lit("  ·  "),
        F.date_format(week_start, "MMM dd"), F.lit(", "), txt(year),
    )
    invalid = F.concat(F.lit("Week "), txt(week), F.lit(" / "), txt(year))
    return F.when(week_start.isNotNull(), valid).otherwise(invalid)


def iso_year_of(date: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), date)


def iso_week_of(date: Column) -> Column:
    return F.weekofyear(date)


# Scalar helpers for as-of parameters. They never touch data.

def monday_of(year: int, week: int) -> dt.date:
    return dt.date.fromisocalendar(year, week, 1)


def shift_week(year: int, week: int, delta: int) -> tuple[int, int]:
    """(year, week) moved by whole weeks across 52- and 53-week years."""
    iso = (monday_of(year, week) + dt.timedelta(weeks=delta)).isocalendar()
    return iso[0], iso[1]
