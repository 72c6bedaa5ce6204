"""Calendar flags of a usage day: weekend, holiday, storm season, event period.

Holidays are derived from rules, not a holiday library: the two Christmas to
New Year periods ending in the as-of year and the year before, plus Memorial
Day (last Monday of May), Labor Day (first Monday of September) and
Thanksgiving (fourth Thursday of November) of both years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.settings import STORM_COMPANIES, STORM_SEASON


def _next_weekday(after: dt.date, weekday: int) -> dt.date:
    """First date strictly after ``after`` falling on ``weekday`` (Mon=0)."""
    return after + dt.timedelta(days=(weekday - after.weekday() - 1) % 7 + 1)


def memorial_day(year: int) -> dt.date:
    return _next_weekday(dt.date(year, 5, 24), 0)


def labor_day(year: int) -> dt.date:
    return _next_weekday(dt.date(year, 8, 31), 0)


def thanksgiving(year: int) -> dt.date:
    return _next_weekday(dt.date(year, 11, 21), 3)


def holiday_dates(as_of: dt.date) -> list[dt.date]:
    """All holiday dates for a model run as of ``as_of``, ascending."""
    year = as_of.year
    days: set[dt.date] = set()
    for end_year in (year - 1, year):
        start = dt.date(end_year - 1, 12, 25)
        days.update(start + dt.timedelta(days=i) for i in range(8))
    for y in (year - 1, year):
        days.update((memorial_day(y), labor_day(y), thanksgiving(y)))
    return sorted(days)


def weekend_flag(day: Column) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7
    return F.dayofweek(day).isin(1, 7).cast("int")


def holiday_flag(day: Column, as_of: dt.date) -> Column:
    return day.isin(holiday_dates(as_of)).cast("int")


def hurricane_flag(opco: Column, day: Column, as_of: dt.date) -> Column:
    (m1, d1), (m2, d2) = STORM_SEASON
    start, end = dt.date(as_of.year, m1, d1), dt.date(as_of.year, m2, d2)
    in_season = day.between(F.lit(start), F.lit(end))
    return (opco.isin(list(STORM_COMPANIES)) & in_season).cast("int")


def covid_flag(day: Column, event_start: dt.date) -> Column:
    return (day > F.lit(event_start)).cast("int")


def calendar_flag_columns(
    opco: Column, day: Column, as_of: dt.date, event_start: dt.date
) -> list[Column]:
    """The four flags as int columns named weekend, holiday, hurricane, covid.

    A NULL opco or day gives 0, as a comparison that fails.
    """
    return [
        F.coalesce(weekend_flag(day), F.lit(0)).alias("weekend"),
        F.coalesce(holiday_flag(day, as_of), F.lit(0)).alias("holiday"),
        F.coalesce(hurricane_flag(opco, day, as_of), F.lit(0)).alias("hurricane"),
        F.coalesce(covid_flag(day, event_start), F.lit(0)).alias("covid"),
    ]
