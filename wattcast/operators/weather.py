"""Hourly station temperatures to per-day degree-hour features.

All steps work on the distinct hourly reports of the served sites within the
lookback.  The reports are hash-partitioned once by (airport, date); the
de-duplication, the per-day report count and the 24-hour pivot all reuse that
partitioning, so the weather side is shuffled exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.calendar import calendar_flag_columns
from wattcast.functions.degree_rules import (
    cooling_base,
    cooling_degree_hours,
    cooling_cell,
    heating_base,
    heating_cell,
    heating_degree_hours,
)
from wattcast.operators.readings import lookback_start
from wattcast.settings import DEGREE_BASES, DEGREE_COLUMNS, FEATURES, HOURS, LOOKBACK_DAYS, SERVED_SITES, STORM_COMPANIES


def hourly_temps(
    weather: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    site_ids: Sequence[str] = SERVED_SITES,
) -> DataFrame:
    """Distinct (site, wall time, temperature) reports with date and hour.

    No upper time bound.  Reports of one hour at other minutes or with other
    temperatures stay separate rows; NULL temperatures compare equal.
    """
    start = lookback_start(as_of, lookback_days)
    rows = weather.where(
        F.col("site_id").isin(list(site_ids))
        & (F.col("date_hr_lwt") >= F.lit(start).cast("timestamp_ntz"))
    ).select(
        F.col("site_id").alias("airport"),
        F.to_date("date_hr_lwt").alias("date"),
        F.hour("date_hr_lwt").alias("hour"),
        F.col("date_hr_lwt").alias("date_hour"),
        F.col("surf_temp_fht").alias("temp"),
    )
    return rows.repartition("airport", "date").dropDuplicates()


def _day_window() -> Window:
    return Window.partitionBy("airport", "date")


def with_hour_count(hourly: DataFrame) -> DataFrame:
    """Adds ``hour_cnt``: the number of hourly rows of the same site and date."""
    return hourly.withColumn("hour_cnt", F.count(F.lit(1)).over(_day_window()))


def site_day_hour_counts(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("airport", "date").agg(F.count(F.lit(1)).alias("hour_cnt"))


def degree_hours(
    hourly_counted: DataFrame, bases: Mapping[str, tuple[int, int]] = DEGREE_BASES
) -> DataFrame:
    """Per hourly row: cooling- and heating-side degree-hours (see degree_rules)."""
    site, temp, n = F.col("airport"), F.col("temp"), F.col("hour_cnt")
    return hourly_counted.select(
        "airport",
        "date",
        "hour",
        "temp",
        cooling_degree_hours(site, temp, n, bases).alias("cdd"),
        heating_degree_hours(site, temp, n, bases).alias("hdd"),
    )


def _hour_rows_to_wide(per_hour: DataFrame, bases: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Pivot one row per (airport, date, hour) into the 48 wide cells.

    ``per_hour`` holds ``n`` (reports in the hour) and ``temp`` (the report
    that counts).  hour_cnt is the day's report count, a window sum over the
    same (airport, date) partitioning; the rule is applied per hour row with
    the site's bases looked up once, then 48 conditional maxima spread the
    hours into columns (each (airport, date, hour) has one row, so the maximum
    is that row's value and an absent hour gives NULL).
    """
    counted = per_hour.select(
        "airport",
        "date",
        "hour",
        F.sum("n").over(_day_window()).alias("hour_cnt"),
        "temp",
        cooling_base(F.col("airport"), bases).alias("_cool"),
        heating_base(F.col("airport"), bases).alias("_heat"),
    )
    cells = counted.select(
        "airport",
        "date",
        "hour",
        heating_cell(F.col("temp"), F.col("hour_cnt"), F.col("_heat")).alias("hdd"),
        cooling_cell(F.col("temp"), F.col("hour_cnt"), F.col("_cool")).alias("cdd"),
    )
    aggs = []
    for h in HOURS:
        in_hour = F.col("hour") == F.lit(h)
        aggs.append(F.max(F.when(in_hour, F.col("hdd"))).alias(f"HDD_HOUR_{h}"))
        aggs.append(F.max(F.when(in_hour, F.col("cdd"))).alias(f"CDD_HOUR_{h}"))
    return cells.groupBy("airport", "date").agg(*aggs)


def degree_hours_wide(
    hourly: DataFrame, bases: Mapping[str, tuple[int, int]] = DEGREE_BASES
) -> DataFrame:
    """One row per (airport, date): HDD_HOUR_h, CDD_HOUR_h for h = 0..23.

    Of several reports in one hour the one with the lowest temperature counts
    (a NULL temperature only when the hour has nothing else, and it gives 0).
    Hours without a report give NULL cells.  The pivot values are fixed to
    0..23: no extra job to find them and a stable schema.  All steps reuse the
    (airport, date) partitioning of ``hourly``.
    """
    per_hour = hourly.groupBy("airport", "date", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("temp").alias("temp")
    )
    return _hour_rows_to_wide(per_hour, bases)


def degree_hours_wide_first_report(
    weather: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    site_ids: Sequence[str] = SERVED_SITES,
    bases: Mapping[str, tuple[int, int]] = DEGREE_BASES,
) -> DataFrame:
    """Wide degree-hours taking, in each hour, the report that came first.

    "First" is the earliest wall-clock minute of the hour; reports at the same
    wall time (the repeated hour of a fall-back day) go by the earliest
    arrival (``received_at``), then the lowest temperature.  The count of
    distinct reports per day is as in :func:`degree_hours_wide`.
    """
    start = lookback_start(as_of, lookback_days)
    rows = weather.where(
        F.col("site_id").isin(list(site_ids))
        & (F.col("date_hr_lwt") >= F.lit(start).cast("timestamp_ntz"))
    ).select(
        F.col("site_id").alias("airport"),
        F.to_date("date_hr_lwt").alias("date"),
        F.hour("date_hr_lwt").alias("hour"),
        F.col("date_hr_lwt").alias("date_hour"),
        F.col("surf_temp_fht").alias("temp"),
        "received_at",
    )
    reports = (
        rows.repartition("airport", "date")
        .groupBy("airport", "date", "hour", "date_hour", "temp")
        .agg(F.min("received_at").alias("received_at"))
    )
    order = F.struct(
        F.col("date_hour"), F.col("received_at"), F.col("temp").isNull(), F.col("temp")
    )
    per_hour = reports.groupBy("airport", "date", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("_first")
    )
    return _hour_rows_to_wide(per_hour.select("airport", "date", "hour", "n", F.col("_first.temp").alias("temp")), bases)


def site_days_missing_hours(hourly: DataFrame) -> DataFrame:
    """Site-days with at least one report but not every hour 0..23."""
    present = [F.max((F.col("hour") == F.lit(h)).cast("int")) for h in HOURS]
    return (
        hourly.groupBy("airport", "date")
        .agg((F.lit(len(HOURS)) - sum(present[1:], present[0])).cast("int").alias("missing_hours"))
        .where(F.col("missing_hours") > 0)
    )


def day_totals(wide: DataFrame) -> tuple[Column, Column]:
    """hdd_day, cdd_day: sums of the 24 cells; NULL if any cell is NULL."""
    hdd = sum((F.col(c) for c in DEGREE_COLUMNS if c.startswith("HDD")), F.lit(0.0))
    cdd = sum((F.col(c) for c in DEGREE_COLUMNS if c.startswith("CDD")), F.lit(0.0))
    return hdd.alias("hdd_day"), cdd.alias("cdd_day")


def site_daily_degree_sums(wide: DataFrame) -> DataFrame:
    return wide.select("airport", "date", *day_totals(wide))


def filled_hours(weather: DataFrame, sites: DataFrame, distances: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per site, date and hour, its lowest temperature, else that of the nearest station with one.

    ``distances`` holds (site_a, site_b, distance) between stations.  Hours that
    no station can fill keep NULL.
    """
    values = (
        weather.where(F.col("surf_temp_fht").isNotNull() & (F.col("date_hr_lwt") >= F.lit(first).cast("timestamp_ntz"))
                      & (F.col("date_hr_lwt") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")))
        .groupBy("site_id", F.to_date("date_hr_lwt").alias("date"), F.hour("date_hr_lwt").alias("hour"))
        .agg(F.min("surf_temp_fht").alias("temp"))
    )
    served = sites.select(F.col("site_id").alias("airport"))
    # A site is its own first source, before any station at distance 0.
    sources = served.select("airport", F.col("airport").alias("site_id"), F.lit(-1.0).alias("distance")).union(
        distances.join(served, F.col("site_a") == F.col("airport")).select("airport", "site_b", "distance").where("distance is not null"))
    nearest = values.join(sources, "site_id").groupBy("airport", "date", "hour").agg(
        F.min(F.struct("distance", "site_id", "temp")).alias("source"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = served.withColumn("date", days).withColumn("hour", F.explode(F.array(*[F.lit(h) for h in HOURS])))
    return grid.join(nearest, ["airport", "date", "hour"], "left").select(
        "airport", "date", "hour", F.col("source.temp").alias("temp"), F.col("source.site_id").alias("source_site"))


def typical_months(wide: DataFrame, year: int, event_start: dt.date) -> DataFrame:
    """Mean features of each month of ``year`` at each site, with and without a storm season.

    A day's typical degree-hours are the means of the same hour on the same day of
    the year in ``wide``; days without a value in some hour don't count.  Returns
    airport, storm, month, days (in the month) and the features, which are NULL in
    months without any day that counts.
    """
    seen = wide.groupBy("airport", F.date_format("date", "MM-dd").alias("day")).agg(*[F.avg(c).alias(c) for c in DEGREE_COLUMNS])
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    dates = wide.select("airport").distinct().withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn(
        "storm", F.explode(F.array(F.lit(False), F.lit(True))))
    flags = calendar_flag_columns(F.when(F.col("storm"), STORM_COMPANIES[0]), F.col("date"), last, event_start)
    complete = reduce(and_, [F.col(c).isNotNull() for c in DEGREE_COLUMNS])
    days = dates.select("airport", "storm", "date", F.date_format("date", "MM-dd").alias("day"), *flags).join(seen, ["airport", "day"], "left")
    return days.groupBy("airport", "storm", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), *[F.avg(F.when(complete, F.col(c))).alias(c) for c in FEATURES])
