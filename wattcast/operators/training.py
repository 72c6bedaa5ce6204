"""Training table: usage rows x nearest site x wide degree-hours x flags.

Join order and strategy:

* usage (the big side, grows with meters x days) joins the nearest-site table
  (one row per account-meter-site, grows with meters) on ``meter_number``:
  a shuffle join on the meter key; a meter holds at most one row per day and
  delivery, so no key is hot.
* the wide degree-hour table has a row per site and day and doesn't grow with
  meters; the caller broadcasts it where its size is bounded.
* the calendar flags are column expressions of (opco, date): no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions.calendar import calendar_flag_columns
from wattcast.operators.weather import day_totals
from wattcast.settings import DEGREE_COLUMNS, FEATURES, TEST_DAYS

TRAINING_COLUMNS: tuple[str, ...] = (
    "meter_number", "account_id", "opco", "usage", "airport", "date", *FEATURES,
)


def training_table(
    usage: DataFrame,
    nearest: DataFrame,
    wide: DataFrame,
    as_of: dt.date,
    event_start: dt.date,
    on: tuple[str, ...] = ("meter_number",),
) -> DataFrame:
    """One row per matching (usage row, nearest site, site-day).

    ``on=("meter_number",)`` matches a meter's usage with the sites of every
    account the meter was ever located under (a meter with k accounts and t
    tied sites multiplies each usage row by k*t).  Use
    ``on=("meter_number", "account_id")`` with a one-site-per-meter nearest
    table for one row per usage row.
    """
    site_cols = ["meter_number", "airport"] + (["account_id"] if "account_id" in on else [])
    sites = nearest.select(*site_cols)
    joined = usage.join(sites, list(on), "inner")
    days = wide.withColumnRenamed("date", "read_time")
    joined = joined.join(days, ["airport", "read_time"], "inner")
    flags = calendar_flag_columns(F.col("opco"), F.col("read_time"), as_of, event_start)
    return joined.select(
        "meter_number",
        "account_id",
        "opco",
        "usage",
        "airport",
        F.col("read_time").alias("date"),
        *DEGREE_COLUMNS,
        *flags,
    )


def complete_predicate(rows: DataFrame) -> Column:
    """True where no column is NULL and no floating column is NaN.

    One conjunct per column (not ``na.drop``'s single all-column test): the
    optimizer splits the conjunction into per-column constraints, which stay
    linear in the column count when later projections alias the columns, and
    the IS NOT NULL parts reach the Parquet scan.
    """
    kinds = dict(rows.dtypes)
    complete = F.lit(True)
    for c in rows.columns:
        col = F.col(c)
        complete = complete & col.isNotNull()
        if kinds[c] in ("double", "float"):
            complete = complete & ~F.isnan(col)
    return complete


def complete_rows(training: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN) in any column."""
    return training.where(complete_predicate(training))


def split_cutoff(training: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """One row: max_date over all rows and cutoff = max_date - test_days."""
    return training.agg(F.max("date").alias("max_date")).select(
        "max_date", F.date_sub("max_date", test_days).alias("cutoff")
    )


def cutoff_date(training: DataFrame, test_days: int = TEST_DAYS) -> dt.date | None:
    """The global cutoff: max(date) over all rows less ``test_days``.

    One aggregate job; a single date reaches the driver and the split is a
    filter against a literal, which Spark pushes into the scan of a stored
    training table.  None when there are no rows.
    """
    newest = training.agg(F.max("date").alias("d")).first().d
    return None if newest is None else newest - dt.timedelta(days=test_days)


def split_at(training: DataFrame, cut: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """(train rows: date < cut, test rows: date >= cut); all rows twice if ``cut`` is None, as there are none."""
    if cut is None:
        return training, training
    return training.where(F.col("date") < F.lit(cut)), training.where(F.col("date") >= F.lit(cut))


def with_day_totals(rows: DataFrame) -> DataFrame:
    return rows.select("*", *day_totals(rows))


def model_identities(complete_train: DataFrame) -> DataFrame:
    return complete_train.select("meter_number", "account_id", "opco", "airport").distinct()


def meters_without_model(training: DataFrame, cut: dt.date | None) -> DataFrame:
    """Meters with training rows but no complete one before ``cut``."""
    complete = complete_predicate(training)
    rows = training.select(
        "meter_number",
        (F.col("date") < F.lit(cut)).alias("_train"),
        complete.alias("_complete"),
    )
    per_meter = rows.groupBy("meter_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_train"), 1)).alias("n_train"),
        F.count(F.when(F.col("_train") & F.col("_complete"), 1)).alias("_n_complete"),
    )
    return per_meter.where(F.col("_n_complete") == 0).select("meter_number", "n_rows", "n_train")


def site_daily_load(training: DataFrame) -> DataFrame:
    """Per (airport, date): distinct meters, total kWh and the day's degree totals.

    The day totals are functions of (airport, date) -- equal on every row of
    the group -- so they are carried through the aggregate with ``any_value``
    instead of joining the wide table back.  Distinct meters are counted from
    a (airport, date, meter) pre-aggregate, which is also where the kWh is
    summed, so no row-level distinct aggregate is shuffled.
    """
    hdd, cdd = day_totals(training)
    per_meter = training.groupBy("airport", "date", "meter_number").agg(
        F.sum("usage").alias("kwh"),
        F.any_value(hdd).alias("hdd_day"),
        F.any_value(cdd).alias("cdd_day"),
    )
    return per_meter.groupBy("airport", "date").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("kwh").alias("total_kwh"),
        F.any_value("hdd_day").alias("hdd_day"),
        F.any_value("cdd_day").alias("cdd_day"),
    )
