"""Daily register reads: usage rows, de-duplication, quarantine, accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.calendar import calendar_flag_columns
from wattcast.settings import LOOKBACK_DAYS, RESIDENTIAL_CLASS

#: What a register reports when it is stuck.
STUCK_USAGE = 99999


def lookback_start(as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> dt.date:
    return as_of - dt.timedelta(days=lookback_days)


def register_usage(
    reads: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    account_class: str = RESIDENTIAL_CLASS,
) -> DataFrame:
    """Daily kWh of one account class over the lookback, both ends inclusive.

    Rows keep every delivery (repeats and corrected re-reads stay); codes are
    kept as stored.  usage = register usage * multiplier, NULL if either is.
    All predicates are plain comparisons on raw columns, so they reach the
    Parquet scan as pushed filters.
    """
    start = lookback_start(as_of, lookback_days)
    return reads.where(
        (F.col("account_determination_code") == F.lit(account_class))
        & F.col("meter_number").isNotNull()
        & (F.col("meter_read_time") >= F.lit(start))
        & (F.col("meter_read_time") <= F.lit(as_of))
    ).select(
        F.col("contract_account_id").alias("account_id"),
        F.col("company_code").alias("opco"),
        "meter_number",
        (F.col("usage") * F.col("multiplier")).alias("usage"),
        F.col("meter_read_time").alias("read_time"),
    )


def register_anomalies(
    reads: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    account_class: str = RESIDENTIAL_CLASS,
) -> DataFrame:
    """Days of each meter with negative (rollover) or stuck-register usage.

    One row per meter, date and kind, with the number of distinct reads; a later
    corrected re-read doesn't clear a day, since the faulty read still enters the fits.
    """
    anomaly = F.when(F.col("usage") < 0, "negative").when(F.col("usage") == STUCK_USAGE, "stuck")
    return (
        reads.where(
            (F.col("account_determination_code") == F.lit(account_class))
            & F.col("meter_number").isNotNull()
            & (F.col("meter_read_time") >= F.lit(lookback_start(as_of, lookback_days)))
            & (F.col("meter_read_time") <= F.lit(as_of))
            & ((F.col("usage") < 0) | (F.col("usage") == STUCK_USAGE))
        )
        .groupBy("meter_number", F.col("meter_read_time").alias("date"), anomaly.alias("anomaly"))
        .agg(F.countDistinct("read_id").alias("n_reads"))
    )


def exact_dedup(reads: DataFrame) -> DataFrame:
    """One row per read_id; rows sharing a read_id are identical copies.

    A plain aggregate by read_id with ``any_value`` of the other columns:
    the partial aggregate removes copies inside each input partition before
    the shuffle, and a hot read_id can hold at most its copies.
    """
    others = [c for c in reads.columns if c != "read_id"]
    return reads.groupBy("read_id").agg(*[F.any_value(c).alias(c) for c in others]).select(
        *reads.columns
    )


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("meter_number").isNull(), F.lit("meter_missing"))
        .when(F.col("usage").isNull(), F.lit("usage_missing"))
        .when(F.col("multiplier").isNull(), F.lit("multiplier_missing"))
    )


def split_quarantine(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); raw rows, repeats kept."""
    tagged = reads.withColumn("reason", quarantine_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def multi_account_meters(usage: DataFrame) -> DataFrame:
    """Meters read under two or more accounts, with the sorted account ids.

    Accounts are first reduced per (meter, account) -- a partial aggregate
    that bounds what is shuffled per meter -- then collected per meter, so
    the array holds distinct accounts only, never rows.
    """
    per_account = usage.groupBy("meter_number", "account_id").agg(
        F.min("read_time").alias("first_date"), F.max("read_time").alias("last_date")
    )
    return (
        per_account.groupBy("meter_number")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sort_array(F.collect_list("account_id")).alias("accounts"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .where(F.col("n_accounts") >= 2)
        .select("meter_number", "accounts", "first_date", "last_date")
    )


def calendar_flags(usage: DataFrame, as_of: dt.date, event_start: dt.date) -> DataFrame:
    """Flags per distinct (opco, date) of usage rows."""
    days = usage.select("opco", F.col("read_time").alias("date")).distinct()
    return days.select("opco", "date", *calendar_flag_columns(F.col("opco"), F.col("date"), as_of, event_start))


def latest_per_key(
    reads: DataFrame, keys: list[str], order: list[str], columns: list[str]
) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` tuple.

    ``max(struct(order..., columns...))`` is an ordinary aggregate, so Spark
    pre-aggregates it on the map side and a hot key ships one row per input
    partition, not all of its rows.
    """
    payload = [c for c in columns if c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in payload]))
    out = reads.groupBy(*keys).agg(packed.alias("_w"))
    return out.select(*keys, *[F.col(f"_w._v_{c}").alias(c) for c in payload])


def _sound_reads(reads: DataFrame, first: dt.date, last: dt.date, account_class: str, keep_faulty: bool = False) -> DataFrame:
    """Raw reads of ``account_class`` with a value, from ``first`` to ``last``."""
    sound = reads.where(
        (F.col("account_determination_code") == F.lit(account_class))
        & F.col("meter_number").isNotNull()
        & F.col("meter_read_time").between(F.lit(first), F.lit(last))
        & F.col("usage").isNotNull() & F.col("multiplier").isNotNull()
    )
    return sound if keep_faulty else sound.where((F.col("usage") >= 0) & (F.col("usage") != STUCK_USAGE))


def sound_usage(
    reads: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    account_class: str = RESIDENTIAL_CLASS,
    keep_faulty: bool = False,
) -> DataFrame:
    """Usage rows like :func:`register_usage`, one per meter and day: the newest read with a value.

    Negative and stuck-register reads don't count, unless ``keep_faulty`` is set.
    Few reads are delivered twice, so they are not reduced before the shuffle, which
    would sort them all once more.  Rows come by meter, and joins on it shuffle none again.
    """
    sound = _sound_reads(reads, lookback_start(as_of, lookback_days), as_of, account_class, keep_faulty)
    keys = ["meter_number", "meter_read_time"]
    newest = latest_per_key(sound.repartition("meter_number"), keys, ["loaded_at", "read_id"], [*keys, "contract_account_id", "company_code", "usage", "multiplier"])
    return newest.select(
        F.col("contract_account_id").alias("account_id"), F.col("company_code").alias("opco"), "meter_number",
        (F.col("usage") * F.col("multiplier")).alias("usage"), F.col("meter_read_time").alias("read_time"))


def month_restatement(
    reads: DataFrame, first: dt.date, last: dt.date, closing_day: int = 3, account_class: str = RESIDENTIAL_CLASS
) -> DataFrame:
    """How reads loaded after a month was closed changed each meter's usage of that month.

    A month closes at 00:00 UTC on the ``closing_day`` of the next one.  A day's value
    is its newest sound read; its closing value the newest that was loaded in time.
    Both come from one aggregate by meter and day, so a read delivered often adds
    one row per input partition to the shuffle.
    """
    month = F.trunc("meter_read_time", "month")
    closing = (F.unix_date(F.add_months(month, 1)) + (closing_day - 1)).cast("bigint") * 86_400_000_000
    read = F.struct("loaded_at", "read_id", (F.col("usage") * F.col("multiplier")).alias("kwh"))
    days = _sound_reads(reads, first, last, account_class).groupBy(month.alias("month"), "meter_number", "meter_read_time").agg(
        F.max(read).alias("current"), F.max(F.when(F.unix_micros("loaded_at") < closing, read)).alias("closing"))
    return days.groupBy("month", "meter_number").agg(
        F.count("closing").alias("closing_days"), F.count("current").alias("current_days"),
        F.coalesce(F.sum("closing.kwh"), F.lit(0.0)).alias("closing_kwh"), F.sum("current.kwh").alias("current_kwh"),
        F.count_if(~F.col("closing.read_id").eqNullSafe(F.col("current.read_id"))).alias("changed_days"))
