"""Named reports of the usage-forecast job, each a function of (spark, folder).

Every report reads the four raw tables from ``base_dir`` with their declared
schemas and runs with the default :class:`~wattcast.plans.run.RunParams`
(pass ``params`` for another run).  Reports return lazy DataFrames; the ones
whose purpose is to write a table write it to a new folder under the
session's shared folder and return the table read back.  Reports on models
first write the training table and the fits there, so that each is computed once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wattcast.operators import locations, models, readings, training, weather
from wattcast.plans.run import ModelRun, RunParams
from wattcast.settings import FEATURES
from wattcast.sources import SCHEMAS, read_table
from wattcast.sources.schemas import (
    MODEL_SCHEMA,
    TRAINING_SCHEMA,
)
from wattcast.sources.shared import new_output_folder
from wattcast.sources.sinks import (
    read_csv_table,
    read_parquet_table,
    write_parquet_table,
    write_single_csv,
)


def _run(spark: SparkSession, base_dir: str, params: RunParams | None) -> ModelRun:
    return ModelRun.from_folder(spark, base_dir, params)


def _stored_run(spark: SparkSession, base_dir: str, params: RunParams | None) -> ModelRun:
    return _run(spark, base_dir, params).stored()


# -- usage rows -------------------------------------------------------------

def register_usage(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Daily residential kWh per account and meter over the lookback."""
    return _run(spark, base_dir, params).usage


def multi_account_meters(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Residential meters read under two or more accounts in the lookback."""
    return readings.multi_account_meters(_run(spark, base_dir, params).usage)


def register_anomalies(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Days with negative or stuck-register usage per residential meter."""
    run = _run(spark, base_dir, params)
    return readings.register_anomalies(read_table(spark, base_dir, "meter_reads"), run.params.as_of)


def calendar_flags(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Weekend, holiday, storm-season and event flags per (opco, usage date)."""
    run = _run(spark, base_dir, params)
    return readings.calendar_flags(run.usage, run.params.as_of, run.params.event_start)


def reads_exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reads without double deliveries, written and read back."""
    reads = read_table(spark, base_dir, "meter_reads")
    out = new_output_folder(spark, "reads_dedup")
    write_parquet_table(readings.exact_dedup(reads), out, SCHEMAS["meter_reads"])
    return read_parquet_table(spark, out, SCHEMAS["meter_reads"])


def reads_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reads the usage job cannot use, with the reason.

    Valid rows and quarantined rows are written to two folders; the
    quarantined table is returned read back.
    """
    reads = read_table(spark, base_dir, "meter_reads")
    valid, bad = readings.split_quarantine(reads)
    valid_out = new_output_folder(spark, "reads_valid")
    bad_out = new_output_folder(spark, "reads_quarantine")
    write_parquet_table(valid, valid_out, SCHEMAS["meter_reads"])
    write_parquet_table(bad, bad_out)
    return spark.read.parquet(bad_out)


# -- locations and nearest site --------------------------------------------

def meter_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct account-meter locations (raw text) of meters with any read."""
    return _run(spark, base_dir, None).meter_locations


def site_locations(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Positions of the served weather sites."""
    return _run(spark, base_dir, params).sites


def coordinate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter locations with unusable coordinate text, written and read back."""
    bad = locations.coordinate_quarantine(_run(spark, base_dir, None).meter_locations)
    out = new_output_folder(spark, "coordinate_quarantine")
    write_parquet_table(bad, out)
    return spark.read.parquet(out)


def meter_site_pairs(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Every usable meter location with every positioned served site."""
    run = _run(spark, base_dir, params)
    return locations.meter_site_pairs(run.meter_locations, run.sites, run.params.site_ids)


def pair_distance(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Ellipsoidal miles between each usable location and each served site."""
    return _run(spark, base_dir, params).pair_distance


def nearest_site(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Nearest served site(s) per account and meter, ties kept."""
    return _run(spark, base_dir, params).nearest


def nearest_site_unique(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One nearest served site per account and meter, ties to the smallest code."""
    return _run(spark, base_dir, params).nearest_unique


def station_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ellipsoidal miles between every ordered pair of positioned stations."""
    return locations.station_distances(read_table(spark, base_dir, "weather_stations"))


def meters_without_site(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Residential meters with usage in the lookback but no nearest site."""
    run = _run(spark, base_dir, params)
    return locations.meters_without_site(run.usage, run.premise_sites)


# -- weather ------------------------------------------------------------------

def hourly_temps(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Distinct hourly reports of the served sites within the lookback."""
    return _run(spark, base_dir, params).hourly


def site_day_hour_counts(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Distinct hourly reports per served site and day."""
    return weather.site_day_hour_counts(_run(spark, base_dir, params).hourly)


def hourly_temps_with_count(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Distinct hourly reports, each with its day's report count."""
    return weather.with_hour_count(_run(spark, base_dir, params).hourly)


def degree_hours(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Cooling- and heating-side degree-hours per hourly report."""
    return weather.degree_hours(weather.with_hour_count(_run(spark, base_dir, params).hourly))


def degree_hours_wide(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row per served site-day with 24 HDD and 24 CDD hour columns."""
    return _run(spark, base_dir, params).wide


def degree_hours_wide_first_report(
    spark: SparkSession, base_dir: str, params: RunParams | None = None
) -> DataFrame:
    """Wide degree-hours taking the first report of each hour."""
    p = params or RunParams()
    return weather.degree_hours_wide_first_report(
        read_table(spark, base_dir, "weather_hourly"), p.as_of, p.lookback_days, p.site_ids
    )


def site_days_missing_hours(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Served site-days lacking one or more hours."""
    return weather.site_days_missing_hours(_run(spark, base_dir, params).hourly)


def site_daily_degree_sums(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Daily heating and cooling degree-hour totals per served site."""
    return weather.site_daily_degree_sums(_run(spark, base_dir, params).wide)


# -- training table ---------------------------------------------------------

def training_table(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Usage x nearest sites (ties, meter-only join) x wide degree-hours x flags."""
    return _run(spark, base_dir, params).training


def training_table_clean(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Training table with one nearest site and the join on meter and account."""
    return _run(spark, base_dir, params).training_clean


def site_daily_load(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Daily residential load and degree-hour totals per nearest site."""
    return training.site_daily_load(_run(spark, base_dir, params).training_clean)


def complete_rows(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Training rows without a missing value in any column."""
    return training.complete_rows(_run(spark, base_dir, params).training)


def split_cutoff(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Newest training date and the train/test cutoff."""
    run = _run(spark, base_dir, params)
    return training.split_cutoff(run.training, run.params.test_days)


def train_rows(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Training rows before the cutoff (incomplete rows included)."""
    return _run(spark, base_dir, params).train


def test_rows(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Training rows on or after the cutoff (incomplete rows included)."""
    return _run(spark, base_dir, params).test


def model_identities(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Distinct (meter, account, opco, airport) of complete train rows."""
    return training.model_identities(_run(spark, base_dir, params).complete_train)


def training_dump(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The training table written to a new Parquet folder and read back."""
    out = new_output_folder(spark, "training")
    write_parquet_table(_run(spark, base_dir, params).training, out, TRAINING_SCHEMA)
    return read_parquet_table(spark, out, TRAINING_SCHEMA)


def meters_without_model(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Meters with training rows but no complete train row."""
    run = _stored_run(spark, base_dir, params)
    return training.meters_without_model(run.training, run.cutoff)


# -- models -------------------------------------------------------------------

def meter_models(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One 52-feature least-squares usage model per meter, per model identity."""
    return _stored_run(spark, base_dir, params).meter_models


def meter_models_first_identity(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Model rows with the coefficients on each meter's first identity only."""
    run = _stored_run(spark, base_dir, params)
    return models.model_table_first_identity(run.complete_train, run.meter_fits)


def meter_models_two_feature(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One model per meter on the day's heating and cooling degree-hour totals."""
    return _stored_run(spark, base_dir, params).meter_models_two_feature


def meter_forecast(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """52-feature forecasts for every complete test row."""
    return models.forecast_report(_stored_run(spark, base_dir, params).forecasts)


def meter_forecast_all_days(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """52-feature fitted usage for every complete training-table row."""
    run = _stored_run(spark, base_dir, params)
    return models.forecast_report(run.forecast(training.complete_rows(run.stored_usage), run.meter_fits))


def meter_forecast_two_feature(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Two-feature forecasts for every complete test row."""
    return models.forecast_report(_stored_run(spark, base_dir, params).forecasts_two_feature)


def meter_forecast_arrays(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Per meter, its test-day forecasts in date order."""
    return models.forecast_arrays(_stored_run(spark, base_dir, params).forecasts)


def meter_r2(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Test-window R^2 and coefficients of each two-feature model."""
    return _stored_run(spark, base_dir, params).r2_two_feature()


def meter_r2_full(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Test-window R^2 of each 52-feature model."""
    return _stored_run(spark, base_dir, params).r2_full()


def site_forecast_daily(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Forecast and metered daily load per nearest site over the test window.

    Uses the clean training table (one site per account-meter, joined on
    meter and account) so a read counts once, the run's global cutoff, and
    each meter's 52-feature fit; capacity planning reads the site totals.
    """
    run = _stored_run(spark, base_dir, params)
    rows = training.split_at(run.site_usage(clean=True), run.cutoff)[1]
    return models.site_forecast_daily(run.forecast(training.complete_rows(rows), run.meter_fits))


def meter_models_clean(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """52-feature models fitted on the clean training rows before the run's cutoff.

    Same grouped fit and model-table shape as ``meter_models``; a meter read
    under several accounts or standing between tied sites contributes each
    read once, so its fit is not weighted by the join's row repeats.
    """
    cutoff = _run(spark, base_dir, params).cutoff
    run = _run(spark, base_dir, params).stored(clean=True)
    train = training.split_at(run.stored_usage, cutoff)[0]
    identities = training.model_identities(training.complete_rows(run.with_features(train)))
    return models.model_table(identities, run.fits_of(train), FEATURES)


def model_drift(
    spark: SparkSession, base_dir: str, params: RunParams | None = None, days_between: int = 30
) -> DataFrame:
    """Per meter, change of the 52-feature fit and its test R^2 from an earlier run.

    The earlier run is the same run with its as-of date ``days_between`` days
    before; usage and weather of both are read and written once.  Large changes flag meters whose
    usage pattern moved (new occupant, new equipment) or whose fit is unstable.
    """
    p = params or RunParams()
    earlier = replace(p, as_of=p.as_of - dt.timedelta(days=days_between))
    both = _stored_run(spark, base_dir, replace(p, lookback_days=p.lookback_days + days_between))
    return models.model_drift(both.of_days(earlier).scored_fits(), both.of_days(p).scored_fits(), FEATURES)


def publish_models(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The model table as one CSV file with header in a new folder, read back."""
    out = new_output_folder(spark, "models_csv")
    write_single_csv(_stored_run(spark, base_dir, params).meter_models, out)
    return read_csv_table(spark, out, MODEL_SCHEMA)

