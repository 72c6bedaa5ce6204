"""One model run: every intermediate table of the usage-forecast job, lazily.

:class:`ModelRun` wires the operators together for one set of run
parameters.  Each property builds (and memoises) a DataFrame *plan*; nothing
runs until an action or a write.  The reports and the whole job pick the
tables they need from it, so every report shares the same definitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.calendar import calendar_flag_columns
from wattcast.operators import locations, models, readings, training, weather
from wattcast.settings import (
    AS_OF,
    DAY_FEATURES,
    DEGREE_COLUMNS,
    EVENT_START,
    FEATURES,
    LOOKBACK_DAYS,
    SERVED_SITES,
    TEST_DAYS,
)
from wattcast.sources import read_tables
from wattcast.sources.schemas import SITE_USAGE_SCHEMA
from wattcast.sources.shared import new_output_folder
from wattcast.sources.sinks import read_parquet_table, write_parquet_table

#: Largest number of site-days, of 400 bytes each, that is broadcast into the training join.
BROADCAST_SITE_DAYS = 100_000


@dataclass(frozen=True)
class RunParams:
    """Parameters of one model run."""

    as_of: dt.date = dt.date.fromisoformat(AS_OF)
    lookback_days: int = LOOKBACK_DAYS
    site_ids: tuple[str, ...] = SERVED_SITES
    event_start: dt.date = dt.date.fromisoformat(EVENT_START)
    test_days: int = TEST_DAYS


@dataclass
class ModelRun:
    """All tables of one run over the raw tables ``tables``."""

    tables: dict[str, DataFrame]
    params: RunParams = field(default_factory=RunParams)
    #: Where the run keeps the tables it has written; None for a run that writes none.
    folder: str | None = None
    #: Usage at sites as written by :meth:`stored`.
    stored_usage: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str, params: RunParams | None = None) -> "ModelRun":
        return cls(read_tables(spark, base_dir), params or RunParams())

    # -- usage ----------------------------------------------------------
    @cached_property
    def usage(self) -> DataFrame:
        p = self.params
        return readings.register_usage(self.tables["meter_reads"], p.as_of, p.lookback_days)

    # -- locations and nearest site ---------------------------------------
    @cached_property
    def meter_locations(self) -> DataFrame:
        return locations.meter_locations(self.tables["service_points"], self.tables["meter_reads"])

    @cached_property
    def sites(self) -> DataFrame:
        return locations.site_locations(self.tables["weather_stations"], self.params.site_ids)

    @cached_property
    def pair_distance(self) -> DataFrame:
        return locations.pair_distance(self.meter_locations, self.sites, self.params.site_ids)

    @cached_property
    def nearest(self) -> DataFrame:
        return locations.nearest_site(self.pair_distance, ties="all")

    @cached_property
    def nearest_unique(self) -> DataFrame:
        return locations.nearest_site(self.pair_distance, ties="first")

    # A join with usage rows keeps only meters with reads, so the training tables take the
    # sites of all premises and leave out the second scan of the reads.
    @cached_property
    def premise_distance(self) -> DataFrame:
        premises = locations.premise_locations(self.tables["service_points"])
        return locations.pair_distance(premises, self.sites, self.params.site_ids)

    @cached_property
    def premise_sites(self) -> DataFrame:
        """Nearest served site(s) of every premise, ties kept."""
        return locations.nearest_site(self.premise_distance, ties="all")

    @cached_property
    def premise_site(self) -> DataFrame:
        """The nearest served site of every premise, ties to the smallest code."""
        return locations.nearest_site(self.premise_distance, ties="first")

    def at_own_site(self, usage: DataFrame, *hints: str) -> DataFrame:
        """``usage`` with the airport of each row's account and meter; rows without one go.

        The sites of a meter's accounts are one row, so usage that lies by meter stays where it is.
        """
        sites = self.premise_site.groupBy("meter_number").agg(
            F.map_from_entries(F.collect_list(F.struct("account_id", "airport"))).alias("airports"))
        for hint in hints:
            sites = sites.hint(hint)
        return usage.join(sites, "meter_number").select(
            *usage.columns, F.try_element_at("airports", F.col("account_id")).alias("airport")).where("airport is not null")

    # -- weather ------------------------------------------------------------
    @cached_property
    def hourly(self) -> DataFrame:
        p = self.params
        return weather.hourly_temps(self.tables["weather_hourly"], p.as_of, p.lookback_days, p.site_ids)

    @cached_property
    def wide(self) -> DataFrame:
        return weather.degree_hours_wide(self.hourly)

    def of_usage_days(self, site_days: DataFrame) -> DataFrame:
        """Rows of ``site_days`` (one per airport and date) on days that can have usage, to be joined with usage.

        They are broadcast if the number of sites and days is small enough.
        """
        days = site_days.where(F.col("date") <= F.lit(self.params.as_of))
        return F.broadcast(days) if self._few_site_days else days

    @property
    def _few_site_days(self) -> bool:
        return len(self.params.site_ids) * (self.params.lookback_days + 1) <= BROADCAST_SITE_DAYS

    @cached_property
    def usage_at_site(self) -> DataFrame:
        """Usage rows as (meter_number, airport, date, usage), each at the nearest site of its account and meter."""
        return self.at_own_site(self.usage).select(
            "meter_number", "airport", F.col("read_time").alias("date"), "usage")

    # -- training table and split -------------------------------------------
    @cached_property
    def training(self) -> DataFrame:
        p = self.params
        return training.training_table(self.usage, self.premise_sites, self.of_usage_days(self.wide), p.as_of, p.event_start)

    @cached_property
    def training_clean(self) -> DataFrame:
        p = self.params
        return training.training_table(
            self.usage, self.premise_site, self.of_usage_days(self.wide), p.as_of, p.event_start,
            on=("meter_number", "account_id"),
        )

    def site_usage(self, clean: bool = False) -> DataFrame:
        """The rows of ``training`` or ``training_clean`` without their features, those of a meter next to each other.

        A merge join with the sites orders the usage rows, and the broadcast site-days
        leave that order as it is.
        """
        if clean:
            rows = self.at_own_site(self.usage, "merge")
        else:
            rows = self.usage.join(self.premise_sites.select("meter_number", "airport").hint("merge"), "meter_number")
        rows = rows.withColumnRenamed("read_time", "date").join(self.of_usage_days(self.wide.select("airport", "date")), ["airport", "date"], "left_semi").select(
            *SITE_USAGE_SCHEMA.names)
        return rows if self._few_site_days else rows.repartition("meter_number").sortWithinPartitions("meter_number")

    def with_features(self, rows: DataFrame) -> DataFrame:
        """``rows``, which hold airport, date and opco, with the 52 features; those on days without weather go."""
        days = F.broadcast(self.wide) if self._few_site_days else self.wide
        flags = calendar_flag_columns(F.col("opco"), F.col("date"), self.params.as_of, self.params.event_start)
        return rows.join(days, ["airport", "date"]).select(*rows.columns, *DEGREE_COLUMNS, *flags)

    def by_meter(self, clean: bool = False) -> DataFrame:
        """The rows of ``training`` or ``training_clean``, those of a meter next to each other."""
        return self.with_features(self.site_usage(clean))

    def stored(self, folder: str | None = None, clean: bool = False) -> "ModelRun":
        """The same run with its usage at sites and its site-days written once to ``folder``, by default a new shared one.

        Usage is written by meter and without features, of which there is one set per
        site and day; ``training`` puts both together.  The newest date is observed while
        the rows are written, so the split needs no pass of its own.  Fits are written
        beside them when first used.  ``clean`` takes the rows of ``training_clean``.
        """
        folder = folder or new_output_folder(self.tables["meter_reads"].sparkSession, "model-run")
        other = ModelRun(self.tables, self.params, folder)
        days = other._kept(self.wide.withColumn("site_day", F.monotonically_increasing_id()), "site-days")
        other.__dict__ |= {"usage": self.usage, "site_days": days, "wide": days.drop("site_day")}
        seen = Observation()
        rows = other.site_usage(clean).observe(seen, F.max("date").cast("string").alias("newest"))
        write_parquet_table(rows, f"{folder}/site-usage", SITE_USAGE_SCHEMA)
        newest = seen.get["newest"]
        other.stored_usage = read_parquet_table(rows.sparkSession, f"{folder}/site-usage", SITE_USAGE_SCHEMA)
        other.__dict__["training"] = other.with_features(other.stored_usage)
        other.__dict__["cutoff"] = dt.date.fromisoformat(newest) - dt.timedelta(days=self.params.test_days) if newest else None
        return other

    def of_days(self, params: RunParams) -> "ModelRun":
        """The run with ``params``, whose days are among those of this stored run, on the rows that this one has written."""
        first, last = F.lit(readings.lookback_start(params.as_of, params.lookback_days)), F.lit(params.as_of)
        days = self.site_days.where(F.col("date") >= first)
        other = ModelRun(self.tables, params, new_output_folder(days.sparkSession, "model-run"))
        other.stored_usage = self.stored_usage.where(F.col("date").between(first, last))
        other.__dict__ |= {
            "usage": self.usage.where(F.col("read_time").between(first, last)), "site_days": days, "wide": days.drop("site_day"),
            "cutoff": training.cutoff_date(other.stored_usage, params.test_days)}
        other.__dict__["training"] = other.with_features(other.stored_usage)
        return other

    def fit_inputs(self, rows: DataFrame) -> tuple[DataFrame, models.SharedFeatures | None]:
        """Complete ones of ``rows``, which are stored usage, for :func:`fit_meter_models` or :func:`backtest_months`.

        Few site-days go to the fits as one table, to which each row only refers.
        """
        if not self._few_site_days:
            return training.complete_rows(self.with_features(rows)), None
        days = training.complete_rows(self.site_days.where(F.col("date") <= F.lit(self.params.as_of)))
        flags = calendar_flag_columns(F.col("opco"), F.col("date"), self.params.as_of, self.params.event_start)
        complete = training.complete_rows(rows).join(F.broadcast(days.select("airport", "date", "site_day")), ["airport", "date"])
        return complete.select(*rows.columns, "site_day", *flags), models.SharedFeatures.of(days, "site_day", DEGREE_COLUMNS)

    def fits_of(self, rows: DataFrame) -> DataFrame:
        """One 52-feature fit per meter on the complete ones of ``rows``, which are stored usage."""
        inputs, shared = self.fit_inputs(rows)
        return models.fit_meter_models(inputs, together=shared is not None, shared=shared)

    def complete_features(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their features, without those that lack one."""
        found = self.with_features(rows)
        return found.where(training.complete_predicate(found.select(*FEATURES)))

    def forecast(self, rows: DataFrame, meter_fits: DataFrame) -> DataFrame:
        """``rows`` (meter_number, airport, date, opco and others) with ``forecasted_usage``, if they have all features.

        Rows meet the model of their meter before they get features, so only narrow rows are shuffled.
        """
        return models.predict(rows, meter_fits, FEATURES, self.complete_features)

    def _kept(self, table: DataFrame, name: str) -> DataFrame:
        """``table`` written to the run's folder and read back, or as it is in a run without one."""
        if self.folder is None:
            return table
        write_parquet_table(table, f"{self.folder}/{name}")
        return table.sparkSession.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def with_usage(self, rows: DataFrame) -> "ModelRun":
        """The same run with ``rows`` as its usage rows."""
        other = ModelRun(self.tables, self.params)
        other.__dict__["usage"] = rows
        return other

    @cached_property
    def cutoff(self) -> dt.date | None:
        """First test day: the newest training date less the test days."""
        return training.cutoff_date(self.training, self.params.test_days)

    @cached_property
    def clean_split(self) -> tuple[DataFrame, DataFrame]:
        """Clean training rows split at the run's global cutoff (that of ``training``)."""
        return training.split_at(self.training_clean, self.cutoff)

    @cached_property
    def train(self) -> DataFrame:
        return training.split_at(self.training, self.cutoff)[0]

    @cached_property
    def test(self) -> DataFrame:
        return training.split_at(self.training, self.cutoff)[1]

    @cached_property
    def complete_train(self) -> DataFrame:
        return training.complete_rows(self.train)

    @cached_property
    def complete_test(self) -> DataFrame:
        return training.complete_rows(self.test)

    # -- models -------------------------------------------------------------
    @cached_property
    def meter_fits(self) -> DataFrame:
        """One 52-feature fit per meter (meter_number, coefficients, intercept, n_train)."""
        if self.stored_usage is None:
            return models.fit_meter_models(self.complete_train, FEATURES)
        return self._kept(self.fits_of(training.split_at(self.stored_usage, self.cutoff)[0]), "fits")

    @cached_property
    def meter_models(self) -> DataFrame:
        ids = training.model_identities(self.complete_train)
        return models.model_table(ids, self.meter_fits, FEATURES)

    def refitted(self, meters: DataFrame) -> DataFrame:
        """The rows of ``meter_models`` for ``meters`` only, in a stored run.

        Usage rows of these meters are picked before they get features, so only narrow rows are shuffled.
        """
        rows = training.split_at(self.stored_usage, self.cutoff)[0].join(meters, "meter_number", "left_semi")
        ids = training.model_identities(self.complete_features(training.complete_rows(rows)))
        return models.model_table(ids, self._kept(self.fits_of(rows), "refits"), FEATURES)

    @cached_property
    def day_fits(self) -> DataFrame:
        """One fit per meter on the day totals hdd_day, cdd_day."""
        rows = training.with_day_totals(self.complete_train)
        return self._kept(models.fit_meter_models(rows, DAY_FEATURES, together=self.folder is not None and self._few_site_days), "day-fits")

    @cached_property
    def meter_models_two_feature(self) -> DataFrame:
        ids = training.model_identities(self.complete_train)
        return models.model_table(ids, self.day_fits, DAY_FEATURES)

    @cached_property
    def forecasts(self) -> DataFrame:
        if self.stored_usage is None:
            return models.predict(self.complete_test, self.meter_fits, FEATURES)
        return self.forecast(training.complete_rows(training.split_at(self.stored_usage, self.cutoff)[1]), self.meter_fits)

    @cached_property
    def forecasts_two_feature(self) -> DataFrame:
        rows = training.with_day_totals(self.complete_test)
        return models.predict(rows, self.day_fits, DAY_FEATURES)

    def r2_full(self) -> DataFrame:
        return models.evaluation(self.meter_fits, self.forecasts).select(
            "meter_number", "n_train", "n_test", "r2"
        )

    def scored_fits(self) -> DataFrame:
        """The 52-feature fits with their test R^2 (NULL without two test rows)."""
        scores = models.r2_by_meter(self.forecasts).select("meter_number", "r2")
        return self.meter_fits.join(scores, "meter_number", "left")

    def r2_two_feature(self) -> DataFrame:
        ev = models.evaluation(self.day_fits, self.forecasts_two_feature, extra=("intercept", *DAY_FEATURES))
        return ev.select("meter_number", "intercept", *DAY_FEATURES, "n_train", "n_test", "r2")

