"""One run's tables: what is scanned, written and fitted once, and fits over many cutoffs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattcast.operators import models, training
from wattcast.plans import job, reports
from wattcast.plans.run import ModelRun, RunParams
from wattcast.sources import SCHEMAS, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_training_plan_scans_reads_once(spark, data_dir):
    run = ModelRun.from_folder(spark, str(data_dir / "sf0.001"))
    for rows in (run.training, run.training_clean, reports.meters_without_site(spark, str(data_dir / "sf0.001"))):
        assert plan(rows).count("meter_read_time#") > 0
        assert sum("Relation" in line and "read_id" in line for line in plan(rows).splitlines()) == 1


def test_stored_run_splits_and_fits_without_further_passes(spark, data_dir):
    lazy = ModelRun.from_folder(spark, str(data_dir / "sf0.001"))
    run = lazy.stored()
    assert run.cutoff == lazy.cutoff == training.cutoff_date(lazy.training)
    assert run.training.exceptAll(lazy.training).count() == lazy.training.exceptAll(run.training).count() == 0
    # The report reads written rows and fits only: no weather, no reads and no solves in its plan.
    report = plan(run.r2_full())
    assert "MapInPandas" not in report and "surf_temp_fht" not in report and "read_id" not in report


def test_training_rows_are_written_by_meter(spark):
    first, days, meters = dt.date(2026, 11, 1), 40, ("A", "B", "C", "D")
    at = [dt.datetime.combine(first + dt.timedelta(days=d), dt.time()) for d in range(days)]
    rows = {
        "meter_reads": [(d * 10 + i, f"1{m}", "ELL", m, "R", float(d % 7 + i), 1.0, at[d].date(), at[d])
                        for d in range(days) for i, m in enumerate(meters)],
        "service_points": [(i, f"1{m}", m, "ELL", "30.5", "-91.2", "", first, None) for i, m in enumerate(meters)],
        "weather_stations": [("XBRG", "Field", 30.52, -91.16)],
        "weather_hourly": [("XBRG", day + dt.timedelta(hours=h), 60.0 + h, day) for day in at for h in range(24)],
    }
    run = ModelRun({name: spark.createDataFrame(data, SCHEMAS[name]).coalesce(1) for name, data in rows.items()})
    stored = run.stored()
    clean = run.by_meter(clean=True)
    assert clean.exceptAll(run.training_clean).count() == run.training_clean.exceptAll(clean).count() == 0
    for table in (stored.training, clean):
        found = [(r.part, r.meter_number) for r in table.select("meter_number", F.spark_partition_id().alias("part")).collect()]
        assert len(found) == days * len(meters)
        assert 1 + sum(a != b for a, b in zip(found, found[1:])) == len(meters)
    # Rows with all their features are neither sorted nor shuffled for the fits.
    inputs = stored.complete_train.select("meter_number", "HDD_HOUR_0", "usage")
    assert "Sort" not in plan(models.fit_statistics(inputs, together=True))


@pytest.mark.parametrize("few", [True, False])
def test_features_are_neither_written_nor_shuffled_with_usage(spark, data_dir, monkeypatch, few):
    if not few:
        monkeypatch.setattr("wattcast.plans.run.BROADCAST_SITE_DAYS", 0)
    lazy = ModelRun.from_folder(spark, str(data_dir / "sf0.001"))
    run = lazy.stored()
    assert set(run.stored_usage.columns) == {"meter_number", "account_id", "opco", "usage", "airport", "date"}
    assert "HDD_HOUR_0" not in spark.read.parquet(f"{run.folder}/site-usage").columns
    forecasts = run.forecast(training.complete_rows(run.stored_usage), run.meter_fits)
    # The join with the models lies below the one with the features.
    joins = [line for line in plan(forecasts).splitlines() if "Join Inner" in line]
    assert "airport" in joins[0] and "meter_number" in joins[1]
    expected = models.predict(training.complete_rows(lazy.training), models.fit_meter_models(lazy.complete_train))
    found, wanted = ({(r.meter_number, r.account_id, r.airport, r.date, r.usage): r.forecasted_usage for r in df.collect()} for df in (forecasts, expected))
    assert found == pytest.approx(wanted, rel=1e-6, abs=1e-6) and found


def test_one_partial_row_per_meter_and_partition(spark):
    data = [(f"M{i % 7}", float(i), float(i * i % 11)) for i in range(2_000)]
    random.Random(1).shuffle(data)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = spark.createDataFrame(data, "key string, x double, y double").repartition(3)
        partial = models.fit_statistics(rows).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(partial) == len({(r.key, r.part) for r in partial}) <= 21
    for key in {r.key for r in partial}:
        own = np.array([row[1:] for row in data if row[0] == key])
        stats = None
        for r in (r for r in partial if r.key == key):
            stats = models.merged(stats, (r.n, np.array(r["mean"]), np.array(r.comoment).reshape(2, 2)))
        assert stats[0] == len(own)
        np.testing.assert_allclose(stats[1], own.mean(axis=0))
        np.testing.assert_allclose(stats[2], np.cov(own.T, bias=True) * len(own), atol=1e-6)


def test_backtest_of_short_and_constant_months(spark):
    """Usage is made up: constant for one meter, a single day in the second month for the other."""
    days = pd.date_range("2025-12-01", "2026-01-31")
    data = [("A", d.date(), float(d.day), 4.0) for d in days] + [("B", d.date(), float(d.day), 2.0 * d.day) for d in days[:32]]
    data += [("C", dt.date(2026, 1, 5), 1.0, 1.0)]  # no month before
    rows = spark.createDataFrame(data, "meter_number string, date date, x double, usage double")
    found = {r.meter_number: r for r in models.backtest_months(rows, 2026, ["x"]).collect()}
    assert found.keys() == {"A", "B"}
    assert (found["A"].n_train, found["A"].n_test, found["A"].r2) == (31, 31, 1.0)
    assert found["A"].forecast_kwh == pytest.approx(124.0)
    assert found["B"].r2 is None and found["B"].forecast_kwh == pytest.approx(2.0)


def test_job_on_catalog_tables_sees_new_rows(spark, data_dir, tmp_path):
    spark.sql(f"create database if not exists metering location '{tmp_path}/metering'")
    names = {table: f"metering.{table}_raw" for table in SCHEMAS}
    fitted = sorted({r.meter_number for r in reports.meter_models(spark, str(data_dir / "sf0.001")).collect()})
    meters: list[int] = []
    try:
        for table, name in names.items():
            rows = read_table(spark, str(data_dir / "sf0.001"), table)
            if table == "meter_reads":
                rows, later = rows.where(F.col("meter_number") == fitted[0]), rows.where(F.col("meter_number") != fitted[0])
            rows.withColumn("loaded_by", F.lit("another job")).write.saveAsTable(name)
        for run in range(2):
            outputs = job.run_usage_forecast(spark, names, str(tmp_path / f"out-{run}"))
            meters.append(job.read_models(spark, outputs).select("meter_number").distinct().count())
            later.withColumn("loaded_by", F.lit("another job")).write.insertInto(names["meter_reads"])
        with pytest.raises(ValueError, match="weather_hourly"):
            job.run_usage_forecast(spark, {k: v for k, v in names.items() if k != "weather_hourly"}, str(tmp_path / "none"))
    finally:
        spark.sql("drop database metering cascade")
    assert meters == [1, len(fitted)]


def shuffles_above(df, column: str) -> int:
    """Number of shuffles between the scan that reads ``column`` and the result."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and column in line)
    depth, found = len(lines[at]), 0
    for line in reversed(lines[:at + 1]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            depth, found = own, found + ("Exchange hashpartitioning" in line)
    return found


def test_model_drift_writes_usage_once_for_both_runs(spark, data_dir, monkeypatch):
    folder, written, stored = str(data_dir / "sf0.001"), [], ModelRun.stored
    monkeypatch.setattr(ModelRun, "stored", lambda run, *args, **kwargs: written.append(stored(run, *args, **kwargs)) or written[-1])
    reports.model_drift(spark, folder)
    assert len(written) == 1
    earlier = RunParams(as_of=RunParams().as_of - dt.timedelta(days=30))
    part, own = written[0].of_days(earlier), ModelRun.from_folder(spark, folder, earlier)
    assert part.cutoff == own.cutoff
    assert part.training.exceptAll(own.training).isEmpty() and own.training.exceptAll(part.training).isEmpty()


def test_refitted_meters_have_the_rows_of_the_whole_model_table(spark, data_dir):
    run = ModelRun.from_folder(spark, str(data_dir / "sf0.001")).stored()
    whole = run.meter_models.toPandas().sort_values(["meter_number", "account_id", "opco", "airport"])
    one = whole.meter_number.iloc[0]
    found = run.refitted(spark.createDataFrame([(one,)], "meter_number string")).toPandas()
    expected = whole[whole.meter_number == one].reset_index(drop=True)
    found = found.sort_values(["account_id", "opco", "airport"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(found, expected, rtol=1e-6, atol=1e-9)
