"""Operators on hand-made rows: ties, wide degree-hours, splits, fits and R^2."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattcast.operators import locations, models, training, weather
from wattcast.plans.run import ModelRun


def test_nearest_site_ties(spark):
    # One meter exactly between two mirrored sites.
    loc = spark.createDataFrame([("A1", "M1", "C", "30.0", "-91.0")],
                                "account_id string, meter_number string, company_code string, lat string, long string")
    sites = spark.createDataFrame([("SB", 30.0, -90.5), ("SA", 30.0, -91.5), ("SC", 31.0, -91.0)],
                                  "site_id string, lat double, long double")
    dist = locations.pair_distance(loc, sites, ["SA", "SB", "SC"])
    all_ties = locations.nearest_site(dist, "all").collect()
    first = locations.nearest_site(dist, "first").collect()
    assert sorted(r.airport for r in all_ties) == ["SA", "SB"]
    assert [r.airport for r in first] == ["SA"]


def test_wide_cells(spark):
    ts = dt.datetime
    rows = [
        ("XLRA", ts(2026, 3, 8, 0, 0), 50.0), ("XLRA", ts(2026, 3, 8, 0, 20), 40.0),  # two in hour 0
        ("XLRA", ts(2026, 3, 8, 1, 0), None),                                          # NULL only
        ("XLRA", ts(2026, 3, 8, 3, 0), 80.0), ("XLRA", ts(2026, 3, 8, 3, 0), 80.0),   # exact repeat
    ]
    raw = spark.createDataFrame(
        [(s, t, v, ts(2026, 3, 9)) for s, t, v in rows],
        "site_id string, date_hr_lwt timestamp_ntz, surf_temp_fht double, received_at timestamp",
    )
    hourly = weather.hourly_temps(raw, dt.date(2026, 12, 31))
    assert hourly.count() == 4
    wide = weather.degree_hours_wide(hourly).collect()[0]
    assert wide.CDD_HOUR_0 == round((60 - 40) / 4, 2) and wide.HDD_HOUR_0 == 0.0
    assert wide.CDD_HOUR_1 == 0.0 and wide.HDD_HOUR_1 == 0.0
    assert wide.HDD_HOUR_2 is None and wide.CDD_HOUR_2 is None
    assert wide.HDD_HOUR_3 == round((80 - 70) / 4, 2)
    missing = weather.site_days_missing_hours(hourly).collect()[0]
    assert missing.missing_hours == 21


def _rows(spark, data, features):
    pdf = pd.DataFrame(data, columns=["meter_number", "usage", *features])
    return spark.createDataFrame(pdf)


def _reference_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    xc, yc = x - x.mean(axis=0), y - y.mean()
    coef = np.linalg.pinv(xc) @ yc
    return coef, float(y.mean() - coef @ x.mean(axis=0))


def test_fit_matches_minimum_norm_solution(spark):
    rng = np.random.default_rng(7)
    n = 60
    x = rng.normal(size=(n, 4))
    x[:, 2] = 1.0                 # constant column -> coefficient 0
    x[:, 3] = 2.0 * x[:, 0]       # collinear column -> minimum-norm split
    y = 3.0 + x[:, 0] - 2.0 * x[:, 1] + rng.normal(scale=0.1, size=n)
    feats = ["f0", "f1", "f2", "f3"]
    data = [("M1", float(y[i]), *map(float, x[i])) for i in range(n)]
    df = _rows(spark, data, feats).repartition(5)
    fit = models.fit_meter_models(df, feats).collect()[0]
    coef, intercept = _reference_fit(x, y)
    assert [fit[f] for f in feats] == pytest.approx(list(coef), abs=1e-8)
    assert fit.intercept == pytest.approx(intercept, abs=1e-8)
    assert fit.f2 == 0.0 and fit.n_train == n and not fit.full_rank


def test_fit_independent_of_partitioning(spark):
    rng = np.random.default_rng(3)
    data = [(f"M{i % 3}", float(rng.normal()), float(rng.normal()), float(rng.normal())) for i in range(300)]
    df = _rows(spark, data, ["a", "b"])
    one = {r.meter_number: r for r in models.fit_meter_models(df.repartition(1), ["a", "b"]).collect()}
    many = {r.meter_number: r for r in models.fit_meter_models(df.repartition(13), ["a", "b"]).collect()}
    for key in one:
        assert one[key].a == pytest.approx(many[key].a, rel=1e-10, abs=1e-12)
        assert one[key].intercept == pytest.approx(many[key].intercept, rel=1e-10, abs=1e-12)


def test_r2_edge_cases(spark):
    fc = spark.createDataFrame(
        [("M1", 5.0, 5.0), ("M1", 5.0, 5.0),      # constant y, exact -> 1
         ("M2", 5.0, 4.0), ("M2", 5.0, 6.0),      # constant y, errors -> 0
         ("M3", 1.0, 1.5)],                       # one row -> NULL
        "meter_number string, usage double, forecasted_usage double",
    )
    got = {r.meter_number: r for r in models.r2_by_meter(fc).collect()}
    assert got["M1"].r2 == 1.0 and got["M2"].r2 == 0.0 and got["M3"].r2 is None
    fits = spark.createDataFrame([("M1", 3), ("M4", 7)], "meter_number string, n_train bigint")
    ev = {r.meter_number: r for r in models.evaluation(fits, fc).collect()}
    assert ev["M4"].n_test == 0 and ev["M4"].r2 is None


def test_split_is_a_partition(spark, data_dir):
    run = ModelRun.from_folder(spark, str(data_dir / "sf0.01"))
    total = run.training.count()
    train, test = run.train.count(), run.test.count()
    assert train + test == total
    cut = run.training.transform(lambda d: training.split_cutoff(d)).collect()[0]
    assert (cut.max_date - cut.cutoff).days == 30


def test_52_feature_residuals_orthogonal(spark, data_dir):
    run = ModelRun.from_folder(spark, str(data_dir / "sf0.01"))
    rows = run.complete_train
    fits = run.meter_fits
    feats = [c for c in fits.columns if c not in ("meter_number", "intercept", "n_train", "full_rank")]
    pred = models.predict(rows, fits, feats).withColumn("res", F.col("usage") - F.col("forecasted_usage"))
    sums = pred.groupBy("meter_number").agg(
        F.sum("res").alias("r"), F.sum(F.abs("usage")).alias("scale"),
        *[F.sum(F.col("res") * F.col(f)).alias(f"o_{f}") for f in feats],
        *[F.sum(F.abs(F.col("usage") * F.col(f))).alias(f"s_{f}") for f in feats],
    ).collect()
    assert sums
    for r in sums:
        assert abs(r.r) <= 1e-6 * max(r.scale, 1.0)
        for f in feats:
            assert abs(r[f"o_{f}"]) <= 1e-6 * max(r[f"s_{f}"], 1.0), (r.meter_number, f)


def test_site_forecast_daily_hand_rows(spark):
    d1, d2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    rows = spark.createDataFrame(
        [
            ("XLRA", d1, "M1", 10.0, 12.0),
            ("XLRA", d1, "M1", 10.0, 12.0),  # repeated delivery of the same read
            ("XLRA", d1, "M2", 5.0, 4.0),
            ("XLRA", d2, "M1", 0.0, 1.5),    # metered total 0: no percentage error
            ("XBRG", d1, "M3", -2.0, 2.0),   # register rollover gives negative usage
        ],
        "airport string, date date, meter_number string, usage double, forecasted_usage double",
    )
    got = {(r.airport, r.date): r for r in models.site_forecast_daily(rows).collect()}
    assert set(got) == {("XLRA", d1), ("XLRA", d2), ("XBRG", d1)}
    a = got[("XLRA", d1)]
    assert (a.n_meters, a.forecast_kwh, a.usage_kwh, a.abs_error) == (2, 28.0, 25.0, 3.0)
    assert a.abs_pct_error == pytest.approx(3.0 / 25.0)
    assert got[("XLRA", d2)].abs_pct_error is None
    assert got[("XBRG", d1)].abs_pct_error == pytest.approx(2.0)


def test_site_forecast_daily_brute_force(spark, data_dir):
    from wattcast.plans import reports
    from wattcast.settings import FEATURES

    folder = str(data_dir / "sf0.01")
    run = ModelRun.from_folder(spark, folder)
    cut = training.cutoff_date(run.training)
    rows = run.training_clean.where(F.col("date") >= F.lit(cut)).toPandas()
    rows = rows.dropna()
    coefs = run.meter_fits.toPandas().set_index("meter_number")
    rows = rows[rows.meter_number.isin(coefs.index)]
    b = coefs.loc[rows.meter_number]
    x = rows[list(FEATURES)].to_numpy(dtype=float)
    fc = b["intercept"].to_numpy() + (x * b[list(FEATURES)].to_numpy(dtype=float)).sum(axis=1)
    rows = rows.assign(fc=fc)
    want = rows.groupby(["airport", "date"]).agg(
        n_meters=("meter_number", "nunique"), forecast_kwh=("fc", "sum"), usage_kwh=("usage", "sum")
    )
    got = reports.site_forecast_daily(spark, folder).toPandas().set_index(["airport", "date"])
    assert len(want) > 0 and len(got) == len(want)
    got = got.loc[want.index]
    assert (got.n_meters.to_numpy() == want.n_meters.to_numpy()).all()
    np.testing.assert_allclose(got.forecast_kwh, want.forecast_kwh, rtol=1e-9, atol=1e-6)
    np.testing.assert_allclose(got.usage_kwh, want.usage_kwh, rtol=1e-9, atol=1e-6)


def test_meter_models_clean_equal_pinv_per_meter(spark, data_dir):
    from wattcast.plans import reports
    from wattcast.settings import FEATURES

    folder = str(data_dir / "sf0.01")
    run = ModelRun.from_folder(spark, folder)
    train = run.clean_split[0].toPandas().dropna()
    got = reports.meter_models_clean(spark, folder).toPandas()
    assert set(got.meter_number) == set(train.meter_number)
    per_meter = got.drop_duplicates("meter_number").set_index("meter_number")
    for meter, rows in train.groupby("meter_number"):
        x = rows[list(FEATURES)].to_numpy(dtype=float)
        y = rows["usage"].to_numpy(dtype=float)
        xc, yc = x - x.mean(axis=0), y - y.mean()
        beta = np.linalg.pinv(xc, rcond=1e-10) @ yc
        fit = per_meter.loc[meter]
        want_pred = y.mean() + xc @ beta
        got_pred = fit["intercept"] + x @ fit[list(FEATURES)].to_numpy(dtype=float)
        scale = max(np.abs(y).max(), 1.0)
        np.testing.assert_allclose(got_pred, want_pred, rtol=0, atol=1e-6 * scale, err_msg=meter)


def test_model_drift_hand_rows(spark):
    schema = "meter_number string, f1 double, f2 double, intercept double, n_train bigint, r2 double, full_rank boolean"
    before = spark.createDataFrame(
        [("M1", 1.0, 2.0, 10.0, 100, 0.5, True), ("M2", 0.0, 0.0, 1.0, 5, None, False)], schema
    )
    now = spark.createDataFrame(
        [("M1", 4.0, 6.0, 9.0, 130, 0.7, True), ("M3", 1.0, 1.0, 1.0, 50, 0.2, True)], schema
    )
    got = {r.meter_number: r for r in models.model_drift(before, now, ["f1", "f2"]).collect()}
    assert set(got) == {"M1", "M2", "M3"}
    m1 = got["M1"]
    assert (m1.delta_f1, m1.delta_f2, m1.delta_intercept, m1.coef_l2_change) == (3.0, 4.0, -1.0, 5.0)
    assert m1.delta_r2 == pytest.approx(0.2)
    assert got["M2"].r2_now is None and got["M2"].coef_l2_change is None
    assert got["M3"].n_train_before is None and got["M3"].n_train_now == 50


def test_model_drift_brute_force(spark, data_dir):
    import dataclasses

    from wattcast.plans import reports
    from wattcast.plans.run import RunParams
    from wattcast.settings import FEATURES

    folder = str(data_dir / "sf0.01")
    p = RunParams()
    runs = [ModelRun.from_folder(spark, folder, dataclasses.replace(p, as_of=p.as_of - dt.timedelta(days=30))),
            ModelRun.from_folder(spark, folder, p)]
    fits = []
    for run in runs:
        f = run.meter_fits.toPandas().set_index("meter_number")
        r2 = run.r2_full().toPandas().set_index("meter_number")["r2"]
        fits.append(f.join(r2))
    merged = fits[0].join(fits[1], how="outer", lsuffix="_b", rsuffix="_n")
    got = reports.model_drift(spark, folder).toPandas().set_index("meter_number").loc[merged.index]
    assert len(got) == len(merged) > 0
    for c in (*FEATURES, "intercept", "r2"):
        np.testing.assert_allclose(got[f"delta_{c}"], merged[f"{c}_n"] - merged[f"{c}_b"], rtol=1e-9, atol=1e-9)
    want_l2 = np.sqrt(sum((merged[f"{c}_n"] - merged[f"{c}_b"]) ** 2 for c in FEATURES))
    np.testing.assert_allclose(got["coef_l2_change"], want_l2, rtol=1e-9, atol=1e-9)
