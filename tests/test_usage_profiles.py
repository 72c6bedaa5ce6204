"""Holders, base temperatures and unusual days of single meters, on usage made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wattcast.operators import base_temperatures, holders, unusual_days
from wattcast.settings import DAY_FEATURES

DAY = dt.date(2026, 5, 1)


def test_days_go_to_the_latest_holder(spark):
    def on(day: int) -> dt.date:
        return DAY + dt.timedelta(days=day)

    usage = spark.createDataFrame(
        [("M1", "old", on(i), float(i)) for i in range(6)] + [("M2", "x", on(0), 7.0)],
        "meter_number string, account_id string, read_time date, usage double")
    points = spark.createDataFrame(
        [(1, "M1", "old", on(1), on(3)), (1, "M1", "old", on(1), on(3)), (2, "M1", "new", on(3), None), (3, "M1", "twin", on(3), on(4)),
         (4, "m1", "other", on(0), None)],
        "service_point_id bigint, material_serial_number string, contract_account_id string, move_in_date date, move_out_date date")
    found = {(r.meter_number, (r.date - DAY).days): r for r in holders.credit_to_holders(usage, points).collect()}
    assert {k: r.account_id for k, r in found.items()} == {
        ("M1", 0): None, ("M1", 1): "old", ("M1", 2): "old", ("M1", 3): "twin", ("M1", 4): "twin", ("M1", 5): "new", ("M2", 0): None}
    assert all(r.kwh == (7.0 if m == "M2" else d) for (m, d), r in found.items())


def test_known_base_temperatures_are_found(spark):
    random = np.random.default_rng(5)
    days = [DAY + dt.timedelta(days=i) for i in range(300)]
    temps = {day: 65 + 25 * np.sin(i / 30) + random.normal(scale=4, size=24) for i, day in enumerate(days)}
    hours = spark.createDataFrame(
        [("S", day, float(t)) for day in days for t in temps[day]] + [("S", DAY, None), ("S", DAY - dt.timedelta(days=1), None)],
        "airport string, date date, temp double")
    made_up = {"A": (55, 72, 1.5, 2.0), "B": (64, 64, 0.5, 3.0), "flat": (50, 60, 0.0, 0.0)}
    usage = [(m, "S", day, float(10 + x * np.maximum(b - temps[day], 0).mean() + y * np.maximum(temps[day] - c, 0).mean()))
             for m, (b, c, x, y) in made_up.items() for day in days]
    usage.append(("once", "S", DAY, 3.0))
    rows = spark.createDataFrame(usage, "meter_number string, airport string, date date, usage double")
    found = {r.meter_number: r for r in base_temperatures.fit_base_temperatures(rows, base_temperatures.mean_degrees(hours)).collect()}
    for meter, (b, c, x, y) in made_up.items():
        r = found[meter]
        assert (r.below_base, r.above_base, r.n_days) == (b, c, 300)
        assert (r.below_kwh, r.above_kwh, r.intercept) == pytest.approx((x, y, 10.0), abs=1e-6)
    assert tuple(found["once"])[1:] == (50, 60, 0.0, 0.0, 3.0, 1)


@pytest.mark.parametrize("seed", range(12))
def test_robust_line_solves_its_equations(seed):
    random = np.random.default_rng(seed)
    n = int(random.integers(5, 400))
    x = random.normal(size=(n, 2)) * [30, 5]
    if seed % 4 == 1:
        x[:, 1] = 3.0
    if seed % 4 == 2:
        x[:, 1] = x[:, 0] / 2
    y = 20 + x @ [0.5, 1.0] + random.standard_t(2, size=n)
    y[random.random(n) < 0.05] = 99_999.0 * 40
    slopes, intercept, spread = unusual_days.robust_line(x, y)
    z = np.clip((y - intercept - x @ slopes) / spread, -1.35, 1.35)
    assert spread > 0 and np.square(z).mean() == pytest.approx(1, abs=1e-7)
    assert abs(z.mean()) < 1e-7 and (np.abs(z @ x) < 1e-6 * np.abs(x).sum(axis=0)).all()
    if seed % 4 == 1:
        assert slopes[1] == pytest.approx(0, abs=1e-9)
    if seed % 4 == 2:
        assert slopes[0] == pytest.approx(2 * slopes[1])


def test_faulty_reads_are_found_and_bend_nothing(spark):
    random = np.random.default_rng(2)
    x = np.abs(random.normal(size=(200, 2))) * 20
    y = 12 + x @ [0.3, 0.9] + random.normal(scale=2, size=200)
    clean = unusual_days.robust_line(x, y)
    y[[3, 50]] = 99_999.0, -400.0
    rows = [("M", DAY + dt.timedelta(days=i), float(v), *map(float, f)) for i, (v, f) in enumerate(zip(y, x))]
    rows += [("constant", DAY + dt.timedelta(days=i), 5.0 if i else 900.0, float(i), 0.0) for i in range(50)]
    df = spark.createDataFrame(rows, f"meter_number string, date date, usage double, {DAY_FEATURES[0]} double, {DAY_FEATURES[1]} double")
    found = unusual_days.unusual_days(df).collect()
    assert {(r.meter_number, (r.date - DAY).days) for r in found} == {("M", 3), ("M", 50)}
    faulty = unusual_days.robust_line(x, y)
    assert faulty[0] == pytest.approx(clean[0], abs=0.05) and faulty[1] == pytest.approx(clean[1], abs=0.5)
    y[3] *= 50
    assert unusual_days.robust_line(x, y)[0] == pytest.approx(faulty[0], abs=1e-9)
