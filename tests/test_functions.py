"""Column functions on hand-made rows: distance, coordinate text, degree rule, calendar."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattcast.functions.calendar import holiday_dates, labor_day, memorial_day, thanksgiving
from wattcast.functions.coordinates import coordinate_value, is_plain_decimal, unusable_reason
from wattcast.functions.degree_rules import cooling_degree_hours, heating_degree_hours
from wattcast.functions.geodesy import geodesic_miles, vincenty_miles


@pytest.mark.parametrize(
    "a, b, miles",
    [
        ((34.7294, -92.2243), (35.0424, -89.9767), 129.4758990476),
        ((30.5332, -91.1496), (29.9934, -90.2580), 64.9983403284),
        ((29.9844, -95.3414), (29.9934, -90.2580), 304.7766484969),
        ((90.0, 0.0), (30.0, -90.0), 4151.909265),
        # Nearly antipodal: the iteration stops after its last allowed evaluation.
        ((0.5, 0.0), (-0.3, 179.7), 12353.92406219),
    ],
)
def test_vincenty_golden_values(a, b, miles):
    got = vincenty_miles(np.array([a[0]]), np.array([a[1]]), np.array([b[0]]), np.array([b[1]]))[0]
    assert math.isclose(got, miles, abs_tol=5e-7)


def test_vincenty_edge_cases():
    same = vincenty_miles(np.array([30.0]), np.array([-90.0]), np.array([30.0]), np.array([-90.0]))
    assert same[0] == 0.0
    equator = vincenty_miles(np.array([0.0]), np.array([10.0]), np.array([0.0]), np.array([20.0]))
    # Along the equator the geodesic is the arc a * dlon (to the iteration tolerance).
    assert math.isclose(equator[0], 6378137.0 * math.radians(10) * 0.000621371, rel_tol=1e-6)
    ab = vincenty_miles(np.array([31.2]), np.array([-92.1]), np.array([33.9]), np.array([-89.4]))
    ba = vincenty_miles(np.array([33.9]), np.array([-89.4]), np.array([31.2]), np.array([-92.1]))
    assert math.isclose(ab[0], ba[0], rel_tol=1e-12)


def test_geodesic_column_nulls_and_rounding(spark):
    df = spark.createDataFrame(
        [(34.7294, -92.2243, 35.0424, -89.9767), (None, -92.0, 30.0, -90.0), (30.0, -90.0, 30.0, -90.0)],
        "a double, b double, c double, d double",
    )
    rows = df.select(geodesic_miles(*[F.col(c) for c in "abcd"]).alias("m")).collect()
    assert float(rows[0].m) == pytest.approx(129.4758990476, abs=1e-9)
    assert rows[1].m is None
    assert float(rows[2].m) == 0.0


def test_coordinate_text(spark):
    # Made-up coordinate texts covering the dirty forms of premise records.
    texts = [("30.123456", "-91.5"), (" 30.5 ", "-91.0  "), ("0", "0"), ("", ""), (" ", "-91"),
             ("N/A", "-91"), (None, None), ("1e3", "-91"), (".5", "-91."), ("30.1234567890126", "-91")]
    df = spark.createDataFrame(texts, "lat string, long string")
    rows = df.select(
        is_plain_decimal(F.col("lat")).alias("ok"),
        coordinate_value(F.col("lat")).alias("v"),
        unusable_reason(F.col("lat"), F.col("long")).alias("why"),
    ).collect()
    assert [r.ok for r in rows] == [True, True, True, False, False, False, None, False, True, True]
    assert [r.why for r in rows] == [None, None, None, "blank", "blank", "unparsable", "null",
                                     "unparsable", None, None]
    assert str(rows[1].v) == "30.5000000000"
    assert str(rows[9].v) == "30.1234567890"  # rounded half up to 10 decimals


def test_degree_rule_edges(spark):
    # site, temp, hour count
    rows = [("XLRA", 60.0, 24), ("XLRA", 70.0, 24), ("XLRA", None, 24), ("XLRA", 57.0, 8),
            ("XLRA", 71.0, 23), ("XBRG", 64.9, 24), ("XDAJ", 10.0, 24), ("XMNE", -3.5, 24)]
    df = spark.createDataFrame(rows, "site string, t double, n int")
    got = df.select(
        cooling_degree_hours(F.col("site"), F.col("t"), F.col("n")).alias("cdd"),
        heating_degree_hours(F.col("site"), F.col("t"), F.col("n")).alias("hdd"),
    ).collect()
    assert [(r.cdd, r.hdd) for r in got] == [
        (0.0, 0.0), (0.0, 0.0), (0.0, 0.0),
        (0.38, 0.0),          # 3/8 = 0.375 rounds half up
        (0.0, 0.04),          # 1/23
        (0.0, 0.0),           # 0.1/24 = 0.004 rounds to 0
        (0.0, 0.0),           # a station without bases
        (2.85, 0.0),          # (65 + 3.5)/24 = 2.854
    ]


def test_holidays():
    assert memorial_day(2026) == dt.date(2026, 5, 25)
    assert labor_day(2025) == dt.date(2025, 9, 1)
    assert thanksgiving(2026) == dt.date(2026, 11, 26)
    days = holiday_dates(dt.date(2026, 12, 31))
    assert len(days) == 22
    assert dt.date(2024, 12, 25) in days and dt.date(2026, 1, 1) in days
    assert dt.date(2026, 12, 25) not in days
