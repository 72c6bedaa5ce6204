"""Business constants of the usage-forecast job, in one place."""

from __future__ import annotations

# Weather stations that serve the territory; usage is modelled only against them.
SERVED_SITES: tuple[str, ...] = (
    "XLRA", "XBRG", "XLCC", "XNOD", "XMNE", "XJKF", "XHUG", "XBMH", "XMMI",
)

# Degree-hour base temperatures (deg F) per station: (cooling-side base,
# heating-side base).  The cooling side counts degrees *below* its base and the
# heating side degrees *above* its base (the job's own naming).  A station
# without a rule gets 0 on both sides.
DEGREE_BASES: dict[str, tuple[int, int]] = {
    "XLRA": (60, 70),
    "XBRG": (65, 65),
    "XLCC": (65, 65),
    "XNOD": (60, 65),
    "XMNE": (65, 70),
    "XJKF": (60, 65),
    "XHUG": (60, 65),
    "XBMH": (60, 65),
    "XMMI": (60, 65),
}

# Operating companies on the storm coast: their reads get the hurricane flag
# inside the storm season.
STORM_COMPANIES: tuple[str, ...] = ("EGS", "ELL", "ENO", "ETI")

# Storm season, as (month, day) bounds within the as-of year, inclusive.
STORM_SEASON: tuple[tuple[int, int], tuple[int, int]] = ((8, 15), (11, 15))

RESIDENTIAL_CLASS = "R"
LOOKBACK_DAYS = 750
TEST_DAYS = 30
EVENT_START = "2020-03-15"

HOURS = tuple(range(24))
HDD_COLUMNS = tuple(f"HDD_HOUR_{h}" for h in HOURS)
CDD_COLUMNS = tuple(f"CDD_HOUR_{h}" for h in HOURS)
# Wide degree-hour columns, interleaved per hour: HDD_HOUR_0, CDD_HOUR_0, ...
DEGREE_COLUMNS: tuple[str, ...] = tuple(
    name for h in HOURS for name in (f"HDD_HOUR_{h}", f"CDD_HOUR_{h}")
)
FLAG_COLUMNS: tuple[str, ...] = ("weekend", "holiday", "hurricane", "covid")
# The 52 model features, in model-table order.
FEATURES: tuple[str, ...] = DEGREE_COLUMNS + FLAG_COLUMNS
# The two daily degree-hour totals of the small model.
DAY_FEATURES: tuple[str, ...] = ("hdd_day", "cdd_day")

IDENTITY_COLUMNS: tuple[str, ...] = ("meter_number", "account_id", "opco", "airport")

# As-of date of the current model run: the last complete usage day.  The
# lookback, the calendar flags and the storm season are all relative to it.
AS_OF = "2026-12-31"
