"""Degree-hour rule: temperatures against per-station base temperatures.

For one report at temperature ``t`` on a site-day with ``n`` reports:

* cooling side ``cdd = (cool_base - t) / n`` when ``t < cool_base``
* heating side ``hdd = (t - heat_base) / n`` when ``t > heat_base``
* otherwise 0, also for a NULL temperature or a station without bases.

Quotients are exact decimals rounded half up to 2 places, returned as double.
The bases of a station never overlap (cool_base <= heat_base), so at most one
side is non-zero.

The bases are looked up once per row from a literal map (station -> base), so
every cell expression is small and the wide 48-cell projections stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.settings import DEGREE_BASES

# Temperatures carry one decimal; as decimal the rule is exact.
TEMP_DECIMAL = "decimal(6,1)"


def _base_map(bases: Mapping[str, tuple[int, int]], side: int) -> Column:
    if not bases:
        return F.create_map().cast("map<string,int>")
    items = []
    for code, pair in sorted(bases.items()):
        items += [F.lit(code), F.lit(int(pair[side]))]
    return F.create_map(*items)


def cooling_base(site: Column, bases: Mapping[str, tuple[int, int]] = DEGREE_BASES) -> Column:
    """Cooling-side base of ``site``; NULL for a station without a rule."""
    return F.try_element_at(_base_map(bases, 0), site)


def heating_base(site: Column, bases: Mapping[str, tuple[int, int]] = DEGREE_BASES) -> Column:
    """Heating-side base of ``site``; NULL for a station without a rule."""
    return F.try_element_at(_base_map(bases, 1), site)


def _spread(diff: Column, hour_cnt: Column) -> Column:
    return F.round(diff / hour_cnt.cast("decimal(20,0)"), 2).cast("double")


def cooling_cell(temp: Column, hour_cnt: Column, cool_base: Column) -> Column:
    """Degrees below ``cool_base`` spread over ``hour_cnt`` reports, else 0."""
    t = temp.cast(TEMP_DECIMAL)
    return F.when(t < cool_base, _spread(cool_base - t, hour_cnt)).otherwise(F.lit(0.0))


def heating_cell(temp: Column, hour_cnt: Column, heat_base: Column) -> Column:
    """Degrees above ``heat_base`` spread over ``hour_cnt`` reports, else 0."""
    t = temp.cast(TEMP_DECIMAL)
    return F.when(t > heat_base, _spread(t - heat_base, hour_cnt)).otherwise(F.lit(0.0))


def cooling_degree_hours(
    site: Column, temp: Column, hour_cnt: Column, bases: Mapping[str, tuple[int, int]] = DEGREE_BASES
) -> Column:
    return cooling_cell(temp, hour_cnt, cooling_base(site, bases))


def heating_degree_hours(
    site: Column, temp: Column, hour_cnt: Column, bases: Mapping[str, tuple[int, int]] = DEGREE_BASES
) -> Column:
    return heating_cell(temp, hour_cnt, heating_base(site, bases))
