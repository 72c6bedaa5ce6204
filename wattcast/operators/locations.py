"""Meter and weather-site positions, and the nearest served site per meter.

Sizes: the site side is the station table filtered to a given list of site
codes; ``site_id`` is unique, so it has at most ``len(site_ids)`` rows and is
broadcast.  Each meter location is fanned out over that fixed code list and
meets the site rows by an equi-join on the code (a broadcast hash join, never
a nested-loop or cross join), so the fan-out is bounded by ``len(site_ids)``,
the distance UDF runs once per (location, site) pair and the nearest site is
a window over one (account, meter) -- no self-join, no second UDF evaluation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.coordinates import COORD_TYPE, coordinate_value, unusable_reason
from wattcast.functions.geodesy import geodesic_miles
from wattcast.settings import SERVED_SITES


def premise_locations(service_points: DataFrame) -> DataFrame:
    """Location (raw text) of every account and meter, whether the meter has reads or not."""
    return service_points.select(
        F.col("contract_account_id").alias("account_id"),
        F.col("material_serial_number").alias("meter_number"),
        "company_code",
        F.col("service_location_latitude").alias("lat"),
        F.col("service_location_longitude").alias("long"),
    )


def meter_locations(service_points: DataFrame, reads: DataFrame) -> DataFrame:
    """Distinct account-meter locations (raw text) of meters that have any read.

    ``left_semi`` against the distinct read meter numbers: the reads side is
    pre-aggregated per meter before its shuffle, whatever the read volume.
    """
    read_meters = reads.where(F.col("meter_number").isNotNull()).select("meter_number").distinct()
    return premise_locations(service_points).join(read_meters, "meter_number", "left_semi").distinct().select(
        "account_id", "meter_number", "company_code", "lat", "long"
    )


def coordinate_quarantine(locations: DataFrame) -> DataFrame:
    """Locations whose coordinate text cannot be used, with the reason."""
    return (
        locations.withColumn("reason", unusable_reason(F.col("lat"), F.col("long")))
        .where(F.col("reason").isNotNull())
        .select("account_id", "meter_number", "lat", "long", "reason")
    )


def usable_locations(locations: DataFrame) -> DataFrame:
    """Distinct (account_id, meter_number, lat1, long1) with decimal coordinates."""
    return (
        locations.select(
            "account_id",
            "meter_number",
            coordinate_value(F.col("lat")).alias("lat1"),
            coordinate_value(F.col("long")).alias("long1"),
        )
        .where(F.col("lat1").isNotNull() & F.col("long1").isNotNull())
        .distinct()
    )


def site_locations(stations: DataFrame, site_ids: Sequence[str] = SERVED_SITES) -> DataFrame:
    """Stations whose site_id is in ``site_ids`` (NULL positions kept)."""
    return stations.where(F.col("site_id").isin(list(site_ids))).select(
        "site_id", F.col("latitude").alias("lat"), F.col("longitude").alias("long")
    )


def _positioned_sites(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("lat").isNotNull() & F.col("long").isNotNull()).select(
        F.col("site_id").alias("airport"),
        F.col("lat").cast(COORD_TYPE).alias("lat2"),
        F.col("long").cast(COORD_TYPE).alias("long2"),
    )


def meter_site_pairs(
    locations: DataFrame, sites: DataFrame, site_ids: Sequence[str] = SERVED_SITES
) -> DataFrame:
    """Every usable location with every positioned site of ``site_ids``.

    ``sites`` holds at most one row per code of ``site_ids`` (``site_id`` is
    the station key), which bounds the broadcast side; sites without a
    position drop out in the inner join.
    """
    codes = F.array(*[F.lit(code) for code in dict.fromkeys(site_ids)])
    fanned = usable_locations(locations).withColumn("airport", F.explode(codes))
    positioned = _positioned_sites(sites).where(F.col("airport").isin(list(site_ids)))
    pairs = fanned.join(F.broadcast(positioned), "airport", "inner")
    return pairs.select("account_id", "meter_number", "airport", "lat1", "long1", "lat2", "long2")


def pair_distance(
    locations: DataFrame, sites: DataFrame, site_ids: Sequence[str] = SERVED_SITES
) -> DataFrame:
    """Distance in miles for every (usable location, site) pair."""
    pairs = meter_site_pairs(locations, sites, site_ids)
    return pairs.select(
        "account_id",
        "meter_number",
        "airport",
        geodesic_miles(F.col("lat1"), F.col("long1"), F.col("lat2"), F.col("long2")).alias("distance"),
    )


def nearest_site(distances: DataFrame, ties: str = "all") -> DataFrame:
    """Nearest site(s) per (account_id, meter_number).

    ``ties="all"`` keeps every site at the minimal distance; ``ties="first"``
    keeps one, the smallest site code.  Rows with a NULL key or distance
    never win.
    """
    w = Window.partitionBy("account_id", "meter_number").orderBy(F.col("distance").asc_nulls_last(), F.col("airport").asc())
    rank = F.rank() if ties == "all" else F.row_number()
    if ties == "all":
        w = Window.partitionBy("account_id", "meter_number").orderBy(F.col("distance").asc_nulls_last())
    elif ties != "first":
        raise ValueError("ties must be 'all' or 'first'")
    # Distances are tested after ranking: a filter before it would compute each of them a second time.
    return (
        distances.where(F.col("account_id").isNotNull() & F.col("meter_number").isNotNull())
        .withColumn("_rank", rank.over(w))
        .where((F.col("_rank") == 1) & F.col("distance").isNotNull())
        .select("account_id", "meter_number", "airport", "distance")
    )


def station_distances(stations: DataFrame) -> DataFrame:
    """Distance between every ordered pair of positioned stations.

    Every pair is the result itself, so the pairing is a non-equi self-join
    of the station table (one row per station).  No broadcast is forced:
    Spark broadcasts the table while its size is under the broadcast
    threshold and pairs partitions of it beyond that.
    """
    pos = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_id",
        F.col("latitude").cast(COORD_TYPE).alias("lat"),
        F.col("longitude").cast(COORD_TYPE).alias("long"),
    )
    a = pos.select(F.col("site_id").alias("site_a"), F.col("lat").alias("lat_a"), F.col("long").alias("long_a"))
    b = pos.select(F.col("site_id").alias("site_b"), F.col("lat").alias("lat_b"), F.col("long").alias("long_b"))
    # Each unordered pair once, then mirrored, so (a, b) and (b, a) are equal.
    half = a.join(b, F.col("site_a") < F.col("site_b")).select(
        "site_a",
        "site_b",
        geodesic_miles(F.col("lat_a"), F.col("long_a"), F.col("lat_b"), F.col("long_b")).alias("distance"),
    )
    mirrored = half.select(
        F.col("site_b").alias("site_a"), F.col("site_a").alias("site_b"), "distance"
    )
    return half.unionByName(mirrored)


def meters_without_site(usage: DataFrame, nearest: DataFrame) -> DataFrame:
    """Meters of the usage rows with no nearest-site row, with their read count."""
    counts = usage.groupBy("meter_number").agg(F.count("*").alias("n_reads"))
    sited = nearest.select("meter_number").distinct()
    return counts.join(sited, "meter_number", "left_anti").select("meter_number", "n_reads")


def held_days(service_points: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each day from ``first`` to ``last`` on which an account holds a meter, once, with the smallest company code."""
    start = F.greatest("move_in_date", F.lit(first))
    end = F.least(F.coalesce("move_out_date", F.lit(last)), F.lit(last))
    return (
        service_points.where(start <= end)
        .select(F.col("contract_account_id").alias("account_id"), F.col("material_serial_number").alias("meter_number"),
                F.col("company_code").alias("opco"), F.explode(F.sequence(start, end)).alias("date"))
        .groupBy("account_id", "meter_number", "date").agg(F.min("opco").alias("opco"))
    )
