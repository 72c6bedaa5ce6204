"""Nearest-site table kept current as premises and reads arrive.

State kept beside the target (see ``merge``):

* ``locations``: every distinct premise location (account, meter, company,
  coordinate text) seen so far;
* ``read_meters``: every meter number seen in a read so far;
* ``nearest``: the nearest served site(s) per (account, meter), ties kept.

A batch brings premise rows and reads.  Affected (account, meter) keys are
those with a location not seen before, and those whose meter gets its first
read.  Only they are recomputed -- over all their stored locations, against
the served sites -- and their rows in the target are replaced.  A rerun finds
nothing new and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from wattcast.operators import locations
from wattcast.settings import SERVED_SITES
from wattcast.streaming.merge import (
    merge_into,
    merged_batches,
    record_batch,
    replace_key_rows,
    target_rows,
)

LOCATION_SCHEMA = StructType(
    [
        StructField("account_id", StringType(), True),
        StructField("meter_number", StringType(), True),
        StructField("company_code", StringType(), True),
        StructField("lat", StringType(), True),
        StructField("long", StringType(), True),
    ]
)
METER_SCHEMA = StructType([StructField("meter_number", StringType(), True)])
NEAREST_SCHEMA = StructType(
    [
        StructField("account_id", StringType(), True),
        StructField("meter_number", StringType(), True),
        StructField("airport", StringType(), True),
        StructField("distance", DecimalType(16, 10), True),
    ]
)
KEYS = ("account_id", "meter_number")
DEFAULT_BUCKETS = 16


def _distinct_union(keys: Sequence[str]):
    def combine(current: DataFrame, changes: DataFrame) -> DataFrame:
        return current.unionByName(changes.select(*current.columns)).distinct()

    return combine


def _paths(root: str) -> tuple[str, str, str]:
    return f"{root}/locations", f"{root}/read_meters", f"{root}/nearest"


def merge_premises(
    spark: SparkSession,
    root: str,
    service_points: DataFrame,
    reads: DataFrame,
    sites: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    site_ids: Sequence[str] = SERVED_SITES,
) -> None:
    """Merge one batch of premise rows and reads into the nearest-site table."""
    loc_path, meter_path, near_path = _paths(root)
    batch_locs = service_points.select(
        F.col("contract_account_id").alias("account_id"),
        F.col("material_serial_number").alias("meter_number"),
        "company_code",
        F.col("service_location_latitude").alias("lat"),
        F.col("service_location_longitude").alias("long"),
    ).distinct()
    batch_meters = reads.where(F.col("meter_number").isNotNull()).select("meter_number").distinct()

    known_locs = target_rows(spark, loc_path, LOCATION_SCHEMA)
    known_meters = target_rows(spark, meter_path, METER_SCHEMA)
    new_locs = batch_locs.join(known_locs, list(LOCATION_SCHEMA.names), "left_anti")
    new_meters = batch_meters.join(known_meters, "meter_number", "left_anti")
    # Freeze what is new before the state tables change under it.
    new_locs = new_locs.checkpoint(eager=True)
    new_meters = new_meters.checkpoint(eager=True)

    all_locs = known_locs.unionByName(new_locs)
    all_meters = known_meters.unionByName(new_meters)
    affected = (
        new_locs.select(*KEYS)
        .unionByName(all_locs.join(new_meters, "meter_number", "left_semi").select(*KEYS))
        .distinct()
        .checkpoint(eager=True)
    )
    affected_locs = all_locs.join(affected, list(KEYS), "left_semi").join(
        all_meters, "meter_number", "left_semi"
    )
    fresh = locations.nearest_site(locations.pair_distance(affected_locs, sites, site_ids), ties="all")
    merge_into(spark, near_path, NEAREST_SCHEMA, KEYS, affected,
               replace_key_rows(KEYS, fresh), buckets)
    # The state comes last: after a stop before here, the rerun finds the same rows new.
    merge_into(spark, loc_path, LOCATION_SCHEMA, LOCATION_SCHEMA.names, new_locs,
               _distinct_union(LOCATION_SCHEMA.names), buckets)
    merge_into(spark, meter_path, METER_SCHEMA, ("meter_number",), new_meters,
               _distinct_union(("meter_number",)), buckets)


def nearest_table(spark: SparkSession, root: str) -> DataFrame:
    return target_rows(spark, _paths(root)[2], NEAREST_SCHEMA)


def replay_premises(
    spark: SparkSession,
    root: str,
    batches: Sequence[tuple[str, DataFrame, DataFrame]],
    sites: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    site_ids: Sequence[str] = SERVED_SITES,
) -> list[str]:
    """Merge (batch id, premise rows, reads) batches in order; skip merged ones."""
    done = merged_batches(spark, root, [batch_id for batch_id, _, _ in batches])
    merged = []
    for batch_id, sp, reads in batches:
        if batch_id in done:
            continue
        merge_premises(spark, root, sp, reads, sites, buckets, site_ids)
        record_batch(spark, root, batch_id)
        merged.append(batch_id)
    return merged
