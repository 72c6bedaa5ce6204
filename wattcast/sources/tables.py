"""Declared schemas of the four raw tables and how to read them.

Tables are read either from a folder holding ``<name>.parquet`` files or from
the session catalog.  The schema is always declared, never inferred, so that a
changed upstream file fails loudly instead of shifting types downstream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # One delivered daily register read; exact repeats share read_id.
    "meter_reads": _schema(
        ("read_id", LongType()),
        ("contract_account_id", StringType()),
        ("company_code", StringType()),
        ("meter_number", StringType()),
        ("account_determination_code", StringType()),
        ("usage", DoubleType()),
        ("multiplier", DoubleType()),
        ("meter_read_time", DateType()),
        ("loaded_at", TimestampType()),
    ),
    # One premise-account record with the meter installed there.
    "service_points": _schema(
        ("service_point_id", LongType()),
        ("contract_account_id", StringType()),
        ("material_serial_number", StringType()),
        ("company_code", StringType()),
        ("service_location_latitude", StringType()),
        ("service_location_longitude", StringType()),
        ("premise_address", StringType()),
        ("move_in_date", DateType()),
        ("move_out_date", DateType()),
    ),
    # Weather stations with their position (degrees WGS-84).
    "weather_stations": _schema(
        ("site_id", StringType()),
        ("station_name", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
    ),
    # Hourly station reports; date_hr_lwt is local wall-clock time (no zone).
    "weather_hourly": _schema(
        ("site_id", StringType()),
        ("date_hr_lwt", TimestampNTZType()),
        ("surf_temp_fht", DoubleType()),
        ("received_at", TimestampType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All four raw tables of ``base_dir``, keyed by table name."""
    return {name: read_table(spark, base_dir, name) for name in SCHEMAS}


def read_catalog_tables(spark: SparkSession, names: Mapping[str, str]) -> dict[str, DataFrame]:
    """The four raw tables from the session catalog; ``names`` gives the catalog name of each.

    Cached metadata is dropped first, since files or snapshots written by other
    jobs are only seen after a refresh.  Columns are cast to the declared schema;
    a missing one fails, further ones are left out.
    """
    missing = SCHEMAS.keys() - names.keys()
    if missing:
        raise ValueError(f"no catalog name for: {', '.join(sorted(missing))}")
    tables = {}
    for table, schema in SCHEMAS.items():
        spark.catalog.refreshTable(names[table])
        df = spark.read.table(names[table])
        tables[table] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])
    return tables
