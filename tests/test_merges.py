"""Keyed merges and publishing on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from wattcast.operators.locations import site_locations
from wattcast.sources.shared import new_output_folder
from wattcast.sources.sinks import read_csv_table, write_single_csv
from wattcast.streaming import nearest, usage

SCHEMA = StructType([StructField("key", StringType()), StructField("value", LongType())])


def test_published_values_keep_their_spaces_and_folders_are_not_overwritten(spark):
    path = new_output_folder(spark, "csv-test")
    rows = spark.createDataFrame([(" EGS", 1), ("EGS", 2), ("ETI ", 3)], SCHEMA)
    write_single_csv(rows, path)
    assert sorted(map(tuple, read_csv_table(spark, path, SCHEMA).collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_single_csv(rows, path)


DAY_SCHEMA = StructType([StructField("key", StringType()), StructField("day", DateType()), StructField("value", LongType())])
