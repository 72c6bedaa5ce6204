"""Declared schemas of the result tables the job writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wattcast.settings import DEGREE_COLUMNS, FEATURES, FLAG_COLUMNS


def _fields(*pairs: tuple[str, object]) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


#: Daily usage at the nearest site: the columns of a training row besides its features.
SITE_USAGE_SCHEMA = StructType(
    _fields(
        ("meter_number", StringType()),
        ("account_id", StringType()),
        ("opco", StringType()),
        ("usage", DoubleType()),
        ("airport", StringType()),
        ("date", DateType()),
    )
)

TRAINING_SCHEMA = StructType(
    SITE_USAGE_SCHEMA.fields
    + _fields(*[(c, DoubleType()) for c in DEGREE_COLUMNS])
    + _fields(*[(c, IntegerType()) for c in FLAG_COLUMNS])
)

IDENTITY_FIELDS = _fields(
    ("meter_number", StringType()),
    ("account_id", StringType()),
    ("opco", StringType()),
    ("airport", StringType()),
)

MODEL_SCHEMA = StructType(
    IDENTITY_FIELDS
    + _fields(*[(c, DoubleType()) for c in FEATURES])
    + _fields(("intercept", DoubleType()), ("n_train", LongType()))
)

R2_SCHEMA = StructType(
    _fields(
        ("meter_number", StringType()),
        ("n_train", LongType()),
        ("n_test", LongType()),
        ("r2", DoubleType()),
    )
)
