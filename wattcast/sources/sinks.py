"""Writing result tables and reading them back with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV file with a header row into a new folder.

    The folder must not exist: the write fails and leaves an existing folder
    untouched.  ``repartition(1)`` (not ``coalesce(1)``) keeps everything
    before the final exchange parallel; only the file writing is one task.
    Spaces around a value are part of it and stay.
    """
    (
        df.repartition(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_single_csv` with ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_parquet_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Write ``df`` to a new Parquet folder, columns cast to ``schema`` first."""
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])
    df.write.mode("errorifexists").parquet(path)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
