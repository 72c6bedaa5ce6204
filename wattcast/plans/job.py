"""The whole usage-forecast job: raw tables in, model table and R^2 report out.

Steps:

1. refresh cached file listings or catalog metadata of the four raw tables and
   read them with their declared schemas;
2. nearest served site per account-meter (distance once per location-site
   pair), wide hourly degree-hours per site-day, calendar flags;
3. usage at the nearest sites and the features of each site-day, written once as
   Parquet to the output folder, the newest date taken on the way.  The training
   table, fit, evaluation and model identities all read them back, so the joins and the distance function run once, and a lost executor
   later in the job costs a re-read of written files instead of a recomputation
   of the lineage;
4. the global time split, one 52-feature least-squares model per meter, also
   written once;
5. the model table (one CSV file with header, as published) and the
   per-meter test R^2 report (Parquet) are written to the output folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattcast.plans.run import ModelRun, RunParams
from wattcast.sources.schemas import MODEL_SCHEMA, R2_SCHEMA, TRAINING_SCHEMA
from wattcast.sources.sinks import (
    read_csv_table,
    read_parquet_table,
    write_parquet_table,
    write_single_csv,
)
from wattcast.sources.shared import new_output_folder
from wattcast.sources.tables import SCHEMAS, read_catalog_tables, read_tables, table_path


@dataclass(frozen=True)
class JobOutputs:
    training: str
    fits: str
    models: str
    r2: str


def refresh_inputs(spark: SparkSession, base_dir: str) -> None:
    """Drop cached file listings and metadata of the raw tables under ``base_dir``."""
    for name in SCHEMAS:
        spark.catalog.refreshByPath(table_path(base_dir, name))


def run_usage_forecast(
    spark: SparkSession, source: str | Mapping[str, str], out_dir: str, params: RunParams | None = None
) -> JobOutputs:
    """Run the whole job; ``out_dir`` must not exist yet.

    ``source`` is the folder of the raw tables' Parquet files, or the catalog name
    of each raw table.
    """
    out = JobOutputs(
        training=f"{out_dir}/training", fits=f"{out_dir}/fits", models=f"{out_dir}/models", r2=f"{out_dir}/r2"
    )
    if isinstance(source, str):
        refresh_inputs(spark, source)
        tables = read_tables(spark, source)
    else:
        tables = read_catalog_tables(spark, source)
    run = ModelRun(tables, params or RunParams()).stored(out_dir)
    write_parquet_table(run.training, out.training, TRAINING_SCHEMA)
    write_single_csv(run.meter_models, out.models)
    write_parquet_table(run.r2_full(), out.r2, R2_SCHEMA)
    return out


def read_models(spark: SparkSession, outputs: JobOutputs) -> DataFrame:
    return read_csv_table(spark, outputs.models, MODEL_SCHEMA)


def read_r2(spark: SparkSession, outputs: JobOutputs) -> DataFrame:
    return read_parquet_table(spark, outputs.r2, R2_SCHEMA)


def usage_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the job into a new folder under the shared folder; return its model table."""
    outputs = run_usage_forecast(spark, base_dir, new_output_folder(spark, "usage_forecast"))
    return read_models(spark, outputs)

