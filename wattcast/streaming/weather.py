"""Deduplicated hourly weather and wide degree-hours, kept up to date.

* The weather table holds one row per distinct (site_id, date_hr_lwt,
  surf_temp_fht) -- NULL temperatures equal -- with ``first_received``, the
  earliest arrival of that report.  A re-delivered report adds nothing.
* The wide degree-hour table holds one row per served site-day.  A report that
  arrives late changes its day's report count and so every cell of its
  site-day: each batch recomputes exactly the site-days it touches, from the
  deduplicated weather table, and replaces their wide rows.

:func:`replay_weather` merges a stored table in arrival batches;
:func:`start_degree_hours_stream` runs the same upkeep as a Structured
Streaming query over a landing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wattcast.operators import weather
from wattcast.operators.readings import lookback_start
from wattcast.plans.run import RunParams
from wattcast.settings import DEGREE_COLUMNS
from wattcast.sources.tables import SCHEMAS
from wattcast.streaming.batches import arrival_batches
from wattcast.streaming.merge import (
    merge_into,
    merged_batches,
    record_batch,
    replace_key_rows,
    target_rows,
)

REPORT_KEYS = ("site_id", "date_hr_lwt", "surf_temp_fht")

WEATHER_SCHEMA = StructType(
    [
        StructField("site_id", StringType(), True),
        StructField("date_hr_lwt", TimestampNTZType(), True),
        StructField("surf_temp_fht", DoubleType(), True),
        StructField("first_received", TimestampType(), True),
    ]
)

WIDE_SCHEMA = StructType(
    [StructField("airport", StringType(), True), StructField("date", DateType(), True)]
    + [StructField(c, DoubleType(), True) for c in DEGREE_COLUMNS]
)

#: Hash parts of each month; the weather of all stations is small.
DEFAULT_BUCKETS = 1
FILES_PER_BATCH = 1_000


def _first_arrival(current: DataFrame, changes: DataFrame) -> DataFrame:
    rows = current.unionByName(changes.select(*current.columns))
    return rows.groupBy(*REPORT_KEYS).agg(F.min("first_received").alias("first_received"))


def _reports(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*REPORT_KEYS).agg(F.min("received_at").alias("first_received"))


def merge_weather(spark: SparkSession, raw: DataFrame, target: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of raw hourly reports into the weather table at ``target``."""
    merge_into(spark, target, WEATHER_SCHEMA, REPORT_KEYS, _reports(raw), _first_arrival, buckets, month="date_hr_lwt")


def weather_table(spark: SparkSession, target: str) -> DataFrame:
    return target_rows(spark, target, WEATHER_SCHEMA)


def replay_weather(
    spark: SparkSession, raw: DataFrame, target: str, months: int = 3, buckets: int = DEFAULT_BUCKETS
) -> Sequence[str]:
    """Merge ``raw`` batch by batch in ``received_at`` order; skip merged batches."""
    batches, merged = arrival_batches(raw, "received_at", months), []
    done = merged_batches(spark, target, [batch_id for batch_id, _ in batches])
    for batch_id, rows in batches:
        if batch_id in done:
            continue
        merge_weather(spark, rows, target, buckets)
        record_batch(spark, target, batch_id)
        merged.append(batch_id)
    return merged


def _as_raw(weather_rows: DataFrame) -> DataFrame:
    """Weather-table rows in the raw report shape the operators read."""
    return weather_rows.select(
        "site_id", "date_hr_lwt", "surf_temp_fht", F.col("first_received").alias("received_at")
    )


def update_degree_hours(
    spark: SparkSession,
    raw: DataFrame,
    weather_target: str,
    wide_target: str,
    params: RunParams | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge a batch of reports, then rebuild the wide rows of its site-days."""
    p = params or RunParams()
    merge_weather(spark, raw, weather_target, buckets)
    start = lookback_start(p.as_of, p.lookback_days)
    touched = (
        raw.where(
            F.col("site_id").isin(list(p.site_ids))
            & (F.col("date_hr_lwt") >= F.lit(start).cast("timestamp_ntz"))
        )
        .select(F.col("site_id").alias("airport"), F.to_date("date_hr_lwt").alias("date"))
        .distinct()
    )
    stored = _as_raw(weather_table(spark, weather_target))
    day_keys = touched.select(F.col("airport").alias("site_id"), "date")
    day_reports = (
        stored.withColumn("date", F.to_date("date_hr_lwt"))
        .join(day_keys, ["site_id", "date"], "left_semi")
        .drop("date")
    )
    hourly = weather.hourly_temps(day_reports, p.as_of, p.lookback_days, p.site_ids)
    wide = weather.degree_hours_wide(hourly)
    merge_into(
        spark, wide_target, WIDE_SCHEMA, ("airport", "date"), touched,
        replace_key_rows(("airport", "date"), wide), buckets, month="date",
    )


def wide_table(spark: SparkSession, wide_target: str) -> DataFrame:
    return target_rows(spark, wide_target, WIDE_SCHEMA)


def start_degree_hours_stream(
    spark: SparkSession,
    landing: str,
    weather_target: str,
    wide_target: str,
    checkpoint: str,
    params: RunParams | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Stream raw hourly report files from ``landing`` into the wide table.

    No watermark: reports up to days late still update their site-day.  The
    query runs until the files present at start are merged (``availableNow``);
    a restart with the same checkpoint continues with the files not yet taken.
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        update_degree_hours(batch.sparkSession, batch, weather_target, wide_target, params, buckets)

    stream = (
        spark.readStream.schema(SCHEMAS["weather_hourly"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

