"""Current daily usage per (meter, day), kept up to date from arriving reads.

The current row of a (meter_number, meter_read_time) is the delivered read
with the latest ``loaded_at``, ties by the larger ``read_id``; exact repeated
deliveries count once.  Corrections replace earlier values and a late read
older than the kept one changes nothing, so the table depends only on the set
of reads merged -- not on batch boundaries, order or reruns.

Two drivers keep it: :func:`merge_reads` for one batch of reads (called by
:func:`replay_reads` over arrival-time batches of a stored table), and
:func:`start_usage_stream`, a Structured Streaming query over a landing
folder that merges every micro-batch.  Reads without a meter number are set
aside in their own table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattcast.sources.tables import SCHEMAS
from wattcast.streaming.batches import arrival_batches
from wattcast.streaming.merge import (
    latest_per_key,
    merge_into,
    merged_batches,
    part_of,
    record_batch,
    target_rows,
)

KEYS = ("meter_number", "meter_read_time")
ORDER = ("loaded_at", "read_id")
#: Key of the reads without a meter number.
ASIDE_KEYS = ("read_id",)

CURRENT_USAGE_SCHEMA = StructType(
    [
        StructField("meter_number", StringType(), True),
        StructField("meter_read_time", DateType(), True),
        StructField("loaded_at", TimestampType(), True),
        StructField("read_id", LongType(), True),
        StructField("contract_account_id", StringType(), True),
        StructField("company_code", StringType(), True),
        StructField("account_determination_code", StringType(), True),
        StructField("kwh", DoubleType(), True),
    ]
)

OUTPUT_COLUMNS = (
    "meter_number", "meter_read_time", "read_id", "contract_account_id", "company_code",
    "account_determination_code", "kwh", "loaded_at",
)

#: Hash parts of each month.
DEFAULT_BUCKETS = 4
FILES_PER_BATCH = 1_000


def _current_rows(reads: DataFrame) -> DataFrame:
    return reads.where(F.col("meter_number").isNotNull()).select(
        *[c.name for c in CURRENT_USAGE_SCHEMA.fields if c.name != "kwh"],
        (F.col("usage") * F.col("multiplier")).alias("kwh"),
    ).select(*[f.name for f in CURRENT_USAGE_SCHEMA.fields])


def merge_reads(
    spark: SparkSession, reads: DataFrame, target: str, aside: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Upsert one batch of raw reads into the current-usage table at ``target``.

    Reads with a NULL meter number are appended to ``aside`` (de-duplicated by
    read_id, so a rerun adds nothing).  One pass over the batch finds the parts
    that it touches in both tables, so a batch without such reads needs no
    further pass for them.
    """
    no_meter = F.col("meter_number").isNull()
    part = F.when(no_meter, part_of(ASIDE_KEYS, buckets)).otherwise(part_of(KEYS, buckets, "meter_read_time"))
    found = reads.select(no_meter.alias("no_meter"), part.alias("part")).distinct().collect()
    merge_into(
        spark, target, CURRENT_USAGE_SCHEMA, KEYS, _current_rows(reads),
        latest_per_key(KEYS, ORDER), buckets, month="meter_read_time",
        touched=[r.part for r in found if not r.no_meter],
    )
    merge_into(
        spark, aside, SCHEMAS["meter_reads"], ASIDE_KEYS, reads.where(no_meter),
        latest_per_key(ASIDE_KEYS, ("loaded_at",)), buckets,
        touched=[r.part for r in found if r.no_meter],
    )


def current_usage_table(spark: SparkSession, target: str) -> DataFrame:
    """The current-usage table in report column order."""
    return target_rows(spark, target, CURRENT_USAGE_SCHEMA).select(*OUTPUT_COLUMNS)


def replay_reads(
    spark: SparkSession,
    reads: DataFrame,
    target: str,
    aside: str,
    months: int = 3,
    buckets: int = DEFAULT_BUCKETS,
) -> Sequence[str]:
    """Merge ``reads`` batch by batch in ``loaded_at`` order; skip merged batches.

    Returns the ids of the batches merged by this call.  A stopped replay
    resumes after the last recorded batch; a recorded batch merged again
    would change nothing.
    """
    batches, merged = arrival_batches(reads, "loaded_at", months), []
    done = merged_batches(spark, target, [batch_id for batch_id, _ in batches])
    for batch_id, rows in batches:
        if batch_id in done:
            continue
        merge_reads(spark, rows, target, aside, buckets)
        record_batch(spark, target, batch_id)
        merged.append(batch_id)
    return merged


def start_usage_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    aside: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Stream raw read files from ``landing`` into the current-usage table.

    Every micro-batch is merged with :func:`merge_reads`; the streaming
    checkpoint records which files were taken, and a micro-batch replayed
    after a stop merges to the same rows.  No watermark: a read may arrive any
    time after its day and still counts.  The query runs until the files
    present at start are merged (``availableNow``).
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_reads(batch.sparkSession, batch, target, aside, buckets)

    stream = (
        spark.readStream.schema(SCHEMAS["meter_reads"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
