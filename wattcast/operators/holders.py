"""Who held a meter on a day: metered usage follows the account, also when customers move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def credit_to_holders(usage: DataFrame, service_points: DataFrame) -> DataFrame:
    """Each row of ``usage`` (one per meter and day) with ``account_id``, the account that held the meter that day.

    Of several holders the latest to move in counts, then the largest service
    point; account_id is NULL where nobody held the meter.  The join is keyed by
    meter, of which only the few premises it ever stood in can match, and repeated
    service points fall together in the choice of the holder.
    """
    first, last = F.col("move_in_date"), F.coalesce("move_out_date", F.lit("9999-12-31").cast("date"))
    premises = service_points.select(
        F.col("material_serial_number").alias("_meter"), first.alias("_first"), last.alias("_last"),
        F.struct(first, "service_point_id", "contract_account_id").alias("_holder")).distinct()
    held = (F.col("meter_number") == F.col("_meter")) & F.col("read_time").between(F.col("_first"), F.col("_last"))
    return (
        usage.join(premises, held, "left").groupBy("meter_number", "read_time")
        .agg(F.max("_holder").alias("_holder"), F.any_value("account_id").alias("read_account_id"), F.any_value("usage").alias("kwh"))
        .select("meter_number", F.col("read_time").alias("date"), F.col("_holder.contract_account_id").alias("account_id"), "read_account_id", "kwh")
    )
