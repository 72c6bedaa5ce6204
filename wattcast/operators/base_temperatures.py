"""The outdoor temperatures below and above which a meter's usage starts to rise.

A meter's usage is a straight line in the degrees below one base and above
another.  Every pair of whole-degree bases is tried, and the one that leaves the
smallest squared error wins.  All pairs share one table of co-moments, so a meter's
rows are read once however many bases there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.operators.models import ZERO_VARIANCE, row_statistics

BELOW_BASES = tuple(range(50, 71))
ABOVE_BASES = tuple(range(60, 81))
#: Squared errors count as equal within this share of the usage's squared deviations.
EQUAL_ERRORS = 1e-9

BASES_SCHEMA = "meter_number string, below_base int, above_base int, below_kwh double, above_kwh double, intercept double, n_days bigint"


def mean_degrees(hours: DataFrame, below: Sequence[int] = BELOW_BASES, above: Sequence[int] = ABOVE_BASES) -> DataFrame:
    """Per site and date, the mean degrees of its hours (airport, date, temp) below and above each base; NULL hours don't count."""
    known = hours.where(F.col("temp").isNotNull())
    return known.groupBy("airport", "date").agg(
        *[F.avg(F.greatest(F.lit(b) - F.col("temp"), F.lit(0.0))).alias(f"below_{b}") for b in below],
        *[F.avg(F.greatest(F.col("temp") - F.lit(c), F.lit(0.0))).alias(f"above_{c}") for c in above])


def best_bases(rows: np.ndarray, below: Sequence[int], above: Sequence[int]) -> tuple[int, int, float, float, float]:
    """(below base, above base, kWh a degree below, kWh a degree above, intercept) of rows [degrees below..., above..., usage]."""
    _, mean, comoment = row_statistics(rows)
    total = comoment[-1, -1]
    pairs = np.array([(i, len(below) + j) for i, b in enumerate(below) for j, c in enumerate(above) if b <= c])
    gram, cross = comoment[pairs[:, :, None], pairs[:, None, :]], comoment[pairs, -1]
    spread = np.diagonal(gram, axis1=1, axis2=2)
    varies = spread > ZERO_VARIANCE * spread.max(axis=1, keepdims=True)
    gram = gram * (varies[:, :, None] & varies[:, None, :])
    slopes = np.einsum("pij,pj->pi", np.linalg.pinv(gram, rcond=1e-12, hermitian=True), cross * varies)
    errors = total - 2 * (slopes * cross).sum(axis=1) + np.einsum("pi,pij,pj->p", slopes, gram, slopes)
    # Pairs are in ascending order of their bases, so the first of the best is the one with the smallest.
    best = int(np.argmax(errors <= errors.min() + EQUAL_ERRORS * total))
    i, j = pairs[best]
    intercept = mean[-1] - slopes[best] @ mean[pairs[best]]
    return below[i], above[j - len(below)], float(slopes[best, 0]), float(slopes[best, 1]), float(intercept)


def fit_base_temperatures(
    usage: DataFrame, degrees: DataFrame, below: Sequence[int] = BELOW_BASES, above: Sequence[int] = ABOVE_BASES
) -> DataFrame:
    """Each meter's best pair of bases.

    ``usage`` holds meter_number, airport, date and usage, one row per meter and day,
    so that a meter is a group of bounded size; ``degrees`` comes from
    :func:`mean_degrees`.  Only the narrow usage rows are shuffled by meter; the
    degrees join them afterwards.
    """
    names = [*(f"below_{b}" for b in below), *(f"above_{c}" for c in above), "usage"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = best_bases(pdf[names].to_numpy(dtype="float64"), below, above)
        return pd.DataFrame([(pdf["meter_number"].iloc[0], *found, len(pdf))], columns=[c.split()[0] for c in BASES_SCHEMA.split(", ")])

    parts = int(usage.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = usage.where(F.col("usage").isNotNull()).repartition(parts, "meter_number").join(degrees, ["airport", "date"])
    return rows.select("meter_number", *names).groupBy("meter_number").applyInPandas(run, BASES_SCHEMA)
