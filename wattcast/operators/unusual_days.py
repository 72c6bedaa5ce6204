"""Days on which a meter's usage departs far from what the weather explains.

Usage is fitted as a straight line in the day's degree totals by M-estimation with
a joint scale (Huber's second proposal): a residual counts in full up to ``CLIP``
times the spread and no more beyond, so that a stuck or rolled-over register can't
bend the line.  Line and spread minimise one convex function; reweighting comes
close, then the equations are solved in closed form for the rows inside the limits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wattcast.operators.models import solve_min_norm
from wattcast.settings import DAY_FEATURES

#: Residuals count up to this many times the spread.
CLIP = 1.35
#: Days whose residual is more than this many times the spread are unusual.
UNUSUAL_SCORE = 6.0
MOST_STEPS = 2_000

UNUSUAL_SCHEMA = "meter_number string, date date, kwh double, expected_kwh double, score double"


def _spread(residuals: np.ndarray) -> float:
    """The spread s for which the mean of min(|residual| / s, CLIP)**2 is 1; 0 if there is none."""
    size, n = np.sort(np.abs(residuals)), len(residuals)
    clipped = np.arange(n)
    left = n - CLIP**2 * clipped
    inside = np.cumsum(np.square(size))[::-1]  # sums without the 0, 1, 2... largest
    spread = np.sqrt(np.divide(inside, left, out=np.zeros(n), where=left > 0))
    fits = (left > 0) & (spread > 0) & (size[::-1] <= CLIP * spread * (1 + 1e-12))
    return float(spread[np.argmax(fits)]) if fits.any() else 0.0


def _closed_form(x: np.ndarray, y: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, float, float] | None:
    """Slopes, intercept and spread if the rows beyond the limits are those where ``side`` is -1 or 1."""
    inside = side == 0
    n, m = len(y), int(inside.sum())
    if m <= x.shape[1]:
        return None
    mean, middle = x[inside].mean(axis=0), y[inside].mean()
    xc, yc = x[inside] - mean, y[inside] - middle
    inverse = np.linalg.pinv(xc.T @ xc, rcond=1e-12, hermitian=True)
    pull = CLIP * side.sum()
    fixed, by_spread = inverse @ (xc.T @ yc), inverse @ (CLIP * (side @ x) - pull * mean)
    left = n - CLIP**2 * (n - m) - np.square(xc @ by_spread).sum() - pull**2 / m
    if left <= 0:
        return None
    spread = float(np.sqrt(np.square(yc - xc @ fixed).sum() / left))
    slopes = fixed + spread * by_spread
    return slopes, float(middle - mean @ slopes + spread * pull / m), spread


def _solves(x: np.ndarray, y: np.ndarray, slopes: np.ndarray, intercept: float, spread: float) -> bool:
    """Whether the clipped residuals sum to 0, alone and times each feature, and their mean square is 1."""
    if not spread > 0:
        return False
    z = np.clip((y - intercept - x @ slopes) / spread, -CLIP, CLIP)
    scale = np.abs(x).sum(axis=0) + 1e-300
    return abs(z.mean()) < 1e-9 and bool((np.abs(z @ x) < 1e-9 * scale).all()) and abs(np.square(z).mean() - 1) < 1e-9


def robust_line(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, float] | None:
    """Slopes, intercept and spread of the line through ``y`` over the columns of ``x``; None without a spread above 0."""
    slopes, intercept = np.zeros(x.shape[1]), float(np.median(y))
    first = spread = _spread(y - intercept)
    for _ in range(MOST_STEPS):
        if spread <= 1e-9 * first:
            return None
        residuals = y - intercept - x @ slopes
        side = np.sign(residuals) * (np.abs(residuals) > CLIP * spread)
        solved = _closed_form(x, y, side)
        if solved and _solves(x, y, *solved):
            return solved
        weights = np.minimum(1.0, CLIP * spread / np.maximum(np.abs(residuals), 1e-300))
        rows = np.column_stack([x, y])
        mean = weights @ rows / weights.sum()
        centred = rows - mean
        slopes, intercept, _ = solve_min_norm(mean, (centred * weights[:, None]).T @ centred)
        spread = _spread(y - intercept - x @ slopes)
    return slopes, intercept, spread


def unusual_days(rows: DataFrame) -> DataFrame:
    """Days whose usage is far from the expected one, with both and the residual in spreads.

    ``rows`` hold meter_number, date, usage and the day's degree totals, without NULLs
    and with one row per meter and day, so that a meter is a group of bounded size.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf[[*DAY_FEATURES]].to_numpy(dtype="float64"), pdf["usage"].to_numpy(dtype="float64")
        line = robust_line(x, y)
        expected = np.zeros(len(y)) if line is None else line[1] + x @ line[0]
        score = np.zeros(len(y)) if line is None else (y - expected) / line[2]
        found = np.abs(score) > UNUSUAL_SCORE
        return pd.DataFrame({"meter_number": pdf["meter_number"], "date": pdf["date"], "kwh": y, "expected_kwh": expected, "score": score})[found]

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inputs = rows.select("meter_number", "date", "usage", *DAY_FEATURES).repartition(parts, "meter_number")
    return inputs.groupBy("meter_number").applyInPandas(run, UNUSUAL_SCHEMA)
