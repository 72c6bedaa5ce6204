"""One ordinary-least-squares usage model per meter, fitted on the executors.

Fitting is a two-step aggregation of sufficient statistics, so no meter's
rows are ever gathered into one place:

1. ``mapInPandas`` emits one row per run of rows of the same meter: its row
   count, the mean vector and the centred co-moment matrix of
   ``[features..., target]``.  Statistics run on from batch to batch.  Each
   output row is ``(p+1)^2`` doubles whatever the number of input rows, so rows
   are sorted by meter within their partition first, unless they are known to
   lie together by meter.
2. ``groupBy(meter).applyInArrow`` merges a meter's partial statistics with
   the pairwise update of Chan, Golub and LeVeque and solves the centred
   normal equations.  A meter with rows in many partitions only contributes
   more small partial rows.

The solution is the least-squares solution of smallest Euclidean norm with
the intercept outside the norm: features with zero variance get 0, the rest
are solved by ``lstsq`` on the centred Gram matrix (the pseudo-inverse
solution, which satisfies the normal equations: residuals sum to zero and are
orthogonal to every feature).  intercept = mean(y) - sum(coef * mean(x)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wattcast.settings import DEGREE_COLUMNS, FEATURES

# Variance below this fraction of the largest feature variance counts as zero.
ZERO_VARIANCE = 1e-12
# Eigenvalues of the correlation matrix below this count as rank deficiency.
RANK_TOLERANCE = 1e-9

# Rows of a key whose statistics are taken at once.
BLOCK_ROWS = 10_000

_PARTIAL_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("n", LongType(), False),
        StructField("mean", ArrayType(DoubleType(), False), False),
        StructField("comoment", ArrayType(DoubleType(), False), False),
    ]
)
_FIT_SCHEMA = "key string, coef array<double>, intercept double, n_train bigint, full_rank boolean"

#: Row count, mean vector and centred co-moment matrix of rows ``[features..., target]``.
Statistics = tuple[int, np.ndarray, np.ndarray]


def row_statistics(rows: np.ndarray) -> Statistics:
    mean = rows.mean(axis=0)
    centred = rows - mean
    return len(rows), mean, centred.T @ centred


def _ordered_statistics(rows: np.ndarray) -> Statistics:
    """Statistics of sorted rows, so that rounding doesn't depend on the order in which they come.

    The target, which comes last, decides; only rows that are equal in it are compared further.
    """
    order = np.argsort(rows[:, -1], kind="stable")
    same = np.diff(rows[order, -1]) == 0
    tied = np.append(same, False) | np.append(False, same)
    own = order[tied]
    order[tied] = own[np.lexsort(rows[own].T)]
    return row_statistics(rows[order])


def merged(a: Statistics | None, b: Statistics) -> Statistics:
    """Statistics of the rows behind ``a`` and ``b`` together."""
    if a is None:
        return b
    (n, mean, comoment), (more, other, extra) = a, b
    delta = other - mean
    return n + more, mean + delta * (more / (n + more)), comoment + extra + np.outer(delta, delta) * (n * more / (n + more))


@dataclass(frozen=True)
class SharedFeatures:
    """Features that many rows have in common, one set per number in ``column`` of those rows."""

    column: str
    names: tuple[str, ...]
    #: Sorted numbers, and the features of each.
    table: Broadcast

    @classmethod
    def of(cls, sets: DataFrame, column: str, names: Sequence[str]) -> "SharedFeatures":
        """The complete rows of ``sets``, of which there must be few: they go to every worker."""
        found = np.array(sets.select(F.col(column).cast("double"), *names).toPandas(), dtype="float64").reshape(-1, len(names) + 1)
        found = found[np.argsort(found[:, 0])]
        return cls(column, tuple(names), sets.sparkSession.sparkContext.broadcast((found[:, 0], found[:, 1:])))

    def put_in(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` with the features in place of their number, which comes first."""
        numbers, features = self.table.value
        return np.hstack([features[np.searchsorted(numbers, rows[:, 0])], rows[:, 1:]])


def _partial_statistics(
    batches: Iterator[pd.DataFrame], shared: SharedFeatures | None = None, half: bool = False
) -> Iterator[pd.DataFrame]:
    """One row of statistics per key; rows of a key must follow each other, over any number of batches."""

    def packed(comoment: np.ndarray) -> np.ndarray:
        return comoment[np.tril_indices(len(comoment))] if half else comoment.ravel()

    def table(found: list[tuple[str, Statistics]]) -> pd.DataFrame:
        return pd.DataFrame({
            "key": [key for key, _ in found], "n": [stats[0] for _, stats in found],
            "mean": [stats[1] for _, stats in found], "comoment": [packed(stats[2]) for _, stats in found]})

    open_key, held, stats = None, None, None
    for pdf in batches:
        if pdf.empty:
            continue
        keys, rows = pdf.iloc[:, 0].to_numpy(dtype="object"), pdf.iloc[:, 1:].to_numpy(dtype="float64")
        if shared is not None:
            rows = shared.put_in(rows)
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        done = []
        for start, end in zip(bounds, bounds[1:]):
            if held is not None and keys[start] != open_key:
                done.append((open_key, merged(stats, _ordered_statistics(held))))
                held, stats = None, None
            open_key = keys[start]
            held = rows[start:end] if held is None else np.concatenate([held, rows[start:end]])
            while len(held) > BLOCK_ROWS:
                stats, held = merged(stats, _ordered_statistics(held[:BLOCK_ROWS])), held[BLOCK_ROWS:]
        if done:
            yield table(done)
    if held is not None:
        yield table([(open_key, merged(stats, _ordered_statistics(held)))])


def solve_min_norm(mean: np.ndarray, cm: np.ndarray) -> tuple[np.ndarray, float, bool]:
    """Coefficients, intercept and full-rank flag from merged statistics."""
    p = len(mean) - 1
    gram, cross = cm[:p, :p], cm[:p, p]
    diag = np.diag(gram).copy()
    scale = diag.max() if p and diag.max() > 0 else 0.0
    active = diag > ZERO_VARIANCE * scale if scale > 0 else np.zeros(p, dtype=bool)
    coef = np.zeros(p)
    full_rank = bool(active.all()) and p > 0
    if active.any():
        g = gram[np.ix_(active, active)]
        c = cross[active]
        sol, *_ = np.linalg.lstsq(g, c, rcond=1e-12)
        coef[active] = sol
        d = np.sqrt(np.diag(g))
        corr = g / np.outer(d, d)
        eig = np.linalg.eigvalsh(corr)
        full_rank = full_rank and bool(eig.min() > RANK_TOLERANCE)
    intercept = float(mean[p] - coef @ mean[:p])
    return coef, intercept, full_rank


def _solve_key(partial: pa.Table) -> pa.Table:
    """The fit of one key from its partial statistics; the coefficients are one array."""
    stats = None
    for n, mean, comoment in zip(*(partial.column(c) for c in ("n", "mean", "comoment"))):
        mean = mean.values.to_numpy()
        full = np.zeros((len(mean), len(mean)))
        full[np.tril_indices(len(mean))] = comoment.values.to_numpy()
        stats = merged(stats, (n.as_py(), mean, full + np.tril(full, -1).T))
    coef, intercept, full_rank = solve_min_norm(*stats[1:])
    return pa.table({
        "key": partial.column("key")[:1], "coef": pa.array([coef], pa.list_(pa.float64())),
        "intercept": pa.array([intercept]), "n_train": pa.array([stats[0]], pa.int64()), "full_rank": pa.array([full_rank])})


def fit_statistics(
    inputs: DataFrame, together: bool = False, shared: SharedFeatures | None = None, half: bool = False
) -> DataFrame:
    """Partial statistics (key, n, mean, comoment) of rows (key, features..., target), one per key and partition.

    Rows that lie ``together`` by key are taken as they come, without a sort of all their features.
    The number of a set of ``shared`` features follows the key in their place.  ``half``
    leaves out what lies above the diagonal of the co-moments, which are symmetric.
    """
    rows = inputs if together else inputs.sortWithinPartitions(inputs.columns[0])
    return rows.mapInPandas(lambda batches: _partial_statistics(batches, shared, half), _PARTIAL_SCHEMA)


def fit_meter_models(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = "usage",
    key: str = "meter_number",
    together: bool = False,
    shared: SharedFeatures | None = None,
) -> DataFrame:
    """Per ``key``: one coefficient column per feature, intercept, n_train, full_rank.

    ``rows`` must be complete (no NULL in key, target or features).  ``together`` says
    that rows of a key mostly follow each other; the fits are the same if they don't,
    but cost more.  ``shared`` holds the first of the features, if rows only refer to them.
    """
    own = features if shared is None else (shared.column, *features[len(shared.names):])
    inputs = rows.select(
        F.col(key).alias("key"),
        *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(own)],
        F.col(target).cast("double").alias("_y"),
    )
    partial = fit_statistics(inputs, together, shared, half=True)
    # The statistics are small in bytes but each group costs a solve: an
    # explicit partition count keeps adaptive execution from coalescing them
    # into a few partitions (and so a few Python workers).
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = partial.repartition(parts, "key")
    fits = partial.groupBy("key").applyInArrow(_solve_key, _FIT_SCHEMA)
    return fits.select(
        F.col("key").alias(key), *[F.col("coef")[i].alias(c) for i, c in enumerate(features)], "intercept", "n_train", "full_rank")


def model_table(identities: DataFrame, meter_models: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Model rows per identity (meter, account, opco, airport) with the meter's fit."""
    return identities.join(meter_models, "meter_number").select(
        "meter_number", "account_id", "opco", "airport", *features, "intercept", "n_train"
    )


def model_table_first_identity(
    complete_train: DataFrame, meter_models: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Model rows per identity, coefficients only on each meter's first identity.

    The first identity is the one with the earliest complete train date, then
    the smallest (account_id, opco, airport); the others carry NULLs, the way
    a row-index paste of one coefficient row onto the identity list does.
    """
    ids = complete_train.groupBy("meter_number", "account_id", "opco", "airport").agg(
        F.min("date").alias("_first")
    )
    order = Window.partitionBy("meter_number").orderBy("_first", "account_id", "opco", "airport")
    ids = ids.withColumn("_rn", F.row_number().over(order))
    joined = ids.join(meter_models, "meter_number")
    first = F.col("_rn") == 1
    return joined.select(
        "meter_number",
        "account_id",
        "opco",
        "airport",
        *[F.when(first, F.col(c)).alias(c) for c in (*features, "intercept")],
        F.when(first, F.col("n_train")).alias("n_train"),
    )


def forecast_column(features: Sequence[str], prefix: str = "_b_") -> Column:
    """intercept + sum(coef * feature), coefficients in ``prefix``-named columns."""
    total = F.col(f"{prefix}intercept")
    for c in features:
        total = total + F.col(f"{prefix}{c}") * F.col(c)
    return total


def predict(
    rows: DataFrame,
    meter_models: DataFrame,
    features: Sequence[str] = FEATURES,
    described: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rows of meters with a model, plus ``forecasted_usage``.

    The model table has one row per meter; the join lets Spark choose the
    strategy (it grows with the meter count, so it is not forced to
    broadcast).  The forecast is one native column expression.  ``described``
    adds the features after the join, if ``rows`` don't hold them yet.
    """
    coefs = meter_models.select(
        "meter_number",
        *[F.col(c).alias(f"_b_{c}") for c in (*features, "intercept")],
    )
    joined = rows.join(coefs, "meter_number")
    if described is not None:
        joined = described(joined)
    return joined.select(*rows.columns, forecast_column(features).alias("forecasted_usage"))


def forecast_report(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(
        "meter_number", "account_id", "opco", "airport", "date", "usage", "forecasted_usage"
    )


def forecast_arrays(forecasts: DataFrame) -> DataFrame:
    """Per meter, its forecasts ordered by (date, account_id, airport).

    A meter has at most one forecast per test day, account, site and
    delivery, so the array is bounded by the test window.
    """
    packed = F.sort_array(
        F.collect_list(F.struct("date", "account_id", "airport", "forecasted_usage"))
    )
    return forecasts.groupBy("meter_number").agg(packed.alias("_s")).select(
        "meter_number", F.col("_s.forecasted_usage").alias("forecasted_usage")
    )


def site_forecast_daily(forecasts: DataFrame) -> DataFrame:
    """Per (airport, date): meters, forecast and metered kWh, and the error.

    Rows are first reduced per (airport, date, meter) -- a partial aggregate
    that bounds what is shuffled for a busy site-day to one row per meter --
    then summed per site-day.  ``abs_pct_error`` is |forecast - usage| over
    |usage|, NULL when the metered total is 0.
    """
    per_meter = forecasts.groupBy("airport", "date", "meter_number").agg(
        F.sum("forecasted_usage").alias("_f"), F.sum("usage").alias("_u")
    )
    out = per_meter.groupBy("airport", "date").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("_f").alias("forecast_kwh"),
        F.sum("_u").alias("usage_kwh"),
    )
    err = F.abs(F.col("forecast_kwh") - F.col("usage_kwh"))
    return out.select(
        "airport",
        "date",
        "n_meters",
        "forecast_kwh",
        "usage_kwh",
        err.alias("abs_error"),
        F.when(F.col("usage_kwh") != 0, err / F.abs(F.col("usage_kwh"))).alias("abs_pct_error"),
    )


def r2_by_meter(forecasts: DataFrame) -> DataFrame:
    """Per meter: n_test and test R^2 = 1 - SSE/SST about the test mean.

    SST comes from ``var_pop`` (a numerically stable running central moment),
    not from sum(y^2) - n*mean^2.  SST = 0 gives 1 if SSE = 0 else 0; fewer
    than two rows give NULL.
    """
    err = F.col("usage") - F.col("forecasted_usage")
    agg = forecasts.groupBy("meter_number").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("usage") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("n_test") < 2, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )
    return agg.select("meter_number", "n_test", r2.alias("r2"))


def evaluation(meter_models: DataFrame, test_forecasts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every fitted meter with n_train, n_test (0 without test rows) and r2."""
    scores = r2_by_meter(test_forecasts)
    return meter_models.join(scores, "meter_number", "left").select(
        "meter_number",
        *extra,
        "n_train",
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        "r2",
    )


def model_drift(
    before: DataFrame, now: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Per meter: change of each coefficient, the intercept and test R^2 between two runs.

    ``before`` and ``now`` hold one row per meter (a fit with ``r2`` and
    ``full_rank``).  A full outer join keeps meters fitted in only one run,
    with NULL changes; ``coef_l2_change`` is the Euclidean norm of the
    coefficient change (intercept excluded).  Both sides are keyed by meter,
    so the join shuffles each once by that key and no meter meets more than
    its own two rows.
    """
    names = (*features, "intercept", "n_train", "r2", "full_rank")
    b = before.select("meter_number", *[F.col(c).alias(f"_b_{c}") for c in names])
    n = now.select("meter_number", *[F.col(c).alias(f"_n_{c}") for c in names])
    both = b.join(n, "meter_number", "full_outer")
    deltas = [(F.col(f"_n_{c}") - F.col(f"_b_{c}")).alias(f"delta_{c}") for c in (*features, "intercept")]
    squares = [F.pow(F.col(f"_n_{c}") - F.col(f"_b_{c}"), 2) for c in features]
    l2 = F.sqrt(sum(squares[1:], squares[0]))
    return both.select(
        "meter_number",
        F.col("_b_n_train").alias("n_train_before"),
        F.col("_n_n_train").alias("n_train_now"),
        F.col("_b_full_rank").alias("full_rank_before"),
        F.col("_n_full_rank").alias("full_rank_now"),
        F.col("_b_r2").alias("r2_before"),
        F.col("_n_r2").alias("r2_now"),
        (F.col("_n_r2") - F.col("_b_r2")).alias("delta_r2"),
        l2.alias("coef_l2_change"),
        *deltas,
    )


def usage_change(
    rows: DataFrame, meter_models: DataFrame, year: int, described: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Per month of ``year`` and meter, the change of mean daily usage from a year earlier.

    ``weather_change`` is what the meter's model makes of the change in its
    degree-hour features; ``other_change`` is the rest.  The models are linear, so
    a month needs only the mean of what they make of its days, not of each feature.
    ``described`` adds the features, if ``rows`` don't hold them yet.
    """
    weather = meter_models.select("meter_number", *DEGREE_COLUMNS, F.lit(0.0).alias("intercept"))
    days = predict(rows.where(F.year("date").between(year - 1, year)), weather, DEGREE_COLUMNS, described)
    means = days.groupBy("meter_number", F.trunc("date", "month").alias("month")).agg(
        F.avg("usage").alias("usage"), F.avg("forecasted_usage").alias("weather"))
    # Both months of a pair meet in one group, so the means are taken once.
    own = F.year("month") == year
    pairs = means.groupBy("meter_number", F.when(own, F.col("month")).otherwise(F.add_months("month", 12)).alias("month")).agg(
        F.count("*").alias("months"), *[(F.max(F.when(own, F.col(c))) - F.max(F.when(~own, F.col(c)))).alias(f"{c}_change") for c in ("usage", "weather")])
    return pairs.where("months = 2").select(
        "month", "meter_number", "usage_change", "weather_change", (F.col("usage_change") - F.col("weather_change")).alias("other_change"))


BACKTEST_SCHEMA = "month date, meter_number string, n_train bigint, n_test bigint, metered_kwh double, forecast_kwh double, r2 double"


def _r2(usage: np.ndarray, forecast: np.ndarray) -> float | None:
    """1 - SSE/SST about the mean; 1 or 0 without any spread, None for fewer than two values."""
    if len(usage) < 2:
        return None
    error = float(np.square(usage - forecast).sum())
    if (usage == usage[0]).all():
        return float(error == 0)
    return 1 - error / float(np.square(usage - usage.mean()).sum())


def backtest_months(
    rows: DataFrame, year: int, features: Sequence[str] = FEATURES, shared: SharedFeatures | None = None
) -> DataFrame:
    """How each meter's model, refitted before each month of ``year``, would have forecast that month.

    ``rows`` are complete and hold one row per meter and day, so that a meter is a
    group of bounded size.  Its months are taken in order: each adds its statistics
    to those of the months before, from which the next month's model is solved, so
    all models of a meter cost one pass over its rows.  Returns a row per month and
    meter with rows in it and before it.  ``shared`` holds the first of the features,
    if rows only refer to them.
    """
    features = list(features) if shared is None else [shared.column, *features[len(shared.names):]]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        months = pd.to_datetime(pdf["date"]).to_numpy().astype("datetime64[M]")
        values = pdf[[*features, "usage"]].to_numpy(dtype="float64")
        if shared is not None:
            values = shared.put_in(values)
        found, stats = [], None
        for month in np.unique(months):
            part = values[months == month]
            if stats is not None and month.astype(object).year == year:
                coef, intercept, _ = solve_min_norm(*stats[1:])
                usage, forecast = part[:, -1], intercept + part[:, :-1] @ coef
                found.append((month.astype(object), pdf["meter_number"].iloc[0], stats[0], len(part),
                              usage.sum(), forecast.sum(), _r2(usage, forecast)))
            stats = merged(stats, row_statistics(part))
        return pd.DataFrame(found, columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])

    # As in fit_meter_models, an explicit number of partitions keeps the solves spread out.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inputs = rows.select("meter_number", "date", *features, "usage").repartition(parts, "meter_number")
    return inputs.groupBy("meter_number").applyInPandas(run, BACKTEST_SCHEMA)


def load_in_other_weather(
    rows: DataFrame, meter_models: DataFrame, site_days: DataFrame, described: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Daily load per site: metered, fitted, and fitted with the degree-hours of ``site_days`` instead.

    ``rows`` are complete, one per meter and day.  The models are linear, so a site-day
    needs only the sum of its meters' coefficients to move from one weather to the
    other: the other degree-hours meet a row per site and day, not per meter.
    ``described`` adds the features, if ``rows`` don't hold them yet.
    """
    coefficients = meter_models.select("meter_number", *[F.col(c).alias(f"_b_{c}") for c in (*FEATURES, "intercept")])
    joined = rows.join(coefficients, "meter_number")
    days = (joined if described is None else described(joined)).groupBy("airport", "date").agg(
        F.count("*").alias("n_meters"), F.sum("usage").alias("metered_kwh"), F.sum(forecast_column(FEATURES)).alias("fitted_kwh"),
        *[F.sum(f"_b_{c}").alias(f"_b_{c}") for c in DEGREE_COLUMNS], *[F.any_value(c).alias(f"_x_{c}") for c in DEGREE_COLUMNS])
    moved = [F.col(f"_b_{c}") * (F.col(c) - F.col(f"_x_{c}")) for c in DEGREE_COLUMNS]
    return days.join(site_days, ["airport", "date"]).select(
        "airport", "date", "n_meters", "metered_kwh", "fitted_kwh", (F.col("fitted_kwh") + sum(moved[1:], moved[0])).alias("other_kwh"))


def project_months(customers: DataFrame, meter_models: DataFrame, months: DataFrame) -> DataFrame:
    """Energy use of each customer in each month of ``months``.

    ``customers`` hold account_id, meter_number and the keys of ``months``, which holds
    month, days in it and the mean features of its days.  A linear model's mean
    forecast is its forecast of the mean features, so no row per day is needed.
    Months without features give NULL.
    """
    coefficients = meter_models.select("meter_number", *[F.col(c).alias(f"_b_{c}") for c in (*FEATURES, "intercept")])
    keys = [c for c in months.columns if c in customers.columns]
    return customers.join(coefficients, "meter_number").join(months, keys).select(
        "account_id", "meter_number", "month", (forecast_column(FEATURES) * F.col("days")).alias("projected_kwh"))
