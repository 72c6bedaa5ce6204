"""Ellipsoidal (inverse Vincenty) distance on WGS-84, vectorised.

The distance runs as an Arrow ``pandas_udf``: one numpy evaluation per Arrow
batch of point pairs, iterating all pairs of the batch together and freezing
each pair once it has converged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DecimalType, DoubleType

# WGS-84 ellipsoid: semi-major axis (m), semi-minor axis (m), flattening.
WGS84_A = 6378137.0
WGS84_B = 6356752.314245
WGS84_F = 1 / 298.257223563
# Metres to statute miles, as used by the billing reports.
MILES_PER_METRE = 0.000621371
# Convergence: stop when lambda moves less than this (radians) ...
TOLERANCE = 1e-6
# ... or after this many repetitions (so at most MAX_REPEATS + 1 evaluations).
MAX_REPEATS = 100

DISTANCE_TYPE = DecimalType(16, 10)


def vincenty_miles(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Inverse Vincenty distance in miles for arrays of degree coordinates.

    The sigma terms used for the distance are those of the last evaluation of
    the loop (the one whose new lambda met the tolerance, or the last one
    allowed).  Coincident points give 0; two points on the equator use
    cos(2 sigma_m) = 0.  NaN in any input gives NaN.
    """
    lat1 = np.radians(np.asarray(lat1, dtype="float64"))
    lat2 = np.radians(np.asarray(lat2, dtype="float64"))
    lon1 = np.radians(np.asarray(lon1, dtype="float64"))
    lon2 = np.radians(np.asarray(lon2, dtype="float64"))
    f = WGS84_F
    big_l = lon2 - lon1
    u1 = np.arctan2((1 - f) * np.sin(lat1), np.cos(lat1))
    u2 = np.arctan2((1 - f) * np.sin(lat2), np.cos(lat2))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)

    n = big_l.shape[0]
    lam = big_l.copy()
    sin_sigma = np.zeros(n)
    cos_sigma = np.zeros(n)
    sigma = np.zeros(n)
    cos_sq_alpha = np.zeros(n)
    cos2_sigma_m = np.zeros(n)
    active = np.ones(n, dtype=bool)
    repeats = 0
    with np.errstate(divide="ignore", invalid="ignore"):
        while active.any():
            idx = np.nonzero(active)[0]
            lm = lam[idx]
            s_l, c_l = np.sin(lm), np.cos(lm)
            ss = np.sqrt(
                (cos_u2[idx] * s_l) ** 2
                + (cos_u1[idx] * sin_u2[idx] - sin_u1[idx] * cos_u2[idx] * c_l) ** 2
            )
            cs = sin_u1[idx] * sin_u2[idx] + cos_u1[idx] * cos_u2[idx] * c_l
            sg = np.arctan2(ss, cs)
            sin_alpha = np.where(ss == 0, 0.0, cos_u1[idx] * cos_u2[idx] * s_l / ss)
            csa = 1 - sin_alpha**2
            c2sm = np.where(
                csa == 0, 0.0, cs - 2 * sin_u1[idx] * sin_u2[idx] / np.where(csa == 0, 1.0, csa)
            )
            c = f / 16 * csa * (4 + f * (4 - 3 * csa))
            lam_new = big_l[idx] + (1 - c) * f * sin_alpha * (
                sg + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm**2))
            )
            sin_sigma[idx], cos_sigma[idx], sigma[idx] = ss, cs, sg
            cos_sq_alpha[idx], cos2_sigma_m[idx] = csa, c2sm
            done = (np.abs(lam_new - lm) < TOLERANCE) | (repeats >= MAX_REPEATS)
            # NaN inputs never converge; stop them with the rest.
            done |= np.isnan(lam_new)
            lam[idx] = np.where(done, lm, lam_new)
            active[idx[done]] = False
            repeats += 1

        u_sq = cos_sq_alpha * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = big_b * sin_sigma * (
            cos2_sigma_m
            + big_b / 4 * (
                cos_sigma * (-1 + 2 * cos2_sigma_m**2)
                - big_b / 6 * cos2_sigma_m * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos2_sigma_m**2)
            )
        )
        metres = WGS84_B * big_a * (sigma - delta_sigma)
    return metres * MILES_PER_METRE


@pandas_udf(DoubleType())
def _vincenty_miles_udf(
    lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series
) -> pd.Series:
    miles = vincenty_miles(lat1.to_numpy(), lon1.to_numpy(), lat2.to_numpy(), lon2.to_numpy())
    return pd.Series(miles)


def geodesic_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in miles as decimal(16,10), rounded half up; NULL if any input is.

    Inputs may be decimal or double columns of degrees.
    """
    args = [c.cast("double") for c in (lat1, lon1, lat2, lon2)]
    any_null = args[0].isNull() | args[1].isNull() | args[2].isNull() | args[3].isNull()
    return F.when(~any_null, _vincenty_miles_udf(*args).cast(DISTANCE_TYPE))
