"""The threshold grid and score bands.

The decision threshold is searched on the grid ``k * 0.001`` for k = 0..999,
computed in double arithmetic (so k = 350 is 0.35000000000000003, not 0.35).
A score's grid bucket is the largest k whose grid point does not exceed it, so
that "score >= threshold_k" is exactly "bucket >= k".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_SIZE = 1000
GRID_STEP = 0.001


def grid_point(k: Column) -> Column:
    """Threshold k of the grid, as a double product (never a decimal)."""
    return k.cast("double") * F.lit(GRID_STEP).cast("double")


def grid_bucket(score: Column) -> Column:
    """Largest k in 0..999 with ``k * 0.001 <= score``; null below 0, null or NaN scores.

    ``floor(score * 1000)`` alone is wrong at boundaries because ``k * 0.001`` is
    not ``k / 1000``; it is corrected by one step in either direction.
    """
    s = score.cast("double")
    # Scores over the grid, infinite ones included, belong to its last point.
    k0 = F.floor(F.least(s, F.lit(2.0)) * F.lit(GRID_SIZE)).cast("long")
    k1 = F.when(s < grid_point(k0), k0 - 1).otherwise(k0)
    k2 = F.when(s >= grid_point(k1 + 1), k1 + 1).otherwise(k1)
    k = F.least(k2, F.lit(GRID_SIZE - 1))
    return F.when(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(0.0)), k.cast("int"))


def score_band(score: Column, bands: int = 10) -> Column:
    """Band b = 0..bands-1 holds scores in [b/bands, (b+1)/bands); the top band also holds 1.0.

    Scores outside [0, 1], null or NaN get no band.
    """
    s = score.cast("double")
    n = F.lit(float(bands))
    b0 = F.floor(s * n).cast("int")
    b1 = F.when(s < b0.cast("double") / n, b0 - 1).otherwise(b0)
    b2 = F.when(s >= (b1 + 1).cast("double") / n, b1 + 1).otherwise(b1)
    b = F.least(b2, F.lit(bands - 1))
    return F.when(s.isNotNull() & ~F.isnan(s) & (s >= 0.0) & (s <= 1.0), b)
