"""Choosing features: pairs of columns that say nearly the same, and the best columns without such pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Joint variance, as a share of the joint mean square, below which a column counts as constant.
# It lies far above the rounding errors of the sums.
FLAT = 1e-12


def correlated_pairs(values: DataFrame, above: float) -> DataFrame:
    """Pairs ``(a, b, r)`` of columns whose Pearson correlation exceeds ``above`` in absolute value.

    All columns of ``values`` are doubles.  Each pair is judged over the rows in which both values
    are finite; a pair in which one of them is constant there is left out.  Every batch of rows
    becomes sums for all pairs at once, by matrix products, and only these sums are shuffled.
    """
    names = values.columns
    if len(names) < 2:
        return values.sparkSession.createDataFrame([], "a string, b string, r double")
    finite = values.select(*[F.when(F.abs(F.col(f"`{n}`")) < float("inf"), F.col(f"`{n}`")).alias(str(i))
                             for i, n in enumerate(names)])
    # Sums of squares lose digits when values lie far from zero, so each column is shifted by its median.
    medians = finite.agg(*[F.percentile_approx(c, 0.5, 100) for c in finite.columns]).first()
    shift = np.array([m or 0.0 for m in medians])
    first, second = np.triu_indices(len(names), 1)

    def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, len(first)))
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in batches:
                x = batch.to_numpy(dtype=float, na_value=np.nan) - shift
                known = (~np.isnan(x)).astype(float)
                x = np.nan_to_num(x, nan=0.0, posinf=np.inf, neginf=-np.inf)
                sums, squares = x.T @ known, (x * x).T @ known
                total += [m[first, second] for m in (known.T @ known, sums, sums.T, squares, squares.T, x.T @ x)]
        yield pd.DataFrame(dict(zip(("n", "x", "y", "xx", "yy", "xy"), total)) | {"i": first, "j": second})

    sums = (finite.mapInPandas(pair_sums, "n double, x double, y double, xx double, yy double, xy double, i int, j int")
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")]))
    vx, vy = F.expr("xx - x * x / nullif(n, 0)"), F.expr("yy - y * y / nullif(n, 0)")
    varied = (F.col("n") > 1) & (vx > F.col("xx") * FLAT) & (vy > F.col("yy") * FLAT)
    r = F.when(varied, F.expr("xy - x * y / nullif(n, 0)") / F.sqrt(vx) / F.sqrt(vy))
    label = F.array(*[F.lit(n) for n in names])
    return (sums.select(label[F.col("i")].alias("a"), label[F.col("j")].alias("b"), r.alias("r"))
            .where((F.abs("r") > above) & ~F.isnan("r")))


def choose(ranked: Sequence[str], pairs: set[frozenset[str]], most: int) -> tuple[list[str], dict[str, str]]:
    """Take names in order, up to ``most``, passing over any that forms a pair with one taken before.

    Returns the names taken, and for each one passed over the first name taken that it pairs with.
    """
    taken, copies = [], {}
    for name in ranked:
        if len(taken) == most:
            break
        original = next((t for t in taken if frozenset((t, name)) in pairs), None)
        if original is None:
            taken.append(name)
        else:
            copies[name] = original
    return taken, copies
