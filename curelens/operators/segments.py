"""Groups of rows, described by a few features, in which an outcome is rarer than around them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curelens.session import shared_dir

EXACT = "decimal(38,0)"


def _rarer(good: str, rows: str, other_good: Column, other_rows: Column) -> Column:
    """``good / rows < other_good / other_rows``, compared as whole numbers."""
    return F.col(good).cast(EXACT) * other_rows.cast(EXACT) < other_good.cast(EXACT) * F.col(rows).cast(EXACT)


def weak_segments(rows: DataFrame, features: Sequence[str], good: Column, most_conditions: int = 3,
                  least_rows: int = 30, least_share: float = 0.01) -> DataFrame:
    """Segments whose share of good rows is below that of all rows and of every wider segment.

    A segment fixes the values of one to ``most_conditions`` features (text columns without
    nulls).  It needs ``least_rows`` rows and ``least_share`` of all.  A value that is too rare by
    itself cannot be part of one, so such values are merged first; what remains are few distinct
    rows with counts.  As every row lies in a fixed number of segments, those of the least share
    are few as well (some thousand for six features), whatever the data.

    Returns ``conditions`` (an array of FEATURE=value), ``flagged`` and ``good``.
    """
    shared_dir(rows.sparkSession)
    cells = rows.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good")).checkpoint()
    total, total_good = cells.agg(F.sum("n"), F.sum("good")).first()
    least = max(least_rows, (total or 0) * least_share)
    named = {name: F.concat(F.lit(f"{name}="), F.col(name)) for name in features}
    single = cells.select("n", F.explode(F.array(*named.values())).alias("condition")).groupBy("condition").agg(F.sum("n").alias("n"))
    common = [row["condition"] for row in single.where(F.col("n") >= least).collect()]  # at most 1/least_share for each feature
    kept = cells.select("n", "good", *[F.when(named[name].isin(common), named[name]).alias(name) for name in features])
    kept = kept.groupBy(*features).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    sets = [F.array(*names) for size in range(1, most_conditions + 1) for names in combinations(features, size)]
    found = kept.select("n", "good", F.explode(F.array(*sets)).alias("conditions")).where(~F.exists("conditions", F.isnull))
    found = found.groupBy("conditions").agg(F.sum("n").alias("flagged"), F.sum("good").alias("good")).where(F.col("flagged") >= least)
    places = [places for size in range(1, most_conditions) for places in combinations(range(most_conditions), size)]
    wider = F.array(*[F.array(*[F.get("conditions", F.lit(i)) for i in at]) for at in places])
    wider = F.filter(wider, lambda part: ~F.exists(part, F.isnull) & (F.size(part) < F.size("conditions")))
    inside = found.select("conditions", "flagged", "good", F.explode_outer(wider).alias("part"))
    around = found.select(F.col("conditions").alias("part"), F.col("flagged").alias("part_rows"), F.col("good").alias("part_good"))
    judged = inside.join(around, "part", "left").groupBy("conditions", "flagged", "good").agg(
        F.every(F.col("part").isNull() | _rarer("good", "flagged", F.col("part_good"), F.col("part_rows"))).alias("weak"))
    return judged.where(F.col("weak") & _rarer("good", "flagged", F.lit(total_good or 0), F.lit(total or 0))).drop("weak")
