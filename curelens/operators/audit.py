"""Which load of a feature row a model saw, and what was restated since."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOADS = "array<struct<LOADED_AT:timestamp_ntz,FULL_DATE:timestamp_ntz,changed:bigint>>"


def day_loads(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(LOAN_ID, day, loads)``: the different loads of each loan-day, each with the number of
    columns in ``names`` that differ from the loan-day's latest load.

    Loads are ordered by LOADED_AT, then FULL_DATE.  Nulls are equal to each other and so are
    NaNs.  The named columns are read and shuffled only for days that were loaded more than once.
    """
    day, load = F.to_date("FULL_DATE").alias("day"), F.struct("LOADED_AT", "FULL_DATE")
    ends = features.where(F.col("FULL_DATE").isNotNull()).groupBy("LOAN_ID", day).agg(F.min(load).alias("first"), F.max(load).alias("last"))
    once = ends.where("first = last").select("LOAN_ID", "day", F.array(F.struct("last.*", F.lit(0))).cast(LOADS).alias("loads"))
    restated = ends.where("first < last").select("LOAN_ID", "day")
    rows = features.select("LOAN_ID", day, load.alias("load"), F.struct(*[F.col(f"`{name}`") for name in names]).alias("values"))
    rows = rows.join(restated, ["LOAN_ID", "day"])
    latest = F.first("values").over(Window.partitionBy("LOAN_ID", "day").orderBy(F.desc("load")))
    rows = rows.withColumn("latest", latest)
    differs = [(~F.col("values").getField(name).eqNullSafe(F.col("latest").getField(name))).cast("long") for name in names]
    changed = rows.select("LOAN_ID", "day", F.struct("load.*", sum(differs, F.lit(0)).alias("changed")).alias("load"))
    return once.unionByName(changed.groupBy("LOAN_ID", "day").agg(F.collect_set("load").cast(LOADS).alias("loads")))


def scoring_inputs(master: DataFrame, loads: DataFrame) -> DataFrame:
    """Each score with the load that existed at ``scored_at``, the latest one, and how many
    columns changed in between (null if nothing had been loaded by then)."""
    rows = master.withColumn("day", F.to_date("full_date")).join(
        loads.withColumnRenamed("LOAN_ID", "loan_id"), ["loan_id", "day"], "left")
    used = F.array_max(F.filter("loads", lambda load: load["LOADED_AT"] <= F.col("scored_at")))
    rows = rows.select("loan_id", "full_date", "model_name", "scored_at", used.alias("used"), F.array_max("loads").alias("latest"))
    return rows.select("loan_id", "full_date", "model_name", "scored_at", F.col("used.LOADED_AT").alias("used_loaded_at"),
                       F.col("latest.LOADED_AT").alias("current_loaded_at"), F.col("used.changed").alias("changed_features"))
