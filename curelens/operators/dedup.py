"""Keeping the current row per key.

All reductions here are aggregations (``max_by`` over a struct of the row),
not ``row_number`` windows: an aggregation combines rows map-side before the
shuffle, so a key that holds a large share of all rows (a bulk account, a feed
that re-delivers one record many times) is reduced in every input task and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
              key_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept.

    ``keys`` may be expressions (for instance the calendar day of a timestamp);
    the output keeps the input columns in their order.  Columns that are keys are
    returned as grouped, so filters on them reach the scan below the aggregation.
    """
    cols = df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(key_names or [f"__k{i}" for i in range(len(key_cols))])
    grouped = {k: n for k, n in zip(keys, names) if isinstance(k, str)}
    rest = [c for c in cols if c not in grouped] or cols
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*[k.alias(n) for k, n in zip(key_cols, names)])
            .agg(F.max_by(row, rank).alias("__row"))
            .select(*[F.col(grouped[c]).alias(c) if c in grouped else F.col("__row").getField(c).alias(c)
                      for c in cols]))


def loan_day_dedup(features: DataFrame) -> DataFrame:
    """One row per (LOAN_ID, FULL_DATE) timestamp: the latest load of the loan-day."""
    return latest_by(features, ["LOAN_ID", "FULL_DATE"], ["LOADED_AT"], ["LOAN_ID", "FULL_DATE"])


def daily_rows(features: DataFrame) -> DataFrame:
    """One row per loan and calendar day: greatest LOADED_AT, then greatest FULL_DATE.

    The result carries an extra ``day`` date column.
    """
    day = F.to_date("FULL_DATE")
    return (latest_by(features.where(F.col("FULL_DATE").isNotNull()), ["LOAN_ID", day],
                      ["LOADED_AT", "FULL_DATE"], ["LOAN_ID", "day"])
            .withColumn("day", F.to_date("FULL_DATE")))


def day_labels(features: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``(LOAN_ID, day, AUTO_CURE_FLAG, *extra)`` of each loan-day's latest load
    (greatest LOADED_AT, then greatest FULL_DATE).

    Only the few columns needed are read from the wide table, so the Parquet
    scan prunes the rest.
    """
    wanted = ["AUTO_CURE_FLAG", *extra]
    narrow = features.select("LOAN_ID", "FULL_DATE", "LOADED_AT", *wanted)
    best = F.max_by(F.struct(*wanted), F.struct("LOADED_AT", "FULL_DATE"))
    return (narrow.where(F.col("FULL_DATE").isNotNull())
            .groupBy("LOAN_ID", F.to_date("FULL_DATE").alias("day"))
            .agg(best.alias("_v"))
            .select("LOAN_ID", "day", *[F.col("_v").getField(c).alias(c) for c in wanted]))


def master_scores_upsert(scores: DataFrame) -> DataFrame:
    """The master score table: each (loan_id, full_date, model_name) keeps its latest score.

    A later null score replaces an earlier value.  The result depends only on
    the set of score rows, so re-merging batches, in any order, is harmless.
    """
    return latest_by(scores, ["loan_id", "full_date", "model_name"], ["scored_at"],
                     ["loan_id", "full_date", "model_name"]).select(
        "loan_id", "full_date", "model_name", "user_id", "model_version", "pred_pd", "scored_at")


def repayment_dedup(repayments: DataFrame) -> DataFrame:
    """Each repayment once: re-deliveries share a repayment_id and are exact repeats."""
    return latest_by(repayments, ["repayment_id"], ["received_at"], ["repayment_id"])
