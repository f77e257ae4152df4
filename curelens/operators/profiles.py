"""Column profiles of the wide feature table.

Each profile reads the table once and computes every column's figures in a
single aggregation (partial aggregation map-side, one small shuffle), then
turns the one wide result row per group into long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curelens.functions.numbers import is_missing_value

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
FLOATING = (T.DoubleType, T.FloatType)


def numeric_columns(df: DataFrame, exclude=()) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in set(exclude)]


def null_profile(df: DataFrame, day_col: str = "FULL_DATE") -> DataFrame:
    """Per (column, calendar day): rows, missing values and their share.

    Missing is null, NaN for floating columns, or exactly ``--`` for text.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing_value(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    wide = df.groupBy(F.to_date(day_col).alias("day")).agg(*aggs)
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
             for i, f in enumerate(fields)]
    long = wide.select("day", "__rows", F.explode(F.array(*cells)).alias("_c"))
    return long.select(F.col("_c.column_name").alias("column_name"), "day",
                       F.col("__rows").cast("long").alias("rows"),
                       F.col("_c.missing").cast("long").alias("missing"),
                       (F.col("_c.missing") / F.col("__rows")).alias("missing_share"))


def summary_stats(df: DataFrame) -> DataFrame:
    """Per numeric column: finite / infinite / null counts and min, max, mean, stddev of finite values.

    The columns are unpivoted inside the scan stage and aggregated by column
    name: the hash aggregate combines map-side, so the shuffle carries one
    partial row per column and task.
    """
    cols = numeric_columns(df)
    wide = df.select(*[F.col(f"`{n}`").cast("double").alias(n) for n, _ in cols])
    long = wide.unpivot([], [n for n, _ in cols], "column_name", "v")
    v = F.col("v")
    is_null = v.isNull() | F.isnan(v)
    is_inf = v.isin(float("inf"), float("-inf"))
    fin = F.when(~is_null & ~is_inf, v)
    agg = long.groupBy("column_name").agg(
        F.count(fin).cast("long").alias("finite"), F.count_if(is_inf).cast("long").alias("infinite"),
        F.count_if(is_null).cast("long").alias("nulls"), F.min(fin).alias("min"), F.max(fin).alias("max"),
        F.avg(fin).alias("mean"), F.stddev_samp(fin).alias("stddev"))
    order = df.sparkSession.createDataFrame([(i, n) for i, (n, _) in enumerate(cols)],
                                            "ordinal int, column_name string")
    return (F.broadcast(order).join(agg, "column_name").orderBy("ordinal").drop("ordinal"))


def numeric_unpivot(df: DataFrame, keys=("LOAN_ID", "FULL_DATE", "LOADED_AT"),
                    exclude=("LOAN_ID", "USER_ID")) -> DataFrame:
    """One row per (row, numeric column) with a value that is neither null nor NaN."""
    cols = [n for n, _ in numeric_columns(df, exclude)]
    wide = df.select(*keys, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    long = wide.unpivot(list(keys), cols, "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def late_arrivals(df: DataFrame) -> DataFrame:
    """Per calendar day: rows, rows loaded after the next day, largest delay, last load."""
    day = F.to_date("FULL_DATE")
    delay = F.datediff(F.to_date("LOADED_AT"), day)
    return (df.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(delay > 1).cast("long").alias("late"),
                 F.max(delay).cast("int").alias("max_delay_days"),
                 F.max("LOADED_AT").alias("last_loaded_at")))


def approx_distinct_per_day(df: DataFrame, columns: dict[str, str], rsd: float = 0.01,
                            exact_below: int = 1000) -> DataFrame:
    """Per calendar day, approximate distinct counts (HyperLogLog++, relative error ``rsd``).

    Days whose estimate is under ``exact_below`` are recounted exactly: the
    recount touches only those small days, so its cost stays bounded while small
    counts come out exact.
    """
    day = F.to_date("FULL_DATE").alias("day")
    approx = df.groupBy(day).agg(*[F.approx_count_distinct(c, rsd).alias(out) for out, c in columns.items()])
    estimates = [F.col(o) for o in columns]
    smallest = estimates[0] if len(estimates) == 1 else F.least(*estimates)
    small_days = approx.where(smallest < exact_below).select("day")
    tagged = df.select(F.to_date("FULL_DATE").alias("day"), *[F.col(c) for c in set(columns.values())])
    small = tagged.join(small_days, "day", "left_semi")
    exact = small.groupBy("day").agg(*[F.count_distinct(c).alias("_x_" + out) for out, c in columns.items()])
    joined = approx.join(exact, "day", "left")
    return joined.select("day", *[F.coalesce(F.col("_x_" + o), F.col(o)).cast("long").alias(o) for o in columns])
