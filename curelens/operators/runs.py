"""Scheduler run-log operators: the data start date of each run and job health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curelens.sources.tables import as_date

SUCCESS = "success"
OVERRIDE_KEY = "data_start_date"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def start_dates(run_log: DataFrame, default="2026-03-01") -> DataFrame:
    """``(run_id, dag_id, start_date, source)`` for every run.

    The run's own override (``conf`` JSON key ``data_start_date``) wins; else
    the calendar day of the latest successful run of the same job that started
    strictly earlier; else ``default``.  Text that is not valid JSON as a whole
    gives no override; an override that is not a YYYY-MM-DD
    date fails the job.  The window is per job, ordered by start instant.
    """
    # As the only element of an array, the text must be one whole JSON value.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("conf"), F.lit("]"))) == 1
    raw = F.when(whole, F.get_json_object(F.col("conf"), f"$.{OVERRIDE_KEY}"))
    has_override = raw.isNotNull() & (raw != "")
    parsed = F.when(raw.rlike(_DATE_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    override = F.when(has_override,
                      F.coalesce(parsed, F.raise_error(F.concat(F.lit("bad data_start_date: "), raw)).cast("date")))
    micros = F.unix_micros(F.col("started_at").cast("timestamp"))
    w = (Window.partitionBy("dag_id").orderBy(micros)
         .rangeBetween(Window.unboundedPreceding, -1))
    last_success = F.max(F.when(F.col("status") == SUCCESS, F.col("started_at"))).over(w)
    rows = run_log.select("run_id", "dag_id", override.alias("_o"), F.to_date(last_success).alias("_s"))
    default_day = F.lit(as_date(default))
    return rows.select(
        "run_id", "dag_id", F.coalesce("_o", "_s", default_day).alias("start_date"),
        F.when(F.col("_o").isNotNull(), "override").when(F.col("_s").isNotNull(), "last_success")
        .otherwise("default").alias("source"))


def run_health(run_log: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures, manual runs, longest gap between
    consecutive successful starts (hours) and the last successful start."""
    ok = run_log.where(F.col("status") == SUCCESS)
    w = Window.partitionBy("dag_id").orderBy("started_at")
    secs = F.unix_micros(F.col("started_at").cast("timestamp")) / 1e6
    gaps = (ok.select("dag_id", (secs - F.lag(secs).over(w)).alias("_gap"))
            .groupBy("dag_id").agg((F.max("_gap") / 3600.0).alias("max_gap_hours")))
    counts = run_log.groupBy("dag_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(F.col("status") == SUCCESS).cast("long").alias("successes"),
        F.count_if(F.col("status").isin("failed", "upstream_failed")).cast("long").alias("failures"),
        F.count_if(F.col("run_type") == "manual").cast("long").alias("manual"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("started_at"))).alias("last_success"))
    return counts.join(gaps, "dag_id", "left").select(
        "dag_id", "runs", "successes", "failures", "manual", "max_gap_hours", "last_success")
