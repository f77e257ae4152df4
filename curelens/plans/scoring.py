"""Scoring runs: score a window with the stored model, choose the threshold,
flag, publish the result table and report precision, recall and Gini.

* :func:`daily_scoring_run` -- one window, published atomically.
* :func:`incremental_scoring_run` -- the window starts where the run log says.
* :func:`result_backfill_restart` -- many days, each with its own threshold,
  into a day-partitioned table; resumable at the first unfinished day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.operators import contributions, model as M, ranking, thresholds
from curelens.operators.features import FeatureSpec
from curelens.plans.common import TARGET_COVERAGE, spec, table
from curelens.plans.evaluation import select_threshold_or_fail, confusion
from curelens.plans.runs import DEFAULT_START
from curelens.plans.training import model_days, stored_model
from curelens.operators.runs import start_dates
from curelens.session import work_path
from curelens.sinks import files
from curelens.sinks.tables import overwrite_partitions, partitioned_table, replace_table, result_name, sink_conform
from curelens.sources.tables import as_date, feature_window_scan

log = logging.getLogger(__name__)

FLAG = "PRED_PD_BINARY_TC_THRESH"
IDENTITY = ["LOAN_ID", "USER_ID", "FULL_DATE"]
MAIN_DAG = "cure_score_ds_daily"


def result_columns(s: FeatureSpec) -> list[str]:
    """Raw listed features, then identity, score, flag and label."""
    tail = [*IDENTITY, M.SCORE, FLAG, "AUTO_CURE_FLAG"]
    return [n for n in s.names if n not in tail] + tail


def score_rows(spark: SparkSession, base_dir: str, rows: DataFrame, model_path: str | None = None,
               s: FeatureSpec | None = None):
    s = s or spec(spark, base_dir)
    stored = stored_model(spark, base_dir, model_path)
    return M.score(rows, stored, s), s


def report(scored: DataFrame, flag_col: str = FLAG) -> dict:
    """Precision and recall of the flag and Gini of the score on labelled rows."""
    lab = scored.withColumnRenamed("AUTO_CURE_FLAG", "label")
    conf = confusion(lab, F.col(flag_col)).first()
    auc = ranking.roc_auc(lab, score=M.SCORE).first()
    figures = {"precision": conf["precision"] if conf else 0.0, "recall": conf["recall"] if conf else 0.0,
               "gini": auc["gini"] if auc else None}
    log.info("precision %.4f%% recall %.4f%% gini %s", 100 * figures["precision"],
             100 * figures["recall"], figures["gini"])
    return figures


def score_window(spark: SparkSession, base_dir: str, start, end, cut_off: float = TARGET_COVERAGE,
                 model_path: str | None = None) -> tuple[DataFrame, DataFrame, float, FeatureSpec]:
    """Flagged rows of one window, the persisted scored rows below them (to be released
    by the caller), the chosen threshold and the features."""
    rows = feature_window_scan(spark, base_dir, start, end)
    if not rows.select("LOAN_ID").take(1):
        raise ValueError(f"no loan-day rows in [{start}, {end}); the result table is left unchanged")
    s = spec(spark, base_dir)
    # Project before persisting: a persisted frame keeps every column it holds.
    keep = list(dict.fromkeys([*s.names, *IDENTITY, "AUTO_CURE_FLAG"]))
    scored, s = score_rows(spark, base_dir, rows.select(*[F.col(f"`{c}`") for c in keep]), model_path, s)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    sweep = thresholds.threshold_sweep(scored, score=M.SCORE, label="AUTO_CURE_FLAG")
    t = float(select_threshold_or_fail(sweep, cut_off).first()["threshold"])
    flagged = scored.withColumn(FLAG, thresholds.flag_column(M.SCORE, t).cast("long"))
    return flagged, scored, t, s


def daily_scoring_run(spark: SparkSession, base_dir: str, start="2026-05-30", end="2026-05-31",
                      cut_off: float = TARGET_COVERAGE, model_path: str | None = None,
                      table_name: str | None = None) -> DataFrame:
    """Score every loan-day row of ``[start, end)`` and replace the result table ``table_name``;
    the run's figures go to a table of that name with ``_report`` behind it."""
    name = table_name or result_name("daily_scoring", base_dir)
    flagged, scored, t, s = score_window(spark, base_dir, start, end, cut_off, model_path)
    figures = report(flagged)
    result = replace_table(sink_conform(flagged.select(*[F.col(f"`{c}`") for c in result_columns(s)])), name)
    replace_table(spark.createDataFrame([(str(as_date(start)), str(as_date(end)), t, figures["precision"],
                                    figures["recall"], figures["gini"])],
                                  "start string, end string, threshold double, precision double, "
                                  "recall double, gini double"), f"{name}_report")
    scored.unpersist()
    return result


def run_start_date(spark: SparkSession, base_dir: str, run_id: int | None = None,
                   default=DEFAULT_START, dag_id: str = MAIN_DAG, before=None) -> dt.date:
    """Data start date of a scheduler run.  Without ``run_id`` it is the latest
    run of the main job that started before ``before`` (any time if None)."""
    runs = table(spark, base_dir, "run_log")
    dates = start_dates(runs, default)
    if run_id is None:
        latest = runs.where(F.col("dag_id") == dag_id)
        if before is not None:
            latest = latest.where(F.col("started_at") < F.lit(
                dt.datetime.combine(as_date(before), dt.time())).cast("timestamp_ntz"))
        latest = latest.orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        first = latest.select("run_id").first()
        if first is None:
            raise ValueError(f"no runs of {dag_id} in the run log")
        run_id = first["run_id"]
    row = dates.where(F.col("run_id") == F.lit(run_id)).select("start_date").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the run log")
    return row["start_date"]


def incremental_scoring_run(spark: SparkSession, base_dir: str, run_id: int | None = None,
                            end="2026-05-31", cut_off: float = TARGET_COVERAGE,
                            model_path: str | None = None, table_name: str | None = None) -> DataFrame:
    """Scheduled run: score all loan-days since the run's start date and publish.

    The result replaces the table whole, so a rerun (also after a stop) leaves exactly
    one run's rows.
    """
    start = run_start_date(spark, base_dir, run_id, before=end)
    if start >= as_date(end):
        raise ValueError(f"start date {start} is not before end date {end}; nothing published")
    return daily_scoring_run(spark, base_dir, start, end, cut_off, model_path,
                             table_name or result_name("incremental_scoring", base_dir))


def _chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    return [days[i:i + size] for i in range(0, len(days), size)]


def result_backfill_restart(spark: SparkSession, base_dir: str, first="2026-05-01", last="2026-05-30",
                            cut_off: float = TARGET_COVERAGE, model_path: str | None = None,
                            table_name: str | None = None, chunk_days: int = 7,
                            rerun: bool = False, stop_after_chunks: int | None = None) -> DataFrame:
    """Backfill daily scoring over ``[first, last]`` into RUN_DAY partitions.

    Days are processed in chunks of ``chunk_days``: one Spark job scores a
    chunk, chooses each day's threshold from that day's rows (a grouped sweep),
    and overwrites exactly those days' partitions; then the days are recorded
    as finished.  A restarted job skips finished days, so it resumes at the
    first unfinished one; ``rerun=True`` replaces every day's partition.
    """
    name = table_name or result_name("backfill", base_dir)
    progress = work_path(spark, "progress", name)
    d0, d1 = as_date(first), as_date(last)
    days = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]
    finished = set() if rerun else set(files.list_names(spark, progress))
    todo = [d for d in days if f"RUN_DAY={d}" not in finished]
    s = spec(spark, base_dir)
    stored = stored_model(spark, base_dir, model_path)
    for i, chunk in enumerate(_chunks(todo, chunk_days)):
        if stop_after_chunks is not None and i >= stop_after_chunks:
            raise RuntimeError(f"stopped after {i} chunks")
        rows = feature_window_scan(spark, base_dir, chunk[0], chunk[-1] + dt.timedelta(days=1))
        keep = list(dict.fromkeys([*s.names, *IDENTITY, "AUTO_CURE_FLAG"]))
        rows = (rows.select(*[F.col(f"`{c}`") for c in keep])
                .withColumn("RUN_DAY", F.to_date("FULL_DATE")).where(F.col("RUN_DAY").isin(chunk)))
        scored = M.score(rows, stored, s).persist(StorageLevel.MEMORY_AND_DISK)
        sweep = thresholds.threshold_sweep(scored, ["RUN_DAY"], score=M.SCORE, label="AUTO_CURE_FLAG")
        chosen = thresholds.select_thresholds(sweep, cut_off, ["RUN_DAY"]).select("RUN_DAY", "threshold")
        # At most chunk_days rows: broadcast.
        flagged = scored.join(F.broadcast(chosen), "RUN_DAY", "left").withColumn(
            FLAG, thresholds.flag_column(M.SCORE, F.col("threshold")).cast("long"))
        out = sink_conform(flagged.select(*[F.col(f"`{c}`") for c in result_columns(s)], "RUN_DAY"))
        overwrite_partitions(out, name, "RUN_DAY")
        scored.unpersist()
        for d in chunk:
            files.write_text(spark, f"{progress}/RUN_DAY={d}", "done")
    done = partitioned_table(spark, name)
    cols = ["RUN_DAY"] + [c for c in done.columns if c != "RUN_DAY"]
    return done.where(F.col("RUN_DAY").between(F.lit(d0), F.lit(d1))).select(*cols)


def batch_score(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every loan-feature row with the stored model: row keys and PRED_PD."""
    rows = table(spark, base_dir, "loan_features")
    scored, _ = score_rows(spark, base_dir, rows, model_path)
    return scored.select("LOAN_ID", "FULL_DATE", "LOADED_AT", M.SCORE)


def score_contributions(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """How much each model feature raised or lowered the log-odds of self-cure, for every loan-day."""
    s, stored = spec(spark, base_dir), stored_model(spark, base_dir, model_path)
    out = M.transformed(model_days(spark, base_dir), stored, s)
    trees = stored.pipeline.stages[-1]
    keep = [trees.getFeaturesCol(), "probability"]
    return contributions.explained(out.select("LOAN_ID", "day", *keep), trees, s.names)


def incremental_scan(spark: SparkSession, base_dir: str, run_id: int | None = None,
                     end="2026-05-31") -> DataFrame:
    """Loan-feature rows from a run's data start date (from the run log) up to ``end``."""
    start = run_start_date(spark, base_dir, run_id, before=end)
    return feature_window_scan(spark, base_dir, min(start, as_date(end)), end)


def table_truncate(spark: SparkSession, base_dir: str, table_name: str | None = None) -> DataFrame:
    """Empty the published daily result table, keeping its schema; no-op when absent.
    Returns the table as it is afterwards."""
    name = table_name or result_name("daily_scoring", base_dir)
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], "LOAN_ID long")
    return replace_table(spark.table(name).limit(0), name)
