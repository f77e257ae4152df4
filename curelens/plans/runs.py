"""Jobs over the scheduler run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curelens.operators import runs
from curelens.plans.common import table

DEFAULT_START = "2026-03-01"


def scoring_start_date(spark: SparkSession, base_dir: str, default=DEFAULT_START) -> DataFrame:
    """The data start date each scheduler run should use, and where it came from."""
    return runs.start_dates(table(spark, base_dir, "run_log"), default)


def run_log_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scoring job: runs, failures, manual reruns and the longest gap between successes."""
    return runs.run_health(table(spark, base_dir, "run_log"))


# Expected-result SQL (DuckDB) for the jobs above.
SCORING_START_DATE_SQL = """
WITH o AS (
  SELECT r.*, CASE WHEN json_valid(conf) THEN json_extract_string(conf, '$.data_start_date') END AS raw
  FROM run_log r)
SELECT run_id, dag_id,
       coalesce(CASE WHEN raw IS NOT NULL AND raw <> '' THEN CAST(raw AS DATE) END,
                (SELECT CAST(max(p.started_at) AS DATE) FROM run_log p WHERE p.dag_id = o.dag_id
                   AND p.status = 'success' AND p.started_at < o.started_at),
                DATE '2026-03-01') AS start_date,
       CASE WHEN raw IS NOT NULL AND raw <> '' THEN 'override'
            WHEN EXISTS (SELECT 1 FROM run_log p WHERE p.dag_id = o.dag_id AND p.status = 'success'
                         AND p.started_at < o.started_at) THEN 'last_success'
            ELSE 'default' END AS source
FROM o"""

RUN_LOG_HEALTH_SQL = """
WITH ok AS (SELECT dag_id, started_at,
                   epoch(started_at) - epoch(lag(started_at) OVER (PARTITION BY dag_id ORDER BY started_at)) AS gap
            FROM run_log WHERE status = 'success')
SELECT r.dag_id, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status IN ('failed', 'upstream_failed')) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE run_type = 'manual') AS BIGINT) AS manual,
       (SELECT max(gap) / 3600.0 FROM ok WHERE ok.dag_id = r.dag_id) AS max_gap_hours,
       max(started_at) FILTER (WHERE status = 'success') AS last_success
FROM run_log r GROUP BY r.dag_id"""
