"""Jobs over the repayment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curelens.operators import dedup, repayments as R
from curelens.operators.history import history
from curelens.plans.common import master_scores, table
from curelens.sinks.tables import replace_table, result_name


def clean_repayments(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.repayment_dedup(table(spark, base_dir, "repayments"))


def repayment_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repayment feed with each repayment_id once, all columns as delivered."""
    return clean_repayments(spark, base_dir)


def daily_repayment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily repayment records and amount by clean channel and status, with late arrivals."""
    return R.daily_totals(clean_repayments(spark, base_dir))


def repayment_channel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan-day and channel: successful repayments paid on or before that day."""
    daily = history(table(spark, base_dir, "loan_features"))
    return R.channel_running_totals(daily, clean_repayments(spark, base_dir))


def repayment_outcome_merge(spark: SparkSession, base_dir: str, table_name: str | None = None) -> DataFrame:
    """Master score rows with next-day successful repayment outcomes, written as
    the outcome table and read back."""
    outcomes = R.next_day_outcomes(master_scores(spark, base_dir), clean_repayments(spark, base_dir))
    return replace_table(outcomes, table_name or result_name("repayment_outcomes", base_dir))


# Expected-result SQL (DuckDB) for the jobs above.
DEDUP_CTE = """rep AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY repayment_id ORDER BY received_at DESC) AS rn FROM repayments)
  WHERE rn = 1)"""

CHANNEL_SQL = """CASE WHEN channel IS NULL OR upper(trim(channel)) = '' THEN 'UNKNOWN'
                 ELSE upper(trim(channel)) END"""

REPAYMENT_DEDUP_SQL = "WITH " + DEDUP_CTE + "\nSELECT * FROM rep"

DAILY_REPAYMENT_TOTALS_SQL = "WITH " + DEDUP_CTE + f"""
SELECT CAST(paid_at AS DATE) AS day, {CHANNEL_SQL} AS channel, status,
       CAST(count(*) AS BIGINT) AS payments, sum(amount) AS amount,
       CAST(count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(paid_at AS DATE)) AS BIGINT) AS late
FROM rep GROUP BY ALL"""

REPAYMENT_CHANNEL_TOTALS_SQL = "WITH " + DEDUP_CTE + """,
daily AS (SELECT DISTINCT LOAN_ID, CAST(FULL_DATE AS DATE) AS day FROM loan_features WHERE FULL_DATE IS NOT NULL),
ok AS (SELECT loan_id, """ + CHANNEL_SQL + """ AS channel, CAST(paid_at AS DATE) AS paid_day, amount
       FROM rep WHERE status = 'SUCCESS')
SELECT d.LOAN_ID, d.day, ok.channel, CAST(count(*) AS BIGINT) AS repayments, sum(ok.amount) AS amount
FROM daily d JOIN ok ON ok.loan_id = d.LOAN_ID AND ok.paid_day <= d.day
GROUP BY d.LOAN_ID, d.day, ok.channel"""

REPAYMENT_OUTCOME_MERGE_SQL = "WITH " + DEDUP_CTE + """,
master AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, full_date, model_name
                                                       ORDER BY scored_at DESC) AS rn FROM model_scores) WHERE rn = 1),
ok AS (SELECT loan_id, CAST(paid_at AS DATE) AS paid_day, count(*) AS n, sum(amount) AS amt
       FROM rep WHERE status = 'SUCCESS' GROUP BY ALL)
SELECT m.loan_id, m.full_date, m.model_name, m.pred_pd,
       CAST(CASE WHEN ok.n > 0 THEN 1 ELSE 0 END AS INTEGER) AS repaid_next_day,
       coalesce(ok.amt, 0.0) AS repaid_amount
FROM master m LEFT JOIN ok ON ok.loan_id = m.loan_id AND ok.paid_day = CAST(m.full_date AS DATE) + 1"""
