"""Jobs over the whole loan portfolio: how instalments are settled and how vintages age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curelens.operators import dedup
from curelens.operators.repayments import settlement
from curelens.plans.common import table


def instalment_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each instalment was settled, and how many days late."""
    paid = dedup.repayment_dedup(table(spark, base_dir, "repayments"))
    return settlement(table(spark, base_dir, "instalments"), paid).drop("written_off_on")


def vintage_delinquency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of disbursal and calendar month: the share of the vintage's loans that
    were 1, 5 and 10 or more days past due on some day of the month."""
    features = table(spark, base_dir, "loan_features").select("LOAN_ID", "FULL_DATE", "LOADED_AT", "ASONDATE_DPD")
    month = F.trunc("day", "month")
    worst = dedup.daily_rows(features).groupBy("LOAN_ID", month.alias("month")).agg(F.max("ASONDATE_DPD").alias("dpd"))
    loans = table(spark, base_dir, "loans").select("loan_id", F.trunc("disbursed_at", "month").alias("vintage"))
    counts = worst.join(loans, worst.LOAN_ID == loans.loan_id).groupBy("vintage", "month").agg(
        *[F.count_if(F.col("dpd") >= level).alias(f"dpd{level}") for level in (1, 5, 10)])
    months = [row.month for row in features.where("FULL_DATE IS NOT NULL").select(F.trunc("FULL_DATE", "month").alias("month")).distinct().collect()]
    sizes = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"))
    grid = sizes.withColumn("month", F.explode(F.array(*map(F.lit, months)).cast("array<date>"))).where("month >= vintage")
    filled = grid.join(counts, ["vintage", "month"], "left").na.fill(0, ["dpd1", "dpd5", "dpd10"])
    return filled.select("vintage", "month", "loans", "dpd1", "dpd5", "dpd10",
                         *[(F.col(f"dpd{level}") / F.col("loans")).alias(f"share{level}") for level in (1, 5, 10)])


# Expected-result SQL (DuckDB) for the jobs above.
INSTALMENT_SETTLEMENT_SQL = """
WITH rep AS (SELECT DISTINCT repayment_id, loan_id, CAST(paid_at AS DATE) AS d, CAST(round(amount * 100) AS BIGINT) AS c
             FROM repayments WHERE status = 'SUCCESS' AND amount > 0),
paid AS (SELECT loan_id, d, sum(sum(c)) OVER (PARTITION BY loan_id ORDER BY d) AS reach FROM rep GROUP BY loan_id, d),
due AS (SELECT *, greatest(CAST(round((due_amount - collected_on_due) * 100) AS BIGINT), 0) AS open FROM instalments),
need AS (SELECT *, sum(open) OVER (PARTITION BY loan_id ORDER BY due_date, instalment_id) AS reach FROM due),
hit AS (SELECT n.instalment_id, n.loan_id, CAST(n.due_date AS DATE) AS due_day, n.open, CAST(n.written_off_at AS DATE) AS gone,
               (SELECT min(p.d) FROM paid p WHERE p.loan_id = n.loan_id AND p.reach >= n.reach) AS first FROM need n),
done AS (SELECT *, CASE WHEN open = 0 THEN due_day WHEN first IS NOT NULL AND (gone IS NULL OR greatest(first, due_day) < gone)
                   THEN greatest(first, due_day) END AS settled_on FROM hit)
SELECT instalment_id, loan_id, due_day, open / 100.0 AS shortfall, settled_on, CAST(settled_on - due_day AS INTEGER) AS days_late FROM done"""

VINTAGE_DELINQUENCY_SQL = """
WITH daily AS (SELECT * FROM (SELECT LOAN_ID, CAST(FULL_DATE AS DATE) AS day, ASONDATE_DPD AS dpd, row_number() OVER (
                 PARTITION BY LOAN_ID, CAST(FULL_DATE AS DATE) ORDER BY LOADED_AT DESC, FULL_DATE DESC) AS rn
               FROM loan_features WHERE FULL_DATE IS NOT NULL) WHERE rn = 1),
worst AS (SELECT LOAN_ID, CAST(date_trunc('month', day) AS DATE) AS month, max(dpd) AS dpd FROM daily GROUP BY ALL),
v AS (SELECT loan_id, CAST(date_trunc('month', disbursed_at) AS DATE) AS vintage FROM loans),
grid AS (SELECT vintage, month, count(*) AS loans FROM v, (SELECT DISTINCT month FROM worst) WHERE month >= vintage GROUP BY ALL),
hit AS (SELECT vintage, month, count(*) FILTER (WHERE dpd >= 1) AS a, count(*) FILTER (WHERE dpd >= 5) AS b,
               count(*) FILTER (WHERE dpd >= 10) AS c FROM worst JOIN v ON v.loan_id = worst.LOAN_ID GROUP BY ALL)
SELECT vintage, month, loans, coalesce(a, 0) AS dpd1, coalesce(b, 0) AS dpd5, coalesce(c, 0) AS dpd10,
       coalesce(a, 0) / loans AS share1, coalesce(b, 0) / loans AS share5, coalesce(c, 0) / loans AS share10
FROM grid LEFT JOIN hit USING (vintage, month)"""
