"""Jobs that rebuild loan-history features and summaries from the daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curelens.operators import history as H
from curelens.plans.common import table


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.history(table(spark, base_dir, "loan_features"))


def rolling_dpd_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries into each DPD level over the last 7, 15, 30 days and until now."""
    return H.rolling_dpd_entries(_rows(spark, base_dir))


def days_since_dpd_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each loan-day and level: days since the loan was last at that level."""
    return H.days_since_level(_rows(spark, base_dir))


def consecutive_dpd_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive one-level-per-day climbs between DPD levels, counted until now."""
    return H.consecutive_moves(_rows(spark, base_dir))


def loan_episode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overdue episodes (consecutive days) per loan and how each one ended."""
    return H.episodes(_rows(spark, base_dir)).select(
        "LOAN_ID", "start_day", "end_day", "USER_ID", "days", "max_dpd", "cured")


def roll_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily roll rates from each DPD level to cured, stayed or rolled."""
    return H.roll_rates(_rows(spark, base_dir))


def time_to_cure_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of overdue loans that are still overdue at each DPD if nobody calls."""
    return H.survival(H.history(table(spark, base_dir, "loan_features"), ["CALLED"]))


def user_exposure_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borrower: loans and loan-days in collections, worst DPD, self-cure days."""
    return H.user_rollup(_rows(spark, base_dir))


# Expected-result SQL (DuckDB) for the jobs above.  ``daily`` is one row per loan and
# calendar day: the greatest LOADED_AT, then the greatest FULL_DATE.
DAILY_CTE = """daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT LOAN_ID, USER_ID, FULL_DATE, CAST(FULL_DATE AS DATE) AS day, ASONDATE_DPD, NEXT_DAY_DPD,
           AUTO_CURE_FLAG, CALLED,
           row_number() OVER (PARTITION BY LOAN_ID, CAST(FULL_DATE AS DATE)
                              ORDER BY LOADED_AT DESC, FULL_DATE DESC) AS rn
    FROM loan_features WHERE FULL_DATE IS NOT NULL) WHERE rn = 1)"""

LEVELS_CTE = "levels AS (SELECT unnest([1, 2, 3, 4, 5, 10, 11]) AS level)"

ROLLING_DPD_ENTRIES_SQL = "WITH " + ",\n".join([DAILY_CTE, LEVELS_CTE, """prev AS (
  SELECT d.*, p.ASONDATE_DPD AS prev_dpd, p.day IS NOT NULL AS had_prev
  FROM daily d LEFT JOIN daily p ON p.LOAN_ID = d.LOAN_ID AND p.day = d.day - 1)""", """ent AS (
  SELECT p.LOAN_ID, p.day, l.level,
         CASE WHEN p.ASONDATE_DPD IS NOT NULL AND p.ASONDATE_DPD >= l.level
                   AND (NOT p.had_prev OR p.prev_dpd < l.level) THEN 1 ELSE 0 END AS e
  FROM prev p, levels l)"""]) + """
SELECT a.LOAN_ID, a.day, CAST(a.level AS INTEGER) AS level,
       CAST(sum(b.e) FILTER (WHERE b.day > a.day - 7) AS BIGINT) AS last7,
       CAST(sum(b.e) FILTER (WHERE b.day > a.day - 15) AS BIGINT) AS last15,
       CAST(sum(b.e) FILTER (WHERE b.day > a.day - 30) AS BIGINT) AS last30,
       CAST(sum(b.e) AS BIGINT) AS until_now
FROM ent a JOIN ent b ON b.LOAN_ID = a.LOAN_ID AND b.level = a.level AND b.day <= a.day
GROUP BY a.LOAN_ID, a.day, a.level"""

DAYS_SINCE_DPD_LEVEL_SQL = "WITH " + ",\n".join([DAILY_CTE, LEVELS_CTE]) + """
SELECT d.LOAN_ID, d.day, CAST(l.level AS INTEGER) AS level,
       CAST(d.day - (SELECT max(e.day) FROM daily e WHERE e.LOAN_ID = d.LOAN_ID AND e.day <= d.day
                      AND (e.ASONDATE_DPD = l.level OR (l.level = 11 AND e.ASONDATE_DPD >= 11))) AS INTEGER) AS days_ago
FROM daily d, levels l"""

LOAN_EPISODE_SUMMARY_SQL = "WITH " + ",\n".join([DAILY_CTE, """isl AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY LOAN_ID ORDER BY day) AS INTEGER) AS grp FROM daily)"""]) + """
SELECT LOAN_ID, min(day) AS start_day, max(day) AS end_day, arg_max(USER_ID, day) AS USER_ID,
       CAST(count(*) AS BIGINT) AS days, max(ASONDATE_DPD) AS max_dpd,
       (SELECT i2.AUTO_CURE_FLAG FROM isl i2 WHERE i2.LOAN_ID = isl.LOAN_ID AND i2.day = max(isl.day)) AS cured
FROM isl GROUP BY LOAN_ID, grp"""

ROLL_RATE_MATRIX_SQL = "WITH " + DAILY_CTE + """,
c AS (SELECT day, CAST(least(ASONDATE_DPD, 11) AS INTEGER) AS from_dpd,
             CASE WHEN NEXT_DAY_DPD = 0 THEN 'cured' WHEN NEXT_DAY_DPD > ASONDATE_DPD THEN 'rolled'
                  ELSE 'stayed' END AS to_state
      FROM daily WHERE ASONDATE_DPD IS NOT NULL AND NEXT_DAY_DPD IS NOT NULL),
g AS (SELECT day, from_dpd, to_state, CAST(count(*) AS BIGINT) AS loans FROM c GROUP BY ALL)
SELECT day, from_dpd, to_state, loans, loans / sum(loans) OVER (PARTITION BY day, from_dpd) AS share FROM g"""

USER_EXPOSURE_ROLLUP_SQL = "WITH " + DAILY_CTE + """
SELECT USER_ID, CAST(count(DISTINCT LOAN_ID) AS BIGINT) AS loans, CAST(count(*) AS BIGINT) AS loan_days,
       max(ASONDATE_DPD) AS max_dpd, CAST(count(*) FILTER (WHERE AUTO_CURE_FLAG = 1) AS BIGINT) AS cured_days,
       CAST(count(AUTO_CURE_FLAG) AS BIGINT) AS labelled_days
FROM daily GROUP BY USER_ID"""

TIME_TO_CURE_CURVE_SQL = "WITH " + DAILY_CTE + """,
isl AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY LOAN_ID ORDER BY day) AS INTEGER) AS grp FROM daily),
free AS (SELECT * FROM isl a WHERE AUTO_CURE_FLAG IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM isl b WHERE b.LOAN_ID = a.LOAN_ID AND b.grp = a.grp AND b.day <= a.day AND b.CALLED = 1)),
t AS (SELECT ASONDATE_DPD AS dpd, count(*) AS r, count(*) FILTER (WHERE AUTO_CURE_FLAG = 1) AS c FROM free GROUP BY ALL),
s AS (SELECT a.dpd, a.r, a.c, (SELECT product(1 - b.c / b.r) FROM t b WHERE b.dpd <= a.dpd) AS left_,
             (SELECT sum(b.c / (b.r * (b.r - b.c))) FROM t b WHERE b.dpd <= a.dpd AND b.r > b.c) AS v FROM t a)
SELECT dpd, r AS at_risk, c AS cured, left_ AS still_overdue, CASE WHEN left_ > 0 THEN left_ * sqrt(v) ELSE 0 END AS std_error FROM s"""
