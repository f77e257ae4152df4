"""Jobs that rebuild the account activity features from messages and ledger entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curelens.operators import activity
from curelens.plans.common import table
from curelens.sources.tables import as_date

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 1), dt.date(2026, 5, 31)


def ledger_customer_activity(spark: SparkSession, base_dir: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Per borrower and day: entries, amounts and distinct customers in the borrower's own ledger."""
    return activity.ledger_activity(table(spark, base_dir, "ledger_entries"), as_date(first), as_date(last))


def message_activity(spark: SparkSession, base_dir: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Per borrower and day: account activity and adverse events read from messages so far."""
    return activity.message_activity(table(spark, base_dir, "messages"), as_date(first), as_date(last))


# Expected-result SQL (DuckDB): every day is compared with all records up to it.
_DAYS = "days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS d)"

LEDGER_CUSTOMER_ACTIVITY_SQL = "WITH " + _DAYS + """,
e AS (SELECT DISTINCT entry_id, user_id, customer_id, CAST(entered_at AS DATE) AS t, kind, amount FROM ledger_entries),
f AS (SELECT *, CASE WHEN customer_id IS NOT NULL THEN min(t) OVER (PARTITION BY user_id, customer_id) END AS added FROM e)
SELECT user_id AS USER_ID, d AS day, count(*) AS TOTAL_TRXNS, count(*) FILTER (WHERE kind = 'CREDIT') AS CREDIT_TRXNS,
       count(*) FILTER (WHERE kind = 'DEBIT') AS DEBIT_TRXNS, sum(amount) AS TOTAL_TXN_AMNT,
       coalesce(sum(amount) FILTER (WHERE kind = 'CREDIT'), 0) AS CREDIT_AMNT, coalesce(sum(amount) FILTER (WHERE kind = 'DEBIT'), 0) AS DEBIT_AMNT,
       count(*) FILTER (WHERE t = d) AS D_1_TXNS, count(*) FILTER (WHERE t > d - 30) AS D_30_TXNS,
       count(DISTINCT t) AS ACTIVE_DAYS, count(DISTINCT date_trunc('month', t)) AS TOTAL_TXN_MONTHS,
       d - min(t) AS DAYS_SINCE_FIRST_TXN, d - max(t) AS DAYS_SINCE_LAST_TXN, count(DISTINCT customer_id) AS TOTAL_CUSTOMERS,
       d - min(added) AS DAYS_SINCE_FIRST_CUST_ADDED, d - max(added) AS DAYS_SINCE_LAST_CUST_ADDED,
       count(DISTINCT customer_id) FILTER (WHERE t > d - 7) AS CUSTOMERS_LAST7_DAYS,
       count(DISTINCT customer_id) FILTER (WHERE t > d - 15) AS CUSTOMERS_LAST15_DAYS,
       count(DISTINCT customer_id) FILTER (WHERE t > d - 30) AS CUSTOMERS_LAST30_DAYS
FROM f JOIN days ON t <= d GROUP BY user_id, d"""


def _message_columns() -> str:
    known = "amount IS NOT NULL AND NOT isnan(amount)"
    columns = ["count(*) AS NO_OF_TOTAL_SMS", *[f"count(*) FILTER (WHERE kind = '{k}') AS NUM_{k}_TXNS" for k in ("CREDIT", "DEBIT")]]
    for k, low in (("CREDIT", "CDT_AMT"), ("DEBIT", "DEBIT_AMOUNT")):
        own = f"FILTER (WHERE kind = '{k}' AND {known})"
        columns += [f"coalesce(sum(amount) {own}, 0) AS TOTAL_{k}_AMOUNT", f"min(amount) {own} AS MIN_{low}", f"max(amount) {own} AS MAX_{low}"]
    for what, value in (("COUNT", "count(*)"), ("AMOUNT", "sum(amount)")):
        for k in ("DEBIT", "CREDIT"):
            for mode in ("UPI", "ATM", "BANK_TRANSFER", "CHEQUE", "CASH"):
                own = f"kind = '{k}' AND upper(trim(mode)) = '{mode}'" + (f" AND {known}" if what == "AMOUNT" else "")
                columns.append(f"coalesce({value} FILTER (WHERE {own}), 0) AS TOTAL_{k}_{what}_{mode}")
    spans = {"LAST7_DAYS": "t > d - 7", "LAST15_DAYS": "t > d - 15", "LAST30_DAYS": "t > d - 30", "UNTIL_NOW": "true"}
    for name, own, value in (("NUM_CHEQUE_BOUNCE", "= 'CHEQUE_BOUNCE'", "{}"), ("NUM_NACH_BOUNCE", "= 'NACH_BOUNCE'", "{}"),
                             ("MIN_BALANCE_BREACH", "= 'MIN_BALANCE_BREACH'", "CAST({} AS DOUBLE)"),
                             ("CREDIT_CARD_OVERDUE_FLAG", "= 'CREDIT_CARD_OVERDUE'", "least({}, 1)"),
                             ("LOAN_EMI_OVERDUE_FLAG", "= 'LOAN_EMI_OVERDUE'", "least({}, 1)"),
                             ("BOUNCE_FLAG", "IN ('CHEQUE_BOUNCE', 'NACH_BOUNCE')", "least({}, 1)"),
                             ("SMS_NEGATIVE_FLAG", "NOT IN ('CREDIT', 'DEBIT', 'OTHER')", "least({}, 1)")):
        columns += [value.format(f"count(*) FILTER (WHERE kind {own} AND {span})") + f" AS {name}_{label}" for label, span in spans.items()]
    return ",\n       ".join(columns)


MESSAGE_ACTIVITY_SQL = "WITH " + _DAYS + f""",
m AS (SELECT DISTINCT message_id, user_id, CAST(received_at AS DATE) AS t, kind, mode, amount FROM messages)
SELECT user_id AS USER_ID, d AS day, {_message_columns()}
FROM m JOIN days ON t <= d GROUP BY user_id, d"""
