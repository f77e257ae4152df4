"""Declared schemas of the collections tables.

The wide loan-day feature table has 279 columns.  Regular families (entries
into days-past-due levels by window, days since each level, consecutive moves,
adverse events by window, ...) are generated from their parts; irregular ones
are listed.  The order of the generated names is the table order.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _cols(names, dtype):
    return [(n, dtype) for n in names]


# Identity, loan state and outcome columns, in table order.
_STATE = [
    ("LOAN_ID", L), ("USER_ID", L), ("FULL_DATE", TS), ("CALLED", L), ("FD_MONTH_YEAR", S),
    ("AUTO_CURE_FLAG", L), ("ROLL_FLAG", L), ("ASONDATE_DPD", L), ("LAST_DAY_DPD", L),
    ("NEXT_DAY_DPD", L), ("CITY", S), ("DAYS_SINCE_LAST_PAYMENT", S), ("DISPOSITION", S),
    ("AMOUNT", S), ("TOTAL_OUTSTANDING", D), ("INSTANCE_NUMBER", L), ("COLLECTIONS_WEEK", L),
    ("DISBURSAL_YM", S),
]

# Payment timeliness ratios: three measures, each until now and over 7/15/30 days.
_TIMELINESS = _cols(
    [f"{m}_{w}" for m in ("EDI_PAID_ON_TIME", "COLLECTIONS_EFFICIENCY", "ADJ_COLLECTIONS_EFFICIENCY")
     for w in ("UNTIL_NOW", "LAST7DAYS", "LAST15DAYS", "LAST30DAYS")], D)

# Days-past-due levels that have their own entry and recency features.
DPD_LEVEL_NAMES = ("1", "2", "3", "4", "5", "10", "10PLUS")
_ENTRY_WINDOWS = ("LAST7_DAYS", "LAST15_DAYS", "LAST30_DAYS", "UNTIL_NOW",
                  "PREVIOUSLY_LAST7_DAYS", "PREVIOUSLY_LAST15_DAYS", "PREVIOUSLY_LAST30_DAYS",
                  "PREVIOUSLY")
_DPD_ENTRIES = _cols([f"WENT_INTO_DPD{lv}_{w}" for lv in DPD_LEVEL_NAMES for w in _ENTRY_WINDOWS], L)

# Repayment channels as they appear in the feed, and the total.
REPAYMENT_CHANNELS = ("NACH", "UPLOAD", "MANUAL", "AUTO", "OFFLINE_SETTLEMENT")
_REPAYMENTS = _cols([f"{c}_REPAYMENTS_UNTIL_NOW" for c in (*REPAYMENT_CHANNELS, "TOTAL")], D)

_DAYS_AGO = _cols([f"DAYS_AGO_INDPD{i}" for i in range(1, 11)] + ["DAYS_AGO_INDPD10PLUS"], L)

# Consecutive moves between days-past-due levels: target level, optionally "FROM" a level.
CONSECUTIVE_MOVES = ("2", "3", "2FROM1", "3FROM2", "6FROM2", "6FROM1", "11FROM6", "11FROM2", "11FROM1")
_CONSECUTIVE = _cols([f"CONSECUTIVELY_MOVED_TO_DPD{m}_UNTIL_NOW{sfx}"
                      for m in CONSECUTIVE_MOVES for sfx in ("", "_FLAG")], L)

PAY_MODES = ("UPI", "ATM", "BANK_TRANSFER", "CHEQUE", "CASH")
# Account activity read from messages.
_MESSAGES = [
    ("NO_OF_TOTAL_SMS", L), ("NO_OF_TOTAL_READABLE_SMS", L), ("MAX_TOTAL_DUE_AMOUNT_CC", D),
    ("MIN_TOTAL_DUE_AMOUNT_CC", D), ("MAX_AVAILABLE_LIMIT_CC", D), ("MIN_AVAILABLE_LIMIT_CC", D),
    ("NUM_CREDIT_TXNS_CC", L), ("NUM_DEBIT_TXNS_CC", L), ("TOTAL_CREDIT_AMOUNT_CC", D),
    ("MIN_CDT_AMT_CC", D), ("MAX_CDT_AMT_CC", D), ("TOTAL_DEBIT_AMOUNT_CC", D),
    ("MIN_DEBIT_AMOUNT_CC", D), ("MAX_DEBIT_AMOUNT_CC", D), ("MAX_AVAILABLE_BALANCE", D),
    ("MIN_AVAILABLE_BALANCE", D), ("TOTAL_AVAILABLE_BALANCE", D), ("NUM_AVAILABLE_BALANCE", L),
    ("NUM_CREDIT_TXNS", L), ("NUM_DEBIT_TXNS", L), ("TOTAL_CREDIT_AMOUNT", D), ("MIN_CDT_AMT", D),
    ("MAX_CDT_AMT", D), ("TOTAL_DEBIT_AMOUNT", D), ("MIN_DEBIT_AMOUNT", D), ("MAX_DEBIT_AMOUNT", D),
    *_cols([f"TOTAL_DEBIT_COUNT_{m}" for m in PAY_MODES], L),
    *_cols([f"TOTAL_CREDIT_COUNT_{m}" for m in PAY_MODES], L),
    *_cols([f"TOTAL_CREDIT_AMOUNT_{m}" for m in PAY_MODES], D),
    *_cols([f"TOTAL_DEBIT_AMOUNT_{m}" for m in PAY_MODES], D),
    ("NUM_CHEQUE_BOUNCES", L), ("NUM_NACH_BOUNCES", L), ("MIN_BALANCE_BREACH_FLAG", L),
    ("LOAN_DEFAULT_FLAG", L), ("CREDIT_CARD_OVERDUE_FLAG", L), ("LOAN_EMI_OVERDUE_FLAG", L),
    ("CREDIT_CARD_DEFAULT_FLAG", L),
]

_WINDOWS = ("LAST7_DAYS", "LAST15_DAYS", "LAST30_DAYS", "UNTIL_NOW")
_ADVERSE_EVENTS = [("NUM_CHEQUE_BOUNCE", L), ("NUM_NACH_BOUNCE", L), ("MIN_BALANCE_BREACH", D),
                   ("LOAN_DEFAULT_FLAG", L), ("CREDIT_CARD_OVERDUE_FLAG", L),
                   ("LOAN_EMI_OVERDUE_FLAG", L), ("CREDIT_CARD_DEFAULT_FLAG", L)]
# Adverse events by window, final flags, and negative-message and bounce flags by window.
_ADVERSE = [
    *[(f"{e}_{w}", t) for e, t in _ADVERSE_EVENTS for w in _WINDOWS],
    *_cols([f"{e}_FINAL_FLAG" for e in ("MIN_BALANCE_BREACH", "LOAN_DEFAULT", "CREDIT_CARD_OVERDUE",
                                         "LOAN_EMI_OVERDUE", "CREDIT_CARD_DEFAULT")], L),
    *_cols([f"SMS_NEGATIVE_FLAG_{w}" for w in _WINDOWS], L),
    *_cols([f"BOUNCE_FLAG_{w}" for w in _WINDOWS], L),
]

# Loan and borrower attributes.
_ATTRIBUTES = [
    ("MAX_EVER_DPD", L), ("TOTAL_EXPECTED_AMOUNT", D), ("LOAN_TYPE", S), ("USER_TYPE", S),
    ("VERIFICATION_TYPE", S), ("TENURE_DAYS", L), ("CREDIT_SCORE", L), ("RISK_BUCKET", L),
    ("TENURE_COMPLETED", D),
]

# Settlement and recovery ratios and averages, in table order.
_SETTLEMENT = _cols([
    "UNSETTLED_TRXNS_3_BY_12", "FULL_SETTLED_TRXNS_OVERALL_AVG_DAILY",
    "UNSETTLED_TRXNS_OVERALL_AVG_MONTHLY", "PARTIAL_SETTLED_TRXNS_3MNTH_AVG_DAILY",
    "UNSETTLED_TRXNS", "CREDIT_RECOVERED_3MNTH_AVG_DAILY", "AMT_RECOVERED_0TO30_12MNTH_AVG_DAILY",
    "AMT_RECOVERED_0TO30_6MNTH_AVG_DAILY", "FULL_SETTLED_TRXNS_3MNTH_AVG_DAILY",
    "AMT_RECOVERED_0TO30_3MNTH_AVG_DAILY", "AMT_RECOVERED_31TO60_12MNTH_AVG_DAILY",
    "CREDIT_RECOVERY_RATIO_3_BY_6", "UNSETTLED_TRXNS_OVERALL_AVG_DAILY", "UNSETTLED_TRXNS_3_BY_6",
    "AMT_RECOVERED_31TO60_3_BY_6", "CREDIT_RECOVERED_3_BY_12",
    "PARTIAL_SETTLED_TRXNS_OVERALL_AVG_DAILY", "AMT_RECOVERED_31TO60_OVERALL_AVG_MONTHLY",
    "CREDIT_RECOVERY_RATIO_3_MNTH_AVG_DAILY", "AMT_RECOVERED_31TO60_3_BY_12",
    "AMT_RECOVERED_0TO30_3_BY_12", "CREDIT_RECOVERED_OVERALL_AVG_DAILY",
    "AMT_RECOVERED_31TO60_OVERALL_AVG_DAILY", "AMT_RECOVERED_0TO30_3_BY_6",
    "CREDIT_RECOVERY_RATIO_OVERALL_MNTH_AVG_MONTHLY", "AMT_RECOVERED_31TO60_3MNTH_AVG_DAILY",
], D)

# Ledger activity, in table order.
_LEDGER = [
    ("DEBIT_AMNT", D), ("ACTIVATION_AGE", L), ("AVG_TRXNS_AMT_L3MONTH_DAILY", D), ("D_30_TXNS", L),
    ("AVG_DEBIT_TRXNS_CNT_L2MONTH_DAILY", D), ("KB_AGE", L), ("D_1_TXNS", L), ("NO_KB_CUSTOMERS", L),
    ("TOTAL_TXN_AMNT", D), ("ACTIVE_DAYS", L), ("CREDIT_AMNT", D), ("DAYS_SINCE_FIRST_CUST_ADDED", L),
    ("DAYS_SINCE_FIRST_TXN", L), ("TOTAL_CUSTOMERS", L), ("DAYS_SINCE_LAST_TXN", L), ("DEBIT_TRXNS", L),
    ("DAYS_SINCE_LAST_CUST_ADDED", L), ("CREDIT_EXTENDED_OVERALL_AVG_DAILY", D), ("CREDIT_TRXNS", L),
    ("AVG_TRXNS_CNT_L2MONTH_DAILY", D), ("AVG_TRXNS_AMT_L2MONTH_DAILY", D), ("TOTAL_TXN_MONTHS", L),
    ("AVG_CREDIT_TRXNS_CNT_L1MONTH_DAILY", D), ("AVG_CREDIT_TRXNS_CNT_L2MONTH_DAILY", D),
    ("AVG_CREDIT_TRXNS_CNT_L3MONTH_DAILY", D), ("AVG_DEBIT_TRXNS_CNT_L1MONTH_DAILY", D),
    ("CREDIT_EXTENDED_LAST_MONTH_VALUE", D), ("TOTAL_TRXNS", L),
]

LOAN_FEATURE_COLUMNS = [
    *_STATE, *_TIMELINESS, *_DPD_ENTRIES, *_REPAYMENTS, *_DAYS_AGO, *_CONSECUTIVE,
    *_MESSAGES, *_ADVERSE, *_ATTRIBUTES, *_SETTLEMENT, *_LEDGER, ("LOADED_AT", TS),
]

LOAN_FEATURES = T.StructType([T.StructField(n, t, True) for n, t in LOAN_FEATURE_COLUMNS])

LOANS = T.StructType([
    T.StructField("loan_id", L), T.StructField("user_id", L), T.StructField("disbursed_at", TS),
    T.StructField("principal", D), T.StructField("tenure_days", L), T.StructField("emi_amount", D),
    T.StructField("loan_type", S), T.StructField("interest_rate_bps", L),
    T.StructField("partner_code", S),
])

REPAYMENTS = T.StructType([
    T.StructField("repayment_id", L), T.StructField("loan_id", L), T.StructField("paid_at", TS),
    T.StructField("received_at", TS), T.StructField("amount", D), T.StructField("channel", S),
    T.StructField("status", S), T.StructField("payment_ref", S),
])

MODEL_SCORES = T.StructType([
    T.StructField("loan_id", L), T.StructField("user_id", L), T.StructField("full_date", TS),
    T.StructField("model_name", S), T.StructField("model_version", S), T.StructField("pred_pd", D),
    T.StructField("scored_at", TS),
])

INSTALMENTS = T.StructType([
    T.StructField("instalment_id", L), T.StructField("loan_id", L), T.StructField("due_date", TS),
    T.StructField("due_amount", D), T.StructField("collected_on_due", D), T.StructField("written_off_at", TS),
])

MESSAGES = T.StructType([
    T.StructField("message_id", L), T.StructField("user_id", L), T.StructField("received_at", TS),
    T.StructField("kind", S), T.StructField("mode", S), T.StructField("amount", D),
])

LEDGER_ENTRIES = T.StructType([
    T.StructField("entry_id", L), T.StructField("user_id", L), T.StructField("customer_id", L),
    T.StructField("entered_at", TS), T.StructField("kind", S), T.StructField("amount", D),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", L), T.StructField("dag_id", S), T.StructField("run_type", S),
    T.StructField("started_at", TS), T.StructField("ended_at", TS), T.StructField("status", S),
    T.StructField("conf", S),
])

MODEL_FEATURES = T.StructType([T.StructField("variables", S), T.StructField("position", L)])

FEATURE_CATALOGUE = T.StructType([T.StructField("variables", S), T.StructField("Type", S)])

TABLES = {
    "loan_features": LOAN_FEATURES,
    "loans": LOANS,
    "repayments": REPAYMENTS,
    "model_scores": MODEL_SCORES,
    "instalments": INSTALMENTS,
    "messages": MESSAGES,
    "ledger_entries": LEDGER_ENTRIES,
    "run_log": RUN_LOG,
    "model_features": MODEL_FEATURES,
    "feature_catalogue": FEATURE_CATALOGUE,
}
