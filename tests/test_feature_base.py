"""The rebuilt feature table on one hand-built loan."""

import datetime as dt


def test_rebuilt_rows_match_the_feature_table(spark, sf001):
    from pyspark.sql import functions as F
    from curelens.operators import dedup
    from curelens.plans import activity, features
    from curelens.plans.common import table
    built = features.feature_base_build(spark, sf001).withColumn("day", F.to_date("FULL_DATE")).cache()
    given = dedup.daily_rows(table(spark, sf001, "loan_features").select("LOAN_ID", "FULL_DATE", "LOADED_AT", F.col("ASONDATE_DPD").alias("dpd")))
    both = built.join(given.select("LOAN_ID", "day", "dpd"), ["LOAN_ID", "day"], "full")
    assert both.count() == given.count() and both.where(F.col("ASONDATE_DPD").eqNullSafe(F.col("dpd"))).count() == given.count()
    known = activity.message_activity(spark, sf001).join(built.select("USER_ID", "day", F.col("NO_OF_TOTAL_SMS").alias("n")), ["USER_ID", "day"])
    assert known.count() > 0 and known.where(~F.col("n").eqNullSafe(F.col("NO_OF_TOTAL_SMS"))).count() == 0
    assert len(set(built.columns)) == len(built.columns) > 150


def test_calendars_are_not_gathered_for_joins(spark, sf0001):
    from curelens.plans import activity, features
    for job in (features.feature_base_build, activity.message_activity, activity.ledger_customer_activity):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
