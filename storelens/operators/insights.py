"""Further payment reports: refunds by reason and outcome, and the payment method mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import money_sum, utc_month
from storelens.operators.reports import distinct_attempts

REFUND_REASON = {1: "Cancellation", 2: "Return", 3: "Goodwill"}


def refund_breakdown(attempts: DataFrame) -> DataFrame:
    """Per UTC month of the refund request, reason and status: refunds and their amount
    (refunds of distinct attempts)."""
    refunds = distinct_attempts(attempts).select(F.explode("refunds").alias("r")).select("r.*")
    return refunds.groupBy(
        utc_month(F.col("requested_at")).alias("month"),
        codes.name_of(REFUND_REASON, F.col("reason_id")).alias("refund_reason"),
        codes.name_of(codes.REFUND_STATUS, F.col("status_id")).alias("refund_status"),
    ).agg(F.count(F.lit(1)).alias("refunds"), money_sum(F.col("amount")).alias("amount"))


REFUND_BREAKDOWN_SQL = """
WITH r AS (SELECT UNNEST(refunds) AS r FROM (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts))
SELECT CAST(date_trunc('month', r.requested_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CASE r.reason_id WHEN 1 THEN 'Cancellation' WHEN 2 THEN 'Return' WHEN 3 THEN 'Goodwill' END AS refund_reason,
       CASE r.status_id WHEN 1 THEN 'Pending' WHEN 2 THEN 'Succeeded' WHEN 3 THEN 'Failed' END AS refund_status,
       COUNT(*) AS refunds, CAST(SUM(r.amount) AS DECIMAL(18,2)) AS amount
FROM r GROUP BY ALL
"""


def payment_method_mix(attempts: DataFrame, methods: DataFrame) -> DataFrame:
    """Per UTC month of the attempt and method type (null when the method is unknown):
    attempts, captured attempts and amount, failed attempts."""
    types = methods.select(F.col("method_id").alias("payment_method_id"), "method_type_id")
    joined = distinct_attempts(attempts).join(types, "payment_method_id", "left")
    captured = F.col("status_id") == codes.ATTEMPT_CAPTURED
    return joined.groupBy(
        utc_month(F.col("attempted_at")).alias("month"),
        codes.name_of(codes.METHOD_TYPE, F.col("method_type_id")).alias("method_type"),
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(captured.cast("long")).alias("captured_attempts"),
        money_sum(F.when(captured, F.col("amount"))).alias("captured_amount"),
        F.sum(F.col("status_id").isin(*codes.ATTEMPT_FAILURES).cast("long")).alias("failed_attempts"),
    )


PAYMENT_METHOD_MIX_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts)
SELECT CAST(date_trunc('month', a.attempted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CASE m.method_type_id WHEN 1 THEN 'Credit or debit card' WHEN 2 THEN 'PayPal' WHEN 3 THEN 'Apple Pay'
            WHEN 4 THEN 'Google Pay' WHEN 5 THEN 'Bank account (ACH)' END AS method_type,
       COUNT(*) AS attempts, CAST(SUM(CASE WHEN a.status_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS captured_attempts,
       CAST(SUM(CASE WHEN a.status_id = 1 THEN a.amount END) AS DECIMAL(18,2)) AS captured_amount,
       CAST(SUM(CASE WHEN a.status_id IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS failed_attempts
FROM a LEFT JOIN payment_methods m ON m.method_id = a.payment_method_id GROUP BY ALL
"""
