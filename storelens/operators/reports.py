"""The store's reporting read models: order summary and the reports built on it.

All fact-to-fact work is keyed by order id, so orders, order lines and payment attempts
are each shuffled once on that key and joined co-partitioned. Code names come from
literal maps (no lookup joins). Per-order child aggregates are computed before the join
(lines and attempts are pre-aggregated), never as correlated subqueries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import MONEY, money, money_sum, round_half_up, utc_date
from storelens.functions.joins import left_join_skipping_nulls

DEFAULT_AS_OF = dt.date(2026, 7, 1)


# ---------------------------------------------------------------------------------------
# Building blocks shared by several reports
# ---------------------------------------------------------------------------------------

def succeeded_refund_total(refunds: Column) -> Column:
    """Sum of the amounts of succeeded refunds in a refunds array (0 when none)."""
    ok = F.filter(refunds, lambda r: r["status_id"] == codes.REFUND_SUCCEEDED)
    return F.aggregate(ok, F.lit(0).cast(MONEY), lambda acc, r: (acc + r["amount"]).cast(MONEY))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Payment attempts with identical redelivered copies removed (copies share attempt_id)."""
    return attempts.dropDuplicates(["attempt_id"])


def attempt_money_by_order(attempts: DataFrame) -> DataFrame:
    """Per order: captured amount, attempt count, failed attempts, succeeded refunds.

    The refunds array is reduced to one number before the shuffle, so only scalars move.
    Copies are removed inside the order-id partitioning, so dedupe and aggregation share
    one exchange.
    """
    slim = attempts.select(
        "order_id", "attempt_id", "status_id", "amount",
        succeeded_refund_total(F.col("refunds")).alias("refunded"),
    )
    per_attempt = slim.repartition("order_id").dropDuplicates(["order_id", "attempt_id"])
    return per_attempt.groupBy("order_id").agg(
        F.sum(F.when(F.col("status_id") == codes.ATTEMPT_CAPTURED, F.col("amount"))).alias("captured"),
        F.count(F.lit(1)).alias("attempt_count"),
        F.sum(F.when(F.col("status_id").isin(*codes.ATTEMPT_FAILURES), 1).otherwise(0)).alias("failed_count"),
        F.sum("refunded").alias("refunded"),
    )


def line_counts_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("unit_count")
    )


def shopper_names_by_order(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(order_id, customer_name) for signed-in orders.

    Only the two key columns travel to the shopper join, and guest orders (null customer,
    a large share) never enter it, so the null key cannot skew a partition.
    """
    signed_in = orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull())
    names = shoppers.select(F.col("shopper_id").alias("customer_id"), F.col("display_name").alias("customer_name"))
    return signed_in.join(names, "customer_id", "inner").select("order_id", "customer_name")


# ---------------------------------------------------------------------------------------
# order_summary
# ---------------------------------------------------------------------------------------

ORDER_SUMMARY_COLUMNS = [
    "order_id", "order_number", "created_at", "customer_id", "customer_name", "contact_email",
    "is_guest", "order_status", "payment_status", "line_count", "unit_count", "subtotal",
    "discount_total", "discount_code", "shipping_total", "total", "captured_amount",
    "payment_attempts", "failed_payment_attempts", "refunded_amount", "net_revenue",
    "ship_city", "ship_region", "ship_country_code",
]


def order_summary(orders: DataFrame, lines: DataFrame, attempts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per order with known statuses: names, line/unit counts, payment money, net revenue."""
    known = orders.where(F.col("order_status_id").between(0, 4) & F.col("payment_status_id").between(0, 4))
    pay = attempt_money_by_order(attempts)
    joined = (
        known.join(line_counts_by_order(lines), "order_id", "left")
        .join(pay, "order_id", "left")
        .join(shopper_names_by_order(known, shoppers), "order_id", "left")
    )
    return joined.select(*summary_columns())


def summary_columns() -> list:
    """The summary of an order from its row, its name, and its line and payment figures."""
    captured = money(F.coalesce(F.col("captured"), F.lit(0)))
    refunded = money(F.coalesce(F.col("refunded"), F.lit(0)))
    return [
        "order_id", "order_number", "created_at", "customer_id", "customer_name", "contact_email",
        F.col("customer_id").isNull().alias("is_guest"),
        codes.order_status_name(F.col("order_status_id")).alias("order_status"),
        codes.payment_status_name(F.col("payment_status_id")).alias("payment_status"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.col("unit_count").cast("bigint").alias("unit_count"),
        "subtotal", "discount_total", "discount_code", "shipping_total", "total",
        captured.alias("captured_amount"),
        F.coalesce(F.col("attempt_count"), F.lit(0)).cast("bigint").alias("payment_attempts"),
        F.coalesce(F.col("failed_count"), F.lit(0)).cast("bigint").alias("failed_payment_attempts"),
        refunded.alias("refunded_amount"),
        money(captured - refunded).alias("net_revenue"),
        "ship_city", "ship_region", "ship_country_code",
    ]


ORDER_SUMMARY_SQL = """
WITH o AS (
    SELECT * FROM shop_orders WHERE order_status_id BETWEEN 0 AND 4 AND payment_status_id BETWEEN 0 AND 4
), l AS (
    SELECT order_id, COUNT(*) AS line_count, SUM(quantity) AS unit_count FROM order_lines GROUP BY order_id
), a AS (
    SELECT DISTINCT ON (attempt_id) * FROM payment_attempts
), r AS (
    SELECT attempt_id, SUM(rf.amount) AS refunded
    FROM (SELECT attempt_id, UNNEST(refunds) AS rf FROM a) WHERE rf.status_id = 2 GROUP BY attempt_id
), p AS (
    SELECT a.order_id,
           SUM(CASE WHEN a.status_id = 1 THEN a.amount END) AS captured,
           COUNT(*) AS attempts,
           SUM(CASE WHEN a.status_id IN (2, 3) THEN 1 ELSE 0 END) AS failed,
           SUM(r.refunded) AS refunded
    FROM a LEFT JOIN r ON r.attempt_id = a.attempt_id GROUP BY a.order_id
)
SELECT o.order_id, o.order_number, o.created_at, o.customer_id, s.display_name AS customer_name,
       o.contact_email, o.customer_id IS NULL AS is_guest,
       CASE o.order_status_id WHEN 0 THEN 'Pending' WHEN 1 THEN 'Processing' WHEN 2 THEN 'Shipped'
            WHEN 3 THEN 'Delivered' WHEN 4 THEN 'Cancelled' END AS order_status,
       CASE o.payment_status_id WHEN 0 THEN 'Pending' WHEN 1 THEN 'Paid' WHEN 2 THEN 'Failed'
            WHEN 3 THEN 'Refunded' WHEN 4 THEN 'Partially refunded' END AS payment_status,
       CAST(COALESCE(l.line_count, 0) AS BIGINT) AS line_count, CAST(l.unit_count AS BIGINT) AS unit_count,
       o.subtotal, o.discount_total, o.discount_code, o.shipping_total, o.total,
       CAST(COALESCE(p.captured, 0) AS DECIMAL(18,2)) AS captured_amount,
       CAST(COALESCE(p.attempts, 0) AS BIGINT) AS payment_attempts,
       CAST(COALESCE(p.failed, 0) AS BIGINT) AS failed_payment_attempts,
       CAST(COALESCE(p.refunded, 0) AS DECIMAL(18,2)) AS refunded_amount,
       CAST(COALESCE(p.captured, 0) - COALESCE(p.refunded, 0) AS DECIMAL(18,2)) AS net_revenue,
       o.ship_city, o.ship_region, o.ship_country_code
FROM o LEFT JOIN l ON l.order_id = o.order_id
       LEFT JOIN p ON p.order_id = o.order_id
       LEFT JOIN shoppers s ON s.shopper_id = o.customer_id
"""


# ---------------------------------------------------------------------------------------
# failed_payments and decline_breakdown
# ---------------------------------------------------------------------------------------

def failed_payments(attempts: DataFrame, orders: DataFrame, methods: DataFrame) -> DataFrame:
    """Every failed attempt with a documented reason, its method type and whether a later
    attempt with a higher attempt number captured the order."""
    # Copies are identical, so they can go after the filter: captured attempts, the most, and
    # refund lists are never shuffled.
    failed = distinct_attempts(attempts.where(
        F.col("status_id").isin(*codes.ATTEMPT_FAILURES) & F.col("decline_reason_id").between(1, 8)
    ).drop("refunds"))
    last_capture = (
        attempts.where(F.col("status_id") == codes.ATTEMPT_CAPTURED)
        .groupBy("order_id").agg(F.max("attempt_number").alias("last_captured_number"))
    )
    order_cols = orders.select("order_id", "order_number", "customer_id", "contact_email", "order_status_id")
    method_types = methods.select(F.col("method_id").alias("payment_method_id"), "method_type_id")
    joined = left_join_skipping_nulls(
        failed.join(order_cols, "order_id", "inner").join(last_capture, "order_id", "left"),
        method_types, "payment_method_id",
    )
    reason = F.col("decline_reason_id")
    return joined.select(
        "attempt_id", "order_id", "order_number", "customer_id", "contact_email", "attempt_number",
        "attempted_at", "amount", "currency_code",
        codes.name_of(codes.ATTEMPT_STATUS, F.col("status_id")).alias("attempt_status"),
        codes.decline_code(reason).alias("decline_code"),
        codes.processor_code(reason).alias("processor_code"),
        reason.isin(*codes.RETRYABLE_DECLINES).alias("is_retryable"),
        "method_type_id", "gateway_reference",
        F.coalesce(F.col("last_captured_number") > F.col("attempt_number"), F.lit(False))
        .alias("recovered_by_later_attempt"),
        codes.order_status_name(F.col("order_status_id")).alias("current_order_status"),
    )


FAILED_PAYMENTS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts),
cap AS (SELECT order_id, MAX(attempt_number) AS last_captured FROM a WHERE status_id = 1 GROUP BY order_id),
pm AS (SELECT method_id, method_type_id FROM payment_methods)
SELECT a.attempt_id, a.order_id, o.order_number, o.customer_id, o.contact_email, a.attempt_number,
       a.attempted_at, a.amount, a.currency_code,
       CASE a.status_id WHEN 2 THEN 'Declined' ELSE 'Gateway error' END AS attempt_status,
       ['INSUFFICIENT_FUNDS','CARD_EXPIRED','DO_NOT_HONOR','SUSPECTED_FRAUD','AUTHENTICATION_FAILED',
        'LIMIT_EXCEEDED','INVALID_ACCOUNT','PROCESSOR_TIMEOUT'][a.decline_reason_id] AS decline_code,
       ['51','54','05','59','R1','61','14','91'][a.decline_reason_id] AS processor_code,
       a.decline_reason_id IN (1, 3, 5, 6, 8) AS is_retryable,
       pm.method_type_id, a.gateway_reference,
       COALESCE(cap.last_captured > a.attempt_number, false) AS recovered_by_later_attempt,
       CASE o.order_status_id WHEN 0 THEN 'Pending' WHEN 1 THEN 'Processing' WHEN 2 THEN 'Shipped'
            WHEN 3 THEN 'Delivered' WHEN 4 THEN 'Cancelled' END AS current_order_status
FROM a JOIN shop_orders o ON o.order_id = a.order_id
       LEFT JOIN cap ON cap.order_id = a.order_id
       LEFT JOIN pm ON pm.method_id = a.payment_method_id
WHERE a.status_id IN (2, 3) AND a.decline_reason_id BETWEEN 1 AND 8
"""


def decline_breakdown(failed: DataFrame) -> DataFrame:
    """Per decline code: failed attempts, recovered ones, and the recovery rate."""
    return (
        failed.groupBy("decline_code")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(F.col("recovered_by_later_attempt").cast("bigint")).alias("recovered"),
        )
        .withColumn("recovery_rate", F.col("recovered").cast("double") / F.col("attempts").cast("double"))
    )


DECLINE_BREAKDOWN_SQL = f"""
SELECT decline_code, COUNT(*) AS attempts,
       CAST(SUM(CASE WHEN recovered_by_later_attempt THEN 1 ELSE 0 END) AS BIGINT) AS recovered,
       CAST(SUM(CASE WHEN recovered_by_later_attempt THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS recovery_rate
FROM ({FAILED_PAYMENTS_SQL}) GROUP BY decline_code
"""


# ---------------------------------------------------------------------------------------
# order_timeline and order_story
# ---------------------------------------------------------------------------------------

def order_timeline(history: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every distinct status change of an existing order, with status and reason names."""
    unique = history.dropDuplicates(["history_id"]).where(F.col("to_status_id").between(0, 4))
    order_numbers = orders.select("order_id", "order_number")
    admins = shoppers.select(F.col("shopper_id").alias("changed_by"), F.col("email").alias("changed_by_email"))
    joined = left_join_skipping_nulls(unique.join(order_numbers, "order_id", "inner"), admins, "changed_by")
    return joined.select(
        "history_id", "order_id", "order_number", "changed_at",
        codes.order_status_name(F.col("from_status_id")).alias("from_status"),
        codes.order_status_name(F.col("to_status_id")).alias("to_status"),
        codes.name_of(codes.CHANGE_REASON, F.col("reason_id")).alias("reason_code"),
        "note", "changed_by", "changed_by_email",
    )


ORDER_TIMELINE_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM status_history)
SELECT h.history_id, h.order_id, o.order_number, h.changed_at,
       CASE h.from_status_id WHEN 0 THEN 'Pending' WHEN 1 THEN 'Processing' WHEN 2 THEN 'Shipped'
            WHEN 3 THEN 'Delivered' WHEN 4 THEN 'Cancelled' END AS from_status,
       CASE h.to_status_id WHEN 0 THEN 'Pending' WHEN 1 THEN 'Processing' WHEN 2 THEN 'Shipped'
            WHEN 3 THEN 'Delivered' WHEN 4 THEN 'Cancelled' END AS to_status,
       CASE WHEN h.reason_id BETWEEN 1 AND 10 THEN
            ['ORDER_PLACED','PAYMENT_CAPTURED','PAYMENT_FAILED','CUSTOMER_REQUEST','OUT_OF_STOCK',
             'FRAUD_REVIEW_REJECTED','ADDRESS_UNDELIVERABLE','HANDED_TO_CARRIER','CARRIER_DELIVERED',
             'ADMIN_UPDATE'][h.reason_id] END AS reason_code,
       h.note, h.changed_by, s.email AS changed_by_email
FROM h JOIN shop_orders o ON o.order_id = h.order_id
       LEFT JOIN shoppers s ON s.shopper_id = h.changed_by
WHERE h.to_status_id BETWEEN 0 AND 4
"""


def order_story(timeline: DataFrame, orders: DataFrame, order_number: str) -> DataFrame:
    """Status timeline of the order(s) with this number (ignoring case and trailing spaces),
    numbered oldest change first. One order's history is small, so one window numbers the result."""
    target = orders.where(
        F.lower(F.rtrim(F.col("order_number"))) == F.lower(F.rtrim(F.lit(order_number)))
    ).select("order_id")
    rows = timeline.join(target, "order_id", "left_semi")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("changed_at").asc(), F.col("history_id").asc())
    return rows.select(
        F.row_number().over(w).cast("int").alias("seq"),
        "history_id", "order_id", "order_number", "changed_at", "from_status", "to_status",
        "reason_code", "note", "changed_by", "changed_by_email",
    )


BUSIEST_ORDER_NUMBER_SQL = """
SELECT o.order_number FROM shop_orders o
JOIN (SELECT order_id, COUNT(DISTINCT history_id) AS n FROM status_history GROUP BY order_id) h ON h.order_id = o.order_id
ORDER BY h.n DESC, o.order_id LIMIT 1
"""


def order_story_sql(order_number: str | None = None) -> str:
    """Reference SQL of the story of one order number; without one, of the order with the
    most status changes."""
    if order_number is None:
        target = f"lower(rtrim(order_number)) = lower(rtrim(({BUSIEST_ORDER_NUMBER_SQL})))"
        return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.changed_at, t.history_id) AS INTEGER) AS seq, t.*
FROM ({ORDER_TIMELINE_SQL}) t
WHERE t.order_id IN (SELECT order_id FROM shop_orders WHERE {target})
"""
    return _order_story_sql(order_number)


def _order_story_sql(order_number: str) -> str:
    literal = order_number.replace("'", "''")
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.changed_at, t.history_id) AS INTEGER) AS seq, t.*
FROM ({ORDER_TIMELINE_SQL}) t
WHERE t.order_id IN (SELECT order_id FROM shop_orders
                     WHERE lower(rtrim(order_number)) = lower(rtrim('{literal}')))
"""


# ---------------------------------------------------------------------------------------
# returns_and_refunds
# ---------------------------------------------------------------------------------------

def refunds_of(attempts: DataFrame) -> DataFrame:
    """One row per refund nested in a distinct payment attempt."""
    return (
        distinct_attempts(attempts)
        .select("attempt_id", "order_id", F.explode("refunds").alias("r"))
        .select("attempt_id", "order_id", "r.*")
    )


def return_line_values(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Per return: items returned (all its lines) and their value at purchase prices
    (lines matched to order lines by id)."""
    exploded = returns.select("return_id", F.explode("lines").alias("l")).select(
        "return_id", F.col("l.order_line_id").alias("line_id"), F.col("l.quantity").alias("qty")
    )
    priced = exploded.join(lines.select("line_id", "unit_price"), "line_id", "left")
    return priced.groupBy("return_id").agg(
        F.sum("qty").cast("bigint").alias("items_returned"),
        money_sum(F.col("qty") * F.col("unit_price")).alias("returned_value"),
    )


def returns_and_refunds(returns: DataFrame, orders: DataFrame, lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each return with its items and value, fanned out over the refunds that settle it."""
    known = returns.where(F.col("reason_id").between(1, 6) & F.col("status_id").between(1, 4))
    base = known.join(orders.select("order_id", "order_number", "customer_id"), "order_id", "inner")
    refunds = refunds_of(attempts).where(F.col("order_return_id").isNotNull()).select(
        F.col("order_return_id").alias("return_id"), "refund_id",
        F.col("amount").alias("refund_amount"),
        codes.name_of(codes.REFUND_STATUS, F.col("status_id")).alias("refund_status"),
        F.col("completed_at").alias("refund_completed_at"),
    )
    joined = (
        base.join(return_line_values(known, lines), "return_id", "left")
        .join(refunds, "return_id", "left")
    )
    return joined.select(
        "return_id", "return_number", "order_id", "order_number", "customer_id",
        codes.name_of(codes.RETURN_REASON, F.col("reason_id")).alias("return_reason"),
        codes.name_of(codes.RETURN_STATUS, F.col("status_id")).alias("return_status"),
        "requested_at", "received_at", "closed_at", "items_returned", "returned_value",
        "refund_id", "refund_amount", "refund_status", "refund_completed_at",
    )


RETURNS_AND_REFUNDS_SQL = """
WITH rt AS (SELECT * FROM order_returns WHERE reason_id BETWEEN 1 AND 6 AND status_id BETWEEN 1 AND 4),
rl AS (SELECT return_id, UNNEST(lines) AS l FROM rt),
items AS (
    SELECT rl.return_id, CAST(SUM(rl.l.quantity) AS BIGINT) AS items_returned,
           CAST(SUM(rl.l.quantity * ol.unit_price) AS DECIMAL(18,2)) AS returned_value
    FROM rl LEFT JOIN order_lines ol ON ol.line_id = rl.l.order_line_id GROUP BY rl.return_id
),
a AS (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts),
rf AS (SELECT UNNEST(refunds) AS r FROM a)
SELECT rt.return_id, rt.return_number, rt.order_id, o.order_number, o.customer_id,
       ['DAMAGED','WRONG_ITEM','NOT_AS_DESCRIBED','NO_LONGER_NEEDED','ARRIVED_LATE','QUALITY'][rt.reason_id] AS return_reason,
       ['Requested','Received','Refunded','Rejected'][rt.status_id] AS return_status,
       rt.requested_at, rt.received_at, rt.closed_at, items.items_returned, items.returned_value,
       rf.r.refund_id AS refund_id, rf.r.amount AS refund_amount,
       CASE rf.r.status_id WHEN 1 THEN 'Pending' WHEN 2 THEN 'Succeeded' WHEN 3 THEN 'Failed' END AS refund_status,
       rf.r.completed_at AS refund_completed_at
FROM rt JOIN shop_orders o ON o.order_id = rt.order_id
        LEFT JOIN items ON items.return_id = rt.return_id
        LEFT JOIN rf ON rf.r.order_return_id = rt.return_id
"""


# ---------------------------------------------------------------------------------------
# customer_lifetime_value and top_customers_by_orders
# ---------------------------------------------------------------------------------------

def customer_lifetime_value(shoppers: DataFrame, summary: DataFrame) -> DataFrame:
    """Per shopper (with or without orders): counts, spend, average order value, first/last order.

    Orders are aggregated per customer before meeting the shopper table (partial
    aggregation absorbs a very large customer), then left-joined to every shopper.
    """
    per_customer = (
        summary.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders_placed"),
            F.sum(F.when(F.col("captured_amount") > 0, 1).otherwise(0)).cast("bigint").alias("successful_orders"),
            F.sum(F.when(F.col("payment_status") == "Failed", 1).otherwise(0)).cast("bigint").alias("failed_orders"),
            F.sum("captured_amount").alias("gross"),
            F.sum("refunded_amount").alias("refunded_sum"),
            F.sum("net_revenue").alias("net"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    people = shoppers.select(
        F.col("shopper_id").alias("customer_id"), "display_name", "email", F.col("created_at").alias("customer_since")
    )
    joined = people.join(per_customer, "customer_id", "left")
    gross = F.coalesce(F.col("gross"), F.lit(0))
    successful = F.coalesce(F.col("successful_orders"), F.lit(0))
    aov = F.when(successful > 0, round_half_up(gross.cast("decimal(28,2)") / successful.cast("decimal(20,0)"), 2))
    return joined.select(
        "customer_id", "display_name", "email", "customer_since",
        F.coalesce(F.col("orders_placed"), F.lit(0)).cast("bigint").alias("orders_placed"),
        successful.cast("bigint").alias("successful_orders"),
        F.coalesce(F.col("failed_orders"), F.lit(0)).cast("bigint").alias("failed_orders"),
        money(gross).alias("gross_spend"),
        money(F.coalesce(F.col("refunded_sum"), F.lit(0))).alias("refunded"),
        money(F.coalesce(F.col("net"), F.lit(0))).alias("net_spend"),
        money(F.coalesce(aov, F.lit(0))).alias("average_order_value"),
        "first_order_at", "last_order_at",
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH s AS ({ORDER_SUMMARY_SQL}),
c AS (
    SELECT customer_id, COUNT(*) AS orders_placed,
           SUM(CASE WHEN captured_amount > 0 THEN 1 ELSE 0 END) AS successful,
           SUM(CASE WHEN payment_status = 'Failed' THEN 1 ELSE 0 END) AS failed,
           SUM(captured_amount) AS gross, SUM(refunded_amount) AS refunded, SUM(net_revenue) AS net,
           MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
    FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT u.shopper_id AS customer_id, u.display_name, u.email, u.created_at AS customer_since,
       CAST(COALESCE(c.orders_placed, 0) AS BIGINT) AS orders_placed,
       CAST(COALESCE(c.successful, 0) AS BIGINT) AS successful_orders,
       CAST(COALESCE(c.failed, 0) AS BIGINT) AS failed_orders,
       CAST(COALESCE(c.gross, 0) AS DECIMAL(18,2)) AS gross_spend,
       CAST(COALESCE(c.refunded, 0) AS DECIMAL(18,2)) AS refunded,
       CAST(COALESCE(c.net, 0) AS DECIMAL(18,2)) AS net_spend,
       CAST(CASE WHEN COALESCE(c.successful, 0) = 0 THEN 0
            ELSE ((2 * CAST(ROUND(c.gross * 100) AS HUGEINT) + c.successful) // (2 * c.successful)) / 100.0
            END AS DECIMAL(18,2)) AS average_order_value,
       c.first_order_at, c.last_order_at
FROM shoppers u LEFT JOIN c ON c.customer_id = u.shopper_id
"""


def top_customers_by_orders(clv: DataFrame, k: int = 20) -> DataFrame:
    """The k shoppers with most orders (ties by customer id); a distributed top-k."""
    from storelens.functions.numbering import ranked_top

    cols = ["customer_id", "display_name", "email", "orders_placed", "successful_orders", "gross_spend", "net_spend"]
    return ranked_top(clv.select(*cols), ["orders_placed", "customer_id"], [True, False], k)


TOP_CUSTOMERS_BY_ORDERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders_placed DESC, customer_id) AS INTEGER) AS rank,
       customer_id, display_name, email, orders_placed, successful_orders, gross_spend, net_spend
FROM ({CUSTOMER_LIFETIME_VALUE_SQL}) ORDER BY orders_placed DESC, customer_id LIMIT 20
"""


# ---------------------------------------------------------------------------------------
# product_sales_performance
# ---------------------------------------------------------------------------------------

def product_sales_performance(products: DataFrame, categories: DataFrame, lines: DataFrame,
                              orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product in a known category: paid orders, units, revenue, returned units, return rate.

    Sales are aggregated per product with map-side partial aggregation, which absorbs a
    best-selling product; the distinct order count is a two-level aggregate on
    (product, order) first, so no single task sees all of a hot product's rows.
    """
    paid = orders.where(
        F.col("payment_status_id").isin(*codes.PAID_PAYMENT_STATUSES) & (F.col("order_status_id") != 4)
    ).select("order_id")
    sold_lines = lines.where(F.col("product_id").isNotNull()).join(paid, "order_id", "left_semi")
    per_order = sold_lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("qty"), F.sum(F.col("unit_price") * F.col("quantity")).alias("value")
    )
    sold = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("qty").alias("units_sold"), F.sum("value").alias("revenue")
    )
    returned_lines = (
        returns.where(F.col("status_id").isin(2, 3))
        .select(F.explode("lines").alias("l"))
        .select(F.col("l.order_line_id").alias("line_id"), F.col("l.quantity").alias("qty"))
    )
    returned = (
        returned_lines.join(lines.select("line_id", "product_id"), "line_id", "inner")
        .groupBy("product_id").agg(F.sum("qty").alias("units_returned"))
    )
    cats = categories.select("category_id", F.col("name").alias("category"))
    base = products.join(cats, "category_id", "inner")
    joined = base.join(sold, "product_id", "left").join(returned, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    back = F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    rate = F.when(
        units > 0, round_half_up(back.cast("decimal(24,0)") * 100 / units.cast("decimal(20,0)"), 2)
    ).otherwise(F.lit(0))
    return joined.select(
        "product_id", "sku", "name", "category",
        F.col("price").alias("current_price"), F.col("stock_quantity").alias("current_stock"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        units.alias("units_sold"),
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        back.alias("units_returned"),
        rate.cast("decimal(7,2)").alias("return_rate_percent"),
    )


PRODUCT_SALES_PERFORMANCE_SQL = """
WITH sold AS (
    SELECT ol.product_id, COUNT(DISTINCT ol.order_id) AS orders, SUM(ol.quantity) AS units,
           SUM(ol.unit_price * ol.quantity) AS revenue
    FROM order_lines ol JOIN shop_orders o ON o.order_id = ol.order_id
    WHERE o.payment_status_id IN (1, 3, 4) AND o.order_status_id <> 4 AND ol.product_id IS NOT NULL
    GROUP BY ol.product_id
), rl AS (
    SELECT UNNEST(lines) AS l FROM order_returns WHERE status_id IN (2, 3)
), ret AS (
    SELECT ol.product_id, SUM(rl.l.quantity) AS units_returned
    FROM rl JOIN order_lines ol ON ol.line_id = rl.l.order_line_id GROUP BY ol.product_id
)
SELECT p.product_id, p.sku, p.name, c.name AS category, p.price AS current_price,
       p.stock_quantity AS current_stock,
       CAST(COALESCE(sold.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(sold.units, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(sold.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(ret.units_returned, 0) AS BIGINT) AS units_returned,
       CAST(CASE WHEN COALESCE(sold.units, 0) = 0 THEN 0
            ELSE ((2 * 10000 * CAST(COALESCE(ret.units_returned, 0) AS HUGEINT) + sold.units)
                  // (2 * sold.units)) / 100.0 END AS DECIMAL(7,2)) AS return_rate_percent
FROM products p JOIN categories c ON c.category_id = p.category_id
     LEFT JOIN sold ON sold.product_id = p.product_id
     LEFT JOIN ret ON ret.product_id = p.product_id
"""


# ---------------------------------------------------------------------------------------
# daily_sales and recent_daily_sales
# ---------------------------------------------------------------------------------------

def daily_sales(summary: DataFrame) -> DataFrame:
    """Per UTC day with orders: placed, paid, failed, cancelled, gross, refunds, net."""
    return summary.groupBy(utc_date(F.col("created_at")).alias("sales_date")).agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.sum(F.when(F.col("captured_amount") > 0, 1).otherwise(0)).cast("bigint").alias("paid_orders"),
        F.sum(F.when(F.col("payment_status") == "Failed", 1).otherwise(0)).cast("bigint").alias("failed_orders"),
        F.sum(F.when(F.col("order_status") == "Cancelled", 1).otherwise(0)).cast("bigint").alias("cancelled_orders"),
        money_sum(F.col("captured_amount")).alias("gross_revenue"),
        money_sum(F.col("refunded_amount")).alias("refunds"),
        money_sum(F.col("net_revenue")).alias("net_revenue"),
    )


DAILY_SALES_SQL = f"""
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS sales_date, COUNT(*) AS orders_placed,
       CAST(SUM(CASE WHEN captured_amount > 0 THEN 1 ELSE 0 END) AS BIGINT) AS paid_orders,
       CAST(SUM(CASE WHEN payment_status = 'Failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_orders,
       CAST(SUM(CASE WHEN order_status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders,
       CAST(SUM(captured_amount) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(SUM(refunded_amount) AS DECIMAL(18,2)) AS refunds,
       CAST(SUM(net_revenue) AS DECIMAL(18,2)) AS net_revenue
FROM ({ORDER_SUMMARY_SQL}) GROUP BY 1
"""


def recent_daily_sales(daily: DataFrame, days: int = 14) -> DataFrame:
    """The most recent ``days`` rows of the daily report (distributed top-k)."""
    return daily.orderBy(F.col("sales_date").desc()).limit(days)


RECENT_DAILY_SALES_SQL = f"SELECT * FROM ({DAILY_SALES_SQL}) ORDER BY sales_date DESC LIMIT 14"


# ---------------------------------------------------------------------------------------
# customer_payment_methods
# ---------------------------------------------------------------------------------------

def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def method_display_name() -> Column:
    """A stored payment method as one masked line; null for an unknown method type."""
    t = F.col("method_type_id")
    type_name = codes.name_of(codes.METHOD_TYPE, t)
    brand = codes.name_of(codes.CARD_BRAND, F.col("card.card_brand_id"))
    month2 = F.right(F.concat(F.lit("0"), _text(F.col("card.exp_month"))), F.lit(2))
    card_line = F.concat(
        _text(type_name), F.lit(" · "), _text(brand), F.lit(" •••• "), _text(F.col("card.last4")),
        F.lit(" · exp "), month2, F.lit("/"), _text(F.col("card.exp_year")),
    )
    wallet_line = F.concat(_text(type_name), F.lit(" · "), _text(F.col("wallet.account_email_masked")))
    bank_line = F.concat(
        _text(F.col("bank.bank_name")), F.lit(" "), _text(F.lower(F.col("bank.account_type"))),
        F.lit(" •••• "), _text(F.col("bank.account_last4")),
    )
    return F.when(t.isin(*codes.CARD_METHOD_TYPES), card_line).when(t == 2, wallet_line).when(t == 5, bank_line)


def customer_payment_methods(methods: DataFrame, shoppers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored methods as shoppers see them: masked display line, expiry against ``as_of``,
    active flag and billing city/region (address looked up by id among all addresses)."""
    owners = shoppers.select(F.col("shopper_id"), "email")
    known = methods.where(F.col("method_type_id").between(1, 5)).join(owners, "shopper_id", "inner")
    addresses = (
        shoppers.select("shopper_id", F.explode("addresses").alias("a"))
        .select(F.col("a.address_id").alias("billing_address_id"), "shopper_id",
                F.col("a.city").alias("city"), F.col("a.region").alias("region"))
        .groupBy("billing_address_id")
        .agg(F.min_by(F.struct("city", "region"), "shopper_id").alias("addr"))
    )
    joined = left_join_skipping_nulls(known, addresses, "billing_address_id")
    as_of_month = F.lit(as_of.year * 12 + as_of.month - 1)
    card_month = F.col("card.exp_year").cast("int") * 12 + F.col("card.exp_month").cast("int") - 1
    expired = F.coalesce(F.col("card").isNotNull() & (card_month < as_of_month), F.lit(False))
    return joined.select(
        "method_id", "shopper_id", "email", "method_type_id", method_display_name().alias("display_name"), "is_default",
        expired.alias("is_expired"), F.col("removed_at").isNull().alias("is_active"),
        F.col("addr.city").alias("billing_city"), F.col("addr.region").alias("billing_region"),
        "created_at", "removed_at",
    )


def customer_payment_methods_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    month_index = as_of.year * 12 + as_of.month - 1
    return f"""
WITH addr AS (
    SELECT a.address_id, arg_min({{'city': a.city, 'region': a.region}}, shopper_id) AS addr
    FROM (SELECT shopper_id, UNNEST(addresses) AS a FROM shoppers) GROUP BY a.address_id
), m AS (
    SELECT pm.*, s.email,
           CASE pm.method_type_id WHEN 1 THEN 'Credit or debit card' WHEN 2 THEN 'PayPal' WHEN 3 THEN 'Apple Pay'
                WHEN 4 THEN 'Google Pay' WHEN 5 THEN 'Bank account (ACH)' END AS type_name,
           CASE pm.card.card_brand_id WHEN 1 THEN 'Visa' WHEN 2 THEN 'Mastercard' WHEN 3 THEN 'American Express'
                WHEN 4 THEN 'Discover' END AS brand
    FROM payment_methods pm JOIN shoppers s ON s.shopper_id = pm.shopper_id
    WHERE pm.method_type_id BETWEEN 1 AND 5
)
SELECT m.method_id, m.shopper_id, m.email, m.method_type_id,
       CASE WHEN m.method_type_id IN (1, 3, 4) THEN
                COALESCE(m.type_name, '') || ' · ' || COALESCE(m.brand, '') || ' •••• ' || COALESCE(m.card.last4, '')
                || ' · exp ' || right('0' || COALESCE(CAST(m.card.exp_month AS VARCHAR), ''), 2) || '/'
                || COALESCE(CAST(m.card.exp_year AS VARCHAR), '')
            WHEN m.method_type_id = 2 THEN COALESCE(m.type_name, '') || ' · ' || COALESCE(m.wallet.account_email_masked, '')
            WHEN m.method_type_id = 5 THEN COALESCE(m.bank.bank_name, '') || ' ' || COALESCE(lower(m.bank.account_type), '')
                || ' •••• ' || COALESCE(m.bank.account_last4, '')
       END AS display_name,
       m.is_default,
       COALESCE(m.card IS NOT NULL AND (CAST(m.card.exp_year AS INTEGER) * 12 + CAST(m.card.exp_month AS INTEGER) - 1) < {month_index}, false) AS is_expired,
       m.removed_at IS NULL AS is_active,
       addr.addr.city AS billing_city, addr.addr.region AS billing_region, m.created_at, m.removed_at
FROM m LEFT JOIN addr ON addr.address_id = m.billing_address_id
"""
