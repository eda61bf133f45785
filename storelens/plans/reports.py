"""Runnable report jobs: each takes a session and the folder of store extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import reports as R
from storelens.sources.tables import Store



def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)


def _summary(store: Store, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Order summary, optionally of orders created in [since, until) (naive times are UTC).

    The bounds go into the orders scan as pushed filters; lines and attempts are then
    semi-joined to the chosen orders on order_id, the key their aggregation shuffles on
    anyway, so the narrowing costs no extra exchange."""
    from pyspark.sql import functions as F

    orders, lines, attempts = store.shop_orders, store.order_lines, store.payment_attempts
    if since is not None or until is not None:
        if since is not None:
            orders = orders.where(F.col("created_at") >= F.lit(_utc(since)))
        if until is not None:
            orders = orders.where(F.col("created_at") < F.lit(_utc(until)))
        chosen = orders.select("order_id")
        lines = lines.join(chosen, "order_id", "left_semi")
        attempts = attempts.join(chosen, "order_id", "left_semi")
    return R.order_summary(orders, lines, attempts, store.shoppers)


def order_summary(spark: SparkSession, root: str, since: dt.datetime | None = None,
                  until: dt.datetime | None = None) -> DataFrame:
    return _summary(Store(spark, root), since, until)


def failed_payments(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return R.failed_payments(s.payment_attempts, s.shop_orders, s.payment_methods)


def decline_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.decline_breakdown(failed_payments(spark, root))


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return R.order_timeline(s.status_history, s.shop_orders, s.shoppers)


def order_story(spark: SparkSession, root: str, order_number: str | None = None) -> DataFrame:
    """Timeline of one order; without a number, of the order with the most status changes
    (found with Spark from the history itself)."""
    s = Store(spark, root)
    timeline = R.order_timeline(s.status_history, s.shop_orders, s.shoppers)
    if order_number is None:
        order_number = busiest_order_number(spark, root)
    return R.order_story(timeline, s.shop_orders, order_number)


def busiest_order_number(spark: SparkSession, root: str) -> str:
    """Order number with the most distinct history rows (ties: smallest order id)."""
    from pyspark.sql import functions as F

    s = Store(spark, root)
    counts = (
        s.status_history.dropDuplicates(["history_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        .join(s.shop_orders.select("order_id", "order_number"), "order_id")
    )
    row = counts.orderBy(F.col("n").desc(), F.col("order_id").asc()).select("order_number").first()
    return row[0] if row else ""


def returns_and_refunds(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return R.returns_and_refunds(s.order_returns, s.shop_orders, s.order_lines, s.payment_attempts)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return R.customer_lifetime_value(s.shoppers, _summary(s))


def top_customers_by_orders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return R.top_customers_by_orders(customer_lifetime_value(spark, root), k)


def product_sales_performance(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return R.product_sales_performance(s.products, s.categories, s.order_lines, s.shop_orders, s.order_returns)


def daily_sales(spark: SparkSession, root: str, since: dt.datetime | None = None,
                until: dt.datetime | None = None) -> DataFrame:
    return R.daily_sales(_summary(Store(spark, root), since, until))


def recent_daily_sales(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return R.recent_daily_sales(daily_sales(spark, root), days)


def customer_payment_methods(spark: SparkSession, root: str, as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    s = Store(spark, root)
    return R.customer_payment_methods(s.payment_methods, s.shoppers, as_of)


def refund_breakdown(spark: SparkSession, root: str) -> DataFrame:
    from storelens.operators import insights

    return insights.refund_breakdown(Store(spark, root).payment_attempts)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    from storelens.operators import insights

    s = Store(spark, root)
    return insights.payment_method_mix(s.payment_attempts, s.payment_methods)
