"""Approximate aggregates for the full order history: mergeable sketches computed per
partition and combined, so a hot key (a best-selling product, a busy day) is summarised
where it lies instead of being gathered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import trim_space, utc_date, utc_month

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside 5% (3% for
# daily buyers) of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the returned value's rank is within n/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_product_reach(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct signed-in buyers per product (lines of existing orders)."""
    buyers = orders.select("order_id", "customer_id")
    return (
        lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
        .join(buyers, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("est_buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Per UTC month of paid orders: exact count and approximate 50/90/99th percentiles."""
    paid = orders.where(F.col("payment_status_id").isin(*codes.PAID_PAYMENT_STATUSES))
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return paid.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_daily_buyers(orders: DataFrame) -> DataFrame:
    """Estimated distinct contact e-mails (trimmed, lower-cased) per UTC day, guests included."""
    email = F.lower(trim_space(F.col("contact_email")))
    return orders.groupBy(utc_date(F.col("created_at")).alias("sales_date")).agg(
        F.approx_count_distinct(email, DISTINCT_RSD).cast("double").alias("est_buyers")
    )
