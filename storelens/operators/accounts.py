"""Figures for the monthly accounts: net sales with subtotals, and savings that shoppers missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import MONEY, is_blank, normalise_code, trim_sql, utc_date, utc_month
from storelens.operators.assortment import counts_as_sale
from storelens.operators.pricing import enforce_usage_limits, rule_discount

DIMENSIONS = ("month", "category_id", "country")


def line_discounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of ``orders`` with ``gross`` and their ``share`` of the order's discount, in cents.

    Shares are proportional to gross and rounded down; the cents left go one each to the lines
    that lost the largest fractions, lower line ids first. All sums are whole cents, so the
    shares of an order add up to its discount."""
    cents = "decimal(38,0)"
    order = Window.partitionBy("order_id")
    priced = lines.join(orders, "order_id").withColumn("gross", (F.col("unit_price") * F.col("quantity") * 100).cast(cents))
    totals = priced.withColumn("all", F.sum("gross").over(order).cast("decimal(30,0)")).withColumn(
        "part", (F.col("gross").cast("decimal(19,0)") * (F.col("discount_total") * 100).cast("decimal(19,0)")).cast(cents))
    floored = totals.withColumn("rest", F.when(F.col("all") > 0, F.pmod("part", F.col("all").cast(cents)))).withColumn(
        "share", F.when(F.col("all") > 0, ((F.col("part") - F.col("rest")) / F.col("all")).cast(cents)).otherwise(F.lit(0).cast(cents)))
    place = F.row_number().over(order.orderBy(F.col("rest").desc(), F.col("line_id").asc()))
    left = (F.col("discount_total") * 100).cast(cents) - F.sum("share").over(order)
    return floored.withColumn("share", F.col("share") + F.when((F.col("all") > 0) & (place <= left), 1).otherwise(0))


def sales_cube(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and net revenue by month, category and country, with every subtotal.

    Lines are first summed by order and category, so each order enters the cube once per category
    that it holds, and one of its lines (``head``) counts it where categories are totalled. Only
    the ids of orders that differ in month or country under one id are compared in the cube."""
    sold = orders.where(counts_as_sale()).select(
        "order_id", "discount_total", utc_month(F.col("created_at")).alias("month"), normalise_code(F.col("ship_country_code")).alias("country"))
    known = products.select("product_id", "category_id")
    order, placed = Window.partitionBy("order_id"), F.struct("month", "country")
    shared = line_discounts(sold, lines).select(
        "order_id", "month", "country", "product_id", "quantity", (F.col("gross") - F.col("share")).alias("net"),
        (F.row_number().over(order.orderBy(F.col("rest").desc(), F.col("line_id").asc())) == 1).alias("head"),
        (F.min(placed).over(order) == F.max(placed).over(order)).alias("alike"))
    by_order = shared.join(known, "product_id", "left").groupBy("order_id", *DIMENSIONS).agg(
        F.sum("quantity").alias("units"), F.sum("net").alias("net"), F.max("head").alias("head"), F.min("alike").alias("alike"))
    cube = by_order.cube(*DIMENSIONS).agg(
        *[F.grouping(d).alias(f"over_{d}") for d in DIMENSIONS], F.count_if("alike").alias("in_category"),
        F.count_if(F.col("alike") & F.col("head")).alias("in_all"), F.count_distinct(F.when(~F.col("alike"), F.col("order_id"))).alias("unlike"),
        F.sum("units").cast("bigint").alias("units"), (F.sum("net") / 100).cast(MONEY).alias("net_revenue"))
    over = F.concat_ws(",", *[F.when(F.col(f"over_{d}") == 1, d) for d in DIMENSIONS])
    orders = F.when(F.col("over_category_id") == 1, F.col("in_all")).otherwise(F.col("in_category")) + F.col("unlike")
    return cube.withColumn("orders", orders).where("orders > 0").select(*DIMENSIONS, over.alias("total_over"), "orders", "units", "net_revenue")


SALES_CUBE_SQL = f"""
WITH l AS (
    SELECT l.line_id, l.order_id, l.quantity, CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
           p.category_id, upper({trim_sql('o.ship_country_code')}) AS country,
           CAST(l.unit_price * 100 AS HUGEINT) * l.quantity AS gross, CAST(o.discount_total * 100 AS HUGEINT) AS discount
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
    WHERE o.payment_status_id IN (1, 3, 4) AND o.order_status_id <> 4
), t AS (SELECT *, CAST(SUM(gross) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM l
), f AS (
    SELECT *, CASE WHEN total > 0 THEN gross * discount // total ELSE 0 END AS share,
           CASE WHEN total > 0 THEN gross * discount % total END AS rest FROM t
), n AS (
    SELECT *, gross - share - CASE WHEN total > 0 AND ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rest DESC, line_id)
              <= discount - SUM(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS net FROM f
)
SELECT month, category_id, country,
       concat_ws(',', CASE GROUPING(month) WHEN 1 THEN 'month' END, CASE GROUPING(category_id) WHEN 1 THEN 'category_id' END,
                 CASE GROUPING(country) WHEN 1 THEN 'country' END) AS total_over,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(CAST(SUM(net) AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS net_revenue
FROM n GROUP BY CUBE (month, category_id, country) HAVING COUNT(*) > 0
"""


def missed_discounts(orders: DataFrame, discount_codes: DataFrame) -> DataFrame:
    """Orders placed without a code although one was valid, and the greatest saving missed.

    A code's window is spread over the UTC days that it touches, so orders meet only codes of
    their day in an equality join; the exact times are checked after it. A limited code was used
    up when the last allowed redemption was placed, which becomes the end of its window."""
    last_use = enforce_usage_limits(orders, discount_codes).where("use_number = usage_limit").select(
        "code_id", F.col("created_at").alias("used_up_at"))
    offered = discount_codes.where((F.col("starts_at") < F.col("ends_at")) & (F.col("usage_limit").isNull() | (F.col("usage_limit") > 0))).join(
        last_use, "code_id", "left")
    days = offered.select(
        "code_id", "discount_kind_id", "value", "maximum_discount", "minimum_subtotal", "starts_at", "ends_at", "used_up_at",
        F.explode(F.sequence(utc_date(F.col("starts_at")), utc_date(F.col("ends_at")))).alias("day"))
    plain = orders.where(is_blank(F.col("discount_code"))).select(
        "order_id", "subtotal", "created_at", utc_date(F.col("created_at")).alias("day"))
    valid = plain.join(days, "day").where(
        (F.col("created_at") >= F.col("starts_at")) & (F.col("created_at") < F.col("ends_at"))
        & (F.col("subtotal") >= F.col("minimum_subtotal"))
        & (F.col("used_up_at").isNull() | (F.col("created_at") <= F.col("used_up_at"))))
    return valid.withColumn("saving", rule_discount()).where("saving > 0").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("valid_codes"), F.max_by("code_id", F.struct("saving", -F.col("code_id"))).alias("best_code_id"),
        F.max("saving").alias("missed_saving"))


MISSED_DISCOUNTS_SQL = f"""
WITH r AS (
    SELECT d.code_id, o.created_at FROM shop_orders o JOIN discount_codes d ON d.normalized_code = upper({trim_sql("o.discount_code")})
), v AS (
    SELECT o.order_id, d.code_id, CAST(CASE d.discount_kind_id
               WHEN 0 THEN least(CAST(ROUND(o.subtotal * d.value * 0.01, 2) AS DECIMAL(18,2)), d.maximum_discount)
               WHEN 1 THEN least(d.value, o.subtotal) END AS DECIMAL(18,2)) AS saving
    FROM shop_orders o JOIN discount_codes d ON o.created_at >= d.starts_at AND o.created_at < d.ends_at AND o.subtotal >= d.minimum_subtotal
    WHERE (o.discount_code IS NULL OR {trim_sql("o.discount_code")} = '')
      AND (d.usage_limit IS NULL OR d.usage_limit > (SELECT COUNT(*) FROM r WHERE r.code_id = d.code_id AND r.created_at < o.created_at))
)
SELECT order_id, COUNT(*) AS valid_codes, arg_max(code_id, {{'s': saving, 'c': -code_id}}) AS best_code_id, MAX(saving) AS missed_saving
FROM v WHERE saving > 0 GROUP BY order_id
"""
