"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import codes

SUGGESTIONS = 10


def counts_as_sale(payment_status: str = "payment_status_id", order_status: str = "order_status_id") -> Column:
    """Orders that were paid, also when refunded later, and not cancelled."""
    return F.col(payment_status).isin(*codes.PAID_PAYMENT_STATUSES) & (F.col(order_status) != 4)


def bought_together(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame,
                    k: int = SUGGESTIONS) -> DataFrame:
    """For each product, the ``k`` products found most often in the same sales; ties go to the
    lower id. Suggestions are active products of active categories.

    An order's distinct products become one list, and pairs are counted as they leave it, so
    the best seller's pairs are summed where they arise and only sums are shuffled. The ranking
    drops all but ``k`` rows a product before its shuffle, too."""
    sold = orders.where(counts_as_sale()).select("order_id")
    baskets = (lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
               .join(sold, "order_id", "left_semi").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket")))
    firsts = baskets.where(F.size("basket") > 1).select("basket", F.posexplode("basket").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = counted.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("suggested_product_id"), "orders_together"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("suggested_product_id"), "orders_together"))).alias("p")).select("p.*")
    shown = products.where("is_active").join(categories.where("is_active"), "category_id", "left_semi")
    offered = both.join(shown.select(F.col("product_id").alias("suggested_product_id")), "suggested_product_id", "left_semi").join(
        products.select("product_id"), "product_id", "left_semi")
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), F.col("suggested_product_id").asc())
    return offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "product_id", "rank", "suggested_product_id", "orders_together")


BOUGHT_TOGETHER_SQL = """
WITH l AS (
    SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
    WHERE l.product_id IS NOT NULL AND o.payment_status_id IN (1, 3, 4) AND o.order_status_id <> 4
), c AS (
    SELECT a.product_id, b.product_id AS suggested_product_id, COUNT(*) AS orders_together
    FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    JOIN products s ON s.product_id = b.product_id AND s.is_active
    JOIN categories g ON g.category_id = s.category_id AND g.is_active
    WHERE a.product_id IN (SELECT product_id FROM products) GROUP BY ALL
)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, suggested_product_id) AS INTEGER) AS rank,
       suggested_product_id, orders_together
FROM c QUALIFY rank <= 10
"""
