"""Runnable allocation and checkout-batch jobs; tables they change are written below
``out`` (default :func:`storelens.session.output_root`) and rewritten identically on rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import allocation as A
from storelens.operators import placing as P
from storelens.session import materialize, output_root, write_table
from storelens.sources.tables import Store


def allocate_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted flag per candidate cart in arrival order; writes products with stock taken
    and versions raised."""
    s = Store(spark, root)
    decisions, demand = A.allocate_stock(s.carts, s.products)
    decisions = materialize(decisions, "allocate_stock")
    write_table(A.apply_allocation(s.products, decisions, demand),
                f"{out or output_root(spark) + '/allocate_stock'}/products")
    return decisions


def allocate_stock_with_code_limits(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.allocate_stock_with_code_limits(s.carts, s.products, s.discount_codes, s.shop_orders)


def checkout_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Place every winning submitted cart as an order. Writes the changed tables and, as
    ``outcomes``, what became of each submitted cart; returns the new orders with their carts."""
    s = Store(spark, root)
    target = out or f"{output_root(spark)}/checkout_batch"
    placed = materialize(P.place_orders(s.carts, s.checkout_forms, s.products, s.discount_codes, s.shop_orders), "placed_orders")
    tables = {
        "outcomes": placed.select("cart_id", "outcome", "order_id"),
        "shop_orders": s.shop_orders.unionByName(P.new_orders(placed, s.shop_orders)),
        "order_lines": s.order_lines.unionByName(P.new_lines(placed, s.carts, s.products, s.order_lines)),
        "status_history": s.status_history.unionByName(P.new_history(placed, s.status_history)),
        "payment_attempts": s.payment_attempts.unionByName(P.new_attempts(placed, s.payment_attempts)),
        "discount_redemptions": P.redemptions(placed),
        "carts": P.open_carts(placed, s.carts),
        "products": P.stock_left(placed, s.carts, s.products),
    }
    for name, df in tables.items():
        write_table(df, f"{target}/{name}")
    return placed.where("outcome = 'PLACED'").select(
        "order_id", "order_number", "cart_id", "customer_id", "checkout_token", "subtotal", "discount_total",
        "shipping_total", "total", "discount_code", "created_at",
    ).orderBy(F.col("order_id"))
