"""Runnable storefront and admin-screen jobs: each takes a session and the extracts folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import admin as A
from storelens.operators import catalog as C
from storelens.sources.tables import Store


def catalog_search(spark: SparkSession, root: str, **params) -> DataFrame:
    s = Store(spark, root)
    return C.catalog_search(s.products, s.categories, **params)


def first_storefront_slug(spark: SparkSession, root: str) -> str:
    """Slug of the storefront product with the smallest id (a parameter value taken from the data)."""
    s = Store(spark, root)
    row = C.storefront_products(s.products, s.categories).orderBy("product_id").select("slug").first()
    return row[0] if row else ""


def product_by_slug(spark: SparkSession, root: str, slug: str | None = None) -> DataFrame:
    s = Store(spark, root)
    if slug is None:
        slug = first_storefront_slug(spark, root)
    return C.product_by_slug(s.products, s.categories, slug)


def featured_products(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    s = Store(spark, root)
    return C.featured_products(s.products, s.categories, k)


def normalise_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.normalise_catalog_rows(Store(spark, root).products)


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return A.low_stock_products(Store(spark, root).products)


def admin_kpis(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.admin_kpis(s.categories, s.products, s.shoppers, s.shop_orders)


def deploy_summary_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.deploy_summary_counts(s.shoppers, s.shop_orders, s.payment_attempts)


def discount_usage(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.discount_usage(s.discount_codes, s.shop_orders)


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.category_product_counts(s.categories, s.products)


def category_cards(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.category_cards(s.categories, s.products)


def customer_order_history(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    s = Store(spark, root)
    return A.customer_order_history(s.shop_orders, s.order_lines, customer_id)


def order_detail_nested(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return A.order_detail_nested(s.shop_orders, s.order_lines)


def order_search(spark: SparkSession, root: str, search: str | None = None, status: int | None = None) -> DataFrame:
    s = Store(spark, root)
    return A.order_search(s.shop_orders, s.order_lines, search, status)


def product_admin_search(spark: SparkSession, root: str, search: str | None = None) -> DataFrame:
    s = Store(spark, root)
    return A.product_admin_search(s.products, s.categories, search)
