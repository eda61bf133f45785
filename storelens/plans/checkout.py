"""Runnable cart, discount and checkout-rule jobs: each takes a session and the extracts folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import pricing as P
from storelens.sources.tables import Store


def cart_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return P.cart_summary(s.carts, s.products, s.discount_codes, s.shop_orders)


def evaluate_discounts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return P.evaluate_discounts(s.carts, s.discount_codes, s.products, s.shop_orders)


def price_carts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return P.price_carts(s.carts, s.products, s.discount_codes, s.shop_orders)


def ship_country_supported(spark: SparkSession, root: str) -> DataFrame:
    return P.ship_country_supported(Store(spark, root).carts)


def shipping_and_total(spark: SparkSession, root: str) -> DataFrame:
    return P.shipping_and_total(Store(spark, root).shop_orders)


def checkout_keys(spark: SparkSession, root: str) -> DataFrame:
    return P.checkout_keys(Store(spark, root).carts)


def dedupe_checkouts(spark: SparkSession, root: str) -> DataFrame:
    return P.dedupe_checkouts(Store(spark, root).carts)


def mask_emails(spark: SparkSession, root: str) -> DataFrame:
    return P.mask_emails(Store(spark, root).shoppers)


def enforce_usage_limits(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return P.enforce_usage_limits(s.shop_orders, s.discount_codes)


def discount_amounts_seed_rule(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return P.discount_amounts_seed_rule(s.shop_orders, s.discount_codes)
