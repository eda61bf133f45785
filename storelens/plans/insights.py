"""Runnable analyses of customers, demand, fulfilment and accounts over one extract folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import accounts, assortment, customers, demand, fulfilment
from storelens.sources.tables import Store


def bought_together(spark: SparkSession, root: str, k: int = assortment.SUGGESTIONS) -> DataFrame:
    s = Store(spark, root)
    return assortment.bought_together(s.order_lines, s.shop_orders, s.products, s.categories, k)


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.order_backlog(Store(spark, root).status_history)


def fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return fulfilment.fulfilment_times(s.shop_orders, s.status_history)


def forecast_demand(spark: SparkSession, root: str, as_of: dt.date = demand.FORECAST_AS_OF) -> DataFrame:
    s = Store(spark, root)
    return demand.forecast_demand(s.products, s.shop_orders, s.order_lines, as_of)


def missed_discounts(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return accounts.missed_discounts(s.shop_orders, s.discount_codes)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return accounts.sales_cube(s.shop_orders, s.order_lines, s.products)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(Store(spark, root).shop_orders)


def link_customers(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return customers.link_customers(s.shoppers, s.shop_orders)


def predict_repeat_orders(spark: SparkSession, root: str, as_of: dt.date = customers.REPEAT_AS_OF) -> DataFrame:
    return customers.predict_repeat_orders(Store(spark, root).shop_orders, as_of)


def export_shopper_data(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return customers.export_shopper_data(s.removal_requests, s.shoppers, s.shop_orders, s.order_lines, s.order_returns,
                                         s.payment_methods, s.carts)
