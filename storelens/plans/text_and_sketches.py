"""Runnable text-scan and approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import approx as X
from storelens.operators import text_scan as T
from storelens.sources.tables import Store


def scan_text_patterns(spark: SparkSession, root: str, allow: list[str] | None = None) -> DataFrame:
    return T.scan_text_patterns(Store(spark, root).documents, allow)


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return X.approx_product_reach(s.order_lines, s.shop_orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_order_value_quantiles(Store(spark, root).shop_orders)


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_daily_buyers(Store(spark, root).shop_orders)
