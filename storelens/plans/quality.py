"""Runnable data-quality jobs over one extracts folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import quality as Q
from storelens.sources.tables import STORE_TABLES, Store


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    s = Store(spark, root)
    return {name: s.table(name) for name in STORE_TABLES}


def dq_row_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_row_checks(_tables(spark, root))


def dq_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_unique_keys(_tables(spark, root))


def dq_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_foreign_keys(_tables(spark, root))


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_not_null(_tables(spark, root))


def dq_lengths(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_lengths(_tables(spark, root))


def check_model_ranges(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_model_ranges(_tables(spark, root))


def dq_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_violation_summary(_tables(spark, root))


def dq_failed_without_decline(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_failed_without_decline(s.shop_orders, s.payment_attempts)


def dq_failed_without_history(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_failed_without_history(s.shop_orders, s.status_history)


def dq_paid_without_capture(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_paid_without_capture(s.shop_orders, s.payment_attempts)


def dq_subtotal_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_subtotal_mismatch(s.shop_orders, s.order_lines)


def dq_status_vs_latest_history(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_status_vs_latest_history(s.shop_orders, s.status_history)


def dq_over_refunded(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_over_refunded(Store(spark, root).payment_attempts)


def dq_over_returned(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_over_returned(s.order_lines, s.order_returns)


def dq_detail_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_detail_cardinality(Store(spark, root).payment_methods)


def dq_code_overused(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_code_overused(s.discount_codes, s.shop_orders)


def volume_and_ratio_checks(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.volume_and_ratio_checks(s.shoppers, s.shop_orders, s.payment_attempts, s.payment_methods, s.order_returns)


def check_required_checkout_fields(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_required_checkout_fields(Store(spark, root).shop_orders)


def dq_payment_details(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_payment_details(s.payment_methods, s.payment_attempts)


def dq_admin_forms(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return Q.dq_admin_forms(s.products, s.categories, s.discount_codes)
