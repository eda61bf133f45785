"""Runnable order-lifecycle jobs. Jobs whose purpose is to change a table also write the
new table below :func:`storelens.session.output_root`; rerunning rewrites the same content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import lifecycle as L
from storelens.session import materialize, output_root, write_table
from storelens.sources.tables import Store


def next_statuses(spark: SparkSession, root: str) -> DataFrame:
    return L.next_statuses(Store(spark, root).shop_orders)


def return_proration(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return L.return_proration(s.order_returns, s.order_lines, s.shop_orders)


def rollup_refunds_to_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payment status from succeeded refunds; writes shop_orders with the new status."""
    s = Store(spark, root)
    result = L.rollup_refunds_to_orders(s.shop_orders, s.payment_attempts)
    target = out or f"{output_root(spark)}/rollup_refunds_to_orders/shop_orders"
    write_table(L.merge_status(s.shop_orders, result, "payment_status_id", "new_payment_status_id"), target)
    return result


def sync_order_status_from_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders whose status differs from their latest history row; writes shop_orders with
    those statuses merged in by order id (other columns untouched)."""
    s = Store(spark, root)
    changes = L.sync_order_status_from_history(s.shop_orders, s.status_history)
    target = out or f"{output_root(spark)}/sync_order_status_from_history/shop_orders"
    write_table(L.merge_status(s.shop_orders, changes, "order_status_id", "new_status_id"), target)
    return changes


def apply_status_changes(spark: SparkSession, root: str, out: str | None = None,
                         processed: DataFrame | None = None) -> DataFrame:
    """Apply admin requests in arrival order and return one result row per request.

    Writes, below ``out``: shop_orders with each order's final status, status_history with
    one appended audit row per applied request, and processed_requests (request id and
    result). Results are a pure function of the inputs and every table is overwritten at a
    fixed path, so a rerun after a stop rewrites identical tables. A run over orders that an
    earlier run has written gets that run's ``processed`` requests (kept elsewhere than ``out``),
    which are passed over and written on, so no request applies twice, however many runs follow.
    """
    s = Store(spark, root)
    requests = s.status_requests
    if processed is not None:
        requests = requests.join(processed.select("request_id").distinct(), "request_id", "left_anti")
    target = out or f"{output_root(spark)}/apply_status_changes"
    results = materialize(L.apply_status_changes(s.shop_orders, requests), "status_changes")
    write_table(L.merge_status(s.shop_orders, L.final_statuses(requests, results), "order_status_id", "final_status"),
                f"{target}/shop_orders")
    added = L.numbered_history(s.status_history, L.applied_history_rows(requests, results))
    write_table(s.status_history.unionByName(added), f"{target}/status_history")
    done = results.select("request_id", "order_id", "result")
    if processed is not None:
        done = processed.select(*done.columns).unionByName(done)
    write_table(done, f"{target}/processed_requests")
    return results
