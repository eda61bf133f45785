"""Plan shapes the jobs rely on at scale, checked on the physical plan (nothing runs)."""

import re

import pytest

from storelens.plans import quality, reports


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for large tables: no size-based broadcast, no runtime re-planning."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_summary_shuffles_only_on_join_keys(no_broadcast, root):
    plan = _plan(reports.order_summary(no_broadcast, root))
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert keys and set(keys) <= {"order_id", "customer_id"}
    # orders, lines, attempts and the order-number branch each shuffle on order_id once;
    # only the two-column name lookup shuffles on customer_id.
    assert keys.count("order_id") == 4 and keys.count("customer_id") == 2
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_are_pruned_and_filtered(no_broadcast, root):
    plan = _plan(reports.order_summary(no_broadcast, root))
    orders_scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line]
    assert all("confirmation_token" not in line and "checkout_token" not in line for line in orders_scan)
    assert any("PushedFilters: [IsNotNull(order_status_id)" in line for line in orders_scan)
    attempts_scan = [line for line in plan.splitlines() if "payment_attempts.parquet" in line]
    assert attempts_scan and all("gateway_reference" not in line for line in attempts_scan)


def test_refund_arrays_are_reduced_before_the_shuffle(no_broadcast, root):
    lines = _plan(reports.order_summary(no_broadcast, root)).splitlines()
    at = [i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    assert len(at) == 1
    below = lines[at[0] + 1]
    assert "Project" in below and "AS refunded" in below


def test_failed_payments_filter_attempts_in_the_scan(no_broadcast, root):
    plan = _plan(reports.failed_payments(no_broadcast, root))
    attempts_scan = [line for line in plan.splitlines() if "payment_attempts.parquet" in line]
    assert attempts_scan and all("status_id" in line.split("PushedFilters")[1] for line in attempts_scan)
    assert all("refunds" not in line for line in attempts_scan)


def test_unique_keys_are_grouped_by_rule_number(spark, root):
    grouped, below = _plan(quality.dq_unique_keys(spark, root)).split("Exchange", 1)
    names = ["shop_orders.order_id", "order_lines.line_id", "payment_attempts.attempt_id"]
    assert "HashAggregate(keys=[rule" in grouped and not [n for n in names if n in below]


def test_unique_keys_drop_repeated_rows_before_they_are_taken_apart(spark, root):
    lines = _plan(quality.dq_unique_keys(spark, root)).splitlines()
    assert len([x for x in lines if "FileScan" in x and "payment_attempts" in x]) == 1
    shuffles = [x for x in lines if "hashpartitioning" in x]
    assert shuffles and not [x for x in shuffles if "key_value" in x and "__row" in x]
