"""Report jobs against DuckDB over the same extracts."""

import pytest

from storelens.operators import reports as R
from storelens.plans import reports as jobs
from tests.oracle import assert_same

CASES = [
    ("order_summary", jobs.order_summary, R.ORDER_SUMMARY_SQL),
    ("failed_payments", jobs.failed_payments, R.FAILED_PAYMENTS_SQL),
    ("decline_breakdown", jobs.decline_breakdown, R.DECLINE_BREAKDOWN_SQL),
    ("order_timeline", jobs.order_timeline, R.ORDER_TIMELINE_SQL),
    ("returns_and_refunds", jobs.returns_and_refunds, R.RETURNS_AND_REFUNDS_SQL),
    ("customer_lifetime_value", jobs.customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE_SQL),
    ("top_customers_by_orders", jobs.top_customers_by_orders, R.TOP_CUSTOMERS_BY_ORDERS_SQL),
    ("product_sales_performance", jobs.product_sales_performance, R.PRODUCT_SALES_PERFORMANCE_SQL),
    ("daily_sales", jobs.daily_sales, R.DAILY_SALES_SQL),
    ("recent_daily_sales", jobs.recent_daily_sales, R.RECENT_DAILY_SALES_SQL),
    ("customer_payment_methods", jobs.customer_payment_methods, R.customer_payment_methods_sql()),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, root, con, name, job, sql):
    assert_same(job(spark, root), con, sql, name)


def test_order_story_oldest_first(spark, root, con):
    number = jobs.busiest_order_number(spark, root)
    df = jobs.order_story(spark, root, number.lower() + "  ")
    assert_same(df, con, R.order_story_sql(number), "order_story")
    seqs = [r.seq for r in df.orderBy("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1)) and seqs


def test_order_story_unknown_number_is_empty(spark, root):
    assert jobs.order_story(spark, root, "NO-SUCH-ORDER").count() == 0


def test_added_payment_reports(spark, root, con):
    from storelens.operators import insights

    assert_same(jobs.refund_breakdown(spark, root), con, insights.REFUND_BREAKDOWN_SQL, "refund_breakdown")
    assert_same(jobs.payment_method_mix(spark, root), con, insights.PAYMENT_METHOD_MIX_SQL, "payment_method_mix")


def test_date_bounded_daily_sales(spark, root):
    import datetime as dt

    from pyspark.sql import functions as F

    from tests.oracle import rows_of_spark

    since, until = dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)
    bounded = jobs.daily_sales(spark, root, since=since, until=until)
    full = jobs.daily_sales(spark, root).where(
        (F.col("sales_date") >= F.lit(since.date())) & (F.col("sales_date") < F.lit(until.date())))
    assert rows_of_spark(bounded) == rows_of_spark(full) and bounded.count() > 0
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan
