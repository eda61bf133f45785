"""Nightly reporting snapshot: compute the main reports once and publish them as tables.

The order summary is computed once and stored; the lifetime-value and daily reports read
the stored copy instead of recomputing it. Each report is written to its own version
folder named by the run; a manifest row per report is appended last, and readers take each
report's newest manifest entry, so a reader sees the old snapshot or the new one, never a
half-written one. Every run has folders of its own, so it never touches what readers of an
earlier snapshot are reading.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import reports as R
from storelens.session import output_root, write_table
from storelens.sources.tables import Store

REPORTS = ["order_summary", "failed_payments", "order_timeline", "returns_and_refunds", "customer_lifetime_value",
           "product_sales_performance", "daily_sales", "customer_payment_methods"]


def new_run_id(as_of: dt.date) -> str:
    return f"{as_of.isoformat()}-{uuid.uuid4().hex[:16]}"


def publish_reporting_snapshot(spark: SparkSession, root: str, as_of: dt.date = R.DEFAULT_AS_OF,
                               out: str | None = None) -> DataFrame:
    target = out or f"{output_root(spark)}/reporting"
    run = new_run_id(as_of)
    s = Store(spark, root)

    def path(report: str) -> str:
        return f"{target}/{report}/run={run}"

    write_table(R.order_summary(s.shop_orders, s.order_lines, s.payment_attempts, s.shoppers), path("order_summary"))
    summary = spark.read.parquet(path("order_summary"))
    others = {
        "failed_payments": R.failed_payments(s.payment_attempts, s.shop_orders, s.payment_methods),
        "order_timeline": R.order_timeline(s.status_history, s.shop_orders, s.shoppers),
        "returns_and_refunds": R.returns_and_refunds(s.order_returns, s.shop_orders, s.order_lines, s.payment_attempts),
        "customer_lifetime_value": R.customer_lifetime_value(s.shoppers, summary),
        "product_sales_performance": R.product_sales_performance(s.products, s.categories, s.order_lines,
                                                                 s.shop_orders, s.order_returns),
        "daily_sales": R.daily_sales(summary),
        "customer_payment_methods": R.customer_payment_methods(s.payment_methods, s.shoppers, as_of),
    }
    for name, df in others.items():
        write_table(df, path(name))
    counts = [(name, spark.read.parquet(path(name)).count()) for name in REPORTS]
    manifest = spark.createDataFrame(
        [(name, run, n, dt.datetime.now(dt.timezone.utc)) for name, n in counts],
        "report string, run string, rows_written bigint, published_at timestamp",
    )
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{target}/_manifest/run={run}")
    return spark.createDataFrame(counts, "report string, rows_written bigint")


def read_published(spark: SparkSession, report: str, out: str | None = None) -> DataFrame:
    """The current snapshot of one report: the run of its newest manifest entry."""
    target = out or f"{output_root(spark)}/reporting"
    manifest = spark.read.parquet(f"{target}/_manifest").where(F.col("report") == report)
    newest = manifest.orderBy(F.col("published_at").desc()).select("run").first()
    if newest is None:
        raise FileNotFoundError(f"no published snapshot of {report}")
    return spark.read.parquet(f"{target}/{report}/run={newest['run']}")
