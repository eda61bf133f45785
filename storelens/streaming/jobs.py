"""Structured Streaming forms of the incremental jobs.

Sources are Parquet files arriving in a folder, read with the declared schema. Every job
runs with an ``availableNow`` trigger: it processes what has arrived, stops, and resumes
from its checkpoint on the next run, so a stop never loses or repeats rows. Checkpoints and
sinks live below :func:`storelens.session.output_root`, at a path derived from the source,
so a rerun over the same source resumes instead of starting over.

Sinks: append-only results use the file sink (exactly-once through its commit log).
Results that change (running counts, per-order figures) are upserted with ``foreachBatch``
into a bucketed table, which rewrites only the buckets that a batch touches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import codes
from storelens.functions.columns import money, utc_date
from storelens.operators.lifecycle import apply_status_changes
from storelens.operators.pricing import checkout_key
from storelens.operators.reports import succeeded_refund_total, summary_columns
from storelens.session import discard, materialize, output_root, write_table
from storelens.sources.bucketed import BucketedTable
from storelens.sources.tables import DDL, Store


# ---------------------------------------------------------------------------------------
# Sources, locations and sinks
# ---------------------------------------------------------------------------------------

def source_path(root: str, name: str) -> str:
    """Stream source for table ``name`` below ``root``: the ``<name>.parquet`` file or folder,
    written as a one-name glob (a streaming file source takes a folder or a glob)."""
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def table_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


# Version of each stream's logic and state layout. A checkpoint only resumes the same
# logic, so a change to a stream's operators gets a new version and a fresh location.
STREAM_VERSIONS = {
    "dedupe_checkouts": 2, "daily_sales": 2, "decline_counts": 2, "status_changes": 2,
    "order_summary_upsert": 2, "abandoned_carts": 1,
}


def job_location(spark: SparkSession, job: str, *sources: str) -> str:
    """Checkpoint and sink folder of a stream: per job, logic version and source."""
    digest = hashlib.sha1("|".join(sources).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{job}/v{STREAM_VERSIONS[job]}/{digest}"


def run_available(writer) -> None:
    """Start a stream that processes everything available, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def upserted(stream: DataFrame, where: str, keys: list[str], buckets: int) -> DataFrame:
    """Merge what a stream changes into a table at ``where``, batch by batch, and return the table.
    A batch that is replayed after a stop is applied once."""
    table = BucketedTable(stream.sparkSession, f"{where}/sink", stream.schema, keys, buckets)
    run_available(stream.writeStream.outputMode("update").option("checkpointLocation", f"{where}/checkpoint")
                  .foreachBatch(table.upsert))
    return table.read()


# ---------------------------------------------------------------------------------------
# Checkout keys, emitted once
# ---------------------------------------------------------------------------------------

def dedupe_checkouts_stream(carts: DataFrame) -> DataFrame:
    """Each checkout key once, at its first arrival, however late it comes. A placed checkout
    stays known for good, so the state holds every key (32 bytes each, in the state store)."""
    cart_hex, key = checkout_key(F.col("cart_id"), F.col("checkout_token"))
    keyed = carts.where(F.col("checkout_token").isNotNull()).select(
        key.alias("checkout_key"), "cart_id", "checkout_token", F.col("submitted_at").alias("first_submitted_at")
    )
    return keyed.dropDuplicates(["checkout_key"])


def stream_dedupe_checkouts(spark: SparkSession, root: str, path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    src = path or source_path(root, "carts")
    where = job_location(spark, "dedupe_checkouts", src)
    out = dedupe_checkouts_stream(table_stream(spark, "carts", src, max_files_per_trigger))
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{where}/sink").option("checkpointLocation", f"{where}/checkpoint"))
    return spark.read.schema("checkout_key string, cart_id string, checkout_token string, first_submitted_at timestamp") \
        .parquet(f"{where}/sink")


# ---------------------------------------------------------------------------------------
# Daily sales with late rows
# ---------------------------------------------------------------------------------------

def daily_sales_stream(orders: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Per UTC day: counts and paid total; rows later than ``lateness`` behind the newest
    order seen may be dropped, a day's row is final once the watermark passes it."""
    paid = F.col("payment_status_id").isin(*codes.PAID_PAYMENT_STATUSES)
    return (
        orders.withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "1 day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders_placed"),
            F.sum(paid.cast("long")).alias("paid_orders"),
            F.sum((F.col("payment_status_id") == 2).cast("long")).alias("failed_orders"),
            F.sum((F.col("order_status_id") == 4).cast("long")).alias("cancelled_orders"),
            F.sum(F.when(paid, F.col("total"))).alias("paid_total"),
        )
        .select(utc_date(F.col("day.start")).alias("sales_date"), "orders_placed", "paid_orders", "failed_orders",
                "cancelled_orders", money(F.coalesce(F.col("paid_total"), F.lit(0))).alias("paid_total"))
    )


def stream_daily_sales(spark: SparkSession, root: str, path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    src = path or source_path(root, "shop_orders")
    where = job_location(spark, "daily_sales", src)
    out = daily_sales_stream(table_stream(spark, "shop_orders", src, max_files_per_trigger))
    return upserted(out, where, ["sales_date"], buckets=4)


DAILY_SALES_BATCH_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS sales_date, COUNT(*) AS orders_placed,
       CAST(SUM(CASE WHEN payment_status_id IN (1, 3, 4) THEN 1 ELSE 0 END) AS BIGINT) AS paid_orders,
       CAST(SUM(CASE WHEN payment_status_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS failed_orders,
       CAST(SUM(CASE WHEN order_status_id = 4 THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders,
       CAST(COALESCE(SUM(CASE WHEN payment_status_id IN (1, 3, 4) THEN total END), 0) AS DECIMAL(18,2)) AS paid_total
FROM shop_orders GROUP BY 1
"""


# ---------------------------------------------------------------------------------------
# Running decline counts
# ---------------------------------------------------------------------------------------

def decline_counts_stream(attempts: DataFrame) -> DataFrame:
    """Failed attempts per decline reason (null reason its own row), each attempt once.
    The dedupe state holds one key per failed attempt."""
    failed = attempts.where(F.col("status_id").isin(*codes.ATTEMPT_FAILURES)).dropDuplicates(["attempt_id"])
    return failed.groupBy("decline_reason_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum(F.col("decline_reason_id").isin(*codes.RETRYABLE_DECLINES).cast("long")).alias("retryable_failures"),
    ).select("decline_reason_id", "failures",
             F.coalesce(F.col("retryable_failures"), F.lit(0)).cast("bigint").alias("retryable_failures"))


def stream_decline_counts(spark: SparkSession, root: str, path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    src = path or source_path(root, "payment_attempts")
    where = job_location(spark, "decline_counts", src)
    out = decline_counts_stream(table_stream(spark, "payment_attempts", src, max_files_per_trigger))
    return upserted(out, where, ["decline_reason_id"], buckets=1)


DECLINE_COUNTS_BATCH_SQL = """
SELECT decline_reason_id, COUNT(*) AS failures,
       CAST(SUM(CASE WHEN decline_reason_id IN (1, 3, 5, 6, 8) THEN 1 ELSE 0 END) AS BIGINT) AS retryable_failures
FROM (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts) WHERE status_id IN (2, 3) GROUP BY 1
"""


# ---------------------------------------------------------------------------------------
# Status changes with each order's status as state
# ---------------------------------------------------------------------------------------

STATUS_STATE = "order_id bigint, status smallint, exists boolean"
STATUS_DETAILS = ("requested_at", "expected_status_id", "new_status_id", "reason_id", "requested_by", "note")


def status_changes_stream(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Requests with their order's stored status, which holds until the order has a state."""
    start = orders.select("order_id", F.col("order_status_id").cast("smallint").alias("start_status"),
                          F.lit(True).alias("order_exists"))
    return requests.join(start, "order_id", "left")


def fold_requests(arrived: DataFrame, state: DataFrame) -> DataFrame:
    """Results of one micro-batch's requests, each order's applied in (requested_at, request_id)
    order from the status in ``state``, or from its stored status at its first request."""
    stored = arrived.groupBy("order_id").agg(F.first("start_status").alias("stored"), F.first("order_exists").alias("known"))
    seen = F.col("exists").isNotNull()
    current = stored.join(state, "order_id", "left").where(F.when(seen, F.col("exists")).otherwise(F.col("known"))).select(
        "order_id", F.when(seen, F.col("status")).otherwise(F.col("stored")).alias("order_status_id"))
    results = apply_status_changes(current, arrived.where("order_id IS NOT NULL"), carried=STATUS_DETAILS)
    # A request that names no order finds none.
    allowed = codes.is_allowed_move(F.col("expected_status_id"), F.col("new_status_id"))
    nothing = F.lit(None).cast("smallint")
    return results.unionByName(arrived.where("order_id IS NULL").select(
        "request_id", "order_id", F.when(allowed, 1).otherwise(3).alias("result"), nothing.alias("status_before"),
        nothing.alias("status_after"), *STATUS_DETAILS))


def _write_status_batch(df: DataFrame, batch_id: int, where: str) -> None:
    """Write a micro-batch's results and audit rows, then the statuses that the next one starts
    from. A replayed batch starts from the same statuses as before."""
    spark = df.sparkSession
    table = BucketedTable(spark, f"{where}/state", STATUS_STATE, ["order_id"])
    arrived = materialize(df, "arrived_requests")
    results = materialize(fold_requests(arrived, table.read(before=batch_id)), "status_results")
    results.select("request_id", "order_id", "result", "status_before", "status_after").write.mode("overwrite") \
        .parquet(f"{where}/results/batch={batch_id}")
    results.where(F.col("result") == 0).select(
        "request_id", "order_id", F.col("expected_status_id").alias("from_status_id"),
        F.col("new_status_id").alias("to_status_id"), "reason_id", F.col("requested_by").alias("changed_by"),
        F.col("requested_at").alias("changed_at"), "note",
    ).write.mode("overwrite").parquet(f"{where}/history/batch={batch_id}")
    last = results.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.max_by("status_after", F.struct("requested_at", "request_id")).alias("status"))
    known = arrived.groupBy("order_id").agg(F.first("order_exists").alias("known"))
    before = table.read(before=batch_id).select("order_id", "exists")
    table.upsert(last.join(known, "order_id").join(before, "order_id", "left").select(
        "order_id", "status", F.coalesce("exists", "known", F.lit(False)).alias("exists")), batch_id)
    discard(arrived, results)


def stream_status_changes(spark: SparkSession, root: str, path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests applied as they arrive; writes per-batch results and audit rows, both
    replaced as a whole if a batch is replayed."""
    src = path or source_path(root, "status_requests")
    where = job_location(spark, "status_changes", src, root)
    orders = spark.read.schema(DDL["shop_orders"]).parquet(f"{root.rstrip('/')}/shop_orders.parquet")
    out = status_changes_stream(table_stream(spark, "status_requests", src, max_files_per_trigger), orders)
    run_available(out.writeStream.outputMode("append").option("checkpointLocation", f"{where}/checkpoint")
                  .foreachBatch(lambda df, b: _write_status_batch(df, b, where)))
    schema = "request_id bigint, order_id bigint, result int, status_before smallint, status_after smallint, batch int"
    return spark.read.schema(schema).parquet(f"{where}/results").drop("batch")


# ---------------------------------------------------------------------------------------
# Order summary kept current
# ---------------------------------------------------------------------------------------

def order_summary_changes(orders: DataFrame, lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per order, what the three streams have brought so far: the order row (null before it
    arrives), line and unit counts, and captured, attempted, failed and refunded payments."""
    figures = {"line_count": "bigint", "unit_count": "bigint", "attempt_count": "bigint", "captured": "decimal(18,2)",
               "failed_count": "bigint", "refunded": "decimal(18,2)"}
    order_row = F.struct(*[F.col(c) for c in orders.columns])

    def brought(rows: DataFrame, row: Column | None = None, **values: Column) -> DataFrame:
        filled = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in figures.items()]
        row = F.lit(None).cast(T.StructType(orders.schema.fields)) if row is None else row
        return rows.select("order_id", row.alias("row"), *filled)

    arrived = brought(orders, order_row).unionByName(
        brought(lines, line_count=F.lit(1), unit_count=F.col("quantity"))).unionByName(
        brought(attempts.dropDuplicates(["attempt_id"]), attempt_count=F.lit(1),
                captured=F.when(F.col("status_id") == codes.ATTEMPT_CAPTURED, F.col("amount")),
                failed_count=F.col("status_id").isin(*codes.ATTEMPT_FAILURES).cast("int"),
                refunded=succeeded_refund_total(F.col("refunds"))))
    return arrived.groupBy("order_id").agg(F.max("row").alias("row"), *[F.sum(name).cast(kind).alias(name) for name, kind in figures.items()])


def stream_order_summary_upsert(spark: SparkSession, root: str, paths: dict[str, str] | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the order summary as a table: each micro-batch rewrites the summaries of the orders it
    changes. An order enters once its own row has arrived, with all that came before it."""
    paths = paths or {n: source_path(root, n) for n in ("shop_orders", "order_lines", "payment_attempts")}
    where = job_location(spark, "order_summary_upsert", root, *[paths[k] for k in sorted(paths)])
    streams = {n: table_stream(spark, n, p, max_files_per_trigger) for n, p in paths.items()}
    changes = order_summary_changes(streams["shop_orders"], streams["order_lines"], streams["payment_attempts"])
    shoppers = Store(spark, root).shoppers
    known = changes.where("row.order_status_id BETWEEN 0 AND 4 AND row.payment_status_id BETWEEN 0 AND 4")
    ready = known.select("row.*", *[c for c in changes.columns if c not in ("order_id", "row")])
    names = shoppers.select(F.col("shopper_id").alias("customer_id"), F.col("display_name").alias("customer_name"))
    return upserted(ready.join(names, "customer_id", "left").select(*summary_columns()), where, ["order_id"], buckets=16)


# ---------------------------------------------------------------------------------------
# Abandoned carts
# ---------------------------------------------------------------------------------------

def cart_touches(carts: DataFrame, updates: DataFrame) -> DataFrame:
    """Per cart, its last touch by either stream and, once its row has arrived, its state."""
    seen = carts.select("cart_id", F.col("updated_at").alias("touched_at"), F.lit(True).alias("known"),
                        F.col("checkout_token").isNotNull().alias("submitted"), F.col("shopper_id").isNotNull().alias("owned"))
    asked = updates.select("cart_id", F.col("requested_at").alias("touched_at"), *[F.lit(False).alias(c) for c in ("known", "submitted", "owned")])
    return seen.unionByName(asked).groupBy("cart_id").agg(
        F.max("touched_at").alias("last_touched_at"), *[F.max(c).alias(c) for c in ("known", "submitted", "owned")])


def stream_abandoned_carts(spark: SparkSession, root: str, days: int = 30, paths: dict[str, str] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Carts never submitted and not touched in the last ``days`` days, from carts and quantity
    updates that arrive in any order.

    The newest time seen in either stream is the clock. Each cart's last touch is kept for good, so
    neither late rows nor an update that comes before its cart are lost. When the arrived rows are
    worked off, the reported carts are written anew: the clock may have left behind carts that no
    new row names, and a cart touched again drops out."""
    paths = paths or {n: source_path(root, n) for n in ("carts", "cart_updates")}
    where = job_location(spark, "abandoned_carts", *[paths[k] for k in sorted(paths)])
    streams = {n: table_stream(spark, n, p, max_files_per_trigger) for n, p in paths.items()}
    touches = upserted(cart_touches(streams["carts"], streams["cart_updates"]), where, ["cart_id"], buckets=16)
    clock = touches.agg(F.max("last_touched_at")).scalar()
    late = touches.where(F.col("known") & ~F.col("submitted") & (F.col("last_touched_at") < clock - F.make_dt_interval(F.lit(days))))
    reported = late.select("cart_id", F.when(F.col("owned"), "OWNED").otherwise("GUEST").alias("owner_kind"), "last_touched_at")
    return spark.read.schema(reported.schema).parquet(write_table(reported, f"{where}/reported-{days}-days"))


ABANDONED_CARTS_SQL = """
WITH t AS (SELECT cart_id, updated_at AS touched FROM carts UNION ALL SELECT cart_id, requested_at FROM cart_updates)
SELECT c.cart_id, CASE WHEN c.shopper_id IS NOT NULL THEN 'OWNED' ELSE 'GUEST' END AS owner_kind, MAX(t.touched) AS last_touched_at
FROM (SELECT DISTINCT ON (cart_id) * FROM carts) c JOIN t ON t.cart_id = c.cart_id WHERE c.checkout_token IS NULL
GROUP BY ALL HAVING MAX(t.touched) < (SELECT MAX(touched) FROM t) - INTERVAL 30 DAY
"""
