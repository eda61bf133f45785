"""The nightly run: works off every waiting request of the store, from status changes to account
removals, each job on the tables as the jobs before it left them.

A run has a folder of its own and never touches the extracts. In it lie each job's outcome per
request (``outcomes/<job>``), what a job leaves for later ones to change or add to (``steps``), and
the ten tables that may change (``tables/<name>.parquet``, named as in an extract), each written by
the last job that changes it or at the end. Every one of them is written once. A run that was
stopped goes on under its name: what it had written to the end is read again, so no request is
applied twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import carts as C
from storelens.operators import customers, placing
from storelens.operators import lifecycle as L
from storelens.operators import maintenance as M
from storelens.session import is_written, output_root, write_table
from storelens.sources.tables import KEY_COLUMN, Store

TABLES = ["categories", "products", "discount_codes", "shoppers", "payment_methods", "shop_orders", "order_lines",
          "payment_attempts", "status_history", "carts"]
REQUEST_TABLES = ["status_requests", "product_edits", "cart_updates", "removal_requests"]
# Large tables that a run only adds to, and what their rows refer to: products in use, people in the history.
REFERENCE_COLUMN = {"status_history": "changed_by", "order_lines": "product_id"}


class NightlyRun:
    """The tables as the jobs so far have left them (``tables``), and the run's folder."""

    def __init__(self, spark: SparkSession, root: str, folder: str, processed: DataFrame | None = None):
        self.spark, self.folder, self.tables, self.extract = spark, folder, Store(spark, root), Store(spark, root)
        # Rows added to each table, as long as none of its own rows was changed.
        self.added: dict[str, list[DataFrame]] = {name: [] for name in TABLES}
        for name in REQUEST_TABLES if processed is not None else []:
            done = processed.where(F.col("request_table") == name).select(F.col("request").alias(KEY_COLUMN[name])).distinct()
            self.tables.replace(name, self.tables.table(name).join(done, KEY_COLUMN[name], "left_anti"))

    def kept(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """What ``make`` gives, stored as ``name``; what this run stored before is not made again."""
        path = f"{self.folder}/{name}"
        if not is_written(self.spark, path):
            write_table(make(), path)
        return self.spark.read.parquet(path)

    def outcome(self, job: str, make: Callable[[], DataFrame]) -> DataFrame:
        return self.kept(f"outcomes/{job}", make)

    def rewrite(self, job: str, table: str, make: Callable[[], DataFrame], last: bool = False) -> None:
        """``last``: no later job changes the table, so it goes where the run's tables lie."""
        self.added.pop(table, None)
        self.tables.replace(table, self.kept(f"tables/{table}.parquet" if last else f"steps/{job}/{table}", make))

    def add(self, job: str, table: str, make: Callable[[], DataFrame]) -> None:
        """Rows that ``job`` adds to ``table``; the rows that were there are not copied."""
        rows = self.kept(f"steps/{job}/{table}", make)
        if table in self.added:
            self.added[table].append(rows)
        self.tables.replace(table, self.tables.table(table).unionByName(rows))

    def references(self, name: str) -> DataFrame:
        """Stands for the table ``name`` where only its largest key and what it refers to matter: one
        row per value of its reference column, with the largest key found there and all else null.
        The extract is read for it once, however many jobs ask; rows added since then follow."""
        key, column = KEY_COLUMN[name], REFERENCE_COLUMN[name]
        rows = self.extract.table(name)
        found = self.kept(f"steps/references/{name}", lambda: placing.as_rows_of(
            rows, rows.groupBy(column).agg(F.max(key).alias(key)), **{c: F.col(c) for c in (key, column)}))
        return reduce(DataFrame.unionByName, self.added[name], found)


def change_statuses(run: NightlyRun) -> None:
    s, job = run.tables, "apply_status_changes"
    results = run.outcome(job, lambda: L.apply_status_changes(s.shop_orders, s.status_requests))
    run.add(job, "status_history", lambda: L.numbered_history(run.references("status_history"), L.applied_history_rows(s.status_requests, results)))
    run.statuses = run.kept(f"steps/{job}/statuses", lambda: L.final_statuses(s.status_requests, results))


def edit_products(run: NightlyRun) -> None:
    s, job = run.tables, "versioned_product_update"
    results = run.outcome(job, lambda: M.versioned_product_update(s.products, s.product_edits))
    run.rewrite(job, "products", lambda: M.apply_product_edits(s.products, s.product_edits, results))


def update_carts(run: NightlyRun) -> None:
    s, job = run.tables, "set_cart_lines"
    results = run.outcome(job, lambda: C.set_cart_lines(s.carts, s.products, s.cart_updates))
    run.rewrite(job, "carts", lambda: C.apply_cart_updates(s.carts, s.cart_updates, results))


def check_out(run: NightlyRun) -> None:
    """Also writes the changed statuses into the orders. Nothing before this reads an order's
    status, so the orders are written once, with the new ones."""
    s, job = run.tables, "checkout_batch"
    placed = run.outcome(job, lambda: placing.place_orders(s.carts, s.checkout_forms, s.products, s.discount_codes, s.shop_orders))
    run.add(job, "order_lines", lambda: placing.new_lines(placed, s.carts, s.products, run.references("order_lines")))
    run.add(job, "status_history", lambda: placing.new_history(placed, run.references("status_history")))
    run.add(job, "payment_attempts", lambda: placing.new_attempts(placed, s.payment_attempts))
    run.rewrite(job, "products", lambda: placing.stock_left(placed, s.carts, s.products))
    run.rewrite(job, "carts", lambda: placing.open_carts(placed, s.carts))
    run.rewrite(job, "shop_orders", lambda: L.merge_status(s.shop_orders, run.statuses, "order_status_id", "final_status")
                .unionByName(placing.new_orders(placed, s.shop_orders)), last=True)


def export_shoppers(run: NightlyRun) -> None:
    s = run.tables
    run.outcome("export_shopper_data", lambda: customers.export_shopper_data(
        s.removal_requests, s.shoppers, s.shop_orders, s.order_lines, s.order_returns, s.payment_methods, s.carts))


def erase_shoppers(run: NightlyRun) -> None:
    s, job = run.tables, "delete_shoppers_cascade"
    decisions = run.outcome(job, lambda: M.delete_shoppers_cascade(
        s.shoppers, s.shop_orders, run.references("status_history"), s.payment_methods, s.carts, s.removal_requests))
    changed = M.apply_shopper_erasure(s.shoppers, s.payment_methods, s.carts, decisions)
    for table, rows in zip(["shoppers", "payment_methods", "carts"], changed):
        run.rewrite(job, table, lambda: rows, last=True)


def delete_products(run: NightlyRun) -> None:
    s, job = run.tables, "soft_delete_products"
    actions = run.outcome(job, lambda: M.soft_delete_products(s.products, run.references("order_lines"), s.carts, s.removal_requests))
    run.rewrite(job, "products", lambda: M.apply_product_actions(s.products, actions), last=True)


def retire_codes(run: NightlyRun) -> None:
    s, job = run.tables, "retire_discounts"
    actions = run.outcome(job, lambda: M.retire_discounts(s.discount_codes, s.shop_orders, s.removal_requests))
    run.rewrite(job, "discount_codes", lambda: M.apply_code_actions(s.discount_codes, actions), last=True)


def delete_categories(run: NightlyRun) -> None:
    s, job = run.tables, "delete_empty_categories"
    actions = run.outcome(job, lambda: M.delete_empty_categories(s.categories, s.products, s.removal_requests))
    run.rewrite(job, "categories", lambda: M.apply_category_actions(s.categories, actions), last=True)


# Later jobs rely on what earlier ones did: a cart is priced with the edited prices, a shopper who
# has just ordered stays, and a category that has just lost its last product can go.
JOBS = [change_statuses, edit_products, update_carts, check_out, export_shoppers, erase_shoppers, delete_products, retire_codes,
        delete_categories]


def _distinct_rows(name: str, before: DataFrame, after: DataFrame, added: list[DataFrame] | None) -> DataFrame:
    """Number of different rows before and after, from 128 bits of hash a row instead of the rows
    themselves. Where rows were only ``added``, those that were there are read and counted once."""
    marked = lambda rows, was, now: rows.withColumn("__was", F.lit(was)).withColumn("__now", F.lit(now))
    later = [after] if added is None else added
    rows = reduce(DataFrame.unionByName, [marked(before, 1, int(added is not None)), *[marked(x, 0, 1) for x in later]])
    parts = [part for c in before.columns for part in (F.col(c), F.col(c).isNull())]
    different = rows.groupBy(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(name), *reversed(parts)).alias("b")).agg(
        F.max("__was").alias("was"), F.max("__now").alias("now"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return different.agg(count("was").alias("rows_before"), count("now").alias("rows_after")).select(
        F.lit(name).alias("table_name"), "rows_before", "rows_after")


def nightly_requests(spark: SparkSession, root: str, out: str | None = None, run: str | None = None,
                     processed: DataFrame | None = None) -> DataFrame:
    """Run every job once and return each table's number of different rows before and after.

    ``run`` names the night; give a stopped run's name to let it go on. Without one, a new run
    starts. ``processed`` holds the requests of earlier nights (their ``processed_requests``), which
    are passed over; this run's own are written with them, so the next night needs only the last."""
    folder = f"{out or output_root(spark) + '/nightly_requests'}/run={run or uuid.uuid4().hex}"
    night = NightlyRun(spark, root, folder, processed)
    for job in JOBS:
        job(night)
    tables, before = night.tables, night.extract
    requests = [tables.table(name).select(F.lit(name).alias("request_table"), F.col(KEY_COLUMN[name]).alias("request"))
                for name in REQUEST_TABLES]
    earlier = [processed.select("request_table", "request")] if processed is not None else []
    night.kept("processed_requests", lambda: reduce(DataFrame.unionByName, requests + earlier))
    counts = []
    for name in TABLES:
        after = night.kept(f"tables/{name}.parquet", lambda: tables.table(name))
        counts.append(_distinct_rows(name, before.table(name), after, night.added.get(name)))
    return reduce(DataFrame.unionByName, counts)
