"""Catalog and account maintenance applied in bulk: soft deletes, code retirement, empty
category removal, optimistic product edits and account erasure with cascades.

Each operation takes the requested ids (or edits) as a DataFrame and returns one decision
row per request; the ``apply_*`` helpers produce the rewritten tables. References are
checked with semi/anti joins, never by collecting ids.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import trim_space
from storelens.functions.numbering import number_rows
from storelens.operators.admin import code_redemptions
from storelens.operators.pricing import cart_lines, distinct_carts


def soft_delete_products(products: DataFrame, lines: DataFrame, carts: DataFrame, requested: DataFrame) -> DataFrame:
    """DEACTIVATE requested products still referenced by an order line or a cart line,
    DELETE the rest; unknown ids give no row. ``requested`` has a product_id column."""
    referenced = (
        lines.where(F.col("product_id").isNotNull()).select("product_id")
        .unionByName(cart_lines(carts).where(F.col("product_id").isNotNull()).select("product_id"))
        .distinct()
        .withColumn("referenced", F.lit(True))
    )
    asked = requested.select("product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")
    return asked.join(referenced, "product_id", "left").select(
        "product_id", F.when(F.col("referenced"), "DEACTIVATE").otherwise("DELETE").alias("action")
    )


def apply_product_actions(products: DataFrame, actions: DataFrame) -> DataFrame:
    """Products without DELETE rows; DEACTIVATE rows lose is_active and is_featured."""
    joined = products.join(actions, "product_id", "left").where(F.coalesce(F.col("action"), F.lit("")) != "DELETE")
    off = F.col("action") == "DEACTIVATE"
    return joined.select(*[
        F.when(off, F.lit(False)).otherwise(F.col(c)).alias(c) if c in ("is_active", "is_featured") else F.col(c)
        for c in products.columns
    ])


def retire_discounts(discount_codes: DataFrame, orders: DataFrame, requested: DataFrame) -> DataFrame:
    """DEACTIVATE requested codes with at least one redemption, DELETE unused ones."""
    used = code_redemptions(orders).where(F.col("redemptions") > 0).select("normalized_code")
    asked = discount_codes.select("code_id", "normalized_code").join(
        requested.select("code_id").distinct(), "code_id", "left_semi"
    )
    return asked.join(used.withColumn("used", F.lit(True)), "normalized_code", "left").select(
        "code_id", F.when(F.col("used"), "DEACTIVATE").otherwise("DELETE").alias("action")
    )


def apply_code_actions(discount_codes: DataFrame, actions: DataFrame) -> DataFrame:
    joined = discount_codes.join(actions, "code_id", "left").where(F.coalesce(F.col("action"), F.lit("")) != "DELETE")
    return joined.select(*[
        F.when(F.col("action") == "DEACTIVATE", F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
        else F.col(c) for c in discount_codes.columns
    ])


def delete_empty_categories(categories: DataFrame, products: DataFrame, requested: DataFrame) -> DataFrame:
    """DELETE requested categories with no products at all, KEEP the others."""
    used = products.select("category_id").distinct().withColumn("used", F.lit(True))
    asked = categories.select("category_id").join(requested.select("category_id").distinct(), "category_id", "left_semi")
    return asked.join(used, "category_id", "left").select(
        "category_id", F.when(F.col("used"), "KEEP").otherwise("DELETE").alias("action")
    )


def apply_category_actions(categories: DataFrame, actions: DataFrame) -> DataFrame:
    deleted = actions.where(F.col("action") == "DELETE").select("category_id")
    return categories.join(deleted, "category_id", "left_anti")


EDIT_FIELDS = ["name", "price", "stock_quantity", "is_active", "is_featured"]


# Edits of one product that are folded in one go.
EDIT_PIECE = 256


def _next_version(version: Column, edit: Column) -> Column:
    """The version after an edit: one higher if the edit has read it."""
    return F.when(edit["read_version"] == version, version + 1).otherwise(version)


def _piece_starts(batches):
    """The product's version before each piece, from the pieces' tables in order."""
    product, version = object(), None
    for batch in batches:
        starts = []
        for key, current, reads, ends in zip(*[batch.column(c).to_pylist() for c in ("product_id", "current", "reads", "ends")]):
            if key != product:
                product, version = key, current
            starts.append(version)
            version = dict(zip(reads, ends)).get(version, version)
        yield pa.RecordBatch.from_arrays([batch.column("product_id"), batch.column("piece"), pa.array(starts, pa.int64())],
                                         names=["product_id", "piece", "start"])


def versioned_product_update(products: DataFrame, edits: DataFrame, piece_size: int = EDIT_PIECE) -> DataFrame:
    """Optimistic edits: (edit_id, product_id, read_version, name, price, stock_quantity,
    is_active, is_featured, edited_at). Edits of one product are taken by (edited_at,
    edit_id); an edit applies only if its read_version equals the product's version at that
    moment, which then goes up by one; otherwise it is a CONFLICT and the current version is
    reported. Unknown products give NOT_FOUND.

    A product's edits are cut into pieces. A piece can only change a version that one of its
    edits has read, so a small table of those versions and where each ends says all that it
    does. The tables are read in order to find the version before each piece; then the pieces
    are folded on their own, so the edits of a busy product are spread over many tasks."""
    order = [F.col("edited_at").asc(), F.col("edit_id").asc()]
    slim = edits.select(F.col("product_id").cast("bigint"), F.col("edit_id").cast("bigint"), F.col("read_version").cast("bigint"), "edited_at")
    numbered = number_rows(slim, order, "at", keys=["product_id"])
    pieces = numbered.groupBy("product_id", F.floor((F.col("at") - 1) / piece_size).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("at", "edit_id", "read_version"))).alias("edits"))
    reads = F.array_compact(F.array_distinct("edits.read_version"))
    tables = pieces.select("product_id", "piece", "edits", reads.alias("reads")).select(
        "product_id", "piece", "reads", F.transform("reads", lambda v: F.aggregate("edits", v, _next_version)).alias("ends"))
    current = products.select("product_id", F.col("stock_version").cast("bigint").alias("current"))
    starts = (tables.join(current, "product_id", "left").repartition("product_id").sortWithinPartitions("product_id", "piece")
              .mapInArrow(_piece_starts, "product_id bigint, piece bigint, start bigint"))
    known = pieces.join(starts, ["product_id", "piece"])
    out_type = "array<struct<edit_id:bigint,outcome:string,version_after:bigint>>"
    begin = F.struct(F.col("start").alias("v"), F.array().cast(out_type).alias("out"))

    def step(acc, e):
        outcome = (F.when(acc["v"].isNull(), F.lit("NOT_FOUND"))
                   .when(e["read_version"] == acc["v"], F.lit("APPLIED")).otherwise(F.lit("CONFLICT")))
        after = _next_version(acc["v"], e)
        row = F.struct(e["edit_id"].alias("edit_id"), outcome.alias("outcome"), after.alias("version_after"))
        return F.struct(after.alias("v"), F.array_append(acc["out"], row).alias("out"))

    folded = known.select("product_id", F.explode(F.aggregate("edits", begin, step)["out"]).alias("o"))
    return folded.select("o.edit_id", "product_id", "o.outcome", "o.version_after")


def apply_product_edits(products: DataFrame, edits: DataFrame, results: DataFrame) -> DataFrame:
    """Products with each product's last applied edit written in and the final version."""
    applied = results.where(F.col("outcome") == "APPLIED").join(edits.drop("product_id"), "edit_id")
    last = applied.groupBy("product_id").agg(
        F.max_by(F.struct(*EDIT_FIELDS, "version_after", "edited_at"), "version_after").alias("e")
    )
    joined = products.join(last, "product_id", "left")
    def pick(c):
        if c == "name":
            return F.coalesce(trim_space(F.col("e.name")), F.col(c)).alias(c)
        if c in EDIT_FIELDS:
            return F.when(F.col("e").isNotNull(), F.col(f"e.{c}")).otherwise(F.col(c)).cast(products.schema[c].dataType).alias(c)
        if c == "stock_version":
            return F.coalesce(F.col("e.version_after"), F.col(c)).alias(c)
        if c == "updated_at":
            return F.coalesce(F.col("e.edited_at"), F.col(c)).alias(c)
        return F.col(c)
    return joined.select(*[pick(c) for c in products.columns])


def delete_shoppers_cascade(shoppers: DataFrame, orders: DataFrame, history: DataFrame, methods: DataFrame,
                            carts: DataFrame, requested: DataFrame) -> DataFrame:
    """BLOCKED when an order or an audit row refers to the shopper, else DELETE with the
    number of payment methods and owned carts removed with the account."""
    blockers = (
        orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("shopper_id"))
        .unionByName(history.where(F.col("changed_by").isNotNull()).select(F.col("changed_by").alias("shopper_id")))
        .distinct().withColumn("blocked", F.lit(True))
    )
    m = methods.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("m"))
    c = distinct_carts(carts).where(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(F.count(F.lit(1)).alias("c"))
    asked = shoppers.select("shopper_id").join(requested.select("shopper_id").distinct(), "shopper_id", "left_semi")
    joined = asked.join(blockers, "shopper_id", "left").join(m, "shopper_id", "left").join(c, "shopper_id", "left")
    blocked = F.coalesce(F.col("blocked"), F.lit(False))
    return joined.select(
        "shopper_id", F.when(blocked, "BLOCKED").otherwise("DELETE").alias("action"),
        F.when(blocked, F.lit(0)).otherwise(F.coalesce(F.col("m"), F.lit(0))).cast("bigint").alias("methods_removed"),
        F.when(blocked, F.lit(0)).otherwise(F.coalesce(F.col("c"), F.lit(0))).cast("bigint").alias("carts_removed"),
    )


def apply_shopper_erasure(shoppers: DataFrame, methods: DataFrame, carts: DataFrame, decisions: DataFrame):
    """(shoppers, payment_methods, carts) without the erased accounts and what they own."""
    gone = decisions.where(F.col("action") == "DELETE").select("shopper_id")
    return (
        shoppers.join(gone, "shopper_id", "left_anti"),
        methods.join(gone, "shopper_id", "left_anti"),
        carts.join(gone, "shopper_id", "left_anti"),
    )
