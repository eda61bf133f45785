"""Data-quality engine: the store's declared integrity rules, each turned into a violation
query, plus the cross-table consistency checks and a one-row-per-rule summary.

Rules are data (lists below); one generic function compiles each family:
row predicates -> filter, unique keys -> group and count, references -> anti joins,
required nested fields and lengths -> filters over exploded records. A predicate that
evaluates to null passes, as a SQL CHECK constraint does. Violations of one family are
stacked with ``unionByName`` so each family is a single job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import is_blank, trim_space
from storelens.operators.admin import code_redemptions
from storelens.operators.lifecycle import latest_history
from storelens.operators.reports import distinct_attempts


def _key_text(*cols: str | Column) -> Column:
    return F.concat_ws("|", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """A table with exact repeats removed (repeating tables repeat whole rows under one key)."""
    from storelens.sources.tables import KEY_COLUMN, REPEATING_TABLES

    df = tables[name]
    return df.dropDuplicates([KEY_COLUMN[name]]) if name in REPEATING_TABLES else df


def refund_rows(attempts: DataFrame) -> DataFrame:
    """Refunds of distinct attempts with their position in the attempt's list."""
    return distinct_attempts(attempts).select(
        "attempt_id", "order_id", "status_id", F.posexplode("refunds").alias("pos", "r")
    ).select("attempt_id", "order_id", F.col("status_id").alias("attempt_status_id"),
             (F.col("pos") + 1).alias("position"), "r.*")


# ---------------------------------------------------------------------------------------
# Row rules
# ---------------------------------------------------------------------------------------

@dataclass(frozen=True)
class RowRule:
    name: str
    table: str
    ok: Column
    key: str


_SLUG = r"^[a-z0-9-]*$"


def refund_rules(field: Callable[[str], Column]) -> dict[str, Column]:
    """Rules of a refund, whose fields ``field`` gives."""
    of_return = field("order_return_id").isNotNull()
    return {
        "refund_amount": field("amount") > 0,
        "refund_reason": ((field("reason_id") == 2) & of_return) | ((field("reason_id") != 2) & ~of_return),
    }


def row_rules() -> list[RowRule]:
    """Declared per-row rules: (name, table, predicate that holds, key column)."""
    c = F.col
    return [
        RowRule("orders_amounts", "shop_orders",
                (c("subtotal") >= 0) & (c("discount_total") >= 0) & (c("shipping_total") >= 0)
                & (c("discount_total") <= c("subtotal")), "order_id"),
        RowRule("orders_total", "shop_orders",
                c("total") == c("subtotal") - c("discount_total") + c("shipping_total"), "order_id"),
        RowRule("orders_failed_payment", "shop_orders",
                (c("payment_status_id") != 2) | c("order_status_id").isin(0, 4), "order_id"),
        RowRule("orders_shipped_is_paid", "shop_orders",
                ~c("order_status_id").isin(2, 3) | c("payment_status_id").isin(1, 3, 4), "order_id"),
        RowRule("line_quantity", "order_lines", c("quantity") > 0, "line_id"),
        RowRule("line_unit_price", "order_lines", c("unit_price") >= 0, "line_id"),
        RowRule("product_price", "products", c("price") >= 0, "product_id"),
        RowRule("product_stock", "products", c("stock_quantity") >= 0, "product_id"),
        RowRule("product_dates", "products", c("updated_at") >= c("created_at"), "product_id"),
        RowRule("product_slug", "products", c("slug").rlike(_SLUG), "product_id"),
        RowRule("category_slug", "categories", c("slug").rlike(_SLUG), "category_id"),
        RowRule("code_value", "discount_codes", c("value") > 0, "code_id"),
        RowRule("code_percentage", "discount_codes", (c("discount_kind_id") != 0) | (c("value") <= 100), "code_id"),
        RowRule("code_window", "discount_codes", c("ends_at") > c("starts_at"), "code_id"),
        RowRule("code_normalized", "discount_codes",
                c("normalized_code") == F.upper(trim_space(c("code"))), "code_id"),
        RowRule("return_received", "order_returns",
                c("received_at").isNull() | (c("received_at") >= c("requested_at")), "return_id"),
        RowRule("return_closed", "order_returns",
                c("closed_at").isNull() | (c("closed_at") >= c("requested_at")), "return_id"),
        RowRule("return_status_dates", "order_returns",
                (c("status_id") != 1) | (c("received_at").isNull() & c("closed_at").isNull()), "return_id"),
        RowRule("attempt_number", "payment_attempts", c("attempt_number") > 0, "attempt_id"),
        RowRule("attempt_amount", "payment_attempts", c("amount") > 0, "attempt_id"),
        RowRule("attempt_decline", "payment_attempts",
                (c("status_id").isin(2, 3) & c("decline_reason_id").isNotNull())
                | (c("status_id").isin(1, 4) & c("decline_reason_id").isNull()), "attempt_id"),
        *[RowRule(name, "refunds", ok, "refund_id") for name, ok in refund_rules(c).items()],
        RowRule("method_default_active", "payment_methods", ~c("is_default") | c("removed_at").isNull(), "method_id"),
        RowRule("cart_owner", "carts",
                (c("shopper_id").isNull() & c("session_key").isNotNull())
                | (c("shopper_id").isNotNull() & c("session_key").isNull()), "cart_id"),
    ]


ROW_RULE_TABLE_NAME = {"refunds": "payment_attempts"}


def _rule_source(tables: dict[str, DataFrame], table: str) -> DataFrame:
    if table == "refunds":
        return refund_rows(tables["payment_attempts"])
    return distinct_rows(tables, table)


def dq_row_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared row rule and offending row (exact repeats once). Each table is
    scanned once: its rules become one array of broken rule names per row. Refund rules
    read the refunds nested in payment attempts and key them by refund id."""
    by_table: dict[str, list[RowRule]] = {}
    for rule in row_rules():
        by_table.setdefault(rule.table, []).append(rule)
    frames = []
    for table, rules in by_table.items():
        broken = F.array_compact(F.array(*[F.when(~F.coalesce(r.ok, F.lit(True)), F.lit(r.name)) for r in rules]))
        frames.append(
            _rule_source(tables, table)
            .select(F.col(rules[0].key).cast("string").alias("row_key"), F.explode(broken).alias("rule"))
            .select("rule", F.lit(ROW_RULE_TABLE_NAME.get(table, table)).alias("table_name"), "row_key")
        )
    return _stack(frames).distinct()


# ---------------------------------------------------------------------------------------
# Payment details and admin forms
# ---------------------------------------------------------------------------------------

def _broken(rows: DataFrame, table: str, key: Column, rules: dict[str, Column]) -> DataFrame:
    """One row per rule and row of ``rows`` that breaks it, from one scan; a null passes."""
    names = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)) for name, ok in rules.items()]))
    return rows.select(F.explode(names).alias("rule"), F.lit(table).alias("table_name"), key.cast("string").alias("row_key"))


def dq_payment_details(methods: DataFrame, attempts: DataFrame) -> DataFrame:
    """Payment methods and refunds that break the declared rules for details, refunds and removals."""
    c = F.col
    method_rules = {
        "card_type": c("card").isNull() | c("method_type_id").isin(*codes.CARD_METHOD_TYPES),
        "wallet_type": c("wallet").isNull() | (c("method_type_id") == 2),
        "bank_type": c("bank").isNull() | (c("method_type_id") == 5),
        "card_last4": c("card.last4").rlike(r"^[0-9]{4}\z"),
        "bank_last4": c("bank.account_last4").rlike(r"^[0-9]{4}\z"),
        "card_exp_month": c("card.exp_month").between(1, 12),
        "card_exp_year": c("card.exp_year").between(2000, 2100),
        "wallet_masked": c("wallet.account_email_masked").rlike(r"(?s)\*.*@"),
        "bank_account_type": F.upper("bank.account_type").isin("CHECKING", "SAVINGS"),
        "method_removed": c("removed_at") >= c("created_at"),
    }
    refunds = attempts.select("attempt_id", "status_id", F.posexplode("refunds").alias("at", "r"))
    refund_rules = {
        "refund_captured": c("status_id") == codes.ATTEMPT_CAPTURED,
        "refund_completed": c("r.completed_at") >= c("r.requested_at"),
    }
    return _broken(methods, "payment_methods", c("method_id"), method_rules).unionByName(
        _broken(refunds, "payment_attempts", _key_text("attempt_id", c("at") + 1), refund_rules)).distinct()


_FORM_SLUG = r"^[a-z0-9]+(-[a-z0-9]+)*\z"


def dq_admin_forms(products: DataFrame, categories: DataFrame, discount_codes: DataFrame) -> DataFrame:
    """Catalog and discount rows that the admin forms would refuse to save again unchanged."""
    c = F.col
    amount = lambda name, least: c(name).between(F.lit(least).cast("decimal(18,2)"), F.lit("999999.99").cast("decimal(18,2)"))
    return _stack([
        _broken(products, "products", c("product_id"), {
            "product_slug_form": c("slug").rlike(_FORM_SLUG), "product_name_blank": c("name").isNull() | ~is_blank(c("name")),
            "product_sku_blank": c("sku").isNull() | ~is_blank(c("sku"))}),
        _broken(categories, "categories", c("category_id"), {
            "category_slug_form": c("slug").rlike(_FORM_SLUG), "category_name_blank": c("name").isNull() | ~is_blank(c("name"))}),
        _broken(discount_codes, "discount_codes", c("code_id"), {
            "code_characters": c("code").rlike(r"^[A-Za-z0-9_-]+\z"), "code_length": F.length("code") <= 64,
            "code_value_range": amount("value", "0.01"), "code_maximum_range": amount("maximum_discount", "0.01"),
            "code_minimum_range": amount("minimum_subtotal", "0"), "code_usage_limit": c("usage_limit") >= 1}),
    ]).distinct()


# ---------------------------------------------------------------------------------------
# Unique keys
# ---------------------------------------------------------------------------------------

@dataclass(frozen=True)
class UniqueKey:
    name: str
    table: str
    parts: tuple
    where: Column | None = None
    # Columns that ``parts`` and ``where`` read beside the parts given by name.
    reads: tuple[str, ...] = ()


def unique_keys() -> list[UniqueKey]:
    """Declared unique keys; a filter makes a key apply only to matching rows."""
    c = F.col
    first = [
        ("categories", "category_id"), ("products", "product_id"), ("discount_codes", "code_id"),
        ("shoppers", "shopper_id"), ("payment_methods", "method_id"), ("shop_orders", "order_id"),
        ("order_lines", "line_id"), ("payment_attempts", "attempt_id"), ("order_returns", "return_id"),
    ]
    keys = [UniqueKey(f"{t}.{k}", t, (k,)) for t, k in first]
    keys += [
        UniqueKey("products.slug", "products", ("slug",)),
        UniqueKey("products.sku", "products", ("sku",)),
        UniqueKey("categories.slug", "categories", ("slug",)),
        UniqueKey("discount_codes.normalized_code", "discount_codes", ("normalized_code",)),
        UniqueKey("shop_orders.order_number", "shop_orders", ("order_number",)),
        UniqueKey("shop_orders.checkout_token", "shop_orders", ("checkout_token",)),
        UniqueKey("shop_orders.confirmation_token", "shop_orders", ("confirmation_token",)),
        UniqueKey("payment_attempts.order_id+attempt_number", "payment_attempts", ("order_id", "attempt_number")),
        UniqueKey("payment_attempts.gateway_reference", "payment_attempts", ("gateway_reference",)),
        UniqueKey("refunds.gateway_reference", "refunds", ("gateway_reference",)),
        UniqueKey("order_returns.return_number", "order_returns", ("return_number",)),
        UniqueKey("payment_methods.gateway_token", "payment_methods", ("gateway_token",)),
        UniqueKey("order_lines.order_id+product_id", "order_lines", ("order_id", "product_id"),
                  c("product_id").isNotNull()),
        UniqueKey("payment_methods.default_per_shopper", "payment_methods", ("shopper_id",), c("is_default"), ("is_default",)),
        UniqueKey("payment_attempts.capture_per_order", "payment_attempts", ("order_id",), c("status_id") == 1, ("status_id",)),
        UniqueKey("shoppers.email", "shoppers", (F.upper(c("email")),), c("email").isNotNull(), ("email",)),
    ]
    return keys


def dq_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of unique keys found on more than one distinct row, with their count.

    Each table is scanned once and cut down to its key columns and a hash of the whole row, in which
    exact repeats are dropped, while two different rows under one id both stay. Only then does a row
    give one (rule, value) pair per key that applies to it, so its hash travels once and not with
    every pair. Pairs are reduced before the shuffle: a value repeated on a third of the rows is
    still counted where it lies. Until then a rule is its number, as nearly every value is held in
    memory with its rule."""
    names = [key.name for key in unique_keys()]
    by_table: dict[str, list[UniqueKey]] = {}
    for key in unique_keys():
        by_table.setdefault(key.table, []).append(key)
    (refund_key,) = by_table.pop("refunds")

    def pair(key: UniqueKey, field: Callable[[str], Column] = F.col) -> Column:
        parts = [field(p) if isinstance(p, str) else p for p in key.parts]
        found = F.struct(F.lit(names.index(key.name)).alias("rule"), _key_text(*parts).alias("key_value"))
        return found if key.where is None else F.when(F.coalesce(key.where, F.lit(False)), found)

    frames = []
    for table, keys in by_table.items():
        read = {c: F.col(c) for key in keys for c in (*key.parts, *key.reads) if isinstance(c, str)}
        pairs = F.array_compact(F.array(*map(pair, keys)))
        if table == "payment_attempts":
            read["refunds"] = F.col(f"refunds.{refund_key.parts[0]}")
            refunds = F.transform(F.coalesce("refunds", F.array()), lambda value: pair(refund_key, lambda _: value))
            pairs = F.concat(pairs, refunds)
        rows = tables[table]
        rows = rows.select(F.xxhash64(*rows.columns).alias("__row"), *[column.alias(c) for c, column in read.items()]).distinct()
        frames.append(rows.select(F.explode(pairs).alias("k")).select("k.*"))
    return (
        _stack(frames).groupBy("rule", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .withColumn("rule", F.array(*map(F.lit, names))[F.col("rule")])
    )


# ---------------------------------------------------------------------------------------
# References
# ---------------------------------------------------------------------------------------

def _orphans(rule: str, table: str, child: DataFrame, key: Column, refs: list[str], parent: DataFrame,
             parent_refs: list[str]) -> DataFrame:
    """Child rows whose non-null reference has no parent row (anti join, so copies of a parent do no harm)."""
    present = child.where(reduce(lambda a, b: a & b, [F.col(r).isNotNull() for r in refs]))
    p = parent.select(*[F.col(pr).alias(r) for pr, r in zip(parent_refs, refs)])
    return present.join(p, refs, "left_anti").select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), key.cast("string").alias("row_key")
    )


def dq_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows pointing to no parent; rules with a null reference part skip the row.

    Copies of a row are dropped from the violations, which are few, and not from the tables."""
    t = tables
    orders, lines, products, shoppers = t["shop_orders"], t["order_lines"], t["products"], t["shoppers"]
    attempts, methods, returns, history, carts = (
        t["payment_attempts"], t["payment_methods"], t["order_returns"], t["status_history"], t["carts"]
    )
    return_lines = returns.select("return_id", "order_id", F.posexplode("lines").alias("pos", "l")).select(
        "return_id", "order_id", (F.col("pos") + 1).alias("position"), F.col("l.order_line_id").alias("line_id")
    )
    cart_lines = carts.select("cart_id", F.posexplode("lines").alias("pos", "l")).select(
        "cart_id", (F.col("pos") + 1).alias("position"), F.col("l.product_id").alias("product_id")
    )
    addresses = shoppers.select("shopper_id", F.explode("addresses").alias("a")).select(
        "shopper_id", F.col("a.address_id").alias("billing_address_id")
    )
    refunds = attempts.select(F.explode("refunds").alias("r")).select("r.*")
    transitions = history.where(
        F.col("from_status_id").isNotNull() & F.col("to_status_id").isNotNull()
        & ~codes.is_allowed_move(F.col("from_status_id"), F.col("to_status_id"))
    ).select(F.lit("history_transition").alias("rule"), F.lit("status_history").alias("table_name"),
             F.col("history_id").cast("string").alias("row_key"))
    frames = [
        _orphans("product_category", "products", products, F.col("product_id"), ["category_id"],
                 t["categories"], ["category_id"]),
        _orphans("line_order", "order_lines", lines, F.col("line_id"), ["order_id"], orders, ["order_id"]),
        _orphans("line_product", "order_lines", lines, F.col("line_id"), ["product_id"], products, ["product_id"]),
        _orphans("attempt_order", "payment_attempts", attempts, F.col("attempt_id"), ["order_id"], orders, ["order_id"]),
        _orphans("attempt_method", "payment_attempts", attempts, F.col("attempt_id"), ["payment_method_id"],
                 methods, ["method_id"]),
        _orphans("return_order", "order_returns", returns, F.col("return_id"), ["order_id"], orders, ["order_id"]),
        _orphans("return_line", "order_returns", return_lines, _key_text("return_id", "position"),
                 ["line_id", "order_id"], lines, ["line_id", "order_id"]),
        _orphans("history_order", "status_history", history, F.col("history_id"), ["order_id"], orders, ["order_id"]),
        transitions,
        _orphans("history_admin", "status_history", history, F.col("history_id"), ["changed_by"],
                 shoppers, ["shopper_id"]),
        _orphans("order_customer", "shop_orders", orders, F.col("order_id"), ["customer_id"], shoppers, ["shopper_id"]),
        _orphans("method_shopper", "payment_methods", methods, F.col("method_id"), ["shopper_id"],
                 shoppers, ["shopper_id"]),
        _orphans("method_billing", "payment_methods", methods, F.col("method_id"), ["billing_address_id", "shopper_id"],
                 addresses, ["billing_address_id", "shopper_id"]),
        _orphans("refund_return", "payment_attempts", refunds, F.col("refund_id"), ["order_return_id"],
                 returns, ["return_id"]),
        _orphans("cart_shopper", "carts", carts, F.col("cart_id"), ["shopper_id"], shoppers, ["shopper_id"]),
        _orphans("cart_line_product", "carts", cart_lines, _key_text("cart_id", "position"), ["product_id"],
                 products, ["product_id"]),
    ]
    return _stack(frames).distinct()


FOREIGN_KEY_RULES = [
    "product_category", "line_order", "line_product", "attempt_order", "attempt_method", "return_order",
    "return_line", "history_order", "history_transition", "history_admin", "order_customer", "method_shopper",
    "method_billing", "refund_return", "cart_shopper", "cart_line_product",
]


# ---------------------------------------------------------------------------------------
# Required nested fields and lengths
# ---------------------------------------------------------------------------------------

# Required fields of nested records, by record kind.
REQUIRED_NESTED = {
    "address": ["address_id", "label", "recipient_name", "line1", "city", "region", "postal_code", "country_code",
                "created_at"],
    "card": ["card_brand_id", "last4", "exp_month", "exp_year", "cardholder_name"],
    "wallet": ["account_email_masked"],
    "bank": ["bank_name", "account_type", "account_last4"],
    "refund": ["refund_id", "reason_id", "status_id", "amount", "gateway_reference", "requested_at"],
    "return_line": ["order_line_id", "quantity"],
    "cart_line": ["product_id", "quantity"],
}


# Table that holds each kind of record; rules are named table.field.
NESTED_TABLE = {"address": "shoppers", "card": "payment_methods", "wallet": "payment_methods", "bank": "payment_methods",
                "refund": "payment_attempts", "return_line": "order_returns", "cart_line": "carts"}


def not_null_rule_names() -> list[str]:
    return [f"{NESTED_TABLE[kind]}.{field}" for kind, fields in REQUIRED_NESTED.items() for field in fields]


def dq_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null required fields inside present nested records. row_key is the parent id, plus
    "|position" (1-based) for list elements."""
    def listed(df, key, column):
        return df.select(key, F.posexplode(column).alias("pos", "rec")).where(F.col("rec").isNotNull()).select(
            _key_text(key, F.col("pos") + 1).alias("row_key"), "rec"
        )

    def single(df, key, column):
        return df.where(F.col(column).isNotNull()).select(F.col(key).cast("string").alias("row_key"),
                                                           F.col(column).alias("rec"))

    sources = {
        "address": ("shoppers", listed(distinct_rows(tables, "shoppers"), "shopper_id", "addresses")),
        "card": ("payment_methods", single(tables["payment_methods"], "method_id", "card")),
        "wallet": ("payment_methods", single(tables["payment_methods"], "method_id", "wallet")),
        "bank": ("payment_methods", single(tables["payment_methods"], "method_id", "bank")),
        "refund": ("payment_attempts", listed(distinct_rows(tables, "payment_attempts"), "attempt_id", "refunds")),
        "return_line": ("order_returns", listed(tables["order_returns"], "return_id", "lines")),
        "cart_line": ("carts", listed(distinct_rows(tables, "carts"), "cart_id", "lines")),
    }
    frames = []
    for kind, fields in REQUIRED_NESTED.items():
        table, recs = sources[kind]
        missing = F.array_compact(F.array(*[F.when(F.col(f"rec.{f}").isNull(), F.lit(f"{table}.{f}")) for f in fields]))
        frames.append(
            recs.select("row_key", F.explode(missing).alias("rule")).select(
                "rule", F.lit(table).alias("table_name"), "row_key"
            )
        )
    return _stack(frames).distinct()


# Declared text lengths in characters: table -> column -> limit.
LENGTH_LIMITS = {
    "products": {"name": 120, "slug": 120, "sku": 40, "short_description": 240, "description": 4000},
    "categories": {"name": 80, "slug": 80, "description": 500},
    "shop_orders": {"contact_email": 256, "recipient_name": 100, "ship_line1": 150, "ship_line2": 150,
                    "ship_city": 80, "ship_region": 80, "ship_postal_code": 20, "ship_country_code": 2},
    "order_returns": {"customer_note": 500},
    "status_history": {"note": 500},
    "shoppers": {"display_name": 100, "email": 256},
}


def length_rule_names() -> list[str]:
    return [f"{t}.{c}" for t, cols in LENGTH_LIMITS.items() for c in cols]


def dq_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared limit (characters), with the length."""
    from storelens.sources.tables import KEY_COLUMN

    frames = []
    for table, limits in LENGTH_LIMITS.items():
        df = distinct_rows(tables, table)
        too_long = F.array_compact(F.array(*[
            F.when(F.length(F.col(c)) > n, F.struct(F.lit(f"{table}.{c}").alias("rule"),
                                                   F.length(F.col(c)).cast("int").alias("length")))
            for c, n in limits.items()
        ]))
        frames.append(
            df.select(F.col(KEY_COLUMN[table]).cast("string").alias("row_key"), F.explode(too_long).alias("v"))
            .select(F.col("v.rule").alias("rule"), F.lit(table).alias("table_name"), "row_key",
                    F.col("v.length").alias("length"))
        )
    return _stack(frames).distinct()


# ---------------------------------------------------------------------------------------
# Cross-table consistency checks
# ---------------------------------------------------------------------------------------

def dq_failed_without_decline(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    declined = attempts.where(F.col("decline_reason_id").isNotNull()).select("order_id")
    return orders.where(F.col("payment_status_id") == 2).join(declined, "order_id", "left_anti").select(
        "order_id", "order_number"
    )


def dq_failed_without_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    failed = history.where(F.col("reason_id") == codes.REASON_PAYMENT_FAILED).select("order_id")
    return orders.where(F.col("payment_status_id") == 2).join(failed, "order_id", "left_anti").select(
        "order_id", "order_number"
    )


def dq_paid_without_capture(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    captured = attempts.where(F.col("status_id") == codes.ATTEMPT_CAPTURED).select("order_id")
    return orders.where(F.col("payment_status_id").isin(1, 3, 4)).join(captured, "order_id", "left_anti").select(
        "order_id", "order_number", "payment_status_id"
    )


def dq_subtotal_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("lines_total"))
    joined = orders.select("order_id", "subtotal").join(totals, "order_id", "inner")
    return joined.where(F.col("subtotal") != F.col("lines_total")).select(
        "order_id", "subtotal", F.col("lines_total").cast("decimal(18,2)").alias("lines_total")
    )


def dq_status_vs_latest_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    joined = orders.select("order_id", "order_status_id").join(latest_history(history), "order_id", "inner")
    return joined.where(~F.col("order_status_id").eqNullSafe(F.col("latest_to_status_id"))).select(
        "order_id", "order_status_id", "latest_to_status_id", "latest_history_id"
    )


def dq_over_refunded(attempts: DataFrame) -> DataFrame:
    total = F.aggregate(
        F.filter("refunds", lambda r: r["amount"].isNotNull()), F.lit(0).cast("decimal(18,2)"),
        lambda acc, r: (acc + r["amount"]).cast("decimal(18,2)"),
    )
    return distinct_attempts(attempts).select("attempt_id", "order_id", "amount", total.alias("refunds_total")).where(
        F.col("amount") < F.col("refunds_total")
    )


def dq_over_returned(lines: DataFrame, returns: DataFrame) -> DataFrame:
    returned = returns.select(F.explode("lines").alias("l")).groupBy(F.col("l.order_line_id").alias("line_id")).agg(
        F.sum("l.quantity").cast("bigint").alias("returned")
    )
    return lines.select("line_id", "order_id", "quantity").join(returned, "line_id", "inner").where(
        F.col("quantity") < F.col("returned")
    )


def dq_detail_cardinality(methods: DataFrame) -> DataFrame:
    details = (F.col("card").isNotNull().cast("int") + F.col("wallet").isNotNull().cast("int")
               + F.col("bank").isNotNull().cast("int"))
    return methods.select("method_id", "method_type_id", details.alias("details")).where(F.col("details") != 1)


def dq_code_overused(discount_codes: DataFrame, orders: DataFrame) -> DataFrame:
    joined = discount_codes.join(code_redemptions(orders), "normalized_code", "left")
    red = F.coalesce(F.col("redemptions"), F.lit(0)).cast("bigint")
    return joined.where(F.col("usage_limit").isNotNull() & (F.col("usage_limit") < red)).select(
        "code_id", "normalized_code", "usage_limit", red.alias("redemptions")
    )


def volume_and_ratio_checks(shoppers: DataFrame, orders: DataFrame, attempts: DataFrame, methods: DataFrame,
                            returns: DataFrame) -> DataFrame:
    """One row of volumes, shares and pass flags, from one stacked global aggregate."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    cols = ["shoppers", "orders", "paid_orders", "failed_orders", "payment_methods", "returns"]

    def part(df, **vals):
        return df.select(*[vals.get(c, zero).alias(c) for c in cols],
                         vals.get("declined_id", F.lit(None).cast("bigint")).alias("declined_id"),
                         vals.get("refund_n", zero).alias("refund_n"))

    unique = distinct_attempts(attempts)
    stacked = _stack([
        part(shoppers, shoppers=one),
        part(orders, orders=one,
             paid_orders=(~F.col("payment_status_id").isin(0, 2)).cast("bigint"),
             failed_orders=(F.col("payment_status_id") == 2).cast("bigint")),
        part(unique, declined_id=F.when(F.col("status_id") == 2, F.col("attempt_id")),
             refund_n=F.size("refunds").cast("bigint")),
        part(methods, payment_methods=one),
        part(returns, returns=one),
    ])
    agg = stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
                      F.count_distinct("declined_id").alias("declined_attempts"),
                      F.coalesce(F.sum("refund_n"), F.lit(0)).cast("bigint").alias("refunds"))
    paid_share = F.when(F.col("orders") > 0, F.col("paid_orders") / F.col("orders"))
    failed_share = F.when(F.col("orders") > 0, F.col("failed_orders") / F.col("orders"))
    return agg.select(
        "shoppers", "orders", "paid_orders", "failed_orders", paid_share.cast("double").alias("paid_share"),
        failed_share.cast("double").alias("failed_share"), F.col("declined_attempts").cast("bigint").alias("declined_attempts"),
        "payment_methods", "returns", "refunds",
        ((F.col("shoppers") >= 1000) & (F.col("orders") >= 5000) & (F.col("payment_methods") >= 1000)).alias("volume_ok"),
        F.coalesce(paid_share > 0.8, F.lit(False)).alias("paid_ok"),
        F.coalesce(failed_share.between(0.03, 0.12), F.lit(False)).alias("failed_ok"),
        ((F.col("declined_attempts") > 0) & (F.col("returns") > 0) & (F.col("refunds") > 0)).alias("presence_ok"),
    )


def model_range_rules() -> list[RowRule]:
    c = F.col
    return [
        RowRule("product_price", "products", c("price").between(0, 999999.99), "product_id"),
        RowRule("product_stock", "products", c("stock_quantity").between(0, 1000000), "product_id"),
        RowRule("category_display_order", "categories", c("display_order").between(0, 1000), "category_id"),
        RowRule("code_percentage", "discount_codes", (c("discount_kind_id") != 0) | (c("value") <= 100), "code_id"),
        RowRule("code_window", "discount_codes", c("ends_at") > c("starts_at"), "code_id"),
    ]


def check_model_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Catalog and code rows outside the admin forms' accepted ranges (nulls pass)."""
    frames = [
        tables[r.table].where(~F.coalesce(r.ok, F.lit(True))).select(
            F.lit(r.name).alias("rule"), F.lit(r.table).alias("table_name"), F.col(r.key).cast("string").alias("row_key")
        )
        for r in model_range_rules()
    ]
    return _stack(frames).distinct()


# Checkout form fields: (field, required, maximum length in characters or None).
CHECKOUT_FIELDS = [
    ("contact_email", True, 256), ("recipient_name", True, 100), ("ship_line1", True, 150),
    ("ship_line2", False, 150), ("ship_city", True, 80), ("ship_region", True, 80),
    ("ship_postal_code", True, 20), ("ship_country_code", True, None),
]


def _email_shape_ok(col: Column) -> Column:
    at_count = F.length(col) - F.length(F.regexp_replace(col, "@", ""))
    return (at_count == 1) & ~col.startswith("@") & ~col.endswith("@")


def check_required_checkout_fields(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order (or other row named by ``key``) and field, the first failing checkout-form check:
    REQUIRED, TOO_LONG, EMAIL_SHAPE (contact_email), COUNTRY_SHAPE (ship_country_code)."""
    problems = []
    for field, required, limit in CHECKOUT_FIELDS:
        c = F.col(field)
        p = F.lit(None).cast("string")
        chain = None
        if required:
            chain = F.when(is_blank(c), F.lit("REQUIRED"))
        if limit is not None:
            cond = F.length(c) > limit
            chain = F.when(cond, F.lit("TOO_LONG")) if chain is None else chain.when(cond, F.lit("TOO_LONG"))
        if field == "contact_email":
            chain = chain.when(~_email_shape_ok(c), F.lit("EMAIL_SHAPE"))
        if field == "ship_country_code":
            chain = chain.when(~trim_space(c).rlike("^[A-Za-z]{2}$"), F.lit("COUNTRY_SHAPE"))
        p = chain if chain is not None else p
        problems.append(F.struct(F.lit(field).alias("field"), p.alias("problem")))
    return (
        orders.select(key, F.explode(F.array(*problems)).alias("p"))
        .where(F.col("p.problem").isNotNull())
        .select(key, F.col("p.field").alias("field"), F.col("p.problem").alias("problem"))
    )


CROSS_TABLE_CHECKS = [
    "dq_failed_without_decline", "dq_failed_without_history", "dq_paid_without_capture", "dq_subtotal_mismatch",
    "dq_status_vs_latest_history", "dq_over_refunded", "dq_over_returned", "dq_detail_cardinality",
    "dq_code_overused", "check_required_checkout_fields",
]


def all_rule_names() -> list[str]:
    names = [r.name for r in row_rules()] + [k.name for k in unique_keys()] + FOREIGN_KEY_RULES
    names += not_null_rule_names() + length_rule_names() + [r.name for r in model_range_rules()] + CROSS_TABLE_CHECKS
    seen, out = set(), []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def dq_violation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its number of violations (0 included), from one stacked job.

    A rule name shared by two families (the same rule declared in the schema and in an
    admin form) adds up both families' rows."""
    t = tables
    rule_rows = [
        dq_row_checks(t).select("rule"),
        dq_unique_keys(t).select("rule"),
        dq_foreign_keys(t).select("rule"),
        dq_not_null(t).select("rule"),
        dq_lengths(t).select("rule"),
        check_model_ranges(t).select("rule"),
        dq_failed_without_decline(t["shop_orders"], t["payment_attempts"]).select(F.lit("dq_failed_without_decline").alias("rule")),
        dq_failed_without_history(t["shop_orders"], t["status_history"]).select(F.lit("dq_failed_without_history").alias("rule")),
        dq_paid_without_capture(t["shop_orders"], t["payment_attempts"]).select(F.lit("dq_paid_without_capture").alias("rule")),
        dq_subtotal_mismatch(t["shop_orders"], t["order_lines"]).select(F.lit("dq_subtotal_mismatch").alias("rule")),
        dq_status_vs_latest_history(t["shop_orders"], t["status_history"]).select(F.lit("dq_status_vs_latest_history").alias("rule")),
        dq_over_refunded(t["payment_attempts"]).select(F.lit("dq_over_refunded").alias("rule")),
        dq_over_returned(t["order_lines"], t["order_returns"]).select(F.lit("dq_over_returned").alias("rule")),
        dq_detail_cardinality(t["payment_methods"]).select(F.lit("dq_detail_cardinality").alias("rule")),
        dq_code_overused(t["discount_codes"], t["shop_orders"]).select(F.lit("dq_code_overused").alias("rule")),
        check_required_checkout_fields(t["shop_orders"]).select(F.lit("check_required_checkout_fields").alias("rule")),
    ]
    counts = _stack(rule_rows).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    spark = t["shop_orders"].sparkSession
    names = spark.createDataFrame([(n,) for n in all_rule_names()], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks with a fixed result
# ---------------------------------------------------------------------------------------

DQ_FAILED_WITHOUT_DECLINE_SQL = """
SELECT order_id, order_number FROM shop_orders o WHERE payment_status_id = 2
AND NOT EXISTS (SELECT 1 FROM payment_attempts a WHERE a.order_id = o.order_id AND a.decline_reason_id IS NOT NULL)
"""

DQ_FAILED_WITHOUT_HISTORY_SQL = """
SELECT order_id, order_number FROM shop_orders o WHERE payment_status_id = 2
AND NOT EXISTS (SELECT 1 FROM status_history h WHERE h.order_id = o.order_id AND h.reason_id = 3)
"""

DQ_PAID_WITHOUT_CAPTURE_SQL = """
SELECT order_id, order_number, payment_status_id FROM shop_orders o WHERE payment_status_id IN (1, 3, 4)
AND NOT EXISTS (SELECT 1 FROM payment_attempts a WHERE a.order_id = o.order_id AND a.status_id = 1)
"""

DQ_SUBTOTAL_MISMATCH_SQL = """
SELECT o.order_id, o.subtotal, CAST(l.lines_total AS DECIMAL(18,2)) AS lines_total
FROM shop_orders o JOIN (SELECT order_id, SUM(unit_price * quantity) AS lines_total FROM order_lines GROUP BY order_id) l
  ON l.order_id = o.order_id
WHERE o.subtotal <> l.lines_total
"""

DQ_STATUS_VS_LATEST_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (order_id) order_id, to_status_id, history_id FROM status_history
           ORDER BY order_id, changed_at DESC, history_id DESC)
SELECT o.order_id, o.order_status_id, h.to_status_id AS latest_to_status_id, h.history_id AS latest_history_id
FROM shop_orders o JOIN h ON h.order_id = o.order_id WHERE o.order_status_id IS DISTINCT FROM h.to_status_id
"""

DQ_OVER_REFUNDED_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts),
t AS (SELECT attempt_id, SUM(r.amount) AS total FROM (SELECT attempt_id, UNNEST(refunds) AS r FROM a) GROUP BY attempt_id)
SELECT a.attempt_id, a.order_id, a.amount, CAST(COALESCE(t.total, 0) AS DECIMAL(18,2)) AS refunds_total
FROM a LEFT JOIN t ON t.attempt_id = a.attempt_id WHERE a.amount < COALESCE(t.total, 0)
"""

DQ_OVER_RETURNED_SQL = """
WITH r AS (SELECT l.order_line_id AS line_id, SUM(l.quantity) AS returned
           FROM (SELECT UNNEST(lines) AS l FROM order_returns) GROUP BY 1)
SELECT ol.line_id, ol.order_id, ol.quantity, CAST(r.returned AS BIGINT) AS returned
FROM order_lines ol JOIN r ON r.line_id = ol.line_id WHERE ol.quantity < r.returned
"""

DQ_DETAIL_CARDINALITY_SQL = """
SELECT method_id, method_type_id,
       CAST((card IS NOT NULL)::INT + (wallet IS NOT NULL)::INT + (bank IS NOT NULL)::INT AS INTEGER) AS details
FROM payment_methods
WHERE (card IS NOT NULL)::INT + (wallet IS NOT NULL)::INT + (bank IS NOT NULL)::INT <> 1
"""

DQ_CODE_OVERUSED_SQL = """
WITH r AS (SELECT upper(regexp_replace(discount_code, '^[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+$', '', 'g')) AS nc,
                  COUNT(*) AS n FROM shop_orders WHERE discount_code IS NOT NULL GROUP BY 1)
SELECT d.code_id, d.normalized_code, d.usage_limit, CAST(COALESCE(r.n, 0) AS BIGINT) AS redemptions
FROM discount_codes d LEFT JOIN r ON r.nc = d.normalized_code
WHERE d.usage_limit IS NOT NULL AND d.usage_limit < COALESCE(r.n, 0)
"""

CHECK_MODEL_RANGES_SQL = """
SELECT 'product_price' AS rule, 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key FROM products
  WHERE NOT (price BETWEEN 0 AND 999999.99)
UNION SELECT 'product_stock', 'products', CAST(product_id AS VARCHAR) FROM products
  WHERE NOT (stock_quantity BETWEEN 0 AND 1000000)
UNION SELECT 'category_display_order', 'categories', CAST(category_id AS VARCHAR) FROM categories
  WHERE NOT (display_order BETWEEN 0 AND 1000)
UNION SELECT 'code_percentage', 'discount_codes', CAST(code_id AS VARCHAR) FROM discount_codes
  WHERE NOT (discount_kind_id <> 0 OR value <= 100)
UNION SELECT 'code_window', 'discount_codes', CAST(code_id AS VARCHAR) FROM discount_codes WHERE NOT (ends_at > starts_at)
"""

VOLUME_AND_RATIO_CHECKS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts),
v AS (
    SELECT (SELECT COUNT(*) FROM shoppers) AS shoppers, (SELECT COUNT(*) FROM shop_orders) AS orders,
           (SELECT COUNT(*) FROM shop_orders WHERE payment_status_id NOT IN (0, 2)) AS paid_orders,
           (SELECT COUNT(*) FROM shop_orders WHERE payment_status_id = 2) AS failed_orders,
           (SELECT COUNT(*) FROM a WHERE status_id = 2) AS declined_attempts,
           (SELECT COUNT(*) FROM payment_methods) AS payment_methods,
           (SELECT COUNT(*) FROM order_returns) AS returns,
           (SELECT CAST(COALESCE(SUM(len(refunds)), 0) AS BIGINT) FROM a) AS refunds
)
SELECT shoppers, orders, paid_orders, failed_orders,
       CASE WHEN orders > 0 THEN paid_orders / orders END AS paid_share,
       CASE WHEN orders > 0 THEN failed_orders / orders END AS failed_share,
       declined_attempts, payment_methods, returns, refunds,
       shoppers >= 1000 AND orders >= 5000 AND payment_methods >= 1000 AS volume_ok,
       COALESCE(paid_orders / NULLIF(orders, 0) > 0.8, false) AS paid_ok,
       COALESCE(failed_orders / NULLIF(orders, 0) BETWEEN 0.03 AND 0.12, false) AS failed_ok,
       declined_attempts > 0 AND returns > 0 AND refunds > 0 AS presence_ok
FROM v
"""
