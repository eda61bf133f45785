"""Cart pricing and checkout rules in bulk: cart totals, live discount evaluation, checkout
quotes, shipping, served countries, idempotency keys and the set-based discount rules.

Carts arrive at least once, so identical snapshots are collapsed by cart id first. Cart
lines are exploded next to their cart (bounded by one cart), joined to products (a
dimension; Spark picks a size-checked broadcast, and adaptive skew handling splits the
best-selling product's partition otherwise), and rolled back up per cart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import money, normalise_code, round_half_even, round_half_up, trim_space, trim_sql
from storelens.functions.joins import left_join_skipping_nulls
from storelens.functions.numbering import number_rows
from storelens.operators.admin import REDEMPTIONS_SQL, code_redemptions

FREE_SHIPPING_FROM = 100
SHIPPING_CHARGE = 8


def distinct_carts(carts: DataFrame) -> DataFrame:
    """One row per cart: repeated snapshots share cart_id and are identical."""
    return carts.dropDuplicates(["cart_id"])


def cart_lines(carts: DataFrame) -> DataFrame:
    """(cart_id, position, product_id, quantity) of distinct carts; position is 1-based."""
    return (
        distinct_carts(carts)
        .select("cart_id", F.posexplode("lines").alias("pos", "l"))
        .select("cart_id", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("l.product_id").alias("product_id"), F.col("l.quantity").alias("quantity"))
    )


def cart_rollup(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct cart, over lines with quantity > 0: line and unit counts, subtotal at
    current prices, and flags for missing/inactive products and lines above stock."""
    lines = cart_lines(carts).where(F.col("quantity") > 0)
    prices = products.select("product_id", "price", "is_active", "stock_quantity")
    priced = left_join_skipping_nulls(lines, prices, "product_id")
    unbuyable = F.col("price").isNull() | ~F.coalesce(F.col("is_active"), F.lit(False))
    per_cart = priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("unit_count"),
        F.sum(F.col("price") * F.col("quantity")).alias("subtotal"),
        F.max(unbuyable.cast("int")).alias("any_unbuyable"),
        F.max((F.col("quantity") > F.col("stock_quantity")).cast("int")).alias("any_short"),
    )
    everyone = distinct_carts(carts).select(
        "cart_id", "discount_code", "updated_at", "checkout_token", "ship_country_code", "submitted_at",
        "shopper_id", "session_key",
    )
    return everyone.join(per_cart, "cart_id", "left").select(
        "cart_id", "discount_code", "updated_at", "checkout_token", "ship_country_code", "submitted_at",
        "shopper_id", "session_key",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("unit_count"), F.lit(0)).cast("bigint").alias("unit_count"),
        money(F.coalesce(F.col("subtotal"), F.lit(0))).alias("subtotal"),
        (F.coalesce(F.col("any_unbuyable"), F.lit(0)) == 1).alias("any_unbuyable"),
        (F.coalesce(F.col("any_short"), F.lit(0)) == 1).alias("any_short"),
    )


def unique_codes(discount_codes: DataFrame) -> DataFrame:
    """One code per normalized code (the smallest id if a code was stored twice)."""
    return discount_codes.groupBy("normalized_code").agg(
        F.min_by(F.struct(*[c for c in discount_codes.columns if c != "normalized_code"]), "code_id").alias("c")
    ).select("normalized_code", "c.*")


def discount_decision(entered: Column, at: Column, subtotal: Column) -> tuple[Column, Column]:
    """Reason and amount of the live discount rule, over columns of a joined code row
    (code_id, is_active, starts_at, ends_at, minimum_subtotal, usage_limit, uses,
    discount_kind_id, value, maximum_discount). Checks run in order; first failure wins."""
    reason = (
        F.when(trim_space(entered) == "", "BLANK")
        .when(F.col("code_id").isNull(), "UNKNOWN")
        .when(~F.col("is_active"), "INACTIVE")
        .when((at < F.col("starts_at")) | (at > F.col("ends_at")), "OUTSIDE_WINDOW")
        .when(subtotal < F.col("minimum_subtotal"), "BELOW_MINIMUM")
        .when(F.col("usage_limit").isNotNull() & (F.col("uses") >= F.col("usage_limit")), "USAGE_LIMIT")
        .otherwise("APPLIED")
    )
    raw = F.when(
        F.col("discount_kind_id") == codes.DISCOUNT_PERCENTAGE, subtotal * F.col("value") / 100
    ).otherwise(F.col("value"))
    capped = F.when(F.col("maximum_discount").isNotNull(), F.least(raw, F.col("maximum_discount"))).otherwise(raw)
    amount = F.when(reason == "APPLIED", round_half_even(F.least(subtotal, capped), 2)).otherwise(F.lit(0))
    return reason, money(amount)


def evaluate_discounts(carts: DataFrame, discount_codes: DataFrame, products: DataFrame, orders: DataFrame,
                       rollup: DataFrame | None = None) -> DataFrame:
    """Each cart's entered code checked against the live rules at the cart's update time."""
    rollup = rollup if rollup is not None else cart_rollup(carts, products)
    entered = rollup.where(F.col("discount_code").isNotNull()).withColumn(
        "normalized_code", normalise_code(F.col("discount_code"))
    )
    uses = code_redemptions(orders).withColumnRenamed("redemptions", "uses")
    joined = (
        entered.join(unique_codes(discount_codes).drop("code"), "normalized_code", "left")
        .join(uses, "normalized_code", "left")
        .withColumn("uses", F.coalesce(F.col("uses"), F.lit(0)))
    )
    reason, amount = discount_decision(F.col("discount_code"), F.col("updated_at"), F.col("subtotal"))
    return joined.select(
        "cart_id", F.col("discount_code").alias("entered_code"),
        F.when(trim_space(F.col("discount_code")) != "", F.col("code_id")).alias("code_id"),
        reason.alias("reason"), (reason == "APPLIED").alias("is_valid"), "subtotal", amount.alias("amount"),
    )


def cart_summary(carts: DataFrame, products: DataFrame, discount_codes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cart: lines, units, subtotal at current prices, unbuyable flag, discount and total."""
    rollup = cart_rollup(carts, products)
    disc = evaluate_discounts(carts, discount_codes, products, orders, rollup).select(
        "cart_id", F.col("amount").alias("discount")
    )
    joined = rollup.join(disc, "cart_id", "left")
    discount = money(F.coalesce(F.col("discount"), F.lit(0)))
    return joined.select(
        "cart_id", "line_count", "unit_count", "subtotal",
        (F.col("any_unbuyable") | F.col("any_short")).alias("has_unavailable"),
        discount.alias("discount"),
        money(F.greatest(F.lit(0), F.col("subtotal") - discount)).alias("cart_total"),
    )


def served_country(raw: Column) -> tuple[Column, Column]:
    country = F.upper(trim_space(raw))
    return country, F.coalesce(country.isin(*codes.SERVED_COUNTRIES), F.lit(False))


def ship_country_supported(carts: DataFrame) -> DataFrame:
    """Submitted carts with the normalised shipping country and whether the store serves it."""
    country, ok = served_country(F.col("ship_country_code"))
    return distinct_carts(carts).where(F.col("checkout_token").isNotNull()).select(
        "cart_id", country.alias("country"), ok.alias("supported")
    )


def shipping_for(subtotal: Column, discount: Column) -> Column:
    return money(F.when(subtotal - discount >= FREE_SHIPPING_FROM, F.lit(0)).otherwise(F.lit(SHIPPING_CHARGE)))


def price_carts(carts: DataFrame, products: DataFrame, discount_codes: DataFrame, orders: DataFrame) -> DataFrame:
    """Checkout quote per submitted cart: first failing check in checkout order, else money."""
    rollup = cart_rollup(carts, products).where(F.col("checkout_token").isNotNull())
    disc = evaluate_discounts(carts, discount_codes, products, orders, rollup).select(
        "cart_id", "is_valid", F.col("amount").alias("disc")
    )
    joined = rollup.join(disc, "cart_id", "left")
    _, supported = served_country(F.col("ship_country_code"))
    outcome = (
        F.when(~supported, "UNSUPPORTED_COUNTRY")
        .when(F.col("line_count") == 0, "EMPTY")
        .when(F.col("any_unbuyable"), "UNAVAILABLE")
        .when(F.col("discount_code").isNotNull() & ~F.coalesce(F.col("is_valid"), F.lit(False)), "DISCOUNT_INVALID")
        .when(F.col("any_short"), "OUT_OF_STOCK")
        .otherwise("OK")
    )
    ok = outcome == "OK"
    discount = money(F.coalesce(F.col("disc"), F.lit(0)))
    shipping = shipping_for(F.col("subtotal"), discount)
    return joined.select(
        "cart_id", outcome.alias("outcome"),
        F.when(ok, F.col("subtotal")).alias("subtotal"),
        F.when(ok, discount).alias("discount"),
        F.when(ok, shipping).alias("shipping"),
        F.when(ok, money(F.col("subtotal") - discount + shipping)).alias("total"),
    )


def shipping_and_total(orders: DataFrame) -> DataFrame:
    """Recomputed shipping and total per order, and whether the stored values agree."""
    shipping = shipping_for(F.col("subtotal"), F.col("discount_total"))
    total = money(F.col("subtotal") - F.col("discount_total") + shipping)
    return orders.select(
        "order_id", "subtotal", "discount_total", "shipping_total", "total",
        shipping.alias("expected_shipping"), total.alias("expected_total"),
        F.coalesce((F.col("shipping_total") == shipping) & (F.col("total") == total), F.lit(False)).alias("matches"),
    )


SHIPPING_AND_TOTAL_SQL = """
WITH x AS (
    SELECT order_id, subtotal, discount_total, shipping_total, total,
           CAST(CASE WHEN subtotal - discount_total >= 100 THEN 0 ELSE 8 END AS DECIMAL(18,2)) AS expected_shipping
    FROM shop_orders
)
SELECT *, CAST(subtotal - discount_total + expected_shipping AS DECIMAL(18,2)) AS expected_total,
       COALESCE(shipping_total = expected_shipping AND total = subtotal - discount_total + expected_shipping, false) AS matches
FROM x
"""


def checkout_key(cart_id: Column, token: Column) -> tuple[Column, Column]:
    """(cart_hex, key): the cart id as 32 lower-case hex digits, and the SHA-256 hex of
    cart_hex + ":" + token over UTF-8 text."""
    cart_hex = F.lower(F.regexp_replace(cart_id, "-", ""))
    return cart_hex, F.sha2(F.concat(cart_hex, F.lit(":"), token), 256)


def checkout_keys(carts: DataFrame) -> DataFrame:
    """Idempotency key of each submitted (cart, token)."""
    pairs = carts.where(F.col("checkout_token").isNotNull()).select("cart_id", "checkout_token").distinct()
    cart_hex, key = checkout_key(F.col("cart_id"), F.col("checkout_token"))
    return pairs.select("cart_id", "checkout_token", cart_hex.alias("cart_hex"), key.alias("checkout_key"))


CHECKOUT_KEYS_SQL = """
SELECT cart_id, checkout_token, lower(replace(cart_id, '-', '')) AS cart_hex,
       sha256(lower(replace(cart_id, '-', '')) || ':' || checkout_token) AS checkout_key
FROM (SELECT DISTINCT cart_id, checkout_token FROM carts WHERE checkout_token IS NOT NULL)
"""


def dedupe_checkouts(carts: DataFrame) -> DataFrame:
    """One row per checkout key: first submission time and number of submissions."""
    cart_hex, key = checkout_key(F.col("cart_id"), F.col("checkout_token"))
    return (
        carts.where(F.col("checkout_token").isNotNull())
        .groupBy(key.alias("checkout_key"))
        .agg(
            F.min("cart_id").alias("cart_id"), F.min("checkout_token").alias("checkout_token"),
            F.min("submitted_at").alias("first_submitted_at"), F.count(F.lit(1)).alias("submissions"),
        )
    )


DEDUPE_CHECKOUTS_SQL = """
SELECT sha256(lower(replace(cart_id, '-', '')) || ':' || checkout_token) AS checkout_key,
       MIN(cart_id) AS cart_id, MIN(checkout_token) AS checkout_token,
       MIN(submitted_at) AS first_submitted_at, COUNT(*) AS submissions
FROM carts WHERE checkout_token IS NOT NULL GROUP BY 1
"""


def mask_emails(shoppers: DataFrame) -> DataFrame:
    from storelens.functions.columns import mask_email

    return shoppers.select("shopper_id", mask_email(F.col("email")).alias("masked_email"))


MASK_EMAILS_SQL = """
SELECT shopper_id, CASE WHEN email IS NOT NULL THEN lower(left(email, 1)) || '***@' || split_part(email, '@', -1) END AS masked_email
FROM shoppers
"""


def redemptions(orders: DataFrame, discount_codes: DataFrame) -> DataFrame:
    """Orders whose entered code (trimmed, upper-cased) equals a code's normalized code."""
    keyed = orders.where(F.col("discount_code").isNotNull()).withColumn(
        "normalized_code", normalise_code(F.col("discount_code"))
    )
    return keyed.join(discount_codes, "normalized_code", "inner")


def enforce_usage_limits(orders: DataFrame, discount_codes: DataFrame) -> DataFrame:
    """Number each code's redemptions by time (earliest first) and flag those over the limit.
    The per-code numbering is skew-safe: a very popular code spreads over partitions."""
    red = redemptions(
        orders.select("order_id", "created_at", "discount_code"),
        discount_codes.select("code_id", "normalized_code", "usage_limit"),
    )
    numbered = number_rows(red, [F.col("created_at").asc(), F.col("order_id").asc()], name="use_number", keys=["code_id"])
    return numbered.select(
        "order_id", "code_id", "created_at", F.col("use_number").cast("int").alias("use_number"), "usage_limit",
        (F.col("usage_limit").isNull() | (F.col("use_number") <= F.col("usage_limit"))).alias("within_limit"),
    )


ENFORCE_USAGE_LIMITS_SQL = f"""
WITH r AS (
    SELECT o.order_id, d.code_id, o.created_at, d.usage_limit
    FROM shop_orders o JOIN discount_codes d ON d.normalized_code = upper({trim_sql("o.discount_code")})
    WHERE o.discount_code IS NOT NULL
)
SELECT order_id, code_id, created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY code_id ORDER BY created_at, order_id) AS INTEGER) AS use_number, usage_limit,
       usage_limit IS NULL OR ROW_NUMBER() OVER (PARTITION BY code_id ORDER BY created_at, order_id) <= usage_limit AS within_limit
FROM r
"""


def rule_discount() -> Column:
    """The set-based discount of ``subtotal`` under a code's columns: a percentage rounded half
    away from zero, then capped by the maximum; a fixed amount capped by the subtotal only."""
    pct = round_half_up(F.col("subtotal") * F.col("value") / 100, 2)
    pct = F.when(F.col("maximum_discount").isNotNull() & (F.col("maximum_discount") < pct),
                 F.col("maximum_discount")).otherwise(pct)
    fixed = F.when(F.col("value") > F.col("subtotal"), F.col("subtotal")).otherwise(F.col("value"))
    return money(F.when(F.col("discount_kind_id") == codes.DISCOUNT_PERCENTAGE, pct)
                 .when(F.col("discount_kind_id") == codes.DISCOUNT_FIXED, fixed))


def discount_amounts_seed_rule(orders: DataFrame, discount_codes: DataFrame) -> DataFrame:
    """The set-based discount rule per redemption, compared with the stored discount."""
    red = redemptions(
        orders.select("order_id", "subtotal", "discount_total", "discount_code"),
        discount_codes.select("code_id", "normalized_code", "discount_kind_id", "value", "maximum_discount"),
    )
    rule = rule_discount()
    return red.select(
        "order_id", "code_id", "subtotal", "discount_total", rule.alias("rule_discount"),
        F.coalesce(rule == F.col("discount_total"), F.lit(False)).alias("matches"),
    )


DISCOUNT_AMOUNTS_SEED_RULE_SQL = f"""
WITH r AS (
    SELECT o.order_id, d.code_id, o.subtotal, o.discount_total, d.discount_kind_id, d.value, d.maximum_discount,
           CAST(ROUND(o.subtotal * d.value * 0.01, 2) AS DECIMAL(18,2)) AS pct
    FROM shop_orders o JOIN discount_codes d ON d.normalized_code = upper({trim_sql("o.discount_code")})
    WHERE o.discount_code IS NOT NULL
), x AS (
    SELECT order_id, code_id, subtotal, discount_total,
           CAST(CASE WHEN discount_kind_id = 0 THEN
                    CASE WHEN maximum_discount IS NOT NULL AND maximum_discount < pct THEN maximum_discount ELSE pct END
                WHEN discount_kind_id = 1 THEN CASE WHEN value > subtotal THEN subtotal ELSE value END
           END AS DECIMAL(18,2)) AS rule_discount
    FROM r
)
SELECT *, COALESCE(rule_discount = discount_total, false) AS matches FROM x
"""


# Reference SQL shared by the cart reads: distinct carts, their lines, per-cart rollup and
# the live discount evaluation.
CART_BASE_SQL = f"""
c AS (SELECT DISTINCT ON (cart_id) * FROM carts),
cl AS (SELECT cart_id, UNNEST(lines) AS l FROM c),
lp AS (
    SELECT cl.cart_id, cl.l.quantity AS quantity, p.price, p.is_active, p.stock_quantity
    FROM cl LEFT JOIN products p ON p.product_id = cl.l.product_id WHERE cl.l.quantity > 0
),
roll AS (
    SELECT c.cart_id, c.discount_code, c.updated_at, c.checkout_token, c.ship_country_code,
           CAST(COUNT(lp.quantity) AS BIGINT) AS line_count,
           CAST(COALESCE(SUM(lp.quantity), 0) AS BIGINT) AS unit_count,
           CAST(COALESCE(SUM(lp.price * lp.quantity), 0) AS DECIMAL(18,2)) AS subtotal,
           COALESCE(BOOL_OR(lp.quantity IS NOT NULL AND (lp.price IS NULL OR NOT COALESCE(lp.is_active, false))), false) AS any_unbuyable,
           COALESCE(BOOL_OR(lp.quantity > lp.stock_quantity), false) AS any_short
    FROM c LEFT JOIN lp ON lp.cart_id = c.cart_id GROUP BY ALL
),
uc AS (SELECT DISTINCT ON (normalized_code) * FROM discount_codes ORDER BY normalized_code, code_id),
uses AS ({REDEMPTIONS_SQL}),
ev0 AS (
    SELECT roll.*, uc.code_id, uc.is_active, uc.starts_at, uc.ends_at, uc.minimum_subtotal, uc.usage_limit,
           uc.discount_kind_id, uc.value, uc.maximum_discount, COALESCE(uses.redemptions, 0) AS uses
    FROM roll LEFT JOIN uc ON uc.normalized_code = upper({trim_sql("roll.discount_code")})
              LEFT JOIN uses ON uses.normalized_code = upper({trim_sql("roll.discount_code")})
    WHERE roll.discount_code IS NOT NULL
),
ev1 AS (
    SELECT *, CASE WHEN {trim_sql("discount_code")} = '' THEN 'BLANK'
                   WHEN code_id IS NULL THEN 'UNKNOWN'
                   WHEN NOT is_active THEN 'INACTIVE'
                   WHEN updated_at < starts_at OR updated_at > ends_at THEN 'OUTSIDE_WINDOW'
                   WHEN subtotal < minimum_subtotal THEN 'BELOW_MINIMUM'
                   WHEN usage_limit IS NOT NULL AND uses >= usage_limit THEN 'USAGE_LIMIT'
                   ELSE 'APPLIED' END AS reason,
              CASE WHEN discount_kind_id = 0 THEN subtotal * value * 0.01 ELSE value END AS raw_amount
    FROM ev0
),
ev AS (
    SELECT cart_id, discount_code AS entered_code,
           CASE WHEN {trim_sql("discount_code")} <> '' THEN code_id END AS code_id, reason,
           reason = 'APPLIED' AS is_valid, subtotal,
           CAST(CASE WHEN reason = 'APPLIED' THEN round_even(CAST(LEAST(subtotal,
                CASE WHEN maximum_discount IS NOT NULL THEN LEAST(raw_amount, maximum_discount) ELSE raw_amount END)
                AS DECIMAL(38,6)), 2) ELSE 0 END AS DECIMAL(18,2)) AS amount
    FROM ev1
)"""

EVALUATE_DISCOUNTS_SQL = f"WITH {CART_BASE_SQL}\nSELECT * FROM ev"

CART_SUMMARY_SQL = f"""WITH {CART_BASE_SQL}
SELECT roll.cart_id, roll.line_count, roll.unit_count, roll.subtotal, roll.any_unbuyable OR roll.any_short AS has_unavailable,
       CAST(COALESCE(ev.amount, 0) AS DECIMAL(18,2)) AS discount,
       CAST(GREATEST(0, roll.subtotal - COALESCE(ev.amount, 0)) AS DECIMAL(18,2)) AS cart_total
FROM roll LEFT JOIN ev ON ev.cart_id = roll.cart_id
"""

_SERVED = ", ".join(f"'{c}'" for c in codes.SERVED_COUNTRIES)

SHIP_COUNTRY_SUPPORTED_SQL = f"""
SELECT cart_id, upper({trim_sql("ship_country_code")}) AS country,
       COALESCE(upper({trim_sql("ship_country_code")}) IN ({_SERVED}), false) AS supported
FROM (SELECT DISTINCT ON (cart_id) * FROM carts) WHERE checkout_token IS NOT NULL
"""

PRICE_CARTS_SQL = f"""WITH {CART_BASE_SQL},
q AS (
    SELECT roll.*, ev.is_valid, COALESCE(ev.amount, 0) AS disc,
           CASE WHEN NOT COALESCE(upper({trim_sql("roll.ship_country_code")}) IN ({_SERVED}), false) THEN 'UNSUPPORTED_COUNTRY'
                WHEN roll.line_count = 0 THEN 'EMPTY'
                WHEN roll.any_unbuyable THEN 'UNAVAILABLE'
                WHEN roll.discount_code IS NOT NULL AND NOT COALESCE(ev.is_valid, false) THEN 'DISCOUNT_INVALID'
                WHEN roll.any_short THEN 'OUT_OF_STOCK'
                ELSE 'OK' END AS outcome
    FROM roll LEFT JOIN ev ON ev.cart_id = roll.cart_id WHERE roll.checkout_token IS NOT NULL
), s AS (
    SELECT *, CASE WHEN subtotal - disc >= 100 THEN 0 ELSE 8 END AS ship FROM q
)
SELECT cart_id, outcome,
       CASE WHEN outcome = 'OK' THEN subtotal END AS subtotal,
       CAST(CASE WHEN outcome = 'OK' THEN disc END AS DECIMAL(18,2)) AS discount,
       CAST(CASE WHEN outcome = 'OK' THEN ship END AS DECIMAL(18,2)) AS shipping,
       CAST(CASE WHEN outcome = 'OK' THEN subtotal - disc + ship END AS DECIMAL(18,2)) AS total
FROM s
"""
