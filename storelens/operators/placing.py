"""Placing submitted carts as orders, a whole batch at a time, as checkout does one by one.

:func:`place_orders` decides every submitted cart; the other functions derive the rows that the
placed orders bring to each table, so that a caller can store the decisions first and write the
tables from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import blank_to_null, normalise_code, trim_space, utc_date
from storelens.functions.numbering import number_rows
from storelens.operators.allocation import allocate_stock_with_code_limits, apply_allocation
from storelens.operators.pricing import cart_lines, checkout_key, distinct_carts, price_carts, unique_codes
from storelens.operators.quality import check_required_checkout_fields
from storelens.session import materialize

CONTACT_FIELDS = ["contact_email", "recipient_name", "ship_line1", "ship_line2", "ship_city", "ship_region", "ship_postal_code"]


def _order_number(order_id: Column, at: Column) -> Column:
    """ORD-, the day, and the id times 2654435761 modulo 2^32 (in two halves, so none overflows)."""
    halves = [F.floor(order_id / 65536) % 65536 * 2654435761 % 65536 * 65536, order_id % 65536 * 2654435761]
    scrambled = F.lpad(F.hex((halves[0] + halves[1]) % F.lit(4294967296)), 8, "0")
    return F.concat(F.lit("ORD-"), F.date_format(utc_date(at), "yyMMdd"), F.lit("-"), scrambled)


def place_orders(carts: DataFrame, forms: DataFrame, products: DataFrame, discount_codes: DataFrame,
                 orders: DataFrame) -> DataFrame:
    """The outcome of every submitted cart and, where it is PLACED, its order.

    Checked in this order: ALREADY_PLACED (an order has the cart's checkout key), INVALID_FORM (what
    was typed at checkout is missing or fails the form's rules), the outcomes of
    :func:`storelens.operators.pricing.price_carts`, and NO_STOCK_OR_CODE_USES or another reason of
    the allocation, in which carts take stock and uses of limited codes in order of arrival. Guests
    place orders as shoppers do. New order ids continue after the largest one, in order of arrival.

    Columns: ``cart_id``, ``outcome``, ``n`` (1, 2, ... over placed carts), ``code_id``, and those of
    ``shop_orders``, all null but for placed carts.
    """
    _, key = checkout_key(F.col("cart_id"), F.col("checkout_token"))
    typed = forms.groupBy("cart_id").agg(F.min(F.struct(*CONTACT_FIELDS)).alias("typed")).select("cart_id", "typed.*")
    submitted = distinct_carts(carts).where(F.col("checkout_token").isNotNull()).select(
        "cart_id", "shopper_id", "ship_country_code", "submitted_at", key.alias("checkout_key")).join(typed, "cart_id", "left")
    known = orders.select(F.col("checkout_token").alias("checkout_key"))
    again = submitted.join(known, "checkout_key", "left_semi").select("cart_id", F.lit("ALREADY_PLACED").alias("early"))
    faulty = check_required_checkout_fields(submitted, "cart_id").select("cart_id", F.lit("INVALID_FORM").alias("form")).distinct()
    screened = materialize(submitted.join(again, "cart_id", "left").join(faulty, "cart_id", "left")
                           .withColumn("early", F.coalesce("early", "form")).drop("form"), "screened_carts")
    open_carts = materialize(distinct_carts(carts).join(screened.where("early is null").select("cart_id"), "cart_id", "left_semi"),
                             "open_carts")
    quote = materialize(price_carts(open_carts, products, discount_codes, orders), "cart_quotes")
    ready = open_carts.join(quote.where("outcome = 'OK'").select("cart_id"), "cart_id", "left_semi")
    decisions = materialize(allocate_stock_with_code_limits(ready, products, discount_codes, orders), "cart_allocation")
    placed = number_rows(decisions.where("accepted").select("cart_id", "arrival", "code_id"), [F.col("arrival").asc()], "n")
    names = unique_codes(discount_codes).select("code_id", F.col("code").alias("code_text"))
    won = placed.join(names, "code_id", "left").select("cart_id", "n", "code_id", "code_text")
    lost = decisions.where("not accepted").select("cart_id", "reason")
    joined = (screened.join(quote.withColumnRenamed("outcome", "quoted"), "cart_id", "left")
              .join(lost, "cart_id", "left").join(won, "cart_id", "left"))
    outcome = F.when(F.col("n").isNotNull(), "PLACED").otherwise(F.coalesce("early", F.when(F.col("quoted") != "OK", F.col("quoted")), "reason"))
    order_id = orders.agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar() + F.col("n")
    fields = {
        "order_id": order_id, "order_number": _order_number(order_id, F.col("submitted_at")),
        "checkout_token": F.col("checkout_key"),
        "confirmation_token": F.substring(F.sha2(F.concat("checkout_key", F.lit(":confirmation")), 256), 1, 48),
        "customer_id": F.col("shopper_id"), **{c: trim_space(F.col(c)) for c in CONTACT_FIELDS},
        "ship_line2": trim_space(blank_to_null(F.col("ship_line2"))), "ship_country_code": normalise_code(F.col("ship_country_code")),
        "subtotal": F.col("subtotal"), "discount_total": F.col("discount"), "shipping_total": F.col("shipping"),
        "total": F.col("total"), "discount_code": F.col("code_text"), "order_status_id": F.lit(1), "payment_status_id": F.lit(1),
        "created_at": F.col("submitted_at"),
    }
    return joined.select("cart_id", outcome.alias("outcome"), "n", "code_id", *[
        F.when(F.col("n").isNotNull(), fields[f.name]).cast(f.dataType).alias(f.name) for f in orders.schema])


def _last(rows: DataFrame, column: str) -> Column:
    return rows.agg(F.coalesce(F.max(column), F.lit(0))).scalar()


def as_rows_of(table: DataFrame, rows: DataFrame, **fields: Column) -> DataFrame:
    """``rows`` in the layout of ``table``; fields that are not given are null."""
    return rows.select(*[fields.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])


def new_orders(placed: DataFrame, orders: DataFrame) -> DataFrame:
    return placed.where("outcome = 'PLACED'").select(*orders.columns)


def _bought(placed: DataFrame, carts: DataFrame) -> DataFrame:
    """(cart_id, order_id, product_id, qty) of the placed carts."""
    own = placed.where("outcome = 'PLACED'").select("cart_id", "order_id")
    return cart_lines(carts.join(own, "cart_id", "left_semi")).where("quantity > 0").groupBy("cart_id", "product_id").agg(
        F.sum("quantity").alias("qty")).join(own, "cart_id")


def new_lines(placed: DataFrame, carts: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """One line per order and product, with the product's name, sku and price at this moment."""
    sold = _bought(placed, carts).join(products.select("product_id", "sku", "name", "price"), "product_id")
    numbered = number_rows(sold, [F.col("order_id").asc(), F.col("product_id").asc()], name="k")
    return as_rows_of(lines, numbered, line_id=_last(lines, "line_id") + F.col("k"), order_id=F.col("order_id"),
                       product_id=F.col("product_id"), sku=F.col("sku"), product_name=F.col("name"),
                       unit_price=F.col("price"), quantity=F.col("qty"))


def new_history(placed: DataFrame, history: DataFrame) -> DataFrame:
    """Two rows an order: placed, and its payment captured one microsecond later."""
    paid = F.col("step") == 1
    steps = placed.where("outcome = 'PLACED'").withColumn("step", F.explode(F.array(F.lit(0), F.lit(1))))
    return as_rows_of(
        history, steps, history_id=_last(history, "history_id") + 2 * F.col("n") - 1 + F.col("step"), order_id=F.col("order_id"),
        from_status_id=F.when(paid, 0), to_status_id=F.col("step"), reason_id=F.col("step") + 1,
        changed_by=F.when(~paid, F.col("customer_id")),
        changed_at=F.timestamp_micros(F.unix_micros("created_at") + F.col("step")))


def new_attempts(placed: DataFrame, attempts: DataFrame) -> DataFrame:
    """One captured payment an order, over its total."""
    reference = F.substring(F.sha2(F.concat("checkout_token", F.lit(":capture")), 256), 1, 24)
    return as_rows_of(
        attempts, placed.where("outcome = 'PLACED'"), attempt_id=_last(attempts, "attempt_id") + F.col("n"),
        order_id=F.col("order_id"), attempt_number=F.lit(1), amount=F.col("total"), currency_code=F.lit("USD"), status_id=F.lit(1),
        gateway_reference=F.concat(F.lit("sim_"), reference), attempted_at=F.col("created_at"), refunds=F.array())


def redemptions(placed: DataFrame) -> DataFrame:
    return placed.where("outcome = 'PLACED' and code_id is not null").select(
        "code_id", "order_id", F.col("created_at").alias("redeemed_at"))


def open_carts(placed: DataFrame, carts: DataFrame) -> DataFrame:
    """Carts without those that have become orders."""
    return carts.join(placed.where("outcome = 'PLACED'").select("cart_id"), "cart_id", "left_anti")


def stock_left(placed: DataFrame, carts: DataFrame, products: DataFrame) -> DataFrame:
    """Products with the sold units taken off and their versions raised."""
    sold = placed.select("cart_id", (F.col("outcome") == "PLACED").alias("accepted"))
    return apply_allocation(products, sold, _bought(placed, carts))
