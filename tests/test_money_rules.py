"""Money rules against plain Decimal arithmetic on many random made-up cases."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from storelens.functions.columns import scaled_money
from storelens.operators import pricing as P
from storelens.sources.tables import DDL

CENT = Decimal("0.01")


def _money(rng, hi=500):
    return Decimal(rng.randint(0, hi * 100)) / 100


def live_amount(subtotal, kind, value, cap):
    amount = subtotal * value / 100 if kind == 0 else value
    if cap is not None:
        amount = min(amount, cap)
    return min(subtotal, amount).quantize(CENT, rounding=ROUND_HALF_EVEN)


def test_live_discount_amounts(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 1)
    codes, carts, products, expected = [], [], [], {}
    for i in range(300):
        kind = rng.choice([0, 1])
        value = Decimal(rng.choice([5, 10, 12.5, 15, 33, 50, 100])).quantize(CENT) if kind == 0 else _money(rng, 60)
        if value == 0:
            value = Decimal("1.00")
        cap = rng.choice([None, _money(rng, 40) + CENT])
        minimum = rng.choice([Decimal("0.00"), _money(rng, 200)])
        price, qty = _money(rng, 120), rng.randint(1, 4)
        subtotal = price * qty
        at = t0 + dt.timedelta(hours=rng.randint(-48, 48))
        starts, ends = t0 - dt.timedelta(hours=24), t0 + dt.timedelta(hours=24)
        code = f"C{i:03d}"
        codes.append((i, code.lower(), code, kind, value, minimum, cap, starts, ends, True, None))
        products.append((i, 1, "p", f"p{i}", f"S{i}", "s", "d", price, 100, "i", None, False, True, t0, t0, 1))
        # Made-up carts entering each code with padding and lower case.
        carts.append((f"cart{i}", "u", None, None, f"  {code.lower()} ", at, None, None, None, [(i, qty)]))
        if at < starts or at > ends:
            expected[f"cart{i}"] = ("OUTSIDE_WINDOW", Decimal("0.00"))
        elif subtotal < minimum:
            expected[f"cart{i}"] = ("BELOW_MINIMUM", Decimal("0.00"))
        else:
            expected[f"cart{i}"] = ("APPLIED", live_amount(subtotal, kind, value, cap))
    got = P.evaluate_discounts(
        spark.createDataFrame(carts, DDL["carts"]), spark.createDataFrame(codes, DDL["discount_codes"]),
        spark.createDataFrame(products, DDL["products"]),
        spark.createDataFrame([], "order_id bigint, discount_code string"),
    )
    assert {r.cart_id: (r.reason, r.amount) for r in got.collect()} == expected


def test_set_based_discount_rule(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 1, 1)
    codes, orders, expected = [], [], {}
    for i in range(300):
        kind = rng.choice([0, 1])
        value = Decimal(rng.choice([5, 7.5, 10, 12.5, 15, 20])).quantize(CENT) if kind == 0 else _money(rng, 80) + CENT
        cap = rng.choice([None, _money(rng, 30) + CENT])
        subtotal = _money(rng, 400)
        codes.append((i, f"k{i}", f"K{i}", kind, value, Decimal("0.00"), cap, t0, t0, True, None))
        orders.append((i, subtotal, Decimal("0.00"), f" k{i}"))
        if kind == 0:
            rule = (subtotal * value / 100).quantize(CENT, rounding=ROUND_HALF_UP)
            if cap is not None and cap < rule:
                rule = cap
        else:
            rule = subtotal if value > subtotal else value
        expected[i] = rule
    got = P.discount_amounts_seed_rule(
        spark.createDataFrame(orders, "order_id bigint, subtotal decimal(18,2), discount_total decimal(18,2), "
                                      "discount_code string"),
        spark.createDataFrame(codes, DDL["discount_codes"]),
    )
    assert {r.order_id: r.rule_discount for r in got.collect()} == expected


def test_proration_and_shipping(spark):
    rng = random.Random(9)
    rows, expected = [], {}
    for i in range(500):
        value, subtotal = _money(rng, 300), _money(rng, 600) + CENT
        discount = min(subtotal, _money(rng, 100))
        rows.append((i, value, subtotal, discount))
        exact = value * (subtotal - discount) / subtotal
        ship = Decimal("0.00") if subtotal - discount >= 100 else Decimal("8.00")
        expected[i] = (exact.quantize(CENT, rounding=ROUND_HALF_UP), ship)
    df = spark.createDataFrame(rows, "i int, v decimal(18,2), s decimal(18,2), d decimal(18,2)")
    got = df.select("i", scaled_money(F.col("v"), F.col("s") - F.col("d"), F.col("s")).alias("p"),
                    P.shipping_for(F.col("s"), F.col("d")).alias("ship"))
    assert {r.i: (r.p, r.ship) for r in got.collect()} == expected
