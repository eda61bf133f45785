"""Pricing, discount and lifecycle rules: DuckDB cross-checks, brute-force folds and
hand-made edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.operators import lifecycle as L
from storelens.operators import pricing as P
from storelens.plans import checkout as cjobs
from storelens.plans import lifecycle as ljobs
from storelens.sources.tables import DDL
from tests.oracle import assert_same

CASES = [
    ("cart_summary", cjobs.cart_summary, P.CART_SUMMARY_SQL),
    ("evaluate_discounts", cjobs.evaluate_discounts, P.EVALUATE_DISCOUNTS_SQL),
    ("price_carts", cjobs.price_carts, P.PRICE_CARTS_SQL),
    ("ship_country_supported", cjobs.ship_country_supported, P.SHIP_COUNTRY_SUPPORTED_SQL),
    ("shipping_and_total", cjobs.shipping_and_total, P.SHIPPING_AND_TOTAL_SQL),
    ("checkout_keys", cjobs.checkout_keys, P.CHECKOUT_KEYS_SQL),
    ("dedupe_checkouts", cjobs.dedupe_checkouts, P.DEDUPE_CHECKOUTS_SQL),
    ("mask_emails", cjobs.mask_emails, P.MASK_EMAILS_SQL),
    ("enforce_usage_limits", cjobs.enforce_usage_limits, P.ENFORCE_USAGE_LIMITS_SQL),
    ("discount_amounts_seed_rule", cjobs.discount_amounts_seed_rule, P.DISCOUNT_AMOUNTS_SEED_RULE_SQL),
    ("next_statuses", ljobs.next_statuses, L.NEXT_STATUSES_SQL),
    ("return_proration", ljobs.return_proration, L.RETURN_PRORATION_SQL),
    ("rollup_refunds_to_orders", ljobs.rollup_refunds_to_orders, L.ROLLUP_REFUNDS_TO_ORDERS_SQL),
    ("sync_order_status_from_history", ljobs.sync_order_status_from_history, L.SYNC_ORDER_STATUS_FROM_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, job, sql):
    assert_same(job(spark, root), con, sql, name)


def sequential_status_changes(orders, requests):
    """Plain loop over requests in arrival order: the definition of the batch job."""
    allowed = {(0, 1), (0, 4), (1, 2), (1, 4), (2, 3)}
    status = dict(orders)
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        oid = r["order_id"]
        exists = oid in status
        before = status.get(oid)
        if (r["expected_status_id"], r["new_status_id"]) not in allowed:
            res = 3
        elif not exists:
            res = 1
        elif before != r["expected_status_id"]:
            res = 2
        else:
            res = 0
            status[oid] = r["new_status_id"]
        out[r["request_id"]] = (oid, res, before, status.get(oid))
    return out


def test_apply_status_changes_equals_sequential_loop(spark, root):
    import pyarrow.parquet as pq

    orders = pq.read_table(f"{root}/shop_orders.parquet", columns=["order_id", "order_status_id"]).to_pylist()
    requests = pq.read_table(f"{root}/status_requests.parquet").to_pylist()
    expected = sequential_status_changes([(o["order_id"], o["order_status_id"]) for o in orders], requests)
    got = {r.request_id: (r.order_id, r.result, r.status_before, r.status_after)
           for r in ljobs.apply_status_changes(spark, root).collect()}
    assert got == expected


def test_status_fold_example(spark):
    # Made-up orders and admin requests.
    t = dt.datetime(2026, 1, 1, 12, 0)
    orders = spark.createDataFrame([(7, 2), (8, 0)], "order_id bigint, order_status_id smallint")
    reqs = spark.createDataFrame(
        [(1, 7, 2, 1, t), (2, 7, 1, 2, t + dt.timedelta(1)), (4, 7, 2, 3, t + dt.timedelta(2)),
         (3, 7, 2, 3, t + dt.timedelta(2)), (5, 99, 0, 1, t), (6, 99, 3, 0, t), (9, 8, 0, 4, t)],
        "request_id bigint, order_id bigint, expected_status_id smallint, new_status_id smallint, requested_at timestamp",
    )
    got = {r.request_id: (r.result, r.status_before, r.status_after)
           for r in L.apply_status_changes(orders, reqs).collect()}
    # Equal times fall back to request id: request 3 applies, request 4 is then stale.
    assert got == {1: (3, 2, 2), 2: (2, 2, 2), 3: (0, 2, 3), 4: (2, 3, 3), 5: (1, None, None),
                   6: (3, None, None), 9: (0, 0, 4)}


def test_status_change_job_writes_orders_and_history(spark, root, tmp_path):
    out = str(tmp_path / "status")
    results = ljobs.apply_status_changes(spark, root, out)
    applied = results.where("result = 0").count()
    history = spark.read.parquet(f"{out}/status_history")
    base = spark.read.parquet(f"{root}/status_history.parquet")
    first_count = history.count()
    assert first_count == base.count() + applied
    assert history.select("history_id").distinct().count() == base.select("history_id").distinct().count() + applied
    orders = spark.read.parquet(f"{out}/shop_orders")
    assert orders.count() == spark.read.parquet(f"{root}/shop_orders.parquet").count()
    # Rerun after a completed run rewrites identical tables.
    ljobs.apply_status_changes(spark, root, out)
    assert spark.read.parquet(f"{out}/status_history").count() == first_count


def test_discount_rule_edges(spark):
    # Made-up carts and codes exercising each check, both window edges and half-cent rounding.
    t0 = dt.datetime(2026, 3, 1)
    codes = spark.createDataFrame([
        (1, "save10", "SAVE10", 0, Decimal("10.00"), Decimal("0.00"), None, t0, t0 + dt.timedelta(10), True, None),
        (2, "OLD", "OLD", 1, Decimal("5.00"), Decimal("0.00"), None, t0, t0 + dt.timedelta(10), False, None),
        (3, "BIG", "BIG", 1, Decimal("50.00"), Decimal("100.00"), None, t0, t0 + dt.timedelta(10), True, None),
        (4, "CAP", "CAP", 0, Decimal("50.00"), Decimal("0.00"), Decimal("3.00"), t0, t0 + dt.timedelta(10), True, 1),
        (5, "HALF", "HALF", 0, Decimal("12.50"), Decimal("0.00"), None, t0, t0 + dt.timedelta(10), True, None),
    ], DDL["discount_codes"])
    products = spark.createDataFrame(
        [(1, 1, "p", "p", "P1", "s", "d", Decimal("20.10"), 100, "i", None, False, True, t0, t0, 1)], DDL["products"])
    cart = lambda cid, code, at, qty=1: (cid, "u", None, None, code, at, None, None, None, [(1, qty)])
    carts = spark.createDataFrame([
        cart("a", "  save10 ", t0), cart("b", "   ", t0), cart("c", "nope", t0), cart("d", "old", t0),
        cart("e", "SAVE10", t0 + dt.timedelta(10)), cart("f", "SAVE10", t0 + dt.timedelta(10, 1)),
        cart("g", "BIG", t0), cart("h", "CAP", t0), cart("i", "HALF", t0),
    ], DDL["carts"])
    orders = spark.createDataFrame([(1, "CAP")], "order_id bigint, discount_code string")
    got = {r.cart_id: (r.reason, r.amount, r.code_id) for r in P.evaluate_discounts(carts, codes, products, orders).collect()}
    assert got["a"] == ("APPLIED", Decimal("2.01"), 1)
    assert got["b"] == ("BLANK", Decimal("0.00"), None)
    assert got["c"] == ("UNKNOWN", Decimal("0.00"), None)
    assert got["d"] == ("INACTIVE", Decimal("0.00"), 2)
    assert got["e"][0] == "APPLIED" and got["f"][0] == "OUTSIDE_WINDOW"
    assert got["g"][0] == "BELOW_MINIMUM"
    assert got["h"][0] == "USAGE_LIMIT"
    # 20.10 x 12.5 % = 2.5125 -> 2.51 (half to even only matters at exactly half a cent)
    assert got["i"] == ("APPLIED", Decimal("2.51"), 5)


def test_scaled_money_rounds_half_away_from_zero(spark):
    from storelens.functions.columns import scaled_money

    df = spark.createDataFrame([(Decimal("0.01"), Decimal("1.00"), Decimal("2.00")),
                                (Decimal("-0.01"), Decimal("1.00"), Decimal("2.00")),
                                (Decimal("10.00"), Decimal("1.00"), Decimal("3.00"))],
                               "v decimal(18,2), n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(scaled_money(F.col("v"), F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("3.33")]


def test_status_fold_in_small_pieces_equals_sequential_loop(spark, root):
    """Pieces of two requests force many transition tables per order."""
    import pyarrow.parquet as pq

    orders = pq.read_table(f"{root}/shop_orders.parquet", columns=["order_id", "order_status_id"]).to_pylist()
    requests = pq.read_table(f"{root}/status_requests.parquet").to_pylist()
    expected = sequential_status_changes([(o["order_id"], o["order_status_id"]) for o in orders], requests)
    got = {r.request_id: (r.order_id, r.result, r.status_before, r.status_after)
           for r in L.apply_status_changes(spark.read.parquet(f"{root}/shop_orders.parquet"),
                                           spark.read.parquet(f"{root}/status_requests.parquet"), piece_size=2).collect()}
    assert got == expected


def test_hot_order_many_requests_in_pieces(spark):
    """One order receives 500 made-up requests cycling through moves; pieces of 7."""
    import random

    rng = random.Random(3)
    t = dt.datetime(2026, 1, 1)
    moves = [(0, 1), (0, 4), (1, 2), (1, 4), (2, 3), (3, 0), (2, 1)]
    reqs = [(i, 1, *rng.choice(moves), t + dt.timedelta(seconds=i // 3)) for i in range(500)]
    orders = spark.createDataFrame([(1, 0)], "order_id bigint, order_status_id smallint")
    rdf = spark.createDataFrame(
        reqs, "request_id bigint, order_id bigint, expected_status_id smallint, new_status_id smallint, requested_at timestamp")
    expected = sequential_status_changes(
        [(1, 0)], [dict(request_id=r[0], order_id=r[1], expected_status_id=r[2], new_status_id=r[3], requested_at=r[4])
                   for r in reqs])
    got = {r.request_id: (r.order_id, r.result, r.status_before, r.status_after)
           for r in L.apply_status_changes(orders, rdf, piece_size=7).collect()}
    assert got == expected
