"""Cart operations against plain sequential loops over the same rows, and maintenance
jobs on small made-up tables and whole-table requests."""

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from storelens.operators import maintenance as M
from storelens.sources.tables import DDL


def _distinct_carts(root):
    seen = {}
    for c in pq.read_table(f"{root}/carts.parquet").to_pylist():
        seen.setdefault(c["cart_id"], c)
    return seen


def _products(root):
    return {p["product_id"]: p for p in pq.read_table(f"{root}/products.parquet").to_pylist()}


def expected_upserts(carts, products):
    """Add requests replayed one by one: the definition of upsert_cart_lines."""
    expected = {}
    for cid, cart in carts.items():
        lines = {}
        for i, line in enumerate(cart["lines"] or [], start=1):
            pid, q = line["product_id"], line["quantity"]
            p = products.get(pid)
            if q is None or q < 1:
                out = "REJECTED_QUANTITY"
            elif p is None or not p["is_active"]:
                out = "REJECTED_UNAVAILABLE"
            elif p["stock_quantity"] <= 0:
                out = "REJECTED_NO_STOCK"
            else:
                out = "ADDED"
                lines[pid] = min(lines.get(pid, 0) + q, p["stock_quantity"])
            expected[(cid, i)] = (pid, out, lines.get(pid))
    return expected


def expected_merges(carts, products):
    """Guest carts merged one by one in update order: the definition of merge_carts."""
    guests = {}
    for c in carts:
        if c["session_key"] is not None and c["signed_in_shopper_id"] is not None:
            guests.setdefault(c["signed_in_shopper_id"], []).append(c)
    expected = {}
    for shopper, gs in guests.items():
        gs.sort(key=lambda c: (c["updated_at"], c["cart_id"]))
        owned = [c for c in carts if c["shopper_id"] == shopper]
        target = max(owned, key=lambda c: (c["updated_at"], c["cart_id"])) if owned else gs[0]
        lines = {}
        for line in target["lines"] or []:
            lines[line["product_id"]] = lines.get(line["product_id"], 0) + line["quantity"]
        code = target["discount_code"]
        for g in gs:
            if g["cart_id"] == target["cart_id"]:
                continue
            for line in g["lines"] or []:
                p = products.get(line["product_id"])
                if line["quantity"] is None or line["quantity"] <= 0 or p is None or not p["is_active"] \
                        or p["stock_quantity"] < 1:
                    continue
                lines[line["product_id"]] = min(lines.get(line["product_id"], 0) + line["quantity"], p["stock_quantity"])
            code = code if code is not None else g["discount_code"]
        for pid, q in lines.items():
            expected[(shopper, pid)] = (target["cart_id"], q, code)
    return expected


T0 = dt.datetime(2026, 1, 1)


# Made-up products, carts and edits for the rule tests.
def _product(pid, active=True, stock=10, cat=1, version=1):
    return (pid, cat, f"n{pid}", f"s{pid}", f"K{pid}", "s", "d", Decimal("5.00"), stock, "i", None, True, active,
            T0, T0, version)


def test_soft_delete_and_category_rules(spark, tmp_path):
    products = spark.createDataFrame([_product(1), _product(2), _product(3, cat=2)], DDL["products"])
    lines = spark.createDataFrame([(1, 10, 1, "K", "n", Decimal("5.00"), 1)], DDL["order_lines"])
    carts = spark.createDataFrame([("c", "u", None, None, None, T0, None, None, None, [(3, 1)])], DDL["carts"])
    req = spark.createDataFrame([(1,), (2,), (3,), (99,)], "product_id bigint")
    got = {r.product_id: r.action for r in M.soft_delete_products(products, lines, carts, req).collect()}
    assert got == {1: "DEACTIVATE", 2: "DELETE", 3: "DEACTIVATE"}
    rewritten = {r.product_id: (r.is_active, r.is_featured)
                 for r in M.apply_product_actions(products, M.soft_delete_products(products, lines, carts, req)).collect()}
    assert rewritten == {1: (False, False), 3: (False, False)}
    cats = spark.createDataFrame([(1, "a", "a", "", "", 1, True), (2, "b", "b", "", "", 2, True),
                                  (5, "e", "e", "", "", 3, True)], DDL["categories"])
    creq = spark.createDataFrame([(1,), (5,), (7,)], "category_id bigint")
    assert {r.category_id: r.action for r in M.delete_empty_categories(cats, products, creq).collect()} == \
        {1: "KEEP", 5: "DELETE"}


def test_versioned_update_first_edit_wins(spark):
    products = spark.createDataFrame([_product(1, version=7), _product(2, version=3)], DDL["products"])
    edits = spark.createDataFrame(
        [(10, 1, 7, "x", Decimal("1.00"), 1, True, True, T0), (11, 1, 7, "y", Decimal("2.00"), 2, True, True, T0),
         (12, 1, 8, "z", Decimal("3.00"), 3, True, True, T0 + dt.timedelta(1)),
         (13, 2, 2, "w", Decimal("4.00"), 4, True, True, T0), (14, 9, 1, "v", Decimal("4.00"), 4, True, True, T0)],
        "edit_id bigint, product_id bigint, read_version bigint, name string, price decimal(18,2), stock_quantity int, "
        "is_active boolean, is_featured boolean, edited_at timestamp")
    res = M.versioned_product_update(products, edits)
    got = {r.edit_id: (r.outcome, r.version_after) for r in res.collect()}
    assert got == {10: ("APPLIED", 8), 11: ("CONFLICT", 8), 12: ("APPLIED", 9), 13: ("CONFLICT", 3),
                   14: ("NOT_FOUND", None)}
    final = {r.product_id: (r.name, r.stock_version) for r in M.apply_product_edits(products, edits, res).collect()}
    assert final == {1: ("z", 9), 2: ("n2", 3)}


def test_edits_of_a_busy_product_equal_a_loop(spark):
    """100,000 made-up edits of one product, most of which have read an old or a future version."""
    rng, version, expected, rows = random.Random(6), 7, {}, []
    for i in range(100_000):
        read = version + rng.choice([-1, 0, 0, 1, 2])
        rows.append((i, 1, read, T0 + dt.timedelta(seconds=i // 3)))
        version += read == version
        expected[i] = version
    rng.shuffle(rows)
    edits = spark.createDataFrame(rows + [(-1, 5, 1, T0)], "edit_id bigint, product_id bigint, read_version bigint, edited_at timestamp")
    got = M.versioned_product_update(spark.createDataFrame([_product(1, version=7)], DDL["products"]), edits).collect()
    assert {r.edit_id: r.version_after for r in got} == expected | {-1: None}
    applied = {r.edit_id for r in got if r.outcome == "APPLIED"}
    assert applied == {i for i in expected if expected[i] != expected.get(i - 1, 7)}
