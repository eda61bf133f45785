"""Stock allocation against a plain sequential loop, on the real extract and on random
small made-up carts with heavy contention."""

import datetime as dt
import random
from decimal import Decimal

from storelens.operators import allocation as A
from storelens.sources.tables import DDL


def sequential(carts, stock):
    """carts: list of (cart_id, arrival, {product: qty}); the definition of the result."""
    left = dict(stock)
    out = {}
    for cid, _, need in sorted(carts, key=lambda c: c[1]):
        ok = all(q <= left.get(p, 0) for p, q in need.items())
        if ok:
            for p, q in need.items():
                left[p] -= q
        out[cid] = ok
    return out, left


def _collect_inputs(spark, carts_df, products_df):
    numbered, demand = A.stock_candidates(carts_df, products_df)
    arrival = {r.cart_id: r.arrival for r in numbered.collect()}
    need = {}
    for r in demand.collect():
        need.setdefault(r.cart_id, {})[r.product_id] = r.qty
    stock = {r.product_id: r.stock_quantity for r in products_df.collect()}
    return [(c, arrival[c], need[c]) for c in arrival], stock


def test_allocation_equals_sequential_on_extract(spark, root):
    carts = spark.read.parquet(f"{root}/carts.parquet")
    products = spark.read.parquet(f"{root}/products.parquet")
    decisions, demand = A.allocate_stock(carts, products)
    got = {r.cart_id: r.accepted for r in decisions.collect()}
    cands, stock = _collect_inputs(spark, carts, products)
    expected, left = sequential(cands, stock)
    assert got == expected
    new_stock = {r.product_id: r.stock_quantity for r in A.apply_allocation(products, decisions, demand).collect()}
    assert new_stock == left


def test_allocation_random_contention(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 5, 1)
    for case in range(4):
        n_products = rng.randint(1, 4)
        products = [(p, 1, f"n{p}", f"s{p}", f"K{p}", "s", "d", Decimal("1.00"), rng.randint(0, 6), "i", None,
                     False, True, t0, t0, 1) for p in range(1, n_products + 1)]
        carts = []
        for c in range(rng.randint(5, 25)):
            lines = [(rng.randint(1, n_products), rng.randint(1, 3)) for _ in range(rng.randint(1, 3))]
            # Made-up submissions, some at the same instant to exercise the cart-id tie-break.
            at = t0 + dt.timedelta(minutes=rng.randint(0, 5))
            carts.append((f"c{case}-{c:02d}", "u", None, None, None, at, "tok", "US", at, lines))
        cdf = spark.createDataFrame(carts, DDL["carts"])
        pdf = spark.createDataFrame(products, DDL["products"])
        decisions, _ = A.allocate_stock(cdf, pdf)
        got = {r.cart_id: r.accepted for r in decisions.collect()}
        cands, stock = _collect_inputs(spark, cdf, pdf)
        expected, _ = sequential(cands, stock)
        assert got == expected, case


def test_checkout_batch_tables(spark, root, tmp_path):
    from storelens.plans import allocation as jobs

    out = str(tmp_path / "batch")
    new = jobs.checkout_batch(spark, root, out)
    rows = new.collect()
    n = len(rows)
    assert n > 0
    assert len({r.checkout_token for r in rows}) == n
    base = spark.read.parquet(f"{root}/shop_orders.parquet")
    orders = spark.read.parquet(f"{out}/shop_orders")
    assert orders.count() == base.count() + n
    assert orders.select("order_id").distinct().count() == orders.count()
    hist = spark.read.parquet(f"{out}/status_history").count()
    assert hist == spark.read.parquet(f"{root}/status_history.parquet").count() + 2 * n
    attempts = spark.read.parquet(f"{out}/payment_attempts")
    assert attempts.count() == spark.read.parquet(f"{root}/payment_attempts.parquet").count() + n
    for r in rows:
        assert r.total == r.subtotal - r.discount_total + r.shipping_total
    carts_left = spark.read.parquet(f"{out}/carts").select("cart_id").distinct().count()
    carts_all = spark.read.parquet(f"{root}/carts.parquet").select("cart_id").distinct().count()
    assert carts_left == carts_all - n
    products = spark.read.parquet(f"{out}/products")
    assert products.where("stock_quantity < 0").count() == 0


def test_rounds_and_direct_pass_agree(spark, root):
    """A finishing bound of 1 forces the round-based path; the default takes the direct
    sequential pass at this size. Both equal the loop."""
    carts = spark.read.parquet(f"{root}/carts.parquet")
    products = spark.read.parquet(f"{root}/products.parquet")
    numbered, demand = A.stock_candidates(carts, products)
    demands = demand.select("cart_id", "arrival", A._product_resource(A.F.col("product_id")).alias("resource"), "qty")
    capacity = products.select(A._product_resource(A.F.col("product_id")).alias("resource"),
                               A.F.col("stock_quantity").cast("bigint").alias("capacity"))
    rounds = {r.cart_id: r.accepted for r in A.allocate(demands, capacity, numbered, slice_size=1).collect()}
    direct = {r.cart_id: r.accepted for r in A.allocate(demands, capacity, numbered).collect()}
    assert rounds == direct
