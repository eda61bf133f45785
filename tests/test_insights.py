"""Customer, demand, fulfilment and account analyses: against DuckDB on the extracts, and
against plain loops on small rows made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from storelens.operators import accounts, assortment, customers, fulfilment
from storelens.operators import demand as D
from storelens.plans import insights as jobs
from storelens.sources.tables import Store
from tests.oracle import assert_same, rows_of_spark

UTC = dt.timezone.utc
CASES = [
    ("bought_together", assortment.BOUGHT_TOGETHER_SQL), ("order_backlog", fulfilment.ORDER_BACKLOG_SQL),
    ("fulfilment_times", fulfilment.FULFILMENT_TIMES_SQL), ("cohort_retention", customers.COHORT_RETENTION_SQL),
    ("sales_cube", accounts.SALES_CUBE_SQL), ("missed_discounts", accounts.MISSED_DISCOUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, sql):
    assert_same(getattr(jobs, name)(spark, root), con, sql, name)


def test_pairs_of_a_very_large_order(spark):
    rng = random.Random(1)
    baskets = {1: list(range(1, 501))} | {i: rng.sample(range(1, 30), 4) for i in range(2, 40)}
    lines = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps + ps[:1]] + [(2, None)], "order_id long, product_id long")
    orders = spark.createDataFrame([(o, 2 if o == 39 else 1, 1) for o in baskets], "order_id long, payment_status_id short, order_status_id short")
    products = spark.createDataFrame([(p, 1 if p % 7 else 2, p % 5 != 0) for p in range(1, 501)], "product_id long, category_id long, is_active boolean")
    categories = spark.createDataFrame([(1, True), (2, False)], "category_id long, is_active boolean")
    counts = Counter(pair for o, ps in baskets.items() if o != 39 for pair in permutations(ps, 2))
    partners = defaultdict(list)
    for (a, b), n in counts.items():
        if b % 5 and b % 7:
            partners[a].append((-n, b))
    expected = {(a, i + 1, b, -n) for a, ps in partners.items() for i, (n, b) in enumerate(sorted(ps)[:10])}
    assert {tuple(r) for r in assortment.bought_together(lines, orders, products, categories).collect()} == expected


def test_backlog_replayed_day_by_day(spark):
    rng, start = random.Random(2), dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(i, rng.randrange(6), rng.randrange(7), start + dt.timedelta(hours=6 * rng.randrange(60))) for i in range(80)]
    history = spark.createDataFrame(rows + rows[:9], "history_id long, order_id long, to_status_id short, changed_at timestamp")
    names, expected = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"], set()
    day, last = min(r[3] for r in rows).date(), max(r[3] for r in rows).date()
    while day <= last:
        stand = {r[1]: r[2] for r in sorted(rows, key=lambda r: (r[3], r[0])) if r[3].date() <= day}
        expected |= {(day, n, sum(v == s for v in stand.values())) for s, n in enumerate(names)}
        day += dt.timedelta(days=1)
    assert {tuple(r) for r in fulfilment.order_backlog(history).collect()} == expected
    assert fulfilment.order_backlog(history.where("order_id > 99")).count() == 0


def test_codes_meet_orders_without_a_nested_loop(spark, root):
    plan = jobs.missed_discounts(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_cohort_laws(spark, root):
    rows = jobs.cohort_retention(spark, root).collect()
    assert all(r.active_shoppers == r.cohort_size and r.retention_percent == 100 for r in rows if r.months_since == 0)
    shoppers = Store(spark, root).shop_orders.agg(F.count_distinct("customer_id")).first()[0]
    assert sum(r.cohort_size for r in rows if r.months_since == 0) == shoppers


def test_forecast_beats_repeating_the_last_period(spark, root):
    s = Store(spark, root)
    start = dt.datetime.combine(D.FORECAST_AS_OF, dt.time(), UTC)

    def sales(begin, days):
        kept = s.shop_orders.where((F.col("created_at") >= F.lit(begin)) & (F.col("created_at") < F.lit(begin + dt.timedelta(days=days)))
                                   & (F.col("order_status_id") != 4))
        sums = s.order_lines.join(kept, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()
        return {r.product_id: r.q for r in sums}

    rows = jobs.forecast_demand(spark, root).collect()
    actual, before = sales(start, 28), sales(start - dt.timedelta(days=28), 28)
    assert len(rows) == s.products.count() and all(r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.forecast_units - actual.get(r.product_id, 0)) for r in rows)
    assert error <= sum(abs(before.get(r.product_id, 0) - actual.get(r.product_id, 0)) for r in rows)
    weekly = [sales(start - dt.timedelta(days=7 * w), 7) for w in range(1, 13)]
    assert all(r.forecast_units > 0 for r in rows if all(r.product_id in week for week in weekly))
    known = s.shop_orders.where(F.col("created_at") < F.lit(start))
    assert rows_of_spark(D.forecast_demand(s.products, known, s.order_lines)) == rows_of_spark(jobs.forecast_demand(spark, root))


def test_new_steady_seller_is_forecast(spark):
    start = dt.datetime(2026, 12, 1, tzinfo=UTC)
    orders = spark.createDataFrame([(w, start - dt.timedelta(days=7 * w - 1), 1) for w in range(1, 13)], "order_id long, created_at timestamp, order_status_id short")
    lines = orders.select("order_id", F.lit(1).cast("long").alias("product_id"), F.lit(2).alias("quantity"))
    products = spark.createDataFrame([(1, 0), (2, 5)], "product_id long, stock_quantity int")
    got = {r.product_id: r for r in D.forecast_demand(products, orders, lines).collect()}
    assert got[1].forecast_units > 0 and got[1].reorder_units > 0
    assert (got[2].forecast_units, got[2].reorder_units) == (0, 0)


def test_repeat_chances(spark, root):
    s = Store(spark, root)
    start = dt.datetime.combine(customers.REPEAT_AS_OF, dt.time(), UTC)
    rows = jobs.predict_repeat_orders(spark, root).collect()
    later = s.shop_orders.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(start + dt.timedelta(days=90))))
    again = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    truth = [int(r.customer_id in again) for r in rows]
    share = sum(truth) / len(truth)
    error = sum((r.order_probability - t) ** 2 for r, t in zip(rows, truth))
    known = s.shop_orders.where(F.col("created_at") < F.lit(start))
    assert len(rows) == known.agg(F.count_distinct("customer_id")).first()[0]
    assert error <= 0.95 * sum((share - t) ** 2 for t in truth)
    assert rows_of_spark(customers.predict_repeat_orders(known)) == rows_of_spark(jobs.predict_repeat_orders(spark, root))


def test_people_equal_a_union_find(spark):
    rng = random.Random(4)
    accounts_ = [(f"s{i}", rng.choice([None, " ", f"M{i % 9}@x ", f"n{i}@x"])) for i in range(30)]
    placed = [(i, rng.choice([None, f"s{rng.randrange(40)}"]), rng.choice([f"m{rng.randrange(9)}@x", f"N{rng.randrange(60)}@X", "hot@x", ""])) for i in range(300)]
    keys = {f"A:{a}": {a, e and e.strip().lower()} for a, e in accounts_} | {f"O:{o}": {a, e.strip().lower()} for o, a, e in placed}
    parent = {r: r for r in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for record, names in keys.items():
        for name in filter(None, names):
            a, b = find(record), find(owner.setdefault(name, record))
            parent[max(a, b)] = min(a, b)
    got = customers.link_customers(spark.createDataFrame(accounts_, "shopper_id string, email string"),
                                   spark.createDataFrame(placed, "order_id long, customer_id string, contact_email string"))
    assert {r.record_id: r.person_id for r in got.collect()} == {r: find(r) for r in keys}


def test_export_holds_the_shoppers_own_rows(spark, root, con):
    got = jobs.export_shopper_data(spark, root)
    listed = lambda rows, f: F.nullif(F.array_join(F.transform(rows, f), ","), F.lit(""))
    flat = got.select(
        "shopper_id", "display_name", "email", "phone", F.size("orders").cast("long").alias("orders"),
        listed("orders", lambda o: F.concat_ws(" ", o.order_number, o.order_status, o.item_count.cast("string"))).alias("order_list"),
        listed("returns", lambda r: r.return_number).alias("return_list"),
        listed("payment_methods", lambda m: m.method_id.cast("string")).alias("method_list"),
        listed("carts", lambda c: c.cart_id).alias("cart_list"))
    assert_same(flat, con, customers.EXPORT_SHOPPER_DATA_SQL, "export_shopper_data")
    assert got.count() > 0 and "token" not in got.schema.simpleString()
    assert got.schema["payment_methods"].dataType.simpleString() == "array<struct<method_id:bigint,display_name:string>>"


def test_cube_compares_only_ids_of_unlike_orders(spark, root):
    """Order 1 stands in two countries; the others count without comparing their ids."""
    utc, money = dt.datetime(2026, 1, 5, tzinfo=UTC), Decimal("0.00")
    orders = spark.createDataFrame(
        [(1, money, "US", 1, 1, utc), (1, money, "SG", 1, 1, utc), (2, money, "US", 1, 1, utc), (3, money, None, 1, 1, utc)],
        "order_id long, discount_total decimal(18,2), ship_country_code string, payment_status_id short, order_status_id short, created_at timestamp")
    lines = spark.createDataFrame([(i, o, p, Decimal("2.00"), 1) for i, (o, p) in enumerate([(1, 7), (1, 8), (2, 7), (2, 8), (3, 8)])],
                                  "line_id long, order_id long, product_id long, unit_price decimal(18,2), quantity int")
    products = spark.createDataFrame([(7, 70), (8, 80)], "product_id long, category_id long")
    cube = accounts.sales_cube(orders, lines, products)
    counts = {(r.category_id, r.country, r.total_over): r.orders for r in cube.collect() if "month" in r.total_over}
    assert counts == {
        (None, None, "month,category_id,country"): 3, (70, None, "month,country"): 2, (80, None, "month,country"): 3,
        (None, "US", "month,category_id"): 2, (None, "SG", "month,category_id"): 1, (None, None, "month,category_id"): 1,
        (70, "US", "month"): 2, (80, "US", "month"): 2, (70, "SG", "month"): 1, (80, "SG", "month"): 1, (80, None, "month"): 1}
    assert "count(distinct order_id" not in cube._jdf.queryExecution().executedPlan().toString()
