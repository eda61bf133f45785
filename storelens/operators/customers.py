"""Customers over time and across accounts: retention, one id per person, chances of another
order, and the copy of their data that shoppers may ask for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import is_blank, trim_space, utc_month
from storelens.functions.graph import components
from storelens.operators.admin import units_by_order
from storelens.operators.pricing import distinct_carts
from storelens.operators.reports import method_display_name
from storelens.session import materialize


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Shoppers by the UTC month of their first order, and how many of them order in each later
    month, up to the last month with an order. Guests are left out.

    Orders are first reduced to one row per shopper and month, so a busy account is one row."""
    active = orders.where(F.col("customer_id").isNotNull()).select("customer_id", utc_month(F.col("created_at")).alias("month")).distinct()
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = active.join(firsts, "customer_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    last = counts.agg(F.max("month")).scalar()
    months = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    seen = F.coalesce("active", F.lit(0)).cast("bigint")
    return months.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        seen.alias("active_shoppers"),
        F.round(seen.cast("decimal(20,0)") * 100 / F.col("cohort_size").cast("decimal(20,0)"), 2).cast("decimal(5,2)").alias("retention_percent"))


COHORT_RETENTION_SQL = """
WITH o AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM shop_orders WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY 1
), g AS (
    SELECT cohort_month, COUNT(*) AS cohort_size,
           UNNEST(generate_series(cohort_month, (SELECT MAX(month) FROM o), INTERVAL 1 MONTH)) AS month FROM f GROUP BY 1
)
SELECT g.cohort_month, CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.cohort_size,
       COUNT(o.customer_id) AS active_shoppers,
       CAST(ROUND(CAST(COUNT(o.customer_id) * 100 AS DECIMAL(18,4)) / g.cohort_size, 2) AS DECIMAL(5,2)) AS retention_percent
FROM g LEFT JOIN f ON f.cohort_month = g.cohort_month LEFT JOIN o ON o.customer_id = f.customer_id AND o.month = g.month
GROUP BY g.cohort_month, g.month, g.cohort_size
"""


def link_customers(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """One ``person_id`` for all accounts and orders that share an account or an e-mail address,
    directly or through others: the least ``record_id`` among them.

    Accounts and addresses are the nodes of a graph, linked where a record names both; links
    are made distinct first, so an address used by very many orders is a single node."""
    def keyed(rows: DataFrame, prefix: str, record: str, account: str, email: str) -> DataFrame:
        return rows.select(
            F.concat(F.lit(prefix), F.col(record).cast("string")).alias("record_id"),
            F.concat(F.lit("account:"), F.col(account)).alias("account"),
            F.when(~is_blank(F.col(email)), F.concat(F.lit("email:"), F.lower(trim_space(F.col(email))))).alias("address"))

    records = keyed(shoppers, "A:", "shopper_id", "shopper_id", "email").unionByName(
        keyed(orders, "O:", "order_id", "customer_id", "contact_email"))
    # A record without account and address is a person of its own.
    nodes = records.select("record_id", F.coalesce("account", "address", "record_id").alias("node"))
    links = records.where("account IS NOT NULL AND address IS NOT NULL").select("account", "address").distinct()
    groups = components(links, "account", "address")
    least = nodes.groupBy("node").agg(F.min("record_id").alias("least")).join(groups, "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component"))
    people = least.groupBy("component").agg(F.min("least").alias("person_id"))
    return nodes.join(least.join(people, "component").select("node", "person_id"), "node").select("record_id", "person_id")


REPEAT_DAYS = 90
REPEAT_AS_OF = dt.date(2026, 10, 1)
TRAINING_PERIODS = 4
# Orders that weigh as much as a customer group's own record when its chance is estimated.
PRIOR_CUSTOMERS = 20


def _customers_before(orders: DataFrame, as_of: Column) -> list[Column]:
    """Groups of customers by how recently, how often and since when they had ordered at ``as_of``."""
    def grade(value: Column, base: float) -> Column:
        return F.floor(F.log(F.greatest(value, F.lit(1.0))) / F.log(F.lit(base))).cast("int")

    def days(since: str) -> Column:
        return (F.unix_micros(as_of) - F.unix_micros(F.col(since))) / 86_400_000_000

    return [grade(days("latest"), 2.0).alias("recency"), grade(F.col("earlier").cast("double"), 1.6).alias("frequency"),
            grade(days("first"), 3.0).alias("tenure")]


def predict_repeat_orders(orders: DataFrame, as_of: dt.date = REPEAT_AS_OF) -> DataFrame:
    """Each earlier customer's chance of an order in the ``REPEAT_DAYS`` days from ``as_of`` on.

    Customers are grouped by the time since their last and first order and by their number of
    orders. A group's chance is the share that ordered again in earlier periods of the same
    length, drawn towards that of customers with the same recency, and theirs towards the
    average, where few are known. Orders from ``as_of`` on are never read."""
    start = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("created_at") < F.lit(start))).select("customer_id", "created_at")
    # Period 0 starts at as_of; period n ends where n - 1 starts. An order is earlier history for
    # every period that starts after it, and the outcome of the one it lies in.
    cuts = F.array(*[F.struct(F.lit(n).alias("period"), F.lit(start - dt.timedelta(days=n * REPEAT_DAYS)).alias("cut"))
                     for n in range(TRAINING_PERIODS + 1)])
    seen = known.select("customer_id", "created_at", F.inline(cuts))
    before = F.col("created_at") < F.col("cut")
    outcome = ~before & (F.col("created_at") < F.col("cut") + F.make_dt_interval(F.lit(REPEAT_DAYS)))
    states = seen.groupBy("customer_id", "period", "cut").agg(
        F.count_if(before).alias("earlier"), F.min("created_at").alias("first"),
        F.max(F.when(before, F.col("created_at"))).alias("latest"), F.max(outcome.cast("int")).alias("again")).where("earlier > 0")
    grouped = states.select("customer_id", "period", "again", *_customers_before(states, F.col("cut")))
    past = grouped.where("period > 0")

    def record(*by: str) -> DataFrame:
        return past.groupBy(*by).agg(F.count(F.lit(1)).alias(f"n{len(by)}"), F.sum("again").alias(f"k{len(by)}"))

    def shrunk(level: int, towards: Column) -> Column:
        n, k = F.coalesce(f"n{level}", F.lit(0)), F.coalesce(f"k{level}", F.lit(0))
        return (k + PRIOR_CUSTOMERS * towards) / (n + PRIOR_CUSTOMERS)

    average = past.agg((F.sum("again") + PRIOR_CUSTOMERS * F.lit(0.5)) / (F.count("again") + PRIOR_CUSTOMERS)).scalar()
    rated = (grouped.where("period = 0").join(record("recency"), "recency", "left")
             .join(record("recency", "frequency", "tenure"), ["recency", "frequency", "tenure"], "left"))
    average = F.coalesce(average, F.lit(0.5))
    return rated.select("customer_id", shrunk(3, shrunk(1, average)).cast("double").alias("order_probability"))


def export_shopper_data(requests: DataFrame, shoppers: DataFrame, orders: DataFrame, lines: DataFrame, returns: DataFrame,
                        methods: DataFrame, carts: DataFrame) -> DataFrame:
    """Profile, orders, returns, payment methods and carts of every known shopper that
    ``requests`` name. Gateway tokens are never given out, nor orders placed as a guest.

    Each table is cut down to the requested shoppers before anything is joined or gathered."""
    asked = requests.where(F.col("shopper_id").isNotNull()).select("shopper_id").distinct()
    people = shoppers.join(asked, "shopper_id", "left_semi").select("shopper_id", "display_name", "email", "phone", "addresses")

    def listed(rows: DataFrame, order: list[str], fields: list[str], name: str, newest_first: bool = False) -> DataFrame:
        entry = F.struct(*order, F.struct(*fields).alias("entry"))
        return rows.groupBy("shopper_id").agg(F.sort_array(F.collect_list(entry), asc=not newest_first)["entry"].alias(name))

    # Three joins need these few orders; stored, they are looked up in the whole table once.
    own = materialize(orders.withColumnRenamed("customer_id", "shopper_id").join(asked, "shopper_id", "left_semi").select(
        "shopper_id", "order_id", "order_number", "created_at", codes.order_status_name(F.col("order_status_id")).alias("order_status"), "total"),
        "requested_orders")
    counted = own.join(units_by_order(lines.join(own.select("order_id"), "order_id", "left_semi")), "order_id", "left").withColumn(
        "item_count", F.coalesce("units", F.lit(0)).cast("bigint"))
    parts = [
        listed(counted, ["created_at", "order_id"], ["order_number", "created_at", "order_status", "total", "item_count"], "orders", True),
        listed(returns.join(own.select("order_id", "shopper_id"), "order_id"), ["return_id"],
               ["return_number", "requested_at", "customer_note"], "returns"),
        listed(methods.join(asked, "shopper_id", "left_semi").select("shopper_id", "method_id", method_display_name().alias("display_name")),
               ["method_id"], ["method_id", "display_name"], "payment_methods"),
        listed(distinct_carts(carts.join(asked, "shopper_id", "left_semi")), ["cart_id"], ["cart_id", "updated_at", "lines"], "carts"),
    ]
    for part in parts:
        name = part.columns[1]
        people = people.join(part, "shopper_id", "left").withColumn(
            name, F.coalesce(name, F.array().cast(part.schema[name].dataType)))
    return people


EXPORT_SHOPPER_DATA_SQL = """
WITH s AS (SELECT * FROM shoppers WHERE shopper_id IN (SELECT shopper_id FROM removal_requests)),
o AS (
    SELECT o.*, CASE order_status_id WHEN 0 THEN 'Pending' WHEN 1 THEN 'Processing' WHEN 2 THEN 'Shipped' WHEN 3 THEN 'Delivered'
                                     WHEN 4 THEN 'Cancelled' END AS order_status,
           CAST(COALESCE((SELECT SUM(quantity) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS BIGINT) AS item_count
    FROM shop_orders o JOIN s ON s.shopper_id = o.customer_id
)
SELECT s.shopper_id, s.display_name, s.email, s.phone,
       (SELECT COUNT(*) FROM o WHERE o.customer_id = s.shopper_id) AS orders,
       (SELECT string_agg(order_number || ' ' || order_status || ' ' || item_count, ',' ORDER BY created_at DESC, order_id DESC)
        FROM o WHERE o.customer_id = s.shopper_id) AS order_list,
       (SELECT string_agg(return_number, ',' ORDER BY return_id) FROM order_returns r JOIN o ON o.order_id = r.order_id
        WHERE o.customer_id = s.shopper_id) AS return_list,
       (SELECT string_agg(method_id, ',' ORDER BY method_id) FROM payment_methods m WHERE m.shopper_id = s.shopper_id) AS method_list,
       (SELECT string_agg(DISTINCT cart_id, ',' ORDER BY cart_id) FROM carts c WHERE c.shopper_id = s.shopper_id) AS cart_list
FROM s
"""
