"""Where fulfilment piles up and how long it takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import normalise_code, trim_sql, utc_date, utc_month
from storelens.functions.numbering import number_rows


def order_backlog(history: DataFrame) -> DataFrame:
    """Orders in each status at the end of every UTC day between the first and last change.

    An order's last change of a day is all that counts of that day. Each one adds the order to
    its new status and takes it from the one before; the daily sums of these steps, added up
    along a full grid of days and statuses, are the backlog. Copies, late rows and equal times
    change nothing, as the last change is found by (changed_at, history_id)."""
    daily = history.groupBy("order_id", utc_date(F.col("changed_at")).alias("day")).agg(
        F.max_by("to_status_id", F.struct("changed_at", "history_id")).alias("status"))
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    moves = daily.select("day", F.array(F.struct(F.col("status").alias("status"), F.lit(1).alias("step")),
                                        F.struct(before.alias("status"), F.lit(-1).alias("step"))).alias("moves"))
    steps = moves.select("day", F.inline("moves")).groupBy("day", "status").agg(F.sum("step").alias("change"))
    span = history.agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last")).where("first IS NOT NULL")
    grid = span.select(F.explode(F.sequence(utc_date(F.col("first")), utc_date(F.col("last")))).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(s).cast("smallint") for s in codes.ORDER_STATUS])).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(steps, ["day", "status"], "left").select(
        "day", codes.order_status_name(F.col("status")).alias("order_status"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("orders"))


ORDER_BACKLOG_SQL = """
WITH days AS (
    SELECT CAST(UNNEST(generate_series(CAST(MIN(changed_at) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(changed_at) AT TIME ZONE 'UTC' AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS day FROM status_history
), last AS (
    SELECT d.day, h.order_id, arg_max(h.to_status_id, {'t': h.changed_at, 'h': h.history_id}) AS status
    FROM days d JOIN status_history h ON h.changed_at < (d.day + INTERVAL 1 DAY) AT TIME ZONE 'UTC' GROUP BY ALL
), names AS (
    SELECT * FROM (VALUES (0, 'Pending'), (1, 'Processing'), (2, 'Shipped'), (3, 'Delivered'), (4, 'Cancelled')) n(status, order_status)
)
SELECT d.day, n.order_status, COUNT(l.order_id) AS orders
FROM days d CROSS JOIN names n LEFT JOIN last l ON l.day = d.day AND l.status = n.status GROUP BY ALL
"""


def _hours(micros: Column) -> Column:
    return F.round(micros.cast("decimal(20,0)") / F.lit(3_600_000_000).cast("decimal(10,0)"), 2).cast("decimal(10,2)")


def fulfilment_times(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders, shipments and deliveries per UTC month of the order and destination country, with
    the median and 90th percentile of the hours to ship and to arrive.

    A percentile is the least time that at least so many percent do not exceed. Times are
    numbered within their group by a distributed sort, so a busy month's times never gather in
    one task, and the ones at the wanted places are taken."""
    def first(status: int) -> Column:
        return F.min(F.when(F.col("to_status_id") == status, F.col("changed_at")))

    reached = history.groupBy("order_id").agg(first(2).alias("shipped_at"), first(3).alias("delivered_at"))
    timed = orders.join(reached, "order_id", "left").select(
        utc_month(F.col("created_at")).alias("month"), normalise_code(F.col("ship_country_code")).alias("country"),
        (F.unix_micros("shipped_at") - F.unix_micros("created_at")).alias("ship"),
        (F.unix_micros("delivered_at") - F.unix_micros("shipped_at")).alias("deliver"), "shipped_at", "delivered_at")
    counts = timed.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped_at").alias("shipped"), F.count("delivered_at").alias("delivered"))
    spans = timed.select("month", "country", F.explode(F.create_map(
        F.lit("ship"), F.col("ship"), F.lit("deliver"), F.col("deliver"))).alias("span", "micros")).where("micros IS NOT NULL")
    placed = number_rows(spans, [F.col("micros").asc()], "place", keys=["month", "country", "span"], total="times")

    def at(span: str, percent: int) -> Column:
        wanted = F.floor((F.col("times") * percent + 99) / 100)
        return _hours(F.max(F.when((F.col("span") == span) & (F.col("place") == wanted), F.col("micros"))))

    percentiles = placed.groupBy("month", "country").agg(
        at("ship", 50).alias("median_hours_to_ship"), at("ship", 90).alias("p90_hours_to_ship"),
        at("deliver", 50).alias("median_hours_to_deliver"), at("deliver", 90).alias("p90_hours_to_deliver"))
    return counts.join(percentiles, ["month", "country"], "left")


FULFILMENT_TIMES_SQL = f"""
WITH h AS (
    SELECT order_id, MIN(changed_at) FILTER (to_status_id = 2) AS s, MIN(changed_at) FILTER (to_status_id = 3) AS d
    FROM status_history GROUP BY order_id
), t AS (
    SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month, upper({trim_sql('o.ship_country_code')}) AS country,
           h.s, h.d, epoch_us(h.s) - epoch_us(o.created_at) AS ship, epoch_us(h.d) - epoch_us(h.s) AS deliver
    FROM shop_orders o LEFT JOIN h ON h.order_id = o.order_id
)
SELECT month, country, COUNT(*) AS orders, COUNT(s) AS shipped, COUNT(d) AS delivered,
       CAST(ROUND(CAST(quantile_disc(ship, 0.5) AS DECIMAL(20,0)) / 3600000000, 2) AS DECIMAL(10,2)) AS median_hours_to_ship,
       CAST(ROUND(CAST(quantile_disc(ship, 0.9) AS DECIMAL(20,0)) / 3600000000, 2) AS DECIMAL(10,2)) AS p90_hours_to_ship,
       CAST(ROUND(CAST(quantile_disc(deliver, 0.5) AS DECIMAL(20,0)) / 3600000000, 2) AS DECIMAL(10,2)) AS median_hours_to_deliver,
       CAST(ROUND(CAST(quantile_disc(deliver, 0.9) AS DECIMAL(20,0)) / 3600000000, 2) AS DECIMAL(10,2)) AS p90_hours_to_deliver
FROM t GROUP BY ALL
"""
