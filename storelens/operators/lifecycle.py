"""Order lifecycle rules: allowed next statuses, admin status-change requests applied in
arrival order, status sync from the audit history, refund roll-up and return proration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import MONEY, money, scaled_money
from storelens.operators.reports import distinct_attempts, succeeded_refund_total


def next_statuses(orders: DataFrame) -> DataFrame:
    """Per order: statuses reachable in one allowed move, and whether it can be cancelled."""
    nxt = codes.next_status_ids(F.col("order_status_id"))
    return orders.select(
        "order_id", "order_status_id", nxt.alias("next_status_ids"),
        F.array_contains(nxt, F.lit(4).cast("smallint")).alias("can_cancel"),
    )


NEXT_STATUSES_SQL = """
SELECT order_id, order_status_id,
       CAST(CASE order_status_id WHEN 0 THEN [1, 4] WHEN 1 THEN [2, 4] WHEN 2 THEN [3] ELSE [] END AS SMALLINT[]) AS next_status_ids,
       order_status_id IN (0, 1) AS can_cancel
FROM shop_orders
"""

REQUEST_FIELDS = ["requested_at", "request_id", "expected_status_id", "new_status_id"]
# Requests per piece of one order's sequence; a piece is folded in one task.
PIECE_SIZE = 1000
# Statuses a request can move an order out of; any other status never changes.
MOVABLE = sorted({a for a, _ in codes.ALLOWED_MOVES})


def _next_status(status, r):
    """Status after one request: the new status when the move is allowed and the request's
    expected status is the current one, else unchanged."""
    applies = codes.is_allowed_move(r["expected_status_id"], r["new_status_id"]) & status.eqNullSafe(
        r["expected_status_id"])
    return F.when(applies, r["new_status_id"]).otherwise(status).cast("smallint")


def apply_status_changes(orders: DataFrame, requests: DataFrame, piece_size: int = PIECE_SIZE,
                         carried: tuple[str, ...] = ()) -> DataFrame:
    """Result code and status before/after of every request, folding each order's requests
    in (requested_at, request_id) order from the order's current status.

    Codes, checked in order: 3 move not allowed, 1 order missing, 2 stale expected status,
    0 applied. An order's requests are cut into pieces of ``piece_size`` in arrival order.
    Each piece's effect is a transition table over the statuses a request can move
    (other statuses never change); composing the tables of an order's pieces in order gives
    every piece its starting status, and then each piece is folded on its own. So an order
    with a very large number of requests is spread over many tasks, and the result equals
    one sequential fold. Columns of the requests named in ``carried`` follow in the results.
    """
    from storelens.functions.numbering import number_rows

    start = orders.select("order_id", F.col("order_status_id").cast("smallint").alias("start_status"),
                          F.lit(True).alias("exists"))
    slim = requests.select("order_id", *REQUEST_FIELDS, *[F.col(c).alias(f"with_{c}") for c in carried])
    numbered = number_rows(
        slim, [F.col("requested_at").asc(), F.col("request_id").asc()], name="seq", keys=["order_id"],
    ).withColumn("piece", F.floor((F.col("seq") - 1) / piece_size).cast("int"))
    pieces = numbered.groupBy("order_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("seq", *REQUEST_FIELDS, *[f"with_{c}" for c in carried]))).alias("reqs")
    )
    ends = {s: F.aggregate("reqs", F.lit(s).cast("smallint"), _next_status) for s in MOVABLE}
    tables = pieces.select("order_id", "piece", *[ends[s].alias(f"end{s}") for s in MOVABLE])
    per_order = tables.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", *[f"end{s}" for s in MOVABLE]))).alias("ts")
    ).join(start, "order_id", "left")

    def through(acc, t):
        after = acc["status"]
        moved = F.lit(None).cast("smallint")
        chain = None
        for s in MOVABLE:
            chain = F.when(after == s, t[f"end{s}"]) if chain is None else chain.when(after == s, t[f"end{s}"])
        moved = chain.otherwise(after).cast("smallint")
        row = F.struct(t["piece"].alias("piece"), acc["status"].alias("piece_start"))
        return F.struct(moved.alias("status"), F.array_append(acc["starts"], row).alias("starts"))

    init = F.struct(F.col("start_status").alias("status"),
                    F.array().cast("array<struct<piece:int,piece_start:smallint>>").alias("starts"))
    starts = per_order.select("order_id", "exists", F.explode(F.aggregate("ts", init, through)["starts"]).alias("p"))         .select("order_id", "exists", "p.piece", "p.piece_start")
    joined = pieces.join(starts, ["order_id", "piece"], "inner")
    extra = "".join(f",with_{c}:{requests.schema[c].dataType.simpleString()}" for c in carried)
    result_type = f"array<struct<request_id:bigint,result:int,status_before:smallint,status_after:smallint{extra}>>"
    exists = F.coalesce(F.col("exists"), F.lit(False))

    def step(acc, r):
        allowed = codes.is_allowed_move(r["expected_status_id"], r["new_status_id"])
        res = (
            F.when(~allowed, F.lit(3))
            .when(~exists, F.lit(1))
            .when(~acc["status"].eqNullSafe(r["expected_status_id"]), F.lit(2))
            .otherwise(F.lit(0))
        )
        after = F.when(res == 0, r["new_status_id"]).otherwise(acc["status"]).cast("smallint")
        row = F.struct(
            r["request_id"].alias("request_id"), res.alias("result"),
            acc["status"].alias("status_before"), after.alias("status_after"), *[r[f"with_{c}"].alias(f"with_{c}") for c in carried],
        )
        return F.struct(after.alias("status"), F.array_append(acc["out"], row).alias("out"))

    init_fold = F.struct(F.col("piece_start").alias("status"), F.array().cast(result_type).alias("out"))
    folded = joined.select("order_id", F.aggregate("reqs", init_fold, step)["out"].alias("out"))
    return folded.select("order_id", F.explode("out").alias("o")).select(
        F.col("o.request_id").alias("request_id"), "order_id", F.col("o.result").alias("result"),
        F.col("o.status_before").alias("status_before"), F.col("o.status_after").alias("status_after"),
        *[F.col(f"o.with_{c}").alias(c) for c in carried],
    )


def applied_history_rows(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Audit rows for applied requests (result 0), in the history table's layout; ids are
    left for the writer to assign."""
    applied = results.where(F.col("result") == 0).select("request_id")
    return requests.join(applied, "request_id", "left_semi").select(
        "request_id", "order_id",
        F.col("expected_status_id").alias("from_status_id"), F.col("new_status_id").alias("to_status_id"),
        "reason_id", F.col("requested_by").alias("changed_by"), F.col("requested_at").alias("changed_at"), "note",
    )


def numbered_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``new_rows`` in the layout of ``history``; ids continue after its largest, numbered by
    (changed_at, request_id) with the distributed numbering."""
    from storelens.functions.numbering import number_rows

    base = history.agg(F.coalesce(F.max("history_id"), F.lit(0))).scalar()
    numbered = number_rows(new_rows, [F.col("changed_at").asc(), F.col("request_id").asc()], name="n")
    return numbered.withColumn("history_id", base + F.col("n")).select(*history.columns)


def final_statuses(requests: DataFrame, results: DataFrame) -> DataFrame:
    """(order_id, final_status) after the last of each order's requests."""
    timed = results.join(requests.select("request_id", "requested_at"), "request_id")
    return timed.groupBy("order_id").agg(F.max_by("status_after", F.struct("requested_at", "request_id")).alias("final_status"))


def latest_history(history: DataFrame) -> DataFrame:
    """Per order, the latest history row by (changed_at, history_id). A max_by aggregate
    (partial per partition) needs no dedupe, since copies are identical."""
    return history.groupBy("order_id").agg(
        F.max_by(F.struct("to_status_id", "history_id"), F.struct("changed_at", "history_id")).alias("h")
    ).select("order_id", F.col("h.to_status_id").alias("latest_to_status_id"),
             F.col("h.history_id").alias("latest_history_id"))


def sync_order_status_from_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders whose stored status differs from the end status of their latest history row."""
    joined = orders.select("order_id", "order_status_id").join(latest_history(history), "order_id", "inner")
    return joined.where(~F.col("order_status_id").eqNullSafe(F.col("latest_to_status_id"))).select(
        "order_id", F.col("order_status_id").alias("old_status_id"),
        F.col("latest_to_status_id").alias("new_status_id"), F.col("latest_history_id").alias("history_id"),
    )


LATEST_HISTORY_SQL = """
SELECT DISTINCT ON (order_id) order_id, to_status_id AS latest_to_status_id, history_id AS latest_history_id
FROM status_history ORDER BY order_id, changed_at DESC, history_id DESC
"""

SYNC_ORDER_STATUS_FROM_HISTORY_SQL = f"""
SELECT o.order_id, o.order_status_id AS old_status_id, h.latest_to_status_id AS new_status_id, h.latest_history_id AS history_id
FROM shop_orders o JOIN ({LATEST_HISTORY_SQL}) h ON h.order_id = o.order_id
WHERE o.order_status_id IS DISTINCT FROM h.latest_to_status_id
"""


def merge_status(orders: DataFrame, changes: DataFrame, column: str, new_column: str) -> DataFrame:
    """Orders with ``column`` replaced by ``changes.new_column`` where a change exists;
    every other column untouched and the column order kept."""
    upd = changes.select("order_id", F.col(new_column).alias("__new"))
    merged = orders.join(upd, "order_id", "left")
    return merged.select(
        *[F.coalesce(F.col("__new"), F.col(c)).cast(orders.schema[c].dataType).alias(c) if c == column else F.col(c)
          for c in orders.columns]
    )


def rollup_refunds_to_orders(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per order: succeeded refunds over distinct attempts, and the payment status they imply
    (3 fully refunded, 4 partially, else unchanged)."""
    per_order = (
        distinct_attempts(attempts)
        .select("order_id", succeeded_refund_total(F.col("refunds")).alias("r"))
        .groupBy("order_id").agg(F.sum("r").alias("refunded"))
    )
    joined = orders.select("order_id", "total", "payment_status_id").join(per_order, "order_id", "left")
    refunded = money(F.coalesce(F.col("refunded"), F.lit(0)))
    new_status = (
        F.when((refunded > 0) & (refunded >= F.col("total")), F.lit(3))
        .when((refunded > 0) & (refunded < F.col("total")), F.lit(4))
        .otherwise(F.col("payment_status_id"))
    ).cast("smallint")
    return joined.select(
        "order_id", "total", refunded.alias("refunded"),
        F.col("payment_status_id").alias("old_payment_status_id"), new_status.alias("new_payment_status_id"),
    )


ROLLUP_REFUNDS_TO_ORDERS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM payment_attempts),
r AS (SELECT order_id, SUM(rf.amount) AS refunded FROM (SELECT order_id, UNNEST(refunds) AS rf FROM a)
      WHERE rf.status_id = 2 GROUP BY order_id),
x AS (SELECT o.order_id, o.total, CAST(COALESCE(r.refunded, 0) AS DECIMAL(18,2)) AS refunded, o.payment_status_id
      FROM shop_orders o LEFT JOIN r ON r.order_id = o.order_id)
SELECT order_id, total, refunded, payment_status_id AS old_payment_status_id,
       CAST(CASE WHEN refunded > 0 AND refunded >= total THEN 3 WHEN refunded > 0 AND refunded < total THEN 4
            ELSE payment_status_id END AS SMALLINT) AS new_payment_status_id
FROM x
"""


def return_proration(returns: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund due per return: returned value x (subtotal - discount) / subtotal, in cents,
    rounded half away from zero; 0 when the subtotal is 0. Shipping never counts."""
    exploded = returns.select("return_id", "order_id", F.explode("lines").alias("l")).select(
        "return_id", F.col("l.order_line_id").alias("line_id"), F.col("l.quantity").alias("qty")
    )
    values = exploded.join(lines.select("line_id", "unit_price"), "line_id", "inner").groupBy("return_id").agg(
        F.sum(F.col("qty") * F.col("unit_price")).alias("rv")
    )
    base = returns.select("return_id", "order_id").join(
        orders.select("order_id", "subtotal", "discount_total"), "order_id", "inner"
    )
    joined = base.join(values, "return_id", "left")
    rv = money(F.coalesce(F.col("rv"), F.lit(0)))
    prorated = F.when(F.col("subtotal") == 0, F.lit(0).cast(MONEY)).otherwise(
        scaled_money(rv, F.col("subtotal") - F.col("discount_total"), F.col("subtotal"))
    )
    return joined.select(
        "return_id", "order_id", rv.alias("returned_value"), "subtotal", "discount_total",
        money(prorated).alias("prorated_refund"),
    )


RETURN_PRORATION_SQL = """
WITH rl AS (SELECT return_id, UNNEST(lines) AS l FROM order_returns),
v AS (SELECT rl.return_id, SUM(rl.l.quantity * ol.unit_price) AS rv
      FROM rl JOIN order_lines ol ON ol.line_id = rl.l.order_line_id GROUP BY rl.return_id),
x AS (SELECT r.return_id, r.order_id, CAST(COALESCE(v.rv, 0) AS DECIMAL(18,2)) AS returned_value, o.subtotal, o.discount_total
      FROM order_returns r JOIN shop_orders o ON o.order_id = r.order_id LEFT JOIN v ON v.return_id = r.return_id),
c AS (SELECT *, CAST(returned_value * 100 AS HUGEINT) * CAST((subtotal - discount_total) * 100 AS HUGEINT) AS num,
             CAST(subtotal * 100 AS HUGEINT) AS den FROM x)
SELECT return_id, order_id, returned_value, subtotal, discount_total,
       CAST(CASE WHEN subtotal = 0 THEN 0
            ELSE sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) / 100.0 END AS DECIMAL(18,2)) AS prorated_refund
FROM c
"""
