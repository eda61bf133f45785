"""All-or-nothing allocation of limited resources to carts in arrival order.

Definition (sequential): carts are taken in arrival order; a cart is accepted when each of
its demands fits in what remains of that resource, and then takes all of them; a rejected
cart takes nothing. Resources are product stock and, optionally, the remaining uses of a
discount code (each cart using a limited code demands one use).

Set-based evaluation in rounds, exact: every cart is undecided at first. In a round, for
each demand line, ``floor`` is what earlier accepted carts took of that resource and
``ceiling`` what earlier accepted or undecided carts would take. An undecided cart whose
every line fits under capacity - ceiling is accepted whatever happens before it; one with
a line that does not fit under capacity - floor is rejected whatever happens. The earliest
undecided cart has no undecided predecessor, so the outcome equals the sequential one. To
keep the rounds few, each also settles a slice of fixed size, the earliest undecided carts,
one by one (what their decided predecessors took is known). Resources whose total demand
fits are never contended and are left out of the rounds. Per-resource prefix sums are
skew-safe (a best-selling product spreads over partitions), and each round's decisions are
stored so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbering import number_rows, piece_layout, prefix_sums_in_layout
from storelens.session import discard, materialize

UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2


# Undecided carts that a round settles one by one.
SLICE = 20_000


def _settled_in_order(scored: DataFrame) -> DataFrame:
    """Decide the earliest undecided carts with the sequential rule.

    ``scored`` holds their lines with ``floor_before`` (what accepted carts before each line
    already took); they are at most ``SLICE`` carts, so one task runs the loop over them.
    """
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        used: dict[str, int] = {}
        out = []
        for (arrival, cart), lines in pdf.sort_values(["arrival", "cart_id"]).groupby(["arrival", "cart_id"], sort=True):
            ok = all(
                int(q) <= int(cap) - int(floor) - used.get(res, 0)
                for res, q, cap, floor in zip(lines["resource"], lines["qty"], lines["capacity"], lines["floor_before"])
            )
            if ok:
                for res, q in zip(lines["resource"], lines["qty"]):
                    used[res] = used.get(res, 0) + int(q)
            out.append((cart, ACCEPTED if ok else REJECTED))
        return pd.DataFrame(out, columns=["cart_id", "final_state"])

    rows = scored.select("cart_id", "arrival", "resource", "qty", "capacity", "floor_before")
    return rows.groupBy(F.lit(0).alias("g")).applyInPandas(run, "cart_id string, final_state int")


def allocate(demands: DataFrame, capacity: DataFrame, carts: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Decide carts against resource capacities.

    demands: (cart_id, arrival, resource, qty) with one row per cart and resource, qty > 0.
    capacity: (resource, capacity); a resource without a row is unlimited.
    carts: (cart_id, arrival) for every candidate cart (carts without demands are accepted).
    Returns (cart_id, arrival, accepted). ``slice_size`` changes the number of rounds only.
    """
    totals = demands.groupBy("resource").agg(F.sum("qty").alias("demand"))
    contended = totals.join(capacity, "resource", "inner").where(F.col("demand") > F.col("capacity")).select(
        "resource", "capacity"
    )
    lines = piece_layout(demands.join(contended, "resource", "inner"), ["resource"], [F.col("arrival").asc()],
                         purpose="allocation_lines")
    involved = lines.select("cart_id", F.lit(True).alias("involved")).distinct()
    status = materialize(
        carts.join(involved, "cart_id", "left").select(
            "cart_id", "arrival",
            F.when(F.col("involved"), F.lit(UNDECIDED)).otherwise(F.lit(ACCEPTED)).alias("state"),
        ),
        "allocation_status",
    )
    while True:
        earliest = status.where(F.col("state") == UNDECIDED).select("arrival").orderBy("arrival").limit(slice_size)
        last = earliest.agg(F.max("arrival")).first()[0]
        if last is None:
            return status.select("cart_id", "arrival", (F.col("state") == ACCEPTED).alias("accepted"))
        scored = materialize(prefix_sums_in_layout(
            lines.join(status.select("cart_id", "state"), "cart_id"),
            keys=["resource"], order=[F.col("arrival").asc()],
            values={
                "floor": F.when(F.col("state") == ACCEPTED, F.col("qty")).otherwise(F.lit(0)),
                "ceiling": F.when(F.col("state") != REJECTED, F.col("qty")).otherwise(F.lit(0)),
            },
        ).where(F.col("state") == UNDECIDED), "allocation_scores")
        settled = _settled_in_order(scored.where(F.col("arrival") <= last))
        fits = F.col("qty") <= F.col("capacity") - F.col("ceiling_before")
        fails = F.col("qty") > F.col("capacity") - F.col("floor_before")
        judged = scored.where(F.col("arrival") > last).groupBy("cart_id").agg(
            F.when(F.every(fits), ACCEPTED).when(F.some(fails), REJECTED).otherwise(UNDECIDED).alias("final_state"))
        following = materialize(
            status.join(settled.unionByName(judged), "cart_id", "left").select(
                "cart_id", "arrival", F.coalesce("final_state", "state").alias("state")),
            "allocation_status",
        )
        discard(scored, status)
        status = following


def stock_candidates(carts: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Submitted carts whose positive lines are non-empty and all name existing active
    products, numbered in arrival order (submitted_at, cart_id); and their demands per
    product (same-product lines add up)."""
    from storelens.operators.pricing import cart_lines, distinct_carts

    submitted = distinct_carts(carts).where(F.col("checkout_token").isNotNull()).select("cart_id", "submitted_at")
    lines = cart_lines(carts).where(F.col("quantity") > 0).join(submitted.select("cart_id"), "cart_id", "left_semi")
    active = products.where(F.col("is_active")).select("product_id", F.lit(True).alias("ok"))
    per_cart = lines.join(active, "product_id", "left").groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce(F.col("ok"), F.lit(False)).cast("int")).alias("all_ok")
    )
    eligible = submitted.join(per_cart.where((F.col("n") > 0) & (F.col("all_ok") == 1)), "cart_id", "left_semi")
    numbered = number_rows(eligible, [F.col("submitted_at").asc(), F.col("cart_id").asc()], name="arrival")
    numbered = numbered.select("cart_id", F.col("arrival").cast("bigint").alias("arrival"))
    demand = (
        lines.join(numbered, "cart_id", "inner")
        .groupBy("cart_id", "arrival", "product_id").agg(F.sum("quantity").cast("bigint").alias("qty"))
    )
    return numbered, demand


def _product_resource(col):
    return F.concat(F.lit("product:"), col.cast("string"))


def allocate_stock(carts: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisions, demand): accepted flag per candidate cart, and per-product demands."""
    numbered, demand = stock_candidates(carts, products)
    demands = demand.select("cart_id", "arrival", _product_resource(F.col("product_id")).alias("resource"), "qty")
    capacity = products.select(_product_resource(F.col("product_id")).alias("resource"),
                               F.col("stock_quantity").cast("bigint").alias("capacity"))
    return allocate(demands, capacity, numbered), demand


def apply_allocation(products: DataFrame, decisions: DataFrame, demand: DataFrame) -> DataFrame:
    """Products with stock reduced by accepted quantities and stock_version raised by one
    per accepted cart line (one line per cart and product)."""
    taken = demand.join(decisions.where(F.col("accepted")).select("cart_id"), "cart_id", "left_semi").groupBy(
        "product_id"
    ).agg(F.sum("qty").alias("taken"), F.count(F.lit(1)).alias("bumps"))
    joined = products.join(taken, "product_id", "left")

    def pick(c):
        if c == "stock_quantity":
            return (F.col(c) - F.coalesce(F.col("taken"), F.lit(0))).cast("int").alias(c)
        if c == "stock_version":
            return (F.col(c) + F.coalesce(F.col("bumps"), F.lit(0))).cast("bigint").alias(c)
        return F.col(c)

    return joined.select(*[pick(c) for c in products.columns])


def allocate_stock_with_code_limits(carts: DataFrame, products: DataFrame, discount_codes: DataFrame,
                                    orders: DataFrame) -> DataFrame:
    """Allocation where a limited discount code is one more resource: its capacity is the
    usage limit minus redemptions already in the orders, and each cart entering the code
    demands one use. Carts whose code fails a static live check (blank, unknown, inactive,
    outside its window at submission, below minimum) are rejected up front and take
    nothing. Returns (cart_id, arrival, code_id, accepted, reason)."""
    from storelens.operators.admin import code_redemptions
    from storelens.functions.columns import normalise_code
    from storelens.operators.pricing import cart_rollup, discount_decision, unique_codes

    numbered, demand = stock_candidates(carts, products)
    roll = cart_rollup(carts, products).select("cart_id", "discount_code", "submitted_at", "subtotal")
    uses = code_redemptions(orders).withColumnRenamed("redemptions", "uses")
    codes_u = unique_codes(discount_codes).drop("code")
    # Usage limits are enforced as a resource below, so the static check sees no uses.
    checked = (
        numbered.join(roll, "cart_id", "left")
        .withColumn("normalized_code", normalise_code(F.col("discount_code")))
        .join(codes_u, "normalized_code", "left")
        .withColumn("uses", F.lit(0))
    )
    reason, _ = discount_decision(F.col("discount_code"), F.col("submitted_at"), F.col("subtotal"))
    static = checked.select(
        "cart_id", "arrival", F.col("code_id"), F.col("discount_code"),
        F.when(F.col("discount_code").isNull(), F.lit("APPLIED")).otherwise(reason).alias("code_reason"),
    )
    ok = static.where(F.col("code_reason") == "APPLIED")
    code_demand = ok.where(F.col("discount_code").isNotNull() & F.col("code_id").isNotNull()).select(
        "cart_id", "arrival", F.concat(F.lit("code:"), F.col("code_id").cast("string")).alias("resource"),
        F.lit(1).cast("bigint").alias("qty"),
    )
    stock_demand = demand.join(ok.select("cart_id"), "cart_id", "left_semi").select(
        "cart_id", "arrival", _product_resource(F.col("product_id")).alias("resource"), "qty"
    )
    code_capacity = (
        discount_codes.where(F.col("usage_limit").isNotNull()).select("code_id", "normalized_code", "usage_limit")
        .join(uses, "normalized_code", "left")
        .select(F.concat(F.lit("code:"), F.col("code_id").cast("string")).alias("resource"),
                (F.col("usage_limit") - F.coalesce(F.col("uses"), F.lit(0))).cast("bigint").alias("capacity"))
    )
    stock_capacity = products.select(_product_resource(F.col("product_id")).alias("resource"),
                                     F.col("stock_quantity").cast("bigint").alias("capacity"))
    decided = allocate(stock_demand.unionByName(code_demand), stock_capacity.unionByName(code_capacity),
                       ok.select("cart_id", "arrival"))
    return static.join(decided.select("cart_id", "accepted"), "cart_id", "left").select(
        "cart_id", "arrival", "code_id",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        F.when(F.col("code_reason") != "APPLIED", F.col("code_reason"))
        .when(F.col("accepted"), F.lit("ACCEPTED")).otherwise(F.lit("NO_STOCK_OR_CODE_USES")).alias("reason"),
    )
