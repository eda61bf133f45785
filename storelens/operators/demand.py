"""Unit sales to expect for each product."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORECAST_AS_OF = dt.date(2026, 12, 1)
PERIOD_DAYS = 28
# Past periods that the models are tried on, and those that the longest of them looks back on.
TESTS = 6
LOOK_BACK = 12


def _median(periods: list[Column]) -> Column:
    ordered, half = F.array_sort(F.array(*periods)), len(periods) // 2
    return (F.get(ordered, F.lit(half)) + F.get(ordered, F.lit((len(periods) - 1) // 2))) / 2.0


def _mean(periods: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, periods) / float(len(periods))


# Ways to forecast the next period from the past ones, latest first.
MODELS = {
    "latest": lambda p: p[0].cast("double"),
    "mean of 3": lambda p: _mean(p[:3]),
    "mean of 12": lambda p: _mean(p[:12]),
    "median of 6": lambda p: _median(p[:6]),
    "median of 12": lambda p: _median(p[:12]),
}


def forecast_demand(products: DataFrame, orders: DataFrame, lines: DataFrame, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Units each product should sell in the 28 days from ``as_of`` on, and how many to reorder.

    Sales are summed by product and 28-day period, so a best seller is summed where its lines lie.
    Each model forecasts the last ``TESTS`` periods from those before them; a product takes the one
    that erred least, where its own errors count as much as the whole store's. A product that sold
    in each of the last three periods is expected to sell at least half of the least of them. Orders
    from ``as_of`` on are never read."""
    start = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    periods = LOOK_BACK + TESTS
    recent = orders.where((F.col("created_at") < F.lit(start)) & (F.col("order_status_id") != 4)
                          & (F.col("created_at") >= F.lit(start - dt.timedelta(days=periods * PERIOD_DAYS))))
    ago = F.floor((F.lit(int(start.timestamp()) * 1_000_000 - 1) - F.unix_micros("created_at")) / (PERIOD_DAYS * 86_400_000_000))
    dated = recent.select("order_id", ago.alias("ago"))
    sold = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity").join(dated, "order_id")
    sums = sold.groupBy("product_id").agg(
        *[F.sum(F.when(F.col("ago") == n, F.col("quantity")).otherwise(0)).alias(f"p{n}") for n in range(periods)])
    past = [F.coalesce(f"p{n}", F.lit(0)) for n in range(periods)]
    errors = {m: reduce(lambda a, b: a + b, [F.abs(model(past[n + 1:]) - past[n]) for n in range(TESTS)])
              for m, model in enumerate(MODELS.values())}
    tried = products.select("product_id", "stock_quantity").join(sums, "product_id", "left").select(
        "product_id", "stock_quantity", *[model(past).alias(f"f{m}") for m, model in enumerate(MODELS.values())],
        *[e.alias(f"e{m}") for m, e in errors.items()], (F.least(*past[:3]) / 2.0).alias("steady"))
    store = tried.agg(F.array(*[F.avg(f"e{m}") for m in errors])).scalar()

    def share(own: Column, all_models: Column) -> Column:
        return own / F.greatest(all_models, F.lit(1e-9))

    own_total = reduce(lambda a, b: a + b, [F.col(f"e{m}") for m in errors])
    store_total = F.aggregate("store", F.lit(0.0), lambda a, b: a + b)
    scored = F.array(*[F.struct((share(F.col(f"e{m}"), own_total) + share(F.get("store", F.lit(m)), store_total)).alias("score"),
                                F.lit(-m).alias("order"), F.col(f"f{m}").alias("units")) for m in errors])
    units = F.greatest(F.array_min(scored)["units"], "steady", F.lit(0.0))
    return tried.withColumn("store", store).select("product_id", units.alias("forecast_units"), "stock_quantity").withColumn(
        "reorder_units", F.greatest(F.ceil(F.col("forecast_units") - F.col("stock_quantity")), F.lit(0)).cast("bigint"))
