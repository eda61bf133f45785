"""Load the raw store extracts into clean tables.

Each table is read with its declared schema (a file whose schema differs fails the job),
exact repeats are dropped, rows breaking a declared row rule
or missing their key are written with the rule names to a quarantine table, and the rest
are written as the clean table. Fact tables are partitioned by the UTC month of their main
time so later jobs prune by date; order lines take the month of their order. Every output
is overwritten at a fixed path, so a rerun after a stop writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import utc_month
from storelens.operators.quality import refund_rules, row_rules
from storelens.session import output_root, write_table
from storelens.sources.tables import KEY_COLUMN, STORE_TABLES, Store, schema_mismatches

# Main time column of each fact table (partitioned by its UTC month).
MAIN_TIME = {
    "shop_orders": "created_at", "payment_attempts": "attempted_at", "order_returns": "requested_at",
    "status_history": "changed_at", "carts": "updated_at", "status_requests": "requested_at",
}


class SchemaMismatch(ValueError):
    pass


def flag_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows with ``rules``: names of the row rules they break, plus a missing key. A payment
    attempt also breaks the rules that one of its refunds breaks."""
    key = KEY_COLUMN[table]
    checks = [F.when(F.col(key).isNull(), F.lit("missing_key"))]
    checks += [F.when(~F.coalesce(r.ok, F.lit(True)), F.lit(r.name)) for r in row_rules() if r.table == table]
    if table == "payment_attempts":
        def broken_by_a_refund(rule: str) -> Column:
            return F.exists("refunds", lambda r: ~F.coalesce(refund_rules(r.getField)[rule], F.lit(True)))

        checks += [F.when(broken_by_a_refund(rule), F.lit(rule)) for rule in refund_rules(F.col)]
    return df.withColumn("rules", F.array_compact(F.array(*checks)))


def ingest_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or f"{output_root(spark)}/ingest"
    problems = [p for name in STORE_TABLES for p in schema_mismatches(spark, root, name)]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    store = Store(spark, root)
    order_months = store.shop_orders.select("order_id", utc_month(F.col("created_at")).alias("month"))
    stats = []
    for name in STORE_TABLES:
        raw = store.table(name)
        flagged = flag_rows(raw, name)
        if name in MAIN_TIME:
            flagged = flagged.withColumn("month", utc_month(F.col(MAIN_TIME[name])))
        # Copies of a row break the same rules, so each output drops its own; few rows break any.
        quarantine = flagged.where(F.size("rules") > 0).distinct()
        clean = flagged.where(F.size("rules") == 0).drop("rules").distinct()
        if name == "order_lines":
            quarantine, clean = (rows.join(order_months, "order_id", "left") for rows in (quarantine, clean))
        parts = ["month"] if "month" in clean.columns else None
        for kind, rows in (("quarantine", quarantine), ("clean", clean)):
            # A month's rows meet in few tasks, by size, so that not every task writes a file for every month.
            write_table(rows.hint("rebalance", "month") if parts else rows, f"{target}/{kind}/{name}", parts)
        rows_read = raw.count()
        kept = spark.read.schema(clean.schema).parquet(f"{target}/clean/{name}").count()
        quarantined = spark.read.schema(quarantine.schema).parquet(f"{target}/quarantine/{name}").count()
        stats.append((name, rows_read, rows_read - kept - quarantined, quarantined, kept))
    return spark.createDataFrame(
        stats, "table_name string, rows_read bigint, repeats_dropped bigint, rows_quarantined bigint, rows_kept bigint"
    )
