"""Admin and customer-account screens: headline figures, code usage, category counts,
order history and search, nested order detail, product list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import codes
from storelens.functions.columns import contains_ignoring_case, is_blank, money, normalise_code, trim_sql
from storelens.functions.numbering import number_rows

STATUS_CASE_SQL = ("CASE {c} WHEN 0 THEN 'Pending' WHEN 1 THEN 'Processing' WHEN 2 THEN 'Shipped' "
                   "WHEN 3 THEN 'Delivered' WHEN 4 THEN 'Cancelled' END")


def admin_kpis(categories: DataFrame, products: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row of headline figures. Each table contributes indicator columns to one stacked
    frame, and a single global aggregate (partial per partition, then final) sums them."""
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("decimal(18,2)")

    def part(df, cats=zero, prods=zero, active=zero, low=zero, people=zero, ords=zero, revenue=none):
        return df.select(
            cats.alias("categories"), prods.alias("products"), active.alias("active_products"),
            low.alias("low_stock_products"), people.alias("shoppers"), ords.alias("orders"), revenue.alias("revenue"),
        )

    one = F.lit(1).cast("bigint")
    stacked = (
        part(categories, cats=one)
        .unionByName(part(products, prods=one, active=F.col("is_active").cast("bigint"),
                          low=(F.col("stock_quantity") <= codes.LOW_STOCK_LIMIT).cast("bigint")))
        .unionByName(part(shoppers, people=one))
        .unionByName(part(orders, ords=one, revenue=F.when(F.col("payment_status_id") == 1, F.col("total"))))
    )
    return stacked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["categories", "products", "active_products", "low_stock_products", "shoppers", "orders"]],
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
    )


ADMIN_KPIS_SQL = """
SELECT (SELECT COUNT(*) FROM categories) AS categories,
       (SELECT COUNT(*) FROM products) AS products,
       (SELECT COUNT(*) FROM products WHERE is_active) AS active_products,
       (SELECT COUNT(*) FROM products WHERE stock_quantity <= 5) AS low_stock_products,
       (SELECT COUNT(*) FROM shoppers) AS shoppers,
       (SELECT COUNT(*) FROM shop_orders) AS orders,
       (SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) FROM shop_orders WHERE payment_status_id = 1) AS revenue
"""


def deploy_summary_counts(shoppers: DataFrame, orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Shoppers, orders and distinct payment attempts in one row (one stacked aggregate)."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    no_id = F.lit(None).cast("bigint")
    stacked = (
        shoppers.select(one.alias("s"), zero.alias("o"), no_id.alias("attempt_id"))
        .unionByName(orders.select(zero.alias("s"), one.alias("o"), no_id.alias("attempt_id")))
        .unionByName(attempts.select(zero.alias("s"), zero.alias("o"), F.col("attempt_id")))
    )
    return stacked.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("shoppers"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("orders"),
        F.count_distinct("attempt_id").cast("bigint").alias("payment_attempts"),
    )


DEPLOY_SUMMARY_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM shoppers) AS shoppers, (SELECT COUNT(*) FROM shop_orders) AS orders,
       (SELECT COUNT(DISTINCT attempt_id) FROM payment_attempts) AS payment_attempts
"""


def code_redemptions(orders: DataFrame) -> DataFrame:
    """(normalized_code, redemptions): orders per entered code, trimmed and upper-cased.
    Partial aggregation per partition absorbs a very popular code."""
    return (
        orders.where(F.col("discount_code").isNotNull())
        .groupBy(normalise_code(F.col("discount_code")).alias("normalized_code"))
        .agg(F.count(F.lit(1)).alias("redemptions"))
    )


def discount_usage(discount_codes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per discount code: redemptions, usage limit, validity window and active flag."""
    joined = discount_codes.join(code_redemptions(orders), "normalized_code", "left")
    return joined.select(
        "code_id", "code", "normalized_code",
        F.coalesce(F.col("redemptions"), F.lit(0)).cast("bigint").alias("redemptions"),
        "usage_limit", "starts_at", "ends_at", "is_active",
    )


REDEMPTIONS_SQL = f"""
SELECT upper({trim_sql("discount_code")}) AS normalized_code, COUNT(*) AS redemptions
FROM shop_orders WHERE discount_code IS NOT NULL GROUP BY 1
"""

DISCOUNT_USAGE_SQL = f"""
SELECT d.code_id, d.code, d.normalized_code, CAST(COALESCE(r.redemptions, 0) AS BIGINT) AS redemptions,
       d.usage_limit, d.starts_at, d.ends_at, d.is_active
FROM discount_codes d LEFT JOIN ({REDEMPTIONS_SQL}) r ON r.normalized_code = d.normalized_code
"""


def category_product_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with the number of all its products (0 when empty)."""
    counts = products.groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count"))
    return categories.join(counts, "category_id", "left").select(
        "category_id", "name", "slug", "display_order", "is_active",
        F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
    )


CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.category_id, c.name, c.slug, c.display_order, c.is_active,
       (SELECT COUNT(*) FROM products p WHERE p.category_id = c.category_id) AS product_count
FROM categories c
"""


def category_cards(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Active categories with the number of their active products."""
    counts = products.where(F.col("is_active")).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("active_product_count")
    )
    return categories.where(F.col("is_active")).join(counts, "category_id", "left").select(
        "category_id", "name", "slug", "description", "image_path", "display_order",
        F.coalesce(F.col("active_product_count"), F.lit(0)).cast("bigint").alias("active_product_count"),
    )


CATEGORY_CARDS_SQL = """
SELECT c.category_id, c.name, c.slug, c.description, c.image_path, c.display_order,
       (SELECT COUNT(*) FROM products p WHERE p.category_id = c.category_id AND p.is_active) AS active_product_count
FROM categories c WHERE c.is_active
"""


def low_stock_products(products: DataFrame) -> DataFrame:
    """Products with five or fewer units, active or not."""
    return products.where(F.col("stock_quantity") <= codes.LOW_STOCK_LIMIT).select(
        "product_id", "name", "sku", "stock_quantity", "is_active"
    )


LOW_STOCK_PRODUCTS_SQL = "SELECT product_id, name, sku, stock_quantity, is_active FROM products WHERE stock_quantity <= 5"


def units_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def customer_order_history(orders: DataFrame, lines: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Signed-in shoppers' orders, numbered newest first per shopper, with item counts; only those of
    ``customer_id`` when given, which is then filtered in the scan.

    The per-shopper numbering is skew-safe: a wholesale account's orders are spread over
    several partitions instead of one window task.
    """
    own = F.col("customer_id").isNotNull() if customer_id is None else F.col("customer_id") == customer_id
    signed = orders.where(own).join(units_by_order(lines), "order_id", "left")
    numbered = number_rows(
        signed, [F.col("created_at").desc(), F.col("order_id").desc()], name="seq", keys=["customer_id"]
    )
    return numbered.select(
        "customer_id", F.col("seq").cast("int").alias("seq"), "order_id", "order_number", "created_at",
        codes.order_status_name(F.col("order_status_id")).alias("order_status"), "total",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("item_count"),
    )


CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT o.customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY o.customer_id ORDER BY o.created_at DESC, o.order_id DESC) AS INTEGER) AS seq,
       o.order_id, o.order_number, o.created_at, {STATUS_CASE_SQL.format(c="o.order_status_id")} AS order_status,
       o.total, CAST(COALESCE((SELECT SUM(quantity) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS BIGINT) AS item_count
FROM shop_orders o WHERE o.customer_id IS NOT NULL
"""


def shipping_address(df: DataFrame):
    """Non-blank address parts joined by line feeds, in order: line 1, line 2,
    "city, region postal", country. Parts are kept as written (not trimmed)."""
    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    city_line = F.concat(text("ship_city"), F.lit(", "), text("ship_region"), F.lit(" "), text("ship_postal_code"))
    parts = [F.col("ship_line1"), F.col("ship_line2"), city_line, F.col("ship_country_code")]
    kept = [F.when(~is_blank(p), p) for p in parts]
    return F.concat_ws("\n", *kept)


def order_detail_nested(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order with its lines as a list sorted by line id and a formatted address.
    Lines are gathered per order (bounded by one order's lines) next to the orders,
    both partitioned by order id."""
    line_struct = F.struct(
        "line_id", "product_id", "sku", "product_name", "unit_price", "quantity",
        money(F.col("unit_price") * F.col("quantity")).alias("line_total"),
    )
    nested = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(line_struct)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    empty = F.array().cast(
        "array<struct<line_id:bigint,product_id:bigint,sku:string,product_name:string,"
        "unit_price:decimal(18,2),quantity:int,line_total:decimal(18,2)>>"
    )
    joined = orders.join(nested, "order_id", "left")
    return joined.select(
        "order_id", "order_number", "customer_id", "created_at",
        codes.order_status_name(F.col("order_status_id")).alias("order_status"),
        "subtotal", "discount_total", "shipping_total", "total",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("item_count"),
        shipping_address(joined).alias("shipping_address"),
        F.coalesce(F.col("lines"), empty).alias("lines"),
    )


def order_search(orders: DataFrame, lines: DataFrame, search: str | None = None, status: int | None = None) -> DataFrame:
    """Admin order search: optional literal text on number or e-mail (ignoring case) and
    optional status; numbered newest first over the whole result."""
    rows = orders
    if search is not None and search.strip():
        term = search.strip()
        rows = rows.where(contains_ignoring_case(F.col("order_number"), term)
                          | contains_ignoring_case(F.col("contact_email"), term))
    if status is not None:
        rows = rows.where(F.col("order_status_id") == int(status))
    rows = rows.join(units_by_order(lines), "order_id", "left")
    numbered = number_rows(rows, [F.col("created_at").desc(), F.col("order_id").desc()], name="seq")
    return numbered.select(
        F.col("seq").cast("int").alias("seq"), "order_id", "order_number", "contact_email", "created_at",
        codes.order_status_name(F.col("order_status_id")).alias("order_status"), "total",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("unit_count"),
    )


def order_search_sql(search: str | None = None, status: int | None = None) -> str:
    where = ["TRUE"]
    if search is not None and search.strip():
        term = search.strip().lower().replace("'", "''")
        where.append(f"(contains(lower(o.order_number), '{term}') OR contains(lower(o.contact_email), '{term}'))")
    if status is not None:
        where.append(f"o.order_status_id = {int(status)}")
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o.created_at DESC, o.order_id DESC) AS INTEGER) AS seq,
       o.order_id, o.order_number, o.contact_email, o.created_at,
       {STATUS_CASE_SQL.format(c="o.order_status_id")} AS order_status, o.total,
       CAST(COALESCE((SELECT SUM(quantity) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS BIGINT) AS unit_count
FROM shop_orders o WHERE {' AND '.join(where)}
"""


def product_admin_search(products: DataFrame, categories: DataFrame, search: str | None = None) -> DataFrame:
    """Admin product list: optional literal text on name or SKU, numbered by name ignoring case."""
    rows = products
    if search is not None and search.strip():
        term = search.strip()
        rows = rows.where(contains_ignoring_case(F.col("name"), term) | contains_ignoring_case(F.col("sku"), term))
    rows = rows.join(categories.select("category_id", F.col("name").alias("category")), "category_id", "left")
    numbered = number_rows(rows, [F.lower(F.col("name")).asc(), F.col("product_id").asc()], name="seq")
    return numbered.select(
        F.col("seq").cast("int").alias("seq"), "product_id", "name", "sku", "category", "price", "stock_quantity", "is_active", "is_featured",
        (F.col("stock_quantity") <= codes.LOW_STOCK_LIMIT).alias("low_stock"),
    )


def product_admin_search_sql(search: str | None = None) -> str:
    where = "TRUE"
    if search is not None and search.strip():
        term = search.strip().lower().replace("'", "''")
        where = f"(contains(lower(p.name), '{term}') OR contains(lower(p.sku), '{term}'))"
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lower(p.name), p.product_id) AS INTEGER) AS seq, p.product_id, p.name, p.sku,
       c.name AS category, p.price, p.stock_quantity, p.is_active, p.is_featured, p.stock_quantity <= 5 AS low_stock
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id WHERE {where}
"""


ORDER_DETAIL_NESTED_SQL = f"""
WITH l AS (
    SELECT order_id,
           list({{'line_id': line_id, 'product_id': product_id, 'sku': sku, 'product_name': product_name,
                 'unit_price': unit_price, 'quantity': quantity,
                 'line_total': CAST(unit_price * quantity AS DECIMAL(18,2))}} ORDER BY line_id) AS lines,
           SUM(quantity) AS units
    FROM order_lines GROUP BY order_id
)
SELECT o.order_id, o.order_number, o.customer_id, o.created_at,
       {STATUS_CASE_SQL.format(c="o.order_status_id")} AS order_status,
       o.subtotal, o.discount_total, o.shipping_total, o.total, CAST(COALESCE(l.units, 0) AS BIGINT) AS item_count,
       concat_ws(chr(10),
           CASE WHEN {trim_sql("o.ship_line1")} <> '' THEN o.ship_line1 END,
           CASE WHEN {trim_sql("o.ship_line2")} <> '' THEN o.ship_line2 END,
           COALESCE(o.ship_city, '') || ', ' || COALESCE(o.ship_region, '') || ' ' || COALESCE(o.ship_postal_code, ''),
           CASE WHEN {trim_sql("o.ship_country_code")} <> '' THEN o.ship_country_code END) AS shipping_address,
       COALESCE(l.lines, []) AS lines
FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id
"""
