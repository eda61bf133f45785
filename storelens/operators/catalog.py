"""Storefront catalog reads: search with paging, product detail, featured products, and the
admin screens' catalog text clean-up.

Products and categories are dimension-sized; joins between them are left to Spark's
size-checked broadcast choice. A page is a distributed top-k of the matching rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import blank_to_null, contains_ignoring_case, equals_ignoring_case, trim_space, trim_sql

DEFAULT_PAGE_SIZE = 12
MAX_PAGE_SIZE = 48
SORTS = ("price-asc", "price-desc", "name", "newest", "featured")


def storefront_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products whose category exists and is active, with the category name and slug."""
    active_cats = categories.where(F.col("is_active")).select(
        "category_id", F.col("name").alias("category"), F.col("slug").alias("category_slug")
    )
    return products.where(F.col("is_active")).join(active_cats, "category_id", "inner")


def catalog_order(sort: str | None) -> list[Column]:
    """Sort keys of a catalog sort mode; product id settles every remaining tie."""
    if sort == "price-asc":
        keys = [F.col("price").asc(), F.col("name").asc()]
    elif sort == "price-desc":
        keys = [F.col("price").desc(), F.col("name").asc()]
    elif sort == "name":
        keys = [F.col("name").asc()]
    elif sort == "newest":
        keys = [F.col("created_at").desc()]
    else:
        keys = [F.col("is_featured").desc(), F.col("name").asc()]
    return keys + [F.col("product_id").asc()]


def catalog_search(products: DataFrame, categories: DataFrame, search: str | None = None,
                   category: str | None = None, min_price: float | None = None, max_price: float | None = None,
                   in_stock_only: bool = False, sort: str | None = None, page: int = 1,
                   page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of matching products with total matches, the clamped page and page count."""
    rows = storefront_products(products, categories)
    term = (search or "").strip()
    if term:
        rows = rows.where(
            contains_ignoring_case(F.col("name"), term)
            | contains_ignoring_case(F.col("short_description"), term)
            | contains_ignoring_case(F.col("sku"), term)
        )
    if category is not None and category.strip():
        rows = rows.where(F.lower(F.col("category_slug")) == category.lower())
    if min_price is not None and min_price >= 0:
        rows = rows.where(F.col("price") >= F.lit(min_price).cast("decimal(18,2)"))
    if max_price is not None and max_price >= 0:
        rows = rows.where(F.col("price") <= F.lit(max_price).cast("decimal(18,2)"))
    if in_stock_only:
        rows = rows.where(F.col("stock_quantity") > 0)
    size = min(max(int(page_size), 1), MAX_PAGE_SIZE)
    total = rows.count()
    pages = max(1, -(-total // size))
    page = min(max(int(page), 1), pages)
    # Spark keeps only the rows up to the page's end; the window numbers no more than those.
    shown = rows.orderBy(*catalog_order(sort)).limit(page * size)
    numbered = shown.withColumn("position", F.row_number().over(Window.orderBy(*catalog_order(sort))))
    return numbered.where(F.col("position") > (page - 1) * size).select(
        "position", "product_id", "name", "slug", "category", "price", "stock_quantity", "image_path",
        "short_description", "is_featured", F.lit(total).cast("bigint").alias("total"),
        F.lit(page).alias("page"), F.lit(pages).alias("pages"),
    )


def catalog_search_sql(search: str | None = None, sort: str | None = None, page: int = 1,
                       page_size: int = DEFAULT_PAGE_SIZE) -> str:
    """Reference SQL for the text/sort/paging part of the catalog search."""
    order = {
        "price-asc": "p.price, p.name",
        "price-desc": "p.price DESC, p.name",
        "name": "p.name",
        "newest": "p.created_at DESC",
    }.get(sort or "", "p.is_featured DESC, p.name") + ", p.product_id"
    term = (search or "").strip().lower().replace("'", "''")
    where = ""
    if term:
        where = (f"AND (contains(lower(p.name), '{term}') OR contains(lower(p.short_description), '{term}') "
                 f"OR contains(lower(p.sku), '{term}'))")
    size = min(max(int(page_size), 1), MAX_PAGE_SIZE)
    return f"""
WITH c AS (
    SELECT p.*, cat.name AS category, ROW_NUMBER() OVER (ORDER BY {order}) AS position, COUNT(*) OVER () AS total
    FROM products p JOIN categories cat ON cat.category_id = p.category_id
    WHERE p.is_active AND cat.is_active {where}
), g AS (
    SELECT c.*, GREATEST(1, CAST(CEIL(total / {size}.0) AS INTEGER)) AS pages FROM c
), h AS (
    SELECT g.*, LEAST(GREATEST({int(page)}, 1), pages) AS page FROM g
)
SELECT CAST(position AS INTEGER) AS position, product_id, name, slug, category, price, stock_quantity, image_path,
       short_description, is_featured, CAST(total AS BIGINT) AS total, CAST(page AS INTEGER) AS page,
       CAST(pages AS INTEGER) AS pages
FROM h WHERE position BETWEEN (page - 1) * {size} + 1 AND page * {size}
"""


def product_by_slug(products: DataFrame, categories: DataFrame, slug: str) -> DataFrame:
    """Active product in an active category with this slug (ignoring case and trailing spaces).
    More than one row means a duplicate slug; rows are returned as they are."""
    return storefront_products(products, categories).where(equals_ignoring_case(F.col("slug"), slug)).select(
        "product_id", "name", "slug", "sku", "category", "price", "stock_quantity", "image_path",
        "secondary_image_path", "short_description", "description",
    )


FIRST_STOREFRONT_SLUG_SQL = """
SELECT p.slug FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND c.is_active ORDER BY p.product_id LIMIT 1
"""


def product_by_slug_sql(slug: str | None = None) -> str:
    """Reference SQL of the product detail; without a slug, for the storefront product with
    the smallest id."""
    literal = f"({FIRST_STOREFRONT_SLUG_SQL})" if slug is None else "'" + slug.replace("'", "''") + "'"
    return f"""
SELECT p.product_id, p.name, p.slug, p.sku, c.name AS category, p.price, p.stock_quantity, p.image_path,
       p.secondary_image_path, p.short_description, p.description
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND c.is_active AND lower(rtrim(p.slug)) = lower(rtrim({literal}))
"""


def featured_products(products: DataFrame, categories: DataFrame, k: int = 8) -> DataFrame:
    """First k featured storefront products by name (binary order), then product id."""
    from storelens.functions.numbering import ranked_top

    cols = ["product_id", "name", "slug", "category", "price", "stock_quantity", "image_path", "short_description",
            "is_featured"]
    featured = storefront_products(products, categories).where(F.col("is_featured")).select(*cols)
    return ranked_top(featured, ["name", "product_id"], [False, False], k)


def featured_products_sql(k: int = 8) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.name, p.product_id) AS INTEGER) AS rank, p.product_id, p.name, p.slug,
       c.name AS category, p.price, p.stock_quantity, p.image_path, p.short_description, p.is_featured
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND p.is_featured AND c.is_active
ORDER BY p.name, p.product_id LIMIT {int(k)}
"""


def normalise_catalog_rows(products: DataFrame) -> DataFrame:
    """Catalog text as the admin screens store it, and whether the stored row differs."""
    name = trim_space(F.col("name"))
    slug = F.lower(trim_space(F.col("slug")))
    sku = F.upper(trim_space(F.col("sku")))
    image = trim_space(blank_to_null(F.col("secondary_image_path")))
    changed = (
        ~name.eqNullSafe(F.col("name")) | ~slug.eqNullSafe(F.col("slug")) | ~sku.eqNullSafe(F.col("sku"))
        | ~image.eqNullSafe(F.col("secondary_image_path"))
    )
    return products.select(
        "product_id", name.alias("name"), slug.alias("slug"), sku.alias("sku"),
        image.alias("secondary_image_path"), changed.alias("changed"),
    )


NORMALISE_CATALOG_ROWS_SQL = f"""
WITH n AS (
    SELECT product_id, name AS n0, slug AS s0, sku AS k0, secondary_image_path AS i0,
           {trim_sql("name")} AS name, lower({trim_sql("slug")}) AS slug, upper({trim_sql("sku")}) AS sku,
           CASE WHEN {trim_sql("secondary_image_path")} = '' THEN NULL
                ELSE {trim_sql("secondary_image_path")} END AS secondary_image_path
    FROM products
)
SELECT product_id, name, slug, sku, secondary_image_path,
       (name IS DISTINCT FROM n0 OR slug IS DISTINCT FROM s0 OR sku IS DISTINCT FROM k0
        OR secondary_image_path IS DISTINCT FROM i0) AS changed
FROM n
"""
