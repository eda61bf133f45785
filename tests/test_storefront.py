"""Storefront and admin-screen jobs against DuckDB, plus parameter edge cases."""

import pytest

from storelens.operators import admin as A
from storelens.operators import catalog as C
from storelens.plans import storefront as jobs
from tests.oracle import assert_same

CASES = [
    ("admin_kpis", jobs.admin_kpis, A.ADMIN_KPIS_SQL),
    ("deploy_summary_counts", jobs.deploy_summary_counts, A.DEPLOY_SUMMARY_COUNTS_SQL),
    ("discount_usage", jobs.discount_usage, A.DISCOUNT_USAGE_SQL),
    ("category_product_counts", jobs.category_product_counts, A.CATEGORY_PRODUCT_COUNTS_SQL),
    ("category_cards", jobs.category_cards, A.CATEGORY_CARDS_SQL),
    ("low_stock_products", jobs.low_stock_products, A.LOW_STOCK_PRODUCTS_SQL),
    ("customer_order_history", jobs.customer_order_history, A.CUSTOMER_ORDER_HISTORY_SQL),
    ("order_detail_nested", jobs.order_detail_nested, A.ORDER_DETAIL_NESTED_SQL),
    ("order_search", jobs.order_search, A.order_search_sql()),
    ("product_admin_search", jobs.product_admin_search, A.product_admin_search_sql()),
    ("catalog_search", jobs.catalog_search, C.catalog_search_sql()),
    ("featured_products", jobs.featured_products, C.featured_products_sql()),
    ("normalise_catalog_rows", jobs.normalise_catalog_rows, C.NORMALISE_CATALOG_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, job, sql):
    assert_same(job(spark, root), con, sql, name)


@pytest.mark.parametrize("sort", ["price-asc", "price-desc", "name", "newest", "featured", "bogus"])
@pytest.mark.parametrize("page,size", [(1, 12), (3, 5), (999, 7), (0, 0), (2, 100)])
def test_catalog_pages(spark, root, con, sort, page, size):
    df = jobs.catalog_search(spark, root, sort=sort, page=page, page_size=size)
    assert_same(df, con, C.catalog_search_sql(sort=sort, page=page, page_size=size), f"{sort}/{page}/{size}")


def test_catalog_text_search(spark, root, con):
    df = jobs.catalog_search(spark, root, search="  A ", sort="name", page=1, page_size=48)
    assert_same(df, con, C.catalog_search_sql(search="  A ", sort="name", page=1, page_size=48), "search")


def test_catalog_filters(spark, root):
    df = jobs.catalog_search(spark, root, min_price=10, max_price=50, in_stock_only=True, page_size=48)
    rows = df.collect()
    assert all(10 <= float(r.price) <= 50 and r.stock_quantity > 0 for r in rows)
    if rows:
        assert rows[0].total >= len(rows)


def test_product_by_slug_ignores_case_and_trailing_spaces(spark, root, con):
    slug = jobs.first_storefront_slug(spark, root)
    df = jobs.product_by_slug(spark, root, slug.upper() + "   ")
    assert_same(df, con, C.product_by_slug_sql(slug), "product_by_slug")
    assert df.count() >= 1


def test_order_search_filters(spark, root, con):
    df = jobs.order_search(spark, root, search=" nst ", status=2)
    assert_same(df, con, A.order_search_sql(" nst ", 2), "order_search filtered")


def test_product_admin_search_text(spark, root, con):
    df = jobs.product_admin_search(spark, root, search="a")
    assert_same(df, con, A.product_admin_search_sql("a"), "product_admin_search text")


def test_orders_of_one_customer(spark, root):
    every = jobs.customer_order_history(spark, root).collect()
    busiest = max({r.customer_id for r in every}, key=lambda c: sum(r.customer_id == c for r in every))
    own = jobs.customer_order_history(spark, root, busiest).collect()
    assert sorted(own) == sorted(r for r in every if r.customer_id == busiest) and len(own) > 1
    assert jobs.customer_order_history(spark, root, "nobody").count() == 0
