"""Data-quality checks: DuckDB cross-checks on real extracts, and planted violations on
small made-up rows (a clean row gives nothing, each broken row is found)."""

import datetime as dt
from decimal import Decimal

import pytest

from storelens.operators import quality as Q
from storelens.plans import quality as jobs
from storelens.sources.tables import DDL, STORE_TABLES, Store
from tests.oracle import assert_same

CASES = [
    ("dq_failed_without_decline", jobs.dq_failed_without_decline, Q.DQ_FAILED_WITHOUT_DECLINE_SQL),
    ("dq_failed_without_history", jobs.dq_failed_without_history, Q.DQ_FAILED_WITHOUT_HISTORY_SQL),
    ("dq_paid_without_capture", jobs.dq_paid_without_capture, Q.DQ_PAID_WITHOUT_CAPTURE_SQL),
    ("dq_subtotal_mismatch", jobs.dq_subtotal_mismatch, Q.DQ_SUBTOTAL_MISMATCH_SQL),
    ("dq_status_vs_latest_history", jobs.dq_status_vs_latest_history, Q.DQ_STATUS_VS_LATEST_HISTORY_SQL),
    ("dq_over_refunded", jobs.dq_over_refunded, Q.DQ_OVER_REFUNDED_SQL),
    ("dq_over_returned", jobs.dq_over_returned, Q.DQ_OVER_RETURNED_SQL),
    ("dq_detail_cardinality", jobs.dq_detail_cardinality, Q.DQ_DETAIL_CARDINALITY_SQL),
    ("dq_code_overused", jobs.dq_code_overused, Q.DQ_CODE_OVERUSED_SQL),
    ("check_model_ranges", jobs.check_model_ranges, Q.CHECK_MODEL_RANGES_SQL),
    ("volume_and_ratio_checks", jobs.volume_and_ratio_checks, Q.VOLUME_AND_RATIO_CHECKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, job, sql):
    assert_same(job(spark, root), con, sql, name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_families_run_and_summary_adds_up(spark, sf):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    tables = jobs._tables(spark, root)
    summary = {r.rule: r.violations for r in Q.dq_violation_summary(tables).collect()}
    assert set(summary) == set(Q.all_rule_names())
    rows = Q.dq_row_checks(tables).groupBy("rule").count().collect()
    ranges = {r.rule: r["count"] for r in Q.check_model_ranges(tables).groupBy("rule").count().collect()}
    for r in rows:
        assert summary[r.rule] == r["count"] + ranges.get(r.rule, 0)
    fk = Q.dq_foreign_keys(tables).groupBy("rule").count().collect()
    for r in fk:
        assert summary[r.rule] == r["count"]


def _tables(spark, **rows):
    """Small tables from literal rows, made up for these tests; unspecified tables are empty."""
    return {name: spark.createDataFrame(rows.get(name, []), DDL[name]) for name in STORE_TABLES}


T0 = dt.datetime(2026, 1, 1)
M = Decimal


# Made-up orders, customers and e-mail addresses for the planted-violation tests.
def order(oid, subtotal="10.00", discount="0.00", shipping="8.00", total="18.00", status=1, pay=1, customer="u1",
          email="a@b.co", country="US", number=None):
    return (oid, number or f"N-{oid}", f"t{oid}", f"c{oid}", customer, email, "R", "L1", None, "City", "Reg", "123",
            country, M(subtotal), M(discount), M(shipping), M(total), None, status, pay, T0)


def test_row_rules_planted(spark):
    tables = _tables(
        spark,
        shop_orders=[order(1), order(2, total="99.00"), order(3, status=2, pay=2), order(4, discount="20.00")],
        order_lines=[(1, 1, None, "S", "P", M("10.00"), 1), (2, 1, None, "S", "P", M("1.00"), 0)],
        carts=[("c1", "u1", None, None, None, T0, None, None, None, []),
               ("c2", "u1", "s", None, None, T0, None, None, None, []),
               ("c2", "u1", "s", None, None, T0, None, None, None, [])],
    )
    got = {(r.rule, r.row_key) for r in Q.dq_row_checks(tables).collect()}
    assert ("orders_total", "2") in got
    assert ("orders_failed_payment", "3") in got and ("orders_shipped_is_paid", "3") in got
    assert ("orders_amounts", "4") in got
    assert ("line_quantity", "2") in got
    assert ("cart_owner", "c2") in got and ("cart_owner", "c1") not in got
    assert not any(k == "1" and r.startswith("orders_") for r, k in got)
    assert len([1 for r, k in got if r == "cart_owner"]) == 1


def test_unique_and_foreign_keys_planted(spark):
    tables = _tables(
        spark,
        shop_orders=[order(1, customer="ghost"), order(2, number="N-1")],
        order_lines=[(1, 1, 5, "S", "P", M("10.00"), 1), (2, 9, None, "S", "P", M("1.00"), 1)],
        shoppers=[("u1", "A", "X@y.com", T0, None, True, []), ("u2", "B", "x@Y.com", T0, None, True, [])],
    )
    uniq = {(r.rule, r.key_value, r.occurrences) for r in Q.dq_unique_keys(tables).collect()}
    assert ("shop_orders.order_number", "N-1", 2) in uniq
    assert ("shoppers.email", "X@Y.COM", 2) in uniq
    fk = {(r.rule, r.row_key) for r in Q.dq_foreign_keys(tables).collect()}
    assert ("order_customer", "1") in fk and ("order_customer", "2") not in fk
    assert ("line_order", "2") in fk and ("line_product", "1") in fk and ("line_product", "2") not in fk


def test_required_checkout_fields_rule(spark):
    rows = [order(1), order(2, email="  "), order(3, email="a@@b"), order(4, email="@b"), order(5, country="usa"),
            order(6, country=" u1 "), order(7, country=" de ")]
    df = spark.createDataFrame(rows, DDL["shop_orders"])
    got = {(r.order_id, r.field, r.problem) for r in Q.check_required_checkout_fields(df).collect()}
    assert got == {(2, "contact_email", "REQUIRED"), (3, "contact_email", "EMAIL_SHAPE"),
                   (4, "contact_email", "EMAIL_SHAPE"), (5, "ship_country_code", "COUNTRY_SHAPE"),
                   (6, "ship_country_code", "COUNTRY_SHAPE")}


def test_two_different_rows_under_one_id(spark):
    def attempt(i, amount):
        return (i, 1, i, None, M(amount), "USD", 1, None, f"g{i}{amount}", T0, [])

    tables = _tables(spark, payment_attempts=[attempt(5, "1.00"), attempt(5, "2.00"), attempt(6, "1.00"), attempt(6, "1.00")])
    found = {(r.rule, r.key_value): r.occurrences for r in Q.dq_unique_keys(tables).collect()}
    assert found["payment_attempts.attempt_id", "5"] == 2
    assert ("payment_attempts.attempt_id", "6") not in found


def test_refunds_share_a_reference(spark):
    """Made up for this test: a reference twice in one attempt that arrived twice, no list, and refunds without one."""
    refund = lambda i, reference: (i, None, 1, 2, M("1.00"), reference, T0, T0)
    attempt = lambda i, refunds: (i, i, 1, None, M("5.00"), "USD", 2, None, f"g{i}", T0, refunds)
    tables = _tables(spark, payment_attempts=[
        *[attempt(1, [refund(1, "r"), refund(2, "r")])] * 2, attempt(2, None), attempt(3, [refund(3, "r"), refund(4, "s")]),
        attempt(4, [refund(5, None), None])])
    found = {(r.rule, r.key_value, r.occurrences) for r in Q.dq_unique_keys(tables).collect()}
    assert found == {("refunds.gateway_reference", "r", 3), ("refunds.gateway_reference", "", 2)}


def test_payment_details_planted(spark):
    """One sound method of each kind, and one broken row per rule (details made up for the test)."""
    card, wallet, bank = (1, "1234", 5, 2030, "N"), ("a***@b",), ("Bank", "checking", "9876")

    def method(i, kind, removed=None, **details):
        return (i, "u", kind, None, "t", False, T0, removed, details.get("card"), details.get("wallet"), details.get("bank"))

    day = dt.timedelta(days=1)
    methods = [
        method(1, 3, T0, card=card), method(2, 2, wallet=wallet), method(3, 5, bank=bank),
        method(10, 2, card=card), method(11, 1, wallet=wallet), method(12, 1, bank=bank),
        method(13, 1, card=(1, "12345", 5, 2030, "N")), method(14, 5, bank=("B", "SAVINGS", "12a4")), method(15, 1, card=(1, "1234", 13, 2030, "N")),
        method(16, 1, card=(1, "1234", 5, 1999, "N")), method(17, 2, wallet=("a@b*",)), method(18, 5, bank=("B", "gold", "1234")),
        method(19, 1, T0 - day, card=card), method(20, 1, card=(1, "1234\n", None, None, "N")),
    ]

    def refund(i, done):
        return (i, None, 1, 2, M("1.00"), f"r{i}", T0, done)

    attempts = [(1, 1, 1, None, M("5.00"), "USD", 1, None, "g", T0, [refund(1, None), refund(2, T0 - day)]),
                (2, 1, 2, None, M("5.00"), "USD", 2, 1, "h", T0, [refund(3, T0)])] * 2
    got = Q.dq_payment_details(spark.createDataFrame(methods, DDL["payment_methods"]), spark.createDataFrame(attempts, DDL["payment_attempts"]))
    assert sorted((r.row_key, r.rule) for r in got.collect()) == sorted([
        ("10", "card_type"), ("11", "wallet_type"), ("12", "bank_type"), ("13", "card_last4"), ("14", "bank_last4"), ("15", "card_exp_month"),
        ("16", "card_exp_year"), ("17", "wallet_masked"), ("18", "bank_account_type"), ("19", "method_removed"), ("20", "card_last4"),
        ("1|2", "refund_completed"), ("2|1", "refund_captured")])


def test_admin_forms_planted(spark):
    products = spark.createDataFrame([(1, "a-1", "N", "S"), (2, "a--b", " ", "S"), (3, "é", "N", "\t"), (4, None, None, None)],
                                     "product_id long, slug string, name string, sku string")
    categories = spark.createDataFrame([(1, "ok", "N"), (2, "-a", "")], "category_id long, slug string, name string")
    schema = ("code_id long, code string, value decimal(18,2), maximum_discount decimal(18,2), minimum_subtotal decimal(18,2), usage_limit int")
    codes = spark.createDataFrame([(1, "A_b-9", M("0.01"), None, M("0"), None), (2, " A", M("0"), M("0"), M("-1"), 0),
                                   (3, "x" * 65, M("1000000"), M("999999.99"), M("1000000"), 1)], schema)
    got = {(r.table_name, r.row_key, r.rule) for r in Q.dq_admin_forms(products, categories, codes).collect()}
    assert got == {
        ("products", "2", "product_slug_form"), ("products", "2", "product_name_blank"), ("products", "3", "product_slug_form"),
        ("products", "3", "product_sku_blank"), ("categories", "2", "category_slug_form"), ("categories", "2", "category_name_blank"),
        ("discount_codes", "2", "code_characters"), ("discount_codes", "2", "code_value_range"), ("discount_codes", "2", "code_maximum_range"),
        ("discount_codes", "2", "code_minimum_range"), ("discount_codes", "2", "code_usage_limit"), ("discount_codes", "3", "code_length"),
        ("discount_codes", "3", "code_value_range"), ("discount_codes", "3", "code_minimum_range")}


def test_required_fields_and_lengths_planted(spark):
    address = (1, "Home", None, "L1", None, "C", "R", "1", "US", T0)
    tables = _tables(spark, shoppers=[("u1", "A" * 101, "x@y", T0, None, True, [address])],
                     categories=[(1, "n" * 80, "s", "d" * 501, "", 1, True)],
                     carts=[("c1", "u1", None, None, None, T0, None, None, None, [(1, 1), (None, 2)])] * 2)
    assert {tuple(r) for r in Q.dq_not_null(tables).collect()} == {
        ("shoppers.recipient_name", "shoppers", "u1|1"), ("carts.product_id", "carts", "c1|2")}
    assert {tuple(r) for r in Q.dq_lengths(tables).collect()} == {
        ("shoppers.display_name", "shoppers", "u1", 101), ("categories.description", "categories", "1", 501)}


def test_references_of_rows_that_share_an_id(spark, root):
    """Two different history rows under one id both report, copies once, and no table is sorted by its id."""
    tables = {name: Store(spark, root).table(name) for name in STORE_TABLES}
    kept = tables["status_history"]
    rows = [(1, -1, None, 0, 1, None, None, None), (1, 1, None, 0, 1, "nobody", None, None)]
    found = Q.dq_foreign_keys(tables | {"status_history": spark.createDataFrame(rows + rows, kept.schema)})
    assert sorted(r.rule for r in found.where("table_name = 'status_history'").collect()) == ["history_admin", "history_order"]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
