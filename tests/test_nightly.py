"""The nightly run, and the cart changes and checkout forms it brings together."""

import datetime as dt

import pytest
from storelens.operators import customers, placing
from storelens.plans import nightly
from storelens.sources.tables import DDL, Store
from tests.conftest import data_root

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def _by_table(rows):
    return {r.table_name: (r.rows_before, r.rows_after) for r in rows.collect()}


def test_a_table_is_written_only_where_a_later_job_needs_it(spark, tmp_path):
    night = nightly.NightlyRun(spark, data_root("sf0.001"), str(tmp_path))
    nightly.change_statuses(night)
    assert {x.name for x in (tmp_path / "steps/apply_status_changes").iterdir()} == {"status_history", "statuses"}
    nightly.delete_categories(night)
    assert {x.name for x in (tmp_path / "tables").iterdir()} == {"categories.parquet"}
    assert list(night.added) == [name for name in nightly.TABLES if name != "categories"]


def test_what_a_large_table_refers_to_is_read_from_it_once(spark, tmp_path):
    """History rows made up for this test, with a copy, an unknown person and a missing id."""
    night = nightly.NightlyRun(spark, data_root("sf0.001"), str(tmp_path))
    history = lambda *rows: spark.createDataFrame([(i, 1, 0, 1, 1, who, NOON, None) for i, who in rows], DDL["status_history"])
    night.extract.replace("status_history", history((3, "ann"), (3, "ann"), (7, "ann"), (9, None), (None, "ben")))
    seen = lambda: {(r.history_id, r.changed_by) for r in night.references("status_history").collect()}
    assert seen() == {(7, "ann"), (9, None), (None, "ben")}
    night.add("a_job", "status_history", lambda: history((10, "eve")))
    night.extract.replace("status_history", history())
    assert seen() == {(7, "ann"), (9, None), (None, "ben"), (10, "eve")}
    assert night.references("status_history").dtypes == history().dtypes


def test_orders_are_looked_through_once_for_an_export(spark, root):
    s = Store(spark, root)
    copies = customers.export_shopper_data(s.removal_requests, s.shoppers, s.shop_orders, s.order_lines, s.order_returns,
                                           s.payment_methods, s.carts)
    assert not [f for f in copies.inputFiles() if "shop_orders" in f]


def test_different_rows_are_counted_before_and_after(spark):
    """Rows made up for this test, with copies, nulls and a key that two different rows share."""
    table = lambda *rows: spark.createDataFrame(rows, "k bigint, v string")
    before, new = table((1, "a"), (1, "a"), (1, None), (None, "a"), (2, "b")), table((3, "c"), (3, "c"), (2, "b"))
    counts = lambda *args: tuple(nightly._distinct_rows("t", *args).first())
    assert counts(before, before.union(new), [new]) == ("t", 4, 5)
    assert counts(before, before.union(new), None) == ("t", 4, 5)
    assert counts(before, table((1, "a"), (9, "z")), None) == ("t", 4, 2)
    assert counts(before.limit(0), before, None) == ("t", 0, 4)


def test_guests_place_orders_with_what_they_typed(spark, root):
    s = Store(spark, root)
    placed = placing.place_orders(s.carts, s.checkout_forms, s.products, s.discount_codes, s.shop_orders)
    rows = {r.cart_id: r for r in placed.collect()}
    submitted = {r.cart_id for r in s.carts.where("checkout_token is not null").collect()}
    typed = {r.cart_id: r for r in s.checkout_forms.collect()}
    assert set(rows) == submitted and all(r.outcome for r in rows.values())
    orders = [r for r in rows.values() if r.outcome == "PLACED"]
    assert any(r.customer_id is None for r in orders) and any(r.customer_id for r in orders)
    assert all(r.contact_email == typed[r.cart_id].contact_email.strip() for r in orders)
    assert all(rows[c].outcome in ("INVALID_FORM", "ALREADY_PLACED") for c in submitted - set(typed))
    assert all(r.order_id is None for r in rows.values() if r.outcome != "PLACED")
