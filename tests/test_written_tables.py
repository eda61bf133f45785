"""What the jobs write, on small rows made up for these tests."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from storelens.operators import quality as Q
from storelens.plans import ingest, lifecycle
from storelens.sources.bucketed import BucketedTable
from storelens.sources.tables import STORE_TABLES, Store
from storelens.streaming import jobs as S
from tests.conftest import data_root


def _extract(tmp_path, names):
    root = tmp_path / "extract"
    root.mkdir()
    for name in names:
        table = pq.read_table(f"{data_root('sf0.001')}/{name}.parquet")
        pq.write_table(table, root / f"{name}.parquet")
    return root


def test_final_status_follows_request_times_not_ids(spark, tmp_path):
    root = _extract(tmp_path, ["shop_orders", "status_requests", "status_history"])
    orders = pq.read_table(root / "shop_orders.parquet")
    order = next(r for r in orders.to_pylist() if r["order_status_id"] == 0)
    requests = pq.read_table(root / "status_requests.parquet")
    day = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [dict(requests.to_pylist()[0], request_id=i, order_id=order["order_id"], expected_status_id=a, new_status_id=b,
                 requested_at=day + dt.timedelta(days=n)) for i, a, b, n in [(20, 0, 1, 0), (10, 1, 2, 1)]]
    pq.write_table(type(requests).from_pylist(rows, requests.schema), root / "status_requests.parquet")
    out = str(tmp_path / "out")
    assert [r.result for r in lifecycle.apply_status_changes(spark, str(root), out).collect()] == [0, 0]
    written = spark.read.parquet(f"{out}/shop_orders").where(f"order_id = {order['order_id']}").first()
    assert written.order_status_id == 2
    done = spark.read.parquet(f"{out}/processed_requests")
    again = lifecycle.apply_status_changes(spark, str(root), str(tmp_path / "again"), processed=done)
    assert again.count() == 0


def test_late_first_submission_is_emitted(spark, tmp_path):
    source = tmp_path / "carts"
    source.mkdir()
    table = pq.read_table(f"{data_root('sf0.01')}/carts.parquet").sort_by([("submitted_at", "descending")])
    for i in range(3):
        n = table.num_rows
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), source / f"part-{i}.parquet")
    spark.conf.set("storelens.output.dir", str(tmp_path / "out"))
    try:
        found = S.stream_dedupe_checkouts(spark, data_root("sf0.01"), path=str(source), max_files_per_trigger=1)
        keys = [r.checkout_key for r in found.collect()]
    finally:
        spark.conf.unset("storelens.output.dir")
    carts = [r for r in table.to_pylist() if r["checkout_token"] is not None]
    assert len(keys) == len(set(keys)) == len({(r["cart_id"], r["checkout_token"]) for r in carts})


def test_a_failing_read_is_not_an_empty_table(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "k bigint", ["k"], buckets=1)
    assert table.read().count() == 0
    table.upsert(spark.range(3).withColumnRenamed("id", "k"), 0)
    for part in (tmp_path / "t" / "data").rglob("*.parquet"):
        part.write_bytes(b"no parquet file")
    with pytest.raises(Exception):
        table.read().collect()


def test_requests_are_remembered_over_three_runs(spark, tmp_path):
    root, processed, seen = data_root("sf0.001"), None, []
    for run in range(3):
        out = str(tmp_path / f"run{run}")
        seen.append(lifecycle.apply_status_changes(spark, root, out, processed=processed).count())
        processed = spark.read.parquet(f"{out}/processed_requests")
    assert seen[0] > 0 and seen[1:] == [0, 0]
    assert processed.count() == seen[0]


def test_only_exact_repeats_are_dropped_on_ingest(spark, tmp_path):
    """Two different attempts without an id, two with the same id, and one exact copy."""
    root = _extract(tmp_path, STORE_TABLES)
    table = pq.read_table(root / "payment_attempts.parquet")
    base = next(r for r in table.to_pylist() if r["status_id"] == 1 and not r["refunds"])
    rows = [dict(base, attempt_id=i, amount=a) for i, a in [(None, 1), (None, 2), (7, 1), (7, 2), (7, 2)]]
    pq.write_table(type(table).from_pylist(rows, table.schema), root / "payment_attempts.parquet")
    got = {r.table_name: tuple(r)[1:] for r in ingest.ingest_raw_tables(spark, str(root), str(tmp_path / "out")).collect()}
    assert got["payment_attempts"] == (5, 1, 2, 2)


def test_broken_refund_is_quarantined_and_required_fields_are_named_by_table(spark, root):
    attempts = Store(spark, root).payment_attempts
    with_refund = attempts.where("size(refunds) > 0").limit(1).selectExpr(
        "* except (refunds)", "transform(refunds, r -> named_struct('refund_id', r.refund_id, 'order_return_id', r.order_return_id,"
        "'reason_id', r.reason_id, 'status_id', r.status_id, 'amount', cast(0 as decimal(18,2)),"
        "'gateway_reference', cast(null as string), 'requested_at', r.requested_at, 'completed_at', r.completed_at)) refunds")
    assert "refund_amount" in ingest.flag_rows(with_refund, "payment_attempts").first().rules
    assert "payment_attempts.gateway_reference" in Q.not_null_rule_names()
