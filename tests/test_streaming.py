"""Streaming jobs: the final sink equals the batch result over the same rows, also when the
source grows between runs that resume from the checkpoint."""

import pyarrow.parquet as pq
import pytest

from storelens.operators import pricing as P
from storelens.plans import lifecycle as ljobs
from storelens.plans import reports as rjobs
from storelens.sources.bucketed import BucketedTable
from storelens.sources.tables import Store
from storelens.streaming import jobs as S
from tests.oracle import assert_same, rows_of_spark


@pytest.fixture()
def out_dir(spark, tmp_path):
    spark.conf.set("storelens.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.unset("storelens.output.dir")


def test_dedupe_checkouts_stream(spark, root, con, out_dir):
    df = S.stream_dedupe_checkouts(spark, root)
    sql = f"SELECT checkout_key, cart_id, checkout_token, first_submitted_at FROM ({P.DEDUPE_CHECKOUTS_SQL})"
    assert_same(df, con, sql, "stream_dedupe_checkouts")


def test_daily_sales_stream(spark, root, con, out_dir):
    assert_same(S.stream_daily_sales(spark, root), con, S.DAILY_SALES_BATCH_SQL, "stream_daily_sales")


def test_decline_counts_stream(spark, root, con, out_dir):
    assert_same(S.stream_decline_counts(spark, root), con, S.DECLINE_COUNTS_BATCH_SQL, "stream_decline_counts")


def test_status_changes_stream_equals_batch(spark, root, out_dir):
    streamed = rows_of_spark(S.stream_status_changes(spark, root))
    batch = rows_of_spark(ljobs.apply_status_changes(spark, root, out=out_dir + "/batch"))
    assert streamed == batch


def test_status_changes_go_on_from_kept_statuses(spark, root, out_dir, tmp_path, monkeypatch):
    """Requests arrive over three files and two runs; the first run stops before its second batch's
    statuses are published, so that batch is replayed. Every order's requests are folded by Spark
    expressions: a Python call per order takes milliseconds."""
    folder = tmp_path / "requests_arriving"
    files = _split(f"{root}/status_requests.parquet", folder, 3, [("requested_at", "ascending"), ("request_id", "ascending")])
    for path, piece in files[:2]:
        pq.write_table(piece, path)
    publish = BucketedTable._publish

    def stop(self, write_id, manifest):
        if write_id:
            raise RuntimeError("stopped")
        publish(self, write_id, manifest)

    with monkeypatch.context() as broken:
        broken.setattr(BucketedTable, "_publish", stop)
        with pytest.raises(Exception):
            S.stream_status_changes(spark, root, path=str(folder), max_files_per_trigger=1)
    pq.write_table(files[2][1], files[2][0])
    streamed = S.stream_status_changes(spark, root, path=str(folder), max_files_per_trigger=1)
    batch = ljobs.apply_status_changes(spark, root, out=out_dir + "/batch")
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    store = Store(spark, root)
    arrived = S.status_changes_stream(store.status_requests, store.shop_orders)
    plan = S.fold_requests(arrived, spark.createDataFrame([], S.STATUS_STATE))._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_order_summary_upsert_equals_batch(spark, root, out_dir):
    streamed = S.stream_order_summary_upsert(spark, root)
    batch = rjobs.order_summary(spark, root)
    assert streamed.columns == batch.columns
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def _split(src, dst_dir, parts, sort_by):
    table = pq.read_table(src).sort_by(sort_by)
    n = table.num_rows
    dst_dir.mkdir(parents=True, exist_ok=True)
    files = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = dst_dir / f"part-{i:03d}.parquet"
        files.append((path, piece))
    return files


def test_resume_after_stop_counts_each_row_once(spark, root, con, out_dir, tmp_path):
    """Rows arrive in time order in four files; the job runs after two, stops, and runs
    again after all four: the final table equals the batch result."""
    folder = tmp_path / "orders_arriving"
    files = _split(f"{root}/shop_orders.parquet", folder, 4, "created_at")
    for path, piece in files[:2]:
        pq.write_table(piece, path)
    S.stream_daily_sales(spark, root, path=str(folder), max_files_per_trigger=1)
    for path, piece in files[2:]:
        pq.write_table(piece, path)
    final = S.stream_daily_sales(spark, root, path=str(folder), max_files_per_trigger=1)
    assert_same(final, con, S.DAILY_SALES_BATCH_SQL, "resumed stream_daily_sales")


def test_attempt_copies_across_batches_count_once(spark, root, con, out_dir, tmp_path):
    folder = tmp_path / "attempts_arriving"
    files = _split(f"{root}/payment_attempts.parquet", folder, 3, "attempted_at")
    for path, piece in files:
        pq.write_table(piece, path)
    # The same rows delivered again in a later file: copies must not count twice.
    pq.write_table(files[0][1], folder / "part-999.parquet")
    df = S.stream_decline_counts(spark, root, path=str(folder), max_files_per_trigger=1)
    assert_same(df, con, S.DECLINE_COUNTS_BATCH_SQL, "stream_decline_counts with redelivery")


def test_checkout_dedupe_resumes_without_repeating_keys(spark, root, con, out_dir, tmp_path):
    """Submissions arrive in time order over three files; the job stops after the first.
    A late redelivery of the first file adds nothing."""
    folder = tmp_path / "carts_arriving"
    files = _split(f"{root}/carts.parquet", folder, 3, "submitted_at")
    pq.write_table(files[0][1], files[0][0])
    S.stream_dedupe_checkouts(spark, root, path=str(folder))
    for path, piece in files[1:]:
        pq.write_table(piece, path)
    # The first file arrives again as a new file: its keys were emitted already.
    pq.write_table(files[0][1], folder / "part-999.parquet")
    df = S.stream_dedupe_checkouts(spark, root, path=str(folder))
    sql = f"SELECT checkout_key, cart_id, checkout_token, first_submitted_at FROM ({P.DEDUPE_CHECKOUTS_SQL})"
    assert_same(df, con, sql, "resumed stream_dedupe_checkouts")


def test_abandoned_carts_whatever_the_order(spark, root, con, out_dir, tmp_path):
    """The job runs on half of each table, newest rows first, and again when the rest has come."""
    assert_same(S.stream_abandoned_carts(spark, root), con, S.ABANDONED_CARTS_SQL, "stream_abandoned_carts")
    folders, later = {}, []
    for name, by in (("carts", "updated_at"), ("cart_updates", "requested_at")):
        files = _split(f"{root}/{name}.parquet", tmp_path / name, 4, [(by, "descending")])
        folders[name] = str(tmp_path / name)
        for path, piece in files[:2]:
            pq.write_table(piece, path)
        later += files[2:]
    S.stream_abandoned_carts(spark, root, paths=folders, max_files_per_trigger=1)
    for path, piece in later:
        pq.write_table(piece, path)
    assert_same(S.stream_abandoned_carts(spark, root, paths=folders), con, S.ABANDONED_CARTS_SQL, "resumed stream_abandoned_carts")


def test_stop_in_the_first_write_is_survived(spark, root, con, out_dir, monkeypatch):
    """The write of the first batch stops half-way: data is there, but nothing was published."""
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(BucketedTable, "_publish", stop)
        with pytest.raises(Exception):
            S.stream_decline_counts(spark, root)
    assert_same(S.stream_decline_counts(spark, root), con, S.DECLINE_COUNTS_BATCH_SQL, "restarted stream_decline_counts")


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "k bigint, v string", ["k"], buckets=8)
    assert table.read().count() == 0
    rows = {k: "old" for k in range(50)} | {None: "old"}
    table.upsert(spark.createDataFrame(list(rows.items()), "k bigint, v string"), 0)
    before = table.manifest()["folders"]
    change = {3: "new", 99: "new", None: "new"}
    table.upsert(spark.createDataFrame(list(change.items()), "k bigint, v string"), 1)
    table.upsert(spark.createDataFrame([(5, "replayed")], "k bigint, v string"), 1)
    after = table.manifest()["folders"]
    assert dict(map(tuple, table.read().collect())) == rows | change
    assert 1 <= sum(before.get(b) != after[b] for b in after) <= 3
    assert table.writes() == [0, 1]
