"""Ingest and publish pipelines: counts add up, outputs equal the queries, reruns repeat."""

import os

from pyspark.sql import functions as F

from storelens.plans import ingest, publish
from storelens.plans import reports as rjobs
from storelens.sources.tables import STORE_TABLES
from tests.oracle import rows_of_spark


def test_ingest_counts_and_tables(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path / "ingest")
    stats = {r.table_name: r for r in ingest.ingest_raw_tables(spark, root, out).collect()}
    assert set(stats) == set(STORE_TABLES)
    for name, r in stats.items():
        raw = spark.read.parquet(f"{root}/{name}.parquet")
        assert r.rows_read == raw.count()
        assert r.rows_read == r.repeats_dropped + r.rows_quarantined + r.rows_kept
    assert stats["payment_attempts"].repeats_dropped > 0
    orders = spark.read.parquet(f"{out}/clean/shop_orders")
    assert "month" in orders.columns
    q = spark.read.parquet(f"{out}/quarantine/shop_orders")
    assert q.where(F.size("rules") == 0).count() == 0
    again = {r.table_name: tuple(r) for r in ingest.ingest_raw_tables(spark, root, out).collect()}
    assert again == {k: tuple(v) for k, v in stats.items()}


def test_publish_snapshot(spark, root, tmp_path):
    out = str(tmp_path / "pub")
    counts = {r.report: r.rows_written for r in publish.publish_reporting_snapshot(spark, root, out=out).collect()}
    assert set(counts) == set(publish.REPORTS)
    daily = publish.read_published(spark, "daily_sales", out)
    assert rows_of_spark(daily) == rows_of_spark(rjobs.daily_sales(spark, root))
    assert counts["order_summary"] == rjobs.order_summary(spark, root).count()
    again = {r.report: r.rows_written for r in publish.publish_reporting_snapshot(spark, root, out=out).collect()}
    assert again == counts


def test_ingest_refuses_a_changed_schema(spark, tmp_path):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq
    import pytest

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tmp_path / "extract"
    root.mkdir()
    for name in STORE_TABLES:
        shutil.copyfile(f"{src}/{name}.parquet", root / f"{name}.parquet")
    table = pq.read_table(root / "categories.parquet")
    changed = table.set_column(table.schema.get_field_index("display_order"), "display_order",
                               pa.array([str(v) for v in table["display_order"].to_pylist()]))
    pq.write_table(changed, root / "categories.parquet")
    with pytest.raises(ingest.SchemaMismatch, match="categories.display_order"):
        ingest.ingest_raw_tables(spark, str(root), str(tmp_path / "out"))


def test_ingest_writes_one_file_for_a_small_month(spark, root, tmp_path):
    ingest.ingest_raw_tables(spark, root, str(tmp_path))
    for name in ("shop_orders", "order_lines", "status_history"):
        months = [m for m in (tmp_path / "clean" / name).iterdir() if m.is_dir()]
        assert months and all(len(list(m.glob("*.parquet"))) == 1 for m in months)
