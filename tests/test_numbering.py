"""Skew-safe numbering and running sums against plain window functions, with one key
holding most rows so that it spans several range partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.functions.numbering import number_rows, prefix_sums, ranked_top


def _skewed(spark, n=3000):
    rows = [("hot" if i % 10 else f"k{i % 7}", i % 97, i, (i * 7919) % 13) for i in range(n)]
    rows += [(None, 1, n + 1, 5), (None, 1, n + 2, 6)]
    return spark.createDataFrame(rows, "k string, t int, id int, v int")


def test_keyed_numbering_spans_partitions(spark):
    df = _skewed(spark)
    order = [F.col("t").asc(), F.col("id").asc()]
    got = number_rows(df, order, name="seq", keys=["k"], partitions=8)
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = df.withColumn("seq", F.row_number().over(w))
    assert sorted(got.select("id", "seq").collect()) == sorted(expected.select("id", "seq").collect())


def test_global_numbering_and_total(spark):
    df = _skewed(spark)
    got = number_rows(df, [F.col("v").desc(), F.col("id").asc()], name="pos", partitions=8, total="total")
    rows = got.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert {r.total for r in rows} == {len(rows)}
    ordered = sorted(df.collect(), key=lambda r: (-r.v, r.id))
    assert [r.id for r in rows] == [r.id for r in ordered]


def test_prefix_sums_hot_key(spark):
    df = _skewed(spark).where(F.col("k").isNotNull())
    got = prefix_sums(df, ["k"], [F.col("t").asc(), F.col("id").asc()], {"v": F.col("v")}, partitions=8)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("v_before", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.select("id", "v_before").collect()) == sorted(expected.select("id", "v_before").collect())


def test_ranked_top(spark):
    df = _skewed(spark)
    got = ranked_top(df, ["v", "id"], [True, False], 5).collect()
    ordered = sorted(df.collect(), key=lambda r: (-r.v, r.id))[:5]
    assert [(r["rank"], r.id) for r in got] == [(i + 1, r.id) for i, r in enumerate(ordered)]


def test_group_totals_and_large_numbers(spark):
    df = _skewed(spark, 500)
    got = number_rows(df, [F.col("t").asc(), F.col("id").asc()], name="seq", keys=["k"], total="size")
    assert dict(got.dtypes)["seq"] == "bigint"
    sizes = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert all(r["size"] == sizes[r.k] for r in got.collect())
