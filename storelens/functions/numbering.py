"""Row numbers over a whole table, or within skewed groups, without one-task windows.

``row_number()`` over an unpartitioned window moves every row into a single task, and a
window partitioned by a hot key (one customer, one discount code) puts all of that key's
rows into one task. Both break at scale. Here the rows are range-partitioned on the
full sort order instead, so a hot key spreads over several partitions; each partition is
sorted locally, and a row's number is its index inside its partition plus the number of
rows of the same group in earlier partitions. That offset table has at most one row per
(partition, group) and is the only thing combined across partitions.

The order given must end in a unique key, so the numbering is a deterministic function
of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize

_PART = "__part"
_IDX = "__idx"


def _range_partitioned(df: DataFrame, sort: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``sort``. Without an explicit count, adaptive execution may merge
    neighbouring partitions by size; merged partitions still hold one contiguous range of
    the sort order, which is all the numbering needs."""
    if partitions:
        return df.repartitionByRange(partitions, *sort)
    return df.repartitionByRange(*sort)


def ranked_top(df: DataFrame, order: list[str], descending: list[bool], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``name`` = 1..k. Spark keeps only k rows per
    partition (distributed top-k); those k rows are then numbered in one small array."""
    sort_cols = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order, descending)]
    top = df.orderBy(*sort_cols).limit(k)
    keys = [(-F.col(c) if d else F.col(c)).alias(f"__s{i}") for i, (c, d) in enumerate(zip(order, descending))]
    rows = top.agg(F.sort_array(F.collect_list(F.struct(*keys, F.struct(*df.columns).alias("row")))).alias("a"))
    return rows.select(F.posexplode("a").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias(name), "e.row.*"
    )


def number_rows(df: DataFrame, order: list[Column], name: str = "seq", keys: list[str] | None = None,
                partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... (bigint) in ``order`` (which must end in a unique key), per ``keys`` group.

    Without ``keys``, numbers run over the whole frame. ``total`` (optional) receives the number
    of rows of the group. Keys may be null; nulls are one group.
    """
    keys = list(keys or [])
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (
        _range_partitioned(df, sort, partitions)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    # Range bounds come from a sample, and the partition index and position are generated
    # values, so the offsets and the rows must read one stored copy of this step.
    ranged = materialize(ranged, "numbering")
    runs = ranged.groupBy(_PART, *keys).agg(F.min(_IDX).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    # A group has at most one run in each partition, so no window here grows with its rows.
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col(_PART).alias("__opart"), *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"),
        F.sum("__rows").over(group).alias("__total"),
    )
    same_run = [F.col(_PART) == F.col("__opart")] + [F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    numbered = ranged.join(offsets, same_run)
    added = [(F.col(_IDX) + F.col("__shift")).alias(name)] + ([F.col("__total").alias(total)] if total else [])
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], *added)


def piece_layout(df: DataFrame, keys: list[str], order: list[Column], partitions: int | None = None,
                 purpose: str = "prefix_layout") -> DataFrame:
    """Store ``df`` range-partitioned on (keys, order) with each row's partition index, so
    later prefix sums over it need no new sampling and a hot group spans several pieces."""
    sort = [F.col(k).asc() for k in keys] + list(order)
    return materialize(_range_partitioned(df, sort, partitions).withColumn(_PART, F.spark_partition_id()), purpose)


def prefix_sums_in_layout(layout: DataFrame, keys: list[str], order: list[Column],
                          values: dict[str, Column]) -> DataFrame:
    """Prefix sums (see :func:`prefix_sums`) over a frame that carries :func:`piece_layout`'s
    partition index; value expressions may use columns joined onto the layout."""
    names = list(values)
    base = layout.select("*", *[values[k].alias(f"__v_{k}") for k in names])
    inside = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = base.select("*", *[F.coalesce(F.sum(f"__v_{k}").over(inside), F.lit(0)).alias(f"__l_{k}") for k in names])
    pieces = base.groupBy(_PART, *keys).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in names])
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        _PART, *keys, *[F.coalesce(F.sum(f"__t_{k}").over(earlier), F.lit(0)).alias(f"__o_{k}") for k in names]
    )
    joined = local.join(offsets, [_PART, *keys], "inner")
    keep = [c for c in layout.columns if c != _PART]
    return joined.select(
        *[F.col(c) for c in keep],
        *[(F.col(f"__l_{k}") + F.col(f"__o_{k}")).alias(f"{k}_before") for k in names],
    )


def prefix_sums(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column],
                partitions: int | None = None, purpose: str = "prefix_sums") -> DataFrame:
    """Add ``<name>_before`` for each value: its sum over the rows of the same ``keys`` group
    that come strictly earlier in ``order`` (which must end in a unique key). Keys must not
    be null.

    Same layout as :func:`number_rows`: rows are range-partitioned on (keys, order) so a hot
    group spans several partitions; sums inside a (partition, group) piece come from a
    window bounded by one partition, and the totals of the group's earlier pieces come from
    a table with one row per piece.
    """
    return prefix_sums_in_layout(piece_layout(df, keys, order, partitions, purpose), keys, order, values)
