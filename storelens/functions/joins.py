"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where many left rows may have a null key (system-made rows,
    unknown references). Null keys can never match, and hashing them all to one partition
    would pile them into one task, so those rows bypass the join and get null right-side
    columns; only keyed rows are shuffled."""
    keyed = left.where(F.col(key).isNotNull()).join(right, key, "left")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unkeyed = left.where(F.col(key).isNull()).select("*", *missing)
    return keyed.unionByName(unkeyed)
