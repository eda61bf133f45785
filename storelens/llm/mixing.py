"""Mixing sources to target weights.

Every source is laid out as lines of words, cut into blocks of equal length. Sainte-Laguë
apportionment (a block at a time to the highest of the quotients ``weight / (2k + 1)``)
decides how many blocks each source gives, and then how many each shard of a source gives.
In a shard, whose documents stand in a seeded order, the blocks from a seeded start are
taken, once around or more, so all but the documents at the ends are taken whole.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.rows import SPACE_CLASS, packed, read_table, row_key, word_count
from storelens.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# The longest block, in words; shorter where the smallest source needs it for its share.
BLOCK_WORDS = 1024
# Words of a shard, about; a source has as many shards as it needs.
SHARD_WORDS = 1_000_000


def apportion(weights: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: give ``seats`` one by one to the highest ``weights / (2k + 1)``, k being
    what a party has; none gets more than its limit. Ties go to the earlier party.

    Rounding by a common divisor gives the same result but for a few seats, which are then
    settled by their quotients.
    """
    weights, limits = np.asarray(weights, dtype=float), np.asarray(limits, dtype=np.int64)
    seats = int(min(seats, limits[weights > 0].sum()))
    low, high = 0.0, (2.0 * seats + 2) / max(weights[weights > 0].min(initial=np.inf), 1e-300)
    for _ in range(200):
        middle = (low + high) / 2
        given = np.minimum(np.floor(weights * middle + 0.5), limits).sum()
        low, high = (middle, high) if given <= seats else (low, middle)
    held = np.minimum(np.floor(weights * low + 0.5), limits).astype(np.int64)
    queue = [(-w / (2 * k + 1), i) for i, (w, k, top) in enumerate(zip(weights, held, limits)) if w > 0 and k < top]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heappush(queue, (-weights[i] / (2 * held[i] + 1), i))
    return held


def target_sizes(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Split ``total`` by weight; a source stops at ``repeats`` times its size and what it
    leaves is shared again by weight, until none is above."""
    targets, is_open = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while is_open.any():
        share = weights / weights[is_open].sum() * max(total - targets[~is_open].sum(), 0.0)
        above = is_open & (share > repeats * sizes)
        if not above.any():
            targets[is_open] = share[is_open]
            break
        targets[above] = repeats * sizes[above]
        is_open &= ~above
    return targets


def _source_plan(sources: pd.DataFrame) -> pd.DataFrame:
    """Target, blocks and block length of every source (one small row each)."""
    keys = [(s is None or s != s, str(s)) for s in sources["source"]]
    sources = sources.iloc[sorted(range(len(keys)), key=keys.__getitem__)].reset_index(drop=True)
    sizes = sources["source_size"].to_numpy(dtype=float)
    weights = np.resize(np.array(WEIGHTS), len(sizes))
    targets = target_sizes(sizes, weights, TOTAL_SHARE * sizes.sum(), MAX_REPEATS)
    block = int(np.clip(targets[targets > 0].min(initial=np.inf) // 512 if (targets > 0).any() else 1, 1, BLOCK_WORDS))
    limits = np.ceil(MAX_REPEATS * sizes / block)
    return sources.assign(target=targets, block=block,
                          source_blocks=apportion(targets, round(targets.sum() / block), limits))


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Blocks that each shard of one source gives (one small row per shard)."""
    shards = shards.sort_values("shard").reset_index(drop=True)
    sizes, block = shards["shard_size"].to_numpy(), int(shards["block"].iloc[0])
    quota = apportion(sizes, int(shards["source_blocks"].iloc[0]), MAX_REPEATS * -(-sizes // block))
    return shards.assign(quota=quota)[["g_source", "g_shard", "shard_size", "source_size", "target", "block", "quota"]]


def mixed(docs: DataFrame, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Decide what the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Sources in code-point order, null last, weigh 3, 1, 2, 3, ... and share 150% of all
    words; none is taken more than twice. Returns ``row`` (``columns`` of the input, all by
    default), ``size`` (words), ``source_size``, ``target``, ``taken`` and ``passes``: for
    each pass over the document, the ranges of words taken (``from`` inclusive, ``to``
    exclusive). Documents without words take part with nothing taken. Reruns give the same.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("row"),
                        F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                        F.xxhash64(row_key(), F.lit(seed)).alias("place"))
    # Totals come from stored sizes. Texts are not stored again with them: rows that carry
    # theirs are read from the input once more.
    with_text = "text" in sized.schema["row"].dataType.names
    sizes = materialize(sized.drop("row") if with_text else sized, "mix_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = sources.groupBy().applyInPandas(
        _source_plan, "source string, source_size long, target double, block long, source_blocks long")
    plan = materialize(plan.withColumn("n_shards", F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS)), "mix_plan")
    facts = plan.select(F.col("source").alias("g_source"), "source_size", "target", "block", "source_blocks", "n_shards")

    def sharded(rows: DataFrame) -> DataFrame:
        return rows.join(facts.select("g_source", "n_shards"), F.col("source").eqNullSafe(F.col("g_source"))).drop(
            "g_source").withColumn("shard", F.pmod(F.xxhash64("place"), "n_shards")).drop("n_shards")

    placed = sharded(sized if with_text else sizes)
    shards = sharded(sizes).groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).join(
        facts, F.col("source").eqNullSafe(F.col("g_source"))).withColumn("g_shard", F.col("shard"))
    quotas = shards.groupBy("g_source").applyInPandas(
        _shard_quotas, "g_source string, g_shard long, shard_size long, source_size long, target double, block long, quota long")
    line = Window.partitionBy("source", "shard").orderBy("place", "size")
    before = placed.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    joined = before.join(quotas, F.col("source").eqNullSafe(F.col("g_source")) & (F.col("shard") == F.col("g_shard")))
    # Blocks [start, start + quota) around the shard's circle: whole turns plus one arc.
    blocks = F.ceil(F.col("shard_size") / F.greatest("block", F.lit(1)))
    start = F.pmod(F.xxhash64("g_source", "g_shard", F.lit(seed)), F.greatest(blocks, F.lit(1)))
    arcs = joined.withColumn("turns", F.floor(F.col("quota") / F.greatest(blocks, F.lit(1)))).withColumn(
        "rest", F.col("quota") - F.col("turns") * blocks).withColumn("start", start)

    def overlap(low: Column, high: Column) -> Column:
        begin = F.col("end") - F.col("size")
        return F.struct(F.greatest(low * F.col("block") - begin, F.lit(0)).cast("bigint").alias("from"),
                        F.least(high * F.col("block") - begin, F.col("size")).cast("bigint").alias("to"))

    arc = F.filter(F.array(overlap(F.lit(0), F.col("start") + F.col("rest") - blocks),
                           overlap(F.col("start"), F.least(F.col("start") + F.col("rest"), blocks))),
                   lambda x: x["from"] < x["to"])
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("from"), F.col("size").alias("to")))
    passes = F.filter(F.concat(F.array_repeat(whole, F.col("turns").cast("int")), F.array(arc)),
                      lambda p: (F.size(p) > 0) & (F.col("size") > 0))
    taken = F.aggregate(F.flatten("passes"), F.lit(0).cast("bigint"), lambda a, x: a + x["to"] - x["from"])
    return arcs.withColumn("passes", passes).select(
        "row", "size", "source_size", "target", taken.alias("taken"), "passes")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row of ``docs`` for each pass over a document, its ``text`` cut to the
    words taken. A text taken whole is unchanged, and a document may come twice."""
    each = mixed(docs, seed).select("row", "size", F.explode("passes").alias("ranges"))
    words = F.split(F.btrim(F.col("row.text"), F.lit(" \t\n\x0b\f\r")), f"(?<={SPACE_CLASS})(?!{SPACE_CLASS})")
    part = F.array_join(F.flatten(F.transform("ranges", lambda r: F.slice(
        words, (r["from"] + 1).cast("int"), (r["to"] - r["from"]).cast("int")))), "")
    whole = (F.size("ranges") == 1) & (F.col("ranges")[0]["to"] - F.col("ranges")[0]["from"] == F.col("size"))
    return each.select(*[F.when(whole, F.col("row.text")).otherwise(F.rtrim(part)).alias("text") if c == "text"
                         else F.col("row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a 150% mix by source takes of every document of the ``documents`` table."""
    return mixed(read_table(spark, root, "documents"), columns=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", "taken")
