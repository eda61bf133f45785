"""Exact search for the highest inner products, with multi-resolution segment statistics.

A vector is cut into segments, of each of which the mean and the deviation are kept. They
bound how near two vectors can be: the true distance is never below, and the inner product
never above, what the statistics allow. Bounds on few long segments discard most candidates,
bounds on more and shorter ones discard others, and only survivors are compared exactly.

Queries and candidates meet in blocks of bounded size, every query block with every
candidate block. Blocks of many components have fewer rows, so a task's memory does not grow
with the length of the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.rows import read_table
from storelens.session import materialize

TOP = 5
SEGMENTS = (4, 16)
# A block has at most this many rows, and at most this many components in all. Blocks of
# queries and of candidates are equally large, which copies the fewest rows.
BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 1 << 22
# Pairs of a query and a candidate that are looked at together.
PAIRS = 1 << 20
SCALE = 256


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("v").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(table), -1)


def _products(left: np.ndarray, right: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Inner products of the pairs of rows (q, v): one matrix product where most rows meet,
    else pair by pair, in runs of bounded size."""
    if 64 * len(q) > len(left) * len(right):
        return (left @ right.T)[q, v]
    run = max(1, PAIRS // left.shape[1])
    out = np.empty(len(q), dtype=left.dtype)
    for i in range(0, len(q), run):
        out[i:i + run] = np.einsum("ij,ij->i", left[q[i:i + run]], right[v[i:i + run]])
    return out


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the deviation, scaled so that the product of two vectors'
    statistics is the highest inner product they allow."""
    parts = np.array_split(vectors.astype(np.float64, copy=False), min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.concatenate([np.stack([p.mean(axis=1) for p in parts], 1) * root, np.stack([p.std(axis=1) for p in parts], 1) * root], 1)


def _allows(bound: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether a product may reach the limit, with room for rounding in the bound."""
    return bound + 1e-6 + 3e-9 * np.abs(bound) >= limit


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Indices of each query's highest scores, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < top]


def search_block(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, top: int):
    """(query row, vector id, score) of the ``top`` best vectors of this block per query."""
    rows, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
    limit = np.full(len(queries), -np.inf)
    # Sums of whole numbers below 2^53 are exact in floating point, which multiplies faster.
    highest = [float(np.abs(m.astype(np.float64)).max()) for m in (queries, vectors)]
    if highest[0] * highest[1] * queries.shape[1] < 2 ** 53:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    levels = [(_statistics(queries, s), _statistics(vectors, s)) for s in SEGMENTS]
    width = max(1, PAIRS // len(queries))
    part = slice(0, 0)
    while part.stop < len(vectors):
        # At most as many vectors as were seen before: in any order without a trend, about ``top``
        # of them reach a query's limit, so few scores need sorting.
        part = slice(part.stop, min(part.stop + min(width, max(part.stop, 4 * top)), len(vectors)))
        coarse = levels[0][0] @ levels[0][1][part].T
        q, v = np.nonzero(_allows(coarse, limit[:, None]) & (query_ids[:, None] != vec_ids[part][None, :]))
        for own, other in levels[1:]:
            alive = _allows(_products(own, other[part], q, v), limit[q])
            q, v = q[alive], v[alive]
        exact = _products(queries, vectors[part], q, v).astype(np.int64)
        near = exact >= limit[q]
        q, v, exact = q[near], v[near], exact[near]
        rows, ids, scores = (np.concatenate(x) for x in ((rows, q), (ids, vec_ids[part][v]), (scores, exact)))
        keep = _best(rows, ids, scores, top)
        rows, ids, scores = rows[keep], ids[keep], scores[keep]
        full = np.bincount(rows, minlength=len(queries)) >= top
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, rows, scores)
        limit = np.where(full, lowest, -np.inf)
    return rows, ids, scores


def _search(left: pa.Table, right: pa.Table) -> pa.Table:
    if not len(left) or not len(right):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    query_ids = left.column("id").to_numpy()
    rows, ids, scores = search_block(query_ids, _matrix(left), right.column("id").to_numpy(), _matrix(right), TOP)
    return pa.table({"query_id": query_ids[rows], "vec_id": ids, "score": scores})


def top_products(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """The five highest inner products of each query (``query_id``, ``rank``, ``vec_id``,
    ``score``); ties go to the smaller id.

    Both frames have ``id`` and ``v`` (array of bigint). Vectors of different lengths are not
    compared, nor are rows of the same id; identical rows count once; empty vectors and null
    ids take no part.
    """
    usable = lambda df: materialize(df.select("id", "v").where("id is not null and size(v) > 0").distinct(), "vectors")
    queries, candidates = usable(queries), usable(candidates)

    def blocks(rows: DataFrame) -> int:
        count, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
        return max(1, -(-count // max(1, min(BLOCK_ROWS, BLOCK_COMPONENTS // (longest or 1)))))

    query_blocks, candidate_blocks = blocks(queries), blocks(candidates)
    own = F.xxhash64("id")
    left = queries.select("id", "v", F.size("v").alias("d"), F.pmod(own, F.lit(query_blocks)).alias("qb"),
                          F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))).alias("cb"))
    right = candidates.select("id", "v", F.size("v").alias("d"), F.pmod(own, F.lit(candidate_blocks)).cast("int").alias("cb"),
                              F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_blocks - 1).cast("bigint"))).alias("qb"))
    found = left.groupBy("d", "qb", "cb").cogroup(right.groupBy("d", "qb", "cb")).applyInArrow(
        _search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of the ``embeddings`` table for every fiftieth id. Vectors with
    a missing or non-finite component take no part."""
    exact = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull() & ~bad).select(
        F.col("vec_id").cast("bigint").alias("id"), F.transform(exact, lambda x: F.floor(x * SCALE)).alias("v"))
    return top_products(vectors.where("id % 50 = 0"), vectors)
