"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles. Under each random order of all
shingles the smallest *and* the largest of the set are kept: each is an unbiased draw for
the Jaccard similarity, so half the hash evaluations give a signature of the same length,
with less variance than independent minima. Bands of the signature propose pairs; every link
is confirmed on the full sets.

Large groups stay cheap: equal sets are one node from the start, and a bucket is first
compared with one of its members, which joins most of a group of copies at once. In buckets
of bounded size, the rows that remain apart are then compared with all others. Larger buckets
(many texts that share a common passage) are split by a second band, a third, and so on,
until they are of that size too. A pair may share too few bands for that, so rows of large
buckets that are still apart in the end are joined on their rarest shingles, which finds every
similar pair among them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.graph import components
from storelens.llm.rows import packed, read_table, row_key
from storelens.llm.text_arrays import lower_ascii, mixed, prefix_hash, span_hashes, text_slices, word_bounds
from storelens.session import discard, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# 64 random orders give 128 values: 32 bands of 4. Sets at the limit of 0.75 share no band
# with probability 5e-6.
ORDERS = 64
BAND_ROWS = 4
# Buckets up to this many rows and shingles are compared row by row in one task; larger ones
# are split.
BUCKET_ROWS = 4096
BUCKET_SHINGLES = 1 << 22
# Steps of set size, by the logarithm, in which rare shingles are joined: nine down to 0.75.
SIZE_STEPS = 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and ``rows + 1`` bounds.

    Words compare with A-Z lower-cased. A text of fewer words than a shingle has its whole
    word sequence as the only one; a text without words has none.
    """
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(prefix_hash(data), starts, ends)
    factors = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64))  # odd or even, order matters
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    full = reduce(np.add, (padded[i:i + len(words)] * (factors[i] | np.uint64(1)) for i in range(SHINGLE_WORDS)))
    full = mixed(full) if len(words) else words
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            values = np.sort(full[a:b - SHINGLE_WORDS + 1])
            keep = np.ones(len(values), dtype=bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            sets.append(values[keep])
        elif b > a:
            sets.append(mixed(np.array([(words[a:b] * (factors[:b - a] | np.uint64(1))).sum() + np.uint64(b - a)])))
        else:
            sets.append(words[:0])
    return np.concatenate(sets) if sets else words, np.cumsum([0, *map(len, sets)])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _signatures(batches):
    seeds = mixed(np.arange(1, 2 * ORDERS + 1, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    bands = 2 * ORDERS // BAND_ROWS
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            values, bounds = shingle_sets(data, offsets)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            heads = bounds[:-1][some]
            set_id = np.zeros(len(sizes), dtype=np.uint64)
            keys = np.zeros((len(some), bands), dtype=np.uint64)
            if len(some):
                set_id[some] = mixed(np.add.reduceat(mixed(values + np.uint64(1)), heads) + sizes[some].astype(np.uint64))
                for k in range(ORDERS):
                    order = (values ^ seeds[2 * k]) * seeds[2 * k + 1]
                    order ^= order >> np.uint64(31)
                    order *= seeds[2 * k]
                    band = (2 * k) // BAND_ROWS
                    for extreme in (np.minimum, np.maximum):
                        keys[:, band] = mixed(keys[:, band] * np.uint64(31) + extreme.reduceat(order, heads) + np.uint64(band))
            lengths = np.zeros(len(sizes) + 1, dtype=np.int32)
            lengths[1:][some] = bands
            part = batch.slice(row, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_key"), part.column("doc_id"), pa.array(sizes.astype(np.int64)), _signed(set_id),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), _signed(keys.ravel()))],
                names=["doc_key", "doc_id", "n_shingles", "node", "bands"])


def _full_sets(batches):
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            values, bounds = shingle_sets(data, offsets)
            part = batch.slice(row, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), _signed(values))],
                names=["node", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", shared)
            .where(100 * F.col("shared") >= MIN_PERCENT * (F.size("sa") + F.size("sb") - F.col("shared")))
            .select("a", "b"))


def _comparable(pairs: DataFrame) -> DataFrame:
    """Distinct pairs whose sizes alone do not rule the limit out."""
    return pairs.where(100 * F.least("na", "nb") >= MIN_PERCENT * F.greatest("na", "nb")).select("a", "b").distinct()


def _first_star(rows: DataFrame) -> DataFrame:
    """Each bucket's smallest node paired with every other one. Buckets of one group share
    that node, so most of these pairs are the same."""
    centre = rows.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("c")).select(
        "bucket", F.col("c.node").alias("a"), F.col("c.n").alias("na"))
    return rows.select("bucket", F.col("node").alias("b"), F.col("n").alias("nb")).join(centre, "bucket").where("a <> b")


def _star(rows: DataFrame, turn: int) -> DataFrame:
    """A member of each bucket, another in each turn, paired with all rows of other parts."""
    order = F.xxhash64("node", "bucket", F.lit(turn))
    centre = rows.groupBy("bucket").agg(F.min(F.struct(order, "node", "n", "part")).alias("c")).select(
        "bucket", F.col("c.node").alias("a"), F.col("c.n").alias("na"), F.col("c.part").alias("pa"))
    others = rows.select("bucket", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("part").alias("pb"))
    return others.join(centre, (others.bucket == centre.bucket) & (F.col("pa") != F.col("pb"))).select("a", "na", "b", "nb")


def _bucket_links(table: pa.Table) -> pa.Table:
    """Links between the parts of one bucket: each row outside the largest part against all."""
    table = table.combine_chunks()
    node, part = (table.column(c).to_numpy() for c in ("node", "part"))
    _, place, counts = np.unique(part, return_inverse=True, return_counts=True)
    main = int(np.argmax(counts))
    sets = table.column("shingles").chunk(0)
    bounds = np.asarray(sets.offsets)
    _, ids = np.unique(np.asarray(sets.values)[bounds[0]:bounds[-1]], return_inverse=True)
    heads = (bounds - bounds[0])[:-1]
    sizes = np.diff(bounds)
    held = np.zeros(len(ids) + 1, dtype=bool)
    found_a, found_b = [], []
    for i in np.flatnonzero(place != main):
        own = ids[heads[i]:heads[i] + sizes[i]]
        held[own] = True
        shared = np.add.reduceat(held[ids], heads, dtype=np.int64)
        held[own] = False
        similar = (100 * shared >= MIN_PERCENT * (sizes + sizes[i] - shared)) & (place != place[i])
        found_b.append(node[similar])
        found_a.append(np.full(len(found_b[-1]), node[i]))
    empty = np.zeros(0, dtype=np.int64)
    return pa.table({"a": np.concatenate([empty, *found_a]), "b": np.concatenate([empty, *found_b])})


def _apart(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of buckets whose nodes are in several components (``part``), and whether their
    bucket is too large for one task."""
    placed = rows.join(found, "node", "left").withColumn(
        "part", F.coalesce("component", "node")).drop("component")
    buckets = placed.groupBy("bucket").agg(
        F.min("part").alias("low"), F.max("part").alias("high"),
        ((F.count(F.lit(1)) > BUCKET_ROWS) | (F.sum("n") > BUCKET_SHINGLES)).alias("large"))
    return placed.join(buckets.where("low <> high").select("bucket", "large"), "bucket")


def _rare_pairs(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair of ``rows`` (``node``, ``n``, ``part``) of different parts that can be similar.

    With shingles ordered from rare to common, take the first one that two sets share: all
    they share is in what is left of each set from there on. Where that is less than the
    limit asks of their sizes, the pair is ruled out. So a set needs only its rarest shingles
    here, and a long common passage does not bring together texts that differ elsewhere.
    """
    words = rows.join(sets, "node").select("node", "n", "part", F.explode("shingles").alias("shingle"))
    held = words.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    back = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    rare = words.join(held, "shingle").withColumn("rest", F.row_number().over(back).cast("long"))
    step = lambda size: F.floor(F.log(size) * SIZE_STEPS)
    both = 100 + MIN_PERCENT
    # Of sizes na <= nb, at least MIN_PERCENT * (na + nb) / both shingles must be shared.
    smaller = rare.where(both * F.col("rest") >= 2 * MIN_PERCENT * F.col("n")).select(
        "shingle", step(F.col("n")).alias("step"), F.col("node").alias("a"), F.col("n").alias("na"),
        F.col("part").alias("pa"), F.col("rest").alias("ra"))
    least = F.ceil(F.col("n") * MIN_PERCENT / 100)
    most = F.least(F.col("n"), F.floor(both * F.col("rest") / MIN_PERCENT) - F.col("n"))
    larger = rare.withColumn("least", least).withColumn("most", most).where("most >= least").select(
        "shingle", F.explode(F.sequence(step(F.col("least")), step(F.col("most")))).alias("step"),
        F.col("node").alias("b"), F.col("n").alias("nb"), F.col("part").alias("pb"), F.col("rest").alias("rb"))
    # Groups of a single part hold nothing to find.
    spread = smaller.select("shingle", "step", F.col("pa").alias("part")).unionByName(
        larger.select("shingle", "step", F.col("pb").alias("part"))).groupBy("shingle", "step").agg(
        F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("shingle", "step")
    return (smaller.join(spread, ["shingle", "step"]).join(larger, ["shingle", "step"])
            .where((F.col("pa") != F.col("pb")) & (F.col("na") <= F.col("nb"))
                   & (both * F.least("ra", "rb") >= MIN_PERCENT * (F.col("na") + F.col("nb"))))
            .select("a", "na", "b", "nb"))


def similar_sets(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node that is linked with another.

    ``signatures`` has ``node``, ``doc_key``, ``n_shingles`` and ``bands``; ``texts`` has
    ``doc_key`` and ``text``.
    """
    nodes = signatures.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_key").alias("doc_key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    banded = nodes.select("node", "n", "doc_key", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    rows = materialize(banded.join(shared, "bucket"), "near_buckets")
    wanted = rows.select("node", "doc_key").distinct()
    sets = materialize(texts.dropDuplicates(["doc_key"]).join(wanted, "doc_key")
                       .select("node", "text").mapInArrow(_full_sets, "node long, shingles array<long>"), "near_sets")
    links = materialize(_confirmed(_comparable(_first_star(rows)), sets), "near_links")
    stored = [rows, sets, links]
    rows = rows.drop("doc_key")
    current, turn, crowded = rows, 0, False
    while True:
        found = components(links)
        open_rows = materialize(_apart(current, found), "near_open")
        if not open_rows.limit(1).count():
            break
        small, large = open_rows.where("not large"), open_rows.where("large")
        crowded = crowded or large.limit(1).count() > 0
        inside = small.select("bucket", "node", "part").join(sets, "node").groupBy("bucket").applyInArrow(
            _bucket_links, "a long, b long")
        across = _confirmed(_comparable(_star(large, turn)), sets)
        more = materialize(inside.unionByName(across).distinct(), "near_links")
        links = links.unionByName(more)
        later = rows.select("node", F.col("band").alias("next"), F.col("bucket").alias("other"))
        split = large.join(later, "node").where("next > band").select(
            "node", "n", F.col("next").alias("band"), F.xxhash64("bucket", "other").alias("bucket"))
        again = split.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
        current, turn = materialize(split.join(again, "bucket"), "near_buckets"), turn + 1
        stored += [more, current]
        discard(open_rows)
    if crowded:
        apart = materialize(_apart(rows, found).where("large")
                            .select("node", "n", "part").distinct(), "near_apart")
        more = materialize(_confirmed(_comparable(_rare_pairs(apart, sets)), sets), "near_links")
        stored += [apart, more]
        if more.limit(1).count():
            found = components(links.unionByName(more))
    discard(open_rows, *stored)  # the components are stored on their own
    return found


def grouped(docs: DataFrame) -> DataFrame:
    """The similarity class of every document of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_key`` (:func:`storelens.llm.rows.row_key`), ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable over links of 0.75 or more, itself
    included, and ``kept``, true for the one document that stands for its class: the smallest
    ``doc_id``, and of several texts with that id the first by key. Ids need not be unique or
    present: texts that are not similar are in different classes whatever their ids. Documents
    without words are linked with nothing. Repeated rows count as one document and each gets
    the result. A null ``doc_id`` never names a component that has another.
    """
    texts = docs.select(row_key().alias("doc_key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signatures = materialize(texts.mapInArrow(
        _signatures, "doc_key string, doc_id long, n_shingles long, node long, bands array<long>"), "near_signatures")
    found = similar_sets(signatures, texts.select("doc_key", "text"))
    placed = signatures.drop("bands").join(found, "node", "left").withColumn(
        "class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    first = placed.where("class is not null").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")).alias("first"))
    return placed.join(first, "class", "left").select(
        "doc_key", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_key") == F.col("first.doc_key"), F.lit(True)).alias("kept"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the document that stands for each similarity class (see :func:`grouped`).
    Documents without words stay."""
    keep = grouped(docs).where("kept").select("doc_key").distinct()
    rows = packed(docs, row_key().alias("doc_key"))
    return rows.join(keep, "doc_key", "left_semi").dropDuplicates(["doc_key"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Similarity class of every document of the ``documents`` table; ``kept`` marks the id that
    names its class, on every row that has it."""
    return grouped(read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
