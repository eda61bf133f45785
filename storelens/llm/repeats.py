"""Removing byte strings of a given length that occur more than once in a corpus.

Building a Burrows-Wheeler transform column by column takes as many passes over the corpus
as its longest text has bytes. Here texts are aligned first, so that few columns decide:

1. Every window of ``LENGTH`` bytes holds an anchor, the 64-byte string in it with the least
   hash. Windows that follow each other share anchors, so a text has about one run of windows
   per 170 bytes, and equal windows have the same anchor at the same place.
2. Runs whose whole span of bytes occurs twice are repeated; counting span hashes tells.
3. The other runs of a repeated anchor are cut into cells of 32 windows around a common core.
   Texts with equal cores are sorted together, column by column: each round inserts one
   symbol of every text and updates its rank and what it has in common with its neighbours.
   Windows that have everything in common with another are repeated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.rows import read_table
from storelens.llm.text_arrays import prefix_hash, span_hashes, text_slices
from storelens.session import discard, materialize

LENGTH = 400
ANCHOR = 64
CELL = 32


def _text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("text"), F.col("text").isNull())


def _runs(data: np.ndarray, offsets: np.ndarray):
    """Runs of windows with one anchor: text, first and last start, anchor place, anchor hash
    and hash of the bytes the run spans. Places count from the text's begin."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    prefix = prefix_hash(data)
    places = np.arange(len(data) - ANCHOR + 1)
    bits = np.uint64(max(len(data).bit_length(), 22))
    least = (span_hashes(prefix, places, places + ANCHOR) >> bits << bits) | places.astype(np.uint64)
    span, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[:reach - span], least[span - reach:])
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    count = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    starts = np.arange(count.sum()) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    anchor = anchor[starts]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    low, high, at, owner = starts[first], starts[last], anchor[first], text[first]
    begin = offsets[:-1][owner]
    return (owner, low - begin, high - begin, at - begin, span_hashes(prefix, at, at + ANCHOR),
            span_hashes(prefix, low, high + LENGTH))


def _text_runs(batches):
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            owner, low, high, at, anchor, span = _runs(data, offsets)
            keys = batch.column("key").slice(row).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(low), pa.array(high), pa.array(at), pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64))],
                names=["key", "low", "high", "at", "anchor", "span"])


def _cells(batches):
    """Cells of the runs in ``runs`` (low, high, at, known): hash of the core, symbols on both
    sides, and which windows of the cell the run has."""
    side = CELL - 1
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            part = batch.slice(row, len(offsets) - 1)
            runs = part.column("runs")
            bounds, fields = np.asarray(runs.offsets), runs.flatten()
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            low, high, at = (np.asarray(fields.field(c)) for c in ("low", "high", "at"))
            known = fields.field("known").to_numpy(zero_copy_only=False)
            nearest, farthest = (at - high) // CELL, (at - low) // CELL
            count = farthest - nearest + 1
            run = np.repeat(np.arange(len(count)), count)
            cell = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + nearest[run]
            begin = offsets[:-1][owner[run]]
            hull = at[run] - (cell + 1) * CELL + 1  # start of the cell's first window
            core = begin + hull + side
            prefix = prefix_hash(data)
            padded = np.concatenate([np.zeros(side, np.uint8), data, np.zeros(2 * side, np.uint8)])
            columns = np.arange(side)
            left = padded[(core[:, None] - side + columns) + side] if len(core) else np.zeros((0, side), np.uint8)
            right = padded[(core[:, None] + LENGTH - side + columns) + side] if len(core) else left
            sides = np.concatenate([left, right], axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(owner[run])), pa.array(hull),
                 pa.array(np.maximum(low[run] - hull, 0)), pa.array(np.minimum(high[run] - hull, side)), pa.array(known[run]),
                 pa.array(span_hashes(prefix, core, core + LENGTH - side).view(np.int64)),
                 pa.array([x.tobytes() for x in sides], pa.binary())],
                names=["key", "hull", "first", "last", "known", "core", "sides"])


def repeated_windows(core: np.ndarray, sides: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each row and each of its windows ``first`` to ``last`` (of ``CELL``): does another row
    have the same window? Windows outside reach beyond the text and count nowhere.

    Rows of one ``core`` are ranked by the symbols before it and after it. A round inserts the
    next symbol of every row: rows keep a common rank as long as all symbols agree.
    """
    side, rows = CELL - 1, len(core)
    _, rank = np.unique(core, return_inverse=True)
    before = [rank]
    for column in range(side - 1, -1, -1):
        before.append(np.unique(before[-1] * 256 + sides[:, column], return_inverse=True)[1])
    after, out = rank, np.zeros((rows, CELL), dtype=bool)
    for window in range(CELL):
        if window:
            after = np.unique(after * 256 + sides[:, side + window - 1], return_inverse=True)[1]
        _, same = np.unique(before[side - window] * rows + after, return_inverse=True)
        own = (first <= window) & (window <= last)
        out[:, window] = own & (np.bincount(same[own], minlength=rows)[same] > 1)
    return out


def _column_rounds(batches):
    """Repeated windows of all cells of a partition, which holds every row of its cores."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    sides = np.frombuffer(b"".join(table.column("sides").to_pylist()), np.uint8).reshape(len(table), -1).astype(np.int64)
    first, last = table.column("first").to_numpy(), table.column("last").to_numpy()
    found = repeated_windows(table.column("core").to_numpy(), sides, first, last)
    found &= ~table.column("known").to_numpy()[:, None]
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    hull = table.column("hull").to_numpy()[row]
    yield pa.RecordBatch.from_arrays([table.column("key").combine_chunks().take(pa.array(row)) if row.size else pa.array([], pa.int64()),
                                      pa.array(hull + begin), pa.array(hull + end - 1)], names=["key", "low", "high"])


def repeated_starts(texts: DataFrame) -> DataFrame:
    """(``key``, ``low``, ``high``): ranges of places in each text (``key``, ``text``) at which a
    string of ``LENGTH`` bytes starts that also starts anywhere else."""
    runs = materialize(texts.mapInArrow(_text_runs, "key long, low long, high long, at long, anchor long, span long"), "repeat_runs")
    spans = materialize(runs.groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "low", "high", "at")).alias("r")), "repeat_spans")
    whole = runs.join(spans.where("n > 1").select("anchor", "span"), ["anchor", "span"]).select("key", "low", "high")
    mixed = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    unsure = spans.join(mixed, "anchor").groupBy("r.key").agg(
        F.collect_list(F.struct("r.low", "r.high", "r.at", (F.col("n") > 1).alias("known"))).alias("runs"))
    cells = texts.join(unsure, "key").dropDuplicates(["key"]).mapInArrow(
        _cells, "key long, hull long, first long, last long, known boolean, core long, sides binary")
    partly = cells.repartition("core").mapInArrow(_column_rounds, "key long, low long, high long")
    found = materialize(whole.unionByName(partly), "repeat_ranges")
    discard(runs, spans)
    return found


def _cut(batches):
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            part = batch.slice(row, len(offsets) - 1)
            raw, sizes, removed, spans, digests = data.tobytes(), np.diff(offsets), [], [], []
            for i, ranges in enumerate(part.column("ranges")):
                text = raw[offsets[i]:offsets[i + 1]]
                kept, end, cut, count = [], 0, 0, 0
                for low, high in sorted((r["low"].as_py(), r["high"].as_py() + LENGTH) for r in ranges) if ranges.is_valid else ():
                    if low > end or not count:
                        kept.append(text[end:low])
                        count += 1
                        end = low
                    cut += max(high - end, 0)
                    end = max(end, high)
                kept.append(text[end:])
                removed.append(cut), spans.append(count), digests.append(b"".join(kept))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in digests], pa.string()), pa.array(digests, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the bytes covered by a 400-byte string
    that occurs anywhere else, in the same text or another, repeated rows included.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and
    ``kept`` (the remaining bytes; a cut may fall inside a character). A null text is empty.
    """
    texts = docs.select(_text_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ranges = repeated_starts(texts.select("key", "text")).distinct().groupBy("key").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))
    return texts.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document of ``documents``."""
    return without_repeated_passages(read_table(spark, root, "documents")).drop("kept")
