"""Byte-level BPE encoding and decoding with a given rank file.

A text is cut by the vocabulary's split pattern, and every distinct match is encoded by itself.
A segment tree over the match's byte positions holds the rank of the pair that starts at each
position; its root is the leftmost pair of lowest rank. A merge changes the pairs of the live
neighbours only, so it updates three leaves and their ancestors. The trees of all new matches
of a few megabytes of text are merged side by side.

The rank file is read where the job starts and sent to the executors (about a megabyte). What a
worker has encoded it remembers, up to ``REMEMBERED`` matches; forgetting changes no result.
"""

from __future__ import annotations

import base64
import os
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.rows import read_table
from storelens.llm.text_arrays import ragged, text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
REMEMBERED_BYTES = 1 << 25
# Bytes from which a match is merged on its own: stepping through arrays pays for many trees at once.
LONG_MATCH = 512
_NO_PAIR = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("the vocabulary lacks some single bytes; texts could not be restored")
    return ranks


class _Numbered(dict):
    """Numbers its keys 0, 1, 2, ... as they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Vocabulary:
    """Look-up tables of one rank file, and the matches encoded so far in this process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        spelling = [b""] * self.width
        for token, rank in ranks.items():
            spelling[rank] = token
        self.lengths = np.array([len(t) for t in spelling], dtype=np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(spelling), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.tokens = np.zeros(0, dtype=np.int32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to; ``_NO_PAIR`` where there is none."""
        key = left * self.width + right
        place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == key, self.pair_ranks[place], _NO_PAIR)


def _merge_side_by_side(v: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and how many each has. One step makes one merge in
    every word that still has a pair to merge."""
    size = 1 << max(len(w) for w in words).bit_length()
    count, bits = len(words), size.bit_length() - 1
    lengths = np.array([len(w) for w in words])
    column = np.arange(size)
    filled = column < lengths[:, None]
    token = np.full((count, size), -1, dtype=np.int64)
    token[filled] = v.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    following = np.where(column + 1 < lengths[:, None], column + 1, size)
    previous = np.broadcast_to(column - 1, (count, size)).copy()
    tree = np.full((count, 2 * size), _NO_PAIR, dtype=np.int64)
    row, at = np.nonzero(following < size)
    rank = v.pair_rank(token[row, at], token[row, at + 1])
    tree[row, size + at] = np.where(rank < _NO_PAIR, (rank << bits) | at, _NO_PAIR)
    for node in (1 << level for level in range(bits - 1, -1, -1)):
        tree[:, node:2 * node] = np.minimum(tree[:, 2 * node:4 * node:2], tree[:, 2 * node + 1:4 * node:2])
    live = np.arange(count)
    while True:
        lowest = tree[live, 1]
        live, lowest = live[lowest < _NO_PAIR], lowest[lowest < _NO_PAIR]
        if not len(live):
            break
        at, merged = lowest & (size - 1), lowest >> bits
        right = following[live, at]
        after, before = following[live, right], previous[live, at]
        token[live, at], token[live, right] = merged, -1
        following[live, at] = after
        has_after, has_before = after < size, before >= 0
        previous[live[has_after], after[has_after]] = at[has_after]
        # The pair at the right neighbour is gone; those at the merged token and before it are new.
        changed_row = np.concatenate([live, live[has_after], live[has_before], live[~has_after]])
        changed_at = np.concatenate([right, at[has_after], before[has_before], at[~has_after]])
        new = np.full(len(changed_row), _NO_PAIR, dtype=np.int64)
        first, second = len(live), len(live) + int(has_after.sum())
        third = second + int(has_before.sum())
        new[first:second] = v.pair_rank(merged[has_after], token[live[has_after], after[has_after]])
        new[second:third] = v.pair_rank(token[live[has_before], before[has_before]], merged[has_before])
        node = changed_at + size
        tree[changed_row, node] = np.where(new < _NO_PAIR, (new << bits) | changed_at, _NO_PAIR)
        for _ in range(bits):
            node = node >> 1
            tree[changed_row, node] = np.minimum(tree[changed_row, 2 * node], tree[changed_row, 2 * node + 1])
    left = token >= 0
    return token[left], left.sum(axis=1)


def _merge_alone(v: Vocabulary, word: bytes) -> list[int]:
    """Token ids of one long word, by the same tree in plain lists."""
    length, size = len(word), 1 << len(word).bit_length()
    pairs, width = v.pairs, v.width
    token = v.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
    following, previous = list(range(1, length + 1)), list(range(-1, length - 1))
    tree = [_NO_PAIR] * (2 * size)
    for at in range(length - 1):
        rank = pairs.get(token[at] * width + token[at + 1])
        if rank is not None:
            tree[size + at] = rank * size + at
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(at: int, value: int) -> None:
        node = size + at
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            value = value if value < other else other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] < _NO_PAIR:
        merged, at = divmod(tree[1], size)
        right = following[at]
        after, before = following[right], previous[at]
        token[at], token[right], following[at] = merged, -1, after
        put(right, _NO_PAIR)
        rank = None
        if after < length:
            previous[after] = at
            rank = pairs.get(merged * width + token[after])
        put(at, _NO_PAIR if rank is None else rank * size + at)
        if before >= 0:
            rank = pairs.get(token[before] * width + merged)
            put(before, _NO_PAIR if rank is None else rank * size + before)
    return [t for t in token if t >= 0]


def encode_words(v: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and how many each has. A word that is a token itself is
    that token, whatever merges give."""
    by_size: dict[int, list[int]] = {}
    places, counts, tokens = [], [], []
    for i, word in enumerate(words):
        whole = v.ranks.get(word)
        if whole is None and len(word) < LONG_MATCH:
            by_size.setdefault(len(word).bit_length(), []).append(i)
            continue
        found = [whole] if whole is not None else _merge_alone(v, word)
        places.append(i), counts.append(len(found)), tokens.extend(found)
    places, counts, tokens = [np.array(places, np.int64)], [np.array(counts, np.int64)], [np.array(tokens, np.int64)]
    for bits, members in by_size.items():
        step = max(1, (1 << 19) >> bits)
        for first in range(0, len(members), step):
            part = members[first:first + step]
            found, sizes = _merge_side_by_side(v, [words[i] for i in part])
            places.append(np.array(part)), counts.append(sizes), tokens.append(found)
    order, counts = np.argsort(np.concatenate(places)), np.concatenate(counts)
    begins = np.cumsum(counts) - counts
    return np.concatenate(tokens)[ragged(begins[order], counts[order])], counts[order]


def encode_texts(v: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and ``len(texts) + 1`` bounds."""
    if len(v.known) > REMEMBERED or v.tokens.nbytes > REMEMBERED_BYTES:
        v.forget()
    known, codes, ends = v.known, [], [0]
    old = len(known)
    for text in texts:
        codes.extend(map(known.__getitem__, v.split(text)))
        ends.append(len(codes))
    if len(known) > old:
        tokens, counts = encode_words(v, [match.encode() for match in islice(known, old, None)])
        v.tokens = np.concatenate([v.tokens, tokens.astype(np.int32)])
        v.bounds = np.concatenate([v.bounds, v.bounds[-1] + np.cumsum(counts)])
    codes = np.array(codes, dtype=np.int64)
    counts = v.bounds[codes + 1] - v.bounds[codes]
    ids = v.tokens[ragged(v.bounds[codes], counts)]
    return ids, np.concatenate([[0], np.cumsum(counts)])[ends]


def decode_ids(v: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all token lists end to end, and the bounds of each list's bytes."""
    data = v.letters[ragged(v.begins[ids], v.lengths[ids])]
    return data, np.concatenate([[0], np.cumsum(v.lengths[ids])])[bounds]


def _vocabulary(shared) -> Vocabulary:
    """The broadcast vocabulary with its tables, built once in each worker process."""
    if "built" not in shared.value:
        shared.value["built"] = Vocabulary(shared.value["ranks"])
    return shared.value["built"]


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """(``doc_id``, ``ids``, ``decoded``) of every row of ``docs``: the tokens of its ``text``, and
    the bytes that they give back.

    Texts are encoded and decoded in one pass, so a task has one Python worker with one vocabulary.
    A null text counts as empty, and an empty text has no tokens. Other columns are not read, and
    rows that repeat are encoded each. Memory follows a megabyte of text, or one text if longer."""
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": load_ranks(rank_path)})

    def run(batches):
        v = _vocabulary(shared)
        for batch in batches:
            column = batch.column("text")
            for first, _, offsets in text_slices(column):
                rows = len(offsets) - 1
                texts = column.slice(first, rows).fill_null("").to_pylist()
                ids, bounds = encode_texts(v, texts)
                data, ends = decode_ids(v, ids, bounds)
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), lists, decoded.cast(pa.binary())],
                    names=["doc_id", "ids", "decoded"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_ranks() -> str:
    """The rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``) of every row of ``docs``: how
    many tokens its text has, and the hashes of the comma-joined ids and of the decoded bytes."""
    return encode(docs, rank_path or default_ranks()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """:func:`token_digests` of the whole ``documents`` table."""
    return token_digests(read_table(spark, root, "documents"), rank_path)
