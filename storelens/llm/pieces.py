"""SentencePiece encoding and decoding with a given vocabulary.

An Aho-Corasick automaton over the pieces reads each text once; at every position it follows
the output links, longest piece first, and relaxes the best score of a cut ending there. The
steps run over all distinct words of a batch side by side; the few words that are far longer
than the rest are read alone. Characters outside the vocabulary become byte pieces, so decoding
gives back every text exactly.

The vocabulary file is read where the job starts and sent to the executors (at most a few
megabytes); the automaton is built once per worker process.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.rows import read_table
from storelens.llm.text_arrays import prefix_hash, ragged, span_hashes, text_slices

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
RANK_OFFSET = 10.0
MODEL_FILE = "piece_bpe_32k.model"
# Up to so many words of a slice are read alone if they are longer than all others, and than this.
ALONE = 32
LONG_WORD = 512


def load_vocabulary(path: str) -> dict:
    """Pieces (as bytes, with plain blanks), their ids and scores, and the ids of the 256 byte
    pieces, from a SentencePiece model file with byte fallback.

    A merge vocabulary lists ranks where others have log probabilities; by Zipf's law a piece
    of rank r is as frequent as 1 / r, which gives the score."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary has no byte pieces; texts could not be restored")
    scores = [model.get_score(i) for i in plain]
    if all(x == int(x) for x in scores):
        scores = [-math.log(RANK_OFFSET - x) for x in scores]
    return {"size": size, "bytes": byte_ids, "ids": plain, "scores": scores,
            "pieces": [model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in plain]}


def _automaton(vocabulary: dict) -> dict:
    """Dense transition table, output links, and per state the piece that ends there."""
    edges: list[dict[int, int]] = [{}]
    depth_of, piece_at = [0], [-1]
    for k, piece in enumerate(vocabulary["pieces"]):
        node = 0
        for byte in piece:
            child = edges[node].get(byte)
            if child is None:
                child = edges[node][byte] = len(edges)
                edges.append({})
                depth_of.append(depth_of[node] + 1)
                piece_at.append(-1)
            node = child
        piece_at[node] = k
    step = np.zeros((len(edges), 256), dtype=np.int32)
    fail, output = np.zeros(len(edges), dtype=np.int32), np.zeros(len(edges), dtype=np.int32)
    piece_at, level = np.array(piece_at, dtype=np.int32), [0]
    while level:
        parents = np.repeat(np.array(level), [len(edges[n]) for n in level])
        letters = np.array([b for n in level for b in edges[n]], dtype=np.int64)
        nodes = np.array([c for n in level for c in edges[n].values()], dtype=np.int64)
        if level != [0]:
            step[level] = step[fail[level]]
        if len(nodes):
            fail[nodes] = step[parents, letters] if level != [0] else 0
            output[nodes] = np.where(piece_at[fail[nodes]] >= 0, fail[nodes], output[fail[nodes]])
            step[parents, letters] = nodes
        level = nodes.tolist()
    pieces = vocabulary["pieces"]
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    crossing = any(b" " in p.lstrip(b" ") for p in pieces)
    return {"step": step, "output": output, "piece": piece_at, "length": lengths, "crossing": crossing,
            "score": np.array(vocabulary["scores"]), "id": np.array(vocabulary["ids"], dtype=np.int32),
            "bytes": np.array(vocabulary["bytes"], dtype=np.int32), "unknown": min(vocabulary["scores"]) - UNKNOWN_PENALTY}


def _best_cut(a: dict, word: bytes) -> np.ndarray:
    """Token ids of one span, by the same steps and ties as :func:`_cuts_side_by_side`."""
    step, output, piece_at = (memoryview(a[k].reshape(-1)) for k in ("step", "output", "piece"))
    size, score, unknown = memoryview(a["length"]), memoryview(a["score"]), a["unknown"]
    best, taken, back = [0.0], [-1], [0]
    state = char = 0
    for at, byte in enumerate(word, 1):
        state = step[state * 256 + byte]
        char = char + 1 if byte & 0xC0 == 0x80 else 1
        top, choice, length, covered = -math.inf, -1, 0, False
        node = state if piece_at[state] >= 0 else output[state]
        while node > 0:
            piece = piece_at[node]
            reach = size[piece]
            total = best[at - reach] + score[piece]
            if total > top:
                top, choice, length = total, piece, reach
            covered = covered or reach == char
            node = output[node]
        if not covered and (at == len(word) or word[at] & 0xC0 != 0x80) and best[at - char] + unknown > top:
            top, choice, length = best[at - char] + unknown, -1, char
        best.append(top), taken.append(choice), back.append(length)
    tokens, at = [], len(word)
    while at > 0:
        begin = at - back[at]
        tokens += [a["id"][taken[at]]] if taken[at] >= 0 else [a["bytes"][b] for b in reversed(word[begin:at])]
        at = begin
    return np.array(tokens[::-1], dtype=np.int32)


def _best_cuts(a: dict, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each span, end to end, and how many each has."""
    order = np.argsort(-lengths, kind="stable")
    usual = max(LONG_WORD, int(lengths[order[ALONE]]) if len(order) > ALONE else 0)
    alone = np.flatnonzero(lengths > usual)
    if not len(alone):
        return _cuts_side_by_side(a, data, starts, lengths)
    rest = np.flatnonzero(lengths <= usual)
    tokens, found = _cuts_side_by_side(a, data, starts[rest], lengths[rest])
    cuts = [_best_cut(a, data[starts[i]:starts[i] + lengths[i]].tobytes()) for i in alone]
    counts = np.zeros(len(lengths), dtype=np.int64)
    counts[rest], counts[alone] = found, [len(c) for c in cuts]
    begin = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype=np.int32)
    ids[ragged(begin[rest], found)] = tokens
    ids[ragged(begin[alone], counts[alone])] = np.concatenate(cuts)
    return ids, counts


def _cuts_side_by_side(a: dict, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_best_cuts` with one step for the next byte of every span."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    base = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    best = np.full(int((sizes + 1).sum()), -np.inf)
    best[base] = 0.0
    taken = np.full(len(best), -1, dtype=np.int32)
    back = np.zeros(len(best), dtype=np.int32)
    state = np.zeros(len(sizes), dtype=np.int32)
    char = np.zeros(len(sizes), dtype=np.int64)
    active = len(sizes)
    for column in range(int(sizes[0]) if len(sizes) else 0):
        active = int(np.searchsorted(-sizes[:active], -column, side="left"))
        at = starts[:active] + column
        byte = data[at]
        state[:active] = a["step"][state[:active], byte]
        char[:active] = np.where((byte & 0xC0) == 0x80, char[:active] + 1, 1)
        here = base[:active] + column + 1
        covered = np.zeros(active, dtype=bool)
        rows = np.arange(active)
        node = np.where(a["piece"][state[:active]] >= 0, state[:active], a["output"][state[:active]])
        while True:
            some = node > 0
            if not some.all():
                rows, node = rows[some], node[some]
            if not len(rows):
                break
            piece = a["piece"][node]
            length = a["length"][piece]
            score = best[here[rows] - length] + a["score"][piece]
            better = score > best[here[rows]]
            target = here[rows[better]]
            best[target], taken[target], back[target] = score[better], piece[better], length[better]
            covered[rows[length == char[rows]]] = True
            node = a["output"][node]
        following = np.where(sizes[:active] > column + 1, data[np.minimum(at + 1, len(data) - 1)], 0)
        rows = np.flatnonzero(~covered & ((following & 0xC0) != 0x80))
        if len(rows):
            score = best[here[rows] - char[rows]] + a["unknown"]
            rows, score = rows[score > best[here[rows]]], score[score > best[here[rows]]]
            best[here[rows]], taken[here[rows]], back[here[rows]] = score, -1, char[rows]
    # Walk back from the ends, all spans at once; a character without a piece gives its bytes.
    owners, places, tokens = [], [], []
    rows, place = np.arange(len(sizes)), sizes.copy()
    while len(rows):
        cell = base[rows] + place
        piece, length = taken[cell], back[cell].astype(np.int64)
        known = piece >= 0
        owners.append(rows[known]), places.append(place[known] - 1), tokens.append(a["id"][piece[known]])
        plain = np.flatnonzero(~known)
        spread = ragged((place - length)[plain], length[plain])
        owner = np.repeat(rows[plain], length[plain])
        owners.append(owner), places.append(spread), tokens.append(a["bytes"][data[starts[owner] + spread]])
        place = place - length
        rows, place = rows[place > 0], place[place > 0]
    if not owners:
        return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
    owner, token = order[np.concatenate(owners)], np.concatenate(tokens)
    sequence = np.lexsort((np.concatenate(places), owner))
    return token[sequence], np.bincount(owner, minlength=len(sizes))


def encode_batch(a: dict, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each text, end to end, and ``rows + 1`` bounds."""
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)  # every text starts as a word does
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    heads = np.zeros(len(data) + 1, dtype=bool)
    if not a["crossing"]:
        blank = data == 32
        heads[1:-1] = blank[1:] & ~blank[:-1]
    heads[offsets[:-1][filled]] = True
    starts = np.flatnonzero(heads[:-1])
    lengths = np.diff(np.append(starts, len(data)))
    _, first, place = np.unique(span_hashes(prefix_hash(data), starts, starts + lengths), return_index=True, return_inverse=True)
    tokens, counts = _best_cuts(a, data, starts[first], lengths[first])
    begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
    ids = tokens[ragged(begin[place], counts[place])] if len(starts) else tokens
    total = np.concatenate([[0], np.cumsum(counts[place])]) if len(starts) else np.zeros(1, np.int64)
    return ids, total[np.searchsorted(starts, offsets)]


def _built(shared) -> dict:
    value = shared.value
    if "automaton" not in value:
        value["automaton"] = _automaton(value)
    return value["automaton"]


def _encoded(shared, batches):
    """Batches of ``row`` (a struct with ``text``) with the token ``ids`` of the texts."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("row").field("text")):
            part = batch.slice(first, len(offsets) - 1)
            ids, bounds = encode_batch(_built(shared), data, offsets)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                names=["row", "ids"])


def _spelling(shared) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, and where each token's begin and how many it has."""
    value = shared.value
    if "spelling" not in value:
        spelling = [b""] * value["size"]
        for i, piece in zip(value["ids"], value["pieces"]):
            spelling[i] = piece
        for byte, i in enumerate(value["bytes"]):
            spelling[i] = bytes([byte])
        lengths = np.array([len(p) for p in spelling])
        value["spelling"] = np.frombuffer(b"".join(spelling), np.uint8), np.cumsum(lengths) - lengths, lengths
    return value["spelling"]


def _decoded(shared, batches):
    """Batches with ``ids`` with the ``decoded`` texts."""
    letters, begin, lengths = _spelling(shared)
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            column = part.column("ids")
            bounds = np.asarray(column.offsets)
            ids = np.asarray(column.values)[bounds[0]:bounds[-1]]
            data = letters[ragged(begin[ids], lengths[ids])]
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])[bounds - bounds[0]]
            filled = np.diff(ends) > 0
            data = np.delete(data, ends[:-1][filled])
            ends = ends - np.concatenate([[0], np.cumsum(filled)])
            text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays([*part.columns, text.cast(pa.string())], names=[*part.schema.names, "decoded"])


def _with_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``row`` (the row of ``docs``) and ``ids``, the tokens of its ``text``: the cut into
    pieces with the highest total score. An empty text has none; a null text has null."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    rows = _with_rows(docs)
    schema = T.StructType([*rows.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(lambda batches: _encoded(shared, batches), schema).select(
        "row", F.when(F.col("row.text").isNotNull(), F.col("ids")).alias("ids"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``ids`` (null for null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(lambda batches: _decoded(shared, batches), schema).withColumn(
        "decoded", F.when(F.col("ids").isNotNull(), F.col("decoded")))


def default_model() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document of the ``documents`` table, and whether decoding them gives
    back its text."""
    return encoded_rows(read_table(spark, root, "documents"), model_path)


def encoded_rows(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``ids``, ``restored``) of every row of ``docs``.

    Texts are encoded and decoded again in one pass, so a task has one Python worker with one
    vocabulary, and no decoded text leaves it. A null text has null ``ids`` and counts as
    restored."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path or default_model()))

    def run(batches):
        for batch in _decoded(shared, _encoded(shared, batches)):
            row = batch.column("row")
            same = pc.equal(batch.column("decoded"), row.field("text").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([row.field("doc_id"), batch.column("ids"), same], names=["doc_id", "ids", "same"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("same", T.BooleanType())])
    ids = F.when(F.col("same").isNotNull(), F.col("ids"))
    return _with_rows(docs.select("doc_id", "text")).mapInArrow(run, schema).select(
        "doc_id", F.coalesce(F.size(ids), F.lit(0)).cast("bigint").alias("n_tokens"), ids.alias("ids"),
        F.coalesce("same", F.lit(True)).alias("restored"))
