"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to three bytes long, counted on a bounded
sample of labelled texts and then frozen. A text's code length under a language is the sum
over its bytes of the cost in the longest known context, plus the escapes that led there
(method C). The language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.rows import read_table
from storelens.llm.text_arrays import lower_ascii, text_slices

# Labelled texts per language from which the statistics are counted.
SAMPLE_TEXTS = 400
UNKNOWN = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, it and the three before it as one number; blanks stand before a text."""
    padded = np.concatenate([np.full(3, 32, np.uint8), data]).astype(np.uint32)
    grams = padded[3:] | (padded[2:-1] << 8) | (padded[1:-2] << 16) | (padded[:-3] << 24)
    begins = offsets[:-1][np.diff(offsets) > 0]
    for k, mask, blanks in ((0, 0xFF, 0x20202000), (1, 0xFFFF, 0x20200000), (2, 0xFFFFFF, 0x20000000)):
        at = begins[begins + k < np.append(begins[1:], len(data))] + k
        grams[at] = (grams[at] & np.uint32(mask)) | np.uint32(blanks)
    return grams


def _count_grams(table: pa.Table) -> pa.Table:
    found = [np.zeros(0, np.uint32)]
    for _, data, offsets in text_slices(table.column("text").combine_chunks()):
        found.append(_grams(lower_ascii(data), offsets))
    grams, counts = np.unique(np.concatenate(found), return_counts=True)
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(grams), pa.string()),
                     "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict:
    """Frozen statistics from at most ``sample_texts`` different texts of each non-null ``lang`` of
    ``labelled``, chosen by a hash of the text. Sizes of the result follow the sample."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    share = rows.groupBy("lang").agg((F.lit(3.0 * sample_texts) / F.approx_count_distinct("h")).alias("share"))
    # One small row per language: sent to the texts, so that these are not shuffled by language.
    near = rows.join(F.broadcast(share), "lang").where((F.pmod("h", F.lit(1_000_000)) / 1e6) < F.col("share"))
    different = near.groupBy("lang", "h").agg(F.first("text").alias("text"))
    first = different.withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("k") <= sample_texts)
    counts = first.select("lang", "text").groupBy("lang").applyInArrow(_count_grams, "lang string, gram long, n long").toPandas()
    return context_trees({lang: (g["gram"].to_numpy(np.int64), g["n"].to_numpy(np.float64)) for lang, g in counts.groupby("lang")})


def _costs(grams: np.ndarray, counts: np.ndarray, keys: np.ndarray, shorter: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each of ``keys`` (a context and its next byte), and the escape bits of every
    context (0 for one never seen; ``size`` contexts when positive, else those in ``keys``)."""
    contexts, place = np.unique(grams >> 8, return_inverse=True)
    total, kinds = np.bincount(place, counts, len(contexts)), np.bincount(place, minlength=len(contexts))
    escape = np.log2((total + kinds) / np.maximum(kinds, 1))
    at = np.minimum(np.searchsorted(contexts, keys >> 8), len(contexts) - 1)
    seen_context = contexts[at] == keys >> 8
    own = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
    seen = grams[own] == keys
    bits = np.where(seen, np.log2((total + kinds)[at] / counts[own]), shorter + np.where(seen_context, escape[at], 0.0))
    wanted = np.arange(size)
    at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
    return bits, np.where(contexts[at] == wanted, escape[at], 0.0)


def context_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> dict:
    """Cost tables of all languages from their four-byte counts."""
    languages = sorted(counts)
    lower = {}
    for lang, (grams, n) in counts.items():
        levels = {4: (grams, n)}
        for order, mask in ((3, 0xFFFFFF), (2, 0xFFFF), (1, 0xFF)):
            keys, place = np.unique(grams & mask, return_inverse=True)
            levels[order] = keys, np.bincount(place, n)
        lower[lang] = levels
    union = {k: np.unique(np.concatenate([lower[x][k][0] for x in languages])) if languages else np.zeros(0, np.int64) for k in (3, 4)}
    contexts = union[3]
    pair_bits, pair_escape = np.zeros((65536, len(languages)), np.float32), np.zeros((65536, len(languages)), np.float32)
    three, four = (np.zeros((len(union[k]), len(languages)), np.float32) for k in (3, 4))
    context_escape = np.zeros((len(contexts) + 1, len(languages)), np.float32)
    for i, lang in enumerate(languages):
        levels = lower[lang]
        single, _ = _costs(*levels[1], np.arange(256), np.full(256, 8.0), 1)
        pair, _ = _costs(*levels[2], np.arange(65536), np.tile(single, 256), 1)
        bits3, escape2 = _costs(*levels[3], union[3], pair[union[3] & 0xFFFF], 65536)
        at = np.searchsorted(union[3], union[4] & 0xFFFFFF)
        four[:, i], _ = _costs(*levels[4], union[4], bits3[at], 1)
        keys, place = np.unique(levels[4][0] >> 8, return_inverse=True)
        total, kinds = np.bincount(place, levels[4][1]), np.bincount(place)
        spot = np.searchsorted(contexts, keys)
        known = (spot < len(contexts)) & (contexts[np.minimum(spot, len(contexts) - 1)] == keys)
        context_escape[spot[known], i] = np.log2((total + kinds) / kinds)[known]
        pair_bits[:, i], pair_escape[:, i], three[:, i] = pair, escape2, bits3
    return {"languages": languages, "keys3": union[3].astype(np.uint32), "keys4": union[4].astype(np.uint32),
            "bits2": pair_bits, "escape2": pair_escape, "bits3": three, "bits4": four, "escape3": context_escape}


def _position(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def code_lengths(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text under each language."""
    grams = _grams(lower_ascii(data), offsets)
    at, known = _position(model["keys4"], grams)
    bits = model["bits4"][at]
    rest = np.flatnonzero(~known)
    if len(rest):
        own = grams[rest]
        context, seen = _position(model["keys3"], own >> np.uint32(8))
        cost = model["escape3"][np.where(seen, context, len(model["keys3"]))]
        shorter, found = _position(model["keys3"], own & np.uint32(0xFFFFFF))
        pair = model["escape2"][(own >> np.uint32(8)) & np.uint32(0xFFFF)] + model["bits2"][own & np.uint32(0xFFFF)]
        bits[rest] = cost + np.where(found[:, None], model["bits3"][shorter], pair)
    out = np.zeros((len(offsets) - 1, bits.shape[1]))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(bits, offsets[:-1][filled], axis=0, dtype=np.float64)
    return out


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``row`` (the row of ``docs`` without its text), ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone.

    The score is the share of the winner among all languages, each weighing two to the minus
    its code length. ``und`` with score 0 where the text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                if model["languages"]:
                    bits = code_lengths(model, data, offsets)
                    best = bits.argmin(axis=1)
                    share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                    names = pa.array(model["languages"], pa.string()).take(pa.array(best))
                else:
                    names, share = pa.array([UNKNOWN] * len(part), pa.string()), np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, names, pa.array(share)],
                                                 names=["row", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), letters.alias("letters"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row {kind}, letters boolean, lang_pred string, score double")
    return found.select("row", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table. A third of the
    documents, by a checksum of the id, is held out from training."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("row.doc_id", "row.held_out", "lang_pred", "score")
