"""Byte-pair encoding against the public tokenizer library, on texts made up for the test."""

import hashlib
import os
import random

import pytest
import tiktoken

from storelens.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.load_ranks(byte_pairs.default_ranks())
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    draw = random.Random(7)
    wild = "".join(chr(draw.choice([draw.randrange(32, 0x2FFF), draw.randrange(0x10000, 0x1FFFF)])) for _ in range(2000))
    return ["", "It's  two   blanks\n\n and\ttabs \x1c ", "<|endoftext|>", "the the the", "the the the", "漢字かな" * 200,
            "a" * 700, "ab" * 3000, "".join(draw.choices("abcdefgh", k=5000)), wild]


def test_tokens_and_bytes_equal_the_library(spark, library):
    texts = _texts()
    rows = [(i, t, "x", [1]) for i, t in enumerate(texts)] + [(None, None, "y", None), (3, texts[3], "x", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids array<int>")
    got = byte_pairs.encode(docs, byte_pairs.default_ranks()).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "" if row.doc_id is None else texts[row.doc_id]
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_digests(spark, library):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in byte_pairs.token_digests(docs).collect()}
    ids = library.encode_ordinary("Two words")
    assert got[1].n_tokens == len(ids)
    assert got[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(b"Two words").hexdigest()
    assert (got[2].n_tokens, got[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert byte_pairs.token_digests(docs.where("doc_id > 5")).count() == 0


def test_forgetting_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    v = byte_pairs.Vocabulary(byte_pairs.load_ranks(byte_pairs.default_ranks()))
    for text in ("one two three four five", "five six seven", "one two"):
        assert byte_pairs.encode_texts(v, [text])[0].tolist() == library.encode_ordinary(text)


def test_vocabulary_without_all_bytes_is_refused(tmp_path):
    path = os.path.join(tmp_path, "ranks")
    with open(path, "w") as out:
        out.write("YQ== 0\n")
    with pytest.raises(ValueError):
        byte_pairs.load_ranks(path)
