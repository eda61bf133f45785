"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from storelens.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash(*below[i:i + 8]) for i in range(0, len(below), 8)])
    return levels


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _expected(rows):
    """(doc_id, leaf, subroot, root, siblings' hash) of rows (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], _leaf(row)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r))
        trees[lang] = _levels([leaf for _, leaf in groups[lang]])
    top = _levels([trees[lang][-1][0] for lang in langs])
    out = []
    for place, lang in enumerate(langs):
        for i, (doc_id, leaf) in enumerate(groups[lang]):
            siblings = []
            for levels, at in ((trees[lang], i), (top, place)):
                for nodes in levels[:-1]:
                    run = at // 8 * 8
                    siblings += nodes[run:at] + nodes[at + 1:run + 8]
                    at //= 8
            out.append((doc_id, leaf, trees[lang][-1][0], top[-1][0], _hash(*siblings)))
    return out


def _rows():
    rows = [(i, "web" if i % 3 else None, "en", i % 5, f"text {i} é") for i in range(700)]
    rows += [(1000 + i, "b", f"l{i}", None, "") for i in range(70)]  # more languages than one run holds
    rows += [(2000, "b", None, 4, None), (2001, "b", "", 4, "x"), (None, "b", "en", 1, "y")]
    return rows


@pytest.mark.parametrize("block_levels", [3, 1])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** block_levels)
    rows = _rows() if block_levels == 3 else _rows()[:90]
    docs = spark.createDataFrame([(*r, "other") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, tree string")
    got = manifest.proof_digests(docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(_expected(rows), key=str)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_only_changed_rows_fail(spark):
    rows = [(i, "s", "en", 1, "Upper" if i % 2 else "lower") for i in range(20)] + [(3, "s", "en", 1, "Upper"), (50, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = manifest.proofs(docs, F.lower("text")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(20) if i % 2}
    assert all(manifest.folded(r.leaf, r.path) == r.root for r in got)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    only = manifest.proof_digests(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root
    assert only.proof_sha256 == _hash("")
    assert manifest.proof_digests(docs.where("doc_id > 1")).count() == 0
