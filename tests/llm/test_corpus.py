"""The corpus operators on small rows made up for these tests, against brute-force versions."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import (fixity, language_id, line_dedup, mixing, near_duplicates, pieces, quality_rules, repeats,
                           similarity_search, word_classes)
from storelens.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, size int, row string, key string"
RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = prose(120, 1)
PASSAGE = "\n".join(prose(20, k) for k in (50, 51, 52))
ROWS = [
    (1, BASE, "en", "a", 1, "r", "k"), (2, BASE, "en", "a", 1, "r", "k"), (3, BASE + " more words", "fr", None, None, None, None),
    (4, None, None, "b", 1, "r", "k"), (5, "", "en", "b", 1, "r", "k"), (6, "one Two", "en", "b", 1, "r", "k"),
    (7, prose(60, 7) + "\n" + PASSAGE, "en", "c", 1, "r", "k"), (8, PASSAGE + "\n" + prose(60, 8), "fr", "c", 1, "r", "k"),
    (8, PASSAGE + "\n" + prose(60, 8), "fr", "c", 1, "r", "k"), (None, prose(70, 9) + " *# Été\t日本", None, None, 1, "r", "k"),
    (10, "x\n" * 500, "en", "a", 1, "r", "k"), (11, prose(9000, 11), "fr", "a", 1, "r", "k"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates(docs, none):
    sets = [(r[0], {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := words(r[1])) else set()) for r in ROWS]
    found = {r.doc_id: r for r in near_duplicates.grouped(docs).collect()}
    for doc_id, own in sets:
        linked = [d for d, s in sets if s and own and 100 * len(s & own) >= 75 * len(s | own) and d is not None]
        assert found[doc_id].n_shingles == len(own)
        assert found[doc_id].component_id == min(linked, default=doc_id)
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11]
    assert near_duplicates.grouped(none).count() == 0


@pytest.mark.parametrize("limit", ["BUCKET_ROWS", "BUCKET_SHINGLES"])
def test_similar_pairs_are_found_in_a_crowd_with_a_common_passage(spark, monkeypatch, limit):
    # Made-up texts: all share a passage, and two by two also most of the rest; the
    # last ones have ever more besides the passage. All bands agree, so none splits the bucket.
    monkeypatch.setattr(near_duplicates, limit, 4)
    common = prose(80, 60)
    texts = [f"{common} {prose(20, 100 + k // 2)} {prose(6, 200 + k)}" for k in range(40)]
    texts += [f"{common} {prose(8 + k, 300 + k)}" for k in range(20)]
    docs = spark.createDataFrame([(str(k), k, t) for k, t in enumerate(texts)], "doc_key string, doc_id long, text string")
    signatures = materialize(docs.mapInArrow(
        near_duplicates._signatures, "doc_key string, doc_id long, n_shingles long, node long, bands array<long>")
        .withColumn("bands", F.array(F.lit(1).cast("long"))), "test_signatures")
    found = {r.node: r.component for r in near_duplicates.similar_sets(signatures, docs.select("doc_key", "text")).collect()}
    node = {r.doc_id: r.node for r in signatures.collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    parts = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parts = [parts[a] if p == parts[b] else p for p in parts]
    assert 5 < len(set(parts)) < 55
    label = [found.get(node[k], node[k]) for k in range(len(sets))]
    assert all((label[a] == label[b]) == (parts[a] == parts[b]) for a in range(len(sets)) for b in range(a))


def test_one_document_stays_of_each_class_whatever_the_ids(spark):
    rows = [(None, prose(50, 1)), (None, prose(50, 2)), (None, prose(50, 2) + " more"), (3, prose(50, 3)), (3, prose(50, 4)), (4, prose(50, 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.removesuffix(" more")) for r in near_duplicates.one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)
    assert near_duplicates.grouped(docs).where("kept").count() == 4


def test_repeated_passages(docs, none):
    texts = [(r[1] or "").encode() for r in ROWS]
    count = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    wanted = []
    for row, text in zip(ROWS, texts):
        gone = {j for i in range(len(text) - 399) if count[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        wanted.append((row[0] or 0, len(text), len(gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == sorted(wanted)
    assert repeats.without_repeated_passages(none).count() == 0


def test_quality_counts(docs, none):
    found = {r.row.doc_id: r for r in quality_rules.judged(docs).collect()}
    for row in ROWS:
        plain = re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
        windows = Counter(zip(plain, plain[1:], plain[2:]))
        covered = {j for i, w in enumerate(zip(plain, plain[1:], plain[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (row[1] or "").split("\n") if x.strip(" \t\v\f\r")]
        m = found[row[0]].m
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(plain), sum(map(len, plain)), len(covered))
        assert (m.n_symbols, m.n_dup_lines) == (sum((row[1] or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
    assert quality_rules.good_documents(docs).columns == docs.columns
    assert quality_rules.good_documents(none).count() == 0


def test_mix_is_near_its_targets_and_repeats(docs, none):
    found = mixing.mixed(docs).collect()
    taken = Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r.size and r.size == len(words(r.row.text))
        taken[r.row.source, r.target] += r.taken
    assert all(abs(n - target) <= max(0.05 * target, 2) for (_, target), n in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed(docs).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixed_documents(none).count() == 0


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        weights, limits, seats = rng.random(6) * 10, rng.integers(1, 30, 6), int(rng.integers(1, 60))
        held = np.zeros(6, int)
        for _ in range(min(seats, limits.sum())):
            held[max((i for i in range(6) if held[i] < limits[i]), key=lambda i: weights[i] / (2 * held[i] + 1))] += 1
        assert mixing.apportion(weights, seats, limits).tolist() == held.tolist()


def test_later_passages_go_line_by_line(docs, none):
    found = {r.row.doc_id: r for r in line_dedup.without_repeats(docs).collect()}
    assert found[7].n_removed == 0 and found[8].n_removed == 3
    assert found[8].kept_text == prose(60, 8)
    assert found[10].kept_text.split() == ["x"] * 3 and found[4].kept_text is None
    assert line_dedup.cleaned_documents(none).columns == docs.columns and line_dedup.cleaned_documents(none).count() == 0


def test_pieces_restore_every_text(docs, none):
    assert all(r.restored for r in pieces.encoded_rows(docs).collect())
    assert pieces.encoded_rows(none).count() == 0


def test_pieces_have_the_best_score():
    vocabulary = {"pieces": [b" a", b"ab", b"b", b" ", b"a", b"aba", b"ba"], "ids": list(range(7)), "bytes": list(range(10, 266)),
                  "scores": [-2.0, -1.5, -3.0, -1.0, -2.5, -2.2, -1.1]}
    automaton = pieces._automaton(vocabulary)
    scores = dict(zip(vocabulary["pieces"], vocabulary["scores"]))
    for text in (b"ababa", b"ab ba", b"bbaab abab", b"a"):
        ids, bounds = pieces.encode_batch(automaton, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        best = [0.0]
        for end in range(1, len(text) + 2):
            whole = b" " + text
            best.append(max((best[end - len(p)] + s for p, s in scores.items() if whole[:end].endswith(p)), default=-1e9))
        assert b"".join(vocabulary["pieces"][i] for i in ids) == b" " + text
        assert sum(vocabulary["scores"][i] for i in ids) == pytest.approx(best[-1])


def test_long_words_are_cut_as_among_others():
    """Long words made up for this test, with and without letters outside the vocabulary."""
    vocabulary = {"pieces": [b"ab", b"b", b" ", b"a", b"aba", b"ba", "é".encode()], "ids": list(range(7)),
                  "bytes": list(range(10, 266)), "scores": [-1.5, -3.0, -1.0, -2.5, -2.2, -1.1, -4.0]}
    automaton = pieces._automaton(vocabulary)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abé日😀"), size)).encode() for size in (900, 700, 600, 5, 0)]
    data, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    for got, expected in zip(pieces._best_cuts(automaton, data, starts, lengths),
                             pieces._cuts_side_by_side(automaton, data, starts, lengths)):
        assert got.tolist() == expected.tolist()


def test_languages_on_held_out_texts(spark, none):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 3 <> 1"), 50)
    found = language_id.identify(docs.where("doc_id % 3 = 1").select("lang", "text"), model).collect()
    assert np.mean([r.row.lang == r.lang_pred for r in found]) > 0.97
    empty = language_id.train(none)
    texts = spark.createDataFrame([("abc",), (None,), ("12 !",), ("",)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(texts, empty).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in language_id.identify(texts.where("text is null or text in ('', '12 !')"), model).collect()} == {"und"}


def test_copies_do_not_fill_the_language_sample(spark):
    rows = [("en", prose(20, k)) for k in range(8)]
    once, copied = (language_id.train(spark.createDataFrame(x, "lang string, text string"), 8) for x in (rows, rows + rows[:4] * 50))
    assert all(np.array_equal(once[k], copied[k]) for k in once)


def test_word_scores(docs, none):
    model, counts = word_classes.train(docs)
    count = Counter(w for r in ROWS for w in [*words(r[1]), None])
    total = sum(count.values())
    for r in word_classes.score_texts(docs, model, counts).collect():
        text = next(x[1] for x in ROWS if x[0] == r.row.doc_id)
        own = [*words(text), None]
        assert (r.n_tokens, r.n_known) == (len(own), len(own))
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
        assert np.isfinite(r.score) and r.score < 0
    model, counts = word_classes.train(none)
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in word_classes.score_texts(docs, model, counts).collect())


def test_rare_words_get_classes_and_all_are_scored(spark, monkeypatch):
    # Made-up texts in which kinds of words alternate; only a few words are at hand or start classes.
    monkeypatch.setattr(word_classes, "FIRST_WORDS", 6)
    monkeypatch.setattr(word_classes, "LOCAL_WORDS", 12)
    rng = np.random.default_rng(8)
    pick = lambda kind: f"{kind}{int(rng.zipf(1.3)) % 60}"
    texts = [" ".join(pick("xyz"[i % 3]) for i in range(30)) for _ in range(150)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    model, counts = word_classes.train(docs)
    seen = {w for t in texts for w in t.split()}
    at_hand = zip(model["keys"].view(np.int64).tolist(), model["sizes"].tolist(), model["place"].tolist())
    rows = sorted([*map(tuple, counts.collect()), *at_hand], key=lambda r: r[0] % 2 ** 64)
    assert 1 < len(model["keys"]) <= 12 and len(rows) == len(seen) + 1 and all(r[2] != word_classes.UNSEEN for r in rows)
    assert sum(r[1] for r in rows) == model["tokens"] == 150 * 31
    mixed_up = [(k, " ".join(sorted(t.split()))) for k, t in enumerate(texts)]
    score = lambda frame: {r.row.doc_id: r for r in word_classes.score_texts(frame, model, counts).collect()}
    right, wrong = score(docs), score(spark.createDataFrame(mixed_up, docs.schema))
    assert all(r.n_known == r.n_tokens == 31 for r in right.values())
    assert np.mean([right[k].score - wrong[k].score for k in right]) > 5
    word, n, place = map(np.array, zip(*rows))
    whole = dict(model, keys=word.view(np.uint64), sizes=n, place=place)
    for r in word_classes.score_texts(docs, whole, counts).collect():
        assert r.score == pytest.approx(right[r.row.doc_id].score)
    # Words choose the same classes wherever their classes are kept.
    monkeypatch.setattr(word_classes, "LOCAL_WORDS", 1000)
    every, none_left = word_classes.train(docs)
    assert none_left.count() == 0 and every["keys"].view(np.int64).tolist() == word.tolist()
    assert every["place"].tolist() == place.tolist()
    assert np.allclose(every["moves"], model["moves"]) and np.allclose(every["emitted"], model["emitted"])


def test_word_lists_pass_between_steps_as_bytes(docs, monkeypatch):
    stored = {}
    monkeypatch.setattr(word_classes, "materialize", lambda df, name: stored.setdefault(name, set()).update(df.dtypes) or materialize(df, name))
    word_classes.train(docs)
    assert stored["word_numbers"] == {("codes", "binary"), ("rare", "binary")}
    assert stored["word_neighbours"] == {("word", "bigint"), ("place", "tinyint"), ("counts", "binary")}
    lists, kind = np.arange(7), word_classes.HASH
    packed = word_classes._packed(lists.astype(kind), np.array([0, 3, 3, 7]))
    for part, values, bounds in ((packed, lists, [0, 3, 3, 7]), (packed[1:], lists[3:], [0, 0, 4]), (packed[:0], [], [0])):
        found = word_classes._unpacked(part, kind)
        assert found[0].tolist() == list(values) and found[1].tolist() == bounds


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_search, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (300, 20))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, []), (301, [1, 2])], "id long, v array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in similarity_search.top_products(frame.where("id % 50 = 0"), frame).collect()}
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(found) == 30


@pytest.mark.parametrize("scale", [3, 2 ** 28])
def test_pruned_search_of_a_block(monkeypatch, scale):
    """Small values give ties; products of the large ones are beyond what floating point holds."""
    monkeypatch.setattr(similarity_search, "PAIRS", 2000)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-scale, scale, (400, 24))
    ids = rng.permutation(400)
    found = similarity_search.search_block(ids[:40], vectors[:40], ids, vectors, 5)
    expected = []
    for row in range(40):
        others = sorted((-int(vectors[row] @ v), int(i)) for v, i in zip(vectors, ids) if i != ids[row])[:5]
        expected += [(row, i, -score) for score, i in others]
    assert sorted(zip(*[x.tolist() for x in found])) == sorted(expected)


def test_scores_that_cannot_be_among_the_best_are_not_sorted(monkeypatch):
    sorted_scores, best = [], similarity_search._best
    monkeypatch.setattr(similarity_search, "_best", lambda query, *rest: sorted_scores.append(len(query)) or best(query, *rest))
    vectors = np.random.default_rng(5).integers(-99, 99, (4000, 24))
    similarity_search.search_block(np.arange(50), vectors[:50], np.arange(4000), vectors, 5)
    assert sum(sorted_scores) < 50 * 4000 / 20


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "y" * (i * 37 % 900)) for i in range(400)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.archive_records(pages)
    assert fixity.damaged_records(records, records).count() == 0
    other = records.where("page_id is null or page_id <> 7").selectExpr(
        "file", "offset", "page_id", "if(page_id = 9, concat('Z', substring(record, 2)), record) as record")
    assert sorted(r.damage for r in fixity.damaged_records(records, other).collect()) == ["changed", "missing"]
    assert [r.damage for r in fixity.damaged_records(records.limit(0), records.where("page_id = 3")).collect()] == ["added"]


def test_damage_is_located_in_files_laid_out_anew(spark, monkeypatch):
    """Records of several files are lost, changed, repeated and added; all others move."""
    monkeypatch.setattr(fixity, "RANGE_BYTES", 2000)
    rows = [(i, f"http://p/{i}", "x" * (i * 37 % 900)) for i in range(300)] + [(5, "http://p/5", "x" * 185), (None, None, None)]
    records = materialize(fixity.archive_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
                          .withColumn("file", F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(4)).cast("bigint")).drop("offset"), "test")
    original = fixity.laid_out(records, "page_id", "record")
    lost, changed, new = {7, 8, 120, 299}, {9, 44}, {1000, 1001}
    text = F.when(F.col("page_id").isin(*changed), F.concat("record", F.lit("!"))).otherwise(F.col("record"))
    added = records.where("page_id in (20, 21)").withColumn("record", F.replace("record", F.lit("urn:page:2"), F.lit("urn:page:100")))
    replica = fixity.laid_out(records.where(~F.col("page_id").isin(*lost)).withColumn("record", text).unionByName(added), "page_id", "record")
    found = sorted((r.damage, r.record_id) for r in fixity.damaged_records(original, replica).collect())
    assert found == sorted([("missing", f"urn:page:{i}") for i in lost] + [("changed", f"urn:page:{i}") for i in changed]
                           + [("added", f"urn:page:{i}") for i in new] + [("missing", "urn:page:")])
    once = fixity.laid_out(records.dropDuplicates(["record"]), "page_id", "record")
    assert [(r.damage, r.record_id) for r in fixity.damaged_records(original, once).collect()] == [("missing", "urn:page:5")]


def test_pipeline_stages_keep_columns(spark, docs, none):
    for rows in (docs, none):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.columns == docs.columns
