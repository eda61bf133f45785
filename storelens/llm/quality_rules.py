"""Quality rules whose thresholds follow the corpus.

Fixed cutoffs that suit one language or source reject good text of another. Here every
document is measured (mean word length, symbols, repeated lines, repeated phrases), quantile
sketches of the measures are kept per language and source, and a document is rejected where
it lies far outside its own group. Sketches merge: a group with few documents borrows the
sketch of its language, and that of the whole corpus when the language has few as well.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.rows import SPACE_CHARS, SPACE_CLASS, packed, read_table, row_key, unpacked
from storelens.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Groups with fewer documents use the merged sketch of the next wider group.
MIN_GROUP = 200
# A document fails when a measure lies beyond the upper quartile by more than this many
# times the distance from the median to that quartile, and by more than the slack.
SPREAD = 4.0
# Measures of one document, each with the smallest excess that counts as abnormal.
SLACK = {"word_length": 2.0, "symbol_rate": 0.1, "line_repeats": 0.4, "phrase_repeats": 0.35}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it in loops."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered_words(words: Column) -> Column:
    """Words inside any three-word window that the list holds at least twice.

    Windows are hashed. Where a hash repeats, sorting makes equal windows neighbours; the
    positions of repeated windows, in order, then add up to the words they cover, overlaps
    once.
    """
    # The last two positions hash fewer than three words, which equal no window.
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def repeated(ordered: Column) -> Column:
        pairs = F.transform(ordered, lambda a, k: F.when(
            F.get(ordered, k + 1)["h"] == a["h"], F.array(a["i"], F.get(ordered, k + 1)["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def total(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3)))),
            F.lit(0), lambda a, x: a + x)

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(numbered), lambda w: _let(repeated(w), total)))

    return _let(hashes, count)


def text_measures(text: Column) -> Column:
    """Struct of counts over the whole text: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (of these, equal
    to an earlier one) and ``n_repeat_words`` (words in three-word windows found twice or
    more). All 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"{SPACE_CLASS}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeats")))
    word_counts = _let(words, lambda w: F.struct(
        F.size(w).alias("words"), F.length(F.array_join(w, "")).alias("chars"), _covered_words(w).alias("covered")))
    return _let(F.struct(word_counts.alias("w"), line_counts.alias("l")), lambda m: F.struct(
        m["w"]["words"].cast("bigint").alias("n_words"),
        m["w"]["chars"].cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        m["l"]["lines"].cast("bigint").alias("n_lines"),
        m["l"]["repeats"].cast("bigint").alias("n_dup_lines"),
        m["w"]["covered"].cast("bigint").alias("n_repeat_words")))


def _rates(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    return {"word_length": m["word_chars"] / words, "symbol_rate": m["n_symbols"] / words,
            "line_repeats": m["n_dup_lines"] / lines, "phrase_repeats": m["n_repeat_words"] / words}


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limits of each measure (``limits``) per (``lang``, ``source``) of ``measured``.

    Each group has one sketch per measure, of its documents that pass the fixed rules. The
    sketches of a language, and of the corpus, are merges of these small rows.
    """
    names, passing = list(SLACK), ~F.col("base_failed")
    rates = _rates(F.col("m"))
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.when(passing, 1)).alias("n"),
        *[F.kll_sketch_agg_double(F.when(passing, rates[k].cast("double"))).alias(k) for k in names])

    def merged(window) -> Column:
        return F.struct(F.sum("n").over(window).alias("n"),
                        *[F.kll_merge_agg_double(k).over(window).alias(k) for k in names])

    own = F.struct("n", *names)
    sized = groups.select("lang", "source", own.alias("own"), merged(Window.partitionBy("lang")).alias("by_lang"),
                          merged(Window.partitionBy(F.lit(0))).alias("overall"))
    chosen = sized.select("lang", "source", F.when(F.col("own.n") >= MIN_GROUP, F.col("own"))
                          .when(F.col("by_lang.n") >= MIN_GROUP, F.col("by_lang"))
                          .otherwise(F.col("overall")).alias("s"))

    def limit(name: str) -> Column:
        upper = F.kll_sketch_get_quantile_double(F.col("s")[name], F.lit(0.75))
        middle = F.kll_sketch_get_quantile_double(F.col("s")[name], F.lit(0.5))
        return F.when(F.col("s.n") > 0, upper + F.greatest(SPREAD * (upper - middle), F.lit(SLACK[name])))

    return chosen.select("lang", "source", F.struct(*[limit(k).alias(k) for k in names]).alias("limits"))


def judged(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Judge every document of ``docs`` (columns ``text``, ``lang``, ``source`` and any others).

    Returns ``row`` (the input's ``columns``; all by default), ``m`` (:func:`text_measures`),
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated phrases),
    ``limits`` (of the document's group) and ``kept``. Null or empty texts have no words and
    fail; a null language or source is a group of its own; every repeated row is judged.
    """
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("row"), "lang", "source",
        text_measures(F.col("text")).alias("m")
    ).withColumn("base_failed", (F.col("m.n_words") < MIN_WORDS)
                 | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words")))
    # Measured once: the limits and the verdicts read the stored counts.
    measured = materialize(measured, "quality_rules")
    limits = group_limits(measured).select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), "limits")
    rates = _rates(F.col("m"))
    within = F.lit(True)
    for name in SLACK:
        within = within & F.coalesce(rates[name] <= F.col("limits")[name], F.lit(True))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("g_lang"))
                          & F.col("source").eqNullSafe(F.col("g_source")), "left")
            .select("row", "m", "base_failed", "limits", (~F.col("base_failed") & within).alias("kept")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns.

    A verdict follows from text, language and source. Only the keys of the rejected ones are
    stored, so the job leaves no second copy of the texts.
    """
    key = row_key(F.to_json(F.struct("lang", "source")))
    verdicts = judged(docs.select("text", "lang", "source", key.alias("key")), ["key"])
    rejected = materialize(verdicts.where("not kept").select("row.key").distinct(), "quality_rejected")
    return unpacked(packed(docs, key.alias("key")).join(rejected, "key", "left_anti"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    return judged(read_table(spark, root, "documents"), ["doc_id"]).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", "kept")
