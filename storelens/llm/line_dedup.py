"""Removing repeated passages by overlapping three-line windows.

Every three consecutive lines of a text are hashed. Of a window that occurs more than once
in the corpus, the first occurrence stays and the lines of all later ones go; lines covered
by several such windows go once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.rows import SPACE_CHARS, packed, read_table, row_key
from storelens.session import discard, materialize

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _windows(text: Column) -> Column:
    """(line numbers, hash) of each window of three consecutive lines with a word. Blank lines
    are passed over, and white space at a line's ends does not count."""
    numbered = F.transform(_lines(text), lambda x, i: F.struct(i.alias("i"), F.btrim(x, F.lit(SPACE_CHARS)).alias("x")))
    filled = F.filter(numbered, lambda e: e["x"] != "")
    return F.element_at(F.transform(F.array(filled), lambda a: F.filter(F.transform(a, lambda e, k: F.struct(
        F.array(e["i"], F.get(a, k + 1)["i"], F.get(a, k + 2)["i"]).alias("lines"),
        F.xxhash64(e["x"], F.get(a, k + 1)["x"], F.get(a, k + 2)["x"]).alias("hash"))),
        lambda w: F.get(w["lines"], F.lit(2)).isNotNull())), 1)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(``doc_key``, ``gone``): for each document that repeats a passage, its lines to remove.

    Occurrences are ordered by ``doc_id`` (null last), then text, then line; rows that repeat
    both id and text have the same places, so none is later than another. A later
    occurrence that overlaps the first one in the same text leaves the first one's lines.
    """
    windows = docs.select(row_key().alias("doc_key"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2 ** 63 - 1)).alias("d"),
                          F.col("text")).select(
        "doc_key", "d", F.explode(_windows(F.col("text"))).alias("w")).select("doc_key", "d", "w.lines", "w.hash")
    windows = materialize(windows, "line_windows")
    place = F.struct("d", "doc_key", "lines")
    repeated = materialize(windows.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("hash", "first"), "line_repeats")
    later = windows.join(repeated, "hash").where(F.struct("d", "doc_key", "lines") > F.col("first"))
    gone = F.when(F.col("doc_key") == F.col("first.doc_key"), F.array_except("lines", "first.lines")).otherwise(F.col("lines"))
    found = materialize(later.select("doc_key", F.explode(gone).alias("line")).distinct().groupBy("doc_key").agg(
        F.collect_list("line").alias("gone")), "lines_gone")
    discard(windows, repeated)
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (the row of ``docs``), ``n_lines``, ``n_removed`` and ``kept_text`` for every row.

    Texts of fewer than three lines with a word are never cut. A null text stays null and has
    no lines. Rows that repeat both id and text count as one document; each gets the result.
    """
    # The lines to remove grow with the corpus, so they are never broadcast.
    joined = packed(docs, row_key().alias("doc_key")).join(repeated_lines(docs).hint("merge"), "doc_key", "left")
    whole = F.col("row.text")
    kept = F.array_join(F.filter(_lines(whole), lambda x, i: ~F.array_contains("gone", i)), "\n")
    return joined.select(
        "row", F.when(whole.isNull(), 0).otherwise(F.size(_lines(whole))).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.when(F.col("gone").isNull(), whole).otherwise(kept).alias("kept_text"))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``. Documents of
    which no word is left go."""
    found = without_repeats(docs)
    left = F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(SPACE_CHARS)) != ""
    return found.where((F.col("n_removed") == 0) | left).select(*[
        F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the ``documents`` table with its text after line deduplication."""
    docs = read_table(spark, root, "documents")
    return without_repeats(docs).select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))
