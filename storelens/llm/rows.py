"""Carrying whole rows through a job, whatever columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """``row`` (all columns of ``df`` as one struct) beside ``columns``, so that working
    columns never clash with columns of the input. :func:`unpacked` gives the rows back."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *columns)


def unpacked(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def row_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """A 128-bit key of a document's id and text. Null ids and texts have keys too. Rows that
    repeat both id and text share a key: they are deliveries of one document."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    text = F.col(text) if isinstance(text, str) else text
    parts = [F.coalesce(doc_id.cast("string"), F.lit("-")), F.when(text.isNull(), "0").otherwise("1"),
             F.coalesce(text, F.lit(""))]
    return F.md5(F.concat_ws("|", *parts))


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than white space); 0 for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, f"{SPACE_CLASS}+"))).cast("bigint")
