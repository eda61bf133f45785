"""The corpus pipeline: from raw documents to tokens for training.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with their
columns; the last one returns tokens. Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import line_dedup, mixing, near_duplicates, pieces, quality_rules
from storelens.llm.rows import read_table
from storelens.session import discard, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return quality_rules.good_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already."""
    return line_dedup.cleaned_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents, or parts of them, that a mix to the sources' target weights takes."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The tokens of every document."""
    return pieces.encoded_rows(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        stored = materialize(stage(spark, docs, root), "pipeline")
        discard(docs)
        docs = stored
    return STAGES[-1][1](spark, docs, root)
