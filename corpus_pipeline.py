"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, and its result is written as
Parquet and read again. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm import exact_dedup, language_id, mixing, near_duplicates, piece_codec
from riverbed.llm.storage import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model is sure of.

    Null texts and texts without a letter go. Rows repeated under one id stay if one of them
    is accepted. An empty table stays empty; with no language labels at all, every row stays.
    """
    return language_id.in_known_language(docs)


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts.

    A null text counts as empty. Rows repeated under one id share its decision; an empty
    table stays empty.
    """
    return exact_dedup.without_exact_duplicates(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts.

    Null and blank texts are similar to nothing, so they stay, as do rows without an id. Rows
    repeated under one id share its decision; an empty table stays empty.
    """
    return near_duplicates.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target proportions of their sources, in training order.

    Rows without a source form one source. Texts without a word go, and an over-represented
    source loses documents. Rows repeated under one id come equally often; an empty table
    stays empty.
    """
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every whole text, a row for each row; null and empty texts have none."""
    return piece_codec.encode_documents(docs, piece_codec.model_file())


STAGES = [
    ("language", known_language),
    ("exact_copies", exact_copies_removed),
    ("near_copies", near_copies_removed),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
