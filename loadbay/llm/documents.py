"""Document keys and helpers to filter documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, xxhash64

from loadbay.llm.workers import sanitize_text
from loadbay.operators.joins import unique_column_name
from loadbay.operators.skew import sized_lookup


def document_key() -> Column:
    """Build a composite key from a document's ``doc_id`` and a hash of its ``text``.

    Rows with null or duplicate ids are therefore still distinguished by their text. Keys sort by
    id, nulls last, and are equal only when both id and text match.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64(sanitize_text("text")).alias("content"),
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join documents to the distinct ``keys`` on ``document_key``, preserving all columns."""
    return _filter_by_keys(docs, keys, "left_anti")


def select_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join documents to the distinct ``keys`` on ``document_key``, preserving all columns."""
    return _filter_by_keys(docs, keys, "left_semi")


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    return sized_lookup(
        docs.withColumn(key_col, document_key()), keys.toDF(key_col), key_col, how
    ).drop(key_col)
