"""Predefined queries that run each operator on a full table. All take ``(spark, data_dir)``.

``data_dir`` is read-only input containing the ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels`` Parquet tables. Output files go to a new folder under the shared scratch
folder. See each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from loadbay.llm import recipe
from loadbay.llm.decontamination import benchmark_overlap
from loadbay.llm.html.main_text import extract_main_text
from loadbay.llm.pii.patterns import PATTERN_KINDS
from loadbay.llm.pii.tagger import Tagger
from loadbay.llm.recipe import read_corpus_table
from loadbay.llm.search.top_k import VectorIndex, quantise
from loadbay.llm.simhash.duplicates import near_duplicate_groups
from loadbay.llm.tokens.counts import count_tokens
from loadbay.llm.warc.archives import PAGE_ID_FIELD, read_warc, write_warc
from loadbay.llm.warc.captures import assemble_captures, metadata_field
from loadbay.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 1024
EMBEDDING_SCALE = 64
QUERY_ID_DIVISOR = 20
NEIGHBOURS = 20


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back, and summarise each assembled capture.

    A page whose HTML duplicates that of a smaller ``page_id`` is a ``revisit`` that ``refers_to``
    that page. Size and digest come from the stored payload, or the original's for a revisit.
    """

    def get_page_id(prefix: str) -> Column:
        return metadata_field(col(f"{prefix}metadata"), PAGE_ID_FIELD).cast("long")

    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    payload_record = coalesce("original.main", "main")
    return assemble_captures(read_warc(spark, warc_dir)).select(
        get_page_id("").alias("page_id"),
        payload_record.payload_bytes.alias("payload_bytes"),
        payload_record.payload_digest.alias("payload_digest"),
        col("main.type").alias("record_type"),
        get_page_id("original.").alias("refers_to"),
        col("main.target_uri").alias("url"),
        size("requests").alias("n_requests"),
        size("metadata").alias("n_metadata"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items.

    ``items_sha256`` is the hash of the matched item ids, sorted as strings and joined by commas.
    """
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 1,024-token context."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans`` as comma-separated ``kind:start:end`` entries.

    The counts and ``base_sha256`` cover only the spans matched by the fixed patterns.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagged_docs = Tagger.for_corpus(docs).tag(docs)
    return tagged_docs.select(
        "doc_id",
        *[count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of 20.

    Each component x is quantised to ``floor(64 * x)``, so scores are exact integers.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", EMBEDDING_SCALE).alias("vector")
    )
    queries = vectors.where(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Training excludes ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_docs = recipe.train_toxicity_model(docs, data_dir).score(docs)
    return scored_docs.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files and read back one row per document."""
    return recipe.write_and_read_token_files(
        read_corpus_table(spark, data_dir, "documents")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, alongside the target."""
    return recipe.plan_mix(read_corpus_table(spark, data_dir, "documents")).report()
