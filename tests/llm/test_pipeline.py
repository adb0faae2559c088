"""Tests for the corpus pipeline on a synthetic corpus with known bad documents, edge cases and empty input."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from loadbay.llm import recipe
from loadbay.llm.tokens.files import read_token_files
from loadbay.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.builders import create_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_toxic_text

BENCHMARK_ITEM = generate_text(7000, 40)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(400) if doc_id % 10}
TOXIC_DOCS = {doc_id: make_toxic_text(doc_id) for doc_id in range(0, 440, 10)}
DUPLICATE_DOCS = {
    501: CLEAN_DOCS[1],
    502: CLEAN_DOCS[1].replace(" ", "\n"),
    503: f"{generate_text(-2, 250_000)} end",
}
CONTAMINATED_DOCS = {601: f"{generate_text(601, 80)} {BENCHMARK_ITEM}"}


def write_tables(spark, folder, docs, labels):
    tables = {
        "documents": with_conflicting_columns(
            create_df(spark, "doc_id bigint, text string, source string", docs)
        ),
        "labels": create_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        *EDGE_CASE_ROWS,
    ]
    docs = [(*row, ["web", "web", "books", None][i % 4]) for i, row in enumerate(rows)]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(400)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


def count_doc_ids(docs):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id")))


def test_each_stage_removes_only_expected_documents(spark, folder):
    input_df = docs = recipe.read_corpus_table(spark, folder, "documents")
    id_counts = [count_doc_ids(input_df)]
    for _, stage in corpus_pipeline.STAGES:
        assert_columns_preserved(docs, input_df)
        id_counts.append(count_doc_ids(docs := materialize(stage(spark, docs, folder))))
    raw, non_toxic, deduplicated, decontaminated, mixed, packed = id_counts
    assert raw - non_toxic == Counter(list(TOXIC_DOCS))
    assert non_toxic - deduplicated == Counter([*DUPLICATE_DOCS, None, -6, -5, -3])
    assert deduplicated - decontaminated == Counter(list(CONTAMINATED_DOCS))
    assert mixed.keys() <= decontaminated.keys() and mixed != decontaminated
    assert packed == mixed


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    docs = recipe.read_corpus_table(spark, folder, "documents")
    labels = recipe.read_corpus_table(spark, folder, "labels")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(recipe.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_df, flipped_df = (
        recipe.train_toxicity_model(docs, str(path)).score(docs)
        for path in (folder, tmp_path)
    )
    assert collect_sorted_rows(baseline_df["doc_id", "score"]) == collect_sorted_rows(
        flipped_df["doc_id", "score"]
    )


def test_run_retains_only_listing_and_token_files(spark, settings, tmp_path):
    settings({recipe.TOKEN_FOLDER_SETTING: (token_folder := str(tmp_path / "tokens"))})
    with scratch_scope(spark):
        scratch_folder = Path(new_scratch_path(spark, "unused")).parent
        listing_df = corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [(1, "hi", None)], [])
        )
        assert len(list(scratch_folder.iterdir())) == 1
        assert (
            collect_sorted_rows(read_token_files(spark, token_folder))
            == collect_sorted_rows(listing_df)
            != []
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])), [])
