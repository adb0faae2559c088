"""Tests for the built-in queries on the sample tables, checked against independent reference implementations."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from loadbay.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import reference_token_ids
from tests.runs import parametrize_runs


def documents(database):
    return database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def pages(database):
    return database.sql(
        "SELECT page_id, url, html FROM pages ORDER BY page_id"
    ).fetchall()


@parametrize_runs(queries.archived_pages, on=["medium"])
def test_all_pages_round_trip_through_warc(run, database):
    first_id_by_page, expected = {}, []
    for page_id, url, page in pages(database):
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        record_fields = (
            ("revisit", first_id_by_page[page])
            if page in first_id_by_page
            else ("response", None)
        )
        expected.append(
            (page_id, len(page.encode()), digest, *record_fields, url, 1, 1)
        )
        first_id_by_page.setdefault(page, page_id)
    assert_rows(run.result, expected)


@parametrize_runs(queries.benchmark_contamination, on=["medium"])
def test_contamination_matches_reference_sql(run, database):
    assert_matches_sql(run.result, database, queries_sql.BENCHMARK_CONTAMINATION)
    assert any(run.result.values("contaminated"))


@parametrize_runs(queries.token_counts, on=["medium"])
def test_token_counts_match_reference_tokenizer(run, database):
    sizes = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in documents(database)
    ]
    assert_rows(run.result, [(*row, row[2] > 1024) for row in sizes])


@parametrize_runs(queries.personal_data, on=["medium"])
def test_pattern_spans_match_reference_and_plain_prose_is_not_tagged(run, database):
    expected = []
    spans_by_doc = dict(run.result.select("doc_id", "spans").rows())
    for doc_id, text in documents(database):
        spans = brute_force.pattern_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        expected.append((doc_id, *map(kinds.count, brute_force.PATTERNS), digest))
        assert set(serialized_spans) <= set(spans_by_doc[doc_id].split(","))
        assert re.search("[0-9]", text) or not spans_by_doc[doc_id]
        assert spans_by_doc[doc_id].count("secret:") >= len(
            re.findall('token = "[0-9a-f]{40}"', text)
        )
    assert_rows(run.result.drop("spans"), expected)


@parametrize_runs(queries.page_main_text, on=["medium"])
def test_main_text_matches_article_element(run, database):
    expected = []
    for page_id, url, page in pages(database):
        article = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(run.result, expected)


@parametrize_runs(queries.nearest_vectors, on=["large"])
def test_nearest_vectors_match_reference_sql(run, database):
    assert_matches_sql(run.result, database, queries_sql.NEAREST_VECTORS)


@parametrize_runs(queries.toxicity_scores, on=["large"])
def test_toxicity_precision_and_recall_on_held_out_labels(run, database):
    labels = dict(database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted, _ in run.result.rows():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


@parametrize_runs(queries.packed_tokens, on=["medium"])
def test_packed_token_ids_match_reference_tokenizer(run, database):
    assert_rows(run.result, brute_force.packed_listing(documents(database)))


@parametrize_runs(queries.near_duplicates, on=["medium"])
def test_near_duplicate_groups_match_brute_force(run, database):
    assert_rows(run.result, brute_force.find_duplicate_groups(documents(database)))


@parametrize_runs(queries.source_mix, on=["medium"])
def test_each_source_is_sampled_within_half_a_document_of_target(run, database):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for source, text in database.sql("SELECT source, text FROM documents").fetchall():
        source_sizes[source] += (doc_size := len(brute_force.split_on_whitespace(text)))
        max_doc_sizes[source] = max(max_doc_sizes[source], doc_size)
    targets = brute_force.allocate_budget(
        source_sizes, brute_force.assign_cyclic_weights(source_sizes)
    )
    for _, doc_size, source_size, target, n_words, source, _ in collect_sorted_rows(
        run.result
    ):
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert n_words in (0, doc_size, 2 * doc_size, 3 * doc_size)
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )
