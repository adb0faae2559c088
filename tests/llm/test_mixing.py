"""Test mix targets against exact fractions, and sampling thresholds against a sort by draw."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadbay.llm.mixing import Mix, cyclic_weights, named_weights
from tests.builders import create_df
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    with_conflicting_columns,
)

WEIGHT_FN = cyclic_weights([5, 2, 1])


def create_docs_with_source(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["web", "Zine", "😀", "￿", "", None, "rare"]
    sampled_sources = rng.choices(sources, [300, 60, 40, 40, 20, 20, 1], k=9000)
    regular_rows = [
        (n, "word\t" * rng.randint(0, 30), source)
        for n, source in enumerate(sampled_sources)
    ]
    return [
        *regular_rows,
        *[(*row, "odd") for row in EDGE_CASE_ROWS],
        (-9, None, "blank"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return create_docs_with_source(spark, rows)


@pytest.fixture(scope="module")
def mix(docs):
    return Mix.plan(docs, WEIGHT_FN, shares=[0.05, 0.3, 1.0, 5.0])


@pytest.mark.parametrize("share", [0.05, 1.0, 5.0])
def test_samples_prefix_closest_to_target_for_each_source(rows, mix, share):
    sizes, draw_sizes_by_source = Counter(), {}
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_on_whitespace(text))
    for source, draw, size in collect_sorted_rows(
        mix.measured["source", "draw", "size"]
    ):
        draw_sizes_by_source.setdefault(source, Counter())[draw] += size
    targets = brute_force.allocate_budget(
        sizes, brute_force.assign_cyclic_weights(sizes), share
    )
    report = mix.report(share).groupBy("source", "source_size", "target")
    totals = collect_sorted_rows(report.agg(F.sum("taken"), F.max("copies")))
    assert len(totals) == len(sizes)
    for source, size, target, sampled_size, max_copies in totals:
        assert (size, target) == (
            sizes[source],
            pytest.approx(targets[source]),
        ) and max_copies <= 3
        prefix_sums = [0]
        for draw_size in [*draw_sizes_by_source[source].values()] * 3:
            prefix_sums.append(prefix_sums[-1] + draw_size)
        assert sampled_size in prefix_sums and abs(sampled_size - target) == min(
            abs(n - target) for n in prefix_sums
        )


def test_smaller_budget_sample_is_subset_of_larger(docs, mix):
    small, large = (
        Counter(collect_sorted_rows(mix.apply(docs, s).select("doc_id")))
        for s in (0.05, 0.3)
    )
    assert Counter() < small < large


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_copies_match_report_regardless_of_partitioning(docs, mix):
    mixed_df = Mix.plan(docs.repartition(5), WEIGHT_FN).apply(docs)
    copy_counts = collect_sorted_rows(mix.report()["doc_id", "copies"])
    assert_rows(
        mixed_df.select("doc_id"),
        [(doc_id,) for doc_id, copies in copy_counts for _ in range(copies)],
    )
    assert_columns_preserved(mixed_df, docs)


def test_physical_plans_have_no_python_udfs(docs, mix):
    plans = get_physical_plan(mix.apply(docs)) + get_physical_plan(mix.report())
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))


def test_named_weights_with_custom_size_exclude_unweighted_sources(spark):
    docs = create_docs_with_source(spark, [(n, None, "abc"[n % 3]) for n in range(300)])
    mix_plan = Mix.plan(docs, named_weights({"a": 0.5, "b": 0.25}), size=lit(10))
    sampled_sizes_df = mix_plan.report().groupBy("source").sum("taken")
    assert_rows(sampled_sizes_df, [("a", 2000), ("b", 1000), ("c", 0)])
    with pytest.raises(ValueError, match="planned"):
        mix_plan.report(0.5)


@pytest.mark.parametrize("few", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, few):
    mix_plan = Mix.plan(create_docs_with_source(spark, few), WEIGHT_FN)
    assert_rows(mix_plan.report(), [(1, 0, 0, 0.0, 0, None, 0)] * len(few))
    assert_rows(mix_plan.apply(create_docs_with_source(spark, few)), [])
