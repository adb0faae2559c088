"""Tests for sampling: sample sizes, distributions and independence from partitioning."""

import math
from collections import Counter
from datetime import date
from itertools import product
from statistics import pvariance

import pytest

from loadbay.operators.sampling import bernoulli_sample, sample_combinations
from loadbay.plans.combinations import generate_random_sales
from loadbay.queries import reports
from loadbay.queries.facts_sql import REFRESH_FACT_FULL
from loadbay.sources.tables import read_table, read_tables
from tests.compare import assert_rows, collect_sorted_rows
from tests.runs import ALL_DATASET_KINDS, parametrize_runs


def about(expected_count):
    return pytest.approx(expected_count, abs=5 + 5 * math.sqrt(expected_count))


@parametrize_runs(reports.preview_sales)
def test_preview_returns_up_to_ten_stored_rows(run, database):
    stored_counts = Counter(database.sql(REFRESH_FACT_FULL).fetchall())
    preview_counts = Counter(collect_sorted_rows(run.result))
    assert preview_counts <= stored_counts and preview_counts.total() == min(
        10, stored_counts.total()
    )


@parametrize_runs(reports.bernoulli_sample_sales, on=[*ALL_DATASET_KINDS, "large"])
def test_sampling_rate_is_uniform_across_years_and_products(run, database):
    population = database.sql("FROM venta").fetchall()
    sample = collect_sorted_rows(run.result)
    assert Counter(sample) <= Counter(population)
    for key_func in (lambda _: "all", lambda row: row[1].year, lambda row: row[7]):
        sample_sizes, group_sizes = Counter(map(key_func, sample)), Counter(
            map(key_func, population)
        )
        assert all(
            sample_sizes[key] == about(0.003 * size)
            for key, size in group_sizes.items()
        )


def test_bernoulli_sample_depends_on_seed_not_partitioning(spark, medium_dir):
    sales_df = read_table(spark, medium_dir, "venta")
    sample = collect_sorted_rows(bernoulli_sample(sales_df, 0.1, seed=1))
    assert (
        collect_sorted_rows(bernoulli_sample(sales_df.repartition(7), 0.1, seed=1))
        == sample
    )
    overlap = set(sample) & set(
        collect_sorted_rows(bernoulli_sample(sales_df, 0.1, seed=2))
    )
    assert len(overlap) == about(0.1 * len(sample))


def test_bernoulli_sample_rejects_out_of_range_rate(spark):
    with pytest.raises(ValueError):
        bernoulli_sample(spark.range(1), 1.5, seed=1)


@parametrize_runs(reports.sample_combinations)
def test_random_sales_use_existing_customers_products_and_employees(run, database):
    customers, products, employees = (
        database.sql(sql).fetchall()
        for sql in ("SELECT idcliente FROM cliente", "FROM producto", "FROM empleado")
    )
    sales = collect_sorted_rows(run.result)
    assert len(sales) == about(
        0.0000007 * len(customers) * len(products) * len(employees)
    )
    assert {row[3:4] for row in sales} <= set(customers)
    assert {row[4:6] for row in sales} <= set(employees)
    assert {row[6:8] for row in sales} <= set(products)


def test_random_columns_are_independent_with_half_probability_at_endpoints(
    spark, medium_dir
):
    sales = collect_sorted_rows(
        reports.sample_combinations(spark, medium_dir, rate=0.0001)
    )
    observed_counts = Counter(((row[1] - row[0]).days, row[2], row[8]) for row in sales)
    delay_probs = {0: 0.1, 1: 0.2, 2: 0.2, 3: 0.2, 4: 0.2, 5: 0.1}
    one_to_three_probs = {1: 0.25, 2: 0.5, 3: 0.25}
    assert observed_counts == {
        (delay, channel, quantity): about(
            len(sales)
            * delay_probs[delay]
            * one_to_three_probs[channel]
            * one_to_three_probs[quantity]
        )
        for delay, channel, quantity in product(
            delay_probs, one_to_three_probs, one_to_three_probs
        )
    }


def test_random_sales_are_independent_of_partitioning(
    spark, awkward_dir, as_on_a_cluster
):
    source_dfs = read_tables(spark, awkward_dir, "cliente", "producto", "empleado")
    repartitioned_dfs = [df.repartition(5) for df in source_dfs]
    sales = collect_sorted_rows(
        generate_random_sales(*source_dfs, date(2021, 1, 1), 0.05, seed=3)
    )
    assert (
        collect_sorted_rows(
            generate_random_sales(*repartitioned_dfs, date(2021, 1, 1), 0.05, seed=3)
        )
        == sales
    )
    limited_sales = collect_sorted_rows(
        generate_random_sales(
            *repartitioned_dfs, date(2021, 1, 1), 0.05, seed=3, limit=30
        )
    )
    assert len(limited_sales) == 30 and Counter(limited_sales) <= Counter(sales)


@pytest.mark.parametrize("rate", [0.01, 0.5, 0.999])
def test_combinations_are_sampled_independently(spark, rate):
    base_df = spark.range(3000)
    other_dfs = [spark.range(7).toDF("a"), spark.range(5).toDF("b")]
    sample = collect_sorted_rows(
        sample_combinations(base_df, "id", other_dfs, rate, seed=5).select(
            "id", "a", "b"
        )
    )
    assert len(set(sample)) == len(sample) == about(3000 * 35 * rate)
    counts_by_pair = Counter(row[1:] for row in sample)
    assert counts_by_pair == {
        pair: about(3000 * rate) for pair in product(range(7), range(5))
    }
    counts_by_id = Counter(row[0] for row in sample)
    binomial_variance = pytest.approx(35 * rate * (1 - rate), rel=0.3)
    assert pvariance([counts_by_id[key] for key in range(3000)]) == binomial_variance


def test_sampling_rate_of_one_preserves_duplicates_and_nulls(spark, as_on_a_cluster):
    letters_df = spark.sql("VALUES ('a'), ('a'), (NULL) AS t(letter)")
    other_dfs = [letters_df, spark.range(700).toDF("n")]
    combinations_df = sample_combinations(spark.range(2), "id", other_dfs, 1, seed=0)[
        "id", "letter", "n"
    ]
    assert_rows(combinations_df, product(range(2), ["a", "a", None], range(700)))
