"""Check that approximate profiles stay within their documented error bounds of exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import permutations

import pytest

from loadbay.operators import sketches
from loadbay.plans import summaries
from loadbay.queries import profiles
from loadbay.schemas import TABLES
from loadbay.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.runs import ALL_DATASET_KINDS, parametrize_runs


def fetch_column_values(database, table, column):
    rows = database.sql(
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
    ).fetchall()
    return [value for (value,) in rows]


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


@parametrize_runs(profiles.approx_profile_columns, on=[*ALL_DATASET_KINDS, "large"])
def test_profile_estimates_distinct_counts_and_quantiles(run, database):
    profile = collect_sorted_rows(run.result)
    assert len(profile) == 6
    for column, n_values, n_distinct, *quantiles in profile:
        values = fetch_column_values(database, "venta", column)
        assert (n_values, n_distinct) == (len(values), approx_count(len(set(values))))
        if not values:
            assert quantiles == [None] * 4
            continue
        sorted_values = sorted(map(float, values))
        tolerance = 0.001 * n_values + 1
        assert quantiles == sorted(quantiles)
        for percent, quantile in zip((25, 50, 75, 99), quantiles):
            min_rank = bisect_left(sorted_values, quantile) + 1
            max_rank = bisect_right(sorted_values, quantile)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= n_values * percent / 100 <= max_rank + tolerance
            )


@parametrize_runs(profiles.approx_frequent_values)
def test_finds_all_frequent_values_and_excludes_rare_values(run, database):
    n_rows = len(database.sql("FROM venta_novedades"))
    counts = Counter(
        (column, str(value))
        for column in ("idventa", "idcliente", "idproducto", "precio", "cantidad")
        for value in fetch_column_values(database, "venta_novedades", column)
    )
    estimates = {row[:2]: row[2] for row in collect_sorted_rows(run.result)}
    assert {
        value for value, count in counts.items() if count >= 0.01 * n_rows
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= 0.005 * n_rows
        assert abs(estimate - counts[value]) <= 0.005 * n_rows


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS v"
    )
    ((_, value, estimate),) = collect_sorted_rows(
        sketches.find_frequent_values(df, ["v"])
    )
    assert (value, estimate) == ("-1", pytest.approx(4000, abs=1000))


@parametrize_runs(profiles.approx_distinct_customers)
def test_distinct_customers_are_estimated_for_each_group_and_total(run, database):
    exact = database.sql(
        """SELECT idsucursal, year(fecha) AS anio, count(DISTINCT idcliente)
           FROM (SELECT idsucursal, fecha, idcliente FROM venta
                 UNION ALL
                 SELECT idsucursal, fecha, idcliente
                 FROM venta_novedades ANTI JOIN venta USING (idventa))
           WHERE idcliente IS NOT NULL AND idsucursal IS NOT NULL
           GROUP BY CUBE (idsucursal, anio) HAVING count(*) > 0"""
    )
    estimates = collect_sorted_rows(run.result)
    assert {row[:2]: row[2] for row in estimates} == {
        r[:2]: approx_count(r[2]) for r in exact.fetchall()
    }


def test_adding_sales_to_sketches_is_idempotent(spark, warehouse, small_dir):
    sales_df = read_table(spark, small_dir, "venta")
    summaries.add_to_customer_sketches(warehouse, sales_df)
    first_result = collect_sorted_rows(summaries.estimate_distinct_customers(warehouse))
    summaries.add_to_customer_sketches(warehouse, sales_df)
    assert (
        collect_sorted_rows(summaries.estimate_distinct_customers(warehouse))
        == first_result
    )


@parametrize_runs(
    profiles.approx_foreign_key_discovery, on=[*ALL_DATASET_KINDS, "large"]
)
def test_finds_foreign_key_candidates_and_estimates_containment(run, database):
    ids = {
        (table, column): set(fetch_column_values(database, table, column))
        for table in (
            "venta",
            "aux_venta",
            "cliente",
            "producto",
            "empleado",
            "localidad",
        )
        for column, data_type in TABLES[table].items()
        if data_type == "bigint"
    }
    exact = {
        (".".join(child), ".".join(parent)): len(ids[child] & ids[parent])
        / len(ids[child])
        for child, parent in permutations(ids, 2)
        if child[0] != parent[0] and ids[child]
    }
    estimates = {r[:2]: r[2] for r in collect_sorted_rows(run.result)}
    assert {
        pair for pair, containment in exact.items() if containment >= 0.9
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact[pair] >= 0.7 and estimate <= 1
        assert estimate == pytest.approx(exact[pair], abs=0.1)


def test_containment_of_small_child_table_in_large_parent_table(spark):
    tables = {
        "parent": spark.range(500_000),
        "child": spark.range(0, 500_000, 100_000),
        "mostly": spark.range(40_000, 540_000),
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            sketches.approx_containment(tables, at_least=0.85)
        )
    }
    assert estimates == {
        ("child.id", "parent.id"): 1.0,
        ("mostly.id", "parent.id"): pytest.approx(0.92, abs=0.03),
        ("parent.id", "mostly.id"): pytest.approx(0.92, abs=0.03),
    }
