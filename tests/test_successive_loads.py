"""Tests that compare incremental loads with a sequential replay of the deliveries in DuckDB."""

from collections import Counter

import pytest

from loadbay.queries import facts, loads, streams
from loadbay.queries.customers_sql import merged_customers_sql
from loadbay.queries.loads_sql import (
    SALE_COLUMNS,
    daily_batch_ctes,
    exception_entries_sql,
    screened_sales_sql,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.runs import parametrize_runs


@pytest.fixture
def database(database):
    """Return the DuckDB connection with the load target views replaced by writable tables."""
    for table in ("venta", "cliente", "aux_venta"):
        database.execute(f"CREATE TABLE copied AS FROM {table}; DROP VIEW {table}")
        database.execute(f"ALTER TABLE copied RENAME TO {table}")
    return database


def iter_deliveries(database, *feeds):
    """Yield each delivery date in order, with one subquery per feed filtered to that date."""
    dates_sql = " UNION ".join(
        f"SELECT DISTINCT fecha_archivo FROM {feed}" for feed in feeds
    )
    for (day,) in sorted(database.sql(dates_sql).fetchall()):
        yield day, *[
            f"(FROM {feed} WHERE fecha_archivo = DATE '{day}')" for feed in feeds
        ]


@parametrize_runs(loads.backfill_daily_loads)
def test_backfill_matches_sequential_daily_loads(run, database):
    expected = []
    for day, customers, sales in iter_deliveries(
        database, "cliente_novedades", "venta_novedades"
    ):
        for cte in ("master", "logged", "malformed", "orphaned", "appended"):
            database.execute(
                f"CREATE OR REPLACE TABLE day_{cte} AS {daily_batch_ctes(customers, sales)} FROM {cte}"
            )
        count_sources = [
            "day_master WHERE accion = 'inserted'",
            "day_master WHERE accion = 'updated'",
            f"{sales} SEMI JOIN venta USING (idventa)",
            "day_malformed",
            "day_orphaned",
            "day_appended",
            "day_logged",
        ]
        expected.append(
            [day, *[len(database.sql(f"FROM {source}")) for source in count_sources]]
        )
        database.execute(
            """CREATE OR REPLACE TABLE cliente AS SELECT * EXCLUDE (accion) FROM day_master;
            INSERT INTO venta FROM day_appended; INSERT INTO aux_venta FROM day_logged"""
        )
    assert_rows(run.result, expected)


@parametrize_runs(streams.stream_sales_load)
def test_streamed_sales_match_sequential_loads(run, database):
    expected = []
    for day, sales in iter_deliveries(database, "venta_novedades"):
        database.execute(
            f"CREATE OR REPLACE TABLE screened AS {screened_sales_sql(sales)}"
        )
        appended_sql = f"SELECT {SALE_COLUMNS}, outlier FROM screened"
        expected += [(*row, day) for row in database.sql(appended_sql).fetchall()]
        database.execute(f"INSERT INTO venta {appended_sql}")
        database.execute(f"INSERT INTO aux_venta {exception_entries_sql('screened')}")
    assert_rows(run.result, expected)


@parametrize_runs(streams.stream_customer_upsert)
def test_streamed_customers_match_sequential_upserts(run, database):
    update_counts = Counter()
    for _, customers in iter_deliveries(database, "cliente_novedades"):
        merged_sql = merged_customers_sql("cliente", customers)
        database.execute(f"CREATE OR REPLACE TABLE merged AS {merged_sql}")
        updated_rows = database.sql(
            "SELECT idcliente FROM merged WHERE accion = 'updated'"
        ).fetchall()
        update_counts.update(customer_id for (customer_id,) in updated_rows)
        database.execute(
            "CREATE OR REPLACE TABLE cliente AS SELECT * EXCLUDE (accion) FROM merged"
        )
    expected = [
        (*row, update_counts[row[0]]) for row in database.sql("FROM cliente").fetchall()
    ]
    assert_rows(run.result, expected)


@parametrize_runs(facts.load_fact_inicial)
def test_fact_table_has_each_sale_once_with_one_to_one_surrogate_keys(run, database):
    fact_df = run.result
    assert_matches_sql(
        fact_df.select("idfecha", "fecha", "idsucursal", "idproducto", "carga"),
        database,
        """SELECT idfecha, fecha, idsucursal, idproducto, if(year(fecha) <= 2019, 1, 2) AS carga
           FROM venta JOIN calendario USING (fecha)""",
    )
    for surrogate_key_column, *natural_key_columns in (
        ("idproductofecha", "idproducto", "fecha"),
        ("idsucursalfecha", "idsucursal", "fecha"),
        ("idproductosucursalfecha", "idproducto", "idsucursal", "fecha"),
    ):
        pairs = {
            (row[0], row[1:])
            for row in collect_sorted_rows(
                fact_df.select(surrogate_key_column, *natural_key_columns)
            )
        }
        assert all(
            (surrogate_key is None) == (None in natural_key)
            for surrogate_key, natural_key in pairs
        )
        non_null_pairs = [pair for pair in pairs if pair[0] is not None]
        assert (
            len(non_null_pairs)
            == len(dict(non_null_pairs))
            == len({natural_key for _, natural_key in non_null_pairs})
        )
