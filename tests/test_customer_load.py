"""Tests for the customer load, using synthetic customers and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from loadbay.errors import CountMismatchError
from loadbay.plans import customers
from loadbay.plans.customers import MergeRules, close_missing_customers, load_customers
from tests.builders import STAMP, seed_warehouse, table
from tests.compare import assert_rows, collect_sorted_rows

EARLIER_DAY = date(2020, 1, 1)


def test_merge_handles_each_change_type(spark, warehouse):
    existing_rows = [
        {"idcliente": 1},
        {"idcliente": 2, "nombre_y_apellido": "José"},
        {"idcliente": 3, "nombre_y_apellido": "Peña"},
        {"idcliente": 4, "telefono": None},
        *[{"idcliente": key} for key in (5, 6, 7)],
    ]
    incoming_rows = [
        {"id": 1, "telefono": "older version"},
        {"id": 1, "telefono": "2", "usuario_alta": "other"},
        {"id": 2, "nombre_y_apellido": "JOSE "},
        {"id": 3, "nombre_y_apellido": "Pena"},
        {"id": 4, "telefono": "2"},
        {"id": 5, "telefono": None, "edad": "31"},
        {"id": 6, "fecha_ultima_modificacion": EARLIER_DAY},
        {
            "id": 8,
            "nombre_y_apellido": " ",
            "usuario_alta": "other",
            "localidad": "Nueva",
        },
        {"id": None},
    ]
    seed_warehouse(warehouse, cliente=existing_rows, aux_localidad=[{}])
    feed_df = table(spark, "cliente_novedades", incoming_rows)
    merged_df = load_customers(warehouse, feed_df, "monday")
    assert_rows(
        merged_df[
            "idcliente", "accion", "nombre_y_apellido", "telefono", "usuario_alta"
        ],
        [
            (1, "updated", "Ana Paz", "2", "first"),
            (2, "unchanged", "José", "1", "first"),
            (3, "updated", "Pena", "1", "first"),
            (4, "unchanged", "Ana Paz", None, "first"),
            (5, "updated", "Ana Paz", None, "first"),
            (6, "updated", "Ana Paz", "1", "first"),
            (7, "unchanged", "Ana Paz", "1", "first"),
            (8, "inserted", "Sin Dato", "1", "other"),
        ],
    )
    replaced_df = warehouse.read(customers.REPLACED)["idcliente", "telefono"]
    assert_rows(replaced_df, [(key, "1") for key in (1, 3, 5, 6)])
    assert_rows(warehouse.read(customers.WITHOUT_TOWN), [(8, "Norte", "Nueva")])
    assert_rows(warehouse.read(customers.WITHOUT_ID).select("linea"), [(9,)])

    rerun_df = load_customers(warehouse, feed_df, "tuesday")
    assert_rows(
        rerun_df, [(*row[:-1], "unchanged") for row in collect_sorted_rows(merged_df)]
    )


def test_initial_load_can_fill_missing_coordinates_from_town(spark, warehouse):
    town = {"idlocalidad": 5, "latitud": Decimal(-30), "longitud": Decimal(-60)}
    seed_warehouse(warehouse, aux_localidad=[{}], localidad=[town])
    feed_df = table(spark, "cliente_novedades", [{"id": 1, "y": ""}])
    merged_df = load_customers(
        warehouse, feed_df, "first", MergeRules(fill_coordinates=True)
    )
    assert_rows(merged_df["latitud", "longitud"], [(-30, Decimal("-58.4"))])


def test_merge_is_not_committed_if_it_would_drop_rows(spark, warehouse):
    duplicate_rows = [{"idcliente": 1}, {"idcliente": 1, "telefono": "2"}]
    seed_warehouse(warehouse, cliente=duplicate_rows, aux_localidad=[{}])
    with pytest.raises(CountMismatchError):
        load_customers(
            warehouse, table(spark, "cliente_novedades", [{"id": 1}]), "monday"
        )
    assert warehouse.tables() == {"cliente", "aux_localidad"}


def test_missing_customers_are_soft_deleted_unless_over_threshold(spark, warehouse):
    inactive_customer = {"idcliente": 3, "marca_baja": 1}
    seed_warehouse(
        warehouse, cliente=[{"idcliente": 1}, {"idcliente": 2}, inactive_customer]
    )
    snapshot_df = table(spark, "cliente_novedades", [{"id": 1}])
    with pytest.raises(CountMismatchError):
        close_missing_customers(warehouse, snapshot_df, STAMP, max_share=0.2)
    with pytest.raises(CountMismatchError):
        close_missing_customers(warehouse, snapshot_df.limit(0), STAMP, max_share=1)
    close_missing_customers(warehouse, snapshot_df, STAMP, max_share=0.5)
    assert_rows(
        warehouse.read("cliente")[
            "idcliente", "marca_baja", "usuario_ultima_modificacion"
        ],
        [(1, 0, "last"), (2, 1, STAMP.user), (3, 1, "last")],
    )
