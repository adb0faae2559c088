"""Tests for the sales load, using a feed with hand-calculated expected results."""

from decimal import Decimal

import pytest

from loadbay.plans.sales import load_sales
from loadbay.sources.warehouse import Warehouse
from tests.builders import seed_warehouse, table
from tests.compare import assert_rows

# Input sale ID, product ID, price and quantity, then the expected price, quantity and outlier flag.
LOADED_SALES = [
    *[(sale_id, 10, "100", "1", 100, 1, 1) for sale_id in range(101, 110)],
    (110, 10, "100", "3", 100, 3, 1),
    # More than 3 sigma from the mean using population stddev, but less using sample stddev.
    (111, 10, "100", "12", 100, 12, 0),
    *[(sale_id, 20, "50", "1", 50, 1, 1) for sale_id in range(201, 211)],
    (211, 20, "5000", "1", 5000, 1, 0),
    (301, 30, "", "3\r", 80, 3, 1),
    (302, 30, "0", "\r", 80, 1, 1),
    (303, 30, "-5", "-1", -5, -1, 0),
    (401, 99, None, " 1 ", 0, 1, 1),
    *[(sale_id, 40, "10", "1", 10, 1, 1) for sale_id in range(501, 510)],
    # Exactly on the 3-sigma boundary.
    (510, 40, "10", "11", 10, 11, 1),
    # A sale with a null product ID is an outlier only if a previous load logged it as one.
    (None, None, "-1", "1", -1, 1, 1),
    (601, None, "7", "1", 7, 1, 0),
    (602, None, "7", "1", 7, 1, 1),
]
ALREADY_LOADED_SALE = (1, 10, "100", "999")
MALFORMED_SALES = [(701, 10, "1e2", "500"), (702, 10, "100", "many\r")]


@pytest.fixture(scope="module")
def feed(spark):
    columns = ("idventa", "idproducto", "precio", "cantidad")
    cases = [*LOADED_SALES, ALREADY_LOADED_SALE, *MALFORMED_SALES]
    return table(spark, "venta_novedades", [dict(zip(columns, case)) for case in cases])


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    prices = [(10, 100), (20, 50), (30, 95), (30, 80), (30, None), (40, 10)]
    return seed_warehouse(
        Warehouse(spark, str(tmp_path_factory.mktemp("sales"))),
        venta=[{"idventa": 1}],
        aux_venta=[{"idventa": 601, "motivo": 3}, {"idventa": 602, "motivo": 1}],
        producto=[
            {"idproducto": key, "precio": price and Decimal(price)}
            for key, price in prices
        ],
    )


@pytest.fixture(scope="module")
def loaded(warehouse, feed):
    return load_sales(warehouse, feed, "monday")


def test_new_sales_are_cleaned_flagged_and_rekeyed(loaded):
    assert_rows(
        loaded.sales["idventa", "precio", "cantidad", "outlier", "idempleado"],
        [(case[0], *case[4:], 7001674) for case in LOADED_SALES],
    )


def test_exceptions_include_cleaned_price_and_source_employee_code(loaded):
    assert_rows(
        loaded.exceptions["idventa", "motivo", "precio", "cantidad", "idempleado"],
        [
            (111, 2, 100, 12, 1674),
            (211, 3, 5000, 1, 1674),
            (302, 1, 80, 0, 1674),
            (303, 2, -5, -1, 1674),
            (303, 3, -5, -1, 1674),
        ],
    )


def test_malformed_sales_are_quarantined_unchanged(loaded):
    assert_rows(
        loaded.malformed["idventa", "idproducto", "precio", "cantidad"], MALFORMED_SALES
    )


def test_null_id_sale_is_reloaded_only_by_new_batch(warehouse, feed, loaded):
    load_sales(warehouse, feed, "monday")
    assert warehouse.row_count("venta") == 1 + len(LOADED_SALES)
    assert_rows(
        load_sales(warehouse, feed, "tuesday").sales.select("idventa"), [(None,)]
    )
    assert warehouse.row_count("aux_venta") == 2 + 5
