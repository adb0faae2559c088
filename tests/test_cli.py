"""End-to-end tests of daily CLI workflows, using synthetic input files."""

import pyarrow.parquet as pq
import pytest

from loadbay.cli import main
from loadbay.sources.warehouse import Warehouse
from tests.builders import write_table
from tests.compare import assert_rows

SALE_CSV_TEMPLATE = "{},2021-01-02,2021-01-03,1,2,7,1674,10,99.5,2\r\n"
CUSTOMER_CSV_ROW = '2;Norte;"Paz; Ana";Calle 1;1;44;Villa Sol;-58,4;-34,6;2021-01-02;a;2021-01-02;a;0;\r\n'


def loadbay(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def root(tmp_path):
    tables = {"venta": [{"idventa": 1}], "producto": [], "aux_localidad": [{}]}
    for name, rows in tables.items():
        write_table(tmp_path / "tables" / f"{name}.parquet", name, rows)
    assert loadbay("init", tmp_path / "warehouse", tmp_path / "tables") == 0
    return tmp_path / "warehouse"


def test_csv_load_and_audited_price_correction(spark, root, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    load_args = ("load", root, "2021-01-02", "--inbox", inbox, "--fail-on-orphans")
    assert loadbay(*load_args) == 1
    (inbox / "ventas_1.csv").write_text(
        "header\n" + SALE_CSV_TEMPLATE.format(1) + SALE_CSV_TEMPLATE.format(2) + "cut\n"
    )
    assert loadbay(*load_args) == 1
    (inbox / "clientes_1.csv").write_text("header\n" + CUSTOMER_CSV_ROW)
    assert loadbay(*load_args) == 0

    assert loadbay("refresh-facts", root, "--year", 2021) == 0
    assert loadbay("set-price", root, 2, "450") == 0
    assert loadbay("log-sizes", root, "fact_venta", "lineas_rechazadas") == 0
    warehouse = Warehouse(spark, str(root))
    assert_rows(warehouse.read("fact_venta")["idventa", "precio"], [(1, 100), (2, 450)])
    assert_rows(
        warehouse.read("registros_tablas").select("cantidadregistros"), [(2,), (1,)]
    )

    capsys.readouterr()
    statement = (
        "SELECT nombre_y_apellido, precio FROM fact_venta_cambios NATURAL JOIN cliente"
    )
    assert loadbay("sql", root, statement) == 0
    assert "|Paz; Ana         |99.500|" in capsys.readouterr().out


def test_parquet_backfill_with_fact_corrections_and_compaction(
    spark, root, tmp_path, capsys
):
    feeds_dir = tmp_path / "feeds"
    rows_by_feed = {
        "cliente_novedades": [{"id": 1}],
        "venta_novedades": [{"idventa": 2}],
        "bitacora": [{"secuencia": 1, "idventa": 3, "operacion": "I"}],
    }
    for name, rows in rows_by_feed.items():
        write_table(feeds_dir / f"{name}.parquet", name, rows)
    assert loadbay("backfill", root, feeds_dir) == 0
    assert loadbay("close-missing", root, feeds_dir) == 0
    assert loadbay("repair", root, "flags") == 0
    assert loadbay("refresh-facts", root) == 0
    # Sale 1 is missing from the snapshot and accounts for half of the fact rows.
    assert loadbay("apply-corrections", root, feeds_dir) == 1
    assert loadbay("apply-corrections", root, feeds_dir, "--max-share", 0.5) == 0
    assert loadbay("apply-log", root, feeds_dir, "2020-12-01") == 0
    assert loadbay("compact", root, "fact_venta") == 0
    facts_df = Warehouse(spark, str(root)).read("fact_venta")
    assert_rows(facts_df.select("idventa"), [(2,), (3,)])

    capsys.readouterr()
    assert loadbay("unused", root) == 0
    unused_dirs = [path.rpartition("/")[2] for path in capsys.readouterr().out.split()]
    assert unused_dirs and not any(
        name in uri for name in unused_dirs for uri in facts_df.inputFiles()
    )


def test_watch_processes_existing_inbox_files(root, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "counts"
    write_table(inbox / "venta_novedades", "venta_novedades", [{"idventa": 1}] * 2)
    assert loadbay("--output", output, "watch", root, "daily-counts", inbox) == 0
    counts = pq.read_table(output, columns=["n_rows", "n_sales"])
    assert counts.to_pylist() == [{"n_rows": 2, "n_sales": 1}]


def test_init_fails_on_existing_warehouse(root, tmp_path):
    assert loadbay("init", root, tmp_path / "tables") == 1


def test_builtin_query_writes_parquet_output(root, tmp_path):
    tables_dir = tmp_path / "tables"
    output = tmp_path / "counts"
    assert loadbay("--output", output, "query", tables_dir, "count_sales_by_date") == 0
    assert pq.read_table(output)["n_sales"].to_pylist() == [1]
    assert loadbay("query", tables_dir, "no_such_query") == 1
