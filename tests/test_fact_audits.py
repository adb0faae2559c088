"""Check that every type of fact table write is audited and that reruns add no audit entries."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from loadbay.errors import CountMismatchError, LoadError
from loadbay.plans import facts
from loadbay.plans.changes import apply_log
from loadbay.plans.corrections import apply_corrections, find_days_to_reload
from loadbay.plans.fact_writes import CHANGE_AUDIT, COUNT_LOG, FACTS, INSERT_AUDIT
from loadbay.plans.maintenance import compact
from loadbay.plans.sales import load_sales
from loadbay.sources.warehouse import Transaction
from tests.builders import DAY, STAMP, seed_warehouse, table
from tests.compare import assert_rows

AUGUST = datetime(2020, 8, 1)
SEPTEMBER = datetime(2020, 9, 1)
CATALOGUE = [{"idproducto": 10, "precio": Decimal(100)}]


@pytest.fixture
def warehouse(warehouse):
    seed_warehouse(
        warehouse, venta=[{"idventa": key} for key in (1, 2, 2)], producto=CATALOGUE
    )
    facts.refresh_facts(warehouse, warehouse.read("venta"), STAMP)
    return warehouse


def set_price(warehouse, sale_id, price):
    facts.update_facts(
        warehouse, col("idventa") == sale_id, {"precio": lit(price)}, STAMP
    )


def read_fact_prices(warehouse):
    return warehouse.read(FACTS)["idventa", "precio"]


def test_append_inserts_new_rows_once_without_rewriting_existing_files(
    spark, warehouse
):
    files_before = set(warehouse.read(FACTS).inputFiles())
    late_sale = {"idventa": 3, "fecha": date(2018, 1, 1)}
    for batch_id, rows in {
        "monday": [late_sale, late_sale, {}],
        "tuesday": [late_sale, {}],
    }.items():
        load_sales(warehouse, table(spark, "venta_novedades", rows), batch_id)
        compact(warehouse, "venta")
        facts.append_facts(warehouse, STAMP)
        facts.append_facts(warehouse, STAMP)
    assert_rows(
        warehouse.read(FACTS).select("idventa"), zip([1, 2, 2, 3, 3, None, None])
    )
    counts_df = warehouse.read(COUNT_LOG)["id_registro", "cantidadregistros"]
    assert_rows(counts_df, [(1, 4), (2, 5), (3, 6), (4, 7)])
    assert_rows(facts.reconcile_with_audit(warehouse), [(7, 7, 0, True)])
    assert files_before < set(warehouse.read(FACTS).inputFiles())


def test_append_fails_when_fact_lineage_is_unknown(spark, warehouse, tmp_path):
    other_warehouse = seed_warehouse(
        type(warehouse)(spark, str(tmp_path / "other")), venta=[{}], fact_venta=[{}]
    )
    with pytest.raises(LoadError, match="refresh"):
        facts.append_facts(other_warehouse, STAMP)


def test_change_log_reprice_and_manual_update_share_audit_tables(spark, warehouse):
    records = [
        {"secuencia": key, "idventa": key, "precio": Decimal(7)} for key in (1, 2, 3)
    ]
    apply_log(warehouse, table(spark, "bitacora", records), AUGUST)
    outliers_df = table(spark, "aux_venta", [{"idventa": 3, "motivo": 3}])
    facts.reprice_outliers(warehouse, outliers_df, warehouse.read("producto"), STAMP)
    set_price(warehouse, 3, 450)
    audit_df = warehouse.read(CHANGE_AUDIT)[
        "origen", "usuario", "operacion", "idventa", "precio"
    ]
    assert_rows(
        audit_df,
        [
            ("log", "ana", "U", 1, 100),
            *[("log", "ana", "D", 2, 100)] * 2,
            ("reprice", STAMP.user, "U", 3, 7),
            ("manual", STAMP.user, "U", 3, 100),
        ],
    )
    insert_counts_df = warehouse.read(INSERT_AUDIT).groupBy("origen").count()
    assert_rows(insert_counts_df, [("refresh", 3), ("log", 2)])
    assert_rows(warehouse.read(COUNT_LOG)["id_registro", "secuencia"], [(1, 2), (2, 3)])
    assert_rows(facts.reconcile_with_audit(warehouse), [(3, 5, 2, True)])

    warehouse.once(
        "past the audits", Transaction.append, FACTS, table(spark, FACTS, [{}])
    )
    assert_rows(facts.reconcile_with_audit(warehouse), [(4, 5, 2, False)])
    facts.refresh_facts(warehouse, warehouse.read("venta"), STAMP)
    assert_rows(facts.reconcile_with_audit(warehouse), [(3, 3, 0, True)])


def test_reapplying_log_rewrites_no_files_and_preserves_manual_correction(
    spark, warehouse
):
    log_df = table(
        spark, "bitacora", [{"secuencia": 5, "idventa": 1, "precio": Decimal(7)}]
    )
    apply_log(warehouse, log_df, AUGUST)
    set_price(warehouse, 1, 450)
    files = {
        name: set(warehouse.read(name).inputFiles()) for name in warehouse.tables()
    }
    apply_log(warehouse, log_df, AUGUST)
    assert files == {
        name: set(warehouse.read(name).inputFiles()) for name in warehouse.tables()
    }
    assert_rows(read_fact_prices(warehouse), [(1, 450), (2, 100), (2, 100)])

    facts.refresh_facts(warehouse, warehouse.read("venta"), STAMP)
    apply_log(warehouse, log_df, AUGUST)
    assert_rows(read_fact_prices(warehouse), [(1, 7), (2, 100), (2, 100)])


def test_late_records_are_applied_unless_superseded_by_higher_sequence(
    spark, warehouse
):
    records = [
        {"secuencia": 5, "idventa": 1, "operacion": "D"},
        {"secuencia": 4, "idventa": 1, "fecha_hora": AUGUST},
    ]
    apply_log(warehouse, table(spark, "bitacora", records), AUGUST)
    late_record = {"secuencia": 3, "idventa": 2, "precio": Decimal(7)}
    apply_log(warehouse, table(spark, "bitacora", [*records, late_record]), SEPTEMBER)
    assert_rows(read_fact_prices(warehouse), [(2, 7)])


def test_write_is_rolled_back_when_audit_write_fails(warehouse, monkeypatch):
    original_append = Transaction.append

    def fail_on_audit(transaction, name, *args, **kwargs):
        if name == CHANGE_AUDIT:
            raise OSError("the disk is full")
        return original_append(transaction, name, *args, **kwargs)

    monkeypatch.setattr(Transaction, "append", fail_on_audit)
    with pytest.raises(OSError):
        set_price(warehouse, 1, 450)
    assert_rows(read_fact_prices(warehouse), [(1, 100), (2, 100), (2, 100)])


def test_imputed_and_quarantined_rows_need_no_correction_after_catalogue_change(
    spark, warehouse
):
    rows = [
        {"idventa": 1},
        {"idventa": 1},
        {"idventa": 2},
        {"idventa": 3, "precio": " "},
        {},
    ]
    rows += [
        {"idventa": 4, "precio": "0", "cantidad": ""},
        {"idventa": 5, "precio": "n/a"},
    ]
    snapshot_df = table(
        spark, "venta_novedades", [*rows, {"idventa": 6, "idcliente": 9}]
    )
    load_sales(
        warehouse, snapshot_df, "monday", table(spark, "cliente", [{"idcliente": 1}])
    )
    facts.append_facts(warehouse, STAMP)
    seed_warehouse(warehouse, producto=[{"idproducto": 10, "precio": Decimal(130)}])
    assert_rows(apply_corrections(warehouse, snapshot_df, STAMP, max_share=0), [])
    stored_dfs = warehouse.read("venta"), warehouse.read("venta_huerfana")
    assert_rows(find_days_to_reload(snapshot_df, *stored_dfs), [])

    modified_df = snapshot_df.withColumn(
        "cantidad", expr("IF(idventa = 3, '8', cantidad)")
    )
    assert_rows(find_days_to_reload(modified_df, *stored_dfs), [(DAY, 0, 1, "reload")])
    apply_corrections(warehouse, modified_df, STAMP, max_share=0)
    assert_rows(
        warehouse.read(FACTS).where("idventa = 3")["precio", "cantidad"], [(100, 8)]
    )


def test_empty_snapshot_is_rejected_regardless_of_max_share(spark, warehouse):
    with pytest.raises(CountMismatchError):
        apply_corrections(
            warehouse, table(spark, "venta_novedades", []), STAMP, max_share=1
        )
    assert warehouse.row_count(FACTS) == 3
