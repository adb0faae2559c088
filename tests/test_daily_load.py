"""Tests for daily load failure handling: crashes, invalid feeds and unknown customers."""

from datetime import timedelta

import pytest

from loadbay.errors import (
    MissingDeliveryError,
    OrphanSalesError,
    SchemaMismatchError,
    UnfinishedBatchError,
)
from loadbay.plans.customers import load_customers
from loadbay.plans.daily import DailyLoad, backfill, read_run_log
from loadbay.plans.repairs import release_quarantined_orphans, deduplicate_sales
from loadbay.plans.sales import load_sales
from loadbay.sources.files import Files
from loadbay.sources.warehouse import Transaction, Warehouse
from tests.builders import DAY, STAMP, seed_warehouse, table
from tests.compare import assert_rows, collect_sorted_rows

NEXT_DAY = DAY + timedelta(days=1)
CUSTOMERS = [{"id": 1, "telefono": "2"}, {"id": 2}]
SALES = [
    {"idventa": 1},
    {"idventa": 2, "idcliente": 2, "cantidad": ""},
    {"idventa": None, "idcliente": None},
    {"idventa": 3, "idcliente": 3, "precio": "-1"},
    {"idventa": 4, "precio": "n/a"},
]
FIRST_RUN = (DAY, 1, 1, 1, 1, 1, 2, 2)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def warehouse(warehouse):
    seed_warehouse(warehouse, cliente=[{"idcliente": 1}], aux_localidad=[{}])
    return seed_warehouse(warehouse, venta=[{"idventa": 1}], producto=[])


@pytest.fixture
def feeds(spark):
    return table(spark, "cliente_novedades", CUSTOMERS), table(
        spark, "venta_novedades", SALES
    )


@pytest.fixture
def crash_before(monkeypatch):
    """Return a function that makes a step crash once, between writing its files and committing."""
    original_create_text = Files.create_text
    crash_labels = set()

    def commit_or_crash(fs, path, entry):
        for label in [label for label in crash_labels if label in entry]:
            crash_labels.remove(label)
            raise SimulatedCrash(label)
        original_create_text(fs, path, entry)

    monkeypatch.setattr(Files, "create_text", commit_or_crash)
    return crash_labels.add


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_load_writes_exactly_once_despite_crash_in_each_step(
    warehouse, feeds, crash_before
):
    for step, n_customers in [("prepared", 1), ("finished", 2)]:
        crash_before(f"daily/{step}/{DAY}")
        with pytest.raises(SimulatedCrash):
            DailyLoad(reopen_warehouse(warehouse), DAY).run(*feeds)
        reopened = reopen_warehouse(warehouse)
        assert (reopened.row_count("cliente"), reopened.row_count("venta")) == (
            n_customers,
            1,
        )
    with pytest.raises(UnfinishedBatchError):
        DailyLoad(reopen_warehouse(warehouse), NEXT_DAY).run(*feeds)

    empty_feeds = [feed_df.limit(0) for feed_df in feeds]
    DailyLoad(reopen_warehouse(warehouse), DAY).run(*empty_feeds)
    load = DailyLoad(reopen_warehouse(warehouse), DAY)
    load.run(*feeds)
    expected_ids = {
        "venta": [1, 2, None],
        "aux_venta": [2, 3],
        "venta_huerfana": [3],
        "venta_malformada": [4],
    }
    for name, ids in expected_ids.items():
        assert_rows(load.warehouse.read(name).select("idventa"), zip(ids))
    assert_rows(read_run_log(load.warehouse), [FIRST_RUN])


def test_schema_mismatch_aborts_load_before_any_write(warehouse, feeds, tmp_path):
    customers_df, sales_df = feeds
    paths_before = set(tmp_path.rglob("*"))
    wrong_type_df = sales_df.withColumn("fecha", sales_df.fecha.cast("string"))
    for invalid_feeds in [
        (customers_df.drop("edad"), sales_df),
        (customers_df, wrong_type_df),
    ]:
        with pytest.raises(SchemaMismatchError):
            DailyLoad(warehouse, DAY).run(*invalid_feeds)
    assert set(tmp_path.rglob("*")) == paths_before


def test_fail_on_orphans_aborts_without_committing(warehouse, feeds):
    with pytest.raises(OrphanSalesError):
        DailyLoad(warehouse, DAY, fail_on_orphans=True).run(*feeds)
    assert warehouse.labels() == []
    assert (warehouse.row_count("cliente"), warehouse.row_count("venta")) == (1, 1)


def test_backfill_resumes_after_crash_and_orphans_can_be_released(
    spark, warehouse, crash_before
):
    next_day_sales = [
        {"idventa": 2},
        {"idventa": 3, "idcliente": 3, "precio": "-1"},
        {"idventa": 4},
    ]
    all_sales = SALES + [{**sale, "fecha_archivo": NEXT_DAY} for sale in next_day_sales]
    feeds = table(spark, "cliente_novedades", CUSTOMERS), table(
        spark, "venta_novedades", all_sales
    )
    crash_before(f"daily/finished/{DAY}")
    with pytest.raises(SimulatedCrash):
        backfill(reopen_warehouse(warehouse), *feeds)
    backfill(warehouse, *feeds)
    assert_rows(read_run_log(warehouse), [FIRST_RUN, (NEXT_DAY, 0, 0, 1, 0, 1, 1, 1)])

    load_customers(warehouse, table(spark, "cliente_novedades", [{"id": 3}]), "late")
    assert_rows(release_quarantined_orphans(warehouse)["idventa", "outlier"], [(3, 0)])
    assert_rows(warehouse.read("venta").select("idventa"), zip([None, 1, 2, 3, 4]))
    assert warehouse.row_count("venta_huerfana") == 0


def test_releasing_orphans_matches_loading_customers_first(spark, tmp_path):
    def sale(sale_id, customer_id, quantity="1"):
        return {"idventa": sale_id, "idcliente": customer_id, "cantidad": quantity}

    batches = {
        "monday": [
            *[sale(None, 2)] * 3,
            *[sale(5, 2)] * 2,
            sale(6, 2),
            sale(7, 1),
            sale(7, 2),
        ],
        "tuesday": [
            sale(None, 2),
            sale(6, 2, "9"),
            sale(8, 2),
            sale(8, 3),
            sale(9, 404),
        ],
        "wednesday": [sale(8, 3, "9"), sale(9, 3)],
    }
    results = []
    for customer_snapshots in ([[1, 2, 3]], [[1], [1, 2], [1, 2, 3]]):
        warehouse = seed_warehouse(
            Warehouse(spark, str(tmp_path / str(len(customer_snapshots)))), producto=[]
        )
        for customer_ids in customer_snapshots:
            seed_warehouse(
                warehouse, cliente=[{"idcliente": key} for key in customer_ids]
            )
            for batch_id, rows in batches.items():
                feed_df = table(spark, "venta_novedades", rows)
                load_sales(warehouse, feed_df, batch_id, warehouse.read("cliente"))
            release_quarantined_orphans(warehouse)
        results.append(collect_sorted_rows(warehouse.read("venta")))
    assert results[0] == results[1] and len(results[0]) == 12


def test_load_does_not_start_without_input_files(warehouse, tmp_path):
    with pytest.raises(MissingDeliveryError):
        DailyLoad(warehouse, DAY).run_from_files(str(tmp_path / "nowhere"))
    assert not DailyLoad(warehouse, DAY).is_started()


def test_report_detects_rows_lost_during_batch(warehouse, feeds):
    load = DailyLoad(warehouse, DAY)
    load.prepare(*feeds)
    warehouse.once(
        "mishap", Transaction.replace, "venta", warehouse.read("venta").limit(0)
    )
    load.finish()
    assert_rows(load.report().where("tabla = 'venta'"), [("venta", 1, 2, 0, 2)])


def test_quality_checks_log_raw_failures_once_and_later_jobs_preserve_audit_keys(
    spark, warehouse
):
    customers_df = table(
        spark, "cliente_novedades", [{"id": 1, "localidad": "Nueva"}, {"id": 2}]
    )
    sales_df = table(
        spark, "venta_novedades", [*SALES, SALES[1], {"idventa": 1, "idcanal": 9}]
    )
    seed_warehouse(warehouse, localidad=[{"idlocalidad": 5}])
    for _ in range(2):
        DailyLoad(warehouse, DAY, register_towns=True, screen_sales=True).run(
            customers_df, sales_df
        )
    assert_rows(warehouse.read("cliente")["idcliente", "idlocalidad"], [(1, 6), (2, 5)])
    failures = [
        (None, "idcliente_null"),
        (None, "idventa_null"),
        *[(2, "cantidad_pattern")] * 2,
    ]
    failures += [(3, "precio_pattern"), (4, "precio_pattern")]
    events_df = warehouse.read("eventos_error")["error_id", "idventa", "screen"]
    assert_rows(
        events_df,
        [(error_id, *event) for error_id, event in enumerate(failures, start=1)],
    )

    load_sales(
        warehouse, table(spark, "venta_novedades", [{"idventa": 9}]), "unscreened"
    )
    deduplicate_sales(warehouse, STAMP)
    audited_df = warehouse.read("venta").join(
        warehouse.read("dim_auditoria"), "audit_key", "left"
    )
    assert_rows(
        audited_df["idventa", "failed_screens"],
        [
            (1, None),
            (2, "cantidad_pattern"),
            (None, "idcliente_null,idventa_null"),
            (9, None),
        ],
    )
