"""Tests for jobs that modify fact and log tables: write scope and behaviour on reruns."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, length, lit

from loadbay.errors import CountMismatchError, LoadError
from loadbay.plans import changes, facts, quality, repairs, summaries, trails
from loadbay.plans.corrections import apply_corrections
from loadbay.plans.fact_writes import CHANGE_AUDIT, FACTS
from loadbay.plans.localities import register_localities
from tests.builders import DAY, STAMP, seed_warehouse, table
from tests.compare import assert_rows, collect_sorted_rows

OLD_DAY = date(2019, 3, 1)
SALES = [
    {"idventa": 1, "fecha": OLD_DAY},
    {"idventa": 2},
    {"idventa": 3},
    {"idventa": None},
]


@pytest.fixture
def with_facts(spark, warehouse):
    """Yield a warehouse with fact, audit and summary tables; check they reconcile on teardown."""
    facts.refresh_facts(warehouse, table(spark, "venta", SALES).coalesce(1), STAMP)
    warehouse.once("summary", summaries.build_monthly_summary, warehouse.read(FACTS))
    yield warehouse
    assert facts.reconcile_with_audit(warehouse).first().agrees
    incremental_summary = collect_sorted_rows(warehouse.read(summaries.MONTHLY_SUMMARY))
    warehouse.once("rebuild", summaries.build_monthly_summary, warehouse.read(FACTS))
    assert_rows(warehouse.read(summaries.MONTHLY_SUMMARY), incremental_summary)


def list_2019_partition_files(warehouse):
    return {uri for uri in warehouse.read(FACTS).inputFiles() if "anio=2019" in uri}


def test_refresh_overwrites_existing_facts_and_audit(spark, with_facts):
    facts.refresh_facts(with_facts, table(spark, "venta", SALES), STAMP, year=2019)
    assert_rows(with_facts.read(FACTS).select("idventa"), [(1,)])
    audit_df = with_facts.read(facts.INSERT_AUDIT)[
        "fecha", "usuario", "fechamodificacion"
    ]
    assert_rows(audit_df, [(OLD_DAY, STAMP.user, STAMP.at)])


def test_each_update_logs_old_values_and_rewrites_only_affected_files(with_facts):
    files_before = list_2019_partition_files(with_facts)
    for sale_id, n_matches in [(2, 1), (2, 1), (99, 0)]:
        update_args = col("idventa") == sale_id, {"precio": lit(450)}
        assert facts.update_facts(with_facts, *update_args, STAMP) == n_matches
    assert_rows(with_facts.read(CHANGE_AUDIT).select("precio"), [(100,), (450,)])
    prices_df = with_facts.read(FACTS)["idventa", "precio"]
    assert_rows(prices_df, [(1, 100), (2, 450), (3, 100), (None, 100)])
    assert files_before and list_2019_partition_files(with_facts) == files_before


def test_repricing_updates_only_logged_price_outliers(spark, with_facts):
    exception_rows = [{"idventa": 2, "motivo": 3}] * 2 + [
        {"idventa": 3, "motivo": 2},
        {"motivo": 3},
    ]
    products_df = table(spark, "producto", [{"idproducto": 10, "precio": Decimal(8)}])
    facts.reprice_outliers(
        with_facts, table(spark, "aux_venta", exception_rows), products_df, STAMP
    )
    prices_df = with_facts.read(FACTS)["idventa", "precio"]
    assert_rows(prices_df, [(1, 100), (2, 8), (3, 100), (None, 100)])


def test_date_range_reload_is_idempotent(spark, with_facts):
    files_before = list_2019_partition_files(with_facts)
    source_df = table(spark, FACTS, [{"idventa": 7}, {"idventa": 8, "fecha": OLD_DAY}])
    for _ in range(2):
        facts.reload_dates(with_facts, FACTS, source_df, date(2020, 12, 1), DAY, STAMP)
    assert_rows(with_facts.read(FACTS).select("idventa"), [(1,), (7,)])
    assert list_2019_partition_files(with_facts) == files_before


def test_change_log_is_applied_exactly_once_to_facts_and_summary(spark, with_facts):
    records = [
        {"secuencia": 2, "idventa": 1, "cantidad": 5},
        {
            "secuencia": 1,
            "idventa": 1,
            "operacion": "D",
            "fecha_hora": datetime(2020, 7, 9),
        },
        {
            "secuencia": 3,
            "idventa": 2,
            "operacion": "D",
            "fecha_hora": datetime(2020, 8, 1),
        },
    ]
    log_df = table(spark, "bitacora", records)
    for month, totals in [(8, (4, 8, 800)), (9, (3, 7, 700)), (9, (3, 7, 700))]:
        changes.apply_log(with_facts, log_df, datetime(2020, month, 1))
        assert_rows(with_facts.read(summaries.MONTHLY_SUMMARY), [(DAY, 10, *totals)])
    assert_rows(
        with_facts.read(FACTS)["idventa", "cantidad"], [(1, 5), (3, 1), (None, 1)]
    )
    with pytest.raises(LoadError, match="2020-09-01"):
        changes.apply_log(with_facts, log_df, datetime(2020, 8, 1))


def test_corrections_reconcile_facts_with_snapshot(spark, with_facts):
    feed_rows = [
        {"idventa": 2, "cantidad": "9", "fecha_archivo": OLD_DAY},
        {"idventa": 2, "cantidad": "4"},
        {"idventa": 3, "cantidad": "unreadable"},
        {"idventa": 5},
    ]
    warehouse = seed_warehouse(with_facts, producto=[])
    snapshot_df = table(spark, "venta_novedades", feed_rows)
    with pytest.raises(CountMismatchError):
        apply_corrections(warehouse, snapshot_df, STAMP, max_share=0.1)
    audit_df = apply_corrections(warehouse, snapshot_df, STAMP, max_share=0.5)
    assert_rows(
        audit_df["idventa", "operacion", "cantidad"], [(1, "D", 1), (2, "U", 1)]
    )
    assert_rows(
        warehouse.read(FACTS)["idventa", "cantidad"], [(2, 4), (3, 1), (None, 1)]
    )
    assert_rows(apply_corrections(warehouse, snapshot_df, STAMP, max_share=0), [])


def test_deduplication_removes_only_identical_sales_with_non_null_id(warehouse):
    candidate_rows = [
        {"idventa": 1},
        {"idventa": 1, "outlier": 0},
        {"idventa": 1, "cantidad": 2},
        {},
        {},
    ]
    seed_warehouse(warehouse, venta=[*candidate_rows, {"idventa": 2}])
    assert_rows(
        repairs.deduplicate_sales(warehouse, STAMP)["idventa", "n_extra"], [(1, 1)]
    )
    assert_rows(
        warehouse.read("venta")["idventa", "cantidad", "outlier"],
        [(1, 1, 0), (1, 2, 1), (None, 1, 1), (None, 1, 1), (2, 1, 1)],
    )


def test_restore_outlier_flags_leaves_other_sales_unchanged(warehouse):
    exception_rows = [
        {"idventa": 1, "motivo": 1},
        {"idventa": 2, "motivo": 2},
        {"motivo": 3},
    ]
    repairs.restore_outlier_flags(
        seed_warehouse(warehouse, venta=SALES, aux_venta=exception_rows)
    )
    assert_rows(
        warehouse.read("venta")["idventa", "outlier"],
        [(1, 1), (2, 0), (3, 1), (None, 1)],
    )


def test_count_log_appends_incrementally_and_overwrites_daily_rollup(spark, warehouse):
    inserts_df = table(
        spark, "bitacora", [{"secuencia": n, "operacion": "I"} for n in (4, 9, 9, 30)]
    )
    for log_df in (inserts_df.where("secuencia < 10"), inserts_df):
        trails.log_running_counts(warehouse, log_df, starting_size=5)
        trails.roll_up_count_log(warehouse)
    counts_df = warehouse.read(trails.COUNT_LOG)[
        "id_registro", "cantidadregistros", "secuencia"
    ]
    assert_rows(counts_df, [(1, 6, 4), (2, 7, 9), (3, 8, 30)])
    assert_rows(warehouse.read(trails.DAILY_COUNTS), [(date(2020, 7, 1), 3, 1, 6, 8)])


def test_before_image_logging_is_idempotent(spark, warehouse):
    log_df = table(spark, "bitacora", [{"secuencia": 1, "idventa": 2}])
    for n_entries in (1, 0):
        added_df = trails.log_before_images(
            warehouse, table(spark, FACTS, SALES), log_df
        )
        assert added_df.count() == n_entries


def test_size_log_ids_are_sequential_across_runs(warehouse):
    seed_warehouse(warehouse, venta=SALES, producto=[])
    for table_names in (["venta", "producto"], ["venta"]):
        trails.log_table_sizes(warehouse, table_names, STAMP)
    assert_rows(
        warehouse.read(trails.SIZE_LOG).drop("fecha_hora"),
        [(1, "venta", 4), (2, "producto", 0), (3, "venta", 4)],
    )


def test_error_ids_are_sequential_across_batches(spark, warehouse):
    feed_df = table(
        spark, "venta_novedades", [{"idventa": 1, "idcanal": 9, "precio": "-1"}]
    )
    for batch_id in ("monday", "monday", "tuesday"):
        quality.record_error_events(warehouse, feed_df, batch_id)
    events_df = warehouse.read(quality.ERROR_EVENTS)["error_id", "bad_value"]
    assert_rows(events_df, [(1, "9"), (2, "-1"), (3, "9"), (4, "-1")])


def test_audited_sales_reference_matching_audit_dimension_row(spark, warehouse):
    rows_by_batch = {
        "morning": [{"idventa": 1}],
        "evening": [{"idventa": 2}, {"idventa": 3, "idcanal": 9}],
    }
    for batch_id in ("morning", "evening", "evening"):
        feed_df = table(spark, "venta_novedades", rows_by_batch[batch_id])
        audit_dim_df = quality.extend_audit_dimension(warehouse, feed_df, batch_id)
    joined_df = warehouse.read(quality.AUDITED_SALES).join(audit_dim_df, "audit_key")
    expected = [(1, "", 2), (2, "", 2), (3, "idcanal_value", 1)]
    assert_rows(joined_df["idventa", "failed_screens", "n_facts"], expected)


def test_oversized_message_is_rejected_without_truncation(spark, warehouse):
    customer_rows = [{"id": 7}, {"id": 8, "nombre_y_apellido": "x" * 40}, {"id": None}]
    inserted_df = table(spark, "cliente_novedades", customer_rows)
    logged_df = trails.log_insert_messages(warehouse, inserted_df, STAMP, "monday")
    assert_rows(
        logged_df["idauditoria", "descripcion"], [(1, "Nueva insersión: 7Ana Paz")]
    )
    rejected_df = warehouse.read(trails.REJECTED_MESSAGES).select(
        "id", length("descripcion")
    )
    assert_rows(rejected_df, [(8, 58), (None, None)])


def test_register_localities_updates_both_lookups_and_is_idempotent(spark, warehouse):
    seed_warehouse(warehouse, aux_localidad=[{}], localidad=[{"idlocalidad": 8}])
    feed_df = table(
        spark, "cliente_novedades", [{}, {"localidad": "Río"}, {"localidad": "RIO "}]
    )
    assert_rows(register_localities(warehouse, feed_df), [(9, "norte", "rio", 2)])
    assert collect_sorted_rows(register_localities(warehouse, feed_df)) == []
    assert_rows(warehouse.read("localidad"), [(8, None, None), (9, None, None)])
