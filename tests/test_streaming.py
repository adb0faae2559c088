"""Tests for streaming jobs with late, duplicate or simultaneous files and replayed batches."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.activity import DailyCountsJob, SessionsJob
from loadbay.streaming.loads import CustomersJob, ExportsJob, SalesJob
from loadbay.streaming.replica import ReplicaJob
from loadbay.streaming.waiting import AwaitCustomersJob
from tests.builders import DAY, seed_warehouse, write_table
from tests.compare import assert_rows, get_physical_plan

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def write_to_inbox(inbox, **tables):
    for name, rows in tables.items():
        write_table(Path(inbox) / name, name, rows)


def run_catch_up_job(job_class, warehouse, inbox):
    """Run a new job instance from persisted state only and return its result."""
    job = job_class(Warehouse(warehouse.spark, warehouse.root), inbox)
    job.catch_up()
    return job.result()


def crash_after_publishing(job_class, warehouse, inbox):
    """Fail the job after a batch is committed to the warehouse but before Spark checkpoints it."""

    class CrashingJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("the process is lost")

    with pytest.raises(StreamingQueryException, match="the process is lost"):
        run_catch_up_job(CrashingJob, warehouse, inbox)


def test_simultaneous_deliveries_load_in_date_order_and_replay_is_idempotent(
    warehouse, inbox
):
    seed_warehouse(warehouse, producto=[])
    next_day_fields = {"fecha_archivo": NEXT_DAY, "cantidad": "2"}
    write_to_inbox(
        inbox,
        venta_novedades=[
            {"idventa": 1, **next_day_fields},
            {"idventa": 2, **next_day_fields},
        ],
    )
    write_to_inbox(
        inbox, venta_novedades=[{"idventa": 1}, {"idventa": 2, "precio": "?"}, {}]
    )
    crash_after_publishing(SalesJob, warehouse, inbox)
    assert_rows(
        run_catch_up_job(SalesJob, warehouse, inbox)[
            "idventa", "cantidad", "fecha_archivo"
        ],
        [(1, 1, DAY), (None, 1, DAY), (2, 2, NEXT_DAY)],
    )


def test_micro_batch_uses_adaptive_execution_for_skew_handling(warehouse, inbox):
    plans = []

    class PlanCapturingJob(SalesJob):
        def process(self, batch_df, batch_id):
            plans.append(get_physical_plan(batch_df.groupBy("idventa").count()))

    write_to_inbox(inbox, venta_novedades=[{"idventa": 1}])
    PlanCapturingJob(warehouse, inbox).catch_up()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_replayed_customer_batch_is_not_applied_twice(warehouse, inbox):
    seed_warehouse(warehouse, cliente=[{"idcliente": 1}], aux_localidad=[{}])
    versions = [
        {"id": 1, "telefono": "2"},
        {"id": 1, "telefono": "3", "fecha_archivo": NEXT_DAY},
    ]
    write_to_inbox(inbox, cliente_novedades=versions)
    crash_after_publishing(CustomersJob, warehouse, inbox)
    assert_rows(
        run_catch_up_job(CustomersJob, warehouse, inbox)["telefono", "n_updates"],
        [("3", 2)],
    )


def test_loads_files_that_arrive_after_their_notification(warehouse, inbox):
    ExportsJob(
        seed_warehouse(warehouse, producto=[], aux_localidad=[]), inbox
    ).announce(DAY)
    with pytest.raises(StreamingQueryException, match="no customer or sales files"):
        run_catch_up_job(ExportsJob, warehouse, inbox)
    (export_dir := Path(inbox) / str(DAY)).mkdir()
    (export_dir / "ventas.csv").write_text(
        "header\n1,2021-01-01,2021-01-02,1,,7,1674,10,99.5,2\n"
    )
    loads_df = run_catch_up_job(ExportsJob, warehouse, inbox)
    assert_rows(loads_df["fecha_archivo", "sales_appended"], [(DAY, 1)])


def test_pending_sales_survive_crash_and_are_released_exactly_once(warehouse, inbox):
    seed_warehouse(warehouse, cliente=[{"idcliente": 1}])
    write_to_inbox(
        inbox, venta_novedades=[{"idventa": n, "idcliente": n} for n in (1, 2, 3)]
    )
    crash_after_publishing(AwaitCustomersJob, warehouse, inbox)
    for day in (NEXT_DAY, NEXT_DAY + timedelta(days=1)):
        write_to_inbox(inbox, cliente_novedades=[{"id": 2, "fecha_archivo": day}])
        assert_rows(
            run_catch_up_job(AwaitCustomersJob, warehouse, inbox),
            [(2, 2, DAY, NEXT_DAY, 1), (3, 3, DAY, None, None)],
        )


def test_late_cdc_record_does_not_revert_update_or_delete(warehouse, inbox):
    def make_cdc_record(sequence, customer_id, operation):
        change = {
            "secuencia": sequence,
            "operacion": operation,
            "telefono": str(sequence),
        }
        return {"tabla": "cliente", "idcliente": customer_id, **change}

    seed_warehouse(warehouse, cliente=[{"idcliente": key} for key in (1, 2, 3)])
    write_to_inbox(
        inbox, bitacora=[make_cdc_record(8, 1, "D"), make_cdc_record(9, 2, "U")]
    )
    crash_after_publishing(ReplicaJob, warehouse, inbox)
    write_to_inbox(
        inbox,
        bitacora=[
            make_cdc_record(1, 1, "I"),
            make_cdc_record(2, 2, "D"),
            make_cdc_record(3, 4, "U"),
        ],
    )
    assert_rows(
        run_catch_up_job(ReplicaJob, warehouse, inbox)[
            "idcliente", "telefono", "last_secuencia"
        ],
        [(2, "9", 9), (3, "1", None), (4, "3", 3)],
    )


def test_sale_resent_years_later_is_deduplicated(warehouse, inbox):
    years_later = date(2025, 1, 1)
    write_to_inbox(inbox, venta_novedades=[{"idventa": 1}, {"idventa": None}])
    crash_after_publishing(DailyCountsJob, warehouse, inbox)
    write_to_inbox(
        inbox,
        venta_novedades=[{"idventa": n, "fecha_archivo": years_later} for n in (1, 2)],
    )
    assert_rows(
        run_catch_up_job(DailyCountsJob, warehouse, inbox), [(DAY, 4, 2, years_later)]
    )


def test_late_record_merges_two_sessions_in_running_job(warehouse, inbox):
    def make_timestamp(minute):
        return datetime(2020, 7, 1) + timedelta(minutes=minute)

    job = SessionsJob(warehouse, inbox)
    query = job.start(every="1 second")
    try:
        for minutes, sessions in [
            ([0, 60, 91], [(0, 0, 1), (60, 60, 1), (91, 91, 1)]),
            ([30, 60], [(0, 60, 3), (91, 91, 1)]),
        ]:
            write_to_inbox(
                inbox,
                bitacora=[
                    {"secuencia": n, "fecha_hora": make_timestamp(n)} for n in minutes
                ],
            )
            query.processAllAvailable()
            expected = [
                (make_timestamp(start), make_timestamp(end), n)
                for start, end, n in sessions
            ]
            assert_rows(job.result()["started", "ended", "n_updates"], expected)
    finally:
        query.stop()
