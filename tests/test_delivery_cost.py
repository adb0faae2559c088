"""Check that a small batch's shuffle and write volumes do not grow with 10x the historical data."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from loadbay.concurrency import run_concurrently
from loadbay.plans.changes import apply_log
from loadbay.plans.daily import backfill
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.activity import DailyCountsJob, SessionsJob
from loadbay.streaming.loads import CustomersJob, SalesJob
from tests.builders import seed_warehouse, table

ROWS_PER_FILE = 1000
SALES = [
    {"idventa": 100},
    {"idventa": 101, "idcliente": 100},
    {"idventa": 10**9, "idcliente": 7},
]
CUSTOMERS = [{"id": 100, "telefono": "2"}, {"id": 10**9}]
START = datetime(2020, 7, 1)


def history(spark, table_name, n_files, *key_columns):
    """Generate default rows with keys 0, 100, 200, ..., spaced so that no two share a bitmap."""
    (default_row,) = table(spark, table_name, [{}]).collect()
    columns = [
        (col("id") * 100 if field.name in key_columns else lit(value)).cast(
            field.dataType
        )
        for field, value in zip(table(spark, table_name, []).schema, default_row)
    ]
    ids_df = spark.range(n_files * ROWS_PER_FILE, numPartitions=n_files)
    return ids_df.select(*columns).toDF(*default_row.asDict())


def populate_warehouse(warehouse, n_files):
    key_by_table = {"venta": "idventa", "fact_venta": "idventa", "cliente": "idcliente"}
    with seed_warehouse(
        warehouse, producto=[], aux_localidad=[{}]
    ).transaction() as transaction:
        for name, key in key_by_table.items():
            transaction.replace(name, history(warehouse.spark, name, n_files, key))
    return warehouse


def sales_stream(spark, warehouse, n_files):
    job = SalesJob(populate_warehouse(warehouse, n_files), "unused")
    return lambda: job.process(table(spark, "venta_novedades", SALES), 0)


def customer_stream(spark, warehouse, n_files):
    job = CustomersJob(populate_warehouse(warehouse, n_files), "unused")
    return lambda: job.process(table(spark, "cliente_novedades", CUSTOMERS), 0)


def missed_day(spark, warehouse, n_files):
    feeds = table(spark, "cliente_novedades", CUSTOMERS), table(
        spark, "venta_novedades", SALES
    )
    populate_warehouse(warehouse, n_files)
    return lambda: backfill(warehouse, *feeds)


def daily_counts(spark, warehouse, n_files):
    job = DailyCountsJob(warehouse, "unused")

    def to_bitmap_rows(sales_df):
        return sales_df.selectExpr(
            "fecha", "idventa >> 6 AS word", "1L AS bit", "fecha_archivo"
        )

    job.process(
        to_bitmap_rows(history(spark, "venta_novedades", n_files, "idventa")), 0
    )
    return lambda: job.process(
        to_bitmap_rows(table(spark, "venta_novedades", SALES)), 1
    )


def sessions(spark, warehouse, n_files):
    def make_log_batch(sequence):
        event_time = START + timedelta(minutes=-sequence)
        return table(
            spark, "bitacora", [{"secuencia": sequence, "fecha_hora": event_time}]
        )

    job = SessionsJob(warehouse, "unused")
    time_offset = make_dt_interval(hours=col("secuencia"))
    history_df = history(spark, "bitacora", n_files, "secuencia")
    job.process(
        history_df.withColumn("fecha_hora", col("fecha_hora") - time_offset / 100), 0
    )
    job.process(make_log_batch(-1), 1)
    return lambda: job.process(make_log_batch(-2), 2)


def change_log(spark, warehouse, n_files):
    log_df = history(spark, "bitacora", n_files, "secuencia", "idventa")
    apply_log(populate_warehouse(warehouse, n_files), log_df, START + timedelta(days=1))
    extended_log_df = log_df.union(
        table(spark, "bitacora", [{"secuencia": 10**9, "idventa": 7}])
    )
    return lambda: apply_log(warehouse, extended_log_df, START + timedelta(days=2))


@pytest.fixture
def small_and_large(spark, event_log, settings, tmp_path):
    """Return a function that collects a scenario's metrics with one and ten files of history."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure(scenario, n_files):
        run_batch = scenario(
            spark, Warehouse(spark, str(tmp_path / str(n_files))), n_files
        )
        with event_log.watch() as metrics:
            run_batch()
        return metrics

    return lambda scenario: run_concurrently(
        spark, lambda: measure(scenario, 1), lambda: measure(scenario, 10)
    )


@pytest.mark.parametrize(
    "scenario", [sales_stream, customer_stream, missed_day, daily_counts, sessions]
)
def test_batch_cost_does_not_grow_with_history(small_and_large, scenario):
    small, large = small_and_large(scenario)
    assert 0 < large.shuffled <= small.shuffled + 100
    assert 0 < large.written <= small.written


def test_apply_log_writes_only_new_records(small_and_large):
    small, large = small_and_large(change_log)
    assert 0 < large.written == small.written < 100
