"""Audit trails: row counts, before images and messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    max_by,
    min_by,
    struct,
    when,
)

from loadbay.concurrency import run_concurrently
from loadbay.functions.dates import timestamp_ntz_literal
from loadbay.operators.audit import Stamp, build_message
from loadbay.operators.changelog import INSERT, UPDATE, get_before_images
from loadbay.operators.membership import filter_new_rows
from loadbay.operators.merge import INSERTED
from loadbay.plans.changes import FACT_LOG, get_table_records
from loadbay.plans.fact_writes import (
    AUDITED_ON_UPDATE,
    CHANGE_AUDIT,
    COUNT_LOG,
    FACTS,
    REPLAY,
    with_audit_columns,
    build_change_audit_entries,
)
from loadbay.plans.sequences import append_numbered, number_after_max_id
from loadbay.sources.tables import small_table
from loadbay.sources.warehouse import Transaction, Warehouse

DAILY_COUNTS = "fact_venta_registros_diarios"
SIZE_LOG = "registros_tablas"
CUSTOMER_INSERTS = "cliente_altas"
MESSAGE_LOG = "cliente_auditoria"
REJECTED_MESSAGES = "cliente_auditoria_rechazos"

# The insert message prefix (spelling matches the existing log) and the log column's maximum length.
INSERT_MESSAGE = "Nueva insersión: "
MAX_MESSAGE_LENGTH = 50


def log_running_counts(
    warehouse: Warehouse, change_log: DataFrame, starting_size: int
) -> DataFrame:
    """Log the fact table's row count after each insert not yet logged and return the new entries.

    Each count is ``starting_size`` plus the entry's sequential id, which avoids a recount per insert.
    """
    inserts = change_log.where((col("tabla") == FACTS) & (col("operacion") == INSERT))
    with warehouse.transaction() as transaction:
        new_inserts = filter_new_rows(
            inserts.select("secuencia", "usuario", "fecha_hora").distinct(),
            warehouse.read(COUNT_LOG, {"secuencia": "bigint"}),
            "secuencia",
        )
        numbered = number_after_max_id(
            warehouse, COUNT_LOG, new_inserts, "id_registro", ["secuencia"]
        )
        row_count = (col("id_registro") + starting_size).alias("cantidadregistros")
        return transaction.append(
            COUNT_LOG, numbered.select("id_registro", row_count, *new_inserts.columns)
        )


def roll_up_count_log(warehouse: Warehouse) -> DataFrame:
    """Aggregate the count log by day, overwrite the daily counts table and return it."""
    with warehouse.transaction() as transaction:
        grouped_by_day = warehouse.read(COUNT_LOG).groupBy(
            col("fecha_hora").cast("date").alias("dia")
        )
        daily_counts = grouped_by_day.agg(
            count("*").alias("n_inserts"),
            count_distinct("usuario").alias("n_users"),
            min_by("cantidadregistros", "id_registro").alias("first_count"),
            max_by("cantidadregistros", "id_registro").alias("last_count"),
        )
        return transaction.replace(DAILY_COUNTS, daily_counts)


def log_table_sizes(
    warehouse: Warehouse, tables: Sequence[str], stamp: Stamp
) -> DataFrame:
    """Append the row counts of the given tables to the size log and return the new entries."""
    spark = warehouse.spark
    with warehouse.transaction() as transaction:
        row_counts = run_concurrently(
            spark, *[partial(warehouse.row_count, table) for table in tables]
        )
        first_id = warehouse.highest(SIZE_LOG, "id_registro", default=0) + 1
        records = [
            {"id_registro": entry_id, "tabla": table, "cantidadregistros": row_count}
            for entry_id, (table, row_count) in enumerate(
                zip(tables, row_counts), first_id
            )
        ]
        entries = small_table(spark, records).select(
            "id_registro",
            "tabla",
            timestamp_ntz_literal(stamp.at).alias("fecha_hora"),
            "cantidadregistros",
        )
        return transaction.append(SIZE_LOG, entries)


def log_before_images(
    warehouse: Warehouse, facts: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Audit the before image of each logged update or delete and return the new entries.

    Applying the change log audits only the latest record per sale. This replays every record against
    ``facts``, the table state before the log, and skips those already in the change audit table.
    """
    before_images = _get_fact_before_images(
        facts, change_log, AUDITED_ON_UPDATE
    ).withColumns(
        {
            "old": col("old").withField("idventa", col("idventa")),
            "new": when(col("operacion") == UPDATE, struct("precio")),
            "fechamodificacion": col("fecha_hora"),
        }
    )
    entries = build_change_audit_entries(before_images, REPLAY)
    with warehouse.transaction() as transaction:
        existing_entries = warehouse.read(CHANGE_AUDIT, dict(entries.dtypes))
        return transaction.append(
            CHANGE_AUDIT, filter_new_rows(entries, existing_entries, "secuencia")
        )


def get_reassignments(facts: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the old and new customer and product ids for each logged update."""
    before_images = _get_fact_before_images(
        facts, change_log, ["idcliente", "idproducto"]
    )
    return before_images.where(col("operacion") == UPDATE).selectExpr(
        "secuencia",
        "idventa",
        "old.*",
        "idcliente AS idcliente1",
        "idproducto AS idproducto1",
        "NOT (old.idcliente <=> idcliente AND old.idproducto <=> idproducto) AS reassigned",
        "usuario",
        "fecha_hora",
    )


def log_inserted_customers(
    warehouse: Warehouse, merged: DataFrame, stamp: Stamp, batch_id: str
) -> DataFrame:
    """Append a numbered audit entry for each customer inserted by a load. Idempotent per batch id.

    The entries preserve the customer's original name even if later loads overwrite it.
    """
    inserted = merged.where(col("accion") == INSERTED)
    entries = with_audit_columns(
        inserted.select("idcliente", "nombre_y_apellido", "fecha_alta"), stamp
    )
    idempotency_key = f"inserted-customers/{batch_id}"
    warehouse.once(
        idempotency_key,
        append_numbered,
        CUSTOMER_INSERTS,
        entries,
        "idauditoria",
        ["idcliente"],
    )
    return warehouse.written(CUSTOMER_INSERTS, idempotency_key)


def log_insert_messages(
    warehouse: Warehouse, inserted: DataFrame, stamp: Stamp, batch_id: str
) -> DataFrame:
    """Log and return a numbered message for each inserted feed row. Idempotent per batch id.

    Rows whose message is null or too long go to the rejected messages table without truncation.
    """
    customer_columns = ["id", "nombre_y_apellido"]
    messages = inserted.select(
        "linea",
        *customer_columns,
        build_message(INSERT_MESSAGE, customer_columns).alias("descripcion"),
    )
    entries = stamp.on(messages, "usuario", "fecha_y_hora")
    is_valid = isnotnull("descripcion") & (length("descripcion") <= MAX_MESSAGE_LENGTH)
    valid_entries = entries.where(is_valid).select(
        "linea", "descripcion", "fecha_y_hora", "usuario"
    )

    def write_messages(transaction: Transaction) -> None:
        run_concurrently(
            transaction.spark,
            lambda: append_numbered(
                transaction, MESSAGE_LOG, valid_entries, "idauditoria", ["linea"]
            ),
            lambda: transaction.append(REJECTED_MESSAGES, entries.where(~is_valid)),
        )

    idempotency_key = f"messages/{batch_id}"
    warehouse.once(idempotency_key, write_messages)
    return warehouse.written(MESSAGE_LOG, idempotency_key)


def _get_fact_before_images(
    facts: DataFrame, change_log: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    records = get_table_records(change_log, FACTS).select(
        "secuencia", "operacion", "usuario", "fecha_hora", "idventa", *value_columns
    )
    return get_before_images(records, facts, replace(FACT_LOG, values=value_columns))
