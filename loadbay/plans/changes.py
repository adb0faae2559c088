"""Change data capture: validate the transaction log, apply it and build version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from loadbay.concurrency import run_concurrently
from loadbay.errors import LoadError
from loadbay.functions.dates import timestamp_ntz_literal
from loadbay.operators import changelog
from loadbay.operators.changelog import ChangeLogLayout
from loadbay.operators.counts import union_all
from loadbay.operators.history import build_version_history
from loadbay.operators.joins import lookup
from loadbay.operators.membership import KeySet, split_snapshot
from loadbay.operators.skew import salted_lookup
from loadbay.plans.customers import MASTER
from loadbay.plans.fact_writes import FACTS, LOG, build_fact_struct, rewrite_facts
from loadbay.plans.facts import APPLIED_RECORDS, CUTOFFS
from loadbay.schemas import LOGGED_CUSTOMER_VALUES, SALES_FACTS
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Transaction, Warehouse

CUSTOMER_HISTORY = "cliente_historial"

_LOG_COLUMNS = {"position": "secuencia", "operation": "operacion", "time": "fecha_hora"}
_AUDIT_COLUMNS = ["usuario", "fecha_hora"]
FACT_LOG = ChangeLogLayout(
    "idventa", [name for name in SALES_FACTS if name != "idventa"], **_LOG_COLUMNS
)
CUSTOMER_LOG = ChangeLogLayout(
    "idcliente", list(LOGGED_CUSTOMER_VALUES), **_LOG_COLUMNS
)
LOGGED_TABLES = {FACTS: FACT_LOG, MASTER: CUSTOMER_LOG}


def get_table_records(change_log: DataFrame, table: str) -> DataFrame:
    """Return one table's change records, excluding those with a null key."""
    return change_log.where(
        (col("tabla") == table) & isnotnull(LOGGED_TABLES[table].key)
    )


def apply_log(warehouse: Warehouse, change_log: DataFrame, cutoff: datetime) -> None:
    """Apply changes before ``cutoff`` to the fact table, and record the cutoff atomically.

    Each record is applied once, and only if no applied record for that sale has a higher position.
    Replaying a log is therefore idempotent and preserves later corrections, while late-arriving
    records are still applied. Raises ``LoadError`` if the cutoff is earlier than the previous one.
    """
    cutoff_ts = timestamp_ntz_literal(cutoff)
    pending = get_table_records(change_log, FACTS).where(col(FACT_LOG.time) < cutoff_ts)
    cutoff_df = warehouse.spark.range(1, numPartitions=1).select(
        cutoff_ts.alias("corte")
    )
    with warehouse.transaction() as transaction:
        last_cutoff = warehouse.highest(CUTOFFS, "corte")
        if last_cutoff and cutoff < last_cutoff:
            raise LoadError(f"the log is already applied up to {last_cutoff}")
        checkpoints = {} if cutoff == last_cutoff else {CUTOFFS: cutoff_df}
        to_apply = pending
        if last_cutoff:
            applied = warehouse.read(APPLIED_RECORDS)
            pending = materialize(
                split_snapshot(pending, applied, FACT_LOG.position)[0]
            )
            if pending.isEmpty():
                transaction.append_each(checkpoints)
                return
            to_apply = materialize(_filter_unsuperseded_records(pending, applied))
        checkpoints[APPLIED_RECORDS] = pending.select("secuencia", "idventa")
        run_concurrently(
            warehouse.spark,
            lambda: _merge(transaction, to_apply),
            lambda: transaction.append_each(checkpoints),
        )


def find_log_conflicts(
    change_log: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return sales and customer change records that conflict with the state they apply to."""
    return union_all(
        changelog.find_conflicts(
            get_table_records(change_log, table), base, LOGGED_TABLES[table]
        ).select(
            "secuencia",
            lit(table).alias("tabla"),
            col(LOGGED_TABLES[table].key).alias("row_key"),
            "operacion",
            col("previous_position").alias("previous_secuencia"),
        )
        for table, base in {FACTS: sales, MASTER: customers}.items()
    )


def build_customer_history(customers: DataFrame, change_log: DataFrame) -> DataFrame:
    """Build each customer's version history from the master and subsequent logged changes."""
    return build_version_history(
        customers, get_table_records(change_log, MASTER), CUSTOMER_LOG
    )


def store_customer_history(
    warehouse: Warehouse, customers: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Rebuild the customer history table and return it."""
    with warehouse.transaction() as transaction:
        return transaction.replace(
            CUSTOMER_HISTORY, build_customer_history(customers, change_log)
        )


def _merge(transaction: Transaction, records: DataFrame) -> None:
    """Merge each sale's net change into the fact table, audited with the record's user and time.

    An after-image updates a sale that has exactly one stored row. Otherwise the sale's rows are
    deleted and the after-image, if any, is inserted. Only files with a changed sale are rewritten.
    """
    net_changes = changelog.get_net_changes(records, FACT_LOG, keep=_AUDIT_COLUMNS)
    sale_keys = KeySet(records, "idventa")
    affected = transaction.warehouse.files_holding(FACTS, sale_keys.select)
    old_rows = sale_keys.select(affected.rows).select(
        "idventa", build_fact_struct().alias("old")
    )
    is_update = ~FACT_LOG.deletes & col("count").eqNullSafe(1)
    actions = materialize(
        lookup(net_changes, old_rows.groupBy("idventa").count(), "idventa").select(
            "idventa",
            when(is_update, build_fact_struct()).alias("new"),
            when(~FACT_LOG.deletes & ~is_update, build_fact_struct()).alias("inserted"),
            "secuencia",
            "usuario",
            col("fecha_hora").alias("fechamodificacion"),
        )
    )
    changed = materialize(
        salted_lookup(old_rows, actions.drop("inserted"), "idventa", "inner")
    )
    inserted = (
        actions.where("inserted IS NOT NULL").drop("idventa").select("*", "inserted.*")
    )
    rewrite_facts(
        transaction, LOG, affected, sale_keys.reject(affected.rows), changed, inserted
    )


def _filter_unsuperseded_records(records: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest new record for each sale, unless a later one was already applied."""
    latest = changelog.get_net_changes(records, FACT_LOG, keep=_AUDIT_COLUMNS)
    relevant_applied = KeySet(records, "idventa").narrow(applied)
    watermarks = relevant_applied.groupBy("idventa").agg(
        F.max("secuencia").alias("reached")
    )
    return lookup(latest, watermarks, "idventa").where(
        "reached IS NULL OR secuencia > reached"
    )
