"""The single write path for stored facts, which ensures that every job is audited.

Inserted rows are recorded in the insert audit and the row count log; updated and deleted rows are
recorded in the change audit. The audit entries, monthly summary and facts are committed in one
transaction, as with a database trigger. ``origen`` identifies the job that wrote an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from loadbay.concurrency import run_concurrently
from loadbay.operators.audit import Stamp
from loadbay.operators.changelog import DELETE, UPDATE
from loadbay.operators.counts import count_rows_per_table, require_equal_counts
from loadbay.operators.ordering import number_rows
from loadbay.plans.summaries import adjust_monthly_summary
from loadbay.schemas import SALES_FACTS
from loadbay.sources.partitions import cluster_by_day
from loadbay.sources.warehouse import TableFiles, Transaction

FACTS = "fact_venta"
INSERT_AUDIT = "fact_venta_auditoria"
CHANGE_AUDIT = "fact_venta_cambios"
COUNT_LOG = "fact_venta_registros"

# Values of ``origen``. A replay only rebuilds audit entries from the log; it never modifies facts.
REFRESH = "refresh"
APPEND = "append"
RELOAD = "reload"
MANUAL = "manual"
REPRICE = "reprice"
CORRECTION = "correction"
LOG = "log"
REPLAY = "replay"

# Columns audited for an inserted row, and for the before image of a changed row.
AUDITED_ON_INSERT = [
    "fecha",
    "fecha_entrega",
    "idcanal",
    "idcliente",
    "idempleado",
    "idproducto",
]
AUDITED_ON_UPDATE = ["fecha", "idcliente", "idproducto", "precio", "cantidad"]
AUDIT_STAMP_COLUMNS = ["usuario", "fechamodificacion"]


def with_audit_columns(df: DataFrame, stamp: Stamp) -> DataFrame:
    """Add the user and modification timestamp, using the audit tables' column names."""
    return stamp.on(df, *AUDIT_STAMP_COLUMNS)


def build_fact_struct(**overrides: Column) -> Column:
    """Build a struct of the fact columns, casting any overrides to the fact schema's types."""
    typed = {
        name: value.cast(SALES_FACTS[name]).alias(name)
        for name, value in overrides.items()
    }
    return struct(*[typed.get(name, name) for name in SALES_FACTS])


def build_insert_audit_entries(inserts: DataFrame, origin: str) -> DataFrame:
    """Build insert audit entries from facts that have audit columns."""
    return inserts.select(
        *AUDITED_ON_INSERT, *AUDIT_STAMP_COLUMNS, lit(origin).alias("origen")
    )


def build_change_audit_entries(changes: DataFrame, origin: str) -> DataFrame:
    """Build change audit entries from rows with ``old`` and ``new`` structs and audit columns."""
    return changes.select(
        _get_log_position(changes),
        when(isnull("new"), DELETE).otherwise(UPDATE).alias("operacion"),
        *[f"old.{name}" for name in ["idventa", *AUDITED_ON_UPDATE]],
        col("new.precio").alias("precio_nuevo"),
        *AUDIT_STAMP_COLUMNS,
        lit(origin).alias("origen"),
    )


def insert_facts(
    transaction: Transaction, origin: str, df: DataFrame, stamp: Stamp
) -> None:
    """Append materialized rows to the fact table without a shuffle."""
    new_facts = df.select(*SALES_FACTS)
    spark = transaction.spark
    numbered = with_audit_columns(
        spark.range(1, new_facts.count() + 1).toDF("n"), stamp
    )
    entries = build_insert_audit_entries(with_audit_columns(new_facts, stamp), origin)
    facts, insert_audit, count_log, _ = run_concurrently(
        spark,
        lambda: transaction.append(FACTS, new_facts),
        lambda: transaction.append(INSERT_AUDIT, entries),
        lambda: _log_row_counts(transaction, numbered),
        lambda: adjust_monthly_summary(transaction, new_facts.limit(0), new_facts),
    )
    counts = count_rows_per_table(
        facts=facts, insert_audit=insert_audit, count_log=count_log
    )
    require_equal_counts(**counts.first().asDict())


def rewrite_facts(
    transaction: Transaction,
    origin: str,
    files: TableFiles,
    unchanged: DataFrame,
    changes: DataFrame,
    inserts: DataFrame | None = None,
) -> DataFrame:
    """Rewrite the given fact table files and return the new change audit entries.

    Args:
        unchanged: Rows in the files to carry over unmodified.
        changes: The remaining rows, with the before image in ``old`` and the after image in ``new``
            (null for a delete). Like ``inserts``, it must have audit columns and derive from
            materialized rows, and may include a log sequence number in ``secuencia``.
        inserts: Additional facts to insert.
    """
    upserts = changes.where("new IS NOT NULL").select("new.*")
    if inserts is not None:
        upserts = upserts.unionByName(inserts.select(*SALES_FACTS))
    output = unchanged.unionByName(cluster_by_day(upserts))
    written, entries, n_inserted, _ = run_concurrently(
        transaction.spark,
        lambda: transaction.append(FACTS, output, instead_of=files.paths),
        lambda: transaction.append(
            CHANGE_AUDIT, build_change_audit_entries(changes, origin)
        ),
        lambda: 0 if inserts is None else _log_inserts(transaction, origin, inserts),
        lambda: adjust_monthly_summary(transaction, changes.select("old.*"), upserts),
    )
    deletes = entries.where(col("operacion") == DELETE)
    counts = count_rows_per_table(
        before=files.rows, after=written, deleted=deletes
    ).first()
    require_equal_counts(
        rows_gained=counts.after - counts.before,
        gain_by_the_audits=n_inserted - counts.deleted,
    )
    return entries


def _get_log_position(df: DataFrame) -> Column:
    position = col("secuencia") if "secuencia" in df.columns else lit(None)
    return position.cast("bigint").alias("secuencia")


def _log_inserts(transaction: Transaction, origin: str, inserts: DataFrame) -> int:
    """Write the insert audit and row count log, and return the number of inserts.

    The input must have audit columns. Row counts are ordered by log position, if present.
    """
    audit_metadata = inserts.select(_get_log_position(inserts), *AUDIT_STAMP_COLUMNS)
    n_audited, _ = run_concurrently(
        transaction.spark,
        lambda: transaction.append(
            INSERT_AUDIT, build_insert_audit_entries(inserts, origin)
        ).count(),
        lambda: _log_row_counts(
            transaction, number_rows(audit_metadata, ["secuencia"], "n")
        ),
    )
    return n_audited


def _log_row_counts(transaction: Transaction, numbered: DataFrame) -> DataFrame:
    """Log the fact table's row count after each insert, counting inserts before any deletes.

    The input must have audit columns and a 1-based row number ``n``.
    """
    initial_count = transaction.warehouse.row_count(FACTS)
    last_id = transaction.warehouse.highest(COUNT_LOG, "id_registro", default=0)
    entries = numbered.select(
        (col("n") + last_id).alias("id_registro"),
        (col("n") + initial_count).alias("cantidadregistros"),
        _get_log_position(numbered),
        "usuario",
        col("fechamodificacion").alias("fecha_hora"),
    )
    return transaction.append(COUNT_LOG, entries)
