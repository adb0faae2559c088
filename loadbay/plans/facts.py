"""Full, incremental and date-based fact table loads, and audited updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadbay.concurrency import run_concurrently
from loadbay.errors import LoadError
from loadbay.functions.dates import in_year
from loadbay.functions.logic import all_of
from loadbay.functions.numbers import composite_key
from loadbay.operators.audit import Stamp
from loadbay.operators.capture import extract_after, extract_between
from loadbay.operators.changelog import DELETE
from loadbay.operators.counts import count_rows_per_table, require_equal_counts
from loadbay.operators.joins import lookup
from loadbay.operators.membership import KeySet
from loadbay.plans import fact_writes
from loadbay.plans.fact_writes import (
    CHANGE_AUDIT,
    FACTS,
    INSERT_AUDIT,
    with_audit_columns,
    build_fact_struct,
    rewrite_facts,
)
from loadbay.plans.sales import PRICE_OUTLIER, SALES_TABLE, get_list_prices
from loadbay.plans.sequences import register_keys
from loadbay.plans.summaries import MONTHLY_SUMMARY, build_monthly_summary
from loadbay.schemas import SALES_FACTS
from loadbay.sources.partitions import cluster_by_day
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import small_table
from loadbay.sources.warehouse import Transaction, Warehouse

DATED_FACTS = "fact_inicial"
DATED_FACT_MEMBERS = "fact_inicial_claves"
# Checkpoint: the number of sales writes processed, and of deletes logged before the last refresh.
PROGRESS = "fact_venta_avance"
# Track applied transaction log records. A refresh reverts their changes, so it truncates both.
CUTOFFS = "fact_venta_cortes"
APPLIED_RECORDS = "fact_venta_bitacora"

# Composite keys of the dated fact table, and the id columns that each combines with the date.
DATED_IDS = ["idsucursal", "idproducto"]
DATED_KEYS = {
    "idproductofecha": ["idproducto"],
    "idsucursalfecha": ["idsucursal"],
    "idproductosucursalfecha": DATED_IDS,
}
# Exceeds the number of days in the years 1 to 9999.
DAYS_PER_MEMBER = 10_000_000


def refresh_facts(
    warehouse: Warehouse, sales: DataFrame, stamp: Stamp, year: int | None = None
) -> None:
    """Overwrite the fact table and its insert audit with all sales, or with one year's sales.

    Sales are already clustered by day at load time, so they are copied without a shuffle.
    """
    if year is not None:
        sales = sales.where(in_year(col("fecha"), year))
    entries = fact_writes.build_insert_audit_entries(
        with_audit_columns(sales, stamp), fact_writes.REFRESH
    )
    sales_writes = len(warehouse.history(SALES_TABLE))
    with warehouse.transaction() as transaction:
        facts, audit, _ = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(FACTS, sales.select(*SALES_FACTS)),
            lambda: transaction.replace(INSERT_AUDIT, entries),
            lambda: _record_progress(
                transaction, sales_writes, _count_logged_deletes(warehouse)
            ),
        )
        require_equal_counts(
            **count_rows_per_table(facts=facts, audit=audit).first().asDict()
        )
        for table in filter(warehouse.has, [CUTOFFS, APPLIED_RECORDS]):
            transaction.replace(table, warehouse.read(table).limit(0))
        if warehouse.has(MONTHLY_SUMMARY):
            build_monthly_summary(transaction, facts)


def append_facts(warehouse: Warehouse, stamp: Stamp) -> None:
    """Incrementally load the sales added since the last refresh or append into the fact table.

    Only files from the new loads are read. Rows are not matched by id or date, so late-arriving
    sales, duplicates and sales with a null id are each loaded exactly once.
    """
    with warehouse.transaction() as transaction:
        if not warehouse.has(PROGRESS):
            raise LoadError(f"refresh {FACTS} once before appending to it")
        processed_writes, earlier_deletes = warehouse.read(PROGRESS).first()
        sales_writes = len(warehouse.history(SALES_TABLE))
        if sales_writes > processed_writes:
            new_sales = warehouse.gained(SALES_TABLE, since=processed_writes)
            run_concurrently(
                warehouse.spark,
                lambda: fact_writes.insert_facts(
                    transaction, fact_writes.APPEND, new_sales, stamp
                ),
                lambda: _record_progress(transaction, sales_writes, earlier_deletes),
            )


def reconcile_with_audit(warehouse: Warehouse) -> DataFrame:
    """Compare the fact row count with the inserts and deletes audited since the last refresh.

    The counts reconcile unless a write has bypassed the audit tables.
    """
    n_deleted = _count_logged_deletes(warehouse) - warehouse.highest(
        PROGRESS, "earlier_deletes", default=0
    )
    counts = count_rows_per_table(
        fact_rows=warehouse.read(FACTS),
        inserts_audited=warehouse.read(INSERT_AUDIT, SALES_FACTS),
    )
    return counts.selectExpr(
        "*",
        f"{n_deleted}L AS deletes_audited",
        "fact_rows = inserts_audited - deletes_audited AS agrees",
    )


def update_facts(
    warehouse: Warehouse,
    condition: Column,
    assignments: Mapping[str, Column],
    stamp: Stamp,
) -> int:
    """Update matching facts and audit their old values, including for no-op updates.

    Only files that contain a match are rewritten. Returns the number of rows matched.
    """
    row_images = build_fact_struct().alias("old"), build_fact_struct(
        **assignments
    ).alias("new")
    with warehouse.transaction() as transaction:
        affected_files = warehouse.files_holding(
            FACTS, lambda facts: facts.where(condition)
        )
        changes = with_audit_columns(
            affected_files.rows.where(condition).select(*row_images), stamp
        )
        unchanged = affected_files.rows.where(~condition.eqNullSafe(True))
        rewrite_facts(
            transaction, fact_writes.MANUAL, affected_files, unchanged, changes
        )
    return affected_files.n_matches


def reprice_outliers(
    warehouse: Warehouse, exceptions: DataFrame, products: DataFrame, stamp: Stamp
) -> DataFrame:
    """Set every sale logged as a price outlier to its list price; return the new audit entries."""
    prices = get_list_prices(products, "list_price")
    has_list_price = isnotnull("list_price")
    row_images = build_fact_struct().alias("old"), build_fact_struct(
        precio=col("list_price")
    ).alias("new")
    with warehouse.transaction() as transaction:
        outlier_keys = KeySet(
            exceptions.where(col("motivo") == PRICE_OUTLIER), "idventa"
        )

        def get_priced_outliers(facts: DataFrame) -> DataFrame:
            return lookup(outlier_keys.select(facts), prices, "idproducto")

        affected_files = warehouse.files_holding(
            FACTS, lambda facts: get_priced_outliers(facts).where(has_list_price)
        )
        outliers = materialize(get_priced_outliers(affected_files.rows))
        unchanged = outlier_keys.reject(affected_files.rows).union(
            outliers.where(~has_list_price).drop("list_price")
        )
        changes = with_audit_columns(
            outliers.where(has_list_price).select(*row_images), stamp
        )
        entries = rewrite_facts(
            transaction, fact_writes.REPRICE, affected_files, unchanged, changes
        )
        require_equal_counts(matched=affected_files.n_matches, audited=entries.count())
    return entries


def reload_dates(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    start: date,
    end: date,
    stamp: Stamp,
) -> None:
    """Overwrite an inclusive ``fecha`` range of a table with the source rows in that range.

    Days with no source rows end up empty, and files outside the range are not rewritten.
    For the sales fact table, old rows are audited as deletes and new rows as inserts.
    """
    in_range = col("fecha").between(start, end)
    years = range(start.year, end.year + 1)
    extracted = extract_between(source, "fecha", start, end)
    with warehouse.transaction() as transaction:
        affected_files = warehouse.files_holding(
            table, lambda df: df.where(in_range), years
        )
        unchanged = affected_files.rows.where(~in_range | isnull("fecha"))
        if table == FACTS:
            row_images = build_fact_struct().alias("old"), when(
                lit(False), build_fact_struct()
            ).alias("new")
            deletes = with_audit_columns(
                affected_files.rows.where(in_range).select(*row_images), stamp
            )
            inserts = with_audit_columns(extracted, stamp)
            rewrite_facts(
                transaction,
                fact_writes.RELOAD,
                affected_files,
                unchanged,
                deletes,
                inserts,
            )
        else:
            output = unchanged.unionByName(cluster_by_day(extracted))
            transaction.append(table, output, instead_of=affected_files.paths)


def load_dated_facts(
    warehouse: Warehouse, sales: DataFrame, calendar: DataFrame, run_id: int
) -> None:
    """Append sales after the ``fact_inicial`` watermark, skipping dates missing from the calendar.

    Two 64-bit ids and a date do not fit in one key, and hashes can collide. Instead, each product,
    branch and product-branch pair gets a small surrogate key that is stable across runs and is
    combined with the date.
    """
    with warehouse.transaction() as transaction:
        watermark = warehouse.highest(DATED_FACTS, "fecha")
        new_sales = extract_after(sales, "fecha", watermark).select("fecha", *DATED_IDS)
        if watermark is not None and new_sales.isEmpty():
            return
        members = (
            new_sales.select(*DATED_IDS)
            .distinct()
            .select(
                explode(array(*map(_build_member_struct, DATED_KEYS.values()))).alias(
                    "member"
                )
            )
            .distinct()
        )
        codes = register_keys(
            transaction, DATED_FACT_MEMBERS, members, "member", "code"
        )
        facts = lookup(new_sales, calendar, "fecha", "inner")
        for key, ids in DATED_KEYS.items():
            facts = lookup(
                facts, _get_member_codes(codes, ids).withColumnRenamed("code", key), ids
            )
        day_offset = expr("datediff(fecha, DATE '0001-01-01')")
        keys = [
            composite_key(col(key), day_offset, DAYS_PER_MEMBER).alias(key)
            for key in DATED_KEYS
        ]
        output = facts.select(
            "idfecha", *new_sales.columns, *keys, lit(run_id).alias("carga")
        )
        transaction.append(DATED_FACTS, output)


def _record_progress(
    transaction: Transaction, sales_writes: int, earlier_deletes: int
) -> None:
    progress = {"sales_writes": sales_writes, "earlier_deletes": earlier_deletes}
    transaction.replace(PROGRESS, small_table(transaction.spark, [progress]))


def _count_logged_deletes(warehouse: Warehouse) -> int:
    """Count all deletes in the change audit, excluding replayed entries."""
    if not warehouse.has(CHANGE_AUDIT):
        return 0
    is_delete = (col("operacion") == DELETE) & (col("origen") != fact_writes.REPLAY)
    return warehouse.read(CHANGE_AUDIT).where(is_delete).count()


def _build_member_struct(ids: Sequence[str]) -> Column:
    """Build a struct for a product, branch or product-branch pair, with any unused id null."""
    return struct(
        *[when(lit(name in ids), col(name)).alias(name) for name in DATED_IDS]
    )


def _get_member_codes(codes: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return the codes of members whose non-null id fields are exactly ``ids``."""
    has_exact_ids = all_of(
        isnotnull(f"member.{name}") == (name in ids) for name in DATED_IDS
    )
    return codes.where(has_exact_ids).select(
        *[f"member.{name}" for name in ids], "code"
    )
