"""Customer load: upsert a cleaned snapshot into the master and archive the replaced versions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from loadbay.concurrency import run_concurrently
from loadbay.operators.audit import Stamp
from loadbay.operators.counts import (
    count_rows_per_table,
    require_equal_counts,
    require_full_snapshot,
)
from loadbay.operators.membership import KeySet, mark_present
from loadbay.operators.merge import (
    ACTION,
    INSERTED,
    UNCHANGED,
    UPDATED,
    apply_upsert,
    classify_changes,
    diff_snapshots,
    update_where,
    when_different,
    when_newer,
)
from loadbay.plans.cleaning import clean_customers, impute_coordinates
from loadbay.plans.localities import LOCALITIES, PLACE, SPELLINGS, UNRESOLVED
from loadbay.schemas import CUSTOMER_FEED, CUSTOMERS
from loadbay.sources.delimited import LINE
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import require_columns
from loadbay.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

MASTER = "cliente"
REPLACED = "cliente_modificado"
WITHOUT_ID = "cliente_sin_id"
WITHOUT_TOWN = "cliente_sin_localidad"
SNAPSHOT = "cliente_instantanea"

# Columns that a load compares and updates: all except the key and the creation audit columns.
TRACKED = {
    name: dtype
    for name, dtype in CUSTOMERS.items()
    if name not in ("idcliente", "fecha_alta", "usuario_alta")
}
# The value of ``marca_baja`` for a customer whose account is closed.
CLOSED_FLAG = 1


@dataclass(frozen=True)
class MergeRules:
    """Options for merging a feed into the master. The defaults match the daily load.

    Attributes:
        by_date: Update a customer when the modification date is newer, regardless of the values.
        null_safe: Count a change to or from null as a difference.
        insert_new: Insert customers that are not in the master.
        fill_coordinates: Impute missing coordinates from the customer's locality.
    """

    by_date: bool = False
    null_safe: bool = False
    insert_new: bool = True
    fill_coordinates: bool = False

    def verdict(self) -> Column:
        """Return the expression that determines whether an existing customer is updated."""
        if self.by_date:
            return when_newer("fecha_ultima_modificacion")
        return when_different(TRACKED, self.null_safe)


@dataclass(frozen=True)
class MergeCounts:
    """Counts of customers that a merge inserted, updated, or could not match to a locality."""

    inserted: int
    updated: int
    without_town: int


DAILY_RULES = MergeRules()


def require_customer_feed(feed: DataFrame) -> None:
    """Raise unless the DataFrame has the required customer feed columns."""
    require_columns(feed, {LINE: "bigint", **CUSTOMER_FEED}, "customer feed")


def get_known_customer_ids(master: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ``idcliente`` values the master will hold after the load, not deduplicated."""
    return master.select("idcliente").union(feed.select("id"))


def merge_customers(
    transaction: Transaction,
    feed: DataFrame,
    rules: MergeRules = DAILY_RULES,
    whole_snapshot: bool = True,
) -> MergeCounts:
    """Upsert the feed into the master, with an ``_action`` column, and record invalid rows.

    Rows without an id are quarantined. Customers with an unresolved locality are loaded and also
    reported. The previous version of each changed customer is archived, and the transaction fails
    if the archived and updated row counts differ.

    A full snapshot overwrites the master. An incremental feed is compared only with the customers
    it contains, and rewrites only the files with a changed customer.
    """
    require_customer_feed(feed)
    warehouse = transaction.warehouse
    master = warehouse.read(MASTER, CUSTOMERS)
    is_incremental = not whole_snapshot and warehouse.has(MASTER)
    if is_incremental:
        master = KeySet(feed.selectExpr("id AS idcliente"), "idcliente").narrow(master)
    null_id_rows = feed.where("id IS NULL").select(LINE, *CUSTOMER_FEED)
    changes, _ = run_concurrently(
        transaction.spark,
        lambda: materialize(
            _find_changes_and_exceptions(transaction, master, feed, rules)
        ),
        lambda: transaction.append(WITHOUT_ID, null_id_rows),
    )
    write_table = transaction.replace
    if is_incremental:
        updates = changes.where(~col(ACTION).isin(INSERTED, UNCHANGED))
        affected = warehouse.files_holding(MASTER, KeySet(updates, "idcliente").select)
        master, write_table = affected.rows, partial(
            transaction.append, instead_of=affected.paths
        )
    write_metrics = Observation()
    next_master = apply_upsert(master, changes, "idcliente", TRACKED).observe(
        write_metrics,
        count("*").alias("all"),
        *[
            count_if(col(ACTION) == action).alias(action)
            for action in (INSERTED, UPDATED)
        ],
    )
    old_rows = changes.where(col(ACTION) == UPDATED).select("old.*")
    unresolved = (
        changes.where(_has_unresolved_locality())
        .select("new.*")
        .select("idcliente", *PLACE)
    )
    _, n_before, n_changed, n_unresolved = run_concurrently(
        transaction.spark,
        lambda: write_table(MASTER, next_master),
        master.count,
        lambda: transaction.append(REPLACED, old_rows).count(),
        lambda: transaction.append(WITHOUT_TOWN, unresolved).count(),
    )
    counts = write_metrics.get
    require_equal_counts(found_changed=n_changed, updated=counts[UPDATED])
    require_equal_counts(
        old_and_inserted=n_before + counts[INSERTED], next_master=counts["all"]
    )
    if n_unresolved:
        log.info(
            "%d customers are of no known town; see %s", n_unresolved, WITHOUT_TOWN
        )
    return MergeCounts(counts[INSERTED], counts[UPDATED], n_unresolved)


def load_customers(
    warehouse: Warehouse,
    feed: DataFrame,
    batch_id: str,
    rules: MergeRules = DAILY_RULES,
) -> DataFrame:
    """Merge a feed into the master once per ``batch_id``; return it with each row's ``accion``."""
    label = f"customers/{batch_id}"
    warehouse.once(label, merge_customers, feed, rules)
    return warehouse.written(MASTER, label).withColumnRenamed(ACTION, "accion")


def close_missing_customers(
    warehouse: Warehouse, snapshot: DataFrame, stamp: Stamp, max_share: float
) -> DataFrame:
    """Soft-delete active customers that are missing from a full snapshot, and return them.

    Loads never delete rows, so this is how source deletes propagate to the master. A snapshot that
    is empty, or would close more than ``max_share`` of the master, is rejected as truncated.
    """
    require_customer_feed(snapshot)
    updates = {
        "marca_baja": lit(CLOSED_FLAG),
        "fecha_ultima_modificacion": lit(stamp.at.date()),
        "usuario_ultima_modificacion": lit(stamp.user),
    }
    is_active = ~col("marca_baja").eqNullSafe(CLOSED_FLAG)
    with warehouse.transaction() as transaction:
        snapshot_ids = snapshot.select(col("id").alias("idcliente"))
        master = (
            mark_present(warehouse.read(MASTER), "idcliente", _listed=snapshot_ids)
            .withColumn("_closes", is_active & ~col("_listed"))
            .drop("_listed")
        )
        next_master, old_rows = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(
                MASTER, update_where(master, col("_closes"), updates)
            ),
            lambda: transaction.append(
                REPLACED, master.where("_closes").drop("_closes")
            ),
        )
        n_closed, n_total = count_rows_per_table(
            closed=old_rows, master=next_master
        ).first()
        require_full_snapshot(snapshot, n_closed, n_total, max_share)
    return next_master.where("_closes").drop("_closes")


def compare_with_last_snapshot(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Diff the cleaned feed against the stored snapshot, and save it for the next comparison."""
    with warehouse.transaction() as transaction:
        previous = warehouse.read(SNAPSHOT, CUSTOMERS)
        cleaned = clean_customers(feed, warehouse.read(SPELLINGS))
        current = transaction.replace(SNAPSHOT, cleaned.select(*CUSTOMERS))
    return diff_snapshots(previous, current, "idcliente")


def _find_changes_and_exceptions(
    transaction: Transaction, master: DataFrame, feed: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return customers with changes or an unresolved locality: a small part of a daily snapshot."""
    cleaned = clean_customers(feed, transaction.read(SPELLINGS))
    if rules.fill_coordinates:
        cleaned = impute_coordinates(cleaned, transaction.read(LOCALITIES))
    classified = classify_changes(master, cleaned, "idcliente", rules.verdict())
    action = col(ACTION)
    if not rules.insert_new:
        classified = classified.where(action != INSERTED)
    return classified.where((action != UNCHANGED) | _has_unresolved_locality())


def _has_unresolved_locality() -> Column:
    return col("new.idlocalidad") == UNRESOLVED
