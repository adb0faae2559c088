"""Snapshot reconciliation: the updates, deletes and late sales that incremental loads miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from loadbay.functions.logic import all_of
from loadbay.functions.numbers import total
from loadbay.operators.audit import Stamp
from loadbay.operators.capture import (
    find_unmatched_versions,
    diff_versions,
    get_watermark,
)
from loadbay.operators.counts import (
    count_both_sides,
    count_rows_per_table,
    require_full_snapshot,
)
from loadbay.operators.joins import latest_per_key
from loadbay.operators.membership import KeySet, filter_new_rows
from loadbay.operators.skew import salted_lookup
from loadbay.plans.fact_writes import (
    CORRECTION,
    FACTS,
    with_audit_columns,
    build_fact_struct,
    rewrite_facts,
)
from loadbay.plans.sales import (
    employee_key,
    parse_measures,
    repair_measures,
    require_sales_feed,
    filter_new_sales,
)
from loadbay.schemas import SALES_FEED
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

MEASURES = ("precio", "cantidad")

_VALUES = [name for name in SALES_FEED if name != "idventa"]


def to_loaded_values(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Convert feed rows to the values a load would store; unparseable measures become null."""
    return repair_measures(feed, products).withColumn("idempleado", employee_key())


def to_source_values(feed: DataFrame) -> DataFrame:
    """Parse feed rows without imputing measures, and add a ``readable`` flag.

    Blank or unparseable measures and zero prices become null. Values imputed by an earlier load
    came from that day's catalogue, so a later catalogue change must not count as a source update.
    """
    return parse_measures(feed).withColumns(
        {
            "idempleado": employee_key(),
            "precio": nullifzero("precio"),
            "cantidad": when(~col("quantity_missing"), col("cantidad")),
            "readable": isnull("raw"),
        }
    )


def diff_sales(feed: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the sales inserted, updated or deleted at the source since they were loaded."""
    return diff_versions(sales, to_loaded_values(feed, products), "idventa", _VALUES)


def find_days_to_reload(
    feed: DataFrame, sales: DataFrame, quarantined: DataFrame | None = None
) -> DataFrame:
    """Return the days that are out of sync with the snapshot, and the ``action`` each needs.

    ``sales_missing`` counts parseable sales that are neither stored nor ``quarantined``; these need
    an 'append'. ``rows_stale`` counts stored rows that match no version of their sale in the
    snapshot; these need a 'reload'. Duplicates do not affect the result, and rows without an id
    cannot be compared. The result is therefore empty right after loading an unmodified snapshot.
    """
    target = sales.withColumn("readable", lit(True))
    unmatched = find_unmatched_versions(
        target, to_source_values(feed), "idventa", [*_VALUES, "readable"]
    )
    non_measures = struct(*[name for name in SALES_FEED if name not in MEASURES])
    unmatched = materialize(unmatched).withColumn("others", non_measures)
    target_only = unmatched.where("n_right = 0")
    source_only = unmatched.where("n_left = 0")
    for non_null in (["precio"], ["cantidad"], []):
        incomplete = source_only.where(
            all_of(isnotnull(name) == (name in non_null) for name in MEASURES)
        )
        target_only = target_only.join(incomplete, ["others", *non_null], "left_anti")
    known_ids = (
        sales.select("idventa")
        if quarantined is None
        else sales[["idventa"]].union(quarantined[["idventa"]])
    )
    missing = filter_new_rows(
        source_only.where("readable")["fecha", "idventa"].distinct(),
        known_ids,
        "idventa",
    )
    return (
        missing.unionByName(target_only["fecha", "n_left"], allowMissingColumns=True)
        .groupBy("fecha")
        .agg(
            count("idventa").alias("sales_missing"), total("n_left").alias("rows_stale")
        )
        .withColumn("action", when(col("rows_stale") > 0, "reload").otherwise("append"))
    )


def find_late_sales(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Return unloaded sales dated on or before the watermark, which date-based extracts miss."""
    up_to_watermark = _filter_up_to_watermark(feed, sales).where("idventa IS NOT NULL")
    return (
        filter_new_sales(up_to_watermark, sales)
        .groupBy("idventa")
        .agg(
            F.min("fecha").alias("fecha"),
            F.min("fecha_archivo").alias("fecha_archivo"),
            F.max("days_behind").alias("days_behind"),
            count("*").alias("n_copies"),
        )
    )


def compute_lookback_tradeoff(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare late sales recovered with rows reread for each lookback window of ``days`` days.

    The unpartitioned running totals process at most one row per calendar day.
    """
    lookback = _filter_up_to_watermark(feed, sales).withColumn(
        "days", col("days_behind") + 1
    )
    late_sales = filter_new_sales(lookback.where("idventa IS NOT NULL"), sales)
    min_lookback = late_sales.groupBy("idventa").agg(F.min("days").alias("days"))
    running_window = Window.orderBy("days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_recovered = F.sum("n_left").over(running_window)
    return count_both_sides(min_lookback, lookback, ["days"]).select(
        "days",
        n_recovered.alias("sales_caught"),
        (F.sum("n_left").over(full_window) - n_recovered).alias("sales_still_missed"),
        F.sum("n_right").over(running_window).alias("rows_read_again"),
    )


def apply_corrections(
    warehouse: Warehouse, snapshot: DataFrame, stamp: Stamp, max_share: float
) -> DataFrame:
    """Apply a full snapshot's updates and deletes to the fact table; return the audit entries.

    Each stored row that differs from its sale's latest parseable version is updated to match,
    keeping any measure that version omits. Sales missing from the snapshot are deleted, and new
    sales are left to the regular load. A snapshot that is empty, or would delete more than
    ``max_share`` of the fact rows, is rejected as truncated.
    """
    require_sales_feed(snapshot)
    with warehouse.transaction() as transaction:
        facts = warehouse.read(FACTS)
        changed = materialize(_find_corrections(facts, to_source_values(snapshot)))
        counts = count_rows_per_table(
            missing=changed.where("new IS NULL"), stored=facts
        ).first()
        require_full_snapshot(snapshot, counts.missing, counts.stored, max_share)
        sale_keys = KeySet(changed.select("old.idventa"), "idventa")
        affected = warehouse.files_holding(FACTS, sale_keys.select)
        # A sale with several stored rows may have some that need no correction.
        matched = sale_keys.select(affected.rows).withColumn("old", build_fact_struct())
        up_to_date = salted_lookup(
            matched, changed.select("old").distinct(), "old", "left_anti"
        )
        unchanged = sale_keys.reject(affected.rows).union(up_to_date.drop("old"))
        return rewrite_facts(
            transaction,
            CORRECTION,
            affected,
            unchanged,
            with_audit_columns(changed, stamp),
        )


def _filter_up_to_watermark(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Return feed rows dated on or before the watermark (last loaded day), with ``days_behind``."""
    watermark = lit(get_watermark(sales, "fecha")).cast("date")
    up_to_watermark = feed.where(col("fecha") <= watermark)
    return up_to_watermark.withColumn("days_behind", datediff(watermark, "fecha"))


def _find_corrections(facts: DataFrame, source: DataFrame) -> DataFrame:
    """Return changed fact rows as ``old`` and ``new`` structs; ``new`` is null for a delete.

    Ties within one delivery are broken by the greatest value, so row order does not matter.
    """

    def fill_missing_measures(row: Column) -> Column:
        for name in MEASURES:
            row = row.withField(name, coalesce(f"sent.{name}", f"old.{name}"))
        return row

    versions = source.where("idventa IS NOT NULL").select(
        "idventa", "readable", "fecha_archivo", build_fact_struct().alias("sent")
    )
    latest = latest_per_key(versions, "idventa", ["readable", "fecha_archivo", "sent"])
    target = facts.where("idventa IS NOT NULL").select(
        "idventa", build_fact_struct().alias("old")
    )
    return (
        salted_lookup(target, latest, "idventa")
        .withColumn("new", fill_missing_measures(col("sent")))
        .where("sent IS NULL OR (readable AND new != old)")
        .select("old", "new")
    )
