"""Clean, compare and load customers and their localities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit

from loadbay.functions.dates import register_tenure_months
from loadbay.operators.merge import get_changed_values
from loadbay.plans import cleaning, customers, localities
from loadbay.plans.customers import MergeRules
from loadbay.queries.trial import (
    BATCH_ID,
    CUSTOMER_LOAD_TABLES,
    MAX_MISSING_SHARE,
    STAMP,
    create_sandbox_warehouse,
)
from loadbay.schemas import CUSTOMERS
from loadbay.sources.tables import read_table, read_tables


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed record for each customer, cleaned and conformed to the master schema.

    Fills blank names and addresses with 'Sin Dato', resolves the locality id (0 if unmatched),
    derives the age band, and corrects swapped or positive coordinates.
    """
    return cleaning.clean_customers(
        *_read_feed_and_locality_lookup(spark, data_dir)
    ).select(*CUSTOMERS)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed and return the resulting master table.

    ``accion`` holds each row's merge action. Differences only in case, accents, trailing spaces or
    nulls are ignored. Updates preserve the creation audit columns, and no rows are deleted.
    """
    return _run_customer_merge(spark, data_dir, MergeRules())


def load_customers_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers using null-safe comparison and return the master table.

    The default load skips customers whose only change is to or from null, such as a first phone number.
    """
    return _run_customer_merge(spark, data_dir, MergeRules(null_safe=True))


def update_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update changed customers without inserting new ones and return the master table.

    Use this for sources that may update customers but not create them.
    """
    return _run_customer_merge(spark, data_dir, MergeRules(insert_new=False))


def upsert_customers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers, updating only on a later modification date, and return the master table.

    Older versions are marked 'stale' and ignored, so a late-arriving file cannot undo newer changes.
    """
    return _run_customer_merge(spark, data_dir, MergeRules(by_date=True))


def close_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete customers that are missing from the full snapshot and return them.

    They remain in the master table because sales still reference them.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, "cliente")
    snapshot = _read_customer_feed(spark, data_dir)
    return customers.close_missing_customers(
        warehouse, snapshot, STAMP, MAX_MISSING_SHARE
    )


def changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each changed field, and whether a load would detect it.

    This is a dry run: nothing is written.
    """
    master = read_table(spark, data_dir, "cliente")
    cleaned = clean_customers(spark, data_dir)
    return get_changed_values(master, cleaned, "idcliente", customers.TRACKED)


def snapshot_diff_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers inserted, updated or deleted between the master and the current snapshot.

    Unlike a load, this compares values exactly and lists the changed columns. The current snapshot
    is saved as the baseline for the next comparison.
    """
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "aux_localidad", **{customers.SNAPSHOT: "cliente"}
    )
    return customers.compare_with_last_snapshot(
        warehouse, _read_customer_feed(spark, data_dir)
    )


def unmatched_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose province and locality have no match in the lookup table.

    A load assigns these customers locality id 0 instead of failing, so they need manual review.
    """
    unmatched = localities.find_unmatched_rows(
        *_read_feed_and_locality_lookup(spark, data_dir)
    )
    return unmatched.select("linea", "id", "provincia", "localidad")


def register_new_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unmatched localities to the lookup tables and return them.

    Each gets the next available id, so that every customer resolves to a locality.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, "aux_localidad", "localidad")
    return localities.register_localities(
        warehouse, _read_customer_feed(spark, data_dir)
    )


def suggest_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched locality to the closest known one within an edit distance of 2.

    A locality with no suggestion is probably new and can be registered.
    """
    return localities.suggest_localities(
        *_read_feed_and_locality_lookup(spark, data_dir)
    )


def accept_locality_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspellings to their suggested localities in the lookup table and return the new rows."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "aux_localidad")
    return localities.accept_suggestions(
        warehouse, _read_customer_feed(spark, data_dir)
    )


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer coordinates, imputing missing values from the locality's centroid."""
    imputed = cleaning.impute_coordinates(
        *read_tables(spark, data_dir, "cliente", "localidad")
    )
    return imputed.select("idcliente", "idlocalidad", "latitud", "longitud", "imputed")


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster of likely duplicate records.

    Clusters are the connected components of records that share a phone number, or both name and
    address. The cluster id is its lowest customer id.
    """
    return cleaning.find_duplicate_clusters(read_table(spark, data_dir, "cliente"))


def customer_tenure_months(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2021, 2, 28)
) -> DataFrame:
    """Compute each customer's full months since signup using the ``tenure_months`` SQL function."""
    register_tenure_months(spark)
    months = call_function("tenure_months", "fecha_alta", lit(as_of_date)).alias(
        "meses"
    )
    return read_table(spark, data_dir, "cliente").select(
        "idcliente", "fecha_alta", months
    )


def _run_customer_merge(
    spark: SparkSession, data_dir: str, rules: MergeRules
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, *CUSTOMER_LOAD_TABLES)
    return customers.load_customers(
        warehouse, _read_customer_feed(spark, data_dir), BATCH_ID, rules
    )


def _read_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cliente_novedades")


def _read_feed_and_locality_lookup(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "cliente_novedades", "aux_localidad")
