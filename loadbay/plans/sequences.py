"""Sequential ids and surrogate keys that continue across loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from loadbay.operators.membership import filter_new_rows
from loadbay.operators.ordering import number_rows
from loadbay.operators.surrogates import assign_surrogate_keys
from loadbay.sources.warehouse import Transaction, Warehouse

SALE_KEYS = "venta_claves"


def number_after_max_id(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Assign sequential ids in the given order, starting at the table's maximum id plus one."""
    return number_rows(rows, order, name, warehouse.highest(table, name, default=0) + 1)


def append_numbered(
    transaction: Transaction,
    table: str,
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Append rows with the table's next sequential ids and return the written rows."""
    numbered = number_after_max_id(transaction.warehouse, table, rows, name, order)
    return transaction.append(table, numbered)


def register_keys(
    transaction: Transaction, table: str, members: DataFrame, on: str, name: str
) -> DataFrame:
    """Assign surrogate keys to distinct members missing from a key table; return the full table."""
    existing_keys = transaction.warehouse.read(
        table, {name: "bigint", **dict(members.dtypes)}
    )
    new_keys = append_numbered(
        transaction, table, filter_new_rows(members, existing_keys, on), name, [on]
    )
    return existing_keys.unionByName(new_keys)


def assign_sale_keys(warehouse: Warehouse, sales: DataFrame) -> None:
    """Assign surrogate keys to new sales, ordered by earliest file date and then by id.

    Existing keys never change. ``fecha_archivo`` is optional for rows that did not come from a feed
    file, such as those already loaded.
    """
    if "fecha_archivo" not in sales.columns:
        sales = sales.withColumn("fecha_archivo", lit(None).cast("date"))
    with warehouse.transaction() as transaction:
        existing_keys = warehouse.read(SALE_KEYS, {"idventa": "bigint"})
        next_key = warehouse.highest(SALE_KEYS, "sale_key", default=0) + 1
        new_keys = assign_surrogate_keys(
            sales, existing_keys, "idventa", "fecha_archivo", "sale_key", next_key
        )
        transaction.append(SALE_KEYS, new_keys)
