"""Validate incoming feeds against the data already loaded in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from loadbay.concurrency import run_concurrently
from loadbay.functions.parsing import parse_decimal, parse_decimal_comma, parse_integer
from loadbay.functions.text import strip_carriage_returns
from loadbay.models.screens import LearnedScreens, learn_screens, run_screens
from loadbay.operators.counts import union_all
from loadbay.plans.cleaning import age_band
from loadbay.plans.customers import MASTER
from loadbay.plans.localities import SPELLINGS, resolve_localities
from loadbay.plans.quality import delivery_days
from loadbay.plans.sales import SALES_TABLE, employee_key
from loadbay.schemas import COORDINATE, CUSTOMERS, MONEY, SALES_FEED
from loadbay.sources.warehouse import Transaction, Warehouse

MEASURES = ("precio", "cantidad", "dias_entrega", "latitud", "longitud")


def validate_feeds(
    warehouse: Warehouse, sales_feed: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Learn and store quality screens from loaded sales and customers, then run them on both feeds.

    Every column that a feed populates is checked. Feed values are parsed but not repaired, so an
    unparseable number or an unknown locality shows up as a null.
    """
    sales = sales_feed.withColumns(
        {
            "idempleado": employee_key(),
            "precio": parse_decimal(trim("precio"), MONEY),
            "cantidad": parse_integer(trim(strip_carriage_returns("cantidad")), "int"),
        }
    )
    customers = resolve_localities(
        customer_feed, warehouse.read(SPELLINGS)
    ).withColumns(
        {
            "idcliente": col("id"),
            "rango_etario": age_band(col("edad")),
            "latitud": parse_decimal_comma("y", COORDINATE),
            "longitud": parse_decimal_comma("x", COORDINATE),
        }
    )
    sales_columns = [*SALES_FEED, delivery_days().alias("dias_entrega")]
    with warehouse.transaction() as transaction:
        results = run_concurrently(
            warehouse.spark,
            lambda: _screened(transaction, SALES_TABLE, sales, sales_columns),
            lambda: _screened(transaction, MASTER, customers, list(CUSTOMERS)),
        )
    return union_all(results)


def _screened(
    transaction: Transaction, table: str, feed: DataFrame, columns: list
) -> DataFrame:
    screens = learn_screens(
        transaction.warehouse.read(table).select(*columns), MEASURES
    )
    stored_screens = LearnedScreens(
        transaction.replace(f"{table}_reglas", screens.rules),
        transaction.replace(f"{table}_permitidos", screens.allowed),
    )
    results = run_screens(feed.select(*columns), stored_screens)
    return results.select(lit(f"{table}_novedades").alias("table_name"), "*")
