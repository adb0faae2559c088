"""Estimate a customer's locality from coordinates when the locality name is unresolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median

from loadbay.operators.matching import match_nearest_site
from loadbay.plans.localities import UNRESOLVED
from loadbay.sources.warehouse import Warehouse

TOWN_CENTRES = "modelo_localidad"
COORDINATE_COLUMNS = ("latitud", "longitud")
# Round coordinates to about 100 metres to limit the distinct values that a median has to count.
DECIMALS = 3


def filter_with_coordinates(customers: DataFrame) -> DataFrame:
    """Return customers whose latitude and longitude are both non-null and non-zero."""
    return customers.where("latitud != 0 AND longitud != 0")


def train(warehouse: Warehouse, customers: DataFrame) -> None:
    """Store each locality's centre as its median customer position, which is robust to outliers."""
    by_locality = (
        filter_with_coordinates(customers)
        .where(col("idlocalidad") != UNRESOLVED)
        .groupBy("idlocalidad")
    )
    medians = [
        median(F.round(axis, DECIMALS).cast("double")).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]
    with warehouse.transaction() as transaction:
        transaction.replace(TOWN_CENTRES, by_locality.agg(*medians))


def estimate_localities(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add ``idlocalidad_estimada``, the locality with the nearest stored centre."""
    centres = warehouse.read(TOWN_CENTRES)
    return match_nearest_site(
        customers, centres, COORDINATE_COLUMNS, "idlocalidad", "idlocalidad_estimada"
    )
