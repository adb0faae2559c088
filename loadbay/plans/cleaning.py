"""Clean the raw customer feed, conform it to the master schema and detect duplicate customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from loadbay.functions.logic import any_of
from loadbay.functions.numbers import bucketize
from loadbay.functions.parsing import parse_decimal, parse_decimal_comma
from loadbay.functions.text import extract_digits, fill_blank, fold
from loadbay.operators.clusters import connected_components, build_edges_by_shared_value
from loadbay.operators.joins import latest_per_key, lookup
from loadbay.operators.merge import update_where
from loadbay.plans.localities import NO_DATA, PLACE, UNRESOLVED, resolve_localities
from loadbay.schemas import COORDINATE, CUSTOMER_FEED, CUSTOMERS
from loadbay.sources.delimited import FILE, LINE

# Age band labels, keyed by inclusive upper bound.
AGE_BANDS = {
    30: "1_Hasta 30 años",
    40: "2_De 31 a 40 años",
    50: "3_De 41 a 50 años",
    60: "4_De 51 a 60 años",
}
OLDEST_BAND = "5_Desde 60 años"
NO_BAND = "-"

# No customer lives south of this latitude, so a lower value indicates swapped coordinates.
MIN_LATITUDE = -55
MIN_PHONE_DIGITS = 7


def age_band(age: Column) -> Column:
    """Map an age string to its band. Empty or unparseable text counts as 0; null has no band."""
    years = zeroifnull(parse_decimal(trim(age), "double"))
    return when(age.isNull(), NO_BAND).otherwise(
        bucketize(years, AGE_BANDS, OLDEST_BAND)
    )


def repair_coordinates(customers: DataFrame) -> DataFrame:
    """Parse ``y`` and ``x`` into ``latitud`` and ``longitud``, defaulting missing values to 0.

    Swapped coordinates are corrected, then both are forced negative, since all customers live in
    the southern and western hemispheres.
    """
    parsed = customers.withColumns(
        {
            name: zeroifnull(parse_decimal_comma(source, COORDINATE)).cast(COORDINATE)
            for name, source in (("latitud", "y"), ("longitud", "x"))
        }
    )
    latitude = col("latitud")
    longitude = col("longitud")
    swap = {"latitud": longitude, "longitud": latitude}
    return update_where(parsed, latitude < MIN_LATITUDE, swap).withColumns(
        {"latitud": -F.abs(latitude), "longitud": -F.abs(longitude)}
    )


def clean_customers(feed: DataFrame, locality_aliases: DataFrame) -> DataFrame:
    """Return each customer's latest record, cleaned, with the master and raw location columns.

    Records are ordered by source file, if available, and then by line number.
    """
    order_by = [name for name in (FILE, LINE) if name in feed.columns]
    versions = (
        feed.where("id IS NOT NULL").select(*order_by, *CUSTOMER_FEED).drop("col10")
    )
    cleaned_columns = {
        "idcliente": col("id"),
        "nombre_y_apellido": fill_blank(col("nombre_y_apellido"), NO_DATA),
        "domicilio": fill_blank(col("domicilio"), NO_DATA),
        "rango_etario": age_band(col("edad")),
        "idlocalidad": coalesce("idlocalidad", lit(UNRESOLVED)),
    }
    return (
        latest_per_key(versions, "id", order_by)
        .transform(resolve_localities, locality_aliases)
        .transform(repair_coordinates)
        .withColumns(cleaned_columns)
        .select(*CUSTOMERS, *PLACE)
    )


def impute_coordinates(customers: DataFrame, localities: DataFrame) -> DataFrame:
    """Impute zero coordinates from the customer's locality and flag those rows as ``imputed``."""
    centroids = localities.select(
        "idlocalidad", struct("latitud", "longitud").alias("_centre")
    )
    imputed_columns = {
        name: coalesce(when(col(name) == 0, col(f"_centre.{name}")), name)
        for name in ("latitud", "longitud")
    }
    is_imputed = any_of(value != col(name) for name, value in imputed_columns.items())
    joined = lookup(customers, centroids, "idlocalidad")
    return joined.withColumns({**imputed_columns, "imputed": is_imputed}).drop(
        "_centre"
    )


def find_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers that match transitively on phone number, or on both name and address."""
    phone = extract_digits("telefono")
    name = col("name")
    address = col("address")
    placeholders = ("", NO_DATA.lower())
    normalized = customers.select(
        "idcliente",
        when(length(phone) >= MIN_PHONE_DIGITS, phone).alias("phone"),
        fold("nombre_y_apellido").alias("name"),
        fold("domicilio").alias("address"),
    )
    # The length prefix and colon prevent collisions with other name/address keys and with phones.
    name_address = when(
        ~name.isin(*placeholders) & ~address.isin(*placeholders),
        concat_ws(":", length(name), name, address),
    )
    keys = normalized.select(
        "idcliente", explode(array("phone", name_address)).alias("trait")
    )
    edges = build_edges_by_shared_value(keys, "idcliente", "trait")
    clusters = connected_components(edges).withColumnRenamed("node", "idcliente")
    return lookup(customers.select("idcliente"), clusters, "idcliente").select(
        "idcliente",
        coalesce("cluster_id", "idcliente").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
