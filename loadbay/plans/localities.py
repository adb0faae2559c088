"""Resolve locality names in a feed, suggest spelling corrections and register new localities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadbay.errors import CountMismatchError
from loadbay.functions.text import fill_blank, fold
from loadbay.operators.joins import lookup, min_per_key
from loadbay.operators.matching import match_nearest_spelling
from loadbay.operators.membership import filter_new_rows
from loadbay.operators.ordering import number_rows
from loadbay.sources.warehouse import Transaction, Warehouse

SPELLINGS = "aux_localidad"
LOCALITIES = "localidad"

# Sentinel values for missing text and for an unknown locality.
NO_DATA = "Sin Dato"
UNRESOLVED = 0

PLACE = ["provincia", "localidad"]
MAX_EDIT_DISTANCE = 2


def resolve_localities(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Fill blank provinces and localities, then add the lowest matching ``idlocalidad`` or null."""
    join_keys = [f"_{name}" for name in PLACE]
    locality_ids = min_per_key(_normalize_spellings(spellings), PLACE, "idlocalidad")
    keyed_feed = _fill_blank_places(feed).withColumns(
        {key: fold(name) for key, name in zip(join_keys, PLACE)}
    )
    return lookup(
        keyed_feed, locality_ids.toDF(*join_keys, "idlocalidad"), join_keys
    ).drop(*join_keys)


def find_unmatched_rows(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the feed rows whose province and locality match no known spelling."""
    return (
        resolve_localities(feed, spellings)
        .where("idlocalidad IS NULL")
        .drop("idlocalidad")
    )


def find_unmatched_places(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return unmatched province-locality pairs, normalized, with feed row counts in ``n_rows``."""
    raw_counts = feed.groupBy(*PLACE).count()
    places = (
        _fill_blank_places(raw_counts)
        .groupBy(*[fold(name).alias(name) for name in PLACE])
        .agg(F.sum("count").alias("n_rows"))
    )
    return filter_new_rows(places, _normalize_spellings(spellings), PLACE)


def suggest_localities(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched place to a locality with a spelling within two edits, if any."""
    places = find_unmatched_places(feed, spellings)
    known_spellings = _normalize_spellings(spellings)
    locality_ids = min_per_key(known_spellings, PLACE, "idlocalidad")
    return match_nearest_spelling(
        places, locality_ids, PLACE, "idlocalidad", MAX_EDIT_DISTANCE
    )


def accept_suggestions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Map misspellings to their suggested localities in the lookup table; return the new rows.

    Run this before ``register_localities``, or every typo is registered as a new locality.
    """
    with warehouse.transaction() as transaction:
        suggestions = suggest_localities(feed, warehouse.read(SPELLINGS)).dropna()
        spelling_columns = [col(name).alias(f"{name}_original") for name in PLACE]
        return transaction.append(
            SPELLINGS, suggestions.select(*spelling_columns, "idlocalidad")
        )


def register_localities(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Run ``add_localities`` in its own transaction."""
    with warehouse.transaction() as transaction:
        return add_localities(transaction, feed)


def add_localities(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Insert and return unmatched places with new sequential ids, so every feed row resolves."""
    spellings = transaction.read(SPELLINGS)
    localities = transaction.read(LOCALITIES)
    ids = spellings.select("idlocalidad").union(localities.select("idlocalidad"))
    first_id = ids.selectExpr("coalesce(max(idlocalidad), 0) + 1").first()[0]
    numbered = number_rows(
        find_unmatched_places(feed, spellings), PLACE, "idlocalidad", first_id
    )
    new_spellings = numbered.withColumnsRenamed(
        {"n_rows": "_n_rows", **{name: f"{name}_original" for name in PLACE}}
    )
    new_localities = localities.limit(0).unionByName(
        new_spellings.select("idlocalidad"), allowMissingColumns=True
    )
    appended, _ = transaction.append_each(
        {SPELLINGS: new_spellings, LOCALITIES: new_localities}
    )
    if not find_unmatched_places(feed, transaction.read(SPELLINGS)).isEmpty():
        raise CountMismatchError(
            "some towns still do not resolve after being registered"
        )
    return appended.select(*new_spellings.columns).withColumnRenamed(
        "_n_rows", "n_rows"
    )


def _fill_blank_places(df: DataFrame) -> DataFrame:
    return df.withColumns({name: fill_blank(col(name), NO_DATA) for name in PLACE})


def _normalize_spellings(spellings: DataFrame) -> DataFrame:
    normalized_columns = [fold(f"{name}_original").alias(name) for name in PLACE]
    return spellings.dropna().select(*normalized_columns, "idlocalidad")
