"""Expressions for cleaning, comparing and profiling text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    translate,
    trim,
    when,
)

# Spanish collation ignores accents on these vowels, but treats ñ as a distinct letter.
ACCENTED_VOWELS = "áéíóúü"
PLAIN_VOWELS = "aeiouu"


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase it and strip trailing spaces and vowel accents."""
    return translate(lower(rtrim(text)), ACCENTED_VOWELS, PLAIN_VOWELS)


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or all spaces. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def fill_blank(text: Column, placeholder: str) -> Column:
    """Replace blank text with a placeholder. Other values are not trimmed."""
    return when(is_blank(text), placeholder).otherwise(text)


def strip_carriage_returns(text: Column | str) -> Column:
    """Remove carriage returns, such as those left by Windows line endings."""
    return replace(text, lit("\r"), lit(""))


def extract_digits(text: Column | str) -> Column:
    """Keep only the ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def shape_of(text: Column | str) -> Column:
    """Return a format pattern: each run of letters becomes ``A`` and each run of digits ``9``."""
    return regexp_replace(regexp_replace(text, r"\p{L}+", "A"), "[0-9]+", "9")


def as_text(value: Column) -> Column:
    """Convert a value to a string. Unlike a plain cast, decimals never use scientific notation."""
    return value.try_cast("string")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
