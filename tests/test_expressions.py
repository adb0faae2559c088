"""Tests for column expressions, using hand-picked values and synthetic malformed strings."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from loadbay.functions.dates import register_tenure_months, tenure_months
from loadbay.functions.numbers import composite_key
from loadbay.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_decimal_comma,
    parse_integer,
)
from loadbay.functions.text import as_text, fill_blank, fold, shape_of
from loadbay.plans.cleaning import age_band, repair_coordinates
from loadbay.schemas import COORDINATE, MONEY
from tests.builders import create_df
from tests.compare import assert_rows


def unreadable(*invalid_values):
    return dict.fromkeys([None, "", *invalid_values])


TEXT_CASES = {
    "integer": (
        lambda text: parse_integer(text, "int"),
        {"7": 7, "+07": 7, "-2147483648": -(2**31)}
        | unreadable(" 7", "7\n", "7.0", "٧", "2147483648"),
    ),
    "decimal": (
        lambda text: parse_decimal(text, MONEY),
        {
            "1.0005": Decimal("1.001"),
            "-1.0005": Decimal("-1.001"),
            "0" * 40 + "5": Decimal(5),
        }
        | unreadable(".5", "5.", "1e3", "1,5", "999999999999.9995"),
    ),
    "decimal comma": (
        lambda text: parse_decimal_comma(text, COORDINATE),
        {" -34,6 ": Decimal("-34.6"), "2.5": Decimal("2.5")}
        | unreadable("1.000,5", "1000"),
    ),
    "date": (
        parse_date,
        {"2020-02-29": date(2020, 2, 29)}
        | unreadable("2021-02-29", "2021-1-1", "2021", "0000-01-01", "2021-01-01 "),
    ),
    "folding": (fold, {"JOSÉ  ": "jose", " Güiña": " guiña", "à\t": "à\t", None: None}),
    "blanks": (
        lambda text: fill_blank(text, "?"),
        {None: "?", "": "?", "  ": "?", "\t": "\t", " a ": " a "},
    ),
    "shapes": (shape_of, {"Año 12-b\r": "A 9-A\r", "": "", None: None}),
    "no exponent": (
        lambda text: as_text(text.cast(COORDINATE)),
        {"0": "0.0000000000", "-0.00000001": "-0.0000000100"},
    ),
    "age bands": (
        age_band,
        dict.fromkeys(["30", "", "n/a", "-4"], "1_Hasta 30 años")
        | dict.fromkeys(["30.5", " 40 "], "2_De 31 a 40 años")
        | dict.fromkeys(["41", "50"], "3_De 41 a 50 años")
        | dict.fromkeys(["51", "60"], "4_De 51 a 60 años")
        | {"61": "5_Desde 60 años", None: "-"},
    ),
}


@pytest.mark.parametrize("case", TEXT_CASES)
def test_text_expression(spark, case):
    expression, expected = TEXT_CASES[case]
    df = create_df(spark, "text string", zip(expected))
    assert_rows(
        df.select("text", expression(col("text")).alias("value")), expected.items()
    )


def test_coordinates_are_swapped_before_sign_correction(spark):
    cases = [
        ("-34,6", "-58,4", "-34.6", "-58.4"),
        ("-58,4", "-34,6", "-34.6", "-58.4"),
        ("34,6", "58,4", "-34.6", "-58.4"),
        ("58,4", "34,6", "-58.4", "-34.6"),
        ("-55", "-68", "-55", "-68"),
        ("", None, "0", "0"),
    ]
    repaired_df = repair_coordinates(
        create_df(spark, "y string, x string", [case[:2] for case in cases])
    )
    assert_rows(
        repaired_df, [(y, x, Decimal(lat), Decimal(lon)) for y, x, lat, lon in cases]
    )


def test_composite_key_can_exceed_int32_and_is_null_on_int64_overflow(spark):
    cases = [
        (7, 1674, 7001674),
        (3001, 1, 3001000001),
        (None, 1, None),
        (2**62, 1, None),
    ]
    df = create_df(spark, "high bigint, low bigint", [case[:2] for case in cases])
    assert_rows(df.withColumn("key", composite_key(df.high, df.low, 10**6)), cases)


def test_tenure_counts_complete_months_in_python_and_in_sql(spark):
    expected = {
        date(2018, 5, 5): 33,
        date(2021, 1, 28): 1,
        date(2021, 1, 31): 0,
        date(2021, 3, 27): 0,
        date(2021, 3, 28): -1,
    }
    df = create_df(spark, "since date", zip(expected))
    assert_rows(
        df.withColumn("n", tenure_months("since", date(2021, 2, 28))), expected.items()
    )
    register_tenure_months(spark)
    sql_result_df = df.selectExpr(
        "since", "tenure_months(since, DATE '2021-02-28') AS n"
    )
    assert_rows(sql_result_df, expected.items())
    assert_rows(spark.sql("SELECT tenure_months(current_date()) AS n"), [(0,)])
