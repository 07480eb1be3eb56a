"""Tests for cell and header parsing rules. The malformed cells are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from stockcast.functions import cells
from stockcast.operators import cleaning
from stockcast.schemas import INVENTORY
from tests.comparison import assert_rows_equal
from tests.made_up import make_export_row, make_input_df

PARSE_FAILURE = "fails"

PARSE_CASES = {
    "NUMBER": {
        **{
            " 7 ": 7.0,
            "-2.5": -2.5,
            "5.": 5.0,
            ".5": 0.5,
            "000000000000012": 12.0,
            "999999999999.5": 999999999999.5,
        },
        **dict.fromkeys([None, "", "   "]),
        **dict.fromkeys(
            [
                "1e3",
                "NaN",
                "+5",
                "1,204.5",
                ".",
                "-",
                "1.2.3",
                "1000000000000",
                "5\n",
                "\xa05",
            ],
            PARSE_FAILURE,
        ),
    },
    "WHOLE_NUMBER": {
        " 41 ": 41,
        "-3": -3,
        "999999999": 999999999,
        "": None,
        "41.0": PARSE_FAILURE,
        "1234567890": PARSE_FAILURE,
    },
    "MONEY": {
        "2.125": Decimal("2.13"),
        "-2.125": Decimal("-2.13"),
        "1.005": Decimal("1.01"),
        "#REF!": PARSE_FAILURE,
    },
    "AMOUNT": {
        " 2,31,604.50 ": 231604.5,
        "(3.5)": 3.5,
        "-4": 4.0,
        " -  ": None,
        "1.250.00": PARSE_FAILURE,
        "Rs. 2.5": PARSE_FAILURE,
    },
    "SHORT_DATE": {
        "5-Jan-68": dt.date(2068, 1, 5),
        "05-JAN-69": dt.date(1969, 1, 5),
        " 29-feb-96 ": dt.date(1996, 2, 29),
        "29-Feb-00": dt.date(2000, 2, 29),
        " ": None,
        **dict.fromkeys(
            ["29-Feb-23", "5-Okt-23", "5-June-23", "5-Oct-2023", "2023-10-05"],
            PARSE_FAILURE,
        ),
    },
    "ANY_DATE": {
        **dict.fromkeys(["2023-10-05", "5-Oct-23"], dt.date(2023, 10, 5)),
        **dict.fromkeys(
            ["2023-02-30", "2023-1-5", "2023", "0000-01-01", "2023-10-05 10:00"],
            PARSE_FAILURE,
        ),
    },
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parses_valid_cells_and_flags_invalid_cells(spark, kind):
    parser, cell = getattr(cells, kind), col("cell")
    raw_df = spark.createDataFrame(
        [(text,) for text in PARSE_CASES[kind]], "cell string"
    )
    parsed_rows = raw_df.select(cell, parser.value(cell), parser.fails(cell)).collect()
    assert {
        text: PARSE_FAILURE if is_invalid else value
        for text, value, is_invalid in parsed_rows
    } == PARSE_CASES[kind]
    assert all(is_invalid is not None for _, _, is_invalid in parsed_rows)


def test_inventory_rescaling_and_valuation_round_half_to_even(spark):
    cases = [
        ("96", "1"),
        ("100", "1"),
        ("265", "1"),
        ("275", "1"),
        ("3.46", "1"),
        ("21", "122.5"),
        ("81", "87.5"),
    ]
    cases += [("", "4"), ("-300", " - ")]
    rows = [
        make_export_row(row_id, current_inventory_quantity=quantity, cost_per_sku=cost)
        for row_id, (quantity, cost) in enumerate(cases)
    ]
    cleaned_rows = (
        cleaning.clean_export(
            make_input_df(spark, "inventory_export", rows), cleaning.INVENTORY_SPEC
        )
        .orderBy("row_id")
        .collect()
    )
    assert [row.current_inventory_quantity for row in cleaned_rows] == [
        96,
        10,
        26,
        28,
        3,
        21,
        81,
        None,
        -300,
    ]
    assert [row.total_value for row in cleaned_rows] == [
        96,
        10,
        26,
        28,
        3,
        2572,
        7088,
        0,
        0,
    ]


def test_rejects_row_with_malformed_total_even_though_total_is_recomputed(spark):
    export_df = make_input_df(
        spark, "inventory_export", [make_export_row(1, total_value="1.2.3")]
    )
    validated_df = cleaning.validate_rows(export_df, cleaning.INVENTORY_SPEC)
    assert_rows_equal(
        cleaning.get_rejected_rows(validated_df).select("row_id", "reason"),
        [(1, "bad_number: total_value")],
    )
