"""Rules for parsing raw spreadsheet cells into typed values.

Spark's built-in casts are too permissive for ingestion (they accept ``1e5``, ``NaN`` and ``2023``), so each
rule validates the cell's format first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    right,
    trim,
    try_to_date,
    when,
)

from stockcast import schemas

# An optional minus sign and digits with at most one decimal point, below 1e12 in magnitude.
NUMBER_SHAPE = r"\A-?(?=\.?[0-9])0*+[0-9]{0,12}(?:\.[0-9]*)?\z"
WHOLE_NUMBER_SHAPE = r"\A-?[0-9]{1,9}\z"
SHORT_DATE_SHAPE = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"
ISO_DATE_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Upper bound for two-digit years. The range starts at 1969, as in POSIX.
LAST_SHORT_YEAR = 2068


def blank_to_null(cell: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(cell, lit(""))


def _trim_padding(cell: Column) -> Column:
    return trim(cell)


def _strip_non_numeric(cell: Column) -> Column:
    return regexp_replace(cell, "[^0-9.]", "")


def _parse_number(text: Column) -> Column:
    # Adding 0 normalizes "-0" to 0.0, so that equal numbers also match as keys.
    return when(text.rlike(NUMBER_SHAPE), text.try_cast(schemas.NUMBER) + 0.0)


def _parse_money(text: Column) -> Column:
    return when(text.rlike(NUMBER_SHAPE), text.try_cast(schemas.MONEY))


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(WHOLE_NUMBER_SHAPE), text.try_cast(schemas.INTEGER))


def _parse_short_date(text: Column) -> Column:
    parsed_date = when(text.rlike(SHORT_DATE_SHAPE), try_to_date(text, "d-MMM-yy"))
    is_previous_century = right(text, lit(2)).try_cast("int") > LAST_SHORT_YEAR % 100
    return add_months(parsed_date, when(is_previous_century, -1200).otherwise(0))


def _parse_iso_date(text: Column) -> Column:
    return when(text.rlike(ISO_DATE_SHAPE), text.try_cast(schemas.DATE))


def _parse_any_date(text: Column) -> Column:
    return coalesce(_parse_short_date(text), _parse_iso_date(text))


@dataclass(frozen=True)
class CellRule:
    """Parsing rule for one cell type: ``strip`` removes formatting and ``parse`` casts the result."""

    strip: Callable[[Column], Column]
    parse: Callable[[Column], Column]
    reason: str

    def value(self, cell: Column) -> Column:
        """Return the parsed value, or null if the cell is blank or invalid."""
        return self.parse(self.strip(cell))

    def fails(self, cell: Column, parsed_value: Column | None = None) -> Column:
        """Return whether the cell is non-blank but unparseable. Pass ``parsed_value`` if already computed."""
        parsed_value = self.value(cell) if parsed_value is None else parsed_value
        return cell.isNotNull() & parsed_value.isNull() & (self.strip(cell) != "")


NUMBER = CellRule(_trim_padding, _parse_number, "bad_number")
WHOLE_NUMBER = CellRule(_trim_padding, _parse_integer, "bad_number")
# Rounded to cents, with ties away from zero.
MONEY = CellRule(_trim_padding, _parse_money, "bad_number")
# Accounting format such as " 2,31,604.50 ": grouping separators, signs and brackets are stripped; a lone dash is blank.
AMOUNT = CellRule(_strip_non_numeric, _parse_number, "bad_number")
# Dates such as 5-Oct-23, case-insensitive.
SHORT_DATE = CellRule(_trim_padding, _parse_short_date, "bad_date")
ISO_DATE = CellRule(_trim_padding, _parse_iso_date, "bad_date")
ANY_DATE = CellRule(_trim_padding, _parse_any_date, "bad_date")
