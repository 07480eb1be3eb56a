"""Calendar parts and labels derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    datediff,
    dayofmonth,
    lit,
    make_date,
    monthname,
    quarter,
    trunc,
    weekday,
    weekofyear,
)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week")


def weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of full weeks between two Mondays."""
    return (datediff(end_date, start_date) / 7).cast("int")


def month_name(month: Column | str) -> Column:
    """Return the abbreviated month name, e.g. ``Jan`` for month 1."""
    return monthname(make_date(lit(2000), month, lit(1)))


def numbered_month_name(month: Column | str) -> Column:
    """Return a month label that sorts in calendar order, e.g. ``01 Jan`` for month 1."""
    return date_format(make_date(lit(2000), month, lit(1)), "MM MMM")


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as a label, e.g. ``2021 - Jan``."""
    return concat(year, lit(" - "), month_name(month))


def period_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar year, calendar month and ISO week, e.g. (2023, 1, 52) for 2023-01-01."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "week": weekofyear(date_col),
    }


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date attributes used in sales analysis. Monday is day 0 of the week."""
    return {
        "year": F.year(date_col),
        "quarter": quarter(date_col),
        "month": F.month(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_week": weekday(date_col),
        "week_of_year": weekofyear(date_col),
        "date_and_month": numbered_month_name(F.month(date_col)),
        "week_start": week_start(date_col),
    }
