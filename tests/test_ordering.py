"""Test distributed running totals, row numbers and medians against plain Python reference implementations."""

import statistics
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stockcast.operators.ordering import (
    compute_running_totals,
    compute_weighted_median,
    add_global_row_number,
)
from tests.comparison import assert_rows_equal

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

cents = st.one_of(
    st.integers(-3, 3), st.integers(100_000, 100_400), st.integers(-(10**17), 10**17)
)
grouped_cents = st.lists(
    st.tuples(st.sampled_from("ab"), cents), min_size=20, max_size=80
)


@few_examples
@given(grouped_cents, st.booleans())
def test_running_totals(spark, values, descending):
    rows = [(group, Decimal(amount).scaleb(-2)) for group, amount in values]
    df = spark.createDataFrame(rows, "site string, amount decimal(28,2)")
    sign = -1 if descending else 1
    assert_rows_equal(
        compute_running_totals(df, "amount", col("amount"), ["site"], descending).drop(
            "weight"
        ),
        [
            (
                site,
                amount,
                sum(
                    value
                    for group, value in rows
                    if group == site and sign * value <= sign * amount
                ),
                sum(value for group, value in rows if group == site),
            )
            for site, amount in set(rows)
        ],
    )


@few_examples
@given(st.sets(st.text(max_size=3), min_size=10, max_size=60))
@example(set())
@example({"\U0001f600", "\uff5e", "", "Z", "a"})
def test_global_row_numbers_follow_code_point_order(spark, keys):
    numbered_df, row_count = add_global_row_number(
        spark.createDataFrame([(key,) for key in keys], "key string"), ["key"]
    )
    assert row_count == len(keys)
    assert_rows_equal(
        numbered_df,
        [(key, position) for position, key in enumerate(sorted(keys), start=1)],
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.integers(0, 40), st.integers(1, 4)),
        min_size=5,
        max_size=40,
    )
)
@example([("a", 1, 2), ("a", 9, 2)])
def test_weighted_median(spark, histogram):
    df = spark.createDataFrame(histogram, "sku string, size long, lines long")
    sizes_by_sku = {}
    for sku, size, line_count in histogram:
        sizes_by_sku.setdefault(sku, []).extend([size] * line_count)
    assert_rows_equal(
        compute_weighted_median(df, "size", col("lines"), ["sku"]),
        [
            (sku, float(statistics.median(values)))
            for sku, values in sizes_by_sku.items()
        ],
    )
