import datetime as dt

import pytest

from stockcast.operators import demand, features, series
from stockcast.operators.demand import MONTHLY, WEEKLY
from stockcast.operators.features import Target
from stockcast.operators.splits import split_chronologically
from tests.comparison import assert_rows_equal
from tests.made_up import MONDAY, make_input_df, stocked, make_weekly_order_lines

TENS = list(range(10, 100, 10))


@pytest.mark.parametrize(
    ("leak_free", "expected"),
    [
        (False, [(80, 70, 60, 10, 70, 360), (90, 80, 70, 20, 80, 450)]),
        (True, [(80, 70, 60, 10, 60, 280), (90, 80, 70, 20, 70, 360)]),
    ],
)
def test_weekly_features(spark, leak_free, expected):
    training_df = features.build_training_table(
        make_input_df(spark, "order_lines", make_weekly_order_lines("S1", TENS)),
        WEEKLY,
        leak_free,
    )
    assert_rows_equal(
        training_df.select("order_quantity", *WEEKLY.history_columns),
        [map(float, row) for row in expected],
    )


def test_weeks_split_at_month_and_year_boundaries(spark):
    days = [
        dt.date(2022, 12, 31),
        dt.date(2023, 1, 1),
        dt.date(2023, 1, 31),
        dt.date(2023, 2, 1),
    ]
    sales_df = make_input_df(
        spark,
        "order_lines",
        [make_weekly_order_lines("S1", [1], start=day)[0] for day in days],
    )
    assert_rows_equal(
        demand.period_demand(sales_df, WEEKLY).select(*WEEKLY.period),
        [(2022, 12, 52), (2023, 1, 52), (2023, 1, 5), (2023, 2, 5)],
    )


def test_calendar_features_do_not_leak_current_or_future_weeks(spark):
    last_week = MONDAY + dt.timedelta(weeks=10)

    def collect_features(quantities):
        weekly_df = demand.calendar_week_demand(
            make_input_df(
                spark, "order_lines", make_weekly_order_lines("S1", quantities)
            ),
            last_week,
        )
        return (
            features.build_calendar_training_table(weekly_df, last_week)
            .drop("quantity")
            .orderBy("week_start")
            .collect()
        )

    before = collect_features(TENS)
    after = collect_features([*TENS[:8], 999])
    assert len(before) == 4
    assert before[:2] == after[:2] and before[2] != after[2]


def test_detects_level_shift_and_finds_no_signal_in_constant_series(spark):
    last_week = MONDAY + dt.timedelta(weeks=19)
    lines = make_weekly_order_lines(
        "step", [1] * 11 + [5] * 9
    ) + make_weekly_order_lines("constant", [0.1] * 20)
    weekly_df = demand.calendar_week_demand(
        make_input_df(spark, "order_lines", lines), last_week
    )
    assert_rows_equal(
        series.detect_level_shifts(weekly_df, last_week),
        [("step", "W1", dt.date(2023, 3, 20), 1.0, 5.0, 1.0)],
    )
    constant_df = weekly_df.filter("sku_id = 'constant'")
    assert_rows_equal(
        series.fit_linear_trend(constant_df, last_week).select("slope", "r2"),
        [(0.0, None)],
    )
    assert_rows_equal(
        series.autocorrelation(constant_df, last_week).select("autocorrelation"),
        [(None,)] * 3,
    )


def test_last_week_must_be_a_monday(spark):
    with pytest.raises(ValueError, match="Monday"):
        demand.calendar_week_demand(
            make_input_df(spark, "order_lines", []), dt.date(2023, 9, 30)
        )


def test_imputes_zeros_and_placeholders_with_mean_line_quantity(spark):
    sales_df = make_input_df(
        spark, "order_lines", make_weekly_order_lines("S1", [10, 0, 20])
    )
    inventory_df = make_input_df(spark, "inventory", stocked("S1"))
    lines_df = features.append_placeholder_rows(
        sales_df, inventory_df, Target("week", 2023, 1, 4)
    )
    assert_rows_equal(
        features.aggregate_imputed_demand(lines_df, WEEKLY).select(
            "week", "order_quantity"
        ),
        [(1, 10.0), (2, 7.5), (3, 20.0), (4, 7.5)],
    )


@pytest.mark.parametrize(
    ("full_history", "late_last_year"), [(False, "unused"), (True, "train")]
)
def test_assigns_train_score_and_unused_roles(spark, full_history, late_last_year):
    expected_roles = {
        (2022, 2): "train",
        (2022, 11): late_last_year,
        (2023, 3): "score",
    }
    expected_roles |= {(2023, 4): "unused", (2024, 1): "unused"}
    periods_df = spark.createDataFrame(list(expected_roles), "year int, month int")
    assert_rows_equal(
        periods_df.withColumn(
            "role", features.role(Target("month", 2023, 3), full_history)
        ),
        [(*period, role) for period, role in expected_roles.items()],
    )


@pytest.mark.parametrize(
    "target",
    [
        ("day", 2023, 1),
        ("week", 2023, 1),
        ("week", 2023, 1, 0),
        ("month", None, 1),
        ("month", 2023, 13),
        ("month", "2023", 1),
    ],
)
def test_rejects_invalid_forecast_periods(target):
    with pytest.raises(ValueError):
        Target(*target)


def test_chronological_split_assigns_holdout_and_folds(spark):
    df = spark.createDataFrame(
        [(sku, "W1", 2023, month) for month in range(1, 6) for sku in "ba"],
        ["sku_id", "warehouse_id", "year", "month"],
    )
    holdout = split_chronologically(df, MONTHLY)
    assert (holdout.train_rows, holdout.test_rows) == (7, 3)
    sorted_rows = holdout.rows.orderBy("month", "sku_id").collect()
    assert [row.position for row in sorted_rows] == list(range(1, 11))
    assert [row.fold for row in sorted_rows] == [0, 0, 0, 1, 1, 2, 2, None, None, None]
