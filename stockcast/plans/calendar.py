"""Planning dates used by the predefined queries. Jobs and operators take them as arguments."""

import datetime as dt

from stockcast.operators.features import Target

# The stored inventory is an end-of-day snapshot for this date; later orders are advance orders.
AS_OF_DATE = dt.date(2023, 9, 30)
# Start dates of the last complete week and month in the sales history.
LAST_WEEK = dt.date(2023, 9, 25)
LAST_MONTH = dt.date(2023, 9, 1)

NEXT_WEEK = Target("week", year=2023, month=10, week=40)
NEXT_MONTH = Target("month", year=2023, month=10)

# Start date of the test set in the exploratory train/test chart.
EXPLORATION_SPLIT_DATE = dt.date(2023, 2, 28)
# First week of the last quarter, the evaluation period for prediction intervals.
LAST_QUARTER_START = LAST_WEEK - dt.timedelta(weeks=12)
LAST_FOUR_WEEKS = [LAST_WEEK - dt.timedelta(weeks=offset) for offset in (3, 2, 1, 0)]
# Date of the initial load of the exports into the relational database.
INITIAL_LOAD_CUTOFF = dt.date(2023, 11, 15)
