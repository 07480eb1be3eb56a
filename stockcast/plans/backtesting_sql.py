"""DuckDB reference SQL for the ``plans.backtesting`` queries that do not need a fitted model."""

from stockcast.plans.features_sql import MONTHLY_HOLDOUT, WEEKLY_HOLDOUT

_ERROR_METRICS = """
avg(abs(prediction - order_quantity)) AS mae, avg((prediction - order_quantity) ** 2) AS mse, sqrt(mse) AS rmse,
if(var_pop(order_quantity) > 0, 1 - mse / var_pop(order_quantity), (mse = 0)::DOUBLE) AS r2
"""

BASELINE_METRICS = f"""
WITH holdouts AS (
    SELECT 'week' AS grain, * FROM ({WEEKLY_HOLDOUT})
    UNION ALL BY NAME SELECT 'month' AS grain, * FROM ({MONTHLY_HOLDOUT})
), scored AS (
    SELECT grain, order_quantity, unnest(['lag_1', 'mean_of_two_lags', 'training_mean']) AS predictor,
        unnest([lag_1, (lag_1 + lag_2) / 2, training_mean]) AS prediction
    FROM holdouts
    JOIN (SELECT grain, avg(order_quantity) AS training_mean FROM holdouts WHERE split = 'train' GROUP BY ALL)
        USING (grain)
    WHERE split = 'test'
)
SELECT grain, predictor, count(*) AS test_rows, {_ERROR_METRICS} FROM scored GROUP BY grain, predictor
"""

REGRESSION_METRICS = f"""
SELECT predictor, count(*) AS test_rows, var_pop(order_quantity) AS label_variance, {_ERROR_METRICS}
FROM (
    SELECT order_quantity, unnest(['lag_1', 'lag_2', 'lag_7', 'rolling_avg_3_weeks']) AS predictor,
        unnest([lag_1, lag_2, lag_7, rolling_avg_3_weeks]) AS prediction
    FROM ({WEEKLY_HOLDOUT}) WHERE split = 'test'
) GROUP BY predictor
"""
