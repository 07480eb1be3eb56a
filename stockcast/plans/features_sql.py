"""DuckDB reference SQL for the ``plans.features`` queries."""

from stockcast.plans.loading_sql import CLEAN_PLANS

_ORDER_LINES = """
SELECT sku_id, warehouse_id, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
    week(order_date)::INTEGER AS week, order_quantity
FROM order_lines WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_date IS NOT NULL
"""
_PERIOD_COLUMNS = {"week": "year, month, week", "month": "year, month"}
_LAGS = {"week": (1, 2, 7), "month": (1, 2)}
_TARGET_PERIODS = {"week": 40, "month": 10}


def _demand_sql(source_sql: str, grain: str) -> str:
    return f"""
    SELECT sku_id, warehouse_id, {_PERIOD_COLUMNS[grain]}, coalesce(sum(order_quantity), 0) AS order_quantity,
        count(*) AS line_count
    FROM ({source_sql}) GROUP BY ALL
    """


def _window_features_sql(source_sql: str, grain: str) -> str:
    lag_exprs = ", ".join(
        f"lag(order_quantity, {lag}) OVER pair AS lag_{lag}" for lag in _LAGS[grain]
    )
    return f"""
    SELECT * EXCLUDE (line_count), {lag_exprs},
        if(lag_2 IS NULL, NULL, avg(order_quantity) OVER (pair ROWS 2 PRECEDING)) AS rolling_avg_3_{grain}s,
        sum(order_quantity) OVER pair AS cumulative_sum
    FROM ({_demand_sql(source_sql, grain)}) WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY {_PERIOD_COLUMNS[grain]})
    """


def _training_table_sql(source_sql: str, grain: str) -> str:
    return f"SELECT * FROM ({_window_features_sql(source_sql, grain)}) WHERE lag_{max(_LAGS[grain])} IS NOT NULL"


def _assign_role_sql(source_sql: str, grain: str) -> str:
    return f"""
    SELECT *, CASE WHEN year <= 2023 AND {grain} < {_TARGET_PERIODS[grain]} THEN 'train'
        WHEN year = 2023 AND {grain} = {_TARGET_PERIODS[grain]} THEN 'score' ELSE 'unused' END AS role
    FROM ({source_sql})
    """


def _holdout_sql(grain: str) -> str:
    return f"""
    SELECT *, if(split = 'train', ntile(3) OVER (PARTITION BY split ORDER BY position) - 1, NULL)::INTEGER AS fold
    FROM (
        SELECT *, row_number() OVER (ORDER BY {_PERIOD_COLUMNS[grain]}, sku_id, warehouse_id) AS position,
            if(position * 4 <= 3 * count(*) OVER (), 'train', 'test') AS split
        FROM ({_training_table_sql(_ORDER_LINES, grain)})
    )
    """


def _feature_matrix_sql(grain: str) -> str:
    lag_columns = ", ".join(f"lag_{lag}" for lag in _LAGS[grain])
    return f"""
    SELECT sku_id, warehouse_id, {_PERIOD_COLUMNS[grain]}, order_quantity AS label,
        [{_PERIOD_COLUMNS[grain]}, {lag_columns}, rolling_avg_3_{grain}s, cumulative_sum]
            || [(code = warehouse_id)::DOUBLE FOR code IN codes] AS features
    FROM (
        WITH training AS ({_training_table_sql(_ORDER_LINES, grain)})
        SELECT *, (SELECT list_sort(list(DISTINCT warehouse_id)) FROM training) AS codes FROM training
    )
    """


WEEKLY_DEMAND = _demand_sql(_ORDER_LINES, "week")
MONTHLY_DEMAND = _demand_sql(_ORDER_LINES, "month")
WEEKLY_FEATURES = _training_table_sql(_ORDER_LINES, "week")
MONTHLY_FEATURES = _training_table_sql(_ORDER_LINES, "month")
WEEKLY_HOLDOUT = _holdout_sql("week")
MONTHLY_HOLDOUT = _holdout_sql("month")
ENCODED_FEATURE_MATRIX = _feature_matrix_sql("week")
ASSEMBLE_FEATURES = _feature_matrix_sql("month")
SPLIT_BY_WEEK = _assign_role_sql(WEEKLY_DEMAND, "week")
SPLIT_BY_MONTH = _assign_role_sql(MONTHLY_DEMAND, "month")

_WEEKLY_COLUMNS = "sku_id, warehouse_id, year, month, week, order_quantity"

LAG_FEATURES = f"SELECT {_WEEKLY_COLUMNS}, lag_1, lag_2, lag_7 FROM ({_window_features_sql(_ORDER_LINES, 'week')})"
ROLLING_MEAN = f"SELECT {_WEEKLY_COLUMNS}, rolling_avg_3_weeks FROM ({_window_features_sql(_ORDER_LINES, 'week')})"
CUMULATIVE_QUANTITY = f"SELECT {_WEEKLY_COLUMNS}, cumulative_sum FROM ({_window_features_sql(_ORDER_LINES, 'week')})"
DROP_WARMUP_ROWS = f"SELECT {_WEEKLY_COLUMNS} FROM ({WEEKLY_FEATURES})"
SPLIT_BY_RATIO = f"SELECT * EXCLUDE (fold) FROM ({WEEKLY_HOLDOUT})"
ASSIGN_FOLDS = (
    f"SELECT * EXCLUDE (split) FROM ({MONTHLY_HOLDOUT}) WHERE split = 'train'"
)

BACKTEST_SPLIT_FOLDS = f"""
SELECT 'week' AS grain, position, sku_id, warehouse_id, year, month, week, split, fold FROM ({WEEKLY_HOLDOUT})
UNION ALL SELECT 'month', position, sku_id, warehouse_id, year, month, NULL, split, fold FROM ({MONTHLY_HOLDOUT})
"""

SORT_BY_PERIOD = f"""
SELECT *, row_number() OVER (ORDER BY year, month, week, sku_id, warehouse_id) AS position FROM ({WEEKLY_DEMAND})
"""

FORECAST_SCAFFOLD = """
SELECT sku_id, warehouse_id, 2023 AS year, 10 AS month, 40 AS week, 0::DOUBLE AS order_quantity
FROM inventory WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL
"""

UNION_HISTORY_SCAFFOLD = f"{_ORDER_LINES} UNION ALL {FORECAST_SCAFFOLD}"

IMPUTE_ZERO_QUANTITY = f"""
SELECT * REPLACE (
    if(order_quantity = 0, avg(order_quantity) OVER (PARTITION BY sku_id, warehouse_id), order_quantity)
        AS order_quantity
) FROM ({UNION_HISTORY_SCAFFOLD})
"""

FORECAST_INPUT_WEEKLY = _assign_role_sql(
    _training_table_sql(IMPUTE_ZERO_QUANTITY, "week"), "week"
)
FORECAST_INPUT_MONTHLY = _assign_role_sql(
    _training_table_sql(IMPUTE_ZERO_QUANTITY, "month"), "month"
)

NEXT_WEEK_FEATURES = f"""
SELECT sku_id, warehouse_id, 2023 AS year, 10 AS month, 40 AS week, totals[-1] AS lag_1, totals[-2] AS lag_2,
    totals[-7] AS lag_7, list_avg(totals[-3:]) AS rolling_avg_3_weeks, list_sum(totals) AS cumulative_sum
FROM (
    SELECT sku_id, warehouse_id, list(order_quantity ORDER BY year, month, week) AS totals FROM ({WEEKLY_DEMAND})
    WHERE (year, month, week) < (2023, 10, 40) GROUP BY ALL
) WHERE len(totals) >= 7
"""

DENSE_WEEKLY_DEMAND = """
WITH sold AS (
    SELECT sku_id, warehouse_id, date_trunc('week', order_date)::DATE AS week_start, sum(order_quantity) AS quantity
    FROM order_lines WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_date <= DATE '2023-10-01'
    GROUP BY ALL
), calendar AS (
    SELECT sku_id, warehouse_id,
        unnest(generate_series(min(week_start), DATE '2023-09-25', INTERVAL 7 DAY))::DATE AS week_start
    FROM sold GROUP BY sku_id, warehouse_id
)
SELECT sku_id, warehouse_id, week_start, coalesce(quantity, 0) AS quantity
FROM calendar LEFT JOIN sold USING (sku_id, warehouse_id, week_start)
"""

WEEKLY_FEATURES_LEAK_FREE = f"""
SELECT sku_id, warehouse_id, week_start, year(week_start)::INTEGER AS year, month(week_start)::INTEGER AS month,
    week(week_start)::INTEGER AS week, quantity,
    lag(quantity, 1) OVER pair AS lag_1, lag(quantity, 2) OVER pair AS lag_2, lag(quantity, 7) OVER pair AS lag_7,
    avg(quantity) OVER (pair ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_3_weeks,
    sum(quantity) OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cumulative_sum
FROM ({DENSE_WEEKLY_DEMAND}) WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY week_start)
QUALIFY row_number() OVER pair > 7
"""

TRAILING_DEMAND = """
SELECT *, sum(quantity) OVER (pair RANGE INTERVAL 6 DAYS PRECEDING) AS quantity_7d,
    sum(quantity) OVER (pair RANGE INTERVAL 27 DAYS PRECEDING) AS quantity_28d
FROM (
    SELECT sku_id, warehouse_id, order_date, coalesce(sum(order_quantity), 0) AS quantity FROM order_lines
    WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
) WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY order_date)
"""

ENCODE_TEXT_COLUMNS = """
WITH indicators AS (
    SELECT *, (row_number() OVER (ORDER BY place, value NULLS LAST) - 1)::INTEGER AS position,
        ['vendor_name', 'warehouse_id', 'units'][place] || '_' || coalesce(value, 'None') AS name
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS place, unnest([vendor_name, warehouse_id, units]) AS value FROM inventory
    )
)
SELECT inventory.* EXCLUDE (vendor_name, warehouse_id, units),
    (SELECT count(*)::INTEGER FROM indicators) AS indicator_count,
    [vendor.position, site.position, unit.position] AS active_positions,
    [vendor.name, site.name, unit.name] AS active_names
FROM inventory
JOIN indicators vendor ON vendor.place = 1 AND vendor.value IS NOT DISTINCT FROM vendor_name
JOIN indicators site ON site.place = 2 AND site.value IS NOT DISTINCT FROM warehouse_id
JOIN indicators unit ON unit.place = 3 AND unit.value IS NOT DISTINCT FROM units
"""

_DRIFT_FEATURES = ["lag_1", "lag_2", "lag_7", "rolling_avg_3_weeks", "cumulative_sum"]
_UNPIVOT_FEATURES = f"unnest({_DRIFT_FEATURES}) AS feature, round(unnest([{', '.join(_DRIFT_FEATURES)}]), 6) AS value"

FEATURE_DRIFT = f"""
WITH observed AS (
    SELECT true AS trains, {_UNPIVOT_FEATURES} FROM ({WEEKLY_FEATURES})
    UNION ALL SELECT false, {_UNPIVOT_FEATURES} FROM ({CLEAN_PLANS})
), sides AS (
    SELECT feature, count(value) FILTER (trains) AS train_rows, count(value) FILTER (NOT trains) AS score_rows,
        count(*) FILTER (NOT trains AND value IS NULL) AS missing_rows,
        list(value ORDER BY value) FILTER (trains AND value IS NOT NULL) AS sorted
    FROM (SELECT unnest({_DRIFT_FEATURES}) AS feature) LEFT JOIN observed USING (feature) GROUP BY feature
), cut AS (
    SELECT * EXCLUDE (sorted), sorted[1] AS lowest, sorted[-1] AS highest,
        list_sort(list_distinct([sorted[(tenth * train_rows + 9) // 10] FOR tenth IN range(1, 10)])) AS edges
    FROM sides WHERE train_rows > 0 AND score_rows > 0
), bins AS (
    SELECT feature, edges, count(*) FILTER (value NOT BETWEEN lowest AND highest) AS outside,
        greatest(count(value) FILTER (trains) / train_rows, 0.0001) AS learnt,
        greatest(count(value) FILTER (NOT trains) / score_rows, 0.0001) AS scored
    FROM (SELECT *, len([edge FOR edge IN edges IF edge < value]) AS bin FROM observed JOIN cut USING (feature))
    GROUP BY feature, edges, train_rows, score_rows, bin
)
SELECT * EXCLUDE (sorted) FROM sides LEFT JOIN (
    SELECT feature, edges, sum((scored - learnt) * ln(scored / learnt)) AS stability_index,
        sum(outside)::BIGINT AS outside_rows
    FROM bins GROUP BY ALL
) USING (feature)
"""
