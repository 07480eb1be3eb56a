"""DuckDB SQL equivalents of ``plans.series``, computed over dense weekly and monthly series."""

from stockcast.plans.features_sql import DENSE_WEEKLY_DEMAND


def _snap_to_zero_sql(expr: str) -> str:
    return f"if(abs({expr}) < 1e-9, 0, {expr})"


_INDEXED_WEEKLY_DEMAND = f"""
SELECT *, row_number() OVER (pair ORDER BY week_start) - 1 AS step, count(*) OVER pair AS weeks,
    quantity - avg(quantity) OVER pair AS deviation
FROM ({DENSE_WEEKLY_DEMAND}) WINDOW pair AS (PARTITION BY sku_id, warehouse_id)
"""

_MONTHLY_SKU_DEMAND = """
SELECT sku_id, date_trunc('month', order_date)::DATE AS month_start, coalesce(sum(order_quantity), 0) AS quantity
FROM order_lines WHERE sku_id IS NOT NULL AND order_date <= DATE '2023-09-30' GROUP BY ALL
"""

DEMAND_PATTERN_CLASSES = f"""
SELECT *, CASE WHEN demand_weeks = 0 THEN 'none'
    WHEN round(mean_interval, 6) < 1.32 THEN if(round(size_variation, 6) < 0.49, 'smooth', 'erratic')
    ELSE if(round(size_variation, 6) < 0.49, 'intermittent', 'lumpy') END AS pattern
FROM (
    SELECT sku_id, warehouse_id, count(*) AS weeks, count(size) AS demand_weeks,
        count(*) / nullif(count(size), 0) AS mean_interval, var_pop(size) / avg(size) ** 2 AS size_variation
    FROM (SELECT *, if(quantity > 0, quantity, NULL) AS size FROM ({DENSE_WEEKLY_DEMAND})) GROUP BY ALL
)
"""

DEMAND_TREND = f"""
SELECT sku_id, warehouse_id, weeks, {_snap_to_zero_sql("rise")} AS slope, {_snap_to_zero_sql("base")} AS intercept,
    {_snap_to_zero_sql("greatest(base + rise * weeks, 0)")} AS next_week_quantity, {_snap_to_zero_sql("explained")} AS r2
FROM (
    SELECT sku_id, warehouse_id, weeks, regr_slope(quantity, step) AS rise, regr_intercept(quantity, step) AS base,
        if(min(quantity) < max(quantity), regr_r2(quantity, step), NULL) AS explained
    FROM ({_INDEXED_WEEKLY_DEMAND}) WHERE weeks >= 2 GROUP BY ALL
)
"""

DEMAND_AUTOCORRELATION = f"""
WITH steps AS ({_INDEXED_WEEKLY_DEMAND}), sums AS (
    SELECT this.sku_id, this.warehouse_id, lag_weeks, this.weeks,
        if(min(this.quantity) < max(this.quantity),
            sum(this.deviation * earlier.deviation) / sum(this.deviation ** 2), NULL) AS ratio
    FROM (SELECT *, unnest([1, 2, 7, 52]) AS lag_weeks FROM steps) this
    LEFT JOIN steps earlier
        ON this.sku_id = earlier.sku_id AND this.warehouse_id = earlier.warehouse_id
        AND earlier.step = this.step - lag_weeks
    WHERE this.weeks > lag_weeks GROUP BY ALL
)
SELECT * EXCLUDE (ratio), {_snap_to_zero_sql("ratio")} AS autocorrelation FROM sums
"""

SKU_SEASONAL_INDEX = f"""
SELECT *, if(avg(mean_quantity) OVER sku > 1e-9, mean_quantity / avg(mean_quantity) OVER sku, NULL) AS seasonal_index
FROM (
    SELECT sku_id, month(month_start)::INTEGER AS month, count(*) AS years, avg(quantity) AS mean_quantity
    FROM ({_MONTHLY_SKU_DEMAND}) GROUP BY ALL
) WINDOW sku AS (PARTITION BY sku_id)
"""

EXPONENTIAL_SMOOTHING_FORECAST = f"""
WITH series AS (
    SELECT sku_id, warehouse_id, count(*) AS weeks, list([quantity, 0] ORDER BY week_start) AS steps
    FROM ({DENSE_WEEKLY_DEMAND}) GROUP BY ALL
), fits AS (
    SELECT sku_id, warehouse_id, weeks, alpha,
        list_reduce(steps, lambda s, y: [s[1] + alpha * (y[1] - s[1]), s[2] + (y[1] - s[1]) ** 2]) AS fit
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS alpha FROM series)
    QUALIFY fit[2] <= min(fit[2]) OVER (PARTITION BY sku_id, warehouse_id) * (1 + 1e-9)
)
SELECT sku_id, warehouse_id, weeks, alpha, {_snap_to_zero_sql("fit[2]")} AS squared_error,
    {_snap_to_zero_sql("fit[1]")} AS predicted_quantity
FROM fits QUALIFY alpha = min(alpha) OVER (PARTITION BY sku_id, warehouse_id)
"""

INTERMITTENT_DEMAND_FORECAST = f"""
WITH demands AS (
    SELECT *, step - lag(step, 1, -1) OVER (PARTITION BY sku_id, warehouse_id ORDER BY step) AS gap
    FROM ({_INDEXED_WEEKLY_DEMAND}) WHERE quantity > 0
), smoothed AS (
    SELECT sku_id, warehouse_id, count(*) AS demand_weeks,
        list_reduce(list(quantity ORDER BY step), lambda s, y: 0.9 * s + 0.1 * y) AS smoothed_size,
        list_reduce(list(gap::DOUBLE ORDER BY step), lambda s, y: 0.9 * s + 0.1 * y) AS smoothed_interval
    FROM demands GROUP BY sku_id, warehouse_id
)
SELECT *, smoothed_size / smoothed_interval AS predicted_quantity FROM smoothed
"""

SEASONAL_SMOOTHING_FORECAST = f"""
WITH RECURSIVE sold AS ({_MONTHLY_SKU_DEMAND}), calendar AS (
    SELECT sku_id, unnest(generate_series(min(month_start), DATE '2023-09-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM sold GROUP BY sku_id
), series AS (
    SELECT sku_id, list(coalesce(quantity, 0) ORDER BY month_start) AS y
    FROM calendar LEFT JOIN sold USING (sku_id, month_start) GROUP BY sku_id HAVING count(*) >= 24
), smoothing AS (
    SELECT sku_id, y, 12 AS done, list_avg(y[1:12]) AS level, (list_avg(y[13:24]) - list_avg(y[1:12])) / 12 AS trend,
        [first_year - list_avg(y[1:12]) FOR first_year IN y[1:12]] AS season
    FROM series
    UNION ALL
    SELECT sku_id, y, done + 1, next_level, 0.1 * (next_level - level) + 0.9 * trend,
        list_append(season, 0.2 * (y[done + 1] - next_level) + 0.8 * season[done - 11])
    FROM (SELECT *, 0.3 * (y[done + 1] - season[done - 11]) + 0.7 * (level + trend) AS next_level FROM smoothing)
    WHERE done < len(y)
)
SELECT sku_id, horizon, (DATE '2023-09-01' + to_months(horizon))::DATE AS month_start,
    {_snap_to_zero_sql("greatest(level + horizon * trend + season[done - 12 + horizon], 0)")} AS predicted_quantity
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS horizon FROM smoothing WHERE done = len(y))
"""

WAREHOUSE_SEASONAL_FORECAST = f"""
WITH shares AS (
    SELECT sku_id, warehouse_id, sum(order_quantity) / sum(sum(order_quantity)) OVER (PARTITION BY sku_id) AS share
    FROM order_lines WHERE warehouse_id IS NOT NULL AND order_date BETWEEN DATE '2022-10-01' AND DATE '2023-09-30'
    GROUP BY sku_id, warehouse_id HAVING sum(order_quantity) > 0
)
SELECT * REPLACE (predicted_quantity * share AS predicted_quantity)
FROM shares JOIN ({SEASONAL_SMOOTHING_FORECAST}) USING (sku_id)
"""

DEMAND_LEVEL_SHIFTS = f"""
WITH cuts AS (
    SELECT sku_id, warehouse_id, week_start, avg(quantity) OVER earlier AS mean_before,
        avg(quantity) OVER later AS mean_after,
        1 - (step * var_pop(quantity) OVER earlier + (weeks - step) * var_pop(quantity) OVER later)
            / nullif(weeks * var_pop(quantity) OVER (PARTITION BY sku_id, warehouse_id), 0) AS r2
    FROM ({_INDEXED_WEEKLY_DEMAND})
    WINDOW
        earlier AS (PARTITION BY sku_id, warehouse_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY sku_id, warehouse_id ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY step >= 8 AND weeks - step >= 8 AND r2 >= 0.25 - 1e-9
)
SELECT * FROM cuts
QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY round(r2, 6) DESC, week_start) = 1
"""
