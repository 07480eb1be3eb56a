"""DuckDB SQL equivalents of ``plans.reporting``."""

from stockcast.schemas import SALES

_SALES_AGG_EXPRS = "coalesce(sum(order_quantity), 0) AS quantity, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue"

MONTHLY_TREND = """
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, strftime(order_date, '%Y - %b') AS label,
    coalesce(sum(order_quantity), 0) AS quantity
FROM order_lines WHERE order_date IS NOT NULL GROUP BY ALL
"""

MONTH_LABELS = (
    f"SELECT year, month, right(label, 3) AS month_name, label FROM ({MONTHLY_TREND})"
)

SEASONAL_PROFILE = f"""
SELECT month, strftime(make_date(2000, month, 1), '%m %b') AS label, avg(quantity) AS quantity
FROM ({MONTHLY_TREND}) GROUP BY month
"""

WEEKDAY_PROFILE = """
SELECT (isodow(order_date) - 1)::INTEGER AS day_of_week, strftime(order_date, '%a') AS label,
    avg(order_quantity) AS quantity
FROM order_lines WHERE order_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_TYPE_TOTALS = f"SELECT customer_type AS label, {_SALES_AGG_EXPRS} FROM order_lines WHERE label IS NOT NULL GROUP BY 1"

WAREHOUSE_TOTALS = f"SELECT warehouse_id AS label, {_SALES_AGG_EXPRS} FROM order_lines WHERE label IS NOT NULL GROUP BY 1"

PEAK_GROUP_TOTALS = f"""
SELECT dimension, max(quantity) * 1.25 AS quantity_bound, max(revenue)::DOUBLE * 1.25 AS revenue_bound
FROM (
    SELECT 'customer_type' AS dimension, * FROM ({CUSTOMER_TYPE_TOTALS})
    UNION ALL SELECT 'warehouse_id', * FROM ({WAREHOUSE_TOTALS})
) GROUP BY dimension
"""

SPLIT_BY_DATE = """
SELECT *, CASE order_date < DATE '2023-02-28' WHEN true THEN 'train' WHEN false THEN 'test' END AS split
FROM order_lines
"""

DAILY_DEMAND_BY_SPLIT = f"""
SELECT split, order_date, order_date::VARCHAR AS label, coalesce(sum(order_quantity), 0) AS quantity
FROM ({SPLIT_BY_DATE}) WHERE order_date IS NOT NULL GROUP BY ALL
"""

SALES_EXPLORATION_REPORT = f"""
SELECT 'customer_type' AS section, * FROM ({CUSTOMER_TYPE_TOTALS})
UNION ALL SELECT 'warehouse', * FROM ({WAREHOUSE_TOTALS})
UNION ALL SELECT 'month', label, quantity, NULL FROM ({MONTHLY_TREND})
UNION ALL SELECT 'season', label, quantity, NULL FROM ({SEASONAL_PROFILE})
UNION ALL SELECT 'weekday', label, quantity, NULL FROM ({WEEKDAY_PROFILE})
UNION ALL SELECT split, label, quantity, NULL FROM ({DAILY_DEMAND_BY_SPLIT})
"""

YEAR_OVER_YEAR = f"""
WITH trend AS ({MONTHLY_TREND}), grid AS (
    SELECT year, unnest((SELECT list(DISTINCT month) FROM trend)) AS month FROM (SELECT DISTINCT year FROM trend)
)
SELECT grid.year, grid.month, strftime(make_date(2000, grid.month, 1), '%b') AS month_label, this.quantity,
    earlier.quantity AS previous_quantity, this.quantity / nullif(earlier.quantity, 0) AS ratio
FROM grid
LEFT JOIN trend this ON this.year = grid.year AND this.month = grid.month
LEFT JOIN trend earlier ON earlier.year = grid.year - 1 AND earlier.month = grid.month
"""

PREVIEW_ROWS = (
    f"SELECT * FROM order_lines ORDER BY order_date, {', '.join(SALES.names)} LIMIT 5"
)

CALENDAR_FEATURES = """
SELECT *, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
    month(order_date)::INTEGER AS month, day(order_date)::INTEGER AS day_of_month,
    (isodow(order_date) - 1)::INTEGER AS day_of_week, week(order_date)::INTEGER AS week_of_year,
    strftime(order_date, '%m %b') AS date_and_month, date_trunc('week', order_date)::DATE AS week_start
FROM order_lines
"""

PERIOD_FEATURES = """
SELECT *, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, week(order_date)::INTEGER AS week
FROM order_lines
"""

WEEK_START = (
    "SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM order_lines"
)

SALES_CUBE = f"""
SELECT grouping(year, warehouse_id, customer_type)::INTEGER AS level, year, warehouse_id, customer_type,
    count(*) AS line_count, count(DISTINCT order_number) AS order_count, {_SALES_AGG_EXPRS}
FROM ({PERIOD_FEATURES}) GROUP BY CUBE (year, warehouse_id, customer_type) HAVING count(*) > 0
"""

REGIONAL_SALES_ROLLUP = f"""
WITH located AS (
    SELECT coalesce(trim(country, ' '), '(unknown)') AS country, coalesce(trim(province, ' '), '(unknown)') AS province,
        coalesce(warehouse_id, '(unknown)') AS site, order_quantity, revenue
    FROM order_lines LEFT JOIN warehouses ON warehouse_id = warehouse_code
)
SELECT CASE grouping(country, province, site)
        WHEN 0 THEN 'warehouse' WHEN 1 THEN 'province' WHEN 3 THEN 'country' ELSE 'total' END AS level,
    country, province, site AS warehouse_id, count(*) AS line_count, {_SALES_AGG_EXPRS}
FROM located GROUP BY ROLLUP (country, province, site) HAVING count(*) > 0
"""

TOP_SKUS_PER_WAREHOUSE = f"""
WITH yearly AS (
    SELECT warehouse_id, year, sku_id, {_SALES_AGG_EXPRS} FROM ({PERIOD_FEATURES})
    WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT warehouse_id, year,
    (row_number() OVER (PARTITION BY warehouse_id, year ORDER BY revenue DESC, sku_id))::INTEGER AS position, sku_id,
    (SELECT min(sku_name) FROM sku_names WHERE sku_names.sku_id = yearly.sku_id) AS sku_name, quantity, revenue
FROM yearly QUALIFY position <= 10
"""

VENDOR_MARGIN = """
WITH offers AS (
    SELECT sku_id, lower(trim(vendor_name, ' ')) AS vendor, cost_per_sku FROM inventory
    WHERE vendor <> '' AND cost_per_sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY cost_per_sku, vendor) = 1
), totals AS (
    SELECT vendor, year(order_date)::INTEGER AS year, count(DISTINCT sku_id) AS sku_count,
        sum(revenue)::DECIMAL(28, 2) AS revenue, sum(order_quantity * cost_per_sku) AS cost_of_goods
    FROM order_lines JOIN offers USING (sku_id)
    WHERE order_date IS NOT NULL AND order_quantity IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT *, if(abs(revenue - cost_of_goods) < 1e-6, 0, revenue - cost_of_goods) AS margin FROM totals
"""

_AUDIT_RULES = {
    **{f"null_{name}": f"{name} IS NULL" for name in SALES.names},
    "repeated_row": "copy_number > 1",
    "zero_quantity": "order_quantity = 0",
    "negative_quantity": "order_quantity < 0",
    "revenue_mismatch": "round(abs(revenue - order_quantity * unit_sale_price), 6) > 0.01",
    "post_dated": "order_date > DATE '2023-09-30'",
    "unnamed_sku": "sku_id IN (SELECT sku_id FROM order_lines EXCEPT SELECT sku_id FROM sku_names)",
    "unstocked_sku": "sku_id IN (SELECT sku_id FROM order_lines EXCEPT SELECT sku_id FROM inventory)",
    "unknown_warehouse": """warehouse_id IN (
        SELECT warehouse_id FROM order_lines EXCEPT SELECT warehouse_code FROM warehouses)""",
}

SALES_QUALITY_AUDIT = f"""
WITH lines AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(SALES.names)}) AS copy_number FROM order_lines)
""" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER ({failure_predicate}) AS failing_rows, count(*) AS total_rows FROM lines"
    for rule, failure_predicate in _AUDIT_RULES.items()
)

DEMAND_OUTLIERS = """
WITH centred AS (
    SELECT order_number, order_date, sku_id, warehouse_id, order_quantity,
        median(order_quantity) OVER (PARTITION BY sku_id) AS median_quantity
    FROM order_lines WHERE sku_id IS NOT NULL AND order_quantity > 0
)
SELECT *, median(abs(order_quantity - median_quantity)) OVER (PARTITION BY sku_id) AS median_deviation FROM centred
QUALIFY median_deviation > 0 AND abs(order_quantity - median_quantity) > 5 * median_deviation
"""

PRICE_ELASTICITY = """
SELECT * REPLACE (if(abs(elasticity) < 1e-9, 0, elasticity) AS elasticity) FROM (
    SELECT sku_id, count(*) AS line_count, count(DISTINCT unit_sale_price) AS price_count,
        regr_slope(ln(order_quantity), ln(unit_sale_price)) AS elasticity
    FROM order_lines WHERE sku_id IS NOT NULL AND order_quantity > 0 AND unit_sale_price > 0
    GROUP BY sku_id HAVING price_count >= 2
)
"""

LOOKALIKE_SKUS = """
SELECT sku_id, listed_sku_id, count(*) AS line_count, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM order_lines ANTI JOIN sku_names USING (sku_id)
JOIN (SELECT upper(trim(sku_id, ' ')) AS plain, min(sku_id) AS listed_sku_id FROM sku_names GROUP BY plain)
    ON plain = upper(trim(sku_id, ' '))
GROUP BY ALL
"""

PROMOTION_LIFT = f"""
WITH weeks AS (
    SELECT sku_id, week_start, sum(order_quantity) AS quantity, weighted_avg(unit_sale_price, order_quantity) AS price
    FROM ({WEEK_START})
    WHERE sku_id IS NOT NULL AND week_start IS NOT NULL AND order_quantity > 0 AND unit_sale_price > 0
    GROUP BY sku_id, week_start
), marked AS (
    SELECT *, median(price) OVER (PARTITION BY sku_id) AS usual_price,
        round(1 - price / usual_price, 6) >= 0.1 AS promoted
    FROM weeks
)
SELECT sku_id, usual_price, count(*) FILTER (promoted) AS promoted_weeks,
    avg(quantity) FILTER (promoted) AS promoted_quantity, avg(quantity) FILTER (NOT promoted) AS usual_quantity,
    promoted_quantity / usual_quantity AS lift
FROM marked GROUP BY sku_id, usual_price HAVING promoted_weeks > 0
"""
