"""DuckDB SQL equivalents of the queries in ``plans.stock``."""

from stockcast.plans.features_sql import WEEKLY_DEMAND
from stockcast.plans.loading_sql import CLEAN_SALES, CLEAN_STOCK

STOCK_POSITIONS = """
SELECT sku_id, warehouse_id, count(*) AS inventory_rows, coalesce(sum(current_inventory_quantity), 0) AS stock,
    coalesce(sum(total_value), 0) AS stock_value, max(cost_per_sku) AS cost_per_sku, min(vendor_name) AS vendor_name,
    max(average_lead_time) FILTER (average_lead_time >= 0) AS usual,
    max(maximum_lead_time) FILTER (maximum_lead_time >= 0) AS longest
FROM inventory WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY sku_id, warehouse_id
"""

STOCK_SALES_RECONCILIATION = f"""
SELECT sku_id, warehouse_id, coalesce(held.inventory_rows, 0) AS inventory_rows, coalesce(stock, 0) AS stock,
    coalesce(lines, 0) AS line_count, coalesce(quantity, 0) AS sold_quantity, last_order_date,
    CASE WHEN lines IS NULL THEN 'stocked_only' WHEN held.stock IS NULL THEN 'sold_only' ELSE 'both' END AS status
FROM ({STOCK_POSITIONS}) held FULL JOIN (
    SELECT sku_id, warehouse_id, count(*) AS lines, sum(order_quantity) AS quantity, max(order_date) AS last_order_date
    FROM order_lines WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY ALL
) USING (sku_id, warehouse_id)
"""

REORDER_POINTS = f"""
WITH days AS (
    SELECT *, DATE '2023-09-30' - unnest(range(365))::INTEGER AS order_date FROM ({STOCK_POSITIONS})
), sold AS (
    SELECT sku_id, warehouse_id, order_date, sum(order_quantity) AS quantity FROM order_lines GROUP BY ALL
), demand AS (
    SELECT sku_id, warehouse_id, stock, usual, longest, avg(coalesce(quantity, 0)) AS daily_mean,
        stddev_samp(coalesce(quantity, 0)) AS daily_deviation
    FROM days LEFT JOIN sold USING (sku_id, warehouse_id, order_date) GROUP BY ALL
)
SELECT * EXCLUDE (usual, longest),
    if(longest IS NULL, NULL, 1.645 * daily_deviation * sqrt(usual))
        + greatest(daily_mean, 0) * greatest(longest - usual, 0) AS safety_stock,
    greatest(daily_mean, 0) * usual + safety_stock AS reorder_point, stock < round(reorder_point, 6) AS reorder
FROM demand
"""

STOCK_COVER = f"""
WITH activity AS (
    SELECT sku_id, warehouse_id, stock, stock_value,
        coalesce(sum(order_quantity) FILTER (order_date > DATE '2023-09-30' - 90), 0) AS recent_quantity,
        (DATE '2023-09-30' - max(order_date) FILTER (order_quantity > 0))::INTEGER AS idle_days
    FROM ({STOCK_POSITIONS})
    LEFT JOIN (SELECT * FROM order_lines WHERE order_date <= DATE '2023-09-30') USING (sku_id, warehouse_id)
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN stock <= 0 THEN 'out' WHEN recent_quantity <= 0 THEN 'dead' ELSE 'moving' END AS status,
    if(status = 'moving', 90 * stock / recent_quantity, NULL) AS days_of_cover
FROM activity
"""

STOCK_TRANSFERS = f"""
WITH located AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon
    FROM ({REORDER_POINTS}) JOIN warehouses ON warehouse_id = warehouse_code WHERE latitude + longitude IS NOT NULL
)
SELECT sku_id, short.warehouse_id, donor.warehouse_id AS from_warehouse_id,
    2 * 6371 * asin(sqrt(
        sin((donor.lat - short.lat) / 2) ** 2 + cos(short.lat) * cos(donor.lat) * sin((donor.lon - short.lon) / 2) ** 2
    )) AS distance_km,
    least(short.reorder_point - short.stock, donor.stock - donor.reorder_point) AS transfer_quantity
FROM located short JOIN located donor USING (sku_id)
WHERE short.reorder AND donor.stock > round(donor.reorder_point, 6)
WINDOW nearest AS (PARTITION BY sku_id, short.warehouse_id ORDER BY round(distance_km, 6), from_warehouse_id)
QUALIFY row_number() OVER nearest = 1
"""

COLD_START_FORECAST = f"""
WITH history AS (SELECT * FROM ({WEEKLY_DEMAND}) WHERE (year, month, week) < (2023, 10, 40))
SELECT sku_id, warehouse_id, coalesce(periods, 0) AS history_rows,
    CASE WHEN by_pair IS NOT NULL THEN 'pair' WHEN by_sku IS NOT NULL THEN 'sku'
        WHEN by_site IS NOT NULL THEN 'warehouse' ELSE 'none' END AS basis,
    coalesce(by_pair, by_sku, by_site, 0) AS predicted_quantity
FROM ({STOCK_POSITIONS})
LEFT JOIN (
    SELECT sku_id, warehouse_id, count(*) AS periods, avg(order_quantity) AS by_pair FROM history GROUP BY ALL
) USING (sku_id, warehouse_id)
LEFT JOIN (SELECT sku_id, avg(order_quantity) AS by_sku FROM history GROUP BY ALL) USING (sku_id)
LEFT JOIN (SELECT warehouse_id, avg(order_quantity) AS by_site FROM history GROUP BY ALL) USING (warehouse_id)
WHERE history_rows < 7
"""

SALES_COST_AS_OF = f"""
SELECT line.row_id, line.sku_id, line.warehouse_id, order_date, order_quantity, counted.exported_at::DATE AS counted_on,
    cost_per_sku, order_quantity * cost_per_sku AS cost_of_goods
FROM ({CLEAN_SALES}) line LEFT JOIN (SELECT * FROM ({CLEAN_STOCK}) WHERE cost_per_sku IS NOT NULL) counted
    ON line.sku_id = counted.sku_id AND line.warehouse_id = counted.warehouse_id
    AND counted.exported_at::DATE <= order_date
WHERE line.sku_id IS NOT NULL AND line.warehouse_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line.row_id ORDER BY counted.exported_at DESC, counted.row_id DESC) = 1
"""

REORDER_SERVICE_LEVELS = f"""
WITH windows AS (
    SELECT sku_id, warehouse_id, reorder_point, ceil(usual)::BIGINT AS lead_days,
        DATE '2023-09-30' - unnest(range(366 - lead_days))::INTEGER AS last_day
    FROM ({REORDER_POINTS}) JOIN ({STOCK_POSITIONS}) USING (sku_id, warehouse_id)
    WHERE reorder_point IS NOT NULL AND usual > 0
), demand AS (
    SELECT windows.*, coalesce(sum(order_quantity), 0) AS quantity
    FROM windows LEFT JOIN order_lines line
        ON line.sku_id = windows.sku_id AND line.warehouse_id = windows.warehouse_id
        AND last_day - order_date BETWEEN 0 AND lead_days - 1
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, reorder_point, lead_days, count(*) AS windows,
    count(*) FILTER (round(quantity, 6) > round(reorder_point, 6)) AS short_windows,
    1 - short_windows / count(*) AS service_level
FROM demand GROUP BY 1, 2, 3, 4
"""

INVENTORY_TURNOVER = f"""
WITH costed AS (SELECT * FROM ({STOCK_POSITIONS}) WHERE cost_per_sku IS NOT NULL), sold AS (
    SELECT warehouse_id, sum(revenue) AS earned, sum(order_quantity * cost_per_sku) AS spent
    FROM order_lines JOIN costed USING (sku_id, warehouse_id)
    WHERE order_date BETWEEN DATE '2022-10-01' AND DATE '2023-09-30' AND order_quantity + revenue IS NOT NULL
    GROUP BY warehouse_id
)
SELECT warehouse_id, stock_value, coalesce(earned, 0)::DECIMAL(28, 2) AS revenue, coalesce(spent, 0) AS cost_of_goods,
    if(stock_value > 0, cost_of_goods / stock_value, NULL) AS turns,
    if(stock_value > 0, (revenue - cost_of_goods) / stock_value, NULL) AS margin_on_stock
FROM (SELECT warehouse_id, sum(stock_value) AS stock_value FROM costed GROUP BY ALL) LEFT JOIN sold USING (warehouse_id)
"""

STOCK_COUNT_VARIANCE = f"""
WITH lines AS (
    SELECT * FROM ({CLEAN_SALES}) WHERE order_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, sku_id ORDER BY exported_at DESC, row_id DESC) = 1
), counts AS (
    SELECT sku_id, warehouse_id, exported_at::DATE AS counted_on,
        last(current_inventory_quantity ORDER BY exported_at, row_id) AS opening_stock
    FROM ({CLEAN_STOCK})
    WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND current_inventory_quantity IS NOT NULL
    GROUP BY 1, 2, 3
), spells AS (
    SELECT *, lead(counted_on) OVER pair AS next_counted_on, lead(opening_stock) OVER pair AS closing_stock FROM counts
    WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY counted_on) QUALIFY next_counted_on IS NOT NULL
)
SELECT spells.sku_id, spells.warehouse_id, counted_on, opening_stock, coalesce(sum(order_quantity), 0) AS sold_quantity,
    next_counted_on, closing_stock, closing_stock - opening_stock + sold_quantity AS implied_receipts
FROM spells LEFT JOIN lines ON lines.sku_id = spells.sku_id AND lines.warehouse_id = spells.warehouse_id
    AND order_date >= counted_on AND order_date < next_counted_on
GROUP BY 1, 2, 3, 4, 6, 7
"""
