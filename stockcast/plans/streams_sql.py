"""DuckDB SQL equivalents of the queries in ``plans.streams``, computed in a single batch over all rows."""

from stockcast.plans.classification_sql import WEEKLY_SALES_PER_SKU
from stockcast.plans.features_sql import NEXT_WEEK_FEATURES
from stockcast.plans.loading_sql import CLEAN_SALES, STOCK_COUNTS
from stockcast.plans.stock_sql import STOCK_POSITIONS
from stockcast.schemas import SALES

STREAM_SALES_INGEST = f"""
SELECT sent.file_name, count(taken.row_id) AS accepted_rows, count(*) - count(taken.row_id) AS rejected_rows,
    coalesce(sum(taken.order_quantity), 0) AS quantity, coalesce(sum(taken.revenue), 0)::DECIMAL(28, 2) AS revenue,
    min(taken.order_date) AS first_order_date, max(taken.order_date) AS last_order_date
FROM order_export sent LEFT JOIN ({CLEAN_SALES}) taken ON sent.row_id = taken.row_id GROUP BY sent.file_name
"""

STREAM_SALES_DEDUP = f"""
SELECT DISTINCT {", ".join(SALES.names)} FROM ({CLEAN_SALES}) WHERE concat({", ".join(SALES.names)}) <> ''
"""

STREAM_DAILY_CLOSE = f"""
SELECT warehouse_id, order_date,
    count(*) FILTER (delay <= 7) AS on_time_lines,
    coalesce(sum(order_quantity) FILTER (delay <= 7), 0) AS on_time_quantity,
    count(*) FILTER (delay > 7) AS late_lines, coalesce(sum(order_quantity) FILTER (delay > 7), 0) AS late_quantity,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, exported_at::DATE - order_date AS delay FROM ({CLEAN_SALES}))
WHERE warehouse_id IS NOT NULL AND order_date IS NOT NULL GROUP BY warehouse_id, order_date
"""

STREAM_WEEKLY_SKU_SALES = f"SELECT * FROM ({WEEKLY_SALES_PER_SKU}) WHERE sku_id IS NOT NULL AND week_start IS NOT NULL"

STREAM_NEXT_WEEK_FEATURES = NEXT_WEEK_FEATURES

STREAM_DEMAND_SPIKES = f"""
WITH weeks AS ({STREAM_WEEKLY_SKU_SALES})
SELECT this.sku_id, this.week_start, this.quantity, avg(earlier.quantity) AS baseline, this.quantity / baseline AS ratio
FROM (SELECT *, week_start - unnest([7, 14, 21]) AS earlier_week FROM weeks) this
JOIN weeks earlier ON earlier.sku_id = this.sku_id AND earlier.week_start = earlier_week AND earlier.quantity > 0
GROUP BY 1, 2, 3 HAVING count(*) = 3 AND this.quantity > sum(earlier.quantity)
"""

STREAM_LATEST_STOCK = f"""
SELECT sku_id, warehouse_id, exported_at AS counted_at, current_inventory_quantity, cost_per_sku, total_value,
    lag(current_inventory_quantity) OVER pair AS previous_quantity
FROM ({STOCK_COUNTS}) WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY exported_at)
QUALIFY lead(exported_at) OVER pair IS NULL
"""

STREAM_STOCK_DEPLETION = f"""
SELECT sku_id, warehouse_id, stock AS opening_stock, coalesce(sum(order_quantity), 0) AS sold_quantity,
    stock - sold_quantity AS remaining_stock, min(order_date) FILTER (sold_so_far >= stock) AS stockout_date
FROM (
    SELECT *,
        sum(coalesce(order_quantity, 0)) OVER (PARTITION BY sku_id, warehouse_id ORDER BY order_date) AS sold_so_far
    FROM ({CLEAN_SALES}) JOIN ({STOCK_POSITIONS}) USING (sku_id, warehouse_id) WHERE order_date > DATE '2023-09-30'
) GROUP BY sku_id, warehouse_id, stock
"""
