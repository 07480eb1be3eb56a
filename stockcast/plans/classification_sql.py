"""DuckDB reference SQL for the ``plans.classification`` queries."""


def _abc(partition_clause: str = "", value_column: str = "revenue") -> str:
    running_total = f"sum({value_column}) OVER ({partition_clause} ORDER BY {value_column} DESC) * sign(sum({value_column}) OVER ({partition_clause}))"
    total = f"nullif(abs(sum({value_column}) OVER ({partition_clause})), 0)"
    return f"CASE WHEN {running_total} <= 0.8 * {total} THEN 'A' WHEN {running_total} <= 0.95 * {total} THEN 'B' ELSE 'C' END"


_XYZ_CASE_EXPR = """CASE WHEN round(stddev_samp(quantity), 6) < 10 THEN 'X[SD]'
    WHEN round(stddev_samp(quantity), 6) <= 20 THEN 'Y[VD]' ELSE 'Z[UD]' END"""

REVENUE_PER_SKU = "SELECT sku_id, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue FROM order_lines GROUP BY ALL"

SORT_BY_REVENUE = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, sku_id NULLS LAST) AS position FROM ({REVENUE_PER_SKU})
"""

WEEKLY_SALES_PER_SKU = """
SELECT sku_id, date_trunc('week', order_date)::DATE AS week_start, count(*) AS line_count,
    sum(order_quantity) AS quantity, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM order_lines GROUP BY ALL
"""

SKU_DEMAND_VARIABILITY = f"""
SELECT sku_id, count(quantity) AS weeks, avg(quantity) AS mean_quantity, stddev_samp(quantity) AS sales_variability,
    CASE WHEN avg(quantity) > 0 THEN stddev_samp(quantity) / avg(quantity) END AS variation, {_XYZ_CASE_EXPR} AS xyz_category
FROM ({WEEKLY_SALES_PER_SKU}) WHERE sku_id IS NOT NULL GROUP BY sku_id
"""

SALES_VARIABILITY = f"SELECT sku_id, sales_variability FROM ({SKU_DEMAND_VARIABILITY})"

XYZ_CLASS = f"SELECT sku_id, xyz_category FROM ({SKU_DEMAND_VARIABILITY})"

REVENUE_INVENTORY_JOIN = f"""
SELECT inventory.sku_id, sold.sku_id AS sold_sku_id, revenue
FROM inventory FULL JOIN ({REVENUE_PER_SKU}) sold ON inventory.sku_id = sold.sku_id
"""

DEFAULT_ZERO_REVENUE = (
    f"SELECT sku_id, coalesce(revenue, 0) AS revenue FROM ({REVENUE_INVENTORY_JOIN})"
)

RUNNING_REVENUE = f"""
SELECT *, (sum(revenue) OVER (ORDER BY revenue DESC))::DECIMAL(28, 2) AS running_revenue FROM ({DEFAULT_ZERO_REVENUE})
"""

CUMULATIVE_REVENUE_SHARE = f"""
SELECT sku_id, revenue, running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share FROM ({RUNNING_REVENUE})
"""

ABC_CLASS = f"SELECT sku_id, {_abc()} AS abc_category FROM ({DEFAULT_ZERO_REVENUE})"

ABC_XYZ = f"SELECT * FROM ({ABC_CLASS}) JOIN ({XYZ_CLASS}) USING (sku_id)"

INSERT_SELECT = f"SELECT abc_category, xyz_category, count(*) AS row_count FROM ({ABC_XYZ}) GROUP BY ALL"

CLASS_JOIN = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({ABC_XYZ}))
JOIN ({REVENUE_PER_SKU}) USING (sku_id)
JOIN (SELECT sku_id, coalesce(sum(total_value), 0) AS stock_value FROM inventory GROUP BY ALL) USING (sku_id)
"""

ABC_XYZ_MATRIX = f"""
SELECT abc_category, xyz_category, count(sku_id) AS sku_count, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(stock_value), 0) AS stock_value
FROM (
    SELECT abc_category, unnest(['X[SD]', 'Y[VD]', 'Z[UD]']) AS xyz_category
    FROM (SELECT unnest(['A', 'B', 'C']) AS abc_category)
)
LEFT JOIN ({CLASS_JOIN}) USING (abc_category, xyz_category)
GROUP BY ALL
"""

SKU_REVENUE_PARETO = f"""
WITH skus AS (
    SELECT sku_id, coalesce(stocked, false) AS stocked, coalesce(revenue, 0) AS revenue
    FROM ({REVENUE_PER_SKU}) FULL JOIN (SELECT DISTINCT sku_id, true AS stocked FROM inventory) USING (sku_id)
    WHERE sku_id IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, sku_id) AS position,
    (sum(revenue) OVER (ORDER BY revenue DESC))::DECIMAL(28, 2) AS running_revenue,
    running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share, {_abc()} AS abc_category
FROM skus
"""

ABC_XYZ_BY_WAREHOUSE = f"""
WITH weeks AS (
    SELECT sku_id, warehouse_id, date_trunc('week', order_date), sum(order_quantity) AS quantity, sum(revenue) AS earned
    FROM order_lines WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT sku_id, warehouse_id, coalesce(sum(earned), 0)::DECIMAL(28, 2) AS revenue, {_XYZ_CASE_EXPR} AS xyz_category
    FROM weeks GROUP BY sku_id, warehouse_id
)
SELECT sku_id, warehouse_id, revenue, {_abc("PARTITION BY warehouse_id")} AS abc_category, xyz_category FROM pairs
"""

ABC_CLASS_MIGRATION = f"""
WITH quarterly AS (
    SELECT sku_id, date_trunc('quarter', order_date)::DATE AS quarter_start, coalesce(sum(revenue), 0) AS revenue
    FROM order_lines WHERE sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), arriving AS (
    SELECT sku_id, quarter_start, {_abc("PARTITION BY quarter_start")} AS class FROM quarterly
), leaving AS (
    SELECT sku_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, class FROM arriving
)
SELECT quarter_start, coalesce(leaving.class, 'none') AS from_class, coalesce(arriving.class, 'none') AS to_class,
    count(*) AS sku_count
FROM leaving FULL JOIN arriving USING (sku_id, quarter_start)
WHERE quarter_start IN (SELECT quarter_start FROM arriving INTERSECT SELECT quarter_start FROM leaving)
GROUP BY ALL
"""
