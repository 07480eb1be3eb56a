"""DuckDB reference SQL for the ``plans.forecasting`` queries that do not need a fitted model."""

from stockcast.plans.features_sql import NEXT_WEEK_FEATURES

PREDICTION_SINK = f"""
SELECT sku_id, warehouse_id, year, month, week, lag_1 AS predicted_quantity FROM ({NEXT_WEEK_FEATURES})
"""
