"""Warehouse inventory: reorder status, recent sales and weeks of stock left.

Inputs: ``inventory`` snapshots (``warehouse_id, product_id, stock_level,
reorder_point, location, timestamp``) and ``sales`` (``warehouse_id,
product_id, quantity_sold, timestamp``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.time import temporal_filter


def inventory_status(inventory: DataFrame) -> DataFrame:
    """Every snapshot labelled ``Reorder Needed`` at or below its reorder point."""
    status = F.when(F.col("stock_level") <= F.col("reorder_point"), "Reorder Needed").otherwise("Stock Sufficient")
    return inventory.select("warehouse_id", "product_id", "stock_level", "reorder_point", "location",
                            status.alias("reorder_status"), F.col("timestamp").alias("last_update"))


def recent_sales(sales: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Quantity and last sale per warehouse and product for sales after ``now - days``.

    The window has no upper bound, so later sales count too. Evaluate with the
    current ``now`` at read time: rows leave as the clock moves.
    """
    recent = temporal_filter(sales, "timestamp", now, newer_than=dt.timedelta(days=days))
    return recent.groupBy("warehouse_id", "product_id").agg(
        F.sum("quantity_sold").alias("total_quantity_sold"), F.max("timestamp").alias("last_sale"))


def demand_forecast(status: DataFrame, recent: DataFrame) -> DataFrame:
    """Per snapshot: weekly sales and whole weeks of stock remaining (integer division)."""
    j = status.join(recent, ["warehouse_id", "product_id"], "left")
    weekly = F.col("total_quantity_sold")
    remaining = (F.when(weekly == 0, F.lit(0).cast("long"))
                  .when(weekly.isNotNull(), F.expr("CAST(stock_level AS BIGINT) div total_quantity_sold")))
    return j.select("warehouse_id", "product_id", "stock_level", weekly.alias("weekly_sales"),
                    remaining.alias("stock_days_remaining"))
