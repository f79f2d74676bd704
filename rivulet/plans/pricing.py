"""Dynamic pricing from running stock levels.

Inputs: ``inventory`` (``product_id, product_name, stock_level,
reorder_threshold, base_price decimal(18,4)``), and ``purchases`` and
``restocks`` events (``product_id, quantity, time``). Stock is tracked per
product and minute; prices follow the stock category; sales are priced at the
price listed in their minute.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rivulet.operators.ranking import global_rank, latest_per_key
from rivulet.operators.time import tumble

MINUTE = dt.timedelta(minutes=1)
PRICE = DecimalType(18, 4)

# Stock categories: below LOW_BELOW is Low, up to MEDIUM_MAX inclusive Medium, else High.
LOW_BELOW = 20
MEDIUM_MAX = 50
# Price factors per category.
LOW_FACTOR = Decimal("1.20")
HIGH_FACTOR = Decimal("0.90")


def stock_category(level: Column) -> Column:
    return (F.when(level < LOW_BELOW, "Low")
             .when(level.between(LOW_BELOW, MEDIUM_MAX), "Medium")
             .otherwise("High"))


def _per_minute(events: DataFrame, name: str) -> DataFrame:
    return (tumble(events, "time", MINUTE).groupBy("product_id", "window_start")
            .agg(F.sum("quantity").alias(name)))


def product_stock_status(inventory: DataFrame, purchases: DataFrame, restocks: DataFrame) -> DataFrame:
    """Per product and active minute: opening stock plus cumulative restocks
    less purchases, classed Low, Medium or High. A product with no activity
    gives one row with a NULL window."""
    moves = (_per_minute(purchases, "__bought")
             .join(_per_minute(restocks, "__added"), ["product_id", "window_start"], "full")
             .fillna(0, ["__bought", "__added"]))
    running = Window.partitionBy("product_id").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return stock_status(inventory, moves.select(
        "product_id", "window_start", F.sum(F.col("__added") - F.col("__bought")).over(running).alias("net")))


def stock_status(inventory: DataFrame, levels: DataFrame) -> DataFrame:
    """Stock and its class for each product and minute of ``levels`` (``product_id, window_start, net``): ``net`` is what
    has come in since the opening stock, less what has gone out."""
    current = (F.col("stock_level") + F.coalesce("net", F.lit(0))).cast("long")
    return (inventory.join(levels, "product_id", "left").withColumn("current_inventory", current)
             .select("product_id", "product_name", F.col("window_start").alias("inventory_window"),
                     "current_inventory", "base_price", "reorder_threshold",
                     stock_category(F.col("current_inventory")).alias("stock_level_category")))


def dynamic_pricing_mv(stock: DataFrame) -> DataFrame:
    """Listed price: base x 1.20 when stock is Low, x 0.90 when High, rounded
    half away from zero to cents in exact decimals."""
    base = F.col("base_price")
    price = (F.when(F.col("stock_level_category") == "Low", F.round(base * F.lit(LOW_FACTOR), 2))
              .when(F.col("stock_level_category") == "Medium", base)
              .when(F.col("stock_level_category") == "High", F.round(base * F.lit(HIGH_FACTOR), 2)))
    return stock.select("product_id", "product_name", "inventory_window", "current_inventory",
                        "stock_level_category", "base_price", price.cast(PRICE).alias("new_price"))


def _priced(purchases: DataFrame, pricing: DataFrame) -> DataFrame:
    """Units bought per product and minute, with the name and price ``listed`` then.

    A purchase of a known product gives its minute a stock row, so that row has
    the price in force. ``listed`` is NULL for other purchases.
    """
    listed = (pricing.select("product_id", F.col("inventory_window").alias("window_start"), "product_name", "new_price")
              .groupBy("product_id", "window_start").agg(F.max(F.struct("product_name", "new_price")).alias("listed")))
    priced = _per_minute(purchases, "quantity").join(listed, ["product_id", "window_start"], "left")
    untimed = purchases.where(F.col("time").isNull()).select("product_id", F.col("quantity").cast("long"))
    return priced.select("product_id", "quantity", "listed").unionByName(untimed, allowMissingColumns=True)


def sales_profit(purchases: DataFrame, pricing: DataFrame) -> DataFrame:
    """Units and revenue per product, each purchase priced at the price listed in its minute."""
    p = _priced(purchases, pricing).select("product_id", "quantity", "listed.*")
    revenue = F.col("new_price") * F.col("quantity").cast(DecimalType(18, 0))
    return (p.groupBy("product_id", "product_name")
             .agg(F.sum("quantity").alias("total_purchased"), F.sum(revenue).alias("total_profit")))


def excess_inventory(stock: DataFrame, width: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per product and window: summed stock snapshots against 1.5 x the mean reorder threshold."""
    w = tumble(stock.where(F.col("inventory_window").isNotNull()), "inventory_window", width)
    g = (w.groupBy("product_id", "product_name", "window_start")
          .agg(F.sum("current_inventory").alias("current_inventory"),
               F.avg("reorder_threshold").cast("double").alias("reorder_level")))
    status = F.when(F.col("current_inventory") > 1.5 * F.col("reorder_level"), "Excess").otherwise("Normal")
    return g.withColumn("inventory_status", status)


def demand_elasticity(purchases: DataFrame, pricing: DataFrame, stock: DataFrame) -> DataFrame:
    """Quantity and revenue per product and price paid, each priced purchase
    counted once per stock row of its product.

    The fan-out only scales sums, so it is applied as a multiplier (the stock
    row count per product) instead of building the joined pairs.
    """
    p = _priced(purchases, pricing).where(F.col("listed").isNotNull()).select("product_id", "quantity", "listed.*")
    fan = stock.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
    j = p.join(fan, "product_id")
    qty = F.col("quantity") * F.col("__n")
    g = (j.groupBy("product_id", "product_name", F.col("new_price").alias("price_range"))
          .agg(F.sum(qty).alias("total_quantity"),
               F.sum(F.col("new_price") * qty.cast(DecimalType(18, 0))).cast(DecimalType(38, 4))
               .alias("total_revenue")))
    return g.withColumn("avg_quantity_sold", F.col("total_quantity").cast("double"))


def _latest_window(df: DataFrame, columns: list[str]) -> DataFrame:
    order = [F.col("inventory_window").isNotNull(), F.col("inventory_window")]
    return latest_per_key(df, ["product_id"], order, columns)


def serve_latest_price(pricing: DataFrame) -> DataFrame:
    """Newest base and listed price per product."""
    return _latest_window(pricing, ["product_name", "base_price", "new_price", "inventory_window"])


def serve_latest_stock(stock: DataFrame) -> DataFrame:
    """Newest stock level and category per product."""
    return _latest_window(stock, ["current_inventory", "stock_level_category", "inventory_window"])


def serve_sales_by_price(elasticity: DataFrame) -> DataFrame:
    """Quantity and revenue per product and price, for a chart."""
    return (elasticity.groupBy("product_id", "price_range")
            .agg(F.sum("total_quantity").alias("quantity"),
                 F.sum("total_revenue").cast(DecimalType(38, 4)).alias("revenue")))


def serve_product_ranking(profit: DataFrame) -> DataFrame:
    """Products ranked by revenue and by units sold (1 = best; ties by product id)."""
    named = profit.where(F.col("product_name").isNotNull())
    ranked = global_rank(named, [F.desc_nulls_last("total_profit"), F.asc("product_id")], "revenue_rank")
    ranked = global_rank(ranked, [F.desc_nulls_last("total_purchased"), F.asc("product_id")], "units_rank")
    return ranked.select("product_id", "product_name", "total_profit", "total_purchased",
                         F.col("revenue_rank").cast("int"), F.col("units_rank").cast("int"))
