"""Order flow between customers and per-minute outflow totals, plus the
derived fields of product-sale messages.

``flows``: ``customer_id, quant_in, tot_amnt_in, quant_out, tot_amnt_out, ts``
where a row is an inflow or an outflow (the other side NULL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.time import tumble

MINUTE = dt.timedelta(minutes=1)
SALES_TAX_RATE = 0.08


def out_1min(outflows: DataFrame) -> DataFrame:
    """Outflow quantity and amount per 1-minute window."""
    return (tumble(outflows, "ts", MINUTE).groupBy("window_end")
            .agg(F.sum("quant_out").alias("quant_out"), F.sum("tot_amnt_out").alias("tot_amnt_out")))


def customer_net_flow(inflows: DataFrame, outflows: DataFrame) -> DataFrame:
    """Per customer: quantity and amount in less out, summed over every
    (inflow, outflow) pair of the customer, as an inner join of the two streams
    would. Formed from per-customer sums and counts instead of the pairs."""
    i = inflows.groupBy("customer_id").agg(
        F.sum("quant_in").alias("__qi"), F.count("quant_in").alias("__nqi"),
        F.sum("tot_amnt_in").alias("__ai"), F.count("tot_amnt_in").alias("__nai"))
    o = outflows.groupBy("customer_id").agg(
        F.sum("quant_out").alias("__qo"), F.count("quant_out").alias("__nqo"),
        F.sum("tot_amnt_out").alias("__ao"), F.count("tot_amnt_out").alias("__nao"))
    j = i.join(o, "customer_id")
    # A pair with a NULL side adds nothing, so each sum is scaled by the
    # number of non-NULL partners; with no such pair at all the sum is NULL.
    net_q = F.when(F.col("__nqi") * F.col("__nqo") > 0,
                   F.col("__qi") * F.col("__nqo") - F.col("__qo") * F.col("__nqi"))
    net_a = F.when(F.col("__nai") * F.col("__nao") > 0,
                   F.col("__ai") * F.col("__nao") - F.col("__ao") * F.col("__nai"))
    return j.select("customer_id", net_q.alias("net_quantity"), net_a.alias("net_amount"))


def derive_sales_fields(sales: DataFrame, tax_rate: float = SALES_TAX_RATE) -> DataFrame:
    """Derived fields of product-sale messages.

    Input: ``transaction_id, product_id, quantity, list_price, discount_percent,
    unit_cost, sale_time``. Adds the discounted unit price, subtotal, tax,
    total, cost and profit (total less cost), rounded to cents, and the
    calendar parts of the sale time.
    """
    unit = F.col("list_price") * (1 - F.col("discount_percent"))
    subtotal = unit * F.col("quantity")
    tax = subtotal * tax_rate
    total = subtotal + tax
    cost = F.col("unit_cost") * F.col("quantity")
    t = F.col("sale_time")
    return sales.select(
        "transaction_id", "product_id", "quantity", "discount_percent",
        F.round(unit, 2).alias("unit_price"), F.round(subtotal, 2).alias("subtotal"),
        F.round(tax, 2).alias("tax_amount"), F.round(total, 2).alias("total_amount"),
        F.round(cost, 2).alias("cost_amount"), F.round(total - cost, 2).alias("profit_amount"),
        t.alias("timestamp"), F.to_date(t).alias("date"), F.hour(t).alias("hour"),
        F.date_format(t, "EEEE").alias("day_of_week"), F.date_format(t, "MMMM").alias("month"),
        F.concat(F.lit("Q"), F.quarter(t).cast("string")).alias("quarter"), F.year(t).alias("year"))
