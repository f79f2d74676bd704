"""Smart-meter energy balance and billing.

Inputs: ``consumed`` (``consumption_time, meter_id, energy_consumed``),
``produced`` (``production_time, meter_id, energy_produced``) and ``accounts``
(``customer_id, meter_id, address, price_plan``). Readings are summed per meter
into 5-minute windows; bills are computed per calendar month of the window end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.scalar import days_in_month, utc_clock, utc_trunc
from rivulet.operators.time import tumble
from rivulet.sources.tables import read_table

FIVE_MINUTES = dt.timedelta(minutes=5)

# Tiered plan: price per unit up to the tier limit, and beyond it.
TIER_LIMIT = 200
TIER_LOW_RATE = 0.2
TIER_HIGH_RATE = 0.4
# Time-of-use plan: peak rate for windows ending in these UTC hours, else off-peak.
PEAK_HOURS = (16, 20)
PEAK_RATE = 0.4
OFF_PEAK_RATE = 0.2


def tiered_bill(energy: Column) -> Column:
    """0.2 per unit up to 200 units and 0.4 beyond; a negative total is a credit."""
    return F.when(energy <= TIER_LIMIT, energy * TIER_LOW_RATE).otherwise(
        TIER_LIMIT * TIER_LOW_RATE + (energy - TIER_LIMIT) * TIER_HIGH_RATE)


def tou_cost(energy: Column, window_end: Column) -> Column:
    peak = F.hour(utc_clock(window_end)).between(*PEAK_HOURS)
    return energy * F.when(peak, PEAK_RATE).otherwise(OFF_PEAK_RATE)


def _per_window(df: DataFrame, ts: str, value: str) -> DataFrame:
    w = tumble(df.where(F.col("meter_id").isNotNull()), ts, FIVE_MINUTES)
    return w.groupBy("meter_id", "window_end").agg(F.sum(value).alias(value))


def energy_per_house(consumed: DataFrame, produced: DataFrame) -> DataFrame:
    """Per meter and 5-minute window present on both sides: consumed, produced, net."""
    c = _per_window(consumed, "consumption_time", "energy_consumed")
    p = _per_window(produced, "production_time", "energy_produced")
    return (c.join(p, ["meter_id", "window_end"])
             .select("meter_id", "energy_consumed", "energy_produced",
                     (F.col("energy_consumed") - F.col("energy_produced")).alias("total_energy"),
                     "window_end"))


def _month_year(df: DataFrame) -> DataFrame:
    return (df.withColumn("month", utc_trunc("month", "window_end"))
              .withColumn("year", utc_trunc("year", "window_end")))


def energy_per_month(per_house: DataFrame) -> DataFrame:
    """Net energy per meter by month and year of the window end (UTC)."""
    return (_month_year(per_house).groupBy("meter_id", "month", "year")
            .agg(F.sum("total_energy").alias("total_energy"))
            .select("meter_id", "total_energy", "month", "year"))


def meters_on_plan(per_house: DataFrame, accounts: DataFrame, plan: str) -> DataFrame:
    """Net energy windows of meters whose account is on ``plan`` (exact text).

    A meter listed twice on the plan yields its windows twice.
    """
    acc = accounts.where(F.col("price_plan") == plan).select("meter_id")
    return per_house.join(acc, "meter_id").select("meter_id", "total_energy", "window_end")


def current_bill_tiered(tiered: DataFrame) -> DataFrame:
    """Monthly tiered bill so far per meter."""
    e = _month_year(tiered).groupBy("meter_id", "month", "year").agg(F.sum("total_energy").alias("__e"))
    return e.select("meter_id", tiered_bill(F.col("__e")).alias("current_bill"), "month", "year")


def current_bill_tou(tou: DataFrame) -> DataFrame:
    """Monthly time-of-use bill so far per meter."""
    costed = _month_year(tou).withColumn("__cost", tou_cost(F.col("total_energy"), F.col("window_end")))
    return (costed.groupBy("meter_id", "month", "year").agg(F.sum("__cost").alias("monthly_cost"))
                  .select("meter_id", "monthly_cost", "month", "year"))


def _complete_days(rows: DataFrame, per_house: DataFrame) -> DataFrame:
    """Rows whose window-end day precedes the latest day seen on any meter.

    The latest day is a scalar subquery: one partially aggregated value, not a join.
    """
    latest = per_house.agg(F.max(F.to_date(utc_clock("window_end")))).scalar()
    return rows.where(F.to_date(utc_clock("window_end")) < latest)


def _projection(rows: DataFrame, *values: tuple[str, Column]) -> DataFrame:
    m = rows.withColumn("month", utc_trunc("month", "window_end"))
    aggs = [F.sum(expr).alias(name) for name, expr in values]
    g = m.groupBy("meter_id", "month").agg(*aggs, F.max(F.dayofmonth(utc_clock("window_end"))).alias("__last"))
    scale = days_in_month(utc_clock("month")) / F.col("__last")
    for name, _ in values:
        g = g.withColumn(name, F.col(name) * scale)
    return g


def estimated_tier_cost(tiered: DataFrame, per_house: DataFrame) -> DataFrame:
    """Projected full-month energy and tiered bill per meter, from complete days only."""
    g = _projection(_complete_days(tiered, per_house), ("estimated_total_energy", F.col("total_energy")))
    return g.select("meter_id", tiered_bill(F.col("estimated_total_energy")).alias("estimated_total_bill"),
                    "estimated_total_energy", "month")


def estimated_tou_cost(tou: DataFrame, per_house: DataFrame) -> DataFrame:
    """Projected full-month time-of-use bill and energy per meter, from complete days only."""
    g = _projection(_complete_days(tou, per_house),
                    ("estimated_monthly_bill", tou_cost(F.col("total_energy"), F.col("window_end"))),
                    ("estimated_total_energy", F.col("total_energy")))
    return g.select("meter_id", "estimated_monthly_bill", "estimated_total_energy", "month")


# ---- jobs over the raw tables ------------------------------------------------

def _per_house(spark: SparkSession, base: str) -> DataFrame:
    return energy_per_house(read_table(spark, base, "energy_consumed"), read_table(spark, base, "energy_produced"))


def _plan(spark: SparkSession, base: str, plan: str) -> DataFrame:
    return meters_on_plan(_per_house(spark, base), read_table(spark, base, "meter_accounts"), plan)


def energy_per_house_job(spark: SparkSession, base: str) -> DataFrame:
    return _per_house(spark, base)


def energy_per_month_job(spark: SparkSession, base: str) -> DataFrame:
    return energy_per_month(_per_house(spark, base))


def tiered_meters_job(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base, "tier")


def tou_meters_job(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base, "time of use")


def current_bill_tiered_job(spark: SparkSession, base: str) -> DataFrame:
    return current_bill_tiered(_plan(spark, base, "tier"))


def current_bill_tou_job(spark: SparkSession, base: str) -> DataFrame:
    return current_bill_tou(_plan(spark, base, "time of use"))


def estimated_tier_cost_job(spark: SparkSession, base: str) -> DataFrame:
    return estimated_tier_cost(_plan(spark, base, "tier"), _per_house(spark, base))


def estimated_tou_cost_job(spark: SparkSession, base: str) -> DataFrame:
    return estimated_tou_cost(_plan(spark, base, "time of use"), _per_house(spark, base))


# ---- expected results as DuckDB SQL-------------------------------------------------

ENERGY_PER_HOUSE_SQL = """
WITH c AS (
  SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, consumption_time) + INTERVAL 5 MINUTE AS window_end,
         sum(energy_consumed) AS energy_consumed
  FROM energy_consumed WHERE consumption_time IS NOT NULL AND meter_id IS NOT NULL GROUP BY ALL),
p AS (
  SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, production_time) + INTERVAL 5 MINUTE AS window_end,
         sum(energy_produced) AS energy_produced
  FROM energy_produced WHERE production_time IS NOT NULL AND meter_id IS NOT NULL GROUP BY ALL)
SELECT meter_id, energy_consumed, energy_produced, energy_consumed - energy_produced AS total_energy, window_end
FROM c JOIN p USING (meter_id, window_end)
"""

ENERGY_PER_MONTH_SQL = f"""
SELECT meter_id, sum(total_energy) AS total_energy, date_trunc('month', window_end) AS month,
       date_trunc('year', window_end) AS year
FROM ({ENERGY_PER_HOUSE_SQL}) GROUP BY ALL
"""


def _plan_sql(plan: str) -> str:
    return f"""
SELECT h.meter_id, h.total_energy, h.window_end
FROM ({ENERGY_PER_HOUSE_SQL}) h JOIN meter_accounts a ON a.meter_id = h.meter_id AND a.price_plan = '{plan}'
"""


TIERED_METERS_SQL = _plan_sql("tier")
TOU_METERS_SQL = _plan_sql("time of use")

_BILL = "CASE WHEN {e} <= 200 THEN {e} * 0.2 ELSE 40 + ({e} - 200) * 0.4 END"
_TOU = "total_energy * CASE WHEN hour(window_end) BETWEEN 16 AND 20 THEN 0.4 ELSE 0.2 END"

CURRENT_BILL_TIERED_SQL = f"""
WITH e AS (
  SELECT meter_id, sum(total_energy) AS e, date_trunc('month', window_end) AS month,
         date_trunc('year', window_end) AS year
  FROM ({TIERED_METERS_SQL}) GROUP BY ALL)
SELECT meter_id, {_BILL.format(e="e")} AS current_bill, month, year FROM e
"""

CURRENT_BILL_TOU_SQL = f"""
SELECT meter_id, sum({_TOU}) AS monthly_cost, date_trunc('month', window_end) AS month,
       date_trunc('year', window_end) AS year
FROM ({TOU_METERS_SQL}) GROUP BY ALL
"""

_KEPT = """
  SELECT * FROM ({rows}) WHERE window_end::DATE < (SELECT max(window_end::DATE) FROM ({house}))"""

ESTIMATED_TIER_COST_SQL = f"""
WITH k AS ({_KEPT.format(rows=TIERED_METERS_SQL, house=ENERGY_PER_HOUSE_SQL)}),
g AS (
  SELECT meter_id, date_trunc('month', window_end) AS month,
         sum(total_energy) / max(day(window_end)) * max(day(last_day(window_end))) AS e
  FROM k GROUP BY ALL)
SELECT meter_id, {_BILL.format(e="e")} AS estimated_total_bill, e AS estimated_total_energy, month FROM g
"""

ESTIMATED_TOU_COST_SQL = f"""
WITH k AS ({_KEPT.format(rows=TOU_METERS_SQL, house=ENERGY_PER_HOUSE_SQL)})
SELECT meter_id,
  sum({_TOU}) / max(day(window_end)) * max(day(last_day(window_end))) AS estimated_monthly_bill,
  sum(total_energy) / max(day(window_end)) * max(day(last_day(window_end))) AS estimated_total_energy,
  date_trunc('month', window_end) AS month
FROM k GROUP BY meter_id, date_trunc('month', window_end)
"""
