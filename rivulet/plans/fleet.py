"""Truck fleet operations: the seven-stream join and per-truck cost overview.

Inputs: ``trucks`` (``truck_id, truck_model, capacity_tons, current_location``),
``drivers`` (``driver_id, driver_name, license_number, assigned_truck_id``),
``shipments`` (``shipment_id, origin, destination, shipment_weight,
truck_id``), ``warehouses`` (``warehouse_id, location, capacity_tons``),
``routes`` (``route_id, truck_id, driver_id, estimated_departure_time,
estimated_arrival_time, distance_km``), ``fuel`` (``fuel_log_id, truck_id,
fuel_date, liters_filled``) and ``maintenance`` (``maintenance_id, truck_id,
maintenance_date, cost_usd``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUEL_PRICE_PER_LITER = 1.2


def fleet_joined(trucks: DataFrame, drivers: DataFrame, shipments: DataFrame, warehouses: DataFrame,
                 routes: DataFrame, fuel: DataFrame, maintenance: DataFrame) -> DataFrame:
    """One wide row per driver, truck, shipment, route, warehouse, fuel log and
    maintenance record that belong together. The later inner joins require a
    truck, so the driver-to-truck left join acts as an inner join; the joins
    are ordered small-to-large on the truck key."""
    t = trucks.select("truck_id", "truck_model", "capacity_tons", "current_location")
    d = drivers.select("driver_id", "driver_name", "license_number", F.col("assigned_truck_id").alias("truck_id"))
    s = shipments.select("shipment_id", "origin", "destination", "truck_id")
    w = warehouses.select(F.col("location").alias("destination"),
                          F.col("location").alias("warehouse_location"),
                          F.col("capacity_tons").alias("warehouse_capacity_tons"))
    r = routes.select("route_id", "truck_id", "estimated_departure_time", "distance_km")
    f = fuel.select("fuel_log_id", "truck_id", "fuel_date", "liters_filled")
    m = maintenance.select("maintenance_id", "truck_id", "maintenance_date", "cost_usd")
    j = (d.join(t, "truck_id").join(s, "truck_id").join(r, "truck_id")
          .join(w, "destination").join(f, "truck_id").join(m, "truck_id"))
    return j.select("truck_id", "driver_id", "driver_name", "license_number", "truck_model", "capacity_tons",
                    "current_location", "shipment_id", "origin", "warehouse_location", "warehouse_capacity_tons",
                    "route_id", "estimated_departure_time", "distance_km", "fuel_log_id", "fuel_date",
                    "liters_filled", "maintenance_id", "maintenance_date", "cost_usd")


def truck_fleet_overview(trucks: DataFrame, drivers: DataFrame, shipments: DataFrame, routes: DataFrame,
                         fuel: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per truck and route: load, capacity (tons x 1000), utilisation %, fuel
    cost (litres x 1.2), maintenance cost, total cost and driver.

    Fuel and maintenance costs are summed over every (fuel log, maintenance
    record) pair of a truck, as a left join of both would; the sums are formed
    from per-truck totals and counts, so the pairs are never built.
    """
    load = shipments.groupBy("truck_id").agg(F.sum("shipment_weight").alias("total_shipment_weight"))
    perf = (trucks.select("truck_id", "truck_model", (F.col("capacity_tons") * 1000).alias("max_capacity_weight"))
            .join(load, "truck_id", "left"))
    fuel_t = fuel.groupBy("truck_id").agg(F.sum(F.col("liters_filled") * FUEL_PRICE_PER_LITER).alias("__fuel"),
                                          F.count(F.lit(1)).alias("__nf"))
    maint_t = maintenance.groupBy("truck_id").agg(F.sum("cost_usd").alias("__maint"),
                                                  F.count(F.lit(1)).alias("__nm"))
    costs = (trucks.select("truck_id").join(fuel_t, "truck_id", "left").join(maint_t, "truck_id", "left")
             .select("truck_id",
                      (F.col("__fuel") * F.greatest(F.coalesce("__nm", F.lit(0)), F.lit(1))).alias("total_fuel_cost"),
                      (F.col("__maint") * F.greatest(F.coalesce("__nf", F.lit(0)), F.lit(1)))
                      .alias("total_maintenance_cost")))
    r = routes.select("truck_id", "route_id", "driver_id", "estimated_departure_time", "estimated_arrival_time",
                      "distance_km")
    d = drivers.select("driver_id", "driver_name", "license_number")
    j = perf.join(costs, "truck_id").join(r, "truck_id").join(d, "driver_id")
    # Exact decimal percentage, rounded half away from zero.
    util = F.round(F.col("total_shipment_weight").cast("decimal(38,0)") * 100
                   / F.col("max_capacity_weight").cast("decimal(38,0)"), 2).cast("double")
    return j.select("truck_id", "truck_model", "total_shipment_weight", "max_capacity_weight",
                    util.alias("capacity_utilization_percentage"), "total_fuel_cost", "total_maintenance_cost",
                    (F.col("total_fuel_cost") + F.col("total_maintenance_cost")).alias("total_operational_cost"),
                    "route_id", "estimated_departure_time", "estimated_arrival_time", "distance_km",
                    "driver_name", "license_number")
