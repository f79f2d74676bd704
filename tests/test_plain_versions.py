"""Queries against plain Python that goes through the rows one by one."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rivulet.plans import fleet
from rivulet.sources.tables import read_table

MINUTE = dt.timedelta(minutes=1)


def minutes_of(readings):
    """Readings by machine and minute, in order of time."""
    found = defaultdict(list)
    for r in readings:
        if r.ts is not None:
            found[r.machine_id, r.ts.replace(second=0, microsecond=0)].append(r)
    return dict(sorted(found.items()))


def values(rows, sensor):
    return [r[sensor] for r in rows if r[sensor] is not None]


def about(found, expected):
    """Equal rows, with rounding errors in numbers."""
    assert found.keys() == expected.keys() and found
    for key, row in expected.items():
        assert len(row) == len(found[key])
        for a, b in zip(found[key], row):
            assert a == b or isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, a, b)


@pytest.fixture(scope="module")
def fleet_rows(spark):
    """Made-up trucks 0 to 9 with up to three rows of everything; truck 9 has a driver and a route only."""
    rng = random.Random(4)
    day = dt.datetime(2026, 3, 1)
    some = lambda: [t for t in range(9) for _ in range(rng.randrange(4))]
    rows = {
        "trucks": [(t, f"model{t % 3}", 5 + t, "here") for t in range(10)],
        "drivers": [(100 + t, f"name{t}", f"license{t}", t) for t in (*range(10), 3, 77)],
        "shipments": [(f"S{i}", "from", f"town{i % 4}", rng.randrange(9000), t) for i, t in enumerate(some())],
        "warehouses": [(f"W{i}", f"town{i}", 1000 + i) for i in range(3)],
        "routes": [(f"R{i}", t, 100 + t, day, day + dt.timedelta(days=1), i) for i, t in enumerate([*some(), 9])],
        "fuel": [(f"F{i}", t, day, 20 + i) for i, t in enumerate(some())],
        "maintenance": [(f"M{i}", t, day, 10 * i) for i, t in enumerate(some())]}
    kinds = {"trucks": "truck_id long, truck_model string, capacity_tons int, current_location string",
             "drivers": "driver_id long, driver_name string, license_number string, assigned_truck_id long",
             "shipments": "shipment_id string, origin string, destination string, shipment_weight int, truck_id long",
             "warehouses": "warehouse_id string, location string, capacity_tons int",
             "routes": "route_id string, truck_id long, driver_id long, estimated_departure_time timestamp_ntz, "
                       "estimated_arrival_time timestamp_ntz, distance_km int",
             "fuel": "fuel_log_id string, truck_id long, fuel_date timestamp_ntz, liters_filled int",
             "maintenance": "maintenance_id string, truck_id long, maintenance_date timestamp_ntz, cost_usd int"}
    tables = {name: spark.createDataFrame(own, kinds[name]) for name, own in rows.items()}
    return tables, {name: tables[name].collect() for name in tables}


def test_fleet_joined(fleet_rows):
    tables, rows = fleet_rows
    expected = []
    for t in rows["trucks"]:
        own = [[r for r in rows[name] if r.truck_id == t.truck_id] for name in ("shipments", "routes", "fuel", "maintenance")]
        crew = [d for d in rows["drivers"] if d.assigned_truck_id == t.truck_id]
        for d, (s, r, f, m) in itertools.product(crew, itertools.product(*own)):
            expected += [(t.truck_id, d.driver_id, d.driver_name, d.license_number, t.truck_model, t.capacity_tons,
                          t.current_location, s.shipment_id, s.origin, w.location, w.capacity_tons, r.route_id,
                          r.estimated_departure_time, r.distance_km, f.fuel_log_id, f.fuel_date, f.liters_filled,
                          m.maintenance_id, m.maintenance_date, m.cost_usd)
                         for w in rows["warehouses"] if w.location == s.destination]
    found = [tuple(r) for r in fleet.fleet_joined(*tables.values()).collect()]
    assert sorted(found) == sorted(expected) and found


def test_truck_fleet_overview(fleet_rows):
    tables, rows = fleet_rows
    trucks = {t.truck_id: t for t in rows["trucks"]}
    expected = {}
    for r, d in itertools.product(rows["routes"], rows["drivers"]):
        if r.driver_id != d.driver_id:
            continue
        t = trucks[r.truck_id]
        weights, fuel, repairs = ([x[c] for x in rows[name] if x.truck_id == r.truck_id] for name, c in (
            ("shipments", "shipment_weight"), ("fuel", "liters_filled"), ("maintenance", "cost_usd")))
        limit = t.capacity_tons * 1000
        share = float((Decimal(100 * sum(weights)) / limit).quantize(Decimal("0.01"), ROUND_HALF_UP)) if weights else None
        # Costs count for every pair of a fuel log and a repair.
        fuel_cost = 1.2 * sum(fuel) * max(1, len(repairs)) if fuel else None
        repair_cost = sum(repairs) * max(1, len(fuel)) if repairs else None
        total = fuel_cost + repair_cost if fuel and repairs else None
        expected[r.route_id, d.driver_name] = [
            t.truck_id, t.truck_model, sum(weights) if weights else None, limit, share, fuel_cost, repair_cost, total,
            r.estimated_departure_time, r.estimated_arrival_time, r.distance_km, d.license_number]
    found = {(r.route_id, r.driver_name): [v for c, v in r.asDict().items() if c not in ("route_id", "driver_name")]
             for r in fleet.truck_fleet_overview(*(tables[n] for n in tables if n != "warehouses")).collect()}
    about(found, expected)
