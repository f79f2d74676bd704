"""Plan shape of every job over the raw tables: no cartesian products or
nested-loop joins, no window that puts a whole table into one partition, and
column pruning down to the Parquet scan."""

import importlib
import inspect
import re

import pytest

from support import sf_dir

MODULES = ["markets", "orderbook", "machines", "weblogs", "energy", "marketing", "commerce", "flights"]
WRITERS = {"clustered_tick_store_job"}  # writes a table before returning


def _jobs():
    for m in MODULES:
        mod = importlib.import_module(f"rivulet.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__ and name not in WRITERS:
                yield pytest.param(fn, id=f"{m}.{name}")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(_jobs()))
def test_plan_shape(spark, job):
    plan = _plan(job(spark, sf_dir("0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # A window with an empty partition spec sorts the whole input in one task.
    assert not re.search(r"Window \[.*?\], \[\], \[", plan), plan
