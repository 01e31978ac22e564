"""Physical plans of every job: no Python UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from kiosklake.plans import checks, devices, dimensions, event_facts, features, incremental, matching, order_facts, reports, silver

MODULES = [checks, devices, dimensions, event_facts, features, incremental, matching, order_facts, reports, silver]


def jobs():
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[f"{mod.__name__.rsplit('.', 1)[1]}.{name}"] = fn
    return found


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_python_or_cartesian(spark, small, name):
    plan = plan_of(jobs()[name](spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_reads_only_needed_nested_fields(spark, small):
    df = reports.location_menu_preferences(spark, small)
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema") and "orderDate" in line]
    assert schemas, plan
    assert all("paymentDetails" not in s and "upsellInformation" not in s for s in schemas)
    assert any("menuItemId" in s for s in schemas)
