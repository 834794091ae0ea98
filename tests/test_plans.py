"""Plan shape: batch jobs stay in the JVM and never fall back to cross or nested-loop joins."""

from __future__ import annotations

import pytest

from roadledger.plans import analytics, jobs
from roadledger.plans.warehouse import Warehouse

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in ("warehouse_rebuild", "warehouse_integrity_audit")
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_has_no_python_or_cross_join(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_prune_columns_and_push_filters(spark, data_root):
    people = Warehouse.from_raw(spark, str(data_root / "sf0.001")).envolvidos
    plan = analytics.driver_profile(people)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(numero_boletim), IsNotNull(num_envolvido)" in plan
    assert "ReadSchema: struct<numero_boletim:string,num_envolvido:int,condutor:string" in plan
    assert "desc_severidade" not in plan
