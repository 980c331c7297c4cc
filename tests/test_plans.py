"""Plan shape of the main jobs: no Python UDFs, no cartesian or nested-loop joins,
no window or exchange that gathers all rows into one partition, filters pushed to the scan."""

import pytest

from settlekit.operators import warehouse
from settlekit.plans import jobs
from settlekit.sources.tables import load

JOBS = ["deposit_match", "reconciliation_master", "fee_by_product", "reprice_by_band", "top_stores_by_fee",
        "file_verdicts", "fee_rate_audit", "extract_daily_credits", "entry_version_history"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_operators(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_detail_filter_reaches_the_scan(spark, small_dir):
    df = warehouse.fact_entries(load(spark, small_dir, "statement_lines"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith(line" in plan and "PushedFilters" in plan
