"""Physical plans: only needed joins, no nested loops, no Python, no fact shuffle."""

from __future__ import annotations

from opsmeter import Tables, jobs
from opsmeter.models import BILLING_USAGE
from opsmeter.plans.model import metric_query


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_query_joins_only_needed_edges(spark, sf001):
    t = Tables.from_dir(spark, sf001)
    df = metric_query(t, BILLING_USAGE, ["billing_origin_product"], ["list_cost_usd"])
    plan = plan_of(df)
    assert "list_prices" in plan
    for table in ("clusters", "warehouses", "instance_pools", "jobs.parquet",
                  "served_entities", "workspaces"):
        assert table not in plan, table


def test_enrichment_uses_hash_joins_without_python(spark, sf001):
    plan = plan_of(jobs.billing_usage_enriched(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 7


def test_fact_columns_are_pruned_at_the_scan(spark, sf001):
    df = jobs.list_cost_by_product(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "billing_usage.parquet" in line][0]
    assert "custom_tags" not in scan and "identity_metadata" not in scan


def test_every_registered_check_avoids_cross_joins(spark, sf001):
    for job in (jobs.relationship_report, jobs.join_inflation_report, jobs.price_overlaps,
                jobs.reconcile_chain_counts, jobs.compute_ids_profile):
        plan = plan_of(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
