"""Billing reports built on the billing model.

Every report is a ``metric_query`` or a projection of the enriched rows, so
each usage row counts once, joins never fan out, and only the edges a report
needs are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.functions.time import trailing_window
from opsmeter.models.billing import BILLING_USAGE, LIST_COST
from opsmeter.plans.model import attach_edges, enriched_rows, metric_query
from opsmeter.sources.tables import Tables

COST_MEASURES = ("usage_records", "usage_quantity", "list_cost_usd")


def list_cost_by_product(tables: Tables, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """List cost per billing origin product over a trailing window.

    Keeps usage dated on or after ``as_of - days`` (no upper bound), prices
    each row at its start, and orders products by cost, highest first.
    """
    return metric_query(
        tables, BILLING_USAGE, ["billing_origin_product"],
        ["usage_records", "priced_records", "list_cost_usd"],
        where=trailing_window("usage_date", days, as_of),
        order_by=[F.col("list_cost_usd").desc_nulls_last(),
                  F.col("billing_origin_product").asc_nulls_last()])


def billing_usage_metrics(tables: Tables) -> DataFrame:
    """Records, quantity, list cost, distinct workspaces and SKUs by month, product, unit."""
    return metric_query(
        tables, BILLING_USAGE, ["usage_month", "billing_origin_product", "usage_unit"],
        ["usage_records", "usage_quantity", "list_cost_usd", "distinct_workspaces",
         "distinct_skus"])


def billing_usage_enriched(tables: Tables) -> DataFrame:
    """Every usage row once with its price, cost and dimension attributes."""
    return enriched_rows(tables, BILLING_USAGE)


def cost_by(tables: Tables, dimensions: list[str], extra: tuple[str, ...] = (),
            where: str | None = None, where_needs: tuple[str, ...] = ()) -> DataFrame:
    """Usage records, quantity and list cost grouped by model dimensions."""
    return metric_query(tables, BILLING_USAGE, dimensions, [*COST_MEASURES, *extra],
                        where=where, where_needs=where_needs)


def billing_cost_by_cluster_hardware(tables: Tables) -> DataFrame:
    """Cost by cluster attributes reached through cluster, worker pool and node type."""
    return cost_by(tables, ["cluster_name", "cluster_owner", "dbr_version",
                            "worker_core_count", "worker_pool_name",
                            "worker_pool_core_count"])


def billing_cost_by_warehouse(tables: Tables) -> DataFrame:
    """Cost by workspace and the SQL warehouse name and size in force."""
    return cost_by(tables, ["workspace_name", "warehouse_name", "warehouse_size"],
                   extra=("distinct_skus",))


def billing_cost_by_job(tables: Tables) -> DataFrame:
    """Cost by workspace and the job name in force at each JOBS usage start."""
    return cost_by(tables, ["workspace_id", "job_name"])


def billing_cost_by_serving_endpoint(tables: Tables) -> DataFrame:
    """Cost by serving endpoint and the one served entity each usage row is given."""
    return cost_by(tables, ["endpoint_name", "served_entity_name"])


def billing_cost_by_instance_pool(tables: Tables) -> DataFrame:
    """Cost by instance pool name and its node type's core count."""
    return cost_by(tables, ["instance_pool_name", "pool_core_count"])


def cost_by_sku_on_clusters_with_mode(tables: Tables, mode: str) -> DataFrame:
    """List cost per SKU on clusters whose version in force has ``mode``.

    The security mode is a filter on a joined attribute that the output does
    not show; rows without a cluster match are dropped by it.
    """
    return cost_by(tables, ["sku_name"],
                   where=F.col("cluster.data_security_mode") == F.lit(mode),
                   where_needs=("cluster",))


def cost_per_job_run(tables: Tables) -> DataFrame:
    """List cost of each job run beside its final state and run duration.

    Both sides are aggregated to ``(workspace_id, run id)`` first and then
    joined, so the join is one-to-one and both aggregates arrive partitioned
    on the join key.
    """
    usage = tables["billing_usage"].where(
        (F.col("billing_origin_product") == "JOBS")
        & F.col("usage_metadata.job_run_id").isNotNull())
    priced = attach_edges(tables, BILLING_USAGE, usage, ["price"])
    cost = (priced.groupBy("workspace_id",
                           F.col("usage_metadata.job_run_id").alias("job_run_id"))
            .agg(F.count(F.lit(1)).alias("usage_records"),
                 F.sum(F.expr(LIST_COST)).alias("list_cost_usd")))
    runs = (tables["job_run_timeline"]
            .groupBy(F.col("workspace_id").alias("r_ws"), F.col("run_id").alias("r_run"))
            .agg(F.max_by(F.col("result_state"),
                          F.when(F.col("result_state").isNotNull(),
                                 F.col("period_start_time"))).alias("result_state"),
                 F.max("run_duration_seconds").alias("run_duration_seconds")))
    joined = cost.join(runs, (cost["workspace_id"] == runs["r_ws"])
                       & (cost["job_run_id"] == runs["r_run"]), "left")
    return joined.select("workspace_id", "job_run_id", "usage_records", "list_cost_usd",
                         "result_state", "run_duration_seconds")
