"""Ready-to-run jobs: each reads the operational tables under a folder.

Every function takes a session and the folder holding one Parquet file per
table (``<base_dir>/<table>.parquet``) and returns the report as a
DataFrame; nothing is collected.  Parameters with defaults (reporting date,
reconciliation window) describe the bundled example period and can be
passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsmeter.models.compute import NODE_TIMELINE
from opsmeter.models.jobs import JOB_TASK_RUN_TIMELINE
from opsmeter.plans import (activity, billing_reports, checks, cost_attribution, histories,
                            occupancy, outages, relationships, table_graph, task_runs)
from opsmeter.plans import dimensions as dims
from opsmeter.plans.model import enriched_rows, metric_query
from opsmeter.sources.tables import Tables

# Reporting date of the example period: facts run up to this date.
EXAMPLE_AS_OF = dt.date(2026, 9, 1)
# A closed past month inside the example period, for reconciliation.
EXAMPLE_WINDOW = ("2026-07-01", "2026-08-01")


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.from_dir(spark, base_dir)


# -- billing -----------------------------------------------------------------

def list_cost_by_product(spark: SparkSession, base_dir: str,
                         as_of: dt.date | str = EXAMPLE_AS_OF) -> DataFrame:
    return billing_reports.list_cost_by_product(_tables(spark, base_dir), as_of)


def billing_usage_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_usage_enriched(_tables(spark, base_dir))


def billing_usage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_usage_metrics(_tables(spark, base_dir))


def billing_cost_by_cluster_hardware(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_cost_by_cluster_hardware(_tables(spark, base_dir))


def billing_cost_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_cost_by_warehouse(_tables(spark, base_dir))


def billing_cost_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_cost_by_job(_tables(spark, base_dir))


def billing_cost_by_serving_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_cost_by_serving_endpoint(_tables(spark, base_dir))


def billing_cost_by_instance_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.billing_cost_by_instance_pool(_tables(spark, base_dir))


def cost_by_sku_on_user_isolation_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.cost_by_sku_on_clusters_with_mode(
        _tables(spark, base_dir), "USER_ISOLATION")


def cost_per_job_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_reports.cost_per_job_run(_tables(spark, base_dir))


def workspace_daily_cost_and_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.workspace_daily_cost_and_runs(_tables(spark, base_dir))


# -- shared dimensions and histories -------------------------------------------

def cluster_dimension_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    d = dims.cluster_dimension_versions(_tables(spark, base_dir))
    return d.select(
        "version_seq", "workspace_id", "cluster_id", "valid_from", "valid_to",
        "cluster_name", "cluster_owner", "dbr_version", "data_security_mode",
        "worker_node_type", "driver_node_type", "worker_core_count", "worker_memory_mb",
        "worker_gpu_count", "driver_core_count", "driver_memory_mb", "worker_pool_name",
        "worker_pool_core_count")


def pool_dimension_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    d = dims.pool_dimension_versions(_tables(spark, base_dir))
    return d.select("version_seq", "workspace_id", "instance_pool_id", "valid_from",
                    "valid_to", "instance_pool_name", "node_type", "pool_core_count",
                    "pool_memory_mb")


def version_validity_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return histories.version_validity_windows(_tables(spark, base_dir))


def current_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return histories.current_entities(_tables(spark, base_dir))


def runs_with_current_job_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return histories.runs_with_current_job_name(_tables(spark, base_dir))


def version_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return histories.version_profile(_tables(spark, base_dir))


# -- jobs, statements, lineage ---------------------------------------------------

def job_run_timeline_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.job_run_timeline_enriched(_tables(spark, base_dir))


def job_run_timeline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.job_run_timeline_metrics(_tables(spark, base_dir))


def query_history_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.query_history_enriched(_tables(spark, base_dir))


def query_history_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.query_history_metrics(_tables(spark, base_dir))


def table_lineage_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.table_lineage_enriched(_tables(spark, base_dir))


def table_lineage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.table_lineage_metrics(_tables(spark, base_dir))


# -- integrity checks ----------------------------------------------------------------

def grain_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.grain_report(_tables(spark, base_dir))


def join_inflation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return relationships.join_inflation_report(_tables(spark, base_dir))


def edge_match_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return relationships.edge_match_rates(_tables(spark, base_dir))


def edge_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return relationships.edge_orphan_keys(_tables(spark, base_dir))


def edge_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return relationships.edge_fanout(_tables(spark, base_dir))


def children_per_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    return relationships.children_per_parent(_tables(spark, base_dir))


def relationship_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return relationships.relationship_report(_tables(spark, base_dir))


def relationship_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every relationship of the task run, ingestion update and node facts, scored on the data."""
    return relationships.relationship_catalog(_tables(spark, base_dir))


def reconcile_chain_counts(spark: SparkSession, base_dir: str,
                           window_start: str = EXAMPLE_WINDOW[0],
                           window_end: str = EXAMPLE_WINDOW[1]) -> DataFrame:
    return checks.reconcile_chain_counts(_tables(spark, base_dir), window_start, window_end)


def price_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.price_overlaps(_tables(spark, base_dir))


def compute_ids_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.compute_ids_profile(_tables(spark, base_dir))


# -- metric queries, publishing, incremental and streaming jobs -------------------------

def ad_hoc_metric_query(spark: SparkSession, base_dir: str, model: str = "billing_usage",
                        dimensions: tuple[str, ...] = ("usage_month", "workspace_name",
                                                       "warehouse_size"),
                        measures: tuple[str, ...] = ("usage_records", "list_cost_usd",
                                                     "distinct_skus"),
                        where: str | None = "billing_origin_product = 'SQL'",
                        where_needs: tuple[str, ...] = ()) -> DataFrame:
    """Any measures of a model by any dimensions and filter.

    Only the edges the chosen fields and filter need are joined: the default
    (SQL list cost per month, workspace and warehouse size) joins the
    workspace, price and warehouse edges and nothing else.
    """
    from opsmeter.models import model as find_model
    from opsmeter.plans.model import metric_query

    return metric_query(_tables(spark, base_dir), find_model(model), list(dimensions),
                        list(measures), where=where, where_needs=where_needs)


def publish_metric_models(spark: SparkSession, base_dir: str, target: str | None = None,
                          models: tuple[str, ...] | None = None) -> DataFrame:
    """Publish each model's enriched rows under ``target``; one status row per model.

    Without ``target`` the tables go to a fresh folder under the session's
    shared checkpoint directory.
    """
    from opsmeter.plans import publish
    from opsmeter.session import shared_dir

    out = target or shared_dir(spark, "published")
    results = publish.publish_models(_tables(spark, base_dir), out, models)
    return publish.report(spark, results)


def publish_resource_models(spark: SparkSession, base_dir: str, target: str | None = None,
                            models: tuple[str, ...] = ("job_task_run_timeline",
                                                       "pipeline_update_timeline",
                                                       "node_timeline")) -> DataFrame:
    """Publish whole facts with their attributes in force; one status row per model."""
    from opsmeter.plans import publish
    from opsmeter.session import shared_dir

    results = publish.publish_resource_models(_tables(spark, base_dir),
                                              target or shared_dir(spark, "resources"), models)
    return publish.report(spark, results, "matched_rows")


def publish_rollup(spark: SparkSession, base_dir: str, target: str | None = None,
                   model: str = "billing_usage",
                   dimensions: tuple[str, ...] = ("usage_month", "workspace_name"),
                   measures: tuple[str, ...] = ("usage_records", "list_cost_usd",
                                                "distinct_skus"),
                   where: str | None = "worker_core_count >= 32") -> DataFrame:
    """Publish chosen measures by chosen dimensions as a small table, and return it.

    The default keeps usage on clusters whose workers have 32 cores or more.
    Without ``target`` the table goes to a fresh folder under the session's
    shared checkpoint directory.
    """
    from opsmeter.plans import publish
    from opsmeter.session import shared_dir

    return publish.publish_rollup(_tables(spark, base_dir), model, dimensions, measures,
                                  target or shared_dir(spark, "rollup"), where)


def daily_cost_upsert(spark: SparkSession, base_dir: str,
                      target: str | None = None) -> DataFrame:
    """Merge usage batch by batch (ascending ingestion date) into a daily cost table."""
    from opsmeter.plans import daily_cost
    from opsmeter.session import shared_dir

    out = target or shared_dir(spark, "daily_cost")
    return daily_cost.run_upsert(_tables(spark, base_dir), out)


def usage_enrichment_stream(spark: SparkSession, base_dir: str,
                            output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Enrich billing usage as a stream into an append-only table; return that table."""
    from opsmeter.session import shared_dir
    from opsmeter.streaming.usage_enrichment import run_to_completion

    work = shared_dir(spark, "usage_enrichment")
    return run_to_completion(_tables(spark, base_dir), f"{base_dir.rstrip('/')}/billing_usage.parquet",
                             output or f"{work}/output", checkpoint or f"{work}/checkpoint")


# -- nodes -----------------------------------------------------------------------

def node_timeline_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node-minute with its cluster's version in force and its own hardware."""
    return enriched_rows(_tables(spark, base_dir), NODE_TIMELINE)


def node_timeline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node-minutes, use of CPU, memory and network, and cores by day, cluster and worker pool."""
    return metric_query(
        _tables(spark, base_dir), NODE_TIMELINE,
        ["start_date", "cluster_name", "worker_pool_name"],
        ["node_minutes", "distinct_instances", "distinct_clusters", "avg_cpu_user_pct",
         "avg_cpu_system_pct", "avg_mem_used_pct", "total_network_sent_bytes",
         "total_network_received_bytes", "total_vcpu_cores", "total_memory_mb"])


# -- task runs -----------------------------------------------------------------

def job_task_run_timeline_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task run period with the job and task versions in force."""
    return enriched_rows(_tables(spark, base_dir), JOB_TASK_RUN_TIMELINE)


def job_task_run_timeline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task runs, outcomes and durations by day, job name and task attributes in force."""
    return metric_query(
        _tables(spark, base_dir), JOB_TASK_RUN_TIMELINE,
        ["period_date", "job_name", "task_key", "task_timeout_seconds"],
        ["task_run_periods", "distinct_task_runs", "distinct_jobs", "success_task_runs",
         "failed_task_runs", "avg_execution_duration_s", "total_execution_duration_s"])


def task_run_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_runs.task_run_clusters(_tables(spark, base_dir))


def job_run_critical_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_runs.job_run_critical_path(_tables(spark, base_dir))


# -- tables and what depends on them ---------------------------------------------------

def downstream_tables(spark: SparkSession, base_dir: str,
                      start_table: str | None = None) -> DataFrame:
    """Tables that depend on ``start_table``; by default on the one that feeds most tables."""
    return table_graph.downstream_tables(_tables(spark, base_dir), start_table)


def table_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_graph.table_usage_profile(_tables(spark, base_dir))


# -- cost by who or what caused it -------------------------------------------------------

def warehouse_cost_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_attribution.warehouse_cost_by_user(_tables(spark, base_dir))


def unusual_cost_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_attribution.unusual_cost_days(_tables(spark, base_dir))


def cost_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_attribution.cost_by_outcome(_tables(spark, base_dir))


def cluster_utilisation_and_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_attribution.cluster_utilisation_and_cost(_tables(spark, base_dir))


def table_refresh_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_attribution.table_refresh_cost(_tables(spark, base_dir))


def team_chargeback(spark: SparkSession, base_dir: str, tag: str = "team") -> DataFrame:
    return cost_attribution.team_chargeback(_tables(spark, base_dir), tag)


# -- time in use, and time broken ---------------------------------------------------------

def warehouse_idle_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return occupancy.warehouse_idle_time(_tables(spark, base_dir))


def pool_instance_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return occupancy.pool_instance_use(_tables(spark, base_dir))


def job_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return outages.job_outages(_tables(spark, base_dir))


def live_job_runs(spark: SparkSession, base_dir: str, target: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Drain the job run periods as a stream into the table of whole runs, and return it."""
    from opsmeter.session import shared_dir
    from opsmeter.streaming import live_runs

    work = shared_dir(spark, "live_job_runs")
    target = target or f"{work}/runs"
    live_runs.start_live_runs(spark, f"{base_dir.rstrip('/')}/job_run_timeline.parquet", target,
                              checkpoint or f"{work}/checkpoint").awaitTermination()
    return live_runs.job_runs(spark, target)
