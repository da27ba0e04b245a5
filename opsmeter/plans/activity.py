"""Job run, statement and lineage reports, and the two-fact daily view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.functions.time import utc_date
from opsmeter.models.billing import BILLING_USAGE, LIST_COST
from opsmeter.models.jobs import JOB_RUN_TIMELINE
from opsmeter.models.queries import QUERY_HISTORY, TABLE_LINEAGE
from opsmeter.plans.dimensions import workspaces
from opsmeter.plans.model import attach_edges, enriched_rows, metric_query
from opsmeter.sources.tables import Tables


def job_run_timeline_enriched(tables: Tables) -> DataFrame:
    """Every run period with the workspace name and the job version in force."""
    return enriched_rows(tables, JOB_RUN_TIMELINE)


def job_run_timeline_metrics(tables: Tables) -> DataFrame:
    """Run periods, runs, jobs, outcomes and durations per day, workspace, trigger."""
    return metric_query(
        tables, JOB_RUN_TIMELINE,
        ["period_date", "workspace_id", "workspace_name", "trigger_type"],
        ["run_periods", "distinct_runs", "distinct_jobs", "success_runs", "failed_runs",
         "avg_run_duration_s", "total_run_duration_s", "avg_queue_duration_s"])


def query_history_enriched(tables: Tables) -> DataFrame:
    """Every statement with the warehouse or cluster version in force at its start."""
    return enriched_rows(tables, QUERY_HISTORY)


def query_history_metrics(tables: Tables) -> DataFrame:
    """Statement measures per day, workspace, compute type and warehouse size."""
    return metric_query(
        tables, QUERY_HISTORY,
        ["start_date", "workspace_id", "compute_type", "warehouse_size"],
        ["query_count", "distinct_statements", "failed_queries", "distinct_users",
         "avg_total_duration_ms", "total_duration_ms", "avg_execution_duration_ms",
         "total_read_bytes", "total_produced_rows"])


def table_lineage_enriched(tables: Tables) -> DataFrame:
    """Every lineage event with the workspace name and its causing statement."""
    return enriched_rows(tables, TABLE_LINEAGE)


def table_lineage_metrics(tables: Tables) -> DataFrame:
    """Lineage events and distinct tables and statements per day, workspace, type."""
    return metric_query(
        tables, TABLE_LINEAGE, ["event_date", "workspace_id", "query_statement_type"],
        ["lineage_events", "distinct_source_tables", "distinct_target_tables",
         "distinct_statements"])


def workspace_daily_cost_and_runs(tables: Tables) -> DataFrame:
    """Daily list cost and job run activity per workspace, side by side.

    Each fact is aggregated to ``(day, workspace_id)`` on its own first and
    the two aggregates are then full-outer joined on both columns, so neither
    fact multiplies the other.
    """
    priced = attach_edges(tables, BILLING_USAGE, tables["billing_usage"], ["price"])
    cost = (priced.groupBy(F.col("usage_date").alias("day"), "workspace_id")
            .agg(F.count(F.lit(1)).alias("usage_records"),
                 F.sum(F.expr(LIST_COST)).alias("list_cost_usd")))
    runs = (tables["job_run_timeline"]
            .groupBy(utc_date("period_start_time").alias("day"), "workspace_id")
            .agg(F.count(F.lit(1)).alias("run_periods"),
                 F.count_distinct("run_id").alias("distinct_runs")))
    both = cost.join(runs, ["day", "workspace_id"], "full_outer")
    ws = workspaces(tables).select("workspace_id", "workspace_name")
    if tables.fits_broadcast("workspaces"):
        ws = F.broadcast(ws)
    named = both.join(ws, "workspace_id", "left")
    return named.select(
        "day", "workspace_id", "workspace_name",
        F.coalesce("usage_records", F.lit(0)).cast("bigint").alias("usage_records"),
        "list_cost_usd",
        F.coalesce("run_periods", F.lit(0)).cast("bigint").alias("run_periods"),
        F.coalesce("distinct_runs", F.lit(0)).cast("bigint").alias("distinct_runs"))
