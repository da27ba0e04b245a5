"""Shared dimension builders.

Each builder turns raw catalog tables into a join-ready dimension: keys, an
optional validity window, and the attributes models expose.  Snowflaked
attributes (a cluster's node hardware, its worker pool, the pool's node
type) are resolved here, on the small side, before any fact is touched.
Builders are memoised per ``Tables`` mapping.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.functions.exprs import list_rate
from opsmeter.operators.temporal import (VALID_FROM, VALID_TO, effective_segments,
                                         in_force, validity_windows)
from opsmeter.sources.tables import Tables


def _memo(key: str):
    def wrap(build: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
        def cached(tables: Tables) -> DataFrame:
            return tables.derived(key, build)
        cached.__name__ = build.__name__
        cached.__doc__ = build.__doc__
        return cached
    return wrap


@_memo("workspaces")
def workspaces(tables: Tables) -> DataFrame:
    """One row per workspace id (a repeated id keeps one of its rows)."""
    return (tables["workspaces"]
            .select("workspace_id", "account_id", "workspace_name", "workspace_url",
                    "status")
            .dropDuplicates(["workspace_id"]))


@_memo("node_types")
def node_types(tables: Tables) -> DataFrame:
    """Node hardware by ``(account_id, node_type)``."""
    return (tables["node_types"]
            .select("account_id", "node_type", "core_count", "memory_mb", "gpu_count")
            .dropDuplicates(["account_id", "node_type"]))


@_memo("price_segments")
def price_segments(tables: Tables) -> DataFrame:
    """Disjoint price segments per SKU.

    At any instant the price row in force is the one whose
    ``[price_start_time, price_end_time)`` contains it; if a correction row
    overlaps another, the latest ``price_start_time`` wins and the older row
    resumes once the correction ends.  ``rate`` is the effective list price,
    else the default price.
    """
    prices = tables["list_prices"]
    segs = effective_segments(
        prices, ["sku_name"], "price_start_time", "price_end_time",
        prefer=["price_start_time"],
        columns=["price_start_time", "price_end_time", "pricing", "currency_code",
                 "usage_unit"],
        broadcast_rows=tables.fits_broadcast("list_prices"))
    return segs.withColumn("rate", list_rate("pricing"))


@_memo("pool_dimension_versions")
def pool_dimension_versions(tables: Tables) -> DataFrame:
    """Each instance pool version with its validity window and node hardware."""
    pools = validity_windows(tables["instance_pools"],
                             ["workspace_id", "instance_pool_id"])
    nt = node_types(tables)
    pools = pools.alias("p").join(
        F.broadcast(nt.alias("n")) if tables.fits_broadcast("node_types") else nt.alias("n"),
        (F.col("p.account_id") == F.col("n.account_id"))
        & (F.col("p.node_type") == F.col("n.node_type")), "left")
    return pools.select(
        "p.version_seq", "p.workspace_id", "p.instance_pool_id", "p.account_id",
        F.col(f"p.{VALID_FROM}"), F.col(f"p.{VALID_TO}"), "p.instance_pool_name",
        "p.node_type", "p.owned_by",
        F.col("n.core_count").alias("pool_core_count"),
        F.col("n.memory_mb").alias("pool_memory_mb"))


@_memo("cluster_dimension_versions")
def cluster_dimension_versions(tables: Tables) -> DataFrame:
    """Each cluster version with hardware and the worker pool of its time.

    Worker and driver hardware come from ``node_types`` under the cluster's
    account.  The worker pool is the pool version in force at the cluster
    version's ``change_time`` (not at the fact's time), and the pool's node
    hardware is looked up under the cluster's account.
    """
    clusters = validity_windows(tables["clusters"], ["workspace_id", "cluster_id"])
    nt = node_types(tables)
    small_nt = tables.fits_broadcast("node_types")
    pools = pool_dimension_versions(tables)

    def hw(alias: str) -> DataFrame:
        side = nt.select(F.col("account_id").alias(f"{alias}_account"),
                         F.col("node_type").alias(f"{alias}_node_type"),
                         F.col("core_count").alias(f"{alias}_core_count"),
                         F.col("memory_mb").alias(f"{alias}_memory_mb"),
                         F.col("gpu_count").alias(f"{alias}_gpu_count"))
        return F.broadcast(side) if small_nt else side

    c = clusters
    w = hw("w")
    c = c.join(w, (c["account_id"] == w["w_account"])
               & (c["worker_node_type"] == w["w_node_type"]), "left")
    d = hw("d")
    c = c.join(d, (c["account_id"] == d["d_account"])
               & (c["driver_node_type"] == d["d_node_type"]), "left")
    p = pools.select(F.col("workspace_id").alias("p_ws"),
                     F.col("instance_pool_id").alias("p_id"),
                     F.col(VALID_FROM).alias("p_from"), F.col(VALID_TO).alias("p_to"),
                     F.col("instance_pool_name").alias("worker_pool_name"),
                     F.col("node_type").alias("worker_pool_node_type"))
    if tables.fits_broadcast("instance_pools"):
        p = F.broadcast(p)
    c = c.join(p, (c["workspace_id"] == p["p_ws"])
               & (c["worker_instance_pool_id"] == p["p_id"])
               & in_force(c["change_time"], p["p_from"], p["p_to"]), "left")
    pn = hw("pn")
    c = c.join(pn, (c["account_id"] == pn["pn_account"])
               & (c["worker_pool_node_type"] == pn["pn_node_type"]), "left")
    return c.select(
        "version_seq", "workspace_id", "cluster_id", "account_id", VALID_FROM, VALID_TO,
        "cluster_name", F.col("owned_by").alias("cluster_owner"), "dbr_version",
        "data_security_mode", "worker_node_type", "driver_node_type",
        "worker_instance_pool_id",
        F.col("w_core_count").alias("worker_core_count"),
        F.col("w_memory_mb").alias("worker_memory_mb"),
        F.col("w_gpu_count").alias("worker_gpu_count"),
        F.col("d_core_count").alias("driver_core_count"),
        F.col("d_memory_mb").alias("driver_memory_mb"),
        "worker_pool_name",
        F.col("pn_core_count").alias("worker_pool_core_count"))


@_memo("warehouse_versions")
def warehouse_versions(tables: Tables) -> DataFrame:
    """Each SQL warehouse version with its validity window."""
    return validity_windows(tables["warehouses"], ["workspace_id", "warehouse_id"])


@_memo("job_versions")
def job_versions(tables: Tables) -> DataFrame:
    """Each job version with its validity window; ``name`` becomes ``job_name``."""
    jobs = validity_windows(tables["jobs"], ["workspace_id", "job_id"])
    return jobs.withColumnRenamed("name", "job_name")


@_memo("job_task_versions")
def job_task_versions(tables: Tables) -> DataFrame:
    """Each job task version, keyed on workspace, job and task key."""
    return validity_windows(tables["job_tasks"], ["workspace_id", "job_id", "task_key"])


@_memo("pipeline_versions")
def pipeline_versions(tables: Tables) -> DataFrame:
    """Each managed pipeline version; ``name`` becomes ``pipeline_name``."""
    p = validity_windows(tables["pipelines"], ["workspace_id", "pipeline_id"])
    return p.withColumnRenamed("name", "pipeline_name")


@_memo("served_entity_versions")
def served_entity_versions(tables: Tables) -> DataFrame:
    """Each served entity version, keyed on the served entity id."""
    return validity_windows(tables["served_entities"],
                            ["workspace_id", "served_entity_id"])


@_memo("endpoint_entity_versions")
def endpoint_entity_versions(tables: Tables) -> DataFrame:
    """Served entity versions keyed on the endpoint, one entity per moment.

    An endpoint serves several entities at once, so the history is first
    cut to the greatest ``served_entity_id`` per endpoint and change time;
    the windows are then taken per endpoint.  The cut uses a window over the
    same partitioning as the validity windows, so the history is shuffled
    once.
    """
    from pyspark.sql import Window

    keys = ["workspace_id", "endpoint_id"]
    peers = (Window.partitionBy(*keys).orderBy("change_time")
             .rangeBetween(Window.currentRow, Window.currentRow))
    cut = (tables["served_entities"]
           .withColumn("__top", F.max("served_entity_id").over(peers))
           .where(F.col("served_entity_id") == F.col("__top"))
           .drop("__top"))
    return validity_windows(cut, keys)


@_memo("statements")
def statements(tables: Tables) -> DataFrame:
    """Query history used as a dimension of the lineage facts.

    Statement ids are unique; deduplicating on the join key partitions the
    history the way the lineage join needs it, so the join reuses it.
    """
    return (tables["query_history"]
            .select("workspace_id", "statement_id", "statement_type",
                    "execution_status", "executed_by",
                    F.col("start_time").alias("query_start_time"))
            .dropDuplicates(["workspace_id", "statement_id"]))


@_memo("runs")
def runs(tables: Tables) -> DataFrame:
    """Training runs snapshot, one row per ``(workspace_id, run_id)``."""
    return tables["runs_latest"].dropDuplicates(["workspace_id", "run_id"])


@_memo("experiments")
def experiments(tables: Tables) -> DataFrame:
    """Experiments snapshot; ``name`` becomes ``experiment_name``."""
    return (tables["experiments_latest"].dropDuplicates(["workspace_id", "experiment_id"])
            .withColumnRenamed("name", "experiment_name"))


BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    "workspaces": workspaces,
    "node_types": node_types,
    "price_segments": price_segments,
    "pool_dimension_versions": pool_dimension_versions,
    "cluster_dimension_versions": cluster_dimension_versions,
    "warehouse_versions": warehouse_versions,
    "job_versions": job_versions,
    "job_task_versions": job_task_versions,
    "pipeline_versions": pipeline_versions,
    "served_entity_versions": served_entity_versions,
    "endpoint_entity_versions": endpoint_entity_versions,
    "statements": statements,
    "runs": runs,
    "experiments": experiments,
}

# Source tables each builder reads, so their size checks can run as one job.
SOURCES: dict[str, tuple[str, ...]] = {
    "workspaces": ("workspaces",),
    "node_types": ("node_types",),
    "price_segments": ("list_prices",),
    "pool_dimension_versions": ("instance_pools", "node_types"),
    "cluster_dimension_versions": ("clusters", "instance_pools", "node_types"),
    "warehouse_versions": ("warehouses",),
    "job_versions": ("jobs",),
    "job_task_versions": ("job_tasks",),
    "pipeline_versions": ("pipelines",),
    "served_entity_versions": ("served_entities",),
    "endpoint_entity_versions": ("served_entities",),
    "statements": ("query_history",),
    "runs": ("runs_latest",),
    "experiments": ("experiments_latest",),
}
