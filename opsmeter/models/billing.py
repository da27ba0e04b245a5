"""Billing model: billable usage records with price and compute context."""

from __future__ import annotations

from opsmeter.models.common import (DATE_MONTH, DATE_YMD, NUMBER0, NUMBER2, USD2, dim,
                                    measure, month_of, workspace_edge,
                                    workspace_name_dim)
from opsmeter.plans.model import Edge, Field, Model

# Products whose usage rows carry a classic-compute cluster id.
CLUSTER_PRODUCTS = "billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')"
JOB_PRODUCTS = "billing_origin_product = 'JOBS'"
PIPELINE_PRODUCTS = "billing_origin_product = 'DLT'"

CLUSTER_ATTRIBUTES = (
    "cluster_name", "cluster_owner", "dbr_version", "data_security_mode",
    "worker_node_type", "driver_node_type", "worker_core_count", "worker_memory_mb",
    "worker_gpu_count", "driver_core_count", "driver_memory_mb", "worker_pool_name",
    "worker_pool_core_count")

EDGES = (
    workspace_edge(),
    Edge("price", "price_segments", ("sku_name",), ("sku_name",),
         ("rate", "price_start_time", "currency_code"), "list_prices",
         at="usage_start_time"),
    Edge("cluster", "cluster_dimension_versions",
         ("workspace_id", "usage_metadata.cluster_id"), ("workspace_id", "cluster_id"),
         CLUSTER_ATTRIBUTES, "clusters", at="usage_start_time", scope=CLUSTER_PRODUCTS),
    Edge("warehouse", "warehouse_versions",
         ("workspace_id", "usage_metadata.warehouse_id"), ("workspace_id", "warehouse_id"),
         ("warehouse_name", "warehouse_type", "warehouse_size"), "warehouses",
         at="usage_start_time"),
    Edge("pool", "pool_dimension_versions",
         ("workspace_id", "usage_metadata.instance_pool_id"),
         ("workspace_id", "instance_pool_id"),
         ("instance_pool_name", "pool_core_count", "pool_memory_mb"), "instance_pools",
         at="usage_start_time"),
    Edge("job", "job_versions", ("workspace_id", "usage_metadata.job_id"),
         ("workspace_id", "job_id"), ("job_name", "creator_id", "run_as"), "jobs",
         at="usage_start_time", scope=JOB_PRODUCTS),
    Edge("pipeline", "pipeline_versions",
         ("workspace_id", "usage_metadata.dlt_pipeline_id"),
         ("workspace_id", "pipeline_id"), ("pipeline_name", "pipeline_type"), "pipelines",
         at="usage_start_time", scope=PIPELINE_PRODUCTS),
    # Keyed on the endpoint: the history is cut to one entity per moment.
    Edge("served", "endpoint_entity_versions",
         ("workspace_id", "usage_metadata.endpoint_id"), ("workspace_id", "endpoint_id"),
         ("endpoint_name", "served_entity_name", "entity_type", "entity_name"),
         "served_entities", at="usage_start_time"),
)


def _cluster(name: str, display: str, fmt: str | None = None) -> Field:
    return dim(name, f"cluster.{name}", needs=("cluster",), display=display, fmt=fmt,
               comment=f"{display} of the cluster version in force at usage start "
                       "(JOBS, ALL_PURPOSE and DLT usage only).")


DIMENSIONS = (
    dim("usage_date", display="Usage Date", fmt=DATE_YMD,
        comment="Calendar date of the usage; stored, so filters prune files."),
    dim("usage_month", month_of("usage_date"), display="Usage Month", fmt=DATE_MONTH,
        comment="First day of the usage month."),
    dim("workspace_id", display="Workspace ID"),
    workspace_name_dim(),
    dim("account_id", display="Account ID"),
    dim("sku_name", display="SKU"),
    dim("cloud", display="Cloud"),
    dim("billing_origin_product", display="Billing Origin Product",
        comment="Product that generated the usage."),
    dim("usage_unit", display="Usage Unit"),
    dim("record_type", display="Record Type",
        comment="ORIGINAL, RETRACTION (negative quantity) or RESTATEMENT."),
    _cluster("cluster_name", "Cluster Name"),
    _cluster("cluster_owner", "Cluster Owner"),
    _cluster("dbr_version", "DBR Version"),
    _cluster("data_security_mode", "Cluster Data Security Mode"),
    _cluster("worker_core_count", "Cluster Worker Cores", NUMBER0),
    _cluster("worker_memory_mb", "Cluster Worker Memory MB", NUMBER0),
    _cluster("worker_gpu_count", "Cluster Worker GPUs", NUMBER0),
    _cluster("driver_core_count", "Cluster Driver Cores", NUMBER0),
    _cluster("worker_pool_name", "Worker Pool Name"),
    _cluster("worker_pool_core_count", "Worker Pool Cores", NUMBER0),
    dim("warehouse_name", "warehouse.warehouse_name", needs=("warehouse",),
        display="Warehouse Name"),
    dim("warehouse_size", "warehouse.warehouse_size", needs=("warehouse",),
        display="Warehouse Size"),
    dim("instance_pool_name", "pool.instance_pool_name", needs=("pool",),
        display="Instance Pool Name"),
    dim("pool_core_count", "pool.pool_core_count", needs=("pool",),
        display="Pool Node Cores", fmt=NUMBER0),
    dim("job_name", "job.job_name", needs=("job",), display="Job Name",
        comment="Name of the job version in force (JOBS usage only)."),
    dim("pipeline_name", "pipeline.pipeline_name", needs=("pipeline",),
        display="Pipeline Name"),
    dim("endpoint_name", "served.endpoint_name", needs=("served",),
        display="Serving Endpoint"),
    dim("served_entity_name", "served.served_entity_name", needs=("served",),
        display="Served Entity"),
)

LIST_COST = "usage_quantity * price.rate"

MEASURES = (
    measure("usage_records", "count(1)", display="Usage Records"),
    measure("usage_quantity", "sum(usage_quantity)", display="Usage Quantity",
            fmt=NUMBER2, comment="Sum of quantities; units are not converted."),
    measure("list_cost_usd", f"sum({LIST_COST})", needs=("price",),
            display="List Cost (USD)", fmt=USD2,
            comment="Quantity times the list rate in force; unpriced rows add nothing."),
    measure("priced_records", "count(price)", needs=("price",), display="Priced Records",
            comment="Usage records that found a list price."),
    measure("distinct_workspaces", "count(DISTINCT workspace_id)",
            display="Distinct Workspaces"),
    measure("distinct_skus", "count(DISTINCT sku_name)", display="Distinct SKUs"),
)

ROW_COLUMNS = (
    dim("record_id"), dim("workspace_id"), dim("billing_origin_product"), dim("sku_name"),
    dim("usage_start_time"), dim("usage_quantity"),
    dim("list_price_usd", "price.rate", needs=("price",), fmt=USD2,
        comment="List rate in force at usage start."),
    dim("list_cost_usd", LIST_COST, needs=("price",), fmt=USD2,
        comment="usage_quantity times list_price_usd."),
    workspace_name_dim(),
    *[d for d in DIMENSIONS if d.name in (
        "cluster_name", "cluster_owner", "dbr_version", "worker_core_count",
        "worker_memory_mb", "worker_gpu_count", "driver_core_count", "worker_pool_name",
        "worker_pool_core_count", "warehouse_name", "warehouse_size",
        "instance_pool_name", "pool_core_count", "job_name", "endpoint_name",
        "served_entity_name")],
)

BILLING_USAGE = Model(
    name="billing_usage", fact="billing_usage",
    comment="Billable usage at record grain with list price and the workspace, "
            "cluster, warehouse, pool, job, pipeline and serving context in force.",
    grain=("record_id",), edges=EDGES, dimensions=DIMENSIONS, measures=MEASURES,
    row_columns=ROW_COLUMNS)
