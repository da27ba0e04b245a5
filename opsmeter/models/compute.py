"""Compute models: node utilisation, instance events and warehouse events."""

from __future__ import annotations

from opsmeter.models.billing import CLUSTER_ATTRIBUTES
from opsmeter.models.common import (DATE_YMD, NUMBER0, NUMBER1, day_of, dim, measure,
                                    workspace_edge, workspace_name_dim)
from opsmeter.plans.model import Edge, Model


def _cluster_edge(at: str) -> Edge:
    return Edge("cluster", "cluster_dimension_versions", ("workspace_id", "cluster_id"),
                ("workspace_id", "cluster_id"), CLUSTER_ATTRIBUTES, "clusters", at=at)


def _node_edge() -> Edge:
    return Edge("node", "node_types", ("account_id", "node_type"),
                ("account_id", "node_type"), ("core_count", "memory_mb", "gpu_count"),
                "node_types")


def _cluster_dim(name: str, display: str, fmt: str | None = None, attr: str | None = None):
    return dim(name, f"cluster.{attr or name}", needs=("cluster",), display=display,
               fmt=fmt)


NODE_TIMELINE = Model(
    name="node_timeline", fact="node_timeline",
    comment="Node-minute utilisation with the cluster version in force, its worker "
            "pool at the version's change time, and the node's own hardware.",
    grain=("workspace_id", "cluster_id", "instance_id", "start_time"),
    edges=(workspace_edge(), _cluster_edge("start_time"), _node_edge()),
    dimensions=(
        dim("start_time", display="Start Time"),
        dim("start_date", day_of("start_time"), display="Start Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("cluster_id", display="Cluster ID"),
        _cluster_dim("cluster_name", "Cluster Name"),
        _cluster_dim("cluster_owner", "Cluster Owner"),
        _cluster_dim("dbr_version", "DBR Version"),
        _cluster_dim("worker_node_type", "Cluster Worker Node Type"),
        _cluster_dim("worker_core_count", "Cluster Worker Cores", NUMBER0),
        _cluster_dim("worker_memory_mb", "Cluster Worker Memory MB", NUMBER0),
        _cluster_dim("worker_pool_name", "Worker Pool Name"),
        _cluster_dim("worker_pool_core_count", "Worker Pool Cores", NUMBER0),
        dim("is_driver", "driver", display="Is Driver"),
        dim("node_type", display="Node Type"),
    ),
    measures=(
        measure("node_minutes", "count(1)", display="Node Minutes"),
        measure("distinct_instances", "count(DISTINCT instance_id)",
                display="Distinct Instances"),
        measure("distinct_clusters", "count(DISTINCT cluster_id)",
                display="Distinct Clusters"),
        measure("avg_cpu_user_pct", "avg(cpu_user_percent)", display="Avg CPU User %",
                fmt=NUMBER1),
        measure("avg_cpu_system_pct", "avg(cpu_system_percent)",
                display="Avg CPU System %", fmt=NUMBER1),
        measure("avg_mem_used_pct", "avg(mem_used_percent)", display="Avg Memory Used %",
                fmt=NUMBER1),
        measure("total_network_sent_bytes", "sum(network_sent_bytes)",
                display="Total Network Sent Bytes"),
        measure("total_network_received_bytes", "sum(network_received_bytes)",
                display="Total Network Received Bytes"),
        measure("total_vcpu_cores", "sum(node.core_count)", needs=("node",),
                display="Total vCPU Cores",
                comment="Cores of the node summed per node-minute: core-minutes."),
        measure("total_memory_mb", "sum(node.memory_mb)", needs=("node",),
                display="Total Memory (MB)"),
    ),
    row_columns=(
        dim("workspace_id"), dim("cluster_id"), dim("instance_id"), dim("start_time"),
        dim("driver"), dim("node_type"), dim("cpu_user_percent"), dim("mem_used_percent"),
        workspace_name_dim(),
        _cluster_dim("cluster_name", "Cluster Name"),
        _cluster_dim("worker_core_count", "Cluster Worker Cores"),
        _cluster_dim("worker_pool_name", "Worker Pool Name"),
        _cluster_dim("worker_pool_core_count", "Worker Pool Cores"),
        dim("node_core_count", "node.core_count", needs=("node",)),
        dim("node_memory_mb", "node.memory_mb", needs=("node",)),
    ),
)


INSTANCE_EVENTS = Model(
    name="instance_events", fact="instance_events",
    comment="Instance state changes with pool, cluster and node-type attributes in force.",
    grain=("workspace_id", "instance_id", "event_time"),
    edges=(workspace_edge(),
           Edge("pool", "pool_dimension_versions", ("workspace_id", "instance_pool_id"),
                ("workspace_id", "instance_pool_id"),
                ("instance_pool_name", "pool_core_count", "pool_memory_mb"),
                "instance_pools", at="event_time"),
           _cluster_edge("event_time"), _node_edge()),
    dimensions=(
        dim("event_time", display="Event Time"),
        dim("event_date", day_of("event_time"), display="Event Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("event_type", display="Event Type"),
        dim("state", display="State"),
        dim("availability_type", display="Availability Type"),
        dim("node_type", display="Node Type"),
        _cluster_dim("cluster_name", "Cluster Name"),
        _cluster_dim("cluster_worker_node_type", "Cluster Worker Node Type",
                     attr="worker_node_type"),
        _cluster_dim("cluster_worker_core_count", "Cluster Worker Cores", NUMBER0,
                     attr="worker_core_count"),
        _cluster_dim("cluster_worker_pool_name", "Cluster Worker Pool Name",
                     attr="worker_pool_name"),
        _cluster_dim("cluster_worker_pool_core_count", "Cluster Worker Pool Cores",
                     NUMBER0, attr="worker_pool_core_count"),
        dim("instance_pool_name", "pool.instance_pool_name", needs=("pool",),
            display="Instance Pool Name"),
        dim("pool_core_count", "pool.pool_core_count", needs=("pool",),
            display="Pool Node Cores", fmt=NUMBER0),
        dim("pool_memory_mb", "pool.pool_memory_mb", needs=("pool",),
            display="Pool Node Memory MB", fmt=NUMBER0),
        dim("node_core_count", "node.core_count", needs=("node",),
            display="Node Cores", fmt=NUMBER0),
    ),
    measures=(
        measure("events", "count(1)", display="Events"),
        measure("distinct_instances", "count(DISTINCT instance_id)",
                display="Distinct Instances"),
        measure("spot_events", "count_if(availability_type = 'SPOT')",
                display="Spot Events"),
        measure("on_demand_events", "count_if(availability_type = 'ON_DEMAND')",
                display="On-Demand Events"),
    ),
    row_columns=(
        dim("workspace_id"), dim("instance_id"), dim("event_time"), dim("event_type"),
        dim("availability_type"), dim("node_type"), workspace_name_dim(),
        dim("instance_pool_name", "pool.instance_pool_name", needs=("pool",)),
        dim("pool_core_count", "pool.pool_core_count", needs=("pool",)),
        _cluster_dim("cluster_name", "Cluster Name"),
        _cluster_dim("worker_pool_name", "Worker Pool Name"),
        dim("node_core_count", "node.core_count", needs=("node",)),
    ),
)


WAREHOUSE_EVENTS = Model(
    name="warehouse_events", fact="warehouse_events",
    comment="SQL warehouse state events with the warehouse version in force.",
    grain=("workspace_id", "warehouse_id", "event_time", "event_type"),
    edges=(workspace_edge(),
           Edge("warehouse", "warehouse_versions", ("workspace_id", "warehouse_id"),
                ("workspace_id", "warehouse_id"),
                ("warehouse_name", "warehouse_type", "warehouse_size"), "warehouses",
                at="event_time")),
    dimensions=(
        dim("event_time", display="Event Time"),
        dim("event_date", day_of("event_time"), display="Event Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("warehouse_id", display="Warehouse ID"),
        dim("warehouse_name", "warehouse.warehouse_name", needs=("warehouse",),
            display="Warehouse Name"),
        dim("warehouse_type", "warehouse.warehouse_type", needs=("warehouse",),
            display="Warehouse Type"),
        dim("warehouse_size", "warehouse.warehouse_size", needs=("warehouse",),
            display="Warehouse Size"),
        dim("event_type", display="Event Type"),
    ),
    measures=(
        measure("events", "count(1)", display="Events"),
        measure("distinct_warehouses", "count(DISTINCT warehouse_id)",
                display="Distinct Warehouses"),
        measure("avg_active_clusters", "avg(cluster_count)", display="Avg Active Clusters",
                fmt=NUMBER1),
        measure("max_active_clusters", "max(cluster_count)",
                display="Max Active Clusters"),
        measure("scale_up_events", "count_if(event_type = 'SCALED_UP')",
                display="Scale Up Events"),
        measure("scale_down_events", "count_if(event_type = 'SCALED_DOWN')",
                display="Scale Down Events"),
    ),
    row_columns=(
        dim("workspace_id"), dim("warehouse_id"), dim("event_time"), dim("event_type"),
        dim("cluster_count"), workspace_name_dim(),
        dim("warehouse_name", "warehouse.warehouse_name", needs=("warehouse",)),
        dim("warehouse_type", "warehouse.warehouse_type", needs=("warehouse",)),
        dim("warehouse_size", "warehouse.warehouse_size", needs=("warehouse",)),
    ),
)
