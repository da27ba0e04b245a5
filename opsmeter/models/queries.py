"""Query history and lineage models.

Statements are looked up point-in-time against warehouses and clusters, with
keys read from the ``compute`` struct.  Lineage rows are joined to the
statement that caused them: a fact used as a dimension, large on both sides,
so that join is a shuffle join on ``(workspace_id, statement_id)``.
"""

from __future__ import annotations

from opsmeter.models.billing import CLUSTER_ATTRIBUTES
from opsmeter.models.common import (DATE_MONTH, DATE_YMD, NUMBER0, NUMBER1, day_of, dim,
                                    measure, workspace_edge, workspace_name_dim)
from opsmeter.plans.model import Edge, Model

_QUERY_ATTRIBUTES = ("statement_type", "execution_status", "executed_by",
                     "query_start_time")


def _statement_edge() -> Edge:
    return Edge("query", "statements", ("workspace_id", "statement_id"),
                ("workspace_id", "statement_id"), _QUERY_ATTRIBUTES, "query_history")


QUERY_HISTORY = Model(
    name="query_history", fact="query_history",
    comment="Statements with the warehouse or cluster version in force at their start.",
    grain=("statement_id",),
    edges=(workspace_edge(),
           Edge("warehouse", "warehouse_versions",
                ("workspace_id", "compute.warehouse_id"), ("workspace_id", "warehouse_id"),
                ("warehouse_name", "warehouse_type", "warehouse_size"), "warehouses",
                at="start_time"),
           Edge("cluster", "cluster_dimension_versions",
                ("workspace_id", "compute.cluster_id"), ("workspace_id", "cluster_id"),
                CLUSTER_ATTRIBUTES, "clusters", at="start_time")),
    dimensions=(
        dim("start_time", display="Start Time"),
        dim("start_date", day_of("start_time"), display="Start Date", fmt=DATE_YMD),
        dim("start_month", f"trunc({day_of('start_time')}, 'month')",
            display="Start Month", fmt=DATE_MONTH),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("statement_type", display="Statement Type"),
        dim("execution_status", display="Execution Status"),
        dim("executed_by", display="Executed By"),
        dim("compute_type", "compute.type", display="Compute Type"),
        dim("warehouse_name", "warehouse.warehouse_name", needs=("warehouse",),
            display="Warehouse Name"),
        dim("warehouse_size", "warehouse.warehouse_size", needs=("warehouse",),
            display="Warehouse Size"),
        dim("cluster_name", "cluster.cluster_name", needs=("cluster",),
            display="Cluster Name"),
        dim("worker_core_count", "cluster.worker_core_count", needs=("cluster",),
            display="Cluster Worker Cores", fmt=NUMBER0),
        dim("worker_pool_name", "cluster.worker_pool_name", needs=("cluster",),
            display="Cluster Worker Pool Name"),
        dim("worker_pool_core_count", "cluster.worker_pool_core_count",
            needs=("cluster",), display="Cluster Worker Pool Cores", fmt=NUMBER0),
        dim("from_result_cache", display="From Result Cache"),
    ),
    measures=(
        measure("query_count", "count(1)", display="Query Count"),
        measure("distinct_statements", "count(DISTINCT statement_id)",
                display="Distinct Statements"),
        measure("failed_queries", "count_if(execution_status = 'FAILED')",
                display="Failed Queries"),
        measure("distinct_users", "count(DISTINCT executed_by_user_id)",
                display="Distinct Users"),
        measure("avg_total_duration_ms", "avg(total_duration_ms)",
                display="Avg Total Duration (ms)", fmt=NUMBER1),
        measure("total_duration_ms", "sum(total_duration_ms)",
                display="Total Duration (ms)"),
        measure("avg_execution_duration_ms", "avg(execution_duration_ms)",
                display="Avg Execution Duration (ms)", fmt=NUMBER1),
        measure("total_read_bytes", "sum(read_bytes)", display="Total Read Bytes"),
        measure("total_produced_rows", "sum(produced_rows)",
                display="Total Produced Rows"),
    ),
    row_columns=(
        dim("statement_id"), dim("workspace_id"), dim("start_time"),
        dim("compute_type", "compute.type"), dim("execution_status"),
        workspace_name_dim(),
        dim("warehouse_name", "warehouse.warehouse_name", needs=("warehouse",)),
        dim("warehouse_size", "warehouse.warehouse_size", needs=("warehouse",)),
        dim("cluster_name", "cluster.cluster_name", needs=("cluster",)),
        dim("worker_core_count", "cluster.worker_core_count", needs=("cluster",)),
        dim("worker_pool_name", "cluster.worker_pool_name", needs=("cluster",)),
        dim("worker_pool_core_count", "cluster.worker_pool_core_count",
            needs=("cluster",)),
    ),
)


def _query_dim(name: str, attr: str, display: str):
    return dim(name, f"query.{attr}", needs=("query",), display=display,
               comment="Attribute of the statement that caused the lineage event.")


TABLE_LINEAGE = Model(
    name="table_lineage", fact="table_lineage",
    comment="Table reads and writes with the statement that caused them.",
    grain=("record_id",),
    edges=(workspace_edge(), _statement_edge()),
    dimensions=(
        dim("event_time", display="Event Time"),
        dim("event_date", display="Event Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("entity_type", display="Entity Type"),
        dim("source_table", "source_table_full_name", display="Source Table"),
        dim("target_table", "target_table_full_name", display="Target Table"),
        dim("source_type", display="Source Type"),
        dim("target_type", display="Target Type"),
        dim("created_by", display="Created By"),
        _query_dim("query_statement_type", "statement_type", "Query Statement Type"),
        _query_dim("query_execution_status", "execution_status",
                   "Query Execution Status"),
        _query_dim("query_executed_by", "executed_by", "Query Executed By"),
    ),
    measures=(
        measure("lineage_events", "count(1)", display="Lineage Events"),
        measure("distinct_source_tables", "count(DISTINCT source_table_full_name)",
                display="Distinct Source Tables"),
        measure("distinct_target_tables", "count(DISTINCT target_table_full_name)",
                display="Distinct Target Tables"),
        measure("distinct_statements", "count(DISTINCT statement_id)",
                display="Distinct Statements"),
    ),
    row_columns=(
        dim("record_id"), dim("event_id"), dim("workspace_id"), dim("statement_id"),
        dim("event_time"), dim("source_table_full_name"), dim("target_table_full_name"),
        workspace_name_dim(),
        _query_dim("query_statement_type", "statement_type", "Query Statement Type"),
        _query_dim("query_execution_status", "execution_status",
                   "Query Execution Status"),
        _query_dim("query_executed_by", "executed_by", "Query Executed By"),
        _query_dim("query_start_time", "query_start_time", "Query Start Time"),
    ),
)


COLUMN_LINEAGE = Model(
    name="column_lineage", fact="column_lineage",
    comment="Column reads and writes with the statement that caused them.",
    grain=("record_id",),
    edges=(workspace_edge(), _statement_edge()),
    dimensions=(
        dim("event_time", display="Event Time"),
        dim("event_date", display="Event Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("entity_type", display="Entity Type"),
        dim("source_table", "source_table_full_name", display="Source Table"),
        dim("source_column", "source_column_name", display="Source Column"),
        dim("target_table", "target_table_full_name", display="Target Table"),
        dim("target_column", "target_column_name", display="Target Column"),
        dim("created_by", display="Created By"),
        _query_dim("query_statement_type", "statement_type", "Query Statement Type"),
        _query_dim("query_execution_status", "execution_status",
                   "Query Execution Status"),
    ),
    measures=(
        measure("lineage_events", "count(1)", display="Lineage Events"),
        measure("distinct_source_columns",
                "count(DISTINCT concat(source_table_full_name, '.', source_column_name))",
                display="Distinct Source Columns",
                comment="Distinct table.column names; NULL when either part is NULL."),
        measure("distinct_target_columns",
                "count(DISTINCT concat(target_table_full_name, '.', target_column_name))",
                display="Distinct Target Columns"),
        measure("distinct_statements", "count(DISTINCT statement_id)",
                display="Distinct Statements"),
    ),
    row_columns=(
        dim("record_id"), dim("workspace_id"), dim("statement_id"), dim("event_time"),
        dim("source_table_full_name"), dim("source_column_name"),
        dim("target_table_full_name"), dim("target_column_name"), workspace_name_dim(),
        _query_dim("query_statement_type", "statement_type", "Query Statement Type"),
        _query_dim("query_execution_status", "execution_status",
                   "Query Execution Status"),
        _query_dim("query_start_time", "query_start_time", "Query Start Time"),
    ),
)
