"""Declared schemas of the operational tables.

Every source is read with its declared schema, so a file that drifts from
its declaration fails at read time instead of producing silently wrong joins.
Timestamps are instants (UTC); ids are strings, unique only per workspace.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_TAGS = "map<string,string>"

DDL: dict[str, str] = {
    # Dimensions -------------------------------------------------------------
    "workspaces": (
        "workspace_id string, account_id string, workspace_name string, "
        "workspace_url string, create_time timestamp, status string"),
    "node_types": (
        "account_id string, node_type string, core_count bigint, "
        "memory_mb bigint, gpu_count bigint"),
    "list_prices": (
        "price_start_time timestamp, price_end_time timestamp, account_id string, "
        "sku_name string, cloud string, currency_code string, usage_unit string, "
        "pricing struct<default: decimal(18,6), promotional: struct<default: decimal(18,6)>, "
        "effective_list: struct<default: decimal(18,6)>>"),
    # Histories (one row per version) ----------------------------------------
    "clusters": (
        "account_id string, workspace_id string, cluster_id string, cluster_name string, "
        "owned_by string, create_time timestamp, delete_time timestamp, "
        "driver_node_type string, worker_node_type string, worker_count bigint, "
        "min_autoscale_workers bigint, max_autoscale_workers bigint, "
        "auto_termination_minutes bigint, enable_elastic_disk boolean, "
        f"tags {_TAGS}, cluster_source string, init_scripts array<string>, "
        "driver_instance_pool_id string, worker_instance_pool_id string, "
        "dbr_version string, change_time timestamp, change_date date, "
        "data_security_mode string, policy_id string, version_seq bigint"),
    "instance_pools": (
        "workspace_id string, account_id string, instance_pool_id string, "
        "instance_pool_name string, owned_by string, create_time timestamp, "
        "delete_time timestamp, node_type string, min_idle_instances bigint, "
        "max_capacity bigint, idle_instance_autotermination_minutes bigint, "
        f"tags {_TAGS}, change_time timestamp, version_seq bigint"),
    "warehouses": (
        "account_id string, workspace_id string, warehouse_id string, "
        "warehouse_name string, warehouse_type string, warehouse_channel string, "
        "warehouse_size string, min_clusters bigint, max_clusters bigint, "
        f"auto_stop_minutes bigint, tags {_TAGS}, change_time timestamp, "
        "delete_time timestamp, version_seq bigint"),
    "jobs": (
        "account_id string, workspace_id string, job_id string, name string, "
        f"description string, creator_id string, tags {_TAGS}, "
        "change_time timestamp, delete_time timestamp, run_as string, version_seq bigint"),
    "served_entities": (
        "account_id string, workspace_id string, created_by string, "
        "endpoint_name string, endpoint_id string, served_entity_id string, "
        "served_entity_name string, entity_type string, entity_name string, "
        "entity_version string, endpoint_config_version bigint, task string, "
        "change_time timestamp, endpoint_delete_time timestamp, version_seq bigint"),
    "job_tasks": (
        "account_id string, workspace_id string, job_id string, task_key string, "
        "depends_on_keys array<string>, change_time timestamp, delete_time timestamp, "
        "timeout_seconds bigint, version_seq bigint"),
    # Facts ------------------------------------------------------------------
    "billing_usage": (
        "record_id string, account_id string, workspace_id string, sku_name string, "
        "cloud string, usage_start_time timestamp, usage_end_time timestamp, "
        f"usage_date date, custom_tags {_TAGS}, usage_unit string, "
        "usage_quantity decimal(18,6), "
        "usage_metadata struct<cluster_id: string, job_id: string, warehouse_id: string, "
        "instance_pool_id: string, node_type: string, job_run_id: string, "
        "notebook_id: string, dlt_pipeline_id: string, endpoint_name: string, "
        "endpoint_id: string, dlt_update_id: string>, "
        "identity_metadata struct<run_as: string, owned_by: string, created_by: string>, "
        "record_type string, ingestion_date date, billing_origin_product string, "
        "product_features struct<jobs_tier: string, sql_tier: string, "
        "is_serverless: boolean, is_photon: boolean, serving_type: string>, "
        "usage_type string"),
    "job_run_timeline": (
        "account_id string, workspace_id string, job_id string, run_id string, "
        "period_start_time timestamp, period_end_time timestamp, trigger_type string, "
        "run_type string, run_name string, compute_ids array<string>, "
        "result_state string, termination_code string, termination_type string, "
        f"job_parameters {_TAGS}, setup_duration_seconds bigint, "
        "queue_duration_seconds bigint, run_duration_seconds bigint, "
        "cleanup_duration_seconds bigint, execution_duration_seconds bigint"),
    "job_task_run_timeline": (
        "account_id string, workspace_id string, job_id string, run_id string, "
        "job_run_id string, parent_run_id string, task_key string, "
        "period_start_time timestamp, period_end_time timestamp, compute_ids array<string>, "
        "result_state string, termination_code string, termination_type string, "
        "setup_duration_seconds bigint, execution_duration_seconds bigint, "
        "cleanup_duration_seconds bigint"),
    "pipeline_update_timeline": (
        "account_id string, workspace_id string, pipeline_id string, update_id string, "
        "update_type string, request_id string, trigger_type string, result_state string, "
        "run_as_user_name string, period_start_time timestamp, period_end_time timestamp"),
    "node_timeline": (
        "account_id string, workspace_id string, cluster_id string, instance_id string, "
        "start_time timestamp, end_time timestamp, driver boolean, node_type string, "
        "cpu_user_percent double, cpu_system_percent double, cpu_wait_percent double, "
        "mem_used_percent double, mem_swap_percent double, network_sent_bytes bigint, "
        "network_received_bytes bigint"),
    "query_history": (
        "statement_id string, account_id string, workspace_id string, "
        "executed_by string, session_id string, execution_status string, "
        "compute struct<type: string, cluster_id: string, warehouse_id: string>, "
        "executed_by_user_id string, statement_text string, statement_type string, "
        "error_message string, client_application string, total_duration_ms bigint, "
        "waiting_for_compute_duration_ms bigint, waiting_at_capacity_duration_ms bigint, "
        "execution_duration_ms bigint, compilation_duration_ms bigint, "
        "total_task_duration_ms bigint, result_fetch_duration_ms bigint, "
        "start_time timestamp, end_time timestamp, update_time timestamp, "
        "read_partitions bigint, pruned_files bigint, read_files bigint, "
        "read_rows bigint, produced_rows bigint, read_bytes bigint, "
        "read_io_cache_percent int, from_result_cache boolean, "
        "spilled_local_bytes bigint, written_bytes bigint, shuffle_read_bytes bigint, "
        "executed_as string, executed_as_user_id string"),
    "table_lineage": (
        "record_id string, account_id string, metastore_id string, workspace_id string, "
        "entity_type string, entity_id string, entity_run_id string, "
        "source_table_full_name string, source_table_catalog string, "
        "source_table_schema string, source_table_name string, source_path string, "
        "source_type string, target_table_full_name string, target_table_catalog string, "
        "target_table_schema string, target_table_name string, target_path string, "
        "target_type string, created_by string, event_time timestamp, event_date date, "
        "event_id string, statement_id string, "
        "entity_metadata struct<job_info: string, notebook_id: string>"),
    # Generic event log used to derive facts that have no table of their own.
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"),
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return StructType.fromDDL(DDL[name])
