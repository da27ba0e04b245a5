"""Single-fact models: access, gateway, sharing, maintenance, ingestion, standalone.

Each joins at most the workspace snapshot.  The four standalone facts join
nothing at all.
"""

from __future__ import annotations

from opsmeter.models.common import (DATE_YMD, NUMBER0, NUMBER2, USD2, day_of, dim,
                                    measure, workspace_edge, workspace_name_dim)
from opsmeter.plans.model import Field, Model


def _dated(time_col: str, date_name: str, date_expr: str | None = None) -> tuple[Field, ...]:
    return (
        dim(time_col, display=time_col.replace("_", " ").title()),
        dim(date_name, date_expr or day_of(time_col),
            display=date_name.replace("_", " ").title(), fmt=DATE_YMD),
    )


def _ws() -> tuple[Field, ...]:
    return (dim("workspace_id", display="Workspace ID"), workspace_name_dim())


AUDIT = Model(
    name="audit", fact="audit", comment="Audit log events.", grain=("event_id",),
    edges=(workspace_edge(),),
    dimensions=(*_dated("event_time", "event_date", "event_date"), *_ws(),
                dim("service_name", display="Service Name"),
                dim("action_name", display="Action Name"),
                dim("audit_level", display="Audit Level")),
    measures=(measure("audit_events", "count(1)", display="Audit Events"),
              measure("distinct_sessions", "count(DISTINCT session_id)",
                      display="Distinct Sessions"),
              measure("distinct_actions", "count(DISTINCT action_name)",
                      display="Distinct Actions")))

ASSISTANT_EVENTS = Model(
    name="assistant_events", fact="assistant_events",
    comment="Assistant messages.", grain=("event_id",), edges=(workspace_edge(),),
    dimensions=(*_dated("event_time", "event_date", "event_date"), *_ws(),
                dim("user_agent", display="User Agent"),
                dim("initiated_by", display="Initiated By")),
    measures=(measure("assistant_events", "count(1)", display="Assistant Events"),
              measure("distinct_users", "count(DISTINCT initiated_by)",
                      display="Distinct Users")))

INBOUND_NETWORK = Model(
    name="inbound_network", fact="inbound_network",
    comment="Denied inbound network requests.", grain=("event_id",),
    edges=(workspace_edge(),),
    dimensions=(*_dated("event_time", "event_date"), *_ws(),
                dim("request_path", display="Request Path"),
                dim("source_ip", "source.ip", display="Source IP",
                    comment="Read from the nested source struct; NULL struct gives NULL."),
                dim("policy_outcome", display="Policy Outcome"),
                dim("rule_label", display="Rule Label")),
    measures=(measure("inbound_denied_events", "count(1)",
                      display="Inbound Denied Events"),))

OUTBOUND_NETWORK = Model(
    name="outbound_network", fact="outbound_network",
    comment="Denied outbound network requests.", grain=("event_id",),
    edges=(workspace_edge(),),
    dimensions=(*_dated("event_time", "event_date"), *_ws(),
                dim("destination_type", display="Destination Type"),
                dim("destination", display="Destination"),
                dim("access_type", display="Access Type"),
                dim("network_source_type", display="Network Source Type")),
    measures=(measure("outbound_denied_events", "count(1)",
                      display="Outbound Denied Events"),
              measure("distinct_destinations", "count(DISTINCT destination)",
                      display="Distinct Destinations")))

AI_GATEWAY_USAGE = Model(
    name="ai_gateway_usage", fact="ai_gateway_usage",
    comment="Inference requests through the AI gateway.", grain=("invocation_id",),
    edges=(workspace_edge(),),
    dimensions=(*_dated("event_time", "event_date"), *_ws(),
                dim("endpoint_name", display="Endpoint Name"),
                dim("destination_type", display="Destination Type"),
                dim("destination_name", display="Destination Name"),
                dim("requester_type", display="Requester Type"),
                dim("api_type", display="API Type"),
                dim("status_code", display="Status Code")),
    measures=(measure("requests", "count(1)", display="Requests"),
              measure("total_input_tokens", "sum(input_tokens)",
                      display="Total Input Tokens"),
              measure("total_output_tokens", "sum(output_tokens)",
                      display="Total Output Tokens"),
              measure("total_tokens", "sum(total_tokens)", display="Total Tokens"),
              measure("avg_latency_ms", "avg(latency_ms)", display="Avg Latency (ms)",
                      fmt="number:1"),
              measure("avg_time_to_first_byte_ms", "avg(time_to_first_byte_ms)",
                      display="Avg Time To First Byte (ms)", fmt="number:1"),
              measure("distinct_endpoints", "count(DISTINCT endpoint_id)",
                      display="Distinct Endpoints")))

AI_GATEWAY_EXTERNAL_MODEL_SPEND = Model(
    name="ai_gateway_external_model_spend", fact="ai_gateway_external_model_spend",
    comment="Hourly spend on external models.", grain=("usage_start_time",),
    edges=(workspace_edge(),),
    dimensions=(dim("usage_date", display="Usage Date", fmt=DATE_YMD),
                dim("usage_start_time", display="Usage Start Time"), *_ws(),
                dim("usage_unit", display="Usage Unit")),
    measures=(measure("spend_records", "count(1)", display="Spend Records"),
              measure("total_spend_usd", "sum(usage_quantity)",
                      display="Total Spend (USD)", fmt=USD2,
                      comment="Exact decimal sum of the spend.")))

MATERIALIZATION_HISTORY = Model(
    name="materialization_history", fact="materialization_history",
    comment="Delta sharing materializations.", grain=("materialization_id",),
    edges=(workspace_edge(),),
    dimensions=(*_dated("created_at", "created_date"), *_ws(),
                dim("recipient_name", display="Recipient Name"),
                dim("provider_name", display="Provider Name"),
                dim("share_name", display="Share Name"),
                dim("schema_name", display="Schema Name"),
                dim("table_name", display="Table Name")),
    measures=(measure("materialization_events", "count(1)",
                      display="Materialization Events"),
              measure("distinct_recipients", "count(DISTINCT recipient_name)",
                      display="Distinct Recipients"),
              measure("distinct_shares", "count(DISTINCT share_name)",
                      display="Distinct Shares")))

PREDICTIVE_OPTIMIZATION = Model(
    name="predictive_optimization", fact="predictive_optimization",
    comment="Automatic table maintenance operations.", grain=("operation_id",),
    edges=(workspace_edge(),),
    dimensions=(*_dated("start_time", "start_date"), *_ws(),
                dim("operation_type", display="Operation Type"),
                dim("operation_status", display="Operation Status"),
                dim("metastore_name", display="Metastore Name"),
                dim("catalog_name", display="Catalog Name"),
                dim("schema_name", display="Schema Name"),
                dim("table_name", display="Table Name")),
    measures=(measure("operations", "count(1)", display="Operations"),
              measure("successful_operations", "count_if(operation_status = 'SUCCESSFUL')",
                      display="Successful Operations"),
              measure("total_usage_quantity", "sum(usage_quantity)",
                      display="Total Usage Quantity", fmt=NUMBER2),
              measure("distinct_tables", "count(DISTINCT table_id)",
                      display="Distinct Tables")))

ZEROBUS_INGEST = Model(
    name="zerobus_ingest", fact="zerobus_ingest", comment="Ingestion commits.",
    grain=("commit_id",), edges=(workspace_edge(),),
    dimensions=(*_dated("commit_time", "commit_date"), *_ws(),
                dim("stream_id", display="Stream ID"),
                dim("table_name", display="Table Name")),
    measures=(measure("commits", "count(1)", display="Commits"),
              measure("total_committed_bytes", "sum(committed_bytes)",
                      display="Total Committed Bytes"),
              measure("total_committed_records", "sum(committed_records)",
                      display="Total Committed Records"),
              measure("distinct_streams", "count(DISTINCT stream_id)",
                      display="Distinct Streams")))

ZEROBUS_STREAM = Model(
    name="zerobus_stream", fact="zerobus_stream", comment="Ingestion stream events.",
    grain=("event_id",), edges=(workspace_edge(),),
    dimensions=(*_dated("event_time", "event_date"), *_ws(),
                dim("stream_id", display="Stream ID"),
                dim("producer_id", display="Producer ID"),
                dim("table_name", display="Table Name"),
                dim("protocol", display="Protocol"),
                dim("data_format", display="Data Format")),
    measures=(measure("stream_events", "count(1)", display="Stream Events"),
              measure("distinct_streams", "count(DISTINCT stream_id)",
                      display="Distinct Streams"),
              measure("distinct_producers", "count(DISTINCT producer_id)",
                      display="Distinct Producers")))

REPLICATION_STATES = Model(
    name="replication_states", fact="replication_states",
    comment="Replication heartbeats; no join.", grain=("event_id",),
    dimensions=(*_dated("event_time", "event_date"),
                dim("account_id", display="Account ID"),
                dim("failover_group", "failover_group_name", display="Failover Group"),
                dim("replication_state", display="Replication State"),
                dim("effective_primary_region", display="Effective Primary Region")),
    measures=(measure("heartbeat_events", "count(1)", display="Heartbeat Events"),
              measure("distinct_failover_groups", "count(DISTINCT failover_group_name)",
                      display="Distinct Failover Groups"),
              measure("avg_replication_lag_ms", "avg(replication_lag_ms)",
                      display="Avg Replication Lag (ms)", fmt=NUMBER0),
              measure("max_replication_lag_ms", "max(replication_lag_ms)",
                      display="Max Replication Lag (ms)")))

CLEAN_ROOM_EVENTS = Model(
    name="clean_room_events", fact="clean_room_events",
    comment="Clean room events; no join.", grain=("event_id",),
    dimensions=(*_dated("event_time", "event_date"),
                dim("metastore_id", display="Metastore ID"),
                dim("clean_room_name", display="Clean Room Name"),
                dim("central_clean_room_id", display="Central Clean Room ID"),
                dim("event_type", display="Event Type"),
                dim("initiator_alias", "initiator_collaborator_alias",
                    display="Initiator Alias")),
    measures=(measure("clean_room_events", "count(1)", display="Clean Room Events"),
              measure("distinct_clean_rooms", "count(DISTINCT central_clean_room_id)",
                      display="Distinct Clean Rooms")))

DQ_MONITORING = Model(
    name="dq_monitoring", fact="dq_monitoring",
    comment="Data quality monitoring results; no join.", grain=("event_id",),
    dimensions=(*_dated("event_time", "event_date"),
                dim("catalog_name", display="Catalog Name"),
                dim("schema_name", display="Schema Name"),
                dim("table_name", display="Table Name"),
                dim("status", display="Status"),
                dim("freshness_status", "freshness.status", display="Freshness Status"),
                dim("completeness_status", "completeness.status",
                    display="Completeness Status")),
    measures=(measure("results", "count(1)", display="Results"),
              measure("distinct_tables", "count(DISTINCT table_id)",
                      display="Distinct Tables"),
              measure("unhealthy_results", "count_if(status != 'HEALTHY')",
                      display="Unhealthy Results",
                      comment="Results with a status other than HEALTHY; NULL skipped."),
              measure("total_downstream_tables",
                      "sum(downstream_impact.num_downstream_tables)",
                      display="Total Downstream Tables")))

DATA_CLASSIFICATION = Model(
    name="data_classification", fact="data_classification",
    comment="Current column classification detections; no join.", grain=("table_id",),
    dimensions=(*_dated("latest_detected_time", "detected_date"),
                dim("catalog_name", display="Catalog Name"),
                dim("schema_name", display="Schema Name"),
                dim("table_name", display="Table Name"),
                dim("column_name", display="Column Name"),
                dim("data_type", display="Data Type"),
                dim("class_tag", display="Class Tag"),
                dim("confidence", display="Confidence"),
                dim("exclusion_state", display="Exclusion State")),
    measures=(measure("detections", "count(1)", display="Detections"),
              measure("distinct_tables", "count(DISTINCT table_id)",
                      display="Distinct Tables"),
              measure("distinct_class_tags", "count(DISTINCT class_tag)",
                      display="Distinct Class Tags")))
