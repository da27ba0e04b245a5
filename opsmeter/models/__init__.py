"""The 26 metric models, by base name."""

from __future__ import annotations

from opsmeter.models.billing import BILLING_USAGE
from opsmeter.models.compute import INSTANCE_EVENTS, NODE_TIMELINE, WAREHOUSE_EVENTS
from opsmeter.models.events import (AI_GATEWAY_EXTERNAL_MODEL_SPEND, AI_GATEWAY_USAGE,
                                    ASSISTANT_EVENTS, AUDIT, CLEAN_ROOM_EVENTS,
                                    DATA_CLASSIFICATION, DQ_MONITORING,
                                    INBOUND_NETWORK, MATERIALIZATION_HISTORY,
                                    OUTBOUND_NETWORK, PREDICTIVE_OPTIMIZATION,
                                    REPLICATION_STATES, ZEROBUS_INGEST, ZEROBUS_STREAM)
from opsmeter.models.jobs import (JOB_RUN_TIMELINE, JOB_TASK_RUN_TIMELINE,
                                  PIPELINE_UPDATE_TIMELINE)
from opsmeter.models.queries import COLUMN_LINEAGE, QUERY_HISTORY, TABLE_LINEAGE
from opsmeter.models.serving import ENDPOINT_USAGE, RUN_METRICS_HISTORY
from opsmeter.plans.model import Model

ALL_MODELS: tuple[Model, ...] = (
    BILLING_USAGE, JOB_RUN_TIMELINE, JOB_TASK_RUN_TIMELINE, PIPELINE_UPDATE_TIMELINE,
    NODE_TIMELINE, INSTANCE_EVENTS, WAREHOUSE_EVENTS, QUERY_HISTORY, TABLE_LINEAGE,
    COLUMN_LINEAGE, AUDIT, ASSISTANT_EVENTS, INBOUND_NETWORK, OUTBOUND_NETWORK,
    ENDPOINT_USAGE, RUN_METRICS_HISTORY, AI_GATEWAY_USAGE, AI_GATEWAY_EXTERNAL_MODEL_SPEND,
    MATERIALIZATION_HISTORY, PREDICTIVE_OPTIMIZATION, ZEROBUS_INGEST, ZEROBUS_STREAM,
    REPLICATION_STATES, CLEAN_ROOM_EVENTS, DQ_MONITORING, DATA_CLASSIFICATION)

MODELS: dict[str, Model] = {m.name: m for m in ALL_MODELS}


def model(name: str) -> Model:
    """A model by base name (``billing_usage``) or published name (``billing_usage_metrics``)."""
    base = name[: -len("_metrics")] if name.endswith("_metrics") else name
    if base not in MODELS:
        raise KeyError(f"unknown model {name!r}; known: {', '.join(MODELS)}")
    return MODELS[base]
