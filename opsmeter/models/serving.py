"""Model serving requests and training metric history."""

from __future__ import annotations

from opsmeter.models.common import (DATE_YMD, NUMBER1, NUMBER4, day_of, dim,
                                    measure, workspace_edge, workspace_name_dim)
from opsmeter.plans.model import Edge, Model

ENDPOINT_USAGE = Model(
    name="endpoint_usage", fact="endpoint_usage",
    comment="Model serving requests with the served entity version in force.",
    grain=("request_id",),
    edges=(workspace_edge(),
           Edge("served", "served_entity_versions", ("workspace_id", "served_entity_id"),
                ("workspace_id", "served_entity_id"),
                ("endpoint_name", "served_entity_name", "entity_type", "entity_name"),
                "served_entities", at="request_time")),
    dimensions=(
        dim("request_time", display="Request Time"),
        dim("request_date", day_of("request_time"), display="Request Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("requester", display="Requester"),
        dim("status_code", display="Status Code"),
        dim("streaming", "request_streaming", display="Streaming"),
        dim("endpoint_name", "served.endpoint_name", needs=("served",),
            display="Endpoint Name"),
        dim("served_entity_name", "served.served_entity_name", needs=("served",),
            display="Served Entity Name"),
        dim("entity_type", "served.entity_type", needs=("served",), display="Entity Type"),
        dim("entity_name", "served.entity_name", needs=("served",), display="Entity Name"),
    ),
    measures=(
        measure("requests", "count(1)", display="Requests"),
        measure("total_input_tokens", "sum(input_token_count)",
                display="Total Input Tokens"),
        measure("total_output_tokens", "sum(output_token_count)",
                display="Total Output Tokens"),
        measure("avg_input_tokens", "avg(input_token_count)", display="Avg Input Tokens",
                fmt=NUMBER1),
        measure("avg_output_tokens", "avg(output_token_count)",
                display="Avg Output Tokens", fmt=NUMBER1),
        measure("distinct_requesters", "count(DISTINCT requester)",
                display="Distinct Requesters"),
    ),
    row_columns=(
        dim("workspace_id"), dim("served_entity_id"), dim("request_time"),
        dim("requester"), dim("status_code"), dim("input_token_count"),
        dim("output_token_count"), workspace_name_dim(),
        dim("endpoint_name", "served.endpoint_name", needs=("served",)),
        dim("served_entity_name", "served.served_entity_name", needs=("served",)),
        dim("entity_type", "served.entity_type", needs=("served",)),
        dim("entity_name", "served.entity_name", needs=("served",)),
    ),
)


RUN_METRICS_HISTORY = Model(
    name="run_metrics_history", fact="run_metrics_history",
    comment="Logged training metric points with their run and the run's experiment.",
    grain=("workspace_id", "run_id", "metric_name", "metric_time", "step"),
    edges=(workspace_edge(),
           Edge("run", "runs", ("workspace_id", "run_id"), ("workspace_id", "run_id"),
                ("run_name", "status", "created_by", "experiment_id"), "runs_latest"),
           Edge("experiment", "experiments", ("workspace_id", "experiment_id"),
                ("workspace_id", "experiment_id"), ("experiment_name",),
                "experiments_latest"),
           # The run's own experiment, reached through the run snapshot.
           Edge("run_experiment", "experiments", ("workspace_id", "run.experiment_id"),
                ("workspace_id", "experiment_id"), ("experiment_name",),
                "experiments_latest", requires=("run",))),
    dimensions=(
        dim("metric_time", display="Metric Time"),
        dim("metric_date", day_of("metric_time"), display="Metric Date", fmt=DATE_YMD),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
        dim("metric_name", display="Metric Name"),
        dim("experiment_id", display="Experiment ID"),
        dim("experiment_name", "experiment.experiment_name", needs=("experiment",),
            display="Experiment Name"),
        dim("run_id", display="Run ID"),
        dim("run_name", "run.run_name", needs=("run",), display="Run Name"),
        dim("run_status", "run.status", needs=("run",), display="Run Status"),
        dim("run_created_by", "run.created_by", needs=("run",), display="Run Created By"),
        dim("run_experiment_name", "run_experiment.experiment_name",
            needs=("run_experiment",), display="Run Experiment Name",
            comment="Experiment of the metric's run, through the run snapshot."),
    ),
    measures=(
        measure("metric_datapoints", "count(1)", display="Metric Datapoints"),
        measure("distinct_runs", "count(DISTINCT run_id)", display="Distinct Runs"),
        measure("distinct_experiments", "count(DISTINCT experiment_id)",
                display="Distinct Experiments"),
        measure("distinct_metrics", "count(DISTINCT metric_name)",
                display="Distinct Metrics"),
        measure("avg_metric_value", "avg(metric_value)", display="Avg Metric Value",
                fmt=NUMBER4, comment="Mean over all metric names in the group."),
    ),
    row_columns=(
        dim("workspace_id"), dim("run_id"), dim("experiment_id"), dim("metric_name"),
        dim("metric_time"), dim("metric_value"), workspace_name_dim(),
        dim("run_name", "run.run_name", needs=("run",)),
        dim("run_status", "run.status", needs=("run",)),
        dim("experiment_name", "run_experiment.experiment_name", needs=("run_experiment",)),
    ),
)


