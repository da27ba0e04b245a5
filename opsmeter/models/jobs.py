"""Job, task and pipeline run timelines.

Timelines are cut into period rows (a long run spans several), so the grain
is the period and the run id repeats.  Counts of runs are distinct counts.
"""

from __future__ import annotations

from opsmeter.models.common import (DATE_MONTH, DATE_YMD, NUMBER1, day_of, dim, measure,
                                    workspace_edge, workspace_name_dim)
from opsmeter.plans.model import Edge, Model


def _job_edge(at: str = "period_start_time") -> Edge:
    return Edge("job", "job_versions", ("workspace_id", "job_id"),
                ("workspace_id", "job_id"), ("job_name", "creator_id", "run_as"), "jobs",
                at=at)


def _period_dims():
    return (
        dim("period_start", "period_start_time", display="Period Start"),
        dim("period_date", day_of("period_start_time"), display="Period Date",
            fmt=DATE_YMD, comment="UTC date of the period start."),
        dim("period_month", f"trunc({day_of('period_start_time')}, 'month')",
            display="Period Month", fmt=DATE_MONTH),
        dim("workspace_id", display="Workspace ID"),
        workspace_name_dim(),
    )


JOB_RUN_TIMELINE = Model(
    name="job_run_timeline", fact="job_run_timeline",
    comment="Job run periods with the job version in force at each period start.",
    grain=("workspace_id", "run_id", "period_start_time"),
    edges=(workspace_edge(), _job_edge()),
    dimensions=(
        *_period_dims(),
        dim("job_id", display="Job ID"),
        dim("job_name", "job.job_name", needs=("job",), display="Job Name"),
        dim("job_creator", "job.creator_id", needs=("job",), display="Job Creator"),
        dim("job_run_as", "job.run_as", needs=("job",), display="Job Run As"),
        dim("result_state", display="Result State"),
        dim("trigger_type", display="Trigger Type"),
        dim("run_type", display="Run Type"),
        dim("termination_code", display="Termination Code"),
        dim("termination_type", display="Termination Type"),
    ),
    measures=(
        measure("run_periods", "count(1)", display="Run Periods"),
        measure("distinct_runs", "count(DISTINCT run_id)", display="Distinct Runs"),
        measure("distinct_jobs", "count(DISTINCT job_id)", display="Distinct Jobs",
                comment="Distinct job ids; ids repeat across workspaces."),
        measure("success_runs",
                "count(DISTINCT CASE WHEN result_state = 'SUCCEEDED' THEN run_id END)",
                display="Success Runs"),
        measure("failed_runs",
                "count(DISTINCT CASE WHEN result_state = 'FAILED' THEN run_id END)",
                display="Failed Runs"),
        measure("avg_run_duration_s", "avg(run_duration_seconds)",
                display="Avg Run Duration (s)", fmt=NUMBER1),
        measure("total_run_duration_s", "sum(run_duration_seconds)",
                display="Total Run Duration (s)"),
        measure("avg_queue_duration_s", "avg(queue_duration_seconds)",
                display="Avg Queue Duration (s)", fmt=NUMBER1),
    ),
    row_columns=(
        dim("workspace_id"), dim("job_id"), dim("run_id"), dim("period_start_time"),
        dim("result_state"), dim("run_duration_seconds"), workspace_name_dim(),
        dim("job_name", "job.job_name", needs=("job",)),
        dim("creator_id", "job.creator_id", needs=("job",)),
        dim("run_as", "job.run_as", needs=("job",)),
    ),
)


JOB_TASK_RUN_TIMELINE = Model(
    name="job_task_run_timeline", fact="job_task_run_timeline",
    comment="Task run periods with the job and task versions in force.",
    grain=("workspace_id", "run_id", "period_start_time"),
    edges=(workspace_edge(), _job_edge(),
           Edge("task", "job_task_versions", ("workspace_id", "job_id", "task_key"),
                ("workspace_id", "job_id", "task_key"),
                ("depends_on_keys", "timeout_seconds"), "job_tasks",
                at="period_start_time")),
    dimensions=(
        *_period_dims(),
        dim("job_id", display="Job ID"),
        dim("job_name", "job.job_name", needs=("job",), display="Job Name"),
        dim("task_key", display="Task Key"),
        dim("task_timeout_seconds", "task.timeout_seconds", needs=("task",),
            display="Task Timeout (s)"),
        dim("result_state", display="Result State"),
        dim("termination_code", display="Termination Code"),
        dim("termination_type", display="Termination Type"),
    ),
    measures=(
        measure("task_run_periods", "count(1)", display="Task Run Periods"),
        measure("distinct_task_runs", "count(DISTINCT run_id)",
                display="Distinct Task Runs"),
        measure("distinct_jobs", "count(DISTINCT job_id)", display="Distinct Jobs"),
        measure("success_task_runs",
                "count(DISTINCT CASE WHEN result_state = 'SUCCEEDED' THEN run_id END)",
                display="Success Task Runs"),
        measure("failed_task_runs",
                "count(DISTINCT CASE WHEN result_state = 'FAILED' THEN run_id END)",
                display="Failed Task Runs"),
        measure("avg_execution_duration_s", "avg(execution_duration_seconds)",
                display="Avg Execution Duration (s)", fmt=NUMBER1),
        measure("total_execution_duration_s", "sum(execution_duration_seconds)",
                display="Total Execution Duration (s)"),
    ),
    row_columns=(
        dim("workspace_id"), dim("job_id"), dim("task_key"), dim("run_id"),
        dim("period_start_time"), dim("result_state"),
        dim("execution_duration_seconds"), workspace_name_dim(),
        dim("job_name", "job.job_name", needs=("job",)),
        dim("depends_on_keys", "task.depends_on_keys", needs=("task",)),
        dim("timeout_seconds", "task.timeout_seconds", needs=("task",)),
    ),
)


PIPELINE_UPDATE_TIMELINE = Model(
    name="pipeline_update_timeline", fact="pipeline_update_timeline",
    comment="Managed pipeline update periods with the pipeline version in force.",
    grain=("workspace_id", "update_id", "period_start_time"),
    edges=(workspace_edge(),
           Edge("pipeline", "pipeline_versions", ("workspace_id", "pipeline_id"),
                ("workspace_id", "pipeline_id"), ("pipeline_name", "pipeline_type"),
                "pipelines", at="period_start_time")),
    dimensions=(
        *_period_dims(),
        dim("pipeline_id", display="Pipeline ID"),
        dim("pipeline_name", "pipeline.pipeline_name", needs=("pipeline",),
            display="Pipeline Name"),
        dim("pipeline_type", "pipeline.pipeline_type", needs=("pipeline",),
            display="Pipeline Type"),
        dim("update_type", display="Update Type"),
        dim("trigger_type", display="Trigger Type"),
        dim("result_state", display="Result State"),
        dim("run_as", "run_as_user_name", display="Run As"),
    ),
    measures=(
        measure("update_periods", "count(1)", display="Update Periods"),
        measure("distinct_updates", "count(DISTINCT update_id)",
                display="Distinct Updates"),
        measure("distinct_pipelines", "count(DISTINCT pipeline_id)",
                display="Distinct Pipelines"),
        measure("completed_updates",
                "count(DISTINCT CASE WHEN result_state = 'COMPLETED' THEN update_id END)",
                display="Completed Updates"),
        measure("failed_updates",
                "count(DISTINCT CASE WHEN result_state = 'FAILED' THEN update_id END)",
                display="Failed Updates"),
    ),
    row_columns=(
        dim("workspace_id"), dim("pipeline_id"), dim("update_id"),
        dim("period_start_time"), dim("result_state"), workspace_name_dim(),
        dim("pipeline_name", "pipeline.pipeline_name", needs=("pipeline",)),
        dim("pipeline_type", "pipeline.pipeline_type", needs=("pipeline",)),
    ),
)
