"""Reports on the task runs of jobs: clusters used, and the chains that hold a run up."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.operators.joins import lookup_join
from opsmeter.plans.dimensions import cluster_dimension_versions, job_task_versions
from opsmeter.sources.tables import Tables

CLUSTER_COLUMNS = ("cluster_name", "dbr_version", "worker_node_type", "worker_core_count",
                   "worker_pool_name")


def task_run_clusters(tables: Tables) -> DataFrame:
    """The cluster version each task run period used, one row per period and compute id.

    An id counts once however often a period lists it.  Ids without a version
    at the period's start keep their row with NULL attributes.
    """
    used = tables["job_task_run_timeline"].select(
        "workspace_id", "job_id", "run_id", "task_key", "period_start_time",
        F.explode(F.array_distinct(F.filter("compute_ids", lambda i: i.isNotNull())))
        .alias("cluster_id"))
    found = lookup_join(
        used, cluster_dimension_versions(tables), name="cluster",
        fact_keys=[F.col("workspace_id"), F.col("cluster_id")],
        dim_keys=["workspace_id", "cluster_id"], payload=F.struct(*CLUSTER_COLUMNS),
        at=F.col("period_start_time"), broadcast=tables.fits_broadcast("clusters"))
    return found.select(*used.columns, *[F.col(f"cluster.{c}").alias(c) for c in CLUSTER_COLUMNS])


def longest_chain(seconds: dict[str, int], waits_for: dict[str, list[str]]) -> int | None:
    """Greatest total along a chain of tasks that wait for each other; None if some do in a circle."""
    followers: dict[str, list[str]] = {task: [] for task in seconds}
    open_count = {}
    for task in seconds:
        earlier = {other for other in waits_for.get(task) or () if other in seconds}
        open_count[task] = len(earlier)
        for other in earlier:
            followers[other].append(task)
    ready = [task for task, count in open_count.items() if not count]
    total, done = dict(seconds), 0
    before = dict.fromkeys(seconds, 0)
    while ready:
        task = ready.pop()
        done += 1
        total[task] = seconds[task] + before[task]
        for other in followers[task]:
            before[other] = max(before[other], total[task])
            open_count[other] -= 1
            if not open_count[other]:
                ready.append(other)
    return max(total.values()) if done == len(seconds) else None


def _with_longest_chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = [longest_chain({t["task_key"]: t["seconds"] for t in tasks},
                                {t["task_key"]: t["waits_for"] for t in tasks})
                  for tasks in batch.column("task_list").to_pylist()]
        rest = batch.drop_columns(["task_list"])
        yield rest.append_column("critical_seconds", pa.array(chains, pa.int64()))


def job_run_critical_path(tables: Tables) -> DataFrame:
    """Per job run: its tasks, their time, and the longest chain of dependent tasks.

    A task's time is what all its periods and retries ran; it waits for the
    tasks that the definition in force at its first start names and that ran
    too.  Exact repeats of a period count once.  A circle of dependencies gives
    a NULL chain.  Periods are summed up per task before a run's tasks meet in
    one row, so that row is as long as the job's definition, not its history.
    """
    run = ["workspace_id", "job_id", "job_run_id"]
    periods = tables["job_task_run_timeline"].select(
        *run, "run_id", "task_key", "period_start_time", "execution_duration_seconds").distinct()
    tasks = periods.groupBy(*run, "task_key").agg(
        F.coalesce(F.sum("execution_duration_seconds"), F.lit(0)).alias("seconds"),
        F.min("period_start_time").alias("first_start"))
    defined = lookup_join(
        tasks, job_task_versions(tables), name="waits_for",
        fact_keys=[F.col(c) for c in ("workspace_id", "job_id", "task_key")],
        dim_keys=["workspace_id", "job_id", "task_key"], payload=F.col("depends_on_keys"),
        at=F.col("first_start"), broadcast=tables.fits_broadcast("job_tasks"))
    runs = defined.groupBy(*run).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("seconds").alias("total_seconds"),
        F.collect_list(F.struct("task_key", "seconds", "waits_for")).alias("task_list"))
    kept = runs.drop("task_list").schema
    return runs.mapInArrow(_with_longest_chain, kept.add("critical_seconds", "long"))
