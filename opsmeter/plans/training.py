"""Training runs side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.models.serving import RUN_METRICS_HISTORY
from opsmeter.plans.model import attach_edges
from opsmeter.sources.tables import Tables


def training_run_comparison(tables: Tables) -> DataFrame:
    """Last, lowest and highest value of every metric of each run, with run and experiment names.

    The last point is that with the greatest step, then time, then value, NULL
    being lowest.  Exactly repeated points count once.  Points of unknown runs
    keep their row.  The names are looked up for the summed-up rows only.
    """
    key = ["workspace_id", "run_id", "metric_name"]
    points = tables[RUN_METRICS_HISTORY.fact].distinct()
    runs = points.groupBy(*key).agg(
        F.count(F.lit(1)).alias("points"),
        F.max(F.struct("step", "metric_time", "metric_value")).alias("last"),
        F.min("metric_value").alias("min_value"), F.max("metric_value").alias("max_value"))
    named = attach_edges(tables, RUN_METRICS_HISTORY, runs, ["run", "run_experiment"])
    return named.select(
        *key, "points", F.col("last.step").alias("last_step"), F.col("last.metric_value").alias("last_value"),
        "min_value", "max_value", F.col("run.run_name").alias("run_name"),
        F.col("run.status").alias("run_status"),
        F.col("run_experiment.experiment_name").alias("experiment_name"))
