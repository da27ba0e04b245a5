"""Series of failed runs of a job, up to the run that succeeded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.operators.joins import lookup_join
from opsmeter.plans.dimensions import job_versions
from opsmeter.sources.tables import Tables


def whole_runs(tables: Tables) -> DataFrame:
    """One row per job run: its start, end and latest known state."""
    state = F.when(F.col("result_state").isNotNull(), F.struct("period_start_time", "result_state"))
    return (tables["job_run_timeline"].groupBy("workspace_id", "job_id", "run_id")
            .agg(F.min("period_start_time").alias("start_time"), F.max("period_end_time").alias("end_time"),
                 F.max(state).alias("last"))
            .select("workspace_id", "job_id", "run_id", "start_time", "end_time",
                    F.col("last.result_state").alias("result_state")))


def job_outages(tables: Tables) -> DataFrame:
    """Every outage of a job, from its first failed run to its next succeeded one.

    Runs with another outcome or none neither begin, end nor count.  All runs
    between two successes share how many successes came before them, so an
    outage is one group.  These are counted per day first and then within the
    day, so a job with very many runs is dealt over many tasks.
    """
    job = ["workspace_id", "job_id"]
    ended = (whole_runs(tables).where(F.col("result_state").isin("FAILED", "SUCCEEDED"))
             .select("*", F.floor(F.unix_seconds("start_time") / 86400).alias("day"),
                     (F.col("result_state") == "SUCCEEDED").alias("good")))
    earlier_days = Window.partitionBy(*job).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (ended.groupBy(*job, "day").agg(F.count_if("good").alias("successes"))
            .select(*job, "day", F.coalesce(F.sum("successes").over(earlier_days), F.lit(0)).alias("before")))
    earlier = (Window.partitionBy(*job, "day").orderBy("start_time", "run_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    today = F.coalesce(F.count_if("good").over(earlier), F.lit(0))
    series = ended.withColumn("today", today).join(days, [*job, "day"]).withColumn(
        "series", F.col("before") + F.col("today"))
    outages = series.groupBy(*job, "series").agg(
        F.min(F.when(~F.col("good"), F.struct("start_time", "run_id"))).alias("first"),
        F.count_if(~F.col("good")).alias("failed_runs"),
        F.max(F.when(F.col("good"), F.col("end_time"))).alias("recovery_time")).where("failed_runs > 0")
    named = lookup_join(
        outages.select(*job, F.col("first.run_id").alias("first_failed_run_id"),
                       F.col("first.start_time").alias("first_failure_time"), "failed_runs", "recovery_time"),
        job_versions(tables), name="job_name", fact_keys=[F.col(c) for c in job], dim_keys=job,
        payload=F.col("job_name"), at=F.col("first_failure_time"), broadcast=tables.fits_broadcast("jobs"))
    return named.select(*job, "first_failed_run_id", "job_name", "first_failure_time", "failed_runs",
                        "recovery_time")
