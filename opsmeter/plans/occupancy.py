"""How long and how much compute is in use: idle warehouses, instances of pools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.operators.joins import lookup_join
from opsmeter.operators.spans import activity, unbroken
from opsmeter.operators.temporal import latest_versions, validity_windows
from opsmeter.sources.tables import Tables

MICROS = 1_000_000.0


def _spans(begin: str, end: str | Column) -> list[Column]:
    return [F.unix_micros(begin).alias("begin"), F.unix_micros(end).alias("end")]


def _newest(tables: Tables, table: str, keys: list[str], columns: list[str]) -> DataFrame:
    newest = latest_versions(tables[table], keys, ["change_time", "version_seq"], columns)
    return newest.select(*keys, *columns)


def warehouse_idle_time(tables: Tables) -> DataFrame:
    """Per SQL warehouse: time billed, time billed without a statement, and the longest such wait.

    Usage rows that overlap count once, as do statements.  Repeated rows and
    spans that do not end after they begin change nothing.
    """
    keys = ["workspace_id", "warehouse_id"]
    billed = tables["billing_usage"].where(
        "billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL").select(
        "workspace_id", F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
        *_spans("usage_start_time", "usage_end_time"), F.lit(1).alias("runs"), F.lit(0).alias("busy"))
    statements = tables["query_history"].where("compute.warehouse_id IS NOT NULL").select(
        "workspace_id", F.col("compute.warehouse_id").alias("warehouse_id"),
        *_spans("start_time", F.coalesce("end_time", "update_time")),
        F.lit(0).alias("runs"), F.lit(1).alias("busy"))
    # Rows over the same time are one span.
    spans = billed.distinct().unionByName(statements.distinct())
    held = activity(spans, keys, ["runs", "busy"]).where("runs > 0")
    length = F.col("end") - F.col("begin")
    totals = held.groupBy(*keys).agg(
        (F.sum(length) / MICROS).alias("running_seconds"),
        (F.sum(F.when(F.col("busy") == 0, length).otherwise(0)) / MICROS).alias("idle_seconds"))
    longest = (unbroken(held.where("busy = 0"), keys).groupBy(*keys)
               .agg((F.max(length) / MICROS).alias("longest")))
    return (totals.join(longest, keys, "left")
            .join(_newest(tables, "warehouses", keys, ["auto_stop_minutes"]), keys, "left")
            .select(*keys, "auto_stop_minutes", "running_seconds", "idle_seconds",
                    F.coalesce("longest", F.lit(0.0)).alias("longest_idle_seconds")))


def pool_instance_use(tables: Tables) -> DataFrame:
    """Per instance pool: instances used, the most at once and when first, and time in use.

    A node belongs to the driver or worker pool of its cluster's version in
    force at the minute's start; nodes without one are left out.  Overlapping
    rows of an instance count once.
    """
    versions = validity_windows(tables["clusters"], ["workspace_id", "cluster_id"])
    nodes = lookup_join(
        tables["node_timeline"], versions, name="pools",
        fact_keys=[F.col("workspace_id"), F.col("cluster_id")], dim_keys=["workspace_id", "cluster_id"],
        payload=F.struct("driver_instance_pool_id", "worker_instance_pool_id"),
        at=F.col("start_time"), broadcast=tables.fits_broadcast("clusters"))
    pool = F.when(F.col("driver"), F.col("pools.driver_instance_pool_id")).otherwise(
        F.col("pools.worker_instance_pool_id"))
    keys = ["workspace_id", "instance_pool_id"]
    used = nodes.select("workspace_id", pool.alias("instance_pool_id"), "instance_id",
                        *_spans("start_time", "end_time"), F.lit(1).alias("rows")).where(
                            "instance_pool_id IS NOT NULL")
    # First what each instance was used for, then how many instances at a time.
    of_instance = activity(used, [*keys, "instance_id"], ["rows"])
    together = activity(of_instance.select(*keys, "begin", "end", F.lit(1).alias("instances")),
                        keys, ["instances"])
    peak = together.groupBy(*keys).agg(
        F.max(F.struct("instances", (-F.col("begin")).alias("first"))).alias("peak"))
    totals = (of_instance.groupBy(*keys, "instance_id").agg(F.sum(F.col("end") - F.col("begin")).alias("time"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("instances"), F.sum("time").alias("time")))
    return (totals.join(peak, keys)
            .join(_newest(tables, "instance_pools", keys, ["max_capacity", "min_idle_instances"]), keys, "left")
            .select(*keys, "instances", F.col("peak.instances").alias("peak_used"),
                    F.timestamp_micros(-F.col("peak.first")).alias("peak_time"),
                    (F.col("time") / MICROS).alias("used_seconds"), "max_capacity", "min_idle_instances"))
