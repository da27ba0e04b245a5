"""Keep a published daily cost table current as late usage rows arrive.

The table holds one row per ``(usage_date, workspace_id, sku_name)`` with
usage records, quantity and list cost, and is stored partitioned by
``usage_date``.  Usage arrives in batches by ``ingestion_date``; merging a
batch adds its totals to existing keys and inserts new ones, rewriting only
the date partitions the batch touches.  Late rows therefore update their own
usage date in place.

Each row remembers which batches are merged into it (``applied_batches``; few,
as rows arrive within weeks of their usage).  A batch is added to a key only if
that key has not seen it yet.  So batches may come in any order, and rerunning
a finished batch, or resuming after a failure part-way through one, never
counts anything twice or leaves anything out.  Every
merge is cut from its lineage through the session's checkpoint folder before
it replaces the partitions it read from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.models.billing import BILLING_USAGE, LIST_COST
from opsmeter.plans.dimensions import price_segments
from opsmeter.plans.model import attach_edges
from opsmeter.session import shared_dir
from opsmeter.sources.tables import Tables

KEY = ["usage_date", "workspace_id", "sku_name"]
MEASURES = ["usage_records", "usage_quantity", "list_cost_usd"]
COLUMNS = [*KEY, *MEASURES, "applied_batches"]
TABLE_SCHEMA = ("workspace_id string, sku_name string, usage_records bigint, "
                "usage_quantity decimal(28,6), list_cost_usd decimal(38,12), "
                "applied_batches array<date>, usage_date date")


def batch_totals(tables: Tables, usage: DataFrame) -> DataFrame:
    """Records, quantity and list cost per key for a set of usage rows."""
    priced = attach_edges(tables, BILLING_USAGE, usage, ["price"])
    return (priced.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("usage_records"),
                 F.sum("usage_quantity").alias("usage_quantity"),
                 F.sum(F.expr(LIST_COST)).alias("list_cost_usd")))


# Operand types for exact running sums: adding two decimal(37,12) values gives
# decimal(38,12) with no rounding, where two decimal(38,12) values would be
# cut to decimal(38,11).
_ADD_TYPES = {"usage_records": "bigint", "usage_quantity": "decimal(27,6)",
              "list_cost_usd": "decimal(37,12)"}


def _add(a: Column, b: Column, kind: str) -> Column:
    """a + b where a missing side counts as nothing; NULL only if both are."""
    a, b = a.cast(kind), b.cast(kind)
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _ensure_checkpoint_dir(tables: Tables) -> None:
    sc = tables.spark.sparkContext
    if not sc.getCheckpointDir():
        shared_dir(tables.spark)


def merge_batch(tables: Tables, target: str, batch_date: dt.date) -> None:
    """Merge the usage rows ingested on ``batch_date`` into the table at ``target``."""
    usage = tables["billing_usage"].where(F.col("ingestion_date") == F.lit(batch_date))
    merge_totals(tables, target, batch_date, batch_totals(tables, usage))


def merge_totals(tables: Tables, target: str, batch_date: dt.date,
                 totals: DataFrame) -> None:
    """Merge one batch's per-key totals, computed elsewhere, into ``target``."""
    spark = tables.spark
    batch = totals.select(*KEY, *MEASURES).alias("b")
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    first = not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    existing = None if first else spark.read.parquet(target)
    if existing is not None and not set(COLUMNS) <= set(existing.columns):
        raise FileExistsError(f"{target} holds a table this job did not write")
    current = (None if existing is None else
               spark.read.schema(TABLE_SCHEMA).parquet(target).select(*COLUMNS))
    if current is None:
        out = batch.select(*KEY, *[F.col(m) for m in MEASURES],
                           F.array(F.lit(batch_date)).alias("applied_batches"))
    else:
        touched = batch.select("usage_date").distinct()
        cur = current.join(touched, "usage_date", "left_semi").alias("c")
        joined = cur.join(batch, KEY, "full_outer")
        applied = F.coalesce("c.applied_batches", F.array().cast("array<date>"))
        fresh = ~F.array_contains(applied, F.lit(batch_date))
        take = F.col("b.usage_records").isNotNull() & fresh

        def merged(name: str) -> Column:
            added = _add(F.col(f"c.{name}"), F.col(f"b.{name}"), _ADD_TYPES[name])
            return F.when(take, added).otherwise(F.col(f"c.{name}"))

        out = joined.select(
            *KEY, *[merged(m).alias(m) for m in MEASURES],
            F.when(take, F.array_append(applied, F.lit(batch_date))).otherwise(applied)
            .alias("applied_batches"))
    out = out.select(*KEY, F.col("usage_records").cast("bigint"),
                     F.col("usage_quantity").cast("decimal(28,6)"),
                     F.col("list_cost_usd").cast("decimal(38,12)"), "applied_batches")
    _ensure_checkpoint_dir(tables)
    stable = out.checkpoint(eager=True)
    (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date").parquet(target))


def ingestion_dates(tables: Tables) -> list[dt.date]:
    """Distinct ingestion dates, ascending (one small row per day)."""
    rows = (tables["billing_usage"].select("ingestion_date").distinct()
            .orderBy("ingestion_date").collect())
    return [r.ingestion_date for r in rows if r.ingestion_date is not None]


def run_upsert(tables: Tables, target: str,
               dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Merge every ingestion batch in ascending order; return the published table.

    The price segments are the same for every batch of one run, so they are
    computed once and checkpointed before the batches start.  ``merge_batch``
    is the daily job; this is the backfill that replays many days.
    """
    _ensure_checkpoint_dir(tables)
    tables.pin("price_segments", price_segments(tables).checkpoint(eager=True))
    days = sorted(dates if dates is not None else ingestion_dates(tables))
    # A replay prices and totals every day's batch in one pass, then merges
    # the days one at a time, in order, exactly as daily runs would.
    usage = tables["billing_usage"].where(F.col("ingestion_date").isin(days))
    priced = attach_edges(tables, BILLING_USAGE, usage, ["price"])
    per_day = (priced.groupBy("ingestion_date", *KEY)
               .agg(F.count(F.lit(1)).alias("usage_records"),
                    F.sum("usage_quantity").alias("usage_quantity"),
                    F.sum(F.expr(LIST_COST)).alias("list_cost_usd"))
               .checkpoint(eager=True))
    for day in days:
        merge_totals(tables, target, day,
                     per_day.where(F.col("ingestion_date") == F.lit(day)))
    return published(tables, target)


def published(tables: Tables, target: str) -> DataFrame:
    """The published daily cost table without its bookkeeping column."""
    return tables.spark.read.parquet(target).select(
        *KEY, F.col("usage_records").cast("bigint"),
        F.col("usage_quantity").cast("decimal(28,6)"),
        F.col("list_cost_usd").cast("decimal(38,12)"))
