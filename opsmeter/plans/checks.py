"""Integrity checks of tables: grain, reconciled counts, overlapping intervals, array keys.

Each check is a Spark job that returns a small report.  The checks of join
edges are in ``opsmeter.plans.relationships``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.functions.exprs import ratio
from opsmeter.functions.time import as_utc_timestamp, closed_window
from opsmeter.models.billing import BILLING_USAGE
from opsmeter.plans.model import Model, metric_query, reaggregate
from opsmeter.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Grain
# ---------------------------------------------------------------------------

GRAINS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("workspaces", ("workspace_id",)),
    ("node_types", ("account_id", "node_type")),
    ("list_prices", ("sku_name", "price_start_time")),
    ("clusters", ("workspace_id", "cluster_id", "change_time")),
    ("instance_pools", ("workspace_id", "instance_pool_id", "change_time")),
    ("warehouses", ("workspace_id", "warehouse_id", "change_time")),
    ("jobs", ("workspace_id", "job_id", "change_time")),
    ("served_entities", ("workspace_id", "served_entity_id", "change_time")),
    ("billing_usage", ("record_id",)),
    ("job_run_timeline", ("workspace_id", "run_id", "period_start_time")),
    ("query_history", ("statement_id",)),
    ("table_lineage", ("record_id",)),
)


def grain_check(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows, NULL-key rows, distinct keys, unique share and most rows per key.

    One aggregation by the grain (NULL keys form groups of their own and are
    set apart afterwards), combined map-side, then a one-row summary.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    s = groups.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(any_null, F.col("n"))).alias("null_key_rows"),
        F.count_if(~any_null).alias("distinct_keys"),
        F.max(F.when(~any_null, F.col("n"))).alias("max_rows_per_key"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return s.select(
        rows.alias("rows"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        ratio(F.col("distinct_keys"), rows).alias("unique_share"),
        F.coalesce("max_rows_per_key", F.lit(0)).cast("bigint").alias("max_rows_per_key"))


def grain_report(tables: Tables) -> DataFrame:
    """Grain test for every operational table."""
    return _union([
        grain_check(tables[name], keys).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("grain"), "*")
        for name, keys in GRAINS])


# ---------------------------------------------------------------------------
# Reconciliation, price overlaps, array keys
# ---------------------------------------------------------------------------

def reconcile_counts(tables: Tables, model: Model, dimension: str, count_measure: str,
                     time_column: str, window_start: dt.datetime | str,
                     window_end: dt.datetime | str) -> DataFrame:
    """On a closed past window: fact rows = model count = sum of grouped counts.

    ``count_measure`` is the model's row count and ``dimension`` any of its
    dimensions, typically one reached through a chain of joins; if a join
    dropped or duplicated rows, the three numbers would differ.  The window
    ``[start, end)`` is in the past, so late rows cannot move it mid-check.
    The three counts are stacked and summed in one aggregation.
    """
    window = closed_window(time_column, window_start, window_end)
    fact_rows = (tables[model.fact].where(window)
                 .agg(F.count(F.lit(1)).alias("n")).select(F.lit("fact").alias("k"), "n"))
    model_rows = (metric_query(tables, model, [], [count_measure], where=window)
                  .select(F.lit("model").alias("k"), F.col(count_measure).alias("n")))
    by_dim = metric_query(tables, model, [dimension], [count_measure], where=window)
    grouped = (reaggregate(by_dim, model, [count_measure])
               .select(F.lit("grouped").alias("k"), F.col(count_measure).alias("n")))
    both = fact_rows.unionByName(model_rows).unionByName(grouped)
    s = both.agg(*[F.coalesce(F.sum(F.when(F.col("k") == k, F.col("n"))), F.lit(0))
                   .cast("bigint").alias(name)
                   for k, name in (("fact", "fact_rows"), ("model", "model_rows"),
                                   ("grouped", "grouped_sum"))])
    return s.select(
        F.lit(as_utc_timestamp(window_start)).alias("window_start"),
        F.lit(as_utc_timestamp(window_end)).alias("window_end"),
        "fact_rows", "model_rows", "grouped_sum",
        ((F.col("fact_rows") == F.col("model_rows"))
         & (F.col("model_rows") == F.col("grouped_sum"))).alias("consistent"))


def reconcile_chain_counts(tables: Tables, window_start: dt.datetime | str,
                           window_end: dt.datetime | str) -> DataFrame:
    """Billing rows reconciled through cluster version → pool version → pool name."""
    return reconcile_counts(tables, BILLING_USAGE, "worker_pool_name", "usage_records",
                            "usage_start_time", window_start, window_end)


def interval_overlaps(intervals: DataFrame, keys: list[str], start: str,
                      end: str) -> DataFrame:
    """Rows whose ``[start, end)`` overlaps another row with the same keys.

    Output: the keys, ``start``, ``end`` and ``overlapping_rows`` (how many
    other rows each overlaps), only for rows with at least one.  A NULL end
    is open; an empty interval overlaps nothing.  For a non-empty row ``a``
    the rows overlapping it are those starting before ``a`` ends, minus
    those ending by the time ``a`` starts, minus ``a`` itself.  Both counts
    come from one sweep per key (running counts over start, end and probe
    events), so no pair of rows is ever formed.
    """
    rows = (intervals.select(*keys, start, end)
            .withColumn("__id", F.monotonically_increasing_id()))
    live = rows.where(F.col(end).isNull() | (F.col(end) > F.col(start)))

    def events(time: str, order: int, is_start: int, is_end: int, probe: str | None):
        return live.select(
            *keys, F.col(time).alias("__t"), F.lit(order).alias("__o"),
            F.lit(is_start).alias("__s"), F.lit(is_end).alias("__e"),
            (F.col("__id") if probe else F.lit(None).cast("bigint")).alias("__q"),
            F.lit(probe).cast("string").alias("__kind"))

    # Event order at equal times: ends (0) before start probes (1), since a
    # row ending at s does not overlap one starting at s; end probes (1)
    # before starts (2), since a row starting at e does not overlap one
    # ending at e.  A NULL time is an open end and sorts after every instant.
    ev = _union([events(end, 0, 0, 1, None).where(F.col("__t").isNotNull()),
                 events(start, 1, 0, 0, "b"), events(end, 1, 0, 0, "a"),
                 events(start, 2, 1, 0, None)])
    w = (Window.partitionBy(*keys).orderBy(F.col("__t").asc_nulls_last(), "__o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev = (ev.withColumn("__starts", F.sum("__s").over(w))
          .withColumn("__ends", F.sum("__e").over(w)))
    total_live = live.groupBy(*keys).agg(F.count(F.lit(1)).alias("__total"))
    probes = ev.where(F.col("__q").isNotNull())
    a = probes.where(F.col("__kind") == "a").select(
        F.col("__q").alias("id_a"), F.col("__starts").alias("starts_before_end"))
    b = probes.where(F.col("__kind") == "b").select(
        F.col("__q").alias("id_b"), F.col("__ends").alias("ends_by_start"))
    counted = (live.join(a, live["__id"] == a["id_a"], "inner")
               .join(b, live["__id"] == b["id_b"], "inner")
               .join(total_live, keys, "inner"))
    starts = F.when(F.col(end).isNull(), F.col("__total")).otherwise(
        F.col("starts_before_end"))
    overlapping = starts - F.col("ends_by_start") - F.lit(1)
    return (counted.select(*keys, start, end,
                           overlapping.cast("bigint").alias("overlapping_rows"))
            .where(F.col("overlapping_rows") > 0))


def price_overlaps(tables: Tables) -> DataFrame:
    """List price rows whose interval overlaps another row of the same SKU.

    Such a pair would give a usage row two prices under a naive join.
    """
    return interval_overlaps(tables["list_prices"], ["sku_name"], "price_start_time",
                             "price_end_time")


def array_key_profile(df: DataFrame, column: str) -> DataFrame:
    """Whether an array column could serve as a join key.

    Rows, NULL arrays, empty arrays, arrays with elements, the share with no
    element, the longest array and the distinct elements.  The rows and their
    exploded elements are stacked and summarised in one aggregation.
    """
    arr = F.col(column)
    per_row = df.select(F.lit(True).alias("is_row"), arr.isNull().alias("is_null"),
                        F.when(arr.isNotNull(), F.size(arr)).alias("length"),
                        F.lit(None).cast("string").alias("id"))
    per_id = (df.select(F.explode(arr).alias("element"))
              .select(F.lit(False).alias("is_row"), F.lit(False).alias("is_null"),
                      F.lit(None).cast("int").alias("length"),
                      F.col("element").cast("string").alias("id")))
    s = per_row.unionByName(per_id).agg(
        F.count_if(F.col("is_row")).alias("rows"),
        F.count_if(F.col("is_null")).alias("null_rows"),
        F.count_if(F.col("length") == 0).alias("empty_rows"),
        F.count_if(F.col("length") >= 1).alias("keyed_rows"),
        F.max("length").alias("max_length"),
        F.count_distinct("id").alias("distinct_ids"))
    return s.select(
        F.col("rows").cast("bigint"), F.col("null_rows").cast("bigint"),
        F.col("empty_rows").cast("bigint"), F.col("keyed_rows").cast("bigint"),
        ratio(F.col("null_rows") + F.col("empty_rows"), F.col("rows")).alias("empty_share"),
        F.col("max_length").cast("int"),
        F.col("distinct_ids").cast("bigint"))


def compute_ids_profile(tables: Tables) -> DataFrame:
    """Profile of the job runs' array of compute ids."""
    return array_key_profile(tables["job_run_timeline"], "compute_ids")
