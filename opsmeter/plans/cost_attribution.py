"""Who and what list cost goes back to: users, tables, teams, requesters, outcomes, idle clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.functions.exprs import ratio
from opsmeter.functions.time import utc_date
from opsmeter.models.billing import BILLING_USAGE, CLUSTER_PRODUCTS, LIST_COST
from opsmeter.operators.joins import lookup_join
from opsmeter.operators.spans import HOUR, hours
from opsmeter.operators.temporal import latest_versions
from opsmeter.plans.dimensions import node_types, served_entity_versions
from opsmeter.plans.model import attach_edges
from opsmeter.sources.tables import Tables


def priced_usage(tables: Tables, where: str | Column | None = None) -> DataFrame:
    """Usage rows with ``list_cost_usd``; NULL where no price is in force."""
    usage = tables["billing_usage"]
    usage = usage if where is None else usage.where(where)
    return attach_edges(tables, BILLING_USAGE, usage, ["price"]).withColumn(
        "list_cost_usd", F.expr(LIST_COST))


# -- warehouses by user ------------------------------------------------------------

def shared_cost(usage: DataFrame, work: DataFrame, keys: list[str]) -> DataFrame:
    """Split the cost of each usage interval among the work that overlaps it.

    ``usage`` has ``keys``, ``begin``, ``end`` (microseconds) and ``cost``, one row
    per interval; ``work`` has ``keys``, ``begin``, ``end`` and ``work_id``.  Shares
    are in proportion to the overlap.  Returns ``keys``, ``work_id`` and ``cost``;
    cost without any work has a NULL ``work_id``.

    Both sides are dealt out by hour, so a busy key is spread over many tasks,
    and a pair that shares several hours meets in the first of them only.
    """
    u = usage.select(*keys, F.col("begin").alias("u_begin"), F.col("end").alias("u_end"), "cost",
                     F.explode(hours(F.col("begin"), F.col("end"))).alias("hour"))
    w = (work.where("end > begin")
         .select(*keys, "work_id", F.col("begin").alias("w_begin"), F.col("end").alias("w_end"),
                 F.explode(hours(F.col("begin"), F.col("end"))).alias("hour")))
    overlap = F.least("u_end", "w_end") - F.greatest("u_begin", "w_begin")
    first = F.floor(F.greatest("u_begin", "w_begin") / HOUR)
    pairs = (u.join(w, [*keys, "hour"]).where((overlap > 0) & (F.col("hour") == first))
             .select(*keys, "u_begin", "u_end", "cost", "work_id", overlap.alias("overlap")))
    interval = [*keys, "u_begin", "u_end"]
    rates = (usage.select(*keys, F.col("begin").alias("u_begin"), F.col("end").alias("u_end"), "cost")
             .join(pairs.groupBy(*interval).agg(F.sum("overlap").alias("all")), interval, "left"))
    split = (pairs.drop("cost").join(rates.where("all IS NOT NULL"), interval)
             .select(*keys, "work_id", (F.col("cost") * F.col("overlap") / F.col("all")).alias("cost")))
    nobody = F.lit(None).cast(split.schema["work_id"].dataType).alias("work_id")
    idle = rates.where("all IS NULL").select(*keys, nobody, "cost")
    return split.unionByName(idle)


def statement_costs(tables: Tables) -> DataFrame:
    """What each statement on a SQL warehouse cost: its shares of all usage rows it ran in.

    Columns: ``workspace_id``, ``warehouse_id``, ``statement_id``, ``executed_by``
    and ``cost``.  Cost of usage without any statement has a NULL statement.
    """
    keys = ["workspace_id", "warehouse_id"]
    rows = priced_usage(tables, "billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL")
    # Rows over the same time split alike, so they are one.
    usage = (rows.where("list_cost_usd IS NOT NULL")
             .groupBy("workspace_id", F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
                      F.unix_micros("usage_start_time").alias("begin"),
                      F.unix_micros("usage_end_time").alias("end"))
             .agg(F.sum("list_cost_usd").cast("double").alias("cost")))
    run = tables["query_history"].where(F.col("compute.warehouse_id").isNotNull()).select(
        "workspace_id", F.col("compute.warehouse_id").alias("warehouse_id"),
        F.struct("statement_id", "executed_by").alias("work_id"),
        F.unix_micros("start_time").alias("begin"),
        F.unix_micros(F.coalesce("end_time", "update_time")).alias("end"))
    return (shared_cost(usage, run, keys).groupBy(*keys, "work_id").agg(F.sum("cost").alias("cost"))
            .select(*keys, "work_id.*", "cost"))


def warehouse_cost_by_user(tables: Tables) -> DataFrame:
    """List cost of each SQL warehouse split among the users whose statements it ran.

    A usage row's cost is shared by the statements that ran during it, in
    proportion to their time in it; without any it goes to a NULL user, as do
    statements without one.  Over all rows it adds up to the cost of the usage.
    """
    return (statement_costs(tables).groupBy("workspace_id", "warehouse_id", "executed_by")
            .agg(F.count("statement_id").alias("statements"), F.sum("cost").alias("list_cost_usd")))


def table_refresh_cost(tables: Tables) -> DataFrame:
    """What the SQL warehouses cost to write each table.

    A statement's cost is split equally among the tables it writes.  Cost of
    statements that write none, or of no statement, is left out.
    """
    written = (tables["table_lineage"]
               .where("statement_id IS NOT NULL AND metastore_id IS NOT NULL "
                      "AND target_table_full_name IS NOT NULL")
               .groupBy("workspace_id", "statement_id")
               .agg(F.collect_set(F.struct("metastore_id", F.col("target_table_full_name")
                                           .alias("table_full_name"))).alias("written")))
    costs = statement_costs(tables).where("statement_id IS NOT NULL")
    parts = costs.join(written, ["workspace_id", "statement_id"]).select(
        (F.col("cost") / F.size("written")).alias("part"), F.inline("written"))
    return parts.groupBy("metastore_id", "table_full_name").agg(
        F.count(F.lit(1)).alias("statements"), F.sum("part").alias("list_cost_usd"))


# -- teams -----------------------------------------------------------------------------

def team_chargeback(tables: Tables, tag: str = "team") -> DataFrame:
    """Each month's list cost by team: what is tagged, and a share of what is not.

    The untagged cost of a workspace is split among the teams that have cost of
    their own there that month, in proportion to it; without such a team it
    stays with a NULL team.  Both columns together add up to the whole cost.
    """
    place = ["usage_month", "workspace_id"]
    costs = (priced_usage(tables).where("list_cost_usd IS NOT NULL")
             .groupBy(F.trunc("usage_date", "month").alias("usage_month"), "workspace_id",
                      F.try_element_at("custom_tags", F.lit(tag)).alias("team"))
             .agg(F.sum("list_cost_usd").alias("cost")))
    tagged = costs.where("team IS NOT NULL")
    own = F.when(F.col("cost") > 0, F.col("cost").cast("double"))
    untagged = (costs.where("team IS NULL").select(*place, F.col("cost").cast("double").alias("untagged"))
                .join(tagged.groupBy(*place).agg(F.sum(own).alias("all")), place, "left"))
    share = F.coalesce(F.col("untagged") * own / F.col("all"), F.lit(0.0))
    teams = tagged.join(untagged, place, "left").groupBy("usage_month", "team").agg(
        F.sum("cost").cast("decimal(38,12)").alias("direct_cost_usd"), F.sum(share).alias("shared_cost_usd"))
    nobody = untagged.where("all IS NULL").groupBy("usage_month").agg(F.sum("untagged").alias("shared_cost_usd"))
    return teams.unionByName(nobody.select(
        "usage_month", F.lit(None).cast("string").alias("team"),
        F.lit(0).cast("decimal(38,12)").alias("direct_cost_usd"), "shared_cost_usd"))


# -- serving requests --------------------------------------------------------------------

def serving_cost_by_requester(tables: Tables) -> DataFrame:
    """List cost of each serving endpoint and month split among requesters, by tokens used.

    Requests are attributed to the endpoint of their served entity's version in
    force.  Cost of months without tokens goes to a NULL requester, as do requests
    without one, so each endpoint's rows add up to its cost.
    """
    place = ["usage_month", "workspace_id", "endpoint_id"]
    paid = (priced_usage(tables, "billing_origin_product = 'MODEL_SERVING'")
            .groupBy(F.trunc("usage_date", "month").alias("usage_month"), "workspace_id",
                     F.col("usage_metadata.endpoint_id").alias("endpoint_id"))
            .agg(F.sum("list_cost_usd").cast("double").alias("cost")).where("cost IS NOT NULL"))
    requests = lookup_join(
        tables["endpoint_usage"], served_entity_versions(tables), name="endpoint_id",
        fact_keys=[F.col("workspace_id"), F.col("served_entity_id")],
        dim_keys=["workspace_id", "served_entity_id"], payload=F.col("endpoint_id"),
        at=F.col("request_time"), broadcast=tables.fits_broadcast("served_entities"))
    tokens = F.coalesce("input_token_count", F.lit(0)) + F.coalesce("output_token_count", F.lit(0))
    used = (requests.where("endpoint_id IS NOT NULL")
            .groupBy(F.trunc(utc_date("request_time"), "month").alias("usage_month"), "workspace_id",
                     "endpoint_id", "requester")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(tokens).alias("tokens")).where("tokens > 0"))
    total = used.groupBy(*place).agg(F.sum("tokens").alias("all"))
    share = F.coalesce(F.col("tokens") / F.col("all"), F.lit(1.0))
    return paid.join(total, place, "left").join(used, place, "left").select(
        *place, "requester", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("tokens", F.lit(0)).alias("tokens"), (F.col("cost") * share).alias("list_cost_usd"))


# -- unusual days ---------------------------------------------------------------------

BASELINE_DAYS = 28


def unusual_cost_days(tables: Tables, days: int = BASELINE_DAYS) -> DataFrame:
    """Each workspace's daily list cost beside its mean over the ``days`` before.

    Days without usage count as 0.  A workspace's first ``days`` days have no
    baseline yet.  The window runs over one row per workspace and day.
    """
    daily = (priced_usage(tables).groupBy("usage_date", "workspace_id")
             .agg(F.coalesce(F.sum("list_cost_usd"), F.lit(0)).cast("decimal(38,12)")
                  .alias("list_cost_usd")))
    day = F.unix_date("usage_date")
    own = Window.partitionBy("workspace_id")
    before = own.orderBy(day).rangeBetween(-days, -1)
    known = day - F.min(day).over(own) >= days
    total = F.coalesce(F.sum("list_cost_usd").over(before).cast("double"), F.lit(0.0))
    return (daily.withColumn("baseline_usd", F.when(known, total / days))
            .withColumn("ratio", ratio(F.col("list_cost_usd"), F.col("baseline_usd")))
            .select("usage_date", "workspace_id", "list_cost_usd", "baseline_usd", "ratio"))


# -- outcomes ---------------------------------------------------------------------------

def _last_state(tables: Tables, timeline: str, unit: str) -> DataFrame:
    """The latest known result of each run or update."""
    ended = tables[timeline].where(F.col("result_state").isNotNull())
    last = F.max(F.struct("period_start_time", "result_state"))
    return (ended.groupBy("workspace_id", F.col(unit).alias("unit_id")).agg(last.alias("last"))
            .select("workspace_id", "unit_id", F.col("last.result_state").alias("outcome")))


def cost_by_outcome(tables: Tables) -> DataFrame:
    """List cost of job runs and ingestion updates by how they ended, per workspace and month."""
    out = []
    for kind, product, unit, timeline, key in (
            ("job run", "JOBS", "job_run_id", "job_run_timeline", "run_id"),
            ("ingestion update", "DLT", "dlt_update_id", "pipeline_update_timeline", "update_id")):
        rows = priced_usage(tables, f"billing_origin_product = '{product}' "
                                    f"AND usage_metadata.{unit} IS NOT NULL")
        # Summed up per unit first, so the join and the count of units see each unit once a month.
        units = (rows.groupBy(F.trunc("usage_date", "month").alias("usage_month"), "workspace_id",
                              F.col(f"usage_metadata.{unit}").alias("unit_id"))
                 .agg(F.count(F.lit(1)).alias("usage_records"),
                      F.sum("list_cost_usd").alias("list_cost_usd")))
        out.append(units.join(_last_state(tables, timeline, key), ["workspace_id", "unit_id"], "left")
                   .withColumn("kind", F.lit(kind)))
    return (out[0].unionByName(out[1]).groupBy("usage_month", "workspace_id", "kind", "outcome")
            .agg(F.count_distinct("unit_id").alias("units"), F.sum("usage_records").alias("usage_records"),
                 F.sum("list_cost_usd").cast("decimal(38,12)").alias("list_cost_usd")))


# -- idle clusters ------------------------------------------------------------------------

def cluster_utilisation_and_cost(tables: Tables) -> DataFrame:
    """Measured use of every cluster beside its list cost, and what its idle share costs.

    Node-minutes and usage rows are summed up apart and only then joined, so
    neither repeats the other.
    """
    keys = ["workspace_id", "cluster_id"]
    nodes = lookup_join(
        tables["node_timeline"], node_types(tables), name="cores",
        fact_keys=[F.col("account_id"), F.col("node_type")], dim_keys=["account_id", "node_type"],
        payload=F.col("core_count"), broadcast=tables.fits_broadcast("node_types"))
    used = nodes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("node_minutes"), F.sum("cores").alias("core_minutes"),
        F.avg(F.col("cpu_user_percent") + F.col("cpu_system_percent")).alias("avg_cpu_percent"),
        F.avg("mem_used_percent").alias("avg_memory_percent"),
        F.max("mem_used_percent").alias("max_memory_percent"))
    paid = (priced_usage(tables, f"{CLUSTER_PRODUCTS} AND usage_metadata.cluster_id IS NOT NULL")
            .groupBy("workspace_id", F.col("usage_metadata.cluster_id").alias("cluster_id"))
            .agg(F.sum("list_cost_usd").cast("decimal(38,12)").alias("list_cost_usd")))
    newest = latest_versions(tables["clusters"], keys, ["change_time", "version_seq"], ["cluster_name"])
    idle = F.col("list_cost_usd").cast("double") * (1 - F.col("avg_cpu_percent") / 100)
    return (used.join(paid, keys, "full").join(newest.select(*keys, "cluster_name"), keys, "left")
            .select(*keys, "cluster_name", F.coalesce("node_minutes", F.lit(0)).alias("node_minutes"),
                    "core_minutes", "avg_cpu_percent", "avg_memory_percent", "max_memory_percent",
                    "list_cost_usd", idle.alias("idle_cost_usd")))
