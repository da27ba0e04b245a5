"""Reports over the five slowly changing histories."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.operators.temporal import VALID_FROM, VALID_TO, latest_versions, validity_windows
from opsmeter.sources.tables import Tables


@dataclass(frozen=True)
class History:
    table: str
    entity_id: str
    name: str
    delete_time: str

    @property
    def keys(self) -> list[str]:
        return ["workspace_id", self.entity_id]


HISTORIES: tuple[History, ...] = (
    History("clusters", "cluster_id", "cluster_name", "delete_time"),
    History("instance_pools", "instance_pool_id", "instance_pool_name", "delete_time"),
    History("warehouses", "warehouse_id", "warehouse_name", "delete_time"),
    History("jobs", "job_id", "name", "delete_time"),
    History("served_entities", "served_entity_id", "served_entity_name",
            "endpoint_delete_time"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def version_validity_windows(tables: Tables) -> DataFrame:
    """Every distinct version of the five histories with its validity window.

    ``is_current`` marks each entity's last version (the open window).
    """
    out = []
    for h in HISTORIES:
        w = validity_windows(tables[h.table], h.keys)
        out.append(w.select(F.lit(h.table).alias("history"), "version_seq",
                            "workspace_id", F.col(h.entity_id).alias("entity_id"),
                            VALID_FROM, VALID_TO,
                            F.col(VALID_TO).isNull().alias("is_current")))
    return _union(out)


def current_versions(tables: Tables, history: History) -> DataFrame:
    """Newest version per entity, kept only if that version is not deleted.

    The newest version is chosen first and the delete test applied after, so
    a deleted entity never falls back to an older live version.
    """
    latest = latest_versions(
        tables[history.table], history.keys, ["change_time", "version_seq"],
        [history.name, history.delete_time])
    return (latest.where(F.col(history.delete_time).isNull())
            .select("workspace_id", F.col(history.entity_id).alias("entity_id"),
                    "version_seq", "change_time", F.col(history.name).alias("name")))


def current_entities(tables: Tables) -> DataFrame:
    """Latest live version of every entity in the five histories."""
    return _union([current_versions(tables, h).select(F.lit(h.table).alias("history"), "*")
                   for h in HISTORIES])


def current_lookup(fact: DataFrame, current: DataFrame, fact_keys: list[str],
                   current_keys: list[str], payload: dict[str, str],
                   broadcast: bool) -> DataFrame:
    """Left-join each fact row to the current live version of its entity.

    The fallback when no usable event time exists: every row of an entity
    gets the same attributes, NULL when the entity is unknown or deleted.
    ``current`` has one row per entity (see ``current_versions``), so no row
    is added or lost; ``payload`` maps output names to its columns.
    """
    side = current.select(*[F.col(k).alias(f"__c{i}") for i, k in enumerate(current_keys)],
                          *[F.col(src).alias(out) for out, src in payload.items()])
    if broadcast:
        side = F.broadcast(side)
    cond = reduce(lambda a, b: a & b, [fact[k] == side[f"__c{i}"]
                                        for i, k in enumerate(fact_keys)])
    joined = fact.join(side, cond, "left")
    return joined.select(*[fact[c] for c in fact.columns], *payload)


def runs_with_current_job_name(tables: Tables) -> DataFrame:
    """Job run periods with the job's current live name (no time condition)."""
    jobs_history = next(h for h in HISTORIES if h.table == "jobs")
    runs = tables["job_run_timeline"].select("workspace_id", "job_id", "run_id",
                                             "period_start_time")
    return current_lookup(runs, current_versions(tables, jobs_history),
                          ["workspace_id", "job_id"], ["workspace_id", "entity_id"],
                          {"current_job_name": "name"},
                          broadcast=tables.fits_broadcast("jobs"))


def version_profile(tables: Tables) -> DataFrame:
    """Entities, versions, repeats, depth, ties and deletions per history.

    Two aggregations with map-side combining: first per entity and change
    time, then per entity; no entity's versions are gathered in one place.
    """
    out = []
    for h in HISTORIES:
        src = tables[h.table]
        per_time = (src.groupBy(*h.keys, "change_time")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("version_seq").alias("versions"),
                         F.max(F.struct(F.col("version_seq"),
                                        F.col(h.delete_time).isNotNull()
                                        .alias("deleted"))).alias("top")))
        per_entity = (per_time.groupBy(*h.keys)
                      .agg(F.sum("rows").alias("rows"),
                           F.sum("versions").alias("versions"),
                           F.sum(F.when(F.col("versions") > 1, F.col("versions"))
                                 .otherwise(0)).alias("tied"),
                           F.max(F.struct("change_time", "top")).alias("newest")))
        prof = per_entity.agg(
            F.count(F.lit(1)).alias("entities"),
            F.sum("versions").alias("versions"),
            F.sum("rows").alias("rows"),
            F.max("versions").alias("max_versions"),
            F.count_if(F.col("versions") > 1).alias("multi_version_entities"),
            F.sum("tied").alias("tied_versions"),
            F.count_if(F.col("newest.top.deleted")).alias("deleted_entities"))
        out.append(prof.select(
            F.lit(h.table).alias("history"), "entities",
            F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
            (F.coalesce("rows", F.lit(0)) - F.coalesce("versions", F.lit(0)))
            .cast("bigint").alias("repeated_rows"),
            F.coalesce("max_versions", F.lit(0)).cast("bigint").alias("max_versions"),
            "multi_version_entities",
            F.coalesce("tied_versions", F.lit(0)).cast("bigint").alias("tied_versions"),
            "deleted_entities"))
    return _union(out)
