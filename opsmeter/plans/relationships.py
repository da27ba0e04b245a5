"""Checks of join edges: match rates, fan-out, children per parent, inflation.

The checks take any edges of any models.  They use the *literal* join
condition of each edge (key equality, scope, and for a history ``change_time <=
t < next change_time`` ordered by change time alone with repeats kept; for
prices every row covering ``t``), so they expose exactly what a naive join would
do.  Each dimension is first cut into disjoint segments that say how many
dimension rows cover them.  A fact row then meets at most one segment per edge,
fact rows are counted per segment, and every figure is read off these counts: no
matching pair is ever formed, however often a key repeats on either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.functions.exprs import ratio
from opsmeter.models.billing import BILLING_USAGE
from opsmeter.models.compute import NODE_TIMELINE
from opsmeter.models.jobs import (JOB_RUN_TIMELINE, JOB_TASK_RUN_TIMELINE,
                                  PIPELINE_UPDATE_TIMELINE)
from opsmeter.models.queries import QUERY_HISTORY, TABLE_LINEAGE
from opsmeter.operators.joins import lookup_join
from opsmeter.operators.temporal import VALID_FROM, VALID_TO
from opsmeter.plans.model import Model, attach_edges, matched_flags
from opsmeter.session import checkpointed
from opsmeter.sources.schemas import DDL
from opsmeter.sources.tables import Tables

CHECKED_MODELS: tuple[Model, ...] = (BILLING_USAGE, JOB_RUN_TIMELINE, QUERY_HISTORY,
                                     TABLE_LINEAGE)
CATALOG_MODELS: tuple[Model, ...] = (JOB_TASK_RUN_TIMELINE, PIPELINE_UPDATE_TIMELINE,
                                     NODE_TIMELINE)

# How each shared dimension is matched literally: by key only, by stored
# interval bounds, or as a history whose windows run to the next start.
_LITERAL_KIND = {"workspaces": "snapshot", "statements": "snapshot", "node_types": "snapshot",
                 "runs": "snapshot", "experiments": "snapshot", "price_segments": "interval"}


@dataclass(frozen=True)
class CheckedEdge:
    """One join edge as the checks see it.

    ``kind`` is ``snapshot`` (equality only), ``interval`` (stored bounds)
    or ``history`` (start times only; windows from the next start).
    ``requires`` names edges whose attributes the keys are read from.
    """

    model: Model
    edge: str
    fact_keys: tuple[str, ...]
    table: str
    dim_keys: tuple[str, ...]
    kind: str
    at: str | None = None
    scope: str | None = None
    requires: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        return f"{self.model.name}.{self.edge}"


def checked_edges(model: Model, names: Iterable[str] | None = None) -> tuple[CheckedEdge, ...]:
    """The model's edges as the checks see them, matched against the raw source table.

    Without ``names``, all edges whose source is one of the declared tables.
    """
    chosen = ([model.edge(n) for n in names] if names is not None
              else [e for e in model.edges if e.size_table in DDL])
    return tuple(CheckedEdge(model, e.name, e.fact_keys, e.size_table, e.dim_keys,
                             _LITERAL_KIND.get(e.dimension, "history"), e.at, e.scope, e.requires)
                 for e in chosen)


def default_edges(models: Sequence[Model] = CHECKED_MODELS) -> tuple[CheckedEdge, ...]:
    """Every checkable edge of the given models."""
    return tuple(e for m in models for e in checked_edges(m))


def _by_model(edges: Sequence[CheckedEdge]) -> list[tuple[Model, list[CheckedEdge]]]:
    models = {e.model.name: e.model for e in edges}
    return [(m, [e for e in edges if e.model is m]) for m in models.values()]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _keyed(e: CheckedEdge) -> Column:
    cond = reduce(lambda a, b: a & b, [F.expr(k).isNotNull() for k in e.fact_keys])
    return cond & F.expr(e.scope) if e.scope else cond


# ---------------------------------------------------------------------------
# Segments of a dimension, and fact rows counted on them
# ---------------------------------------------------------------------------

def _intervals(tables: Tables, e: CheckedEdge) -> DataFrame:
    """The distinct non-empty intervals of an interval edge, and how many rows have each."""
    start, end = F.col("price_start_time"), F.col("price_end_time")
    return (tables[e.table].where(end.isNull() | (end > start))
            .groupBy(*e.dim_keys, start.alias(VALID_FROM), end.alias(VALID_TO))
            .agg(F.count(F.lit(1)).alias("copies")))


def segments(tables: Tables, e: CheckedEdge) -> DataFrame:
    """Disjoint segments of an edge's dimension, with the number of rows covering each.

    A snapshot has one segment per key.  In a history, rows that share a change
    time have empty windows but for one, so each distinct time starts a segment
    that one row covers.  Intervals are cut at every bound; how many cover a
    segment is the running sum of those that began less those that ended.
    """
    keys = list(e.dim_keys)
    if e.kind == "snapshot":
        return tables[e.table].groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    in_order = Window.partitionBy(*keys).orderBy(VALID_FROM)
    if e.kind == "history":
        times = tables[e.table].select(*keys, F.col("change_time").alias(VALID_FROM)).distinct()
        return (times.where(F.col(VALID_FROM).isNotNull())
                .select("*", F.lead(VALID_FROM).over(in_order).alias(VALID_TO),
                        F.lit(1).cast("bigint").alias("matches")))
    rows = _intervals(tables, e)
    begun = rows.select(*keys, VALID_FROM, F.col("copies").alias("change"))
    ended = rows.where(F.col(VALID_TO).isNotNull()).select(
        *keys, F.col(VALID_TO).alias(VALID_FROM), (-F.col("copies")).alias("change"))
    bounds = begun.unionByName(ended).groupBy(*keys, VALID_FROM).agg(F.sum("change").alias("change"))
    return bounds.select(*keys, VALID_FROM, F.lead(VALID_FROM).over(in_order).alias(VALID_TO),
                         F.sum("change").over(in_order).alias("matches"))


def with_segments(tables: Tables, model: Model, edges: Sequence[CheckedEdge]) -> DataFrame:
    """The fact with one struct per edge, ``<edge>_segment``: the segment each row meets.

    Every lookup matches at most one segment, so no row is added.
    """
    fact = tables[model.fact]
    df = attach_edges(tables, model, fact, {name for e in edges for name in e.requires})
    for e in edges:
        at = F.expr(e.at) if e.at else None
        side = segments(tables, e)
        start = F.col(VALID_FROM) if e.kind != "snapshot" else F.lit(None).cast("timestamp")
        df = lookup_join(
            df, side, name=f"{e.edge}_segment",
            fact_keys=[F.expr(k) for k in e.fact_keys], dim_keys=e.dim_keys,
            payload=F.struct(F.array(*[F.col(k).cast("string") for k in e.dim_keys]).alias("key"),
                             start.alias("start"), F.col("matches")),
            at=at, scope=F.expr(e.scope) if e.scope else None,
            broadcast=tables.fits_broadcast(e.table),
            spread_by=[at] if at is not None else [F.col(c) for c in fact.columns[:3]])
    return df


def segment_counts(tables: Tables, model: Model, edges: Sequence[CheckedEdge]) -> DataFrame:
    """Fact rows per edge and segment, in one fact pass.

    Columns: ``edge``, the segment's ``key``, ``start`` and ``matches``, and
    ``rows``.  Fact rows that meet no segment are counted under a NULL key.
    Tasks combine their rows first, so a hot key sends one row per task.
    """
    met = F.array(*[F.struct(F.lit(e.label).alias("edge"), F.col(f"{e.edge}_segment").alias("s"))
                    for e in edges])
    return (with_segments(tables, model, edges).select(F.inline(met))
            .groupBy("edge", F.col("s.key").alias("key"), F.col("s.start").alias("start"),
                     F.coalesce("s.matches", F.lit(0)).alias("matches"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _children_of_intervals(tables: Tables, e: CheckedEdge, counts: DataFrame) -> DataFrame:
    """Interval rows used, and the most fact rows on one, from running sums over segments."""
    key = F.array(*[F.col(k).cast("string") for k in e.dim_keys]).alias("key")
    met = counts.where(F.col("edge") == e.label).select("key", "start", "rows")
    in_order = Window.partitionBy("key").orderBy("start")
    before = F.coalesce(F.sum("rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    sums = (segments(tables, e).select(key, F.col(VALID_FROM).alias("start"))
            .join(met, ["key", "start"], "left")
            .select("key", "start", before.alias("before"),
                    F.coalesce(F.sum("rows").over(Window.partitionBy("key")), F.lit(0)).alias("all")))
    rows = _intervals(tables, e).select(key, F.col(VALID_FROM).alias("start"),
                                        F.col(VALID_TO).alias("end"), "copies")
    ends = sums.select("key", F.col("start").alias("end"), F.col("before").alias("by_end"))
    children = F.coalesce("by_end", "all") - F.col("before")
    return (rows.join(sums, ["key", "start"]).join(ends, ["key", "end"], "left")
            .agg(F.sum(F.when(children > 0, F.col("copies"))).alias("parents_used"),
                 F.max(children).alias("max_children"))
            .select(F.lit(e.label).alias("edge"), "parents_used", "max_children"))


_FIGURES = ("fact_rows", "matched_rows", "max_matches", "rows_multi", "parents_used",
            "max_children")


def edge_profile(tables: Tables, edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Per edge: fact rows, rows matched, most matches of one row, rows with
    several, dimension rows used and the most fact rows on one of them.

    Any edges may be given; the default are those of ``CHECKED_MODELS``.  An
    edge over an empty fact gets a row of zeros.
    """
    edges = default_edges() if edges is None else tuple(edges)
    out = []
    for model, own in _by_model(edges):
        counts = segment_counts(tables, model, own)
        intervals = [e for e in own if e.kind == "interval"]
        if intervals:
            # Read twice, and no larger than the dimensions.
            counts = checkpointed(counts)
        some = F.col("matches") > 0
        figures = counts.groupBy("edge").agg(
            F.sum("rows").alias("fact_rows"),
            F.sum(F.when(some, F.col("rows"))).alias("matched_rows"),
            F.max("matches").alias("max_matches"),
            F.sum(F.when(F.col("matches") > 1, F.col("rows"))).alias("rows_multi"),
            F.sum("matches").alias("parents_used"),
            F.max(F.when(some, F.col("rows"))).alias("max_children"))
        if intervals:
            # An interval may span several segments, so its rows are added up apart.
            whole = ~F.col("edge").isin([e.label for e in intervals])
            figures = figures.withColumns({c: F.when(whole, F.col(c)) for c in ("parents_used", "max_children")})
            for e in intervals:
                figures = figures.unionByName(_children_of_intervals(tables, e, counts),
                                              allowMissingColumns=True)
        out.append(figures)
    none = tables.spark.range(1).select(
        F.explode(F.array(*[F.lit(e.label) for e in edges])).alias("edge"),
        *[F.lit(0).cast("bigint").alias(c) for c in _FIGURES])
    return (_union([*out, none]).groupBy("edge")
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in _FIGURES]))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def edge_fanout(tables: Tables, edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Most dimension rows matched by one fact row, and rows matching several."""
    return edge_profile(tables, edges).select("edge", "max_matches", "rows_multi")


def children_per_parent(tables: Tables, edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Per edge: dimension rows used, and the most fact rows on one of them."""
    return edge_profile(tables, edges).select("edge", "parents_used", "max_children")


def relationship_report(tables: Tables, edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Cardinality, match rate and status of every edge, scored on the data."""
    p = edge_profile(tables, edges)
    mm, mc = F.col("max_matches"), F.col("max_children")
    card = (F.when((mm <= 1) & (mc <= 1), "1:1")
            .when((mm <= 1) & (mc > 1), "N:1")
            .when((mc <= 1) & (mm > 1), "1:N").otherwise("M:N"))
    status = (F.when(F.col("matched_rows") == 0, "invalid")
              .when(mm <= 1, "validated").otherwise("many-to-many"))
    return p.select("edge", card.alias("cardinality"), "matched_rows",
                    ratio(F.col("matched_rows"), F.col("fact_rows")).alias("match_rate"),
                    "max_matches", "max_children", status.alias("status"))


def relationship_catalog(tables: Tables) -> DataFrame:
    """``relationship_report`` for the task run, ingestion update and node facts."""
    return relationship_report(tables, default_edges(CATALOG_MODELS))


def join_inflation_report(tables: Tables,
                          edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Fact rows against rows after every literal left join, per model.

    A left join keeps each fact row once per match, or once when nothing
    matches, and the edges' conditions read only fact columns; so the joined
    count is the sum over fact rows of the product of ``max(matches, 1)``.
    It is computed from the per-row match counts without materialising the
    joined rows, however large the fan-out.
    """
    out = []
    for model, own in _by_model(default_edges() if edges is None else edges):
        product = reduce(lambda a, b: a * b, [
            F.greatest(F.coalesce(f"{e.edge}_segment.matches", F.lit(1)), F.lit(1))
            .cast("decimal(38,0)") for e in own])
        s = with_segments(tables, model, own).agg(F.count(F.lit(1)).alias("fact_rows"),
                                                  F.sum(product).alias("joined_rows"))
        out.append(s.select(
            F.lit(model.name).alias("model"), F.col("fact_rows").cast("bigint"),
            F.coalesce(F.col("joined_rows"), F.lit(0)).cast("bigint").alias("joined_rows")))
    return _union(out).withColumn("extra_rows", F.col("joined_rows") - F.col("fact_rows"))


def edge_match_rates(tables: Tables, edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Matched and orphan rates per edge, as the enriched rows find them.

    ``keyed_rows`` counts rows in the edge's scope whose keys are all set;
    ``matched_rows`` rows for which the enrichment found a dimension row.
    One pass per model computes every edge at once.
    """
    out = []
    for m, own in _by_model(default_edges() if edges is None else edges):
        flagged = matched_flags(tables, m, edges=[e.edge for e in own])
        aggs = [F.count(F.lit(1)).alias("fact_rows")]
        for e in own:
            aggs += [F.count_if(_keyed(e)).alias(f"{e.edge}__keyed"),
                     F.count_if(F.col(f"{e.edge}_matched")).alias(f"{e.edge}__matched")]
        s = flagged.agg(*aggs)
        stack = ", ".join(f"'{e.label}', `{e.edge}__keyed`, `{e.edge}__matched`"
                          for e in own)
        out.append(s.selectExpr(
            "fact_rows", f"stack({len(own)}, {stack}) AS (edge, keyed_rows, matched_rows)"))
    u = _union(out)
    return u.select(
        "edge", F.col("fact_rows").cast("bigint"), F.col("keyed_rows").cast("bigint"),
        F.col("matched_rows").cast("bigint"),
        (F.col("keyed_rows") - F.col("matched_rows")).cast("bigint").alias("orphan_rows"),
        ratio(F.col("matched_rows"), F.col("fact_rows")).alias("match_rate"),
        ratio(F.col("matched_rows"), F.col("keyed_rows")).alias("keyed_match_rate"))


def _fact_time(model: Model) -> str:
    """The fact's event time: what its point-in-time edges use, or the model's first dimension."""
    return next((e.at for e in model.edges if e.at), model.dimensions[0].expr)


def edge_orphan_keys(tables: Tables, edges: Sequence[CheckedEdge] | None = None) -> DataFrame:
    """Key values that carry a key, are in scope, and find no dimension row.

    One row per edge and orphan key (its parts as an array), with the rows
    carrying it and the first and last event time among them, so each
    missing dimension entry can be chased.  Matching follows the enrichment.
    """
    out = []
    for m, own in _by_model(default_edges() if edges is None else edges):
        flagged = matched_flags(tables, m, edges=[e.edge for e in own])
        # One pass per model: each row lists the edges it is an orphan of.
        misses = F.array(*[
            F.when(_keyed(e) & ~F.col(f"{e.edge}_matched"),
                   F.struct(F.lit(e.label).alias("edge"),
                            F.array(*[F.expr(k).cast("string") for k in e.fact_keys])
                            .alias("key")))
            for e in own])
        rows = flagged.select(F.expr(_fact_time(m)).alias("t"),
                              F.explode(F.filter(misses, lambda x: x.isNotNull()))
                              .alias("o"))
        out.append(rows.groupBy(F.col("o.edge").alias("edge"), F.col("o.key").alias("key"))
                   .agg(F.count(F.lit(1)).alias("orphan_rows"),
                        F.min("t").alias("first_seen"), F.max("t").alias("last_seen")))
    return _union(out)
