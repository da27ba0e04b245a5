"""Metric models: one fact, its join edges, named dimensions and measures.

A model is plain data.  ``metric_query`` evaluates any chosen measures by
any chosen dimensions: it attaches only the edges the requested fields and
filters need, filters, then groups.  Every edge is a many-to-one left lookup
(``opsmeter.operators.joins.lookup_join``), so attaching an edge never adds
or drops a fact row and a measure means the same whichever edges are
present.  Dimensions and measures are SQL expressions over the fact's
columns and the edges' payload structs (``cluster.cluster_name``); their
comment, display name and format travel with the result as column metadata.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.operators.joins import lookup_join
from opsmeter.plans.dimensions import BUILDERS, SOURCES
from opsmeter.sources.tables import Tables


@dataclass(frozen=True)
class Edge:
    """A many-to-one lookup from the fact to a shared dimension.

    ``fact_keys`` are SQL expressions over the fact (or over an edge listed
    in ``requires``); they match ``dim_keys`` position by position.  ``at``
    names the fact's event time for a point-in-time lookup.  ``scope`` is a
    predicate on the fact: rows outside it never match.  ``attributes`` are
    the dimension columns carried into the payload struct named ``name``.
    ``size_table`` is the raw table whose row count bounds the dimension.
    """

    name: str
    dimension: str
    fact_keys: tuple[str, ...]
    dim_keys: tuple[str, ...]
    attributes: tuple[str, ...]
    size_table: str
    at: str | None = None
    scope: str | None = None
    requires: tuple[str, ...] = ()


@dataclass(frozen=True)
class Field:
    """A named dimension, measure or row column of a model."""

    name: str
    expr: str
    needs: tuple[str, ...] = ()
    comment: str = ""
    display: str = ""
    format: str | None = None

    def column(self) -> Column:
        meta = {"comment": self.comment, "display_name": self.display or self.name}
        if self.format:
            meta["format"] = self.format
        return F.expr(self.expr).alias(self.name, metadata=meta)


@dataclass(frozen=True)
class Model:
    name: str
    fact: str
    comment: str
    grain: tuple[str, ...]
    edges: tuple[Edge, ...] = ()
    dimensions: tuple[Field, ...] = ()
    measures: tuple[Field, ...] = ()
    row_columns: tuple[Field, ...] = field(default=())

    @property
    def metrics_name(self) -> str:
        return f"{self.name}_metrics"

    def edge(self, name: str) -> Edge:
        for e in self.edges:
            if e.name == name:
                return e
        raise KeyError(f"model {self.name} has no edge {name!r}")

    def dimension(self, name: str) -> Field:
        return _lookup(self.dimensions, name, "dimension", self.name)

    def measure(self, name: str) -> Field:
        return _lookup(self.measures, name, "measure", self.name)


def _lookup(fields: Sequence[Field], name: str, kind: str, model: str) -> Field:
    for f in fields:
        if f.name == name:
            return f
    known = ", ".join(f.name for f in fields)
    raise KeyError(f"model {model} has no {kind} {name!r}; known: {known}")


def _closure(model: Model, names: Iterable[str]) -> list[Edge]:
    """The requested edges plus those they require, in model order."""
    wanted: set[str] = set()
    stack = list(names)
    while stack:
        n = stack.pop()
        if n not in wanted:
            wanted.add(n)
            stack.extend(model.edge(n).requires)
    return [e for e in model.edges if e.name in wanted]


def attach_edges(tables: Tables, model: Model, fact: DataFrame,
                 edges: Iterable[str]) -> DataFrame:
    """Attach the named edges (and what they require) to ``fact``."""
    df = fact
    chosen = _closure(model, edges)
    tables.check_sizes([t for e in chosen for t in (e.size_table, *SOURCES[e.dimension])])
    small = tables.broadcast_together([e.size_table for e in chosen])
    for edge in chosen:
        dim = BUILDERS[edge.dimension](tables)
        payload = F.struct(*[F.col(a) for a in edge.attributes])
        at = F.expr(edge.at) if edge.at else None
        spread = ([at] if at is not None else []) + [F.col(c) for c in fact.columns[:3]]
        df = lookup_join(
            df, dim, name=edge.name,
            fact_keys=[F.expr(k) for k in edge.fact_keys], dim_keys=edge.dim_keys,
            payload=payload, at=at,
            scope=F.expr(edge.scope) if edge.scope else None,
            broadcast=edge.size_table in small,
            spread_by=spread)
    return df


def fact_frame(tables: Tables, model: Model, fact: DataFrame | None = None) -> DataFrame:
    return fact if fact is not None else tables[model.fact]


_QUOTED = re.compile(r"'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.)*\"")
_NAME = re.compile(r"(?<![\w.])`?([A-Za-z_]\w*)`?(?!\w|\s*\()")


def filter_fields(model: Model, where: str) -> tuple[list[Field], set[str]]:
    """The model's dimensions that a filter names, and the edges it needs."""
    names = set(_NAME.findall(_QUOTED.sub("''", where)))
    fields = [d for d in model.dimensions if d.name in names]
    edges = {e.name for e in model.edges if e.name in names}
    return fields, edges | {edge for field_ in fields for edge in field_.needs}


def _filtered(df: DataFrame, where: str, fields: Sequence[Field]) -> DataFrame:
    """``df`` where the filter holds; dimensions it names stand beside the fact's columns."""
    named = {f.name: F.expr(f.expr) for f in fields if f.name not in df.columns}
    return df.withColumns(named).where(F.expr(where)).drop(*named) if named else df.where(where)


def metric_query(tables: Tables, model: Model, dimensions: Sequence[str] = (),
                 measures: Sequence[str] = (), where: str | Column | None = None,
                 where_needs: Sequence[str] = (),
                 order_by: Sequence[str | Column] = (),
                 fact: DataFrame | None = None) -> DataFrame:
    """Evaluate ``measures`` grouped by ``dimensions`` (``GROUP BY ALL``).

    NULL is a group of its own; no dimensions gives one total row.
    ``where`` filters fact rows before grouping.  As SQL text it may name any
    dimension of the model, shown or not, any fact column, and any edge's
    attributes; a fact column wins over a dimension of the same name.  For a
    filter given as a Column, ``where_needs`` names the edges it uses.  Only
    the edges the fields and the filter need are joined.
    """
    if not measures:
        raise ValueError("a metric query needs at least one measure")
    dims = [model.dimension(d) for d in dimensions]
    meas = [model.measure(m) for m in measures]
    needed = {e for f in [*dims, *meas] for e in f.needs} | set(where_needs)
    fields, edges = filter_fields(model, where) if isinstance(where, str) else ([], set())
    df = attach_edges(tables, model, fact_frame(tables, model, fact), needed | edges)
    if where is not None:
        df = _filtered(df, where, fields) if isinstance(where, str) else df.where(where)
    agg = [m.column() for m in meas]
    if dims:
        out = df.groupBy(*[d.column() for d in dims]).agg(*agg)
    else:
        out = df.agg(*agg)
    if order_by:
        out = out.orderBy(*order_by)
    return out


def enriched_rows(tables: Tables, model: Model, columns: Sequence[str] | None = None,
                  fact: DataFrame | None = None) -> DataFrame:
    """Row-level form of a model: every fact row once, with dimension attributes.

    ``columns`` picks row columns by name (all by default); only the edges
    they need are joined.  A model that declares no row columns shows all
    columns of its fact, and the workspace's name if it has a workspace edge.
    """
    rows = fact_frame(tables, model, fact)
    known = model.row_columns or (
        *[Field(c, f"`{c}`") for c in rows.columns],
        *[d for d in model.dimensions if d.name == "workspace_name" and d.name not in rows.columns])
    chosen = known if columns is None else [
        _lookup(known, c, "row column", model.name) for c in columns]
    needed = {e for f in chosen for e in f.needs}
    df = attach_edges(tables, model, rows, needed)
    return df.select(*[f.column() for f in chosen])


def matched_flags(tables: Tables, model: Model, fact: DataFrame | None = None,
                  edges: Sequence[str] | None = None) -> DataFrame:
    """Fact rows with one boolean per edge: did the lookup find a row?"""
    names = [e.name for e in model.edges] if edges is None else list(edges)
    base = fact_frame(tables, model, fact)
    df = attach_edges(tables, model, base, names)
    return df.select(*base.columns,
                     *[F.col(n).isNotNull().alias(f"{n}_matched") for n in names])


_ADDITIVE = re.compile(r"^\s*(count\(\s*1\s*\)|count_if\(|sum\()", re.IGNORECASE)


def is_additive(measure: Field) -> bool:
    """True for counts, filtered counts and sums: totals of parts add up.

    Means, maxima and distinct counts are not additive and must be
    recomputed from rows instead of summed from a grouped result.
    """
    return bool(_ADDITIVE.match(measure.expr)) and "distinct" not in measure.expr.lower()


def reaggregate(result: DataFrame, model: Model, measures: Sequence[str],
                by: Sequence[str] = ()) -> DataFrame:
    """Sum additive measures of a grouped result to a coarser grain.

    Raises for a non-additive measure.  An empty result gives one row whose
    counts are 0 (and sums NULL), as a fresh count over no rows would.
    """
    aggs = []
    for name in measures:
        m = model.measure(name)
        if not is_additive(m):
            raise ValueError(f"measure {name!r} is not additive; recompute it from rows")
        total = F.sum(name)
        if m.expr.lower().startswith("count"):
            total = F.coalesce(total, F.lit(0)).cast("bigint")
        aggs.append(total.alias(name))
    return result.groupBy(*by).agg(*aggs) if by else result.agg(*aggs)
