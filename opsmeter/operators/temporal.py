"""Version windows over slowly changing histories and interval tables.

A history stores one row per version with a start time only.  A version is
in force from its ``change_time`` until the next version of the same entity
starts; the last version stays open.  Everything here runs on the dimension
side, which is small next to the facts, and prepares it so that the join
against a fact is a plain equi-join with a range residual that can match at
most one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def validity_windows(history: DataFrame, keys: Sequence[str], *,
                     change_time: str = "change_time",
                     tiebreak: str | None = "version_seq",
                     drop_copies: bool = True) -> DataFrame:
    """Give each version ``valid_from``/``valid_to`` (next version's start).

    Versions of one entity are ordered by ``(change_time, tiebreak)``.  With
    ``drop_copies`` exact repeats (rows sharing the tiebreak value) appear
    once; a tied earlier version gets the empty window ``[t, t)``, so at most
    one version is in force at any instant.  Delete times do not end a
    window.  Both windows share one partitioning and ordering, so Spark sorts
    the history once.
    """
    order = [F.col(change_time)] + ([F.col(tiebreak)] if tiebreak else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    df = history
    cols = [F.col(c) for c in history.columns]
    if drop_copies and tiebreak:
        prev = F.lag(tiebreak).over(w)
        df = (df.select(*cols, prev.alias("__prev_version"))
                .where(F.col("__prev_version").isNull()
                       | (F.col("__prev_version") != F.col(tiebreak))))
    return df.select(*cols, F.col(change_time).alias(VALID_FROM),
                     F.lead(change_time).over(w).alias(VALID_TO))


def in_force(at: Column, valid_from: Column, valid_to: Column) -> Column:
    """``valid_from <= at < valid_to``; a NULL ``valid_to`` is open-ended."""
    return (at >= valid_from) & (valid_to.isNull() | (at < valid_to))


def latest_versions(history: DataFrame, keys: Sequence[str],
                    order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest version of each entity, by ``order`` (greatest wins).

    Written as an aggregate of a struct maximum, so Spark combines partial
    results map-side and an entity with very many versions never lands whole
    in one task.
    """
    payload = [c for c in columns if c not in order]
    latest = (history.groupBy(*keys)
              .agg(F.max(F.struct(*[F.col(c) for c in [*order, *payload]]))
                   .alias("__latest")))
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c)
                                  for c in [*order, *payload]])


def effective_segments(intervals: DataFrame, keys: Sequence[str], start: str,
                       end: str, prefer: Sequence[str], columns: Sequence[str],
                       broadcast_rows: bool = False) -> DataFrame:
    """Cut possibly overlapping half-open intervals into disjoint segments.

    Each segment ``[valid_from, valid_to)`` carries the ``columns`` of the
    covering interval that is greatest by ``prefer``.  Instants no interval
    covers get no segment.  A NULL ``end`` is open; an empty or inverted
    interval covers nothing.  Only intervals that really cover a segment are
    paired with it, so the work is bounded by the overlaps in the table.
    ``broadcast_rows`` says the interval table passed a size check.
    """
    carried = _unique([start, end, *prefer, *columns], exclude=keys)
    iv = (intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
          .select(*keys, *carried))
    # Repeated boundaries give empty segments [b, b), which cover nothing.
    bounds = (iv.select(*keys, F.col(start).alias("__b"))
              .unionByName(iv.where(F.col(end).isNotNull())
                           .select(*keys, F.col(end).alias("__b"))))
    w = Window.partitionBy(*keys).orderBy("__b")
    segs = (bounds.withColumn("__e", F.lead("__b").over(w))
            .where(F.col("__e").isNull() | (F.col("__e") > F.col("__b"))))
    rows = iv.select(*[F.col(c).alias(f"__r_{c}") for c in [*keys, *carried]])
    cond = [segs[k] == rows[f"__r_{k}"] for k in keys]
    cond.append(rows[f"__r_{start}"] <= segs["__b"])
    cond.append(rows[f"__r_{end}"].isNull() | (rows[f"__r_{end}"] > segs["__b"]))
    # The interval rows are broadcast when small, so the segments keep the
    # window's partitioning and the grouping below needs no further shuffle.
    covering = segs.join(F.broadcast(rows) if broadcast_rows else rows, cond, "inner")
    pick = F.max(F.struct(*[F.col(f"__r_{c}") for c in prefer],
                          *[F.col(f"__r_{c}").alias(f"__v_{c}") for c in columns]))
    won = covering.groupBy(*keys, "__b", "__e").agg(pick.alias("__won"))
    return won.select(*keys, F.col("__b").alias(VALID_FROM),
                      F.col("__e").alias(VALID_TO),
                      *[F.col(f"__won.__v_{c}").alias(c) for c in columns])


def _unique(names: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    out: list[str] = []
    for n in names:
        if n not in out and n not in exclude:
            out.append(n)
    return out
