"""Time spans cut by the hour, and how many of them are active at any moment.

Spans are given by ``begin`` and ``end`` in microseconds since the epoch.
Cutting them at full hours keeps all work on one key local to an hour, so a key
with very many spans is dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def hours(begin: Column, end: Column) -> Column:
    """The hours since the epoch that ``[begin, end)`` touches."""
    return F.sequence(F.floor(begin / HOUR), F.floor((end - 1) / HOUR))


def activity(spans: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Disjoint segments per key in which the number of active spans stays the same.

    ``spans`` has ``keys``, ``begin``, ``end`` and a number in each of ``counts``; a
    segment adds up the numbers of all spans active in it.  Returns ``keys``,
    ``hour``, ``begin``, ``end`` and ``counts``; moments without any span get no
    segment, and spans that do not end after they begin change nothing.
    """
    cut = (spans.where("end > begin").withColumn("hour", F.explode(hours(F.col("begin"), F.col("end"))))
           .withColumns({"begin": F.greatest("begin", F.col("hour") * HOUR),
                         "end": F.least("end", (F.col("hour") + 1) * HOUR)}))
    place = [*keys, "hour"]
    changes = (cut.select(*place, F.col("begin").alias("at"), *counts)
               .unionByName(cut.select(*place, F.col("end").alias("at"),
                                       *[(-F.col(c)).alias(c) for c in counts]))
               .groupBy(*place, "at").agg(*[F.sum(c).alias(c) for c in counts]))
    in_order = Window.partitionBy(*place).orderBy("at")
    held = changes.select(*place, F.col("at").alias("begin"), F.lead("at").over(in_order).alias("end"),
                          *[F.sum(c).over(in_order).alias(c) for c in counts])
    return held.where(F.col("end").isNotNull() & (F.greatest(*counts, F.lit(0)) > 0))


def unbroken(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join disjoint spans of a key that follow each other without a gap.

    ``spans`` has ``keys``, ``hour``, ``begin`` and ``end``, none reaching beyond its hour.
    Returns ``keys``, ``begin`` and ``end``.
    """
    place = [*keys, "hour"]

    def joined(rows: DataFrame, within: Sequence[str]) -> DataFrame:
        in_order = Window.partitionBy(*within).orderBy("begin")
        fresh = F.coalesce(F.lag("end").over(in_order) != F.col("begin"), F.lit(True))
        return (rows.withColumn("fresh", fresh.cast("int"))
                .withColumn("span", F.sum("fresh").over(in_order)).groupBy(*within, "span")
                .agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("span"))

    local = joined(spans.select(*place, "begin", "end"), place)
    # Only what touches a full hour can go on beyond it: two spans an hour at most.
    touches = (F.col("begin") % HOUR == 0) | (F.col("end") % HOUR == 0)
    return (local.where(~touches).select(*keys, "begin", "end")
            .unionByName(joined(local.where(touches).select(*keys, "begin", "end"), keys)))
