"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents then has
the same expected number of copies, target / size.  The documents are laid end
to end, each as long as its expected copies, one random offset is added, and a
document is emitted once for every integer boundary it covers.  Laying them in
order of size keeps the words taken close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
# A source is laid out in slices of about this many documents, so that no task
# has to sort a whole source.
SLICE_ROWS = 500
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    The sources in code point order, null last, take the weights in turn and
    split ``share`` of all words by weight.  No target passes ``most_copies``
    times its source's size; what is cut off is split again by weight among
    the others.  Sources fill up in order of limit / weight, so running sums
    find the level at which the rest stay below their limits.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(
        Window.unboundedPreceding, 0)
    limit = F.col("source_size") * float(most_copies)
    filled = (sizes.withColumn("weight", weight).withColumn("place", F.row_number().over(order))
              .withColumn("limit", limit)
              .withColumn("budget", F.sum("source_size").over(everything) * float(share))
              .withColumn("all_weight", F.sum("weight").over(everything))
              .withColumn("limit_before", F.sum("limit").over(filling) - F.col("limit"))
              .withColumn("weight_before", F.sum("weight").over(filling) - F.col("weight")))
    # Words per weight if every source before this one is full.  It rises while
    # that holds and falls after, so the largest is the level they settle at.
    level = ((F.col("budget") - F.col("limit_before"))
             / (F.col("all_weight") - F.col("weight_before")))
    return (filled.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "source_rows",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts only, in steps of 2^-20."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 20)) / float(1 << 20)


def plan_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                share: float = SHARE, most_copies: int = MOST_COPIES, seed: int = 17,
                slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every input row with its number of copies in the mix, as ``mix_copies``.

    Also adds ``mix_size`` (words of the text; null: 0), ``mix_source_size`` and
    ``mix_target`` (words of its source, and wanted of it).  A null source is a
    source of its own.  A source without words has target 0 and is not taken.
    Rows that repeat an id are laid out one by one.  The result depends on the
    rows and the seed alone, not on their order or partitions.
    """
    sized = docs.withColumn("mix_size", F.coalesce(
        F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long"))
    known = (sized.groupBy(F.col(source_col).alias("source"))
             .agg(F.sum("mix_size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")))
    sources = source_targets(known, weights, share, most_copies).select(
        F.col("source").alias("__source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.ceil(F.col("source_rows") / slice_rows).cast("long").alias("__slices"))
    sliced = (sized.join(sources, F.col(source_col).eqNullSafe(F.col("__source")))
              .withColumn("__order", F.xxhash64(F.lit(seed), F.col(id_col)))
              .withColumn("__slice", F.pmod(F.col("__order"), F.col("__slices"))))
    counts = sliced.groupBy("__source", "__slice").agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("__source").orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("__source").alias("__s"), F.col("__slice").alias("__k"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__source", "__slice").orderBy("mix_size", "__order")
    rate = F.when(F.col("mix_source_size") > 0,
                  F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    place = F.col("__before") + F.col("__rank") - 1
    offset = _unit(F.lit(seed), F.coalesce(F.col("__source"), F.lit("")), F.col("__source").isNull())
    crossed = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    # The bound only guards against rounding; no document covers more boundaries.
    copies = F.least(crossed, F.ceil(rate)).cast("int")
    return (sliced.withColumn("__rank", F.row_number().over(within))
            .join(starts, F.col("__source").eqNullSafe(F.col("__s"))
                  & (F.col("__slice") == F.col("__k")))
            .withColumn("mix_copies", copies)
            .select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``plan_copies`` states."""
    planned = plan_copies(docs, **options)
    return planned.withColumn("__copy", F.explode(
        F.array_repeat(F.lit(1), F.col("mix_copies")))).select(*docs.columns)


def source_mix(spark, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    planned = plan_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return planned.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
