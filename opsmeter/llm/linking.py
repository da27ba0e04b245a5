"""Groups of similar items, found through shared keys without comparing all pairs.

An item is posted under keys chosen so that two similar items always share
one.  Postings travel as packed arrays, one per key range.  Where few items
share a key, their pairs are compared directly.  Where many do, they form a
region.  Most large regions consist of copies of each other, so a region is
joined in steps, each of which leaves less to do for the next:

* every member is compared with two pivots, and regions that became one group
  are done;
* blocks of members meet, and short sketches and sizes rule out nearly all
  pairs of different groups.  Each member is compared with its likeliest
  partner in every other group;
* what is then still apart meets once more, and all pairs that the sketches
  allow are compared.

Items small enough to travel with their blocks are measured right there instead of
the last two steps, so that only links leave a block.

That finds every group exactly.  Sketches hold the parity of what an item has in
each hash class, so the bits in which two differ bound their distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored

# Items that share a key with fewer others than this are compared pair by pair at once.
SMALL_GROUP = 16
# Members of a region meet in blocks of about so many.
REGION_BLOCK = 2048
# Distances are quotients: one that equals a bound exactly may come out this much above it.
ROUNDING = 1e-9

PACKED = "range int, keys binary, items binary, groups binary"
_PACKED_ARROW = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("items", pa.binary()),
                           ("groups", pa.binary())])


def key_ranges(frame: DataFrame) -> int:
    """Into how many ranges packed keys are dealt: one for each shuffle partition."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, items: np.ndarray, ranges: int,
         groups: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per key range with its keys, their items and, if given, the items' known groups."""
    width = np.uint64((1 << 64) // ranges + 1) if ranges > 1 else np.uint64((1 << 64) - 1)
    held = keys // width
    held = held.astype(np.uint16 if ranges < 1 << 16 else np.uint32)
    order = np.argsort(held, kind="stable")
    keys, items, held = keys[order], items[order], held[order]
    groups = np.empty(0, np.int64) if groups is None else groups[order]
    cuts = np.searchsorted(held, np.arange(ranges + 1))
    full = [number for number in range(ranges) if cuts[number] < cuts[number + 1]]
    return pa.RecordBatch.from_arrays([
        pa.array(full, pa.int32()),
        pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
        pa.array([items[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
        pa.array([groups[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
    ], schema=_PACKED_ARROW)


def by_range(packed: DataFrame) -> DataFrame:
    """Bring the rows of each key range together, one range after the other."""
    return packed.repartition(key_ranges(packed), "range").sortWithinPartitions("range")


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, items and groups of each whole range, from rows that ``by_range`` has sorted."""
    held, parts = None, []
    for batch in batches:
        for number, *row in zip(*(column for column in batch.columns), strict=True):
            if held is not None and number.as_py() != held:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts = []
            held = number.as_py()
            parts.append([np.frombuffer(value.as_py(), kind) for value, kind
                          in zip(row, (np.uint64, np.int64, np.int64), strict=True)])
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def shared_keys(packed: DataFrame, split: Callable[[np.ndarray], np.ndarray] | None = None,
                close: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """What the postings have in common, stored.

    Rows with ``a`` and ``b`` are pairs that share a key with few others.  Rows
    with ``region`` and ``a`` are the members of a key that many items share.

    ``split`` turns the posted keys of a range into several rows of finer keys,
    which then decide who meets; they never travel.  ``close`` tells from two
    posted keys whether a pair is worth keeping.  Items posted with a group are
    known to be linked to the others of it: a key that only they share, and
    pairs of them, are left out.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["region", "a", "b"]
        for posted, posted_items, groups in unpack(batches):
            keys = split(posted).ravel() if split else posted
            # Most keys have one item and drop out; only the rest is sorted by item too.
            order = np.argsort(keys)
            keys = keys[order]
            same = keys[1:] == keys[:-1]
            shared = np.append(same, False) | np.append(False, same)
            keys, rows = keys[shared], order[shared] % len(posted)
            if not len(keys):
                continue
            order = np.lexsort((posted_items[rows], keys))
            keys, rows = keys[order], rows[order]
            items = posted_items[rows]
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (items[1:] != items[:-1]))
            keys, rows, items = keys[fresh], rows[fresh], items[fresh]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            if len(groups):
                group = groups[rows]
                mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
                stays = np.repeat(mixed, sizes)
                keys, rows, items, group = keys[stays], rows[stays], items[stays], group[stays]
                sizes = sizes[mixed]
                starts = np.cumsum(sizes) - sizes
            found = [np.empty((2, 0), np.int64)]
            for size in range(2, SMALL_GROUP + 1):
                first = starts[sizes == size]
                for i in range(size if len(first) else 0):
                    for j in range(i + 1, size):
                        pairs = np.stack((first + i, first + j))
                        if len(groups):
                            pairs = pairs[:, group[pairs[0]] != group[pairs[1]]]
                        if close:
                            pairs = pairs[:, close(*posted[rows[pairs]])]
                        found.append(items[pairs])
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            if pairs.size:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(pairs.shape[1], pa.int64()), pa.array(pairs[0]), pa.array(pairs[1])],
                    names=names)
            large = np.repeat(sizes > SMALL_GROUP, sizes)
            if large.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[large].view(np.int64)), pa.array(items[large]),
                     pa.nulls(int(large.sum()), pa.int64())], names=names)

    return stored(by_range(packed).mapInArrow(meet, "region long, a long, b long"), "shared-keys")


def components(edges: DataFrame) -> DataFrame:
    """The connected groups of the edges (``a``, ``b``): ``item`` and ``component``.

    ``component`` is the least item of the group.  Alternates two steps until
    nothing changes: every item hands its larger neighbours to the least item it
    knows, then its smaller ones.  Either step only needs minima per item,
    which are taken before rows move, so a hub with millions of edges is no
    special case.
    """
    edges = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("u"))
                 .select(F.col("b").alias("a"), F.least("u", "m").alias("b"))
                 .union(edges.join(least, F.col("a") == F.col("u"))
                        .select("a", F.least("u", "m").alias("b")))
                 .where("a != b").distinct())
        down = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = (large.join(down, F.col("a") == F.col("u"))
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("u").alias("a"), F.col("m").alias("b"))))
                         .alias("edge")).select("edge.*").where("a != b").distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def parity_sketch(hashes: np.ndarray, bits: int) -> bytes:
    """Parity of the number of hashes in each of ``bits`` classes."""
    counts = np.bincount((hashes >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_distance(one: np.ndarray, other: np.ndarray, size: np.ndarray, sizes: np.ndarray,
                   flips: int) -> np.ndarray:
    """Lower bound of distances 2d / (size + sizes + d), from sketches and sizes.

    One step of the difference d flips ``flips`` bits of a sketch at most.
    """
    apart = np.maximum(np.bitwise_count(one ^ other).sum(axis=-1, dtype=np.int64) / flips,
                       np.abs(size - sizes))
    return 2 * apart / np.maximum(size + sizes + apart, 1)


def close_members(block: pd.DataFrame, radius: float, flips: int, likeliest: bool) -> pd.DataFrame:
    """Pairs of different groups that may lie within ``radius``, from two parts of a region.

    With ``likeliest``, one partner in each other group is enough for a member.
    """
    block = block.sort_values("size", ignore_index=True)
    item, group, part, size = (block[c].to_numpy() for c in ("item", "component", "part", "size"))
    sketches = np.frombuffer(b"".join(block["sketch"]), np.uint64).reshape(len(block), -1)
    # Members of the largest group need not meet each other.
    names, counts = np.unique(group, return_counts=True)
    others = np.flatnonzero(group != names[np.argmax(counts)])
    is_other = np.zeros(len(block), dtype=bool)
    is_other[others] = True
    # The larger of two similar items has at most so many times the size of the smaller.
    last = np.searchsorted(size, size * (2 + radius) / (2 - radius) + ROUNDING, "right")
    same_part = block["first"].iat[0] == block["second"].iat[0]
    found = [np.empty((2, 0), np.int64)]
    for at in range(len(block)):
        rows = (np.arange(at + 1, last[at]) if is_other[at]
                else others[np.searchsorted(others, at, "right"):np.searchsorted(others, last[at])])
        rows = rows[(group[rows] != group[at]) & (same_part | (part[rows] != part[at]))]
        if len(rows):
            least = least_distance(sketches[at], sketches[rows], size[at], size[rows], flips)
            near = np.flatnonzero(least <= radius)
            rows = rows[near]
            if likeliest and len(rows) > 1:
                rows = rows[np.argsort(least[near], kind="stable")]
                rows = rows[np.unique(group[rows], return_index=True)[1]]
            found.append(np.stack((np.full(len(rows), item[at]), item[rows])))
    pairs = np.sort(np.concatenate(found, axis=1), axis=0)
    return pd.DataFrame({"a": pairs[0], "b": pairs[1]})


def close_pairs(radius: float, flips: int, likeliest: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``close_members`` with everything but the block fixed."""
    def meet(block: pd.DataFrame) -> pd.DataFrame:
        return close_members(block, radius, flips, likeliest)

    return meet


def link_items(common: DataFrame, distances: Callable[[DataFrame], DataFrame], radius: float,
               sketches: DataFrame, flips: int = 1, known: DataFrame | None = None,
               link: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """The groups of items within ``radius`` of each other: ``item`` and ``component``.

    ``common`` comes from ``shared_keys``.  ``distances`` takes pairs (``a``,
    ``b``) and adds their ``distance``.  ``sketches`` has the ``size`` and
    ``sketch`` of every item in a region (see ``least_distance``), and ``known``
    groups found before.  Items without a link are left out.

    Items small enough to travel with their blocks can be measured there:
    ``link`` gets a block, with all columns of ``sketches``, and returns links
    (``a``, ``b``) that join its groups.
    """
    within = radius + ROUNDING

    def linked(pairs: DataFrame, groups: DataFrame | None) -> DataFrame:
        links = distances(pairs).where(F.col("distance") <= within).select("a", "b")
        if groups is not None:
            # The groups so far stand for the links that made them.
            links = links.union(groups.select("item", "component"))
        return components(links)

    groups = linked(common.where("region is null").select("a", "b").distinct(), known)
    regions = common.where("region is not null").select("region", F.col("a").alias("item"))
    for step in ("pivots", "likeliest", "all") if link is None else ("pivots", "links"):
        placed = regions.join(groups, "item", "left").withColumn(
            "component", F.coalesce("component", "item"))
        # A region with the same members as another would only repeat its comparisons.
        live = (placed.groupBy("region").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("item")).alias("who"),
            F.array(F.min("item"), F.max("item")).alias("pivots"))
            .where("low != high").dropDuplicates(["members", "who"])
            .select("region", F.ceil(F.col("members") / REGION_BLOCK).alias("parts"), "pivots"))
        rows = stored(placed.join(live, "region"), "regions")
        if rows.isEmpty():
            break
        if step == "pivots":
            pairs = (rows.select("item", F.explode("pivots").alias("pivot")).where("item != pivot")
                     .select(F.least("item", "pivot").alias("a"), F.greatest("item", "pivot").alias("b")))
        else:
            part = F.pmod(F.xxhash64("item"), F.col("parts"))
            other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
            blocks = (rows.join(sketches, "item").select("*", part.alias("part"), other.alias("other"))
                      .select("region", "component", *sketches.columns, "part",
                              F.least("part", "other").alias("first"),
                              F.greatest("part", "other").alias("second"))
                      .groupBy("region", "first", "second"))
            if step == "links":
                links = stored(blocks.applyInPandas(link, "a long, b long"), "region-links")
                return components(links.union(groups.select("item", "component")))
            pairs = blocks.applyInPandas(
                close_pairs(within, flips, step == "likeliest"), "a long, b long")
        regions = rows.select("region", "item")
        groups = linked(stored(pairs.distinct(), "region-pairs"), groups)
    return groups
