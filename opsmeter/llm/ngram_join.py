"""Near-duplicate texts: an exact Jaccard join of their word n-grams.

Two texts link when the sets of their five-word runs have a Jaccard similarity
of at least 0.8.  Texts that share an n-gram with many others form a region, which
is joined in steps (see ``linking``).

Before two sets are compared, short sketches of them are.  A sketch holds one
bit per hash class: whether the set has an odd number of n-grams there.  Each
bit that differs needs an n-gram that only one set has, so the count of such
bits bounds the distance from below.

Large groups of copies are found first, since they would share very many
n-grams: texts that agree in the least of their n-grams, under two random orders
at once, are compared with two of their number each.  What that links is one
group from then on, and an n-gram that only one group has brings nobody together.

Which n-grams a text is posted under: if all n-grams are put in one fixed
order, two linked texts share one among the first fifth of either.  The order
puts the n-grams that many texts share last, so that a passage quoted
everywhere brings no texts together.  Texts with equal sets are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.linking import (
    PACKED,
    SMALL_GROUP,
    by_range,
    components,
    key_ranges,
    least_distance,
    link_items,
    pack,
    parity_sketch,
    shared_keys,
    unpack,
)
from opsmeter.llm.shared import scratch, stored
from opsmeter.llm.words import bytes_of, map_texts, mix, windows, word_hashes

WORDS = 5
PERCENT = 80
# N-grams ordered last because many texts share them; 8 MB in each task.
COMMON_GRAMS = 1_000_000
SKETCH_BITS = 1024
# Random orders of the n-grams, for finding copies.
_ORDERS = np.random.default_rng(8).integers(0, 1 << 62, 4, np.uint64) * np.uint64(2) + np.uint64(1)
# Postings only reach into the lowest fifth of a text's hashes, so those are counted.
_COUNTED = np.uint64(1 << 62)


def shingles(data: bytes, width: int = WORDS) -> np.ndarray:
    """The text's distinct n-grams as sorted hashes; one of all words if it has fewer."""
    words = word_hashes(data, lower=True)
    if not len(words):
        return words
    if len(words) < width:
        return mix(windows(words, len(words)) + np.uint64(len(words)))
    return np.unique(windows(words, width))


def set_id(grams: np.ndarray) -> int:
    """One number for the whole set; equal sets get equal numbers."""
    if not len(grams):
        return 0
    place = np.arange(1, len(grams) + 1, dtype=np.uint64)
    total = mix(grams + mix(place)).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _common_grams(docs: DataFrame, text_col: str) -> np.ndarray:
    """Sorted hashes of the n-grams that most texts share, at most ``COMMON_GRAMS``."""
    ranges = key_ranges(docs)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(value.as_py()) for value in batch.column(0)]
            found = np.concatenate([g[:np.searchsorted(g, _COUNTED)] for g in grams] or [[]])
            keys, counts = np.unique(found.astype(np.uint64), return_counts=True)
            yield pack(keys, counts.astype(np.int64), ranges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts, _ in unpack(batches):
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            sums = np.add.reduceat(counts[order], starts)
            many = sums > SMALL_GROUP
            yield pa.RecordBatch.from_arrays([pa.array(keys[order][starts][many].view(np.int64)),
                                              pa.array(sums[many])], names=["gram", "count"])

    counted = by_range(docs.select(bytes_of(text_col)).mapInArrow(post, PACKED)).mapInArrow(
        count, "gram long, count long")
    counted = stored(counted, "common-grams")
    # The lowest frequency above which no more than COMMON_GRAMS are left.
    step = F.floor(F.log2("count") * 8)
    held, lowest = 0, None
    sizes = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step"))
    for value, number in sizes.collect():
        held += number
        if held > COMMON_GRAMS:
            break
        lowest = value
    if lowest is None:
        return np.empty(0, np.uint64)
    return np.sort(counted.where(step >= lowest).select("gram").toArrow()["gram"].to_numpy()
                   .view(np.uint64))


def _posted(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams a text is posted under: the first ones, common ones last."""
    count = len(grams) - -(-percent * len(grams) // 100) + 1
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        shared = common[at] == grams
        if shared.any():
            return np.concatenate((grams[~shared], grams[shared]))[:count]
    return grams[:count]


def copy_keys(grams: np.ndarray) -> list[int]:
    """Keys that texts with mostly the same n-grams are likely to share."""
    if not len(grams):
        return []
    least = np.array([(grams * order).min() for order in _ORDERS])
    return mix(least + mix(np.roll(least, 1))).view(np.int64).tolist()


class _Sets:
    """The distinct n-gram sets of a corpus, and how far they lie apart."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, items: DataFrame, radius: float):
        self.texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
        self.items, self.radius = items, radius

    def bounded(self, pairs: DataFrame) -> DataFrame:
        """The pairs with a lower bound of their distance, from sketches."""
        def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64)
                              .reshape(len(batch), -1) for i in (4, 5))
                least = least_distance(one, other, batch.column(2).to_numpy(),
                                       batch.column(3).to_numpy(), 1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least)],
                                                 names=["a", "b", "least"])

        sketches = self.items.select("item", "size", "sketch")
        return (pairs.join(sketches.toDF("a", "size_a", "sketch_a"), "a")
                .join(sketches.toDF("b", "size_b", "sketch_b"), "b")
                .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
                .mapInArrow(bound, "a long, b long, least double"))

    def close(self, pairs: DataFrame) -> DataFrame:
        """The pairs that the bound does not rule out."""
        return self.bounded(pairs).where(F.col("least") <= self.radius + 1e-9).select("a", "b")

    def grams_of(self, asked: DataFrame) -> DataFrame:
        """The n-grams of the asked ``item``s, stored."""
        def fetch(data: bytes):
            grams = shingles(data)
            return set_id(grams), grams.tobytes()

        wanted = self.items.join(asked, "item").select(F.col("least_id").alias("__id")).distinct()
        return stored(map_texts(self.texts.join(wanted, "__id"), {}, "__text", fetch,
                                "item long, grams binary").dropDuplicates(["item"]), "grams")

    def distances(self, grams: DataFrame):
        """A function that measures pairs of items whose n-grams are given."""
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distance = []
                for left, right in zip(batch.column(2), batch.column(3)):
                    one = np.frombuffer(left.as_py(), np.uint64)
                    other = np.frombuffer(right.as_py(), np.uint64)
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    distance.append(1 - both / (len(one) + len(other) - both))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(distance, pa.float64())],
                    names=["a", "b", "distance"])

        def between(pairs: DataFrame) -> DataFrame:
            # Nobody asks how far texts lie apart beyond twice the radius.
            least = stored(self.bounded(pairs), "bounds")
            far = F.col("least") > 2 * self.radius + 1e-9
            exact = (least.where(~far).select("a", "b")
                     .join(grams.select(F.col("item").alias("a"), F.col("grams").alias("left")), "a")
                     .join(grams.select(F.col("item").alias("b"), F.col("grams").alias("right")), "b")
                     .select("a", "b", "left", "right")
                     .mapInArrow(measure, "a long, b long, distance double"))
            return exact.union(least.where(far))

        return between


def _ends(pairs: DataFrame) -> DataFrame:
    """Every item of the pairs, and of regions, once."""
    return pairs.select(F.explode(F.array_compact(F.array("a", "b"))).alias("item")).distinct()


def _groups_of_copies(known: _Sets, keyed: DataFrame) -> DataFrame:
    """Groups of texts that are linked with one of two texts of the same ``key``."""
    ends = keyed.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low < high")
    stars = (keyed.join(ends, "key").select("item", F.explode(F.array("low", "high")).alias("end"))
             .where("item != end").select(F.least("item", "end").alias("a"), F.greatest("item", "end").alias("b"))
             .distinct())
    close = stored(known.close(stars), "close-copies")
    measured = known.distances(known.grams_of(_ends(close)))(close)
    return components(measured.where(F.col("distance") <= known.radius + 1e-9).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """Group the texts whose n-gram sets are linked, directly or through others.

    One row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the least id of its group.  A null text counts as empty;
    a text without words is linked with nothing and keeps its own id.  Equal
    texts are in one group.  Repeated ids are handled row by row.  Texts may be
    of any length, an empty table gives an empty result, and further columns are
    not looked at.
    """
    ranges, radius = key_ranges(docs), 1 - percent / 100
    with scratch(docs.sparkSession) as tables:
        shared = docs.sparkSession.sparkContext.broadcast(_common_grams(docs, text_col))

        def describe(data: bytes):
            grams = shingles(data)
            return (len(grams), set_id(grams), parity_sketch(grams, SKETCH_BITS), copy_keys(grams),
                    _posted(grams, shared.value, percent).tobytes())

        sets = stored(map_texts(docs, {"id": F.col(id_col)}, text_col, describe,
                                "n_shingles long, item long, sketch binary, keys array<long>, posted binary"),
                      "shingle-sets")
        items = stored(sets.where("n_shingles > 0").groupBy("item").agg(
            F.min("id").alias("least_id"), F.first("n_shingles").alias("size"),
            F.first("sketch").alias("sketch")), "items")
        known = _Sets(docs, id_col, text_col, items, radius)
        copies = stored(_groups_of_copies(
            known, sets.select(F.explode("keys").alias("key"), "item").distinct()), "copies")

        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                item, once = np.unique(batch.column(0).to_numpy(), return_index=True)
                group = batch.column(2).to_numpy()[once]
                posted = [np.frombuffer(batch.column(1)[i].as_py(), np.uint64) for i in once.tolist()]
                sizes = [len(keys) for keys in posted]
                yield pack(np.concatenate([*posted, np.empty(0, np.uint64)]), np.repeat(item, sizes),
                           ranges, np.repeat(group, sizes))

        postings = (sets.where("n_shingles > 0").select("item", "posted").join(copies, "item", "left")
                    .select("item", "posted", F.coalesce("component", "item").alias("component"))
                    .mapInArrow(post, PACKED))
        common = shared_keys(postings)
        # Pairs that the bound rules out go before any set is fetched.
        close = known.close(common.where("region is null").select("a", "b").distinct())
        common = stored(close.select(F.lit(None).cast("long").alias("region"), "a", "b")
                        .union(common.where("region is not null")), "close-texts")
        linked = link_items(common, known.distances(known.grams_of(_ends(common))), radius,
                            items.select("item", "size", "sketch"), known=copies)
        named = items.join(linked, "item", "left").withColumn(
            "component", F.coalesce("component", "item"))
        least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
        groups = named.join(least, "component").select("item", "component_id")
        return tables.keep(
            sets.join(groups, "item", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")), "near-duplicates")


def ngram_groups(spark, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the least id stays.

    Rows are told apart by id and text, so an id that repeats with another text
    is a document of its own, and rows that agree in both count as one.
    """
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(marked, "__row").select("__row", "component_id").distinct()
    ids = marked.select("__row", "doc_id").distinct()
    kept = groups.join(ids, "__row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("least")).select(
        F.col("least.__row").alias("__row"))
    return marked.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
