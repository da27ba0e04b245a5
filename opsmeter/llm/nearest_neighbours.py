"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits space by planes halfway between two sampled vectors until a
leaf expects about ``LEAF_ROWS`` of all rows.  The trees are fitted on a
bounded sample; every vector is then filed under its leaf in every tree.  A
query walks all trees through one priority queue, always opening the branch
whose planes it misses by least, until it has collected enough leaves.  The
candidates in those leaves are ranked by their exact inner products.

How many leaves are enough depends on the data: a handful where vectors form
clusters, more than half of them where they are spread evenly in all
directions.  So the number is measured: it is the least that finds the wanted
share of true neighbours among the sampled vectors.

Inner products are turned into distances by one more coordinate, which brings
all vectors to the same length.  Equal vectors are indexed once, with the
smallest ids they stand for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored

NEIGHBOURS = 20
RECALL = 0.94
TREES = 8
LEAF_ROWS = 1000
SAMPLE_ROWS = 50_000
# So many queries meet a leaf's vectors at once; their products take 8 KB a query.
LEAF_QUERIES = 4000
TRIAL_QUERIES = 100


@dataclass
class Tree:
    """Planes in heap-free arrays; a negative child is a leaf, -1 - its number."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        at = np.zeros(len(vectors), dtype=np.int64)
        if not len(self.normals):
            return at
        found = np.full(len(vectors), -1, dtype=np.int64)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            nodes = at[open_rows]
            side = (np.einsum("ij,ij->i", vectors[open_rows], self.normals[nodes])
                    > self.offsets[nodes]).astype(int)
            following = self.children[nodes, side]
            found[open_rows[following < 0]] = -1 - following[following < 0]
            at[open_rows] = following
            open_rows = open_rows[following >= 0]
        return found


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int) -> Tree:
    """Split the sample until no leaf holds more than ``leaf_rows`` of it."""
    draw = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        plane = None
        if len(rows) > leaf_rows:
            for _ in range(5):
                first, second = sample[draw.choice(rows, 2, replace=False)]
                normal = first - second
                values = sample[rows] @ normal
                middle = float(np.median(values))
                right = values > middle
                if 0.1 < right.mean() < 0.9:
                    plane = normal, middle, right
                    break
        if plane is None:
            number, leaves = -1 - leaves, leaves + 1
        else:
            number = len(normals)
            length = np.linalg.norm(plane[0])
            normals.append(plane[0] / length)
            offsets.append(plane[1] / length)
            children.append([0, 0])
            waiting += [(rows[~plane[2]], number, 0), (rows[plane[2]], number, 1)]
        if parent >= 0:
            children[parent][side] = number
    return Tree(np.array(normals, np.float32).reshape(len(normals), sample.shape[1]),
                np.array(offsets, np.float32), np.array(children, np.int64).reshape(-1, 2))


def search_forest(forest: list[Tree], query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """The ``wanted`` leaves (tree, leaf) nearest to the query, from one queue for all trees."""
    # Entries: how far the query lies on the wrong side so far, tree, node.
    queue = [(0.0, number, 0 if len(tree.normals) else -1) for number, tree in enumerate(forest)]
    margins = [tree.normals @ query - tree.offsets for tree in forest]
    opened: list[tuple[int, int]] = []
    while queue and len(opened) < wanted:
        missed, number, node = heapq.heappop(queue)
        while node >= 0:
            margin = float(margins[number][node])
            near, far = forest[number].children[node][::-1 if margin > 0 else 1]
            heapq.heappush(queue, (max(missed, abs(margin)), number, int(far)))
            node = int(near)
        opened.append((number, -1 - node))
    return opened


def as_queries(vectors: np.ndarray, length2: float) -> np.ndarray:
    """Queries as points of the indexed space: at its vectors' length, with nothing made up."""
    scale = np.sqrt(length2 / np.maximum((vectors ** 2).sum(axis=1, keepdims=True), 1e-300))
    return np.column_stack((vectors * scale, np.zeros(len(vectors)))).astype(np.float32)


def leaves_for_recall(forest: list[Tree], sample: np.ndarray, neighbours: int,
                      recall: float) -> int:
    """How many leaves a query must open to find this share of its neighbours in the sample."""
    trials = sample[:: max(1, len(sample) // TRIAL_QUERIES)][:TRIAL_QUERIES].copy()
    trials = as_queries(trials[:, :-1], float((sample ** 2).sum(axis=1).max(initial=0)))
    most = min(neighbours + 1, len(sample))
    filed = [tree.leaves(sample) for tree in forest]
    needed = []
    for query in trials:
        nearest_rows = np.argpartition(-(sample @ query), most - 1)[:most]
        order = {leaf: place for place, leaf in enumerate(search_forest(forest, query, 1 << 60), 1)}
        needed.append(np.min([[order[number, int(leaf)] for leaf in leaves[nearest_rows]]
                              for number, leaves in enumerate(filed)], axis=0))
    return int(np.quantile(np.concatenate(needed), recall, method="higher")) if needed else 1


def sure_score(query: np.ndarray, sample: np.ndarray, filed: list[np.ndarray],
               opened: list[tuple[int, int]], wanted: int) -> float:
    """A score that ``wanted`` sampled vectors in the opened leaves reach, so no lesser one matters.

    ``filed`` has the leaf of every sampled vector in each tree.
    """
    met = np.zeros(len(sample), dtype=bool)
    for number, leaves in enumerate(filed):
        met |= np.isin(leaves, [leaf for tree, leaf in opened if tree == number])
    if met.sum() < wanted:
        return -np.inf
    scores = sample[met] @ query.astype(np.float32)
    # The sample is held in single precision.
    slack = 1e-5 * np.linalg.norm(query) * np.linalg.norm(sample[met], axis=1).max()
    return float(np.partition(scores, len(scores) - wanted)[len(scores) - wanted] - slack)


def _valid(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with a usable vector: no null or non-finite part, and not all zero."""
    values = F.col(vector_col).cast("array<double>")
    return frame.select(F.col(id_col).cast("long").alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector with the ``keep`` smallest ids that share it."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"id": batch.column(0).to_numpy(),
                                  "key": [row.tobytes() for row in _matrix(batch.column(1))]})
            least = frame.drop_duplicates().sort_values("id").groupby("key", sort=False).head(keep)
            part = least.groupby("key", sort=False)["id"].agg(list)
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.frombuffer(key) for key in part.index], pa.list_(pa.float64())),
                 pa.array(list(part), pa.list_(pa.int64()))], names=["vector", "ids"])

    # Each batch sends at most ``keep`` ids of a vector, however often it repeats.
    return (rows.mapInArrow(gather, "vector array<double>, ids array<long>").groupBy("vector")
            .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, keep)
                 .alias("ids")))


def in_blocks(opened: DataFrame, held: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Deal the queries of each leaf into blocks of about ``most``, and repeat its vectors for each.

    ``opened`` has the ``leaves`` of every query, ``held`` one row per vector and
    ``leaf``.  Both come back with ``leaf`` and ``block``.
    """
    # Numbered by query: a query opens a leaf once, so the numbers in a leaf are spread evenly.
    asked = opened.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "leaf", F.explode("leaves")).drop("leaves")
    crowded = F.broadcast(stored(
        opened.select(F.explode("leaves").alias("leaf")).groupBy("leaf")
        .agg(F.ceil(F.count(F.lit(1)) / most).alias("blocks")).where("blocks > 1"), "crowded-leaves"))
    blocks = F.coalesce("blocks", F.lit(1))
    return (asked.join(crowded, "leaf", "left")
            .withColumn("block", F.pmod(F.xxhash64("row"), blocks)).drop("row", "blocks"),
            held.join(crowded, "leaf", "left")
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("blocks"))


def nearest(queries: DataFrame, candidates: DataFrame, id_col: str = "vec_id",
            vector_col: str = "embedding", neighbours: int = NEIGHBOURS, trees: int = TREES,
            leaf_rows: int = LEAF_ROWS, recall: float = RECALL,
            sample_rows: int = SAMPLE_ROWS, seed: int = 3) -> DataFrame:
    """The ``neighbours`` candidates with the largest inner product to each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  A candidate with
    the query's own id is left out.  Null, zero and partly null or non-finite
    vectors take no part, nor do null ids.  An id that repeats with another
    vector counts once, with its better score.  All vectors must have one length.
    """
    indexed = stored(_distinct_vectors(_valid(candidates, id_col, vector_col), neighbours + 1)
                     .withColumn("length2", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)),
                     "vectors")
    total, longest = indexed.agg(F.count(F.lit(1)), F.coalesce(F.max("length2"), F.lit(0.0))).first()
    drawn = (indexed.orderBy(F.xxhash64("vector")).limit(sample_rows).select("vector").toArrow()
             ["vector"].combine_chunks())

    def raised(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack((vectors, rest)).astype(np.float32)

    sample = raised(_matrix(drawn)) if total else np.empty((0, 1), np.float32)
    in_leaf = max(2, round(leaf_rows * len(sample) / max(total, 1)))
    forest = [grow_tree(sample, in_leaf, seed + number) for number in range(trees)]
    leaves_opened = leaves_for_recall(forest, sample, neighbours, recall)
    shared = queries.sparkSession.sparkContext.broadcast(forest)
    known = queries.sparkSession.sparkContext.broadcast(
        (sample[:, :-1], [tree.leaves(sample) for tree in forest]))

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = raised(_matrix(batch.column(0)))
            for number, tree in enumerate(shared.value if len(vectors) else []):
                leaf = tree.leaves(vectors) * len(shared.value) + number
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns],
                                                 names=["leaf", "vector", "ids"])

    def file_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = _matrix(batch.column(1))
            opened = [search_forest(shared.value, query, leaves_opened)
                      for query in as_queries(wanted, longest)]
            leaves = [[leaf * len(shared.value) + number for number, leaf in found] for found in opened]
            floor = [sure_score(query, *known.value, found, neighbours + 1)
                     for query, found in zip(wanted, opened)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(floor, pa.float64()), pa.array(leaves, pa.list_(pa.int64()))],
                names=["query_id", "query", "floor", "leaves"])

    def rank_leaf(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if asked.empty or held.empty:
            return empty
        wanted, vectors = np.stack(asked["query"]), np.stack(held["vector"])
        products = wanted @ vectors.T
        # One more than asked, since the query's own vector may be among them.
        most = min(neighbours + 1, len(vectors))
        least = np.partition(products, len(vectors) - most, axis=1)[:, len(vectors) - most, None]
        # All that tie with the last place stay; products of one score may differ by rounding.
        least = np.maximum(least - 1e-12 * np.abs(products).max(), asked["floor"].to_numpy()[:, None])
        row, column = np.nonzero(products >= least)
        if not len(row):
            return empty
        # Summed alike for every pair, so that equal vectors get equal scores.
        score = (wanted[row] * vectors[column]).sum(axis=1)
        ids = held["ids"].to_numpy()[column]
        counts = [len(each) for each in ids]
        return pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy()[row], counts),
                             "vec_id": np.concatenate(ids), "score": np.repeat(score, counts)})

    opened = stored(_valid(queries, id_col, vector_col).mapInArrow(
        file_queries, "query_id long, query array<double>, floor double, leaves array<long>"), "opened-leaves")
    held = indexed.select("vector", "ids").mapInArrow(
        file_rows, "leaf long, vector array<double>, ids array<long>")
    asked, held = in_blocks(opened, held, LEAF_QUERIES)
    found = (asked.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block"))
             .applyInPandas(rank_leaf, "query_id long, vec_id long, score double")
             .where(F.col("query_id") != F.col("vec_id"))
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(rows.where(F.col("vec_id") % 20 == 0), rows)
