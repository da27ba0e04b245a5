"""Exact top-k search: queries and vectors grouped around the same pivots.

Every query and every vector belongs to its nearest pivot.  Short summaries of
the groups bound all inner products between two groups: they tell which score
every query of a group is sure to reach with its best candidates, and how far
from its pivot a vector must lie to beat that.  Only those vectors are sent to
the query group.  There blocks of queries meet blocks of vectors, so no task
holds a whole group, and the best of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored

NEIGHBOURS = 10
SCALE = 1024
PIVOTS = 128
SAMPLE_ROWS = 4096
# Most queries and vectors that meet in one task; their products take 128 MB.
BLOCK_ROWS = 4096
# Doubles add whole numbers exactly up to here.
EXACT = 2.0 ** 53
# Bounds are widened by this share of the numbers they come from, far above rounding errors.
SLACK = 1e-9
_FILED = "id long, vector array<double>, cell int, distance double, length double"


def whole_vectors(frame: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(scale * x), one row per id."""
    parts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    # floor() of a double gives a long, which cuts off large values; x - x % 1 does not.
    floored = F.transform("vector", lambda x: x - F.pmod(x, F.lit(1.0)))
    return (frame.select(F.col(id_col).cast("long").alias("id"), parts.alias("vector"))
            .where(F.col("id").isNotNull() & F.forall(
                "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .groupBy("id").agg(F.min(floored).alias("vector")))


def _matrix(rows, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, short ones filled up with zeros."""
    out = np.zeros((len(rows), width))
    for number, row in enumerate(rows):
        out[number, :len(row)] = row
    return out


def _filed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Every vector with its nearest pivot, the distance to it and its own length."""
    squares = (pivots ** 2).sum(axis=1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1).to_numpy(zero_copy_only=False), pivots.shape[1])
            cell = np.argmin(squares - 2 * rows @ pivots.T, axis=1) if len(rows) else np.empty(0, int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()),
                 pa.array(np.linalg.norm(rows - pivots[cell], axis=1)),
                 pa.array(np.linalg.norm(rows, axis=1))],
                names=["id", "vector", "cell", "distance", "length"])

    return vectors.mapInArrow(file, _FILED)


@dataclass
class Routes:
    """Which vectors go to which pack of query groups.

    ``pack`` is each query group's pack; ``least[pack, cell]`` is the distance
    from its pivot that a vector of the cell needs, infinite if none can matter.
    """

    pack: np.ndarray
    least: np.ndarray


def sure_scores(pivots: np.ndarray, radius: np.ndarray, nearest: list[np.ndarray],
                wanted: int) -> np.ndarray:
    """For each query group, a score that ``wanted`` vectors reach with every query of it.

    ``radius`` is how far the group's queries lie from its pivot at most, and
    ``nearest[cell]`` holds the least distances of a cell's vectors to theirs.
    """
    products, lengths = pivots @ pivots.T, np.linalg.norm(pivots, axis=1)
    cell = np.repeat(np.arange(len(pivots)), [len(each) for each in nearest])
    distance = np.concatenate([*nearest, []])
    if len(distance) < wanted:
        return np.full(len(pivots), -np.inf)
    # q.x = p.c + (q - p).c + q.(x - c) for pivots p, c; both rests are bounded by lengths.
    least = (products[:, cell] - radius[:, None] * lengths[cell]
             - (lengths + radius)[:, None] * distance)
    return np.partition(least, len(distance) - wanted, axis=1)[:, len(distance) - wanted]


def plan_routes(pivots: np.ndarray, queries: np.ndarray, radius: np.ndarray,
                nearest: list[np.ndarray], wanted: int, block_rows: int) -> Routes:
    """Pack neighbouring query groups up to a block of queries, and bound what each pack needs."""
    products, lengths = pivots @ pivots.T, np.linalg.norm(pivots, axis=1)
    sure = sure_scores(pivots, radius, nearest, wanted)
    reach = (lengths + radius)[:, None]
    rest = sure[:, None] - products - radius[:, None] * lengths
    rest -= SLACK * (np.abs(products) + reach * (lengths + reach))
    need = np.where(rest <= 0, 0.0, np.divide(rest, reach, out=np.full_like(rest, np.inf),
                                              where=reach > 0))
    pack, packs, held = np.full(len(pivots), -1), 0, 0
    waiting = [int(group) for group in np.flatnonzero(queries)]
    at = waiting[0] if waiting else 0
    while waiting:
        # Next to the last group: the nearest pivot that still waits.
        at = min(waiting, key=lambda group: lengths[group] ** 2 - 2 * products[at, group])
        waiting.remove(at)
        if held and held + queries[at] > block_rows:
            packs, held = packs + 1, 0
        pack[at], held = packs, held + queries[at]
    least = np.array([need[pack == number].min(axis=0, initial=np.inf) for number in range(packs + 1)])
    return Routes(pack, least)


def best_in_block(asked: pd.DataFrame, held: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The best vectors of a block for each query of a block, ties to the smaller id."""
    if asked.empty or held.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    width = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
    query, vector = _matrix(asked["vector"], width), _matrix(held["vector"], width)
    ids, asker = held["id"].to_numpy(), asked["id"].to_numpy()
    if np.linalg.norm(query, axis=1).max() * np.linalg.norm(vector, axis=1).max() >= EXACT:
        whole = np.vectorize(int, otypes=[object])
        query, vector = whole(query), whole(vector)
    found = []
    for at in range(0, len(query), 512):
        products = query[at:at + 512] @ vector.T
        # One more than asked, since the query itself may be among them.
        place = max(len(vector) - neighbours - 1, 0)
        row, column = np.nonzero(products >= np.partition(products, place, axis=1)[:, place, None])
        part = pd.DataFrame({"query_id": asker[at + row], "vec_id": ids[column],
                             "score": products[row, column]})
        part = part[part["query_id"] != part["vec_id"]].sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(part.groupby("query_id").head(neighbours))
    out = pd.concat(found)
    return out.assign(score=[min(max(int(score), -2**63), 2**63 - 1) for score in out["score"]])


def _dealt(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def top_products(queries: DataFrame, candidates: DataFrame, id_col: str = "vec_id",
                 vector_col: str = "embedding", neighbours: int = NEIGHBOURS, scale: int = SCALE,
                 pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``neighbours`` candidates with the greatest inner product to each query, exactly.

    Components count as floor(scale * x).  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id, and a query with few
    candidates gets them all.  A candidate with the query's own id is left out.

    Rows without an id, null vectors and vectors with a null or non-finite
    component take no part.  Shorter vectors count as filled up with zeros, so an
    empty one scores 0.  Of several rows with one id the least vector counts.  A
    score beyond 64 bits is ranked exactly and shown as the limit.  No queries or
    no candidates give an empty result, and further columns are not looked at.
    """
    data = stored(whole_vectors(candidates, id_col, vector_col, scale), "whole-vectors")
    asked = stored(whole_vectors(queries, id_col, vector_col, scale), "whole-queries")
    sample = data.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    width = max([0] + [frame.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
                       for frame in (data, asked)])
    distinct = np.unique(_matrix(sample, width), axis=0) if len(sample) else np.zeros((1, width))
    chosen = np.random.default_rng(5).permutation(len(distinct))[:pivots]
    centre = distinct[chosen]

    data, asked = stored(_filed(data, centre), "filed-vectors"), stored(_filed(asked, centre), "filed-queries")
    near = Window.partitionBy("cell").orderBy("distance")
    kept = (data.select("cell", "distance").withColumn("row", F.row_number().over(near))
            .where(F.col("row") <= neighbours + 1).toPandas())
    sizes = {row.cell: row for row in asked.groupBy("cell").agg(
        F.count(F.lit(1)).alias("queries"), F.max("distance").alias("radius")).collect()}
    groups = range(len(centre))
    counts = np.array([sizes[cell].queries if cell in sizes else 0 for cell in groups])
    routes = plan_routes(
        centre, counts, np.array([sizes[cell].radius if cell in sizes else 0.0 for cell in groups]),
        [kept.loc[kept["cell"] == cell, "distance"].to_numpy() for cell in groups],
        neighbours + 1, block_rows)

    # Both tables have a row per pair of pivots at most.
    spark = data.sparkSession
    sent = F.broadcast(spark.createDataFrame(
        [(int(pack), int(cell), float(routes.least[pack, cell])) for pack, cell
         in zip(*np.nonzero(np.isfinite(routes.least)))], "pack int, cell int, least double"))
    needed = data.join(sent, "cell").where("distance >= least")
    held_rows = {row["pack"]: row["count"] for row in needed.groupBy("pack").count().collect()}
    packs = F.broadcast(spark.createDataFrame(
        [(cell, int(pack), -(-int(counts[routes.pack == pack].sum()) // block_rows),
          -(-held_rows.get(int(pack), 1) // block_rows))
         for cell, pack in enumerate(routes.pack) if pack >= 0],
        "cell int, pack int, parts long, blocks long"))
    sizes_of = packs.select("pack", "parts", "blocks").distinct()
    spread = F.xxhash64("id")
    query_blocks = (asked.join(packs, "cell").select(
        "id", "vector", "pack", F.pmod(spread, F.col("parts")).alias("part"),
        _dealt(F.col("blocks")).alias("block")))
    vector_blocks = (needed.join(F.broadcast(sizes_of), "pack").select(
        "id", "vector", "pack", F.pmod(spread, F.col("blocks")).alias("block"),
        _dealt(F.col("parts")).alias("part")))
    key = ["pack", "part", "block"]
    found = (query_blocks.groupBy(*key).cogroup(vector_blocks.groupBy(*key)).applyInPandas(
        lambda left, right: best_in_block(left, right, neighbours),
        "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def top_embeddings(spark, base_dir: str) -> DataFrame:
    """The 10 best matches of every embedding whose id is divisible by 100."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_products(rows.where(F.col("vec_id") % 100 == 0), rows)
