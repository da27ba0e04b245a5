"""Exact search against all pairs in plain whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from opsmeter.llm.exact_search import top_products

SCHEMA = "vec_id long, embedding array<double>, score string, query_id int"


def brute(rows, queries, neighbours, scale=1024):
    """Best candidates of each query; short vectors count as filled up with zeros."""
    def usable(vector):
        return vector is not None and all(x is not None and math.isfinite(x) for x in vector)

    whole = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows if i is not None and usable(v)}
    out = []
    for query in sorted(set(queries) & set(whole)):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], vector)), other)
                        for other, vector in whole.items() if other != query)
        out += [(query, rank, other, -score)
                for rank, (score, other) in enumerate(scores[:neighbours], 1)]
    return out


def found(spark, rows, neighbours=5, **options):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, top_products(frame.where("vec_id % 10 = 0"), frame, neighbours=neighbours,
                                          **options).collect()))


def queries_of(rows):
    return [i for i, *_ in rows if i is not None and i % 10 == 0]


def vectors(kind: str, count: int = 400):
    draw = np.random.default_rng(7)
    if kind == "clusters":
        centres = draw.normal(size=(12, 8)) * 5
        return centres[draw.integers(0, 12, count)] + draw.normal(size=(count, 8)) * 0.05
    return draw.normal(size=(count, 8)).round(1)


@pytest.mark.parametrize("kind", ["clusters", "even"])
@pytest.mark.parametrize("block_rows", [16, 4096])
def test_matches_all_pairs(spark, kind, block_rows):
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors(kind))]
    assert found(spark, rows, pivots=20, block_rows=block_rows) == brute(rows, queries_of(rows), 5)


def test_ties_and_odd_vectors(spark):
    same = [(i, [0.5, -0.25], None, None) for i in range(60)]
    odd = [(100, None, None, None), (110, [1.0, None], None, None), (120, [math.nan, 1.0], None, None),
           (130, [math.inf, 1.0], None, None), (140, [], None, None), (150, [2.0], None, None),
           (160, [0.0, 0.0], None, None), (170, [-1e-9, 3.0, 1.0], None, None), (None, [9.0, 9.0], None, None)]
    rows = same + odd
    assert found(spark, rows, block_rows=8, pivots=3) == brute(rows, queries_of(rows), 5)


def test_numbers_beyond_double_precision(spark):
    rows = [(i, [2.0 ** 17 + i, -2.0 ** 17 + 3 * i], None, None) for i in range(30)]
    assert found(spark, rows) == brute(rows, queries_of(rows), 5)


def test_repeated_rows_count_once_and_few_candidates_all_come(spark):
    rows = [(0, [1.0], None, None)] * 3 + [(1, [2.0], None, None)] * 2
    assert found(spark, rows) == [(0, 1, 1, 1024 * 2048)]
    assert found(spark, rows[:3]) == []
    assert found(spark, []) == []
