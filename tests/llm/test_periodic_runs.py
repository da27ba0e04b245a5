"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import numpy as np
import pytest

from opsmeter.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute(words, min_words, min_turns):
    """Longest stretches of each period, without those that a shorter period explains."""
    found, count = {}, len(words)
    for period in range(1, count // min_turns + 1):
        start = 0
        while start + period < count:
            end = start + period
            while end < count and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_turns * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_words,min_turns", [(24, 3), (6, 3), (4, 2), (10, 4)])
def test_matches_brute_force(min_words, min_turns):
    draw = np.random.default_rng(min_words)
    for trial in range(250):
        parts = []
        for _ in range(draw.integers(1, 5)):
            piece = draw.integers(0, draw.integers(2, 5), draw.integers(1, 14))
            parts += [np.tile(piece, draw.integers(1, 7)), draw.integers(0, 9, draw.integers(0, 6))]
        words = np.concatenate(parts)
        assert find_runs(words.astype(np.uint64), min_words, min_turns) == brute(
            words.tolist(), min_words, min_turns), words.tolist()


def test_one_word_over_and_over():
    assert find_runs(np.zeros(20_000, dtype=np.uint64)) == [(0, 20_000, 1)]


def test_texts(spark):
    rows = [(1, "a b c " * 10 + "end", "clash", 1), (1, "a b c " * 10 + "end", None, 1), (2, None, None, 1),
            (3, "", None, 1), (4, " few\n words\t", None, 1), (None, "x " * 23 + "y " * 24, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert got == [(1, [(0, 30, 3)], "a b c end")] * 2 + [
        (2, [], ""), (3, [], ""), (4, [], "few words"), (None, [(23, 24, 1)], "x " * 23 + "y")]
    digests = run_digests(docs).collect()
    assert [tuple(r)[1:6] for r in digests] == [(1, 0, 30, 3, 10_000)] * 2 + [(0, None, None, None, None)] * 3 + [
        (1, 23, 24, 1, 24_000)]
    assert all(len(r.runs_sha256) == len(r.collapsed_sha256) == 64 for r in digests)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_most_regular_run_comes_first(spark):
    text = " ".join(["a b c d"] * 8 + ["-"] + ["e f"] * 16 + ["+"] + ["g h"] * 16)
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 33, 32, 2, 16_000)
