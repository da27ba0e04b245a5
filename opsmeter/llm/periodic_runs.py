"""Passages that repeat one phrase over and over, found in every text.

A run is a longest stretch of words in which every word equals the one a fixed
number of places (the period) before it.  Runs are read off an enhanced suffix
array: each group of suffixes that share exactly d first words (an LCP interval)
is asked whether a member's place plus or minus d belongs to it too, which makes
a square, two equal halves of d words that end with the run.  Only the smaller
children of an interval are asked.  Turning a square to the left as far as the
words agree gives its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.words import map_texts, windows, word_bounds, word_hashes

MIN_WORDS = 24
MIN_TURNS = 3


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes in sorted order, and the rank of each place."""
    count, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        second = np.zeros(count, dtype=np.int64)
        second[:-width] = rank[width:] + 1
        key = rank * (count + 1) + second
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if rank[order[-1]] == count - 1:
            return order, rank
        width *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many first words each suffix shares with the one before it in sorted order."""
    count, shared, out = len(words), 0, [0] * len(words)
    for place, at in enumerate(rank):
        if at:
            other = order[at - 1]
            most = count - max(place, other)
            while shared < most and words[place + shared] == words[other + shared]:
                shared += 1
            out[at] = shared
            shared -= shared > 0
        else:
            shared = 0
    return out


def intervals(prefixes: list[int], least: int) -> Iterator[tuple[int, list[int]]]:
    """Each LCP interval of depth ``least`` or more: its depth, and the bounds of its children."""
    waiting: list[tuple[int, list[int]]] = [(0, [0])]
    for at in range(1, len(prefixes) + 1):
        depth = prefixes[at] if at < len(prefixes) else 0
        depth, start = depth if depth >= least else 0, at - 1
        while waiting[-1][0] > depth:
            inner, bounds = waiting.pop()
            yield inner, [*bounds, at]
            start = bounds[0]
        if waiting[-1][0] < depth:
            waiting.append((depth, [start]))
        if depth:
            waiting[-1][1].append(at)


def branching_squares(order: list[int], rank: list[int], prefixes: list[int],
                      least: int) -> set[tuple[int, int]]:
    """Half length and end of every square of halves >= ``least`` that the next word breaks."""
    found, count = set(), len(order)
    for depth, bounds in intervals(prefixes, least):
        first, last = bounds[0], bounds[-1]
        largest = max(range(len(bounds) - 1), key=lambda child: bounds[child + 1] - bounds[child])
        for child in range(len(bounds) - 1):
            if child == largest:
                continue
            low, high = bounds[child], bounds[child + 1]
            for place in order[low:high]:
                for start, other in ((place, place + depth), (place - depth, place - depth)):
                    if 0 <= other < count:
                        at = rank[other]
                        if first <= at < last and not low <= at < high:
                            found.add((depth, start + 2 * depth))
    return found


def turned_left(words: np.ndarray, start: int, period: int) -> int:
    """How far a run with this period reaches back from ``start``."""
    width = 64
    while start:
        low = max(start - width, 0)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, width = low, 2 * width
    return 0


def least_period(half: np.ndarray) -> int:
    """The shortest piece that, repeated, makes up all of ``half``."""
    size = len(half)
    return next(step for step in range(1, size + 1)
                if not size % step and (half[step:] == half[:-step or size]).all())


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS,
              min_turns: int = MIN_TURNS) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of ``min_words`` and ``min_turns`` periods at least."""
    # A run of so many words overlaps itself, one period on, by this much.
    again = windows(words, max(1, -(-min_words * (min_turns - 1) // min_turns)))
    if len(np.unique(again)) == len(again):
        return []
    # Whatever its period, the last square of some such length ends with the run.
    half = min_words // 2
    least = min((half // period * period for period in range(1, half + 1)), default=1)
    order, rank = suffix_array(words)
    order, rank, plain = order.tolist(), rank.tolist(), np.unique(words, return_inverse=True)[1].tolist()
    squares = branching_squares(order, rank, common_prefixes(plain, order, rank), least)
    known: dict[int, list[tuple[int, int]]] = {}
    for size, end in sorted(squares):
        here = known.setdefault(end, [])
        # Several periods of a run seen before make squares too.
        if any(size % period == 0 and start <= end - 2 * size for start, period in here):
            continue
        period = least_period(words[end - size:end])
        here.append((turned_left(words, end - 2 * size, period), period))
    return sorted((start, end - start, period) for end, here in known.items() for start, period in here
                  if end - start >= max(min_words, min_turns * period))


def _runs_of(data: bytes, min_words: int, min_turns: int) -> tuple:
    """Runs of a text, and the text with each run cut down to its first period."""
    runs = find_runs(word_hashes(data), min_words, min_turns)
    if not runs:
        return [], b" ".join(data.split()).decode("utf-8", "replace")
    starts, ends = word_bounds(data)
    kept = np.ones(len(starts), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return ([dict(zip(("start", "length", "period"), run)) for run in runs],
            b" ".join([data[starts[i]:ends[i]] for i in np.flatnonzero(kept)]).decode("utf-8", "replace"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> DataFrame:
    """All runs of every text, and the text without the repetitions.

    Returns ``doc_id``, ``runs`` (``start`` as a word number from 0, ``length``
    and ``period`` in words; ordered by start, then period) and ``collapsed``,
    the words joined by one space, each run cut down to its first period.

    A null or empty text has no runs and gives an empty ``collapsed``.  Null and
    repeated ids are kept, row by row.  Texts may be of any length; a task needs
    a few hundred bytes a word for the one text that it looks at.  An empty
    table gives an empty result, and further columns are not looked at.
    """
    return map_texts(docs, {"doc_id": F.col(id_col)}, text_col,
                     lambda data: _runs_of(data, min_words, min_turns),
                     "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its runs counted, the most regular one, and digests of the results."""
    found = periodic_runs(docs)
    # Compares length / period without rounding: the greater of two fractions has the greater
    # product across.
    first = F.aggregate(
        "runs", F.col("runs")[0], lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumn("best", F.when(F.size("runs") > 0, first)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
