"""Fuzzy removal of lines that repeat across a corpus.

Lines are normalised: letters in lower case, every digit a 0, other ASCII signs
dropped.  Equal ones are merged.  To find near copies, each distinct line gets
MinHashes of its words: two lines agree in one as often as their sets of words
overlap.  A line is posted under ``BANDS`` keys, each made of ``ROWS``
MinHashes of its own, and lines that share a key are compared.  Pairs whose lengths
alone rule them out are dropped; of all others the edit similarity decides, and
a pair counts as copies if it reaches ``SIMILARITY``.  Of each connected group of
lines only the first occurrence in the corpus stays.

The edit distance d of two lines of m and n words is scaled to
2d / (m + n + d), which keeps the triangle inequality.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsmeter.llm.linking import (
    PACKED,
    ROUNDING,
    key_ranges,
    link_items,
    pack,
    shared_keys,
)
from opsmeter.llm.shared import scratch, stored
from opsmeter.llm.words import bytes_of, mix, word_bounds, word_hashes

SIMILARITY = 0.8
BANDS = 16
ROWS = 6
# Numbers of 64 bits in the map of lines that are compared; 8 MB in each task.
MARKS = 1 << 20
# Short texts are split together, about so many bytes at a time.
HASHED_BYTES = 1 << 17
# Lines are hashed so many at a time, which keeps their words in the processor's cache.
HASHED_LINES = 500
# The low byte of a posted key tells the line's length, in so many steps for each doubling.
LENGTH_STEPS = 16
LENGTH_BITS = np.uint64(8)
_PLAIN = bytes(
    48 if 48 <= b < 58 else b | 32 if 65 <= b < 91 else
    b if b >= 128 or 97 <= b < 123 or b == 10 else 32 for b in range(256))
# One random order of the words for each MinHash.
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, (BANDS, ROWS), np.uint32) * np.uint32(2) + np.uint32(1)


def line_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line with a word: its number, and where its words start; then all word hashes."""
    plain = data.translate(_PLAIN)
    hashes = word_hashes(plain)
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64), hashes
    breaks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 10)
    numbers = np.searchsorted(breaks, word_bounds(plain)[0])
    first = np.flatnonzero(np.append(True, np.diff(numbers) != 0))
    return numbers[first], first, hashes


def split_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``line_words`` of many texts, short ones together: text and line numbers, word starts, hashes."""
    start = 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) < HASHED_BYTES:
            size += len(texts[end]) + 1
            end += 1
        numbers, first, hashes = line_words(b"\n".join(texts[start:end]))
        if len(first):
            before = np.cumsum([0, *(text.count(b"\n") + 1 for text in texts[start:end])])
            at = np.searchsorted(before, numbers, "right") - 1
            yield at + start, numbers - before[at], first, hashes
        start = end


def line_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per line; lines of the same words in the same order get the same."""
    sizes = np.diff(np.append(first, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(first, sizes)
    return mix(np.add.reduceat(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))),
                               first)).view(np.int64)


def posted_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The keys each line is posted under, one row for each band; the low byte is its length."""
    sizes = np.diff(np.append(first, len(hashes)))
    words = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(first), axis=1)
    for start in range(0, len(first), HASHED_LINES):
        lines = first[start:start + HASHED_LINES]
        part = words[lines[0]:lines[-1] + sizes[start + len(lines) - 1]]
        for band, factors in zip(keys[:, start:start + HASHED_LINES], _FACTORS):
            for factor in factors:
                band[:] = mix(band + np.minimum.reduceat(part * factor, lines - lines[0]))
    lengths = np.minimum(LENGTH_STEPS * np.log2(sizes), 255).astype(np.uint64)
    return keys >> LENGTH_BITS << LENGTH_BITS | lengths


def without_length(posted: np.ndarray) -> np.ndarray:
    """The part of posted keys that decides which lines meet."""
    return posted >> LENGTH_BITS


def lengths_allow(one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines posted under these keys can be similar: the shorter has that share of the words."""
    lengths = [(posted & np.uint64(255)).astype(np.int64) for posted in (one, other)]
    return np.abs(lengths[0] - lengths[1]) <= 1 - LENGTH_STEPS * np.log2(max(similarity, 1e-9))


def edit_distance(one: np.ndarray, other: np.ndarray) -> int:
    """Fewest words to insert, delete or replace to turn one line into the other."""
    same = min(len(one), len(other))
    differs = np.flatnonzero(one[:same] != other[:same])
    start = int(differs[0]) if len(differs) else same
    one, other = one[start:][::-1], other[start:][::-1]
    same = min(len(one), len(other))
    differs = np.flatnonzero(one[:same] != other[:same])
    start = int(differs[0]) if len(differs) else same
    one, other = sorted((one[start:], other[start:]), key=len)
    if not len(one):
        return len(other)
    # A column of the table as two bit sets (Myers): where it rises by one, and where it falls.
    places: dict[int, int] = {}
    for at, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    full, last = (1 << len(one)) - 1, 1 << (len(one) - 1)
    rises, falls, distance = full, 0, len(one)
    for word in other.tolist():
        equal = places.get(word, 0)
        across = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(across | rises)), rises & across
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & full, (down << 1) & full
        equal |= falls
        rises, falls = down | (full & ~(equal | up)), up & equal
    return distance


def line_distance(one: np.ndarray, other: np.ndarray, enough: float) -> float:
    """Scaled edit distance; if the words alone show it to pass ``enough``, their lower bound."""
    both = Counter(one.tolist()) & Counter(other.tolist())
    edits = max(len(one), len(other)) - both.total()
    if 2 * edits <= enough * (len(one) + len(other) + edits):
        edits = edit_distance(one, other)
    return 2 * edits / (len(one) + len(other) + edits)


def linked_lines(block: pd.DataFrame, radius: float) -> pd.DataFrame:
    """Links that join the groups of lines in a block, one fewer than the groups they join.

    ``content`` has the words of each line and ``component`` its group so far.  Lines of
    two parts of a region only meet those of the other part.
    """
    item, group, part = (block[name].to_numpy(copy=True) for name in ("item", "component", "part"))
    words = [np.frombuffer(content, np.uint64) for content in block["content"]]
    sizes = np.array([len(each) for each in words])
    ends = np.cumsum(sizes)
    _, codes = np.unique(np.concatenate(words), return_inverse=True)
    same_part = block["first"].iat[0] == block["second"].iat[0]
    names, counts = np.unique(group, return_counts=True)
    present, links = np.zeros(len(codes), dtype=bool), []
    # Members of the largest group need not meet each other.
    for at in np.flatnonzero(group != names[np.argmax(counts)]).tolist():
        own = codes[ends[at] - sizes[at]:ends[at]]
        present[own] = True
        common = np.add.reduceat(present.take(codes), ends - sizes, dtype=np.int64)
        present[own] = False
        # Words that are not in the other line must be edited.
        edits = np.maximum(sizes, sizes[at]) - np.minimum(common, sizes[at])
        near = (2 * edits <= radius * (sizes + sizes[at] + edits)) & (same_part | (part != part[at]))
        rows = np.flatnonzero(near & (group != group[at]))
        for row in rows[np.argsort(edits[rows], kind="stable")].tolist():
            if group[row] != group[at] and line_distance(words[at], words[row], radius) <= radius:
                group[group == group[row]] = group[at]
                links.append((item[at], item[row]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with a word: ``id``, ``row``, ``line`` and ``item``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col("__row").alias("row"), bytes_of(text_col))
    out = StructType(texts.schema.fields[:2]).add("line", "integer").add("item", "long")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(at, numbers, line_ids(hashes, first))
                     for at, numbers, first, hashes in split_texts(batch.column(2).to_pylist())]
            if parts:
                at, numbers, items = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                     pa.array(numbers, pa.int32()), pa.array(items)], names=out.names)

    return texts.mapInArrow(split, out)


def _words_of(docs: DataFrame, text_col: str, asked: DataFrame) -> DataFrame:
    """The words (``content``) of the asked ``item``s, stored.

    A bit map of what is asked keeps most other lines from travelling; the join drops the rest.
    """
    marks = asked.groupBy(F.expr(f"shiftright(item, 6) & {MARKS - 1}").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(item & 63 as int)))").alias("bits")).toArrow()
    marked = np.zeros(MARKS, np.int64)
    marked[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, bytes] = {}
            for _, _, first, hashes in split_texts(batch.column(0).to_pylist()):
                items, ends = line_ids(hashes, first), np.append(first[1:], len(hashes))
                wanted = np.flatnonzero(shared.value[items >> 6 & MARKS - 1] >> (items & 63) & 1)
                for item, start, end in zip(*(each[wanted].tolist() for each in (items, first, ends))):
                    if item not in found:
                        found[item] = hashes[start:end].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())],
                names=["item", "content"])

    found = docs.select(bytes_of(text_col)).mapInArrow(fetch, "item long, content binary")
    return stored(found.join(asked, "item").dropDuplicates(["item"]), "compared-lines")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """The input rows without repeated lines, and how many each lost (``removed_lines``).

    The first occurrence, by id and then line, stays.  Lines without a letter or
    digit stay, as do null and empty texts.  Rows that agree in id and text
    count as one and keep the same lines; a null id comes first.  Texts may be of
    any length, and an empty table stays empty.  Further columns stay as they are,
    but for one named ``removed_lines``, which is replaced.
    """
    marked = docs.withColumn("__row", F.xxhash64(id_col, text_col))
    with scratch(docs.sparkSession) as tables:
        lines = stored(_lines(marked, id_col, text_col), "lines")
        ranges = key_ranges(docs)

        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [(line_ids(hashes, first), posted_keys(hashes, first))
                         for _, _, first, hashes in split_texts(batch.column(0).to_pylist())]
                if parts:
                    items, once = np.unique(np.concatenate([part[0] for part in parts]), return_index=True)
                    keys = np.concatenate([part[1] for part in parts], axis=1)[:, once]
                    yield pack(keys.ravel(), np.tile(items, BANDS), ranges)

        common = shared_keys(docs.select(bytes_of(text_col)).mapInArrow(post, PACKED), without_length,
                             lambda one, other: lengths_allow(one, other, similarity))
        # Small tables are stored before a join, so that Spark knows their size and
        # leaves the large side where it is.
        asked = stored(common.select(F.explode(F.array_compact(F.array("a", "b"))).alias("item"))
                       .distinct(), "asked-lines")
        words, radius = _words_of(docs, text_col, asked), 1 - similarity + ROUNDING

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = [[np.frombuffer(value.as_py(), np.uint64) for value in batch.column(i)] for i in (2, 3)]
                found = [line_distance(one, other, radius) for one, other in zip(*sides)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                    names=["a", "b", "distance"])

        def distances(pairs: DataFrame) -> DataFrame:
            return (pairs.join(words.toDF("a", "one"), "a").join(words.toDF("b", "other"), "b")
                    .select("a", "b", "one", "other")
                    .mapInArrow(measure, "a long, b long, distance double"))

        def link(block: pd.DataFrame) -> pd.DataFrame:
            return linked_lines(block, radius)

        linked = link_items(common, distances, 1 - similarity, words, link=link)
        repeats = lines.groupBy("item").count().where("count > 1").select("item")
        groups = stored(repeats.join(linked, "item", "full")
                        .select("item", F.coalesce("component", "item").alias("group")), "line-groups")
        repeated = stored(lines.join(groups, "item").select("group", "id", "row", "line"),
                          "repeated-lines")
        kept = repeated.groupBy("group").agg(F.min(F.struct("id", "row", "line")).alias("kept"))
        removed = tables.keep(
            repeated.join(kept, "group")
            .where((F.col("row") != F.col("kept.row")) | (F.col("line") != F.col("kept.line")))
            .groupBy(F.col("row").alias("__removed_row"))
            .agg(F.collect_set("line").alias("__removed")), "removed-lines")
    # A column of its own: inside the lambda, the text would be split again for every line.
    parts = F.when(F.col("__removed").isNotNull(), F.split(text_col, "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("__parts") - 1), "__removed")
    shorter = F.array_join(F.transform(stay, lambda at: F.get("__parts", at)), "\n")
    return (marked.join(removed, F.col("__row") == F.col("__removed_row"), "left")
            .withColumn("removed_lines", F.coalesce(F.size("__removed"), F.lit(0)))
            .withColumn("__parts", parts)
            .withColumn(text_col, F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(shorter))
            .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines"))


def line_dedup(spark, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return dedup_lines(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "text", "removed_lines")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; a text of repeated lines alone goes altogether."""
    shorter = dedup_lines(docs)
    # Line breaks and blanks alone are nothing left.
    return shorter.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(
        "removed_lines")
