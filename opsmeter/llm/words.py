"""Words of a text as 64-bit hashes, computed with whole-array arithmetic.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Two words get the same hash exactly when their
bytes agree, up to the chance of a 64-bit collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20240229)
_CODE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[65:91] = _CODE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)

_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))

# Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step, and their inverses modulo 2^64."""
    steps = np.full((2, count), [[_STEP], [_STEP_BACK]])
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text in order, cut at white space into pieces of bounded size.

    Only a single word longer than ``size`` makes a longer piece.
    """
    start, end = 0, len(data)
    while end - start > size:
        stop = start + size
        block = SPACE[np.frombuffer(data, np.uint8, size, start)]
        cut = np.flatnonzero(block)
        if len(cut):
            stop = start + int(cut[-1]) + 1
        else:
            while stop < end and not SPACE[data[stop]]:
                stop += 1
        yield data[start:stop]
        start = stop
    yield data[start:]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offset of every word."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = SPACE.take(np.frombuffer(data, np.uint8))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _piece_hashes(data: bytes, code: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers, inverses = _powers(max(PIECE_BYTES, 1 << (len(data) - 1).bit_length()))
    # A word's sum is a difference of running sums, shifted back to the word's start.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = code.take(np.frombuffer(data, np.uint8))
    codes *= powers[:len(data)]
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: bytes | None, lower: bool = False) -> np.ndarray:
    """Hash of every word in order; ``lower`` folds A-Z first."""
    if not data:
        return np.empty(0, dtype=np.uint64)
    code = _LOWER_CODE if lower else _CODE
    parts = [_piece_hashes(piece, code) for piece in pieces(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for shift in range(width):
        total = total * _STEP + hashes[shift:shift + count]
    return mix(total)


def bytes_of(column: str) -> Column:
    """The text as UTF-8 bytes; null counts as an empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_texts(frame: DataFrame, keep: dict[str, Column], text_col: str, fn, schema: str) -> DataFrame:
    """Run ``fn(text bytes) -> tuple`` over every row, inside Arrow batches.

    The result holds the ``keep`` columns, then those of ``schema``, which
    names the members of the tuple.  Rows are neither added nor lost.
    """
    kept = frame.select(*[value.alias(name) for name, value in keep.items()],
                        bytes_of(text_col).alias("__text"))
    out = kept.drop("__text").schema
    added = frame.sparkSession.createDataFrame([], schema).schema
    full = type(out)([*out.fields, *added.fields])
    names = [field.name for field in full.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(added)]
        for batch in batches:
            rows = [fn(value.as_py()) for value in batch.column(batch.num_columns - 1)]
            made = [pa.array(list(column), type=kind)
                    for column, kind in zip(zip(*rows), types, strict=True)] if rows else [
                        pa.array([], type=kind) for kind in types]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=names)

    return kept.mapInArrow(run, full)
