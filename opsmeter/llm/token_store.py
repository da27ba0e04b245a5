"""Token ids on disk as wavelet matrices: one compressed, searchable file per shard.

A shard's ids are split into bit planes, from the highest bit down.  Under
each plane the ids are stably parted into those with a 0 and those with a 1,
so one number per plane (how many zeros it has) and the count of ones before a
position are enough to follow any token through all planes.  That answers
three questions without unpacking the ids: which token stands at a position,
how often a token occurs in a range, and where its k-th occurrence is.

File layout (little-endian): ``WAVELET1``, the length of the header, the header
as JSON, then independently compressed blocks: the documents' ids and lengths,
and every plane in blocks of ``BLOCK_BITS`` bits.  The header lists each
block's place and the number of ones before it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored
from opsmeter.llm.words import bytes_of
from opsmeter.session import shared_dir

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 18
# An unpacked block keeps the number of ones before every so many bits.
COUNTED_BITS = 512
# A shard is closed once it holds this many ids; a document is never cut.
SHARD_TOKENS = 4_000_000
# Words that each worker process remembers, and the longest one worth remembering.
CACHED_WORDS = 900_000
CACHED_BYTES = 64
ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Letters, then perhaps ASCII signs.
PLAIN_WORD = re.compile(rf"([a-z{ACCENTED}]+)([!-/:-@\[-`{{-~]*)")
_CODEC = "zstd"


class WordEncoder(dict):
    """Encodes texts with a tokenizer file whose tokens never span white space.

    As a dictionary it holds the packed ids of every word met so far, under the
    word's bytes; looking up a new word encodes it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        # How the vocabulary spells the bytes of accented letters, in lower case.
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(letter): spelled(letter.lower())[0][0] for letter in ACCENTED}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = PLAIN_WORD.fullmatch(text)
        if not plain:
            packed = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif signs := plain[2]:
            # Signs stand apart from the letters before them.
            packed = self[plain[1].encode()] + self[signs.encode()]
        else:
            # Only the merges are left to do: such letters are normal already and make one piece.
            letters = text if text.isascii() else text.translate(self.spelling)
            packed = array("I", [token.id for token in self.merge(letters)]).tobytes()
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, data: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        # The vocabulary drops case.  A to Z may do so first, unless the text holds one of the
        # marks read as one token, or accents of their own (U+0300 to U+037F) that join a letter.
        if not (b"<|" in data or b"\xcc" in data or b"\xcd" in data):
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, built once per process."""
    return WordEncoder(path)


def pack_shard(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The file of one shard: its documents in order and their ids end to end."""
    levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    header: dict = {"tokens": len(ids), "documents": len(doc_ids), "planes": []}
    body: list[bytes] = []
    at = 0

    def add(raw: bytes) -> list[int]:
        nonlocal at
        packed = pa.compress(raw, codec=_CODEC, asbytes=True)
        body.append(packed)
        at += len(packed)
        return [at - len(packed), len(packed), len(raw)]

    known = np.array([value is not None for value in doc_ids], dtype=bool)
    header["ids"] = add(np.array([value or 0 for value in doc_ids], "<i8").tobytes())
    header["known"] = add(known.tobytes())
    header["lengths"] = add(np.array(lengths, "<i8").tobytes())
    current = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    for level in range(levels - 1, -1, -1):
        blocks, ones = [], 0
        without, having = [current[:0]], []
        for first in range(0, len(current), BLOCK_BITS):
            block = current[first:first + BLOCK_BITS]
            bits = (block & current.dtype.type(1 << level)) != 0
            blocks.append([*add(np.packbits(bits).tobytes()), ones])
            # compress() is several times faster on mixed bits than a boolean index.
            without.append(block.compress(~bits))
            having.append(block.compress(bits))
            ones += len(having[-1])
        header["planes"].append({"level": level, "zeros": len(current) - ones, "blocks": blocks})
        current = np.concatenate(without + having)
    head = json.dumps(header, separators=(",", ":")).encode()
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *body])


class WaveletShard:
    """Reads one shard file; blocks are unpacked only when a question needs them."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet shard file")
        size = int.from_bytes(data[8:16], "little")
        self.header = json.loads(data[16:16 + size])
        self.body = memoryview(data)[16 + size:]
        self.planes = self.header["planes"]
        self.tokens = self.header["tokens"]
        known = np.frombuffer(self._raw(self.header["known"]), bool)
        self.doc_ids = [int(value) if has else None for value, has in zip(
            np.frombuffer(self._raw(self.header["ids"]), "<i8"), known, strict=True)]
        self.lengths = np.frombuffer(self._raw(self.header["lengths"]), "<i8")
        self._unpacked: dict[tuple[int, int], np.ndarray] = {}
        self._ones: dict[tuple[int, int], np.ndarray] = {}

    def _raw(self, place: list[int]) -> bytes:
        start, length, size = place[:3]
        return pa.decompress(self.body[start:start + length], size, codec=_CODEC, asbytes=True)

    def _block(self, plane: int, block: int) -> np.ndarray:
        key = plane, block
        if key not in self._unpacked:
            count = min(BLOCK_BITS, self.tokens - block * BLOCK_BITS)
            self._unpacked[key] = np.unpackbits(np.frombuffer(
                self._raw(self.planes[plane]["blocks"][block]), np.uint8), count=count)
        return self._unpacked[key]

    def _ones_before(self, plane: int, position: int) -> int:
        block, within = divmod(position, BLOCK_BITS)
        blocks = self.planes[plane]["blocks"]
        if block == len(blocks):
            return self.tokens - self.planes[plane]["zeros"]
        bits, key = self._block(plane, block), (plane, block)
        if key not in self._ones:
            steps = np.add.reduceat(bits, np.arange(0, len(bits), COUNTED_BITS), dtype=np.int64)
            self._ones[key] = np.concatenate(([0], np.cumsum(steps)))
        step = within // COUNTED_BITS
        return blocks[block][3] + int(self._ones[key][step]) + int(bits[step * COUNTED_BITS:within].sum())

    def token_at(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.tokens:
            raise IndexError(position)
        token = 0
        for number, plane in enumerate(self.planes):
            ones = self._ones_before(number, position)
            if self._block(number, position // BLOCK_BITS)[position % BLOCK_BITS]:
                token |= 1 << plane["level"]
                position = plane["zeros"] + ones
            else:
                position -= ones
        return token

    def _range_of(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in [start, end) lie below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for number, plane in enumerate(self.planes):
            before, through = self._ones_before(number, start), self._ones_before(number, end)
            if token >> plane["level"] & 1:
                start, end = plane["zeros"] + before, plane["zeros"] + through
            else:
                start, end = start - before, end - through
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the token occurs at positions start <= p < end."""
        first, last = self._range_of(token, start, self.tokens if end is None else end)
        return last - first

    def find(self, token: int, occurrence: int) -> int:
        """Position of the token's occurrence with this number, counted from 0."""
        first, last = self._range_of(token, 0, self.tokens)
        if not 0 <= occurrence < last - first:
            raise IndexError(occurrence)
        position = first + occurrence
        for number in range(len(self.planes) - 1, -1, -1):
            plane = self.planes[number]
            wanted = token >> plane["level"] & 1
            rank = position - plane["zeros"] if wanted else position
            position = self._select(number, wanted, rank)
        return position

    def _select(self, plane: int, bit: int, rank: int) -> int:
        blocks = self.planes[plane]["blocks"]
        before = [entry[3] if bit else number * BLOCK_BITS - entry[3]
                  for number, entry in enumerate(blocks)]
        block = int(np.searchsorted(before, rank, side="right")) - 1
        return block * BLOCK_BITS + int(
            np.flatnonzero(self._block(plane, block) == bit)[rank - before[block]])

    def all_tokens(self) -> np.ndarray:
        """Every id in order: the planes are undone from the lowest bit up."""
        current = np.zeros(self.tokens, dtype="<u4")
        for number in range(len(self.planes) - 1, -1, -1):
            plane = self.planes[number]
            bits = np.concatenate([self._block(number, block) for block in range(
                len(plane["blocks"]))]).astype(bool) if self.tokens else np.empty(0, bool)
            restored = np.empty_like(current)
            restored[~bits] = current[:plane["zeros"]]
            restored[bits] = current[plane["zeros"]:] | np.uint32(1 << plane["level"])
            current = restored
            self._unpacked.clear()
        return current


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names with a URI or a plain path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if "://" in uri
            else (fs.LocalFileSystem(), uri))


def write_shards(docs: DataFrame, target: str, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all texts and write them to shard files in ascending id order.

    Returns one row per file: ``path``, ``documents``, ``tokens`` and ``start``,
    the number of ids in all files before it.  A null text counts as empty and
    holds the end id alone; null ids come first; rows that repeat an id are
    kept side by side.  ``target`` must be a folder that all executors reach.
    A task that runs twice writes files of other names, and the returned table
    lists only those of the attempt that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, folder) = load_encoder(vocabulary_path), _open(target)
        store.create_dir(folder, recursive=True)
        partition, end = TaskContext.get().partitionId(), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        doc_ids: list = []
        lengths: list[int] = []
        parts: list[bytes] = []
        shard = held = 0

        def close() -> pa.RecordBatch:
            name = f"{folder}/shard-{partition:06d}-{shard:06d}-{uuid.uuid4().hex}.wavelet"
            with store.open_output_stream(name) as out:
                out.write(pack_shard(doc_ids, lengths, np.frombuffer(b"".join(parts), "<u4")))
            row = {"partition": partition, "shard": shard, "path": name,
                   "documents": len(doc_ids), "tokens": held}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("partition", pa.int32()), ("shard", pa.int32()), ("path", pa.string()),
                ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(packed) // 4)
                parts.append(packed)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield close()
                    doc_ids, lengths, parts, held, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield close()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), bytes_of(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    files = stored(ordered.mapInArrow(
        write, "partition int, shard int, path string, documents long, tokens long"), "shards")
    # One short row per file, so one task may add them up.
    before = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens",
                        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame, target: str) -> DataFrame:
    """The documents of the shard files: id, ``start``, ``n_tokens`` and packed ``token_ids``."""
    return _read(files, target, "token_ids", "binary", lambda packed: packed)


def _read(files: DataFrame, target: str, name: str, kind: str, fn) -> DataFrame:
    types = {"binary": pa.binary(), "long": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open(target)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(row["path"]) as file:
                    shard = WaveletShard(file.read())
                data, ends = memoryview(shard.all_tokens().tobytes()), np.cumsum(shard.lengths)
                starts = ends - shard.lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.doc_ids, pa.int64()), pa.array(starts + row["start"]),
                    pa.array(shard.lengths),
                    pa.array([fn(bytes(data[4 * a:4 * b])) for a, b in zip(starts, ends)],
                             types[kind])], names=["doc_id", "start", "n_tokens", name])

    # A stated number of partitions; left to Spark, these short rows would share one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(
        read, f"doc_id long, start long, n_tokens long, {name} {kind}")


def token_store(spark, base_dir: str) -> DataFrame:
    """Write every document's ids to shard files and report each document as read back."""
    target = shared_dir(spark, "token-store")
    files = write_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), target,
                         os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return _read(files, target, "ids_crc32", "long", zlib.crc32)
