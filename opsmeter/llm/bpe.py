"""Byte-pair encoding and decoding of whole texts, exactly as a tokenizer file states it.

A text is cut into short words by the vocabulary's split pattern.  Each word
is merged on a contiguous rank array: the word's part boundaries lie in one
list and the merge rank of every adjacent pair in another.  The encoder scans
for the lowest rank, deletes that boundary and refreshes the two neighbouring
ranks, until no pair can merge.  Words over ``LONG_WORD`` bytes (a long line
of dashes, say) take the same merges from a heap, so that their time does not
grow with the square of their length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.words import map_texts

VOCABULARY = "byte_bpe_50k.json"
LONG_WORD = 200
# Words remembered per worker process, and the longest one worth remembering.
CACHED_WORDS = 400_000
CACHED_BYTES = 64

# The byte-level split pattern: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE_BEFORE_SPACE = regex.compile(r"\s ")
_NONE = 1 << 60  # the rank of a pair that never merges


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in shown}
    hidden = [byte for byte in range(256) if byte not in shown]
    letters.update({chr(256 + i): byte for i, byte in enumerate(hidden)})
    return letters


class BytePairCodec:
    """Encodes and decodes with one byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        vocabulary, letters = stated["model"]["vocab"], _byte_letters()
        added = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(letters[letter] for letter in token)
        for token, number in added.items():
            self.pieces[number] = token.encode()
        self.single = [0] * 256
        for letter, byte in letters.items():
            self.single[byte] = vocabulary[letter]
        # Merge rank of a pair, under left id * 2^32 + right id, and the id it merges into.
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(stated["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.added = {token: array("I", [number]).tobytes() for token, number in added.items()}
        self.marks = regex.compile("(" + "|".join(
            regex.escape(token) for token in sorted(added, key=len, reverse=True)) + ")") if added else None
        self.cache: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        rank_of, merged = self.ranks.get, self.merged
        parts = [self.single[byte] for byte in word]
        ranks = [rank_of(left << 32 | right, _NONE) for left, right in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NONE:
            at = ranks.index(lowest)
            parts[at] = part = merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << 32 | part, _NONE)
            if at < len(ranks):
                ranks[at] = rank_of(part << 32 | parts[at + 1], _NONE)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        rank_of = self.ranks.get
        parts = [self.single[byte] for byte in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                left, right = parts[at], parts[after[at]]
                rank = rank_of(left << 32 | right, _NONE)
                if rank < _NONE:
                    heapq.heappush(heap, (rank, at, left, right))

        for at in range(len(parts)):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            following = after[at]
            if parts[at] != left or following >= len(parts) or parts[following] != right:
                continue  # one of the two has merged with another neighbour
            parts[at], parts[following] = self.merged[rank], -1
            after[at] = after[following]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [part for part in parts if part >= 0]

    def _remember(self, chunk: str, packed: bytes) -> bytes:
        if len(chunk) <= CACHED_BYTES:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[chunk] = packed
        return packed

    def _word(self, word: str) -> bytes:
        return self._remember(word, array("I", self.merge(word.encode())).tobytes())

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a chunk that starts and ends at a word boundary."""
        known, words = self.cache.get, SPLIT.findall(chunk)
        if len(words) == 1:
            return self._word(chunk)
        return self._remember(chunk, b"".join([known(word) or self._word(word) for word in words]))

    def _ordinary(self, text: str) -> bytes:
        # A word can begin at a space only if no white space stands before it,
        # so a text without such doubled white space is cut at every space.
        if _SPACE_BEFORE_SPACE.search(text):
            chunks = SPLIT.findall(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *[" " + word for word in rest]]
        known, slow = self.cache.get, self._chunk
        return b"".join([known(chunk) or slow(chunk) for chunk in chunks])

    def encode(self, text: str) -> bytes:
        """Token ids of the text as little-endian unsigned 32-bit integers."""
        if not self.marks or not any(mark in text for mark in self.added):
            return self._ordinary(text)
        return b"".join(self.added.get(part) or self._ordinary(part)
                        for part in self.marks.split(text))

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; broken UTF-8 becomes replacement signs."""
        numbers = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, built once per process."""
    return BytePairCodec(path)


def encode_and_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the id, ``n_tokens``, ``token_ids`` (packed
    little-endian unsigned 32-bit integers) and ``decoded`` (the text).  A null
    text counts as empty and gives no ids; repeated rows and null ids are
    kept; other columns are not returned.  ``vocabulary_path`` must name the
    same file on every executor.
    """
    def both(data: bytes):
        codec = load_codec(vocabulary_path)
        packed = codec.encode(data.decode("utf-8", "replace"))
        return len(packed) // 4, packed, codec.decode(packed)

    return map_texts(docs, {id_col: F.col(id_col)}, text_col, both,
                     "n_tokens long, token_ids binary, decoded string")


def digest_round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of its decoded text."""
    def digests(data: bytes):
        codec = load_codec(vocabulary_path)
        packed = codec.encode(data.decode("utf-8", "replace"))
        return (len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                hashlib.sha256(codec.decode(packed).encode()).hexdigest())

    return map_texts(docs, {"doc_id": F.col("doc_id")}, "text", digests,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark, base_dir: str) -> DataFrame:
    """Encode and decode every document; fingerprints of both directions."""
    return digest_round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
