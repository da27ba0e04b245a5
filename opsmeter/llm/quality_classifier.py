"""A byte-level convolutional network that scores the quality of whole texts.

Every byte becomes a short vector.  Learned filters look at chunks of
``CHUNK`` bytes that start every ``STRIDE`` bytes, so neighbouring chunks
overlap by half and together cover the document from its first byte to its
last.  Each filter keeps its strongest response over all chunks, and the
maxima are combined into one probability.

The network is small enough to train on the driver from a bounded sample of
labelled texts; scoring runs in every task.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.words import map_texts

STRIDE = 8
CHUNK = 2 * STRIDE
FILTERS = 32
# Bounds on the labelled sample: rows, and bytes of a text that may be in it.
TRAINING_ROWS = 3000
TRAINING_BYTES = 50_000
EPOCHS = 14
LEAST_STEPS = 800  # a small sample is passed over more often
BLOCK_BYTES = 1 << 19  # scored at once; longer texts pass in overlapping blocks
KEEP_SCORE = 0.3
HELD_OUT_PARTS = 5


def _byte_vectors() -> np.ndarray:
    """What the filters see of a byte: its kind, and three numbers that tell bytes apart."""
    byte = np.arange(256)
    letter = (byte | 32 >= 97) & (byte | 32 <= 122)
    upper = letter & (byte < 97)
    digit = (byte >= 48) & (byte <= 57)
    blank = np.isin(byte, [9, 10, 11, 12, 13, 32])
    stop = np.isin(byte, list(b".,;:!?'\"()-"))
    kinds = [letter | (byte >= 128), upper, digit, blank,
             (byte < 128) & ~(letter | digit | blank | stop)]
    return np.stack([*kinds, np.sin(byte), np.sin(2.3 * byte), np.sin(5.1 * byte)], axis=1).astype(
        np.float32)


VECTORS = _byte_vectors()
WIDTH = VECTORS.shape[1]


def _halves(data: bytes) -> np.ndarray:
    """One row per ``STRIDE`` bytes; a chunk is a row and the next."""
    rows = max(1, -(-len(data) // STRIDE)) + 1
    return VECTORS[np.frombuffer(data.ljust(rows * STRIDE, b"\0"), np.uint8)].reshape(
        rows, STRIDE * WIDTH)


@dataclass
class ByteNetwork:
    """The filters (two half chunks and a bias) and the weights of their maxima."""

    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    constant: float = 0.0

    @classmethod
    def fresh(cls, seed: int = 5) -> ByteNetwork:
        """Small random filters."""
        draw = np.random.default_rng(seed)
        size = STRIDE * WIDTH
        return cls(*(draw.normal(0, size ** -0.5, (size, FILTERS)).astype(np.float32)
                     for _ in range(2)),
                   np.zeros(FILTERS, np.float32), draw.normal(0, 0.3, FILTERS).astype(np.float32))

    def responses(self, halves: np.ndarray) -> np.ndarray:
        """Every filter's response to every chunk."""
        return halves[:-1] @ self.first + halves[1:] @ self.second

    def score(self, data: bytes) -> float:
        """Probability that the whole text is good."""
        strongest = np.full(FILTERS, -np.inf, np.float32)
        for start in range(0, max(1, len(data)), BLOCK_BYTES):
            # The block reaches one half chunk into the next, which closes its last chunk.
            halves = _halves(data[start:start + BLOCK_BYTES + STRIDE])
            strongest = np.maximum(strongest, self.responses(halves).max(axis=0))
        pooled = np.tanh(strongest + self.bias)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.constant, -30, 30))))


def train(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 5,
          batch: int = 32, rate: float = 0.004) -> ByteNetwork:
    """Fit the network by gradient descent on the log loss, both labels weighing the same.

    With no texts, or with one label only, the network answers with that
    label's share and ignores the text.
    """
    network, wanted = ByteNetwork.fresh(seed), np.array(labels, np.float32)
    share = float(wanted.mean()) if len(wanted) else 0.5
    if share in (0.0, 1.0) or not len(wanted):
        network.weights[:] = 0
        network.constant = float(np.log((share + 0.01) / (1.01 - share)))
        return network
    importance = np.where(wanted > 0, 0.5 / share, 0.5 / (1 - share))
    parts = ["first", "second", "bias", "weights", "constant"]
    mean = {part: 0.0 for part in parts}
    square = {part: 0.0 for part in parts}
    epochs = max(epochs, -(-LEAST_STEPS * batch // len(texts)))
    draw, step = np.random.default_rng(seed), 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            grads = {"first": np.zeros_like(network.first), "second": np.zeros_like(network.second),
                     "bias": np.zeros(FILTERS, np.float32),
                     "weights": np.zeros(FILTERS, np.float32), "constant": 0.0}
            for at in chosen:
                # Anew each time: kept for all texts, they take 32 times the room of the texts.
                halves = _halves(texts[at])
                found = network.responses(halves)
                best = found.argmax(axis=0)
                pooled = np.tanh(found[best, np.arange(FILTERS)] + network.bias)
                guess = 1 / (1 + np.exp(-np.clip(pooled @ network.weights + network.constant, -30, 30)))
                error = (guess - wanted[at]) * importance[at] / len(chosen)
                back = (error * network.weights * (1 - pooled ** 2)).astype(np.float32)
                grads["weights"] += error * pooled
                grads["constant"] += error
                grads["bias"] += back
                grads["first"] += halves[best].T * back
                grads["second"] += halves[best + 1].T * back
            step += 1
            pace = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for part in parts:
                mean[part] = 0.9 * mean[part] + 0.1 * grads[part]
                square[part] = 0.99 * square[part] + 0.01 * grads[part] ** 2
                moved = pace * (mean[part] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[part] / (1 - 0.99 ** step)) + 1e-6)
                setattr(network, part, getattr(network, part) - moved)
    return network


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  rows: int = TRAINING_ROWS, text_bytes: int = TRAINING_BYTES) -> ByteNetwork:
    """Train on at most ``rows`` labelled texts of at most ``text_bytes`` bytes.

    The sample is drawn by a hash of the id, so reruns take the same rows.
    Null labels and texts take no part.
    """
    drawn = (labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__label").limit(rows))
    sample = (docs.join(F.broadcast(drawn), F.col(id_col) == F.col("__id"))
              .where(F.octet_length(text_col) <= text_bytes)
              .select(F.col(text_col).cast("binary").alias("text"), "__label", "__id")
              .orderBy(F.xxhash64("__id"), "text").limit(rows).collect())
    return train([bytes(row[0]) for row in sample], [row[1] for row in sample])


def score_texts(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is better) of every row's whole text, beside its id.

    Null and empty texts get the score of an empty text.  Repeated rows are
    scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return map_texts(docs, {id_col: F.col(id_col)}, text_col,
                     lambda data: (shared.value.score(data),), "score double")


def part_of(column: str, parts: int) -> Column:
    """Which of ``parts`` folds an id falls into, by the CRC-32 of its text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def _fit(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    return fit_on_sample(docs, labels.where(part_of("doc_id", HELD_OUT_PARTS) != 0))


def quality_scores(spark, base_dir: str) -> DataFrame:
    """Score every document with a network trained outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    network = _fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    held_out = F.coalesce(part_of("doc_id", HELD_OUT_PARTS) == 0, F.lit(False))
    return score_texts(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network does not reject, with their columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels))
    kept = {name: docs[name] for name in docs.columns}
    return map_texts(docs, kept, "text", lambda data: (shared.value.score(data),),
                     "__score double").where(F.col("__score") >= KEEP_SCORE).drop("__score")
