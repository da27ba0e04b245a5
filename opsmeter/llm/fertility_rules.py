"""Quality rules from how a public vocabulary cuts a text into tokens.

A vocabulary trained on ordinary prose needs few tokens for prose and many for
junk.  Three figures are taken of every whole text: characters per token, the
share of tokens that fall back to single bytes, and the evenness of the token
distribution (entropy over the entropy of as many different tokens).  Each
language gets its own bands, from the quartiles over all its documents; a text
outside a band is rejected.  Short texts scatter more than long ones, so a
language has one set of bands for every doubling of the token count.  Where that
leaves few documents, the bands of the whole language hold, and for a rare
language those of all documents.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored
from opsmeter.llm.words import SPACE, map_texts, windows, word_hashes

VOCABULARY = "piece_bpe_32k.model"
CACHED_WORDS = 400_000
CACHED_BYTES = 64
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A band reaches this many interquartile ranges beyond the quartiles.
BAND_REACH = 1.75
# With fewer documents than this, a group has no quartiles worth trusting, and a wider one is asked.
BAND_ROWS = 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANK = b" \t\n\v\f\r"


class PieceCounter:
    """Token ids of a text's words under a sentence-piece vocabulary."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(self.model))])
        self.cache: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Ids of all words, each encoded by itself."""
        cache = self.cache
        missing = list({word for word in words if word not in cache})
        new = {}
        if missing:
            made = self.model.encode([word.decode("utf-8", "replace") for word in missing],
                                     num_threads=1)
            new = {word: np.array(ids, np.uint32).tobytes()
                   for word, ids in zip(missing, made, strict=True)}
        packed = b"".join([cache.get(word) or new.get(word, b"") for word in words])
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
        cache.update((word, ids) for word, ids in new.items() if len(word) <= CACHED_BYTES)
        return np.frombuffer(packed, np.uint32)


@lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    """The counter of a vocabulary file, built once per process."""
    return PieceCounter(path)


def repeated_words(hashes: np.ndarray, width: int = WINDOW_WORDS) -> int:
    """Words inside runs of ``width`` words that occur twice or more in the text."""
    runs = windows(hashes, width)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(runs), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + width, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(data: bytes, counter: PieceCounter) -> tuple:
    """All figures of one text, in the order of ``MEASURES``."""
    raw = np.frombuffer(data, np.uint8)
    words = data.split()
    points = int(((raw & 0xC0) != 0x80).sum()) - int(SPACE[raw].sum())
    lines = [line for line in data.split(b"\n") if line.strip(_BLANK)]
    ids = counter.ids(words)
    count = len(ids)
    per_token = fallback = evenness = None
    if count:
        shares = np.bincount(ids)
        shares = shares[shares > 0] / count
        per_token = points / count
        fallback = float(counter.is_byte[ids].mean())
        evenness = float(-(shares * np.log(shares)).sum() / np.log(count)) if count > 1 else 1.0
    return (len(words), points, int(_SYMBOL[raw].sum()), len(lines) - len(set(lines)),
            repeated_words(word_hashes(data)), count, per_token, fallback, evenness)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, fallback_share double, token_evenness double")
# Each figure, and how far its band reaches at least, however alike the documents are.
# One rare character falls back to as many as four tokens.  The second terms are what those change
# in each figure, so that they alone reject no text, however short.
LEAST_REACH = {"chars_per_token": "greatest(0.1D, 4 * chars_per_token / greatest(n_tokens, 1))",
               "fallback_share": "greatest(0.01D, 4D / greatest(n_tokens, 1))",
               "token_evenness": "greatest(0.01D, 4D / greatest(n_tokens, 1))"}
FIGURES = tuple(LEAST_REACH)


def _quartiles() -> Column:
    """Both outer quartiles of every figure."""
    return F.struct(*[F.percentile_approx(name, [0.25, 0.75], 1000).alias(name) for name in FIGURES])


def _outside(name: str) -> Column:
    """The figure lies outside its band."""
    low, high = F.col("bands")[name][0], F.col("bands")[name][1]
    reach = F.greatest(BAND_REACH * (high - low), F.expr(LEAST_REACH[name]))
    return F.coalesce((F.col(name) < low - reach) | (F.col(name) > high + reach), F.lit(False))


def judge(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
          group_col: str = "lang") -> DataFrame:
    """Measure every text and decide whether it is kept.

    One row per input row with the figures, ``base_failed`` (under 20 words, or
    over 30 % of the words inside repeated runs of eight) and ``kept``.  A null
    text counts as empty and fails.  A null language is a group of its own.
    Repeated rows are judged one by one.
    """
    measured = stored(map_texts(
        docs, {"doc_id": F.col(id_col), "language": F.col(group_col)}, text_col,
        lambda data: measure(data, load_counter(vocabulary_path)), MEASURES), "text-figures")
    length = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))
    told = measured.where("n_tokens > 0")
    trusted = F.count(F.lit(1)) >= BAND_ROWS
    by_length = told.groupBy(F.col("language").alias("band_language"), length.alias("band_length")).agg(
        F.when(trusted, _quartiles()).alias("length_bands"))
    by_language = told.groupBy(F.col("language").alias("whole_language")).agg(
        F.when(trusted, _quartiles()).alias("language_bands"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    outside = _outside("chars_per_token") | _outside("fallback_share") | _outside("token_evenness")
    return (measured.join(by_length, F.col("language").eqNullSafe(F.col("band_language"))
                          & (length == F.col("band_length")), "left")
            .join(by_language, F.col("language").eqNullSafe(F.col("whole_language")), "left")
            .crossJoin(F.broadcast(told.agg(_quartiles().alias("all_bands"))))
            .withColumn("bands", F.coalesce("length_bands", "language_bands", "all_bands"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~outside)
            .select(*measured.columns, "base_failed", "kept"))


def quality_rules(spark, base_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    judged = judge(spark.read.parquet(f"{base_dir}/documents.parquet"),
                   os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_tokens", *FIGURES)
