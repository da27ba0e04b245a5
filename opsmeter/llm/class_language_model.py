"""A Brown class-based bigram model that scores whole texts.

Exchange clustering assigns the most frequent words to classes: words move one
at a time to the class that makes the training text likeliest, until moves stop
paying.  Every other word of the training text then goes to the class that its
neighbours speak for most.  A text's probability is the product over its tokens
of P(class | previous class) * P(word | class), both smoothed, so that every
text has one.

All counts cover the whole training text.  The most frequent words travel to
every task as sorted arrays of bounded size; the classes and counts of all
others are joined to the texts that use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.quality_classifier import part_of
from opsmeter.llm.shared import stored
from opsmeter.llm.words import bytes_of, map_texts, pieces, word_bounds, word_hashes

CLASSES = 48
CLUSTERED_WORDS = 1500
FREQUENT_WORDS = 1_000_000  # 17 MB in each task
# Until they have a class of their own, words are told apart by length; the last group is the end mark.
LENGTH_CLASSES = 5
END_CLASS = CLASSES
SWEEPS = 6
PRIOR = 5.0
ADDED = 0.1
HELD_OUT_PARTS = 10
END = np.uint64(0x5E0F5E0F5E0F5E0F)


def tokens(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word and of the end mark, with each one's length group."""
    hashes = np.append(word_hashes(data, lower=True), END)
    lengths = [np.subtract(*word_bounds(piece)[::-1]) for piece in pieces(data)]
    kinds = np.minimum(np.concatenate(lengths) // 4, LENGTH_CLASSES - 2)
    return hashes, np.append(kinds, LENGTH_CLASSES - 1).astype(np.int32)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """Every distinct token of the texts: ``word`` (hash), ``kind`` (length group), ``count``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(value.as_py()) for value in batch.column(0)]
            if found:
                words, first, counts = np.unique(
                    np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
                kinds = np.concatenate([f[1] for f in found])[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(kinds), pa.array(counts)],
                    names=["word", "kind", "count"])

    parts = texts.select(bytes_of(text_col)).mapInArrow(count, "word long, kind int, count long")
    return parts.groupBy("word", "kind").agg(F.sum("count").alias("count"))


def _most_frequent(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``most`` words, sorted by hash, with their counts and classes.

    Takes every word above one frequency, chosen from counts per frequency
    step; ties stay together, so fewer may come back.
    """
    step = F.floor(F.log2("count") * 8)
    sizes = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held, lowest = 0, None
    for value, count in sizes:
        held += count
        if held > most:
            break
        lowest = value
    table = words.where(step >= lowest if lowest is not None else F.lit(False)).toArrow()
    keys = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["count"].to_numpy()[order], table["class"].to_numpy()[order].astype(np.uint8)


def _entropy_terms(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1e-12))


def exchange_clusters(pairs: np.ndarray, fixed: np.ndarray, classes: int = CLASSES,
                      sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every symbol, by exchange on the counts of neighbouring symbols.

    ``pairs[a, b]`` counts how often b follows a.  ``fixed`` holds the class of
    symbols that may not move, and -1 for the others, which share the first
    ``classes`` classes.
    """
    free = np.flatnonzero(fixed < 0)
    free = free[np.argsort(-pairs[free].sum(axis=1), kind="stable")]
    assigned = fixed.copy()
    assigned[free] = np.arange(len(free)) % classes
    total = max(int(assigned.max()) + 1, classes)
    member = np.eye(total)[assigned]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for symbol in free:
            old, itself = assigned[symbol], pairs[symbol, symbol]
            after = np.bincount(assigned, weights=pairs[symbol], minlength=total)
            before = np.bincount(assigned, weights=pairs[:, symbol], minlength=total)
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            # Gain of each class: its row and column with the symbol, less without it.
            rows = _entropy_terms(table + after).sum(axis=1) - _entropy_terms(table).sum(axis=1)
            columns = (_entropy_terms(table + before[:, None]).sum(axis=0)
                       - _entropy_terms(table).sum(axis=0))
            corner = np.diag(table)
            corner = (_entropy_terms(corner + after + before + itself) + _entropy_terms(corner)
                      - _entropy_terms(corner + after) - _entropy_terms(corner + before))
            out, into = table.sum(axis=1), table.sum(axis=0)
            spread = (_entropy_terms(out + after.sum() + itself) - _entropy_terms(out)
                      + _entropy_terms(into + before.sum() + itself) - _entropy_terms(into))
            new = int(np.argmax((rows + columns + corner - spread)[:classes]))
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            assigned[symbol] = new
            moved += new != old
        if moved * 200 < len(free):
            break
    return assigned


def _pair_counts(texts: DataFrame, text_col: str, clustered: np.ndarray) -> np.ndarray:
    """How often each pair of neighbouring symbols occurs: clustered words, then length classes."""
    size = len(clustered) + LENGTH_CLASSES
    shared = texts.sparkSession.sparkContext.broadcast(clustered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            codes = []
            for value in batch.column(0):
                hashes, kinds = tokens(value.as_py())
                at = _lookup(words, hashes)
                symbols = np.where(at >= 0, at, len(words) + kinds)
                codes.append(np.concatenate(([size - 1], symbols[:-1])) * size + symbols)
            if codes:
                pairs, counts = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)],
                                                 names=["pair", "count"])

    # At most size * size sums reach the driver.
    summed = (texts.select(bytes_of(text_col)).mapInArrow(count, "pair long, count long")
              .groupBy("pair").agg(F.sum("count").alias("count")).toArrow())
    table = np.zeros(size * size)
    table[summed["pair"].to_numpy()] = summed["count"].to_numpy()
    return table.reshape(size, size)


@dataclass
class Clusters:
    """Classes of the most frequent words, and how often classes follow each other."""

    words: np.ndarray    # hashes of the clustered words, sorted
    classes: np.ndarray  # their classes, then one for each length group
    table: np.ndarray    # [a, b]: how often class b follows class a

    def neighbours(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and length group of each word without a class, with the places next to it.

        A place is the class of the following word, or that of the word before
        plus the number of classes; each word has one row of both.
        """
        hashes, kinds = tokens(data)
        at = _lookup(self.words, hashes)
        classes = self.classes[np.where(at >= 0, at, len(self.words) + kinds)]
        left = np.flatnonzero(at[:-1] < 0)
        # The end mark also stands before the first word: -1 is the last token.
        return hashes[left], kinds[left], np.stack(
            (classes[left + 1], classes[left - 1] + len(self.table)), axis=1)

    def best_classes(self, places: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The class whose likelihood gains most from each word.

        A word's places and their counts start at its entry of ``first``.
        """
        both = np.concatenate((self.table[:CLASSES].T, self.table[:, :CLASSES]))
        held, counts = both[places], counts[:, None].astype(float)
        gain = np.add.reduceat(_entropy_terms(held + counts) - _entropy_terms(held), first)
        times = np.add.reduceat(counts, first) / 2
        for total in (self.table.sum(axis=1)[:CLASSES], self.table.sum(axis=0)[:CLASSES]):
            gain -= _entropy_terms(total + times) - _entropy_terms(total)
        return gain.argmax(axis=1)


def _classify_others(texts: DataFrame, text_col: str, clusters: Clusters) -> DataFrame:
    """Every word that was not clustered: ``word``, ``kind``, ``count`` and ``class``."""
    shared = texts.sparkSession.sparkContext.broadcast(clusters)
    width = 2 * len(clusters.table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.neighbours(value.as_py()) for value in batch.column(0)]
            if found:
                hashes, kinds, places = (np.concatenate(part) for part in zip(*found, strict=True))
                words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
                pairs, counts = np.unique(number[:, None] * width + places, return_counts=True)
                number = pairs // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)[number]), pa.array(kinds[first][number]),
                     pa.array((pairs % width).astype(np.int32)), pa.array(counts)],
                    names=["word", "kind", "place", "count"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # A thousand words have at most 106,000 places.
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                around = batch.column(2)
                entries, first = around.flatten(), around.offsets.to_numpy()
                places, counts = (part.to_numpy() for part in entries.flatten())
                first = first[:-1] - first[0]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(np.add.reduceat(counts, first) // 2),
                     pa.array(shared.value.best_classes(places, counts, first).astype(np.int32))],
                    names=["word", "kind", "count", "class"])

    # Dealt by word once: both groupings below find their rows together.  The commonest words are
    # clustered already, so no word here has many rows, and none has more places than ``width``.
    return (texts.select(bytes_of(text_col))
            .mapInArrow(count, "word long, kind int, place int, count long").repartition("word")
            .groupBy("word", "kind", "place").agg(F.sum("count").alias("count"))
            .groupBy("word", "kind").agg(F.collect_list(F.struct("place", "count")).alias("around"))
            .mapInArrow(choose, "word long, kind int, count long, class int"))


def classify_words(texts: DataFrame, text_col: str = "text", clustered: int = CLUSTERED_WORDS) -> DataFrame:
    """Every distinct token of the texts with its ``kind``, ``count`` and ``class``."""
    top = (count_words(texts, text_col).where(F.col("word") != int(END.view(np.int64)))
           .orderBy(F.desc("count"), "word").limit(clustered).toPandas())
    top = top.iloc[np.argsort(top["word"].to_numpy().view(np.uint64))]
    words = top["word"].to_numpy().view(np.uint64)
    pairs = _pair_counts(texts, text_col, words)
    assigned = exchange_clusters(pairs, np.concatenate(
        (np.full(len(words), -1), CLASSES + np.arange(LENGTH_CLASSES))))
    member = np.eye(CLASSES + LENGTH_CLASSES)[assigned]
    known = [(*map(int, row), int(label)) for row, label in zip(
        top[["word", "kind", "count"]].to_numpy(), assigned[:len(words)], strict=True)]
    if ends := int(pairs[:, -1].sum()):
        known.append((int(END.view(np.int64)), LENGTH_CLASSES - 1, ends, END_CLASS))
    return texts.sparkSession.createDataFrame(known, "word long, kind int, count long, class int").unionByName(
        _classify_others(texts, text_col, Clusters(words, assigned, member.T @ pairs @ member)))


@dataclass
class Labeler:
    """Turns a text into a string of classes, one byte a token."""

    words: np.ndarray    # hashes of the frequent words, sorted
    counts: np.ndarray   # their counts
    classes: np.ndarray  # their classes
    unseen: np.ndarray   # for each length group, the class of words that training never saw

    def label(self, data: bytes) -> tuple:
        """Tokens, known frequent ones, their log sum, the classes, and where other words stand."""
        hashes, kinds = tokens(data)
        at = _lookup(self.words, hashes)
        known = at >= 0
        classes = self.unseen[kinds]
        classes[known] = self.classes[at[known]]
        others = np.flatnonzero(~known)
        return (len(hashes), int(known.sum()), float(np.log10(self.counts[at[known]] + ADDED).sum()),
                classes.tobytes(), others.astype(np.int32), hashes[others].view(np.int64))


LABELLED = ("n_tokens long, known long, counted double, classes binary, "
            "places array<int>, others array<long>")


def _labeler(words: DataFrame, frequent: int) -> Labeler:
    """Words that training saw once tell where words it never saw belong."""
    unseen = np.zeros((LENGTH_CLASSES, CLASSES + 1))
    unseen[-1, END_CLASS] = 1
    for kind, label, count in words.where("count = 1 and class < " + str(CLASSES)).groupBy(
            "kind", "class").count().collect():
        unseen[kind, label] = count
    return Labeler(*_most_frequent(words, frequent), unseen.argmax(axis=1).astype(np.uint8))


def _label_texts(texts: DataFrame, words: DataFrame, text_col: str, frequent: int) -> DataFrame:
    """Every text's classes, with the log sum of its words' counts."""
    shared = texts.sparkSession.sparkContext.broadcast(_labeler(words, frequent))
    # Stored, so that the row number names the same row in both reads below.
    rows = stored(map_texts(texts, {"id": F.col("id"), "learnt": F.col("learnt")}, text_col,
                            lambda data: shared.value.label(data), LABELLED)
                  .withColumn("row", F.monotonically_increasing_id()), "text-labels")
    rare = (rows.select("row", F.inline(F.arrays_zip("places", F.col("others").alias("word"))))
            .join(words.select("word", "count", "class"), "word", "left")
            .groupBy(F.col("row").alias("rare_row")).agg(
                F.count("count").alias("rare_known"),
                F.sum(F.log10(F.coalesce("count", F.lit(0)) + ADDED)).alias("rare_counted"),
                F.collect_list(F.when(F.col("class").isNotNull(), F.struct("places", "class"))).alias("found")))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = []
            for value, found in zip(batch.column(5), batch.column(6), strict=True):
                classes = value.as_py()
                if found.is_valid and len(found.values):
                    places, labels = (part.to_numpy() for part in found.values.flatten())
                    changed = np.frombuffer(classes, np.uint8).copy()
                    changed[places] = labels
                    classes = changed.tobytes()
                filled.append(classes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(filled, pa.binary())],
                                             names=["id", "learnt", "n_tokens", "n_known", "counted", "classes"])

    none = F.lit(0)
    joined = rows.join(rare, F.col("row") == F.col("rare_row"), "left").select(
        "id", "learnt", "n_tokens", (F.col("known") + F.coalesce("rare_known", none)).alias("n_known"),
        (F.col("counted") + F.coalesce("rare_counted", none)).alias("counted"), "classes", "found")
    return joined.mapInArrow(fill, joined.drop("found").schema)


def _steps(classes: bytes) -> np.ndarray:
    """Each class with the one before it, as one number; the end mark also stands before the text."""
    labels = np.frombuffer(classes, np.uint8).astype(np.int64)
    return np.roll(labels, 1) * (CLASSES + 1) + labels


def _transitions(labelled: DataFrame) -> np.ndarray:
    """log10 P(class | previous class), smoothed, from the classes of the training texts."""
    size = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(_steps(value.as_py()), minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total)],
                                         names=["step", "count"])

    table = np.zeros(size * size)
    for step, count_of in (labelled.where("learnt").select("classes").mapInArrow(count, "step long, count long")
                           .groupBy("step").agg(F.sum("count")).collect()):
        table[step] = count_of
    table = table.reshape(size, size)
    share = (table.sum(axis=0) + ADDED) / (table.sum() + ADDED * size)
    return np.log10((table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                frequent: int = FREQUENT_WORDS, clustered: int = CLUSTERED_WORDS) -> DataFrame:
    """Score every text with a model of those texts for which ``training`` holds.

    One row per input row: the id, ``n_tokens`` (words and one end mark),
    ``n_known`` (tokens that training saw), ``train_tokens``, ``base_score``
    (smoothed single-word model) and ``score`` (class model), both log10
    probabilities.  Null and empty texts hold the end mark alone.  Repeated
    rows are scored one by one, and texts of any length as a whole.  Other
    columns are ignored, whatever their names.  Without training texts every
    class and word is equally likely; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("learnt"))
    words = stored(classify_words(texts.where("learnt"), "text", clustered), "word-classes")
    occurrences, distinct = np.zeros((2, CLASSES + 1))
    for label, count, different in words.groupBy("class").agg(F.sum("count"), F.count(F.lit(1))).collect():
        occurrences[label], distinct[label] = count, different
    # One more word in every class stands for all that training never saw.
    emission = np.log10(occurrences + ADDED * (distinct + 1))
    total = int(occurrences.sum())
    per_token = float(np.log10(total + ADDED * (distinct.sum() + 1)))
    labelled = stored(_label_texts(texts, words, "text", frequent), "text-classes")
    # What each step from class to class adds, less the size of the class it leads to.
    steps = (_transitions(labelled) - emission).ravel()
    scored = map_texts(labelled, {name: F.col(name) for name in ("id", "n_tokens", "n_known", "counted")},
                       "classes", lambda classes: (float(steps[_steps(classes)].sum()),), "structure double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("counted") + F.col("structure")).alias("score"))


def language_model_scores(spark, base_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(part_of("doc_id", HELD_OUT_PARTS) == 0, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
