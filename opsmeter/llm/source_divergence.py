"""How far the sources of a corpus differ in their words, and by which words.

Every partition folds its whole documents into stripes: for each term of a
language, how many documents of each source hold it and how often.  A stripe table
covers a bounded amount of text, then it is handed on and a new one begun.
Stripes of one term are then merged by key.  The merged stripes give each
source's smoothed term shares, and from these the divergences, all in whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored
from opsmeter.llm.words import bytes_of

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are counted in billionths.
SHARE = 1_000_000_000
# A task folds so many bytes of text into one table of stripes, then hands it on.
FOLDED_BYTES = 16 << 20
# So many merged stripes are compared at once.
BLOCK = 2000

# Letters stay, capital A-Z become small, every other ASCII byte parts terms.
_FOLD = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_STRIPES = "lang string, term string, counts array<struct<source:string,docs:long,uses:long>>"


def stripes_of(langs: list[str], sources: list[str], texts: list[bytes]) -> pa.RecordBatch:
    """One row per language and term: its documents and uses in each source."""
    lang, source = pa.array(langs).dictionary_encode(), pa.array(sources).dictionary_encode()
    folded = pa.array([text.translate(_FOLD) for text in texts], pa.binary()).cast(pa.string())
    parts = pc.ascii_split_whitespace(folded)
    term = parts.flatten().dictionary_encode()
    terms, places = len(term.dictionary), len(source.dictionary)
    text = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())
    # A term counts once for each document that has it, and with all its uses there.
    held, uses = np.unique(text * terms + term.indices.to_numpy(), return_counts=True)
    text, of_term = np.divmod(held, max(terms, 1))
    key = ((lang.indices.to_numpy()[text].astype(np.int64) * terms + of_term) * places
           + source.indices.to_numpy()[text])
    # Blanks at the ends of a text leave empty parts.
    word = np.array(pc.not_equal(term.dictionary, ""), dtype=bool)[of_term]
    key, group = np.unique(key[word], return_inverse=True)
    stripe, of_source = np.divmod(key, max(places, 1))
    starts = np.flatnonzero(np.diff(stripe, prepend=-1))
    of_lang, of_term = np.divmod(stripe[starts], max(terms, 1))
    counts = pa.StructArray.from_arrays(
        [source.dictionary.take(pa.array(of_source)), pa.array(np.bincount(group, minlength=len(key))),
         pa.array(np.bincount(group, uses[word], len(key)).astype(np.int64))],
        names=["source", "docs", "uses"])
    ends = pa.array(np.append(starts, len(key)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(of_lang)), term.dictionary.take(pa.array(of_term)),
         pa.ListArray.from_arrays(ends, counts)], names=["lang", "term", "counts"])


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of a partition's documents (columns: language, source, text bytes)."""
    waiting, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            waiting.append(row)
            held += len(row[2])
            if held >= FOLDED_BYTES:
                yield stripes_of(*zip(*waiting))
                waiting, held = [], 0
    if waiting:
        yield stripes_of(*zip(*waiting))


def merged_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per language and term in enough documents: its uses in every source that has it.

    ``docs`` has ``lang``, ``source`` and the ``text`` as bytes, none of them null.
    """
    one_place = docs.mapInArrow(fold, _STRIPES).repartition("lang", "term")
    per_source = (one_place.select("lang", "term", F.inline("counts"))
                  .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"),
                                                         F.sum("uses").alias("uses")))
    return (per_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("stripe"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def shares(uses: np.ndarray, places: np.ndarray) -> np.ndarray:
    """1 + floor(SHARE * (uses + 1) / places), a thousand at a time, so that nothing overflows."""
    found, rest = 0, uses + 1
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, places)
        found = found * 1000 + step
    return found + 1


def excess(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared difference of two shares, in parts of the second."""
    return (share - other) ** 2 // other


def _pair_sums(uses: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sum of ``excess`` over the given terms for each pair of sources, beyond that of unused terms.

    ``uses`` has a row per term and a column per source.  Most are 0, so only
    used places are worked on: with b(s) the share of an unused term in s, a term
    adds e(p(s), p(t)) - e(b(s), p(t)) where s uses it, and e(b(s), p(t)) -
    e(b(s), b(t)) where t does.
    """
    unused, total = shares(np.zeros_like(places), places), np.zeros((len(places),) * 2, np.int64)
    for at in range(0, len(uses), BLOCK):
        block = uses[at:at + BLOCK]
        share = shares(block, places)
        for source in range(len(places)):
            rows = block[:, source] > 0
            own, others = share[rows, source, None], share[rows]
            total[source] += (excess(own, others) - excess(unused[source], others)).sum(axis=0)
            total[:, source] += (excess(unused, own) - excess(unused, unused[source])).sum(axis=0)
    return total


def _pairs(stripes: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every source from every other of its language."""
    # The report has a row for every pair of these, so there are few.
    known = {lang: rows.sort_values("source") for lang, rows in
             groups.select("lang", "source", "places").toPandas().groupby("lang")}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {lang: {source: i for i, source in enumerate(rows["source"])}
                  for lang, rows in known.items()}
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            stripe = batch.column(1)
            row = np.repeat(np.arange(len(stripe)), stripe.value_lengths().to_numpy(zero_copy_only=False))
            source, count = stripe.flatten().flatten()
            source, count = source.to_pylist(), count.to_numpy()
            for lang in set(langs):
                chosen = langs == lang
                uses = np.zeros((int(chosen.sum()), len(known[lang])), np.int64)
                at = np.flatnonzero(chosen[row])
                uses[(np.cumsum(chosen) - 1)[row[at]],
                     [column[lang][source[i]] for i in at]] = count[at]
                found = _pair_sums(uses, known[lang]["places"].to_numpy())
                sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            names = known[lang]["source"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * found.size), pa.array(np.repeat(names, len(names))),
                 pa.array(np.tile(names, len(names))), pa.array(found.ravel())],
                names=["lang", "source", "item", "value"])

    used = (stripes.select("lang", "stripe").mapInArrow(
        compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    other = groups.select("lang", F.col("source").alias("item"), F.col("places").alias("item_places"))
    unused = F.col("terms") * _excess(_share(F.lit(0), F.col("places")),
                                      _share(F.lit(0), F.col("item_places")))
    return (groups.join(other, "lang").where(F.col("source") != F.col("item"))
            .join(used, ["lang", "source", "item"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    F.when(F.col("terms") > 0, unused + F.coalesce("value", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("value")))


def _share(uses: Column, places: Column) -> Column:
    """``shares`` as a column expression."""
    whole = F.lit(SHARE).cast("decimal(10,0)") * (uses + 1).cast("decimal(20,0)")
    return F.call_function("div", whole, places.cast("decimal(20,0)")) + 1


def _excess(share: Column, other: Column) -> Column:
    """``excess`` as a column expression."""
    return F.call_function("div", (share - other) * (share - other), other)


def _terms(stripes: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each term is more frequent in a source than in its whole language."""
    whole = F.aggregate("stripe", F.lit(0).cast("long"), lambda total, part: total + part["uses"])
    used = stripes.select("lang", "term", whole.alias("whole"), F.inline("stripe"))
    share = _share(F.col("uses"), F.col("places"))
    usual = _share(F.col("whole"), F.col("lang_places"))
    return (used.join(F.broadcast(groups), ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), share.alias("share"),
                    usual.alias("usual"))
            .where("share > usual")
            .select("lang", "source", F.lit("term").alias("part"), "item",
                    _excess(F.col("share"), F.col("usual")).alias("value")))


def divergences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source", least_documents: int = LEAST_DOCUMENTS,
                top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with each other and with the language.

    Terms are runs of letters (A-Z folded) and non-ASCII characters that at
    least ``least_documents`` documents of the language hold.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has
    the divergence from every other source of the language, part ``term`` the
    ``top_terms`` terms by which the source stands out most.  Ties go to the
    lesser item.

    Null texts, languages and sources count as empty; a source without terms is
    compared like any other, and a source alone in its language has no pairs.
    Repeated rows count each time.  Texts may be of any length.  An empty table
    gives an empty result, and further columns are not looked at.
    """
    named = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                        bytes_of(text_col).alias("text"))
    stripes = stored(merged_stripes(named, least_documents), "term-stripes")
    terms = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    uses = (stripes.select("lang", F.inline("stripe")).groupBy("lang", "source")
            .agg(F.sum("uses").alias("uses")))
    by_lang = Window.partitionBy("lang")
    # What shares are taken of: all uses of kept terms, and one more for each term.
    groups = stored(
        named.select("lang", "source").distinct().join(uses, ["lang", "source"], "left")
        .join(terms, "lang", "left").na.fill(0, ["uses", "terms"])
        .select("lang", "source", "terms",
                F.greatest(F.col("uses") + F.col("terms"), F.lit(1)).alias("places"),
                F.greatest(F.sum("uses").over(by_lang) + F.col("terms"), F.lit(1)).alias("lang_places")),
        "source-totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order)
    return (_pairs(stripes, groups).withColumn("rank", ranked)
            .unionByName(_terms(stripes, groups).withColumn("rank", ranked)
                         .where(F.col("rank") <= top_terms)))


def source_divergences(spark, base_dir: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return divergences(spark.read.parquet(f"{base_dir}/documents.parquet"))
