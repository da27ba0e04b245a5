"""Personal data found by labelers that vote, without hand-labelled examples.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; those spans are always reported.  Looser patterns propose further
spans: national phone numbers, numbers of unusual length after a plus sign,
written-out e-mail addresses, IPv6 addresses.  A card that fails its check sum or
an IP address out of range is never one.  Three labelers vote on every span: its *format*,
a *gazetteer* (known domain endings, calling codes, card issuers, address
blocks) and the *context* (words just before it).  Expectation-maximisation
estimates from the agreement of the votes over the whole corpus how reliable
each labeler is, and so how likely each span is personal data.  The final
classifier never sees the votes: it learns from those likelihoods which
characters of a span and which words around it speak for personal data, so it
also judges spans on which the labelers have nothing to say.

All statistics are counts per vote pattern or per sign (a hashed piece of a
span or its surroundings), so what reaches the driver is bounded by their
number, not by the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.llm.shared import stored
from opsmeter.llm.words import map_texts

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
CONTEXT_CHARS = 40
SIGNS = 4096

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive runs and the look-behind keep long digit runs linear; no match is lost,
# since a match that fails at the start of a run fails at every later digit of it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NATIONAL = re.compile(
    r"(?<![0-9+.])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.])")
_WRITTEN_OUT = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?"
    r"[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63})+")
_IPV6 = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")

# Gazetteers: common domain endings, calling codes, and the first digits of card issuers.
ENDINGS = frozenset("com org net edu gov io de fr es uk it nl eu ch at be info".split())
CALLING_CODES = tuple("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 "
                      "58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 351 352 353 358 420 421".split())
ISSUERS = tuple("34 37 36 38 4 51 52 53 54 55 6011 65 35 62".split())

# Words before a span that speak for its kind, and words that speak for another number.
CUES = (
    re.compile(r"\b(e-?mail|mail|courriel|correo|contact|kontakt|write)\b", re.I),
    re.compile(r"\b(ip|server|host|address|adresse|login)\b", re.I),
    re.compile(r"\b(card|visa|mastercard|amex|carte|karte|tarjeta|payment)\b", re.I),
    re.compile(r"\b(phone|tel|call|fax|mobile|fon|telefon|téléphone|teléfono|contact)\b", re.I),
)
OTHER_NUMBER = re.compile(r"\b(order|invoice|isbn|version|ticket|serial|page|bestellung|facture)\b",
                          re.I)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * 2 if place % 2 else digit
        total += doubled - 9 if doubled > 9 else doubled
    return total % 10 == 0


def _emails(text: str):
    """Leftmost matches of local part, @ and dotted domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
            at = text.find("@", free)
        else:
            at = text.find("@", at + 1)


def _numbers(text: str):
    """Number-like matches with their kind and whether they keep its rule."""
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        yield IP, *match.span(), all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19:
                yield CARD, *match.span(), passes_luhn(digits)
    for match in _PHONE.finditer(text):
        digits = sum(letter.isdigit() for letter in match[0])
        yield PHONE, *match.span(), 10 <= digits <= 15


def _gazetteer(kind: int, span: str) -> int:
    digits = re.sub(r"[^0-9]", "", span)
    if kind == EMAIL:
        return 1 if re.split(r"[^A-Za-z0-9]", span.rstrip(")]"))[-1].lower() in ENDINGS else 0
    if kind == PHONE:
        return (1 if digits.startswith(CALLING_CODES) else -1) if span[0] == "+" else 0
    if kind == CARD:
        return 1 if digits.startswith(ISSUERS) else -1
    return -1 if span.startswith(("0.", "255.")) else 1


def signs_of(text: str, start: int, end: int) -> list[int]:
    """What the final classifier sees of a span: its character shape and the words next to it."""
    shape = re.sub("[0-9]", "0", re.sub(r"[^\W0-9_]+", "a", text[start:end]))
    seen = {f"^{shape}$"[at:at + 3] for at in range(len(shape))}
    seen.update("<" + word for word in re.findall(
        r"[^\W0-9_]+", text[max(0, start - CONTEXT_CHARS):start].lower())[-4:])
    seen.update(">" + word for word in re.findall(
        r"[^\W0-9_]+", text[end:end + CONTEXT_CHARS].lower())[:2])
    return sorted({zlib.crc32(sign.encode("utf-8", "replace")) % SIGNS for sign in seen})


def find_spans(text: str) -> list[tuple[int, int, int, bool, int, int, int, list[int]]]:
    """Every proposed span: kind, start, end, strict, the three votes (1, 0 or -1), and its signs.

    Strict spans come as the patterns find them.  A loose span is proposed only
    where it overlaps no strict one and no earlier loose one.
    """
    strict = [(EMAIL, start, end) for start, end in _emails(text)]
    loose: list[tuple[int, int, int, int]] = []
    for kind, start, end, holds in _numbers(text):
        if holds:
            strict.append((kind, start, end))
        elif kind == PHONE:
            loose.append((start, end, kind, -1))
    for kind, pattern in ((PHONE, _NATIONAL), (EMAIL, _WRITTEN_OUT), (IP, _IPV6)):
        if kind != EMAIL or "at)" in text or "at]" in text:
            loose += [(*match.span(), kind, 0) for match in pattern.finditer(text)]
    found = [(kind, start, end, True, 1) for kind, start, end in strict]
    # Both lists in order of start: one sweep finds the loose spans that stand free.
    taken, at, last = sorted((start, end) for _, start, end in strict), 0, 0
    for start, end, kind, vote in sorted(loose):
        while at < len(taken) and taken[at][0] < end:
            last, at = max(last, taken[at][1]), at + 1
        if start >= last:
            found.append((kind, start, end, False, vote))
            last = end
    rows = []
    for kind, start, end, is_strict, vote in found:
        before = text[max(0, start - CONTEXT_CHARS):start]
        context = 1 if CUES[kind].search(before) else -1 if OTHER_NUMBER.search(before) else 0
        rows.append((kind, start, end, is_strict, vote, _gazetteer(kind, text[start:end]), context,
                     signs_of(text, start, end)))
    return sorted(rows, key=lambda row: (row[1], row[0], row[2]))


VOTES = list(product((1, 0, -1), repeat=3))


def estimate_reliability(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Likelihood of personal data for each vote pattern in ``VOTES``.

    ``counts`` holds how often each pattern occurs.  Expectation-maximisation
    alternates between that likelihood and each labeler's vote shares among
    true and false spans; one imagined span per vote keeps the shares off zero.
    A labeler that abstains (0) says nothing about a span.
    """
    votes = np.array(VOTES)
    truth = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1) + 0.5))
    for _ in range(rounds):
        chance = []
        for weight in (counts * truth, counts * (1 - truth)):
            log = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in range(votes.shape[1]):
                against, for_it = (weight[votes[:, labeler] == vote].sum() + 1 for vote in (-1, 1))
                shares = np.array([against, against + for_it, for_it]) / (against + for_it)
                log = log + np.log(shares)[votes[:, labeler] + 1]
            chance.append(log)
        truth = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -30, 30)))
    return truth


def train_span_classifier(proposed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each kind of span, and what each sign adds to them.

    The labelers' reliabilities are estimated per kind from how often each
    pattern of votes occurs.  The likelihoods that they imply are then added up
    for every sign, over all spans of the corpus.
    """
    spans = proposed.select(F.inline("spans"))
    keys = ["kind", "format_vote", "gazetteer_vote", "context_vote"]
    # At most one row per kind and vote pattern.
    counts = {tuple(row[:4]): row[4] for row in spans.groupBy(*keys).count().collect()}
    likely = []
    for kind in range(len(KINDS)):
        truth = estimate_reliability(np.array([counts.get((kind, *votes), 0) for votes in VOTES], float))
        likely += [(kind, *votes, float(value)) for votes, value in zip(VOTES, truth, strict=True)]
    patterns = proposed.sparkSession.createDataFrame(
        likely, ", ".join(f"{key} int" for key in keys) + ", likely double")
    true, false = np.zeros((2, len(KINDS), SIGNS + 1))
    # The last place of each kind counts its spans.
    for kind, sign, held, often in spans.join(F.broadcast(patterns), keys).select(
            "kind", "likely", F.explode(F.concat("signs", F.array(F.lit(SIGNS)))).alias("sign")).groupBy(
                "kind", "sign").agg(F.sum("likely"), F.count(F.lit(1))).collect():
        true[kind, sign], false[kind, sign] = held, often - held
    # A sign seen seldom is taken to be as common among true spans as among false ones.
    overall = (true + false) / np.maximum((true + false)[:, -1:], 1)
    shares = [np.log((part + 5 * overall + 1e-9) / (part[:, -1:] + 5)) for part in (true, false)]
    return np.log((true[:, -1] + 1) / (false[:, -1] + 1)), (shares[0] - shares[1])[:, :-1]


SPAN = ("array<struct<kind:int,start:int,end:int,strict:boolean,"
        "format_vote:int,gazetteer_vote:int,context_vote:int,signs:array<int>>>")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, each with kind, offsets, votes and signs.

    ``kind`` indexes ``KINDS``; offsets count code points, the end exclusive.
    Strict spans are all there; loose ones where the trained classifier gives
    them at least one half.  A null text counts as empty; repeated rows are
    searched one by one, and texts of any length as a whole.  Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    def search(data: bytes):
        names = ("kind", "start", "end", "strict", "format_vote", "gazetteer_vote", "context_vote", "signs")
        return ([dict(zip(names, row)) for row in find_spans(data.decode("utf-8", "replace"))],)

    proposed = stored(map_texts(docs, {"id": F.col(id_col)}, text_col, search, f"spans {SPAN}"),
                      "personal-data")
    odds, weights = train_span_classifier(proposed)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(1)
            found, offsets = spans.flatten(), spans.offsets.to_numpy()
            chance = np.empty(0)
            if len(found):
                kinds, signs = found.field("kind").to_numpy(), found.field("signs")
                first = signs.offsets.to_numpy()
                known = weights[np.repeat(kinds, np.diff(first)), signs.flatten().to_numpy()]
                chance = odds[kinds] + np.add.reduceat(known, first[:-1] - first[0])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), pa.array(chance))],
                names=["id", "spans", "odds"])

    judged = proposed.mapInArrow(judge, proposed.withColumn("odds", F.array(F.lit(0.0))).schema)
    return judged.select(F.col("id").alias(id_col), F.filter(
        "spans", lambda span, at: span["strict"] | (F.get("odds", at) >= 0)).alias("spans"))


def _listed(spans, only_strict: bool):
    chosen = F.filter(spans, lambda span: span["strict"]) if only_strict else spans
    return F.array_join(F.transform(chosen, lambda span: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1),
        span["start"].cast("string"), span["end"].cast("string"))), ",")


def _count(kind: int):
    return F.size(F.filter("spans", lambda span: span["strict"] & (span["kind"] == kind)))


def personal_data(spark, base_dir: str) -> DataFrame:
    """Strict findings of every document by kind, with all spans listed by place."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[_count(number).cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)],
        F.sha2(_listed(F.col("spans"), True).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans"), False).alias("spans"))
