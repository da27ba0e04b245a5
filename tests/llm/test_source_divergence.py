"""Source divergences against a plain computation, term by term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from opsmeter.llm import source_divergence
from opsmeter.llm.source_divergence import divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, item int, value string, rank int"


def brute(rows, top=200, least=3):
    docs, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
        uses[lang, None].update(terms)
    kept = {lang: [t for t, n in seen.items() if n >= least] for lang, seen in docs.items()}

    def share(lang, source):
        terms = kept.get(lang, [])
        total = sum(uses[lang, source][t] for t in terms)
        return {t: 1 + 10**9 * (uses[lang, source][t] + 1) // (total + len(terms)) for t in terms}

    out = []
    for lang, source in groups:
        own, usual = share(lang, source), share(lang, None)
        parts = {"pair": [], "term": [((own[t] - usual[t]) ** 2 // usual[t], t) for t in own
                                      if uses[lang, source][t] and own[t] > usual[t]]}
        for other in {s for l, s in groups if l == lang} - {source}:
            theirs = share(lang, other)
            parts["pair"].append((sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in own), other))
        for part, items in parts.items():
            items.sort(key=lambda found: (-found[0], found[1].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (value, item)
                    in enumerate(items, 1) if part == "pair" or rank <= top]
    return sorted(out)


def corpus():
    """Made-up texts; sources prefer different words."""
    draw = np.random.default_rng(11)
    words = ["Alpha", "beta", "BETA", "x1y", "naïve", "漢字", "gamma", "delta", "it's", "İota", "zeta eta"]
    rows = []
    for i in range(120):
        source = [None, "a", "b", "c", "Ä"][i % 5]
        weights = np.roll(np.arange(1, len(words) + 1), i % 5) ** 2.0
        text = " ".join(draw.choice(words, 30, p=weights / weights.sum()))
        rows.append((i, text, ["en", "de", None][i % 3], source, 1, "clash", 2))
    return rows + rows[:2] + [(500, None, "en", "silent", None, None, None), (501, "", "fr", "b", None, None, None),
                              (502, "once only", "es", "b", None, None, None), (503, "12 34", "es", "c", None, None, None),
                              (504, "long " * 30_000 + "word", "en", "a", None, None, None)]


@pytest.mark.parametrize("folded", [source_divergence.FOLDED_BYTES, 300])
def test_matches_plain_computation(spark, monkeypatch, folded):
    monkeypatch.setattr(source_divergence, "FOLDED_BYTES", folded)
    rows = corpus()
    got = divergences(spark.createDataFrame(rows, SCHEMA), top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute(rows, top=4)


def test_no_documents(spark):
    assert divergences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_stay_exact_for_large_counts():
    uses, places = np.array([9 * 10**14]), np.array([10**15 + 7])
    assert source_divergence.shares(uses, places)[0] == 1 + 10**9 * (uses[0].item() + 1) // places[0].item()
