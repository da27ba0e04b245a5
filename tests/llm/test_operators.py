"""Every operator on small rows made up for the test, against a plain computation of the same."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsmeter.llm import (
    bpe,
    class_language_model,
    fertility_rules,
    line_dedup,
    linking,
    mixing,
    nearest_neighbours,
    ngram_join,
    personal_data,
    quality_classifier,
    token_store,
)
from opsmeter.llm.words import word_hashes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PROSE = ("the quick brown fox jumps over the lazy dog while seven old sailors "
         "count their silver coins beside a quiet harbour at dusk").split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, item int"


def prose(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(PROSE, words))


TEXTS = [prose(1), prose(1), prose(1) + " and then", prose(2), prose(3, 400), None, "", " \n\t ",
         "one two", "One  TWO", "a\x0bb  \n c<|endoftext|>d  ", "x" * 5000, prose(4) + "\n" + prose(5),
         prose(6) + "\n" + prose(5), "naïve café 漢字 👍🏽 ١٢٣   \n  end"]
ROWS = [(i, t, "en" if i % 3 else None, ["b", None, "a"][i % 3], 0, "clash", 1)
        for i, t in enumerate(TEXTS)] + [(None, "null id text", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_tell_words_apart():
    text = "a b ab  a\tB\nb " + "long " * 30000
    words = text.encode().split()
    found = word_hashes(text.encode())
    assert len(found) == len(words)
    assert len(set(found.tolist())) == len(set(words))
    assert found[0] == found[3] and word_hashes(b"B", lower=True)[0] == found[1]


def test_bpe_equals_the_tokenizers_library(docs, no_docs):
    path = f"{FOLDER}/{bpe.VOCABULARY}"
    known = Tokenizer.from_file(path)
    rows = bpe.encode_and_decode(docs, path).collect()
    assert len(rows) == len(ROWS)
    texts = {row[0]: row[1] or "" for row in ROWS}
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == known.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id] and row.n_tokens == len(ids)
    assert bpe.encode_and_decode(no_docs, path).count() == 0


def test_long_words_merge_like_short_ones(monkeypatch):
    codec = bpe.BytePairCodec(f"{FOLDER}/{bpe.VOCABULARY}")
    words = [word.encode() for word in [*PROSE, "aaaaaaa", "-----------", "abababab" * 9]]
    short = [codec.merge(word) for word in words]
    monkeypatch.setattr(bpe, "LONG_WORD", 0)
    assert [codec.merge(word) for word in words] == short


def test_token_store_reads_back_what_the_library_encodes(docs, no_docs, tmp_path):
    path = f"{FOLDER}/{token_store.VOCABULARY}"
    known = Tokenizer.from_file(path)
    files = token_store.write_shards(docs, str(tmp_path), path, shard_tokens=100)
    assert files.count() > 1
    rows = token_store.read_documents(files, str(tmp_path)).orderBy("start").collect()
    start = 0
    for row, (_, text) in zip(rows, sorted(((r[0] is not None, r[0] or 0), r[1]) for r in ROWS),
                              strict=True):
        wanted = known.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == wanted
        assert row.start == start
        start += len(wanted)
    assert token_store.write_shards(no_docs, str(tmp_path), path).count() == 0


def test_word_encoder_merges_a_word_once_whatever_its_case_and_signs():
    encoder = token_store.WordEncoder(f"{FOLDER}/{token_store.VOCABULARY}")
    merge, merged = encoder.merge, []
    encoder.merge = lambda word: merged.append(word) or merge(word)
    encoder.encode("Harbour harbour, HARBOUR!? (harbour harbour*** été été.".encode())
    assert len(merged) == len(set(merged)) == 2


def test_word_encoder_equals_the_tokenizers_library_on_mixed_words():
    path = f"{FOLDER}/{token_store.VOCABULARY}"
    known, encoder = Tokenizer.from_file(path), token_store.WordEncoder(path)
    # Words made up for the test, from parts whose meaning depends on their neighbours.
    parts = ["the", "Harbour", "J", "j", "É", "ß", "ÿ", "İ", "Σ", "ς", "漢", "\u030c", "\u0301", "\u0338", "=",
             "'s", "'", "'re", "...", ",", "*", "7", "²", "<|", "|>", "<|endoftext|>", "\u00a0", "\u2028",
             "\x00", "\x1c", "\x7f", " ", " ", " ", "\n", "\t"]
    random = np.random.default_rng(0)
    for size in random.integers(1, 12, 3000):
        text = "".join(random.choice(parts, size))
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids, text


def test_wavelet_shard_answers_without_unpacking(monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BITS", 64)
    monkeypatch.setattr(token_store, "COUNTED_BITS", 16)
    ids = np.random.default_rng(0).integers(0, 300, 1000).astype("<u4")
    shard = token_store.WaveletShard(token_store.pack_shard([5, None], [600, 400], ids))
    assert shard.doc_ids == [5, None] and shard.all_tokens().tolist() == ids.tolist()
    assert [shard.token_at(i) for i in range(0, 1000, 37)] == ids[::37].tolist()
    for token in (0, 7, 299, 5000):
        places = np.flatnonzero(ids == token)
        assert shard.count(token) == len(places)
        assert shard.count(token, 100, 700) == ((places >= 100) & (places < 700)).sum()
        assert [shard.find(token, k) for k in range(len(places))] == places.tolist()
    # The last block ends where a count does.
    short = token_store.WaveletShard(token_store.pack_shard([1], [112], ids[:112]))
    assert [short.count(token) for token in range(300)] == np.bincount(ids[:112], minlength=300).tolist()


def test_mix_reaches_targets_and_ignores_partitions(spark, no_docs):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), s) for s in ("a", "b", "c", None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.plan_copies(docs, slice_rows=100).toPandas()
    planned["taken"] = planned.mix_size * planned.mix_copies
    by = planned.groupby("source", dropna=False).agg({"taken": "sum", "mix_target": "first"})
    assert (abs(by.taken / by.mix_target - 1) < 0.05).all() and planned.mix_copies.max() <= 2
    targets = planned.drop_duplicates("source").mix_target
    assert abs(targets.sum() - 1.5 * planned.mix_size.sum()) < 1e-6
    again = mixing.plan_copies(docs.repartition(7), slice_rows=100).toPandas()
    order = ["source", "doc_id"]
    assert planned.sort_values(order).mix_copies.tolist() == again.sort_values(order).mix_copies.tolist()
    assert mixing.mix_sources(docs).count() == planned.mix_copies.sum()
    assert mixing.plan_copies(no_docs).count() == 0


def jaccard_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words_of(text)]
        width = min(5, len(words))
        sets[key] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    group = {key: key for key in texts}
    for one, other in combinations(sorted(texts), 2):
        union = sets[one] | sets[other]
        if union and 100 * len(sets[one] & sets[other]) >= 80 * len(union):
            low, high = sorted((group[one], group[other]))
            group = {key: low if value == high else value for key, value in group.items()}
    return group


def test_ngram_groups_equal_brute_force(docs, no_docs):
    found = {row.doc_id: row.component_id for row in ngram_join.near_duplicates(docs).collect()}
    assert found.pop(None) is None
    assert found == jaccard_groups({row[0]: row[1] for row in ROWS if row[0] is not None})
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays_even_if_ids_repeat_or_lack(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3) + " "),
            (4, prose(3)), (None, prose(4)), (None, prose(4) + " "), (5, ""), (5, ""), (6, "")]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((row.doc_id or 0, (row.text or "").strip()) for row in kept.collect())
    assert found == sorted([(1, prose(1)), (1, prose(2)), (4, prose(3)), (0, prose(4)), (5, ""), (6, "")])


def test_regions_find_the_same_groups_as_pairs(spark, monkeypatch):
    """A family of near copies too large to compare pair by pair, and texts that quote it."""
    monkeypatch.setattr(linking, "REGION_BLOCK", 7)
    draw = np.random.default_rng(9)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for key in range(60):
        words = list(base)
        for at in draw.choice(120, draw.integers(0, 4), replace=False):
            words[at] = f"new{key}x{at}"
        texts[key] = " ".join(words if key < 50 else [*words[:60], *[f"q{key}y{i}" for i in range(60)]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in ngram_join.near_duplicates(docs).collect()}
    assert found == jaccard_groups(texts)


@pytest.mark.parametrize("flips", [1, 2])
def test_sketches_never_rule_out_a_close_pair(flips):
    """Random sets that differ little, and random lines with a few words swapped."""
    draw = np.random.default_rng(flips)
    for _ in range(300):
        one = draw.integers(0, 2**63, draw.integers(1, 60), dtype=np.uint64)
        other, changed = one.copy(), draw.integers(0, 4)
        other[:changed] = draw.integers(0, 2**63, len(other[:changed]), dtype=np.uint64)
        steps = len(np.setxor1d(one, other)) if flips == 1 else int((one != other).sum())
        bits = [np.frombuffer(linking.parity_sketch(side, 256), np.uint64) for side in (one, other)]
        size = np.int64(len(one))
        assert linking.least_distance(*bits, size, size, flips) <= 2 * steps / (2 * size + steps) + 1e-12


def test_line_dedup_keeps_the_first_of_each_group(docs, no_docs):
    rows = {row.doc_id: row for row in line_dedup.dedup_lines(docs).collect()}
    assert len(rows) == len(ROWS)
    assert rows[0].removed_lines == 0 and rows[1].text == "" and rows[1].removed_lines == 1
    assert rows[13].text == prose(6) and rows[12].text == TEXTS[12]
    assert rows[5].text is None and rows[7].text == TEXTS[7]
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_changed_lines_of_usual_length_meet():
    draw = np.random.default_rng(3)
    for changed, wanted in ((1, 0.99), (2, 0.99), (4, 0.97)):
        lines = draw.integers(0, 2**63, (2, 1000, 40), dtype=np.uint64)
        lines[1, :, changed:] = lines[0, :, changed:]
        keys = [line_dedup.posted_keys(side.ravel(), np.arange(0, side.size, 40)) for side in lines]
        assert line_dedup.lengths_allow(*keys, line_dedup.SIMILARITY).all()
        met = (line_dedup.without_length(keys[0]) == line_dedup.without_length(keys[1])).any(axis=0)
        assert met.mean() >= wanted


def test_lengths_rule_out_only_lines_that_cannot_be_similar():
    sizes = np.arange(1, 400)
    first = np.cumsum(sizes) - sizes
    keys = line_dedup.posted_keys(np.arange(sizes.sum(), dtype=np.uint64), first)[0]
    allowed = line_dedup.lengths_allow(keys[:, None], keys[None], 0.8)
    assert allowed[5 * np.minimum.outer(sizes, sizes) >= 4 * np.maximum.outer(sizes, sizes)].all()
    assert not allowed[9, 29]


def test_line_dedup_removes_lines_of_usual_length_with_a_changed_word(spark):
    # Made up: 40 lines of 40 words of their own, each repeated with two words swapped.
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéèêàâîôûçñøåæœ"[:40]
    lines = [[f"w{one}{other}" for other in letters] for one in letters]
    copies = [["changed", *line[1:20], "too", *line[21:]] for line in lines]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines + copies)],
                                 "doc_id long, text string")
    rows = line_dedup.dedup_lines(docs).collect()
    assert sum(row.removed_lines for row in rows if row.doc_id < 40) == 0
    assert sum(row.removed_lines for row in rows if row.doc_id >= 40) >= 39


def test_line_dedup_finds_changed_lines_and_large_groups(spark):
    # Made up: one long line with a word swapped in each copy, among unrelated lines.
    line = (prose(7, 400) + " ").split()
    texts = []
    for i in range(60):
        copy = list(line)
        copy[i * 5] = "changed"
        texts.append(f"{prose(100 + i, 30)}\n{' '.join(copy)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row for row in line_dedup.dedup_lines(docs).collect()}
    assert rows[0].text == texts[0]
    assert all(rows[i].text in (texts[i], texts[i].split("\n")[0]) for i in rows)
    assert sum(row.removed_lines for row in rows.values()) >= 50


def test_a_block_of_lines_returns_links_only():
    """Made up: near copies of one line, lines just too far from all of them, and two that join."""
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**63, 80, dtype=np.uint64)

    def changed(count: int) -> bytes:
        line = base.copy()
        line[draw.choice(80, count, replace=False)] = draw.integers(0, 2**63, count, dtype=np.uint64)
        return line.tobytes()

    lines = [changed(1) for _ in range(60)] + [changed(30) for _ in range(20)] + [changed(5) for _ in range(2)]
    for parts in (1, 2):
        block = pd.DataFrame({"item": range(len(lines)), "component": [0] * 60 + list(range(60, len(lines))),
                              "content": lines, "part": [at % parts for at in range(len(lines))],
                              "first": 0, "second": parts - 1})
        links = line_dedup.linked_lines(block, 0.2)
        assert len(links) == 2
        assert set(links.to_numpy().ravel()) >= {80, 81}


def test_lines_of_many_texts_are_those_of_each(monkeypatch):
    texts = [(text or "").encode() for text in TEXTS] + [b"", b"\n\n", b"one\n\ntwo\n", b"three"]
    alone = [(at, number, item) for at, text in enumerate(texts)
             for numbers, first, hashes in [line_dedup.line_words(text)] if len(first)
             for number, item in zip(numbers, line_dedup.line_ids(hashes, first))]
    for size in (1, 300, 1 << 17):
        monkeypatch.setattr(line_dedup, "HASHED_BYTES", size)
        assert alone == [row for at, numbers, first, hashes in line_dedup.split_texts(texts)
                         for row in zip(at, numbers, line_dedup.line_ids(hashes, first))]


def test_ties_with_the_radius_count(spark, monkeypatch):
    """Of three items in a row, each 0.2 from the next, the last links to the first through the second."""
    monkeypatch.setattr(linking, "REGION_BLOCK", 2)
    sketches = spark.createDataFrame([(item, 10, bytes(8)) for item in (1, 2, 3)],
                                     "item long, size long, sketch binary")
    common = spark.createDataFrame([(7, item, None) for item in (1, 2, 3)], "region long, a long, b long")
    linked = linking.link_items(common, lambda pairs: pairs.selectExpr(
        "a", "b", "1D - (10D - 2D * abs(a - b)) / 10D as distance"), 1 - 0.8, sketches)
    assert {row.item: row.component for row in linked.collect()} == {1: 1, 2: 1, 3: 1}


def test_lines_of_exactly_the_wanted_similarity_are_copies(spark):
    # Two of nine words differ: 2 * 2 / (9 + 9 + 2) is 0.2.
    docs = spark.createDataFrame([(1, "a b c d e f g h i"), (2, "a b c d e f g y z")], "doc_id long, text string")
    assert sum(row.removed_lines for row in line_dedup.dedup_lines(docs).collect()) == 1


def test_edit_distance_equals_the_textbook():
    draw = np.random.default_rng(1)
    for _ in range(200):
        one, other = (draw.integers(0, 4, draw.integers(0, 9)).astype(np.uint64) for _ in range(2))
        table = np.add.outer(np.arange(len(one) + 1), np.arange(len(other) + 1))
        for i, j in np.ndindex(len(one), len(other)):
            table[i + 1, j + 1] = min(table[i, j + 1] + 1, table[i + 1, j] + 1,
                                      table[i, j] + (one[i] != other[j]))
        assert line_dedup.edit_distance(one, other) == table[-1, -1]


def test_personal_data_finds_made_up_numbers(spark, no_docs):
    text = ("Écrire à jo.doe@mail.example.com, call +1 (988) 555-2485 or 10.0.0.7; "
            "card 4111 1111 1111 1111, not 4111 1111 1111 1112 or 1.2.3.999")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "@" * 9 + "1." * 50)],
                                 "doc_id long, text string")
    rows = {row.doc_id: row.spans for row in personal_data.find_personal_data(docs).collect()}
    strict = [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in rows[1] if s.strict]
    assert strict == [("email", "jo.doe@mail.example.com"), ("phone", "+1 (988) 555-2485"),
                      ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert rows[2] == []
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_span_classifier_learns_from_words_that_no_labeler_knows(spark):
    # Made-up numbers.  "reach" and "part" are in no word list; they stand beside words that are.
    draw = np.random.default_rng(8)

    def number() -> str:
        return "{} {} {}".format(*draw.integers(200, 999, 2), draw.integers(1000, 9999))

    texts = [f"please reach me by phone {number()} today" for _ in range(150)]
    texts += [f"please reach me by phone +1 {number()} today" for _ in range(150)]
    texts += [f"spare part of order {number()} shipped" for _ in range(300)]
    texts += [f"please reach me {number()} today", f"spare part {number()} shipped",
              "pay 4111 1111 1111 1112 by card, server 1.2.3.999", None, ""]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate([*texts, texts[0]])],
                                 "doc_id long, text string, spans string")
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(docs).collect()}
    assert [len(found[i]) for i in range(600, 606)] == [1, 0, 0, 0, 0, 1]
    assert all(len(found[i]) == (i < 300) for i in range(600))


def test_quality_network_learns_and_scores_whole_texts():
    good = [prose(i).encode() for i in range(80)]
    bad = [prose(i).replace(" ", "$$$ ").encode() for i in range(80)]
    network = quality_classifier.train(good[:60] + bad[:60], [1] * 60 + [0] * 60, epochs=6)
    assert min(map(network.score, good[60:])) > max(map(network.score, bad[60:]))
    long_good = b" ".join(good * 150)
    assert len(long_good) > quality_classifier.BLOCK_BYTES
    assert network.score(long_good + bad[0]) < network.score(long_good)
    assert 0 <= network.score(b"") <= 1


def test_quality_scores_without_labels(docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    network = quality_classifier.fit_on_sample(docs, labels)
    assert quality_classifier.score_texts(docs, network).count() == len(ROWS)
    assert quality_classifier.score_texts(no_docs, network).count() == 0


def test_quality_rules_count_like_plain_python(docs, no_docs):
    path = f"{FOLDER}/{fertility_rules.VOCABULARY}"
    rows = {row.doc_id: row for row in fertility_rules.judge(docs, path).collect()}
    for key, text, *_ in ROWS:
        words = words_of(text)
        assert (rows[key].n_words, rows[key].word_chars) == (len(words), sum(map(len, words)))
        assert rows[key].base_failed or rows[key].kept
    assert fertility_rules.repeated_words(word_hashes(b"a b c d e f g h " * 2 + b"z")) == 16
    assert fertility_rules.judge(no_docs, path).count() == 0


def test_quality_rules_judge_small_groups_but_forgive_one_rare_character(spark):
    # Made up: prose in one language, and three texts in another that has no others.
    rows = [(i, prose(i, 200), "en") for i in range(60)]
    rows += [(100, prose(100, 200) + " 漢字", "xx"), (101, " ".join(f"漢{i}字" for i in range(200)), "xx"),
             (102, " ".join(f"q{i}zx#{i}" for i in range(24)), "xx"), (103, prose(103, 200) + " 漢字", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = fertility_rules.judge(docs, f"{FOLDER}/{fertility_rules.VOCABULARY}").collect()
    rows = {row.doc_id: row for row in judged}
    assert rows[100].fallback_share > 0 and rows[100].kept and rows[103].kept
    assert not rows[101].base_failed and not rows[101].kept
    assert not rows[102].base_failed and not rows[102].kept


def test_language_model_base_score_and_gain(spark, no_docs):
    texts = [(i, " ".join(["red cat", "big dog"][(i + j) % 2] for j in range(40))) for i in range(30)]
    texts += [(98, None), (99, "unseen words here")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {row.doc_id: row for row in class_language_model.score_texts(docs, F.col("doc_id") < 30).collect()}
    total, distinct = 30 * 81, 5
    floor = np.log10(total + 0.1 * (distinct + 1))
    assert rows[98].n_tokens == 1 and rows[98].base_score == pytest.approx(np.log10(30.1) - floor)
    assert rows[99].n_known == 1 and rows[99].base_score == pytest.approx(
        3 * np.log10(0.1) + np.log10(30.1) - 4 * floor)
    assert all(rows[i].score > rows[i].base_score for i in range(30))
    assert class_language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_every_word_gets_the_class_of_words_used_alike(spark):
    """Made-up nouns and verbs take turns; only the commonest are clustered."""
    draw = np.random.default_rng(5)
    texts = [" ".join(f"{'nv'[j % 2]}{int(draw.zipf(1.5)) % 400}" for j in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    classes = {row.word: row for row in class_language_model.classify_words(docs, clustered=60).collect()}
    counts = Counter(word for text in texts for word in text.split())
    found = {word: classes[int(word_hashes(word.encode()).view(np.int64)[0])] for word in counts}
    assert {word: row["count"] for word, row in found.items()} == counts and len(classes) == len(counts) + 1
    common = [word for word, _ in counts.most_common(60)]
    nouns, verbs = ({found[word]["class"] for word in common if word[0] == kind} for kind in "nv")
    assert not nouns & verbs
    others = [word for word in counts if word not in common]
    assert np.mean([found[word]["class"] in (nouns if word[0] == "n" else verbs) for word in others]) > 0.95


@pytest.mark.parametrize("frequent", [0, 40, 10_000])
def test_scores_equal_a_plain_class_model(docs, frequent):
    """However few words travel with the tasks, each text gets the same score as in plain Python."""
    model, end = class_language_model, int(class_language_model.END.view(np.int64))
    learnt = F.col("doc_id") % 4 != 0
    known = {row.word: row for row in model.classify_words(docs.where(learnt), clustered=10).collect()}
    texts = {row[0]: [*word_hashes((row[1] or "").encode(), lower=True).view(np.int64).tolist(), end]
             for row in ROWS if row[0] is not None}
    lengths = {key: [min(len(word.encode()) // 4, 3) for word in words_of(row[1])] + [4]
               for key, row in zip(texts, ROWS)}
    once = Counter((row.kind, row["class"]) for row in known.values() if row["count"] == 1)
    unseen = [max(range(model.CLASSES), key=lambda c, k=kind: once[k, c]) for kind in range(4)] + [model.END_CLASS]
    labels = {key: [known[word]["class"] if word in known else unseen[kind]
                    for word, kind in zip(words, lengths[key])] for key, words in texts.items()}
    size = model.CLASSES + 1
    table = np.zeros((size, size))
    for key, row in labels.items():
        if key % 4:
            np.add.at(table, ([model.END_CLASS, *row[:-1]], row), 1)
    share = (table.sum(0) + 0.1) / (table.sum() + 0.1 * size)
    chance = (table + model.PRIOR * share) / (table.sum(1, keepdims=True) + model.PRIOR)
    members = Counter(row["class"] for row in known.values())
    mass = [table[:, c].sum() + 0.1 * (members[c] + 1) for c in range(size)]
    scored = model.score_texts(docs, learnt, frequent=frequent, clustered=10).where("doc_id is not null").collect()
    assert len(scored) == len(texts)
    for row in scored:
        steps = zip(texts[row.doc_id], [model.END_CLASS, *labels[row.doc_id][:-1]], labels[row.doc_id])
        wanted = sum(np.log10(chance[a, b] * ((known[word]["count"] if word in known else 0) + 0.1) / mass[b])
                     for word, a, b in steps)
        assert row.score == pytest.approx(wanted)
        assert row.n_known == sum(word in known for word in texts[row.doc_id])


def test_nearest_neighbours_reach_the_wanted_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(frame.where("vec_id % 20 = 0"), frame, leaf_rows=100).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        exact = (vectors * vectors[query]).sum(axis=1)
        exact[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(exact, 9)))[:20]
        hits += len(set(best) & set(part.vec_id))
        assert part.sort_values("rank").score.is_monotonic_decreasing and len(part) == 20
    assert found.query_id.nunique() == 150 and hits / (150 * 20) >= 0.9
    assert nearest_neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_equal_scores_go_to_the_smaller_ids(spark):
    """A hundred different vectors with one inner product to the query."""
    rows = [(0, [1.0, 0.0])] + [(i, [0.5, i / 100]) for i in range(100, 0, -1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(frame.where("vec_id = 0"), frame, recall=1.0).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(1, 21))


def test_a_text_of_repeated_lines_alone_goes(spark):
    docs = spark.createDataFrame([(1, "one line here\n\ntwo lines here", 7), (2, "two lines here\n\none line here", 8),
                                  (3, "\n \n", 9)], "doc_id long, text string, removed_lines int")
    left = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted(row.doc_id for row in left) == [1, 3]
    assert sorted(row.removed_lines for row in line_dedup.dedup_lines(docs).collect()) == [0, 0, 2]


def test_queries_of_a_leaf_meet_it_in_bounded_blocks(spark):
    opened = spark.range(1000).selectExpr("id as query_id", "array(5L, 6L + id) as leaves")
    held = spark.createDataFrame([(5, 1), (5, 2), (6, 3)], "leaf long, vector long")
    asked, held = nearest_neighbours.in_blocks(opened, held, 100)
    sizes = {(row.leaf, row.block): row["count"] for row in asked.groupBy("leaf", "block").count().collect()}
    assert sum(sizes.values()) == 2000 and max(sizes.values()) < 150
    blocks = {block for leaf, block in sizes if leaf == 5}
    assert sorted((row.leaf, row.vector, row.block) for row in held.collect()) == sorted(
        [(5, vector, block) for vector in (1, 2) for block in blocks] + [(6, 3, 0)])


def test_digest_checksum_is_of_the_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, "hello world")], "doc_id long, text string")
    path = f"{FOLDER}/{token_store.VOCABULARY}"
    files = token_store.write_shards(docs, str(tmp_path), path)
    row = token_store.read_documents(files, str(tmp_path)).first()
    ids = Tokenizer.from_file(path).encode("hello world", add_special_tokens=False).ids + [2]
    assert zlib.crc32(row.token_ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
