"""Operators on documents against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotbook.llm import language_model, mixing, near_duplicates, packing, quality, repeated_spans
from lotbook.llm.language import identify_languages, labelled_sample
from lotbook.llm.language_model import score_texts
from lotbook.llm.mixing import mix_sources
from lotbook.llm.repeated_spans import remove_repeated_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: variants of one text, a shared passage, odd and empty texts."""
    rng = random.Random(4)
    base = words(rng, 120)
    texts: list[str | None] = ["", None, " ", "one two", "one two", "é" * 150 + " tail", "a" * 900]
    for edits in (0, 0, 1, 2, 3, 5, 8, 12):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "new" + str(rng.random())
        texts.append(" ".join(copy))
    passage = " ".join(words(rng, 60))
    texts += [" ".join(words(rng, 40)) + " " + passage + " " + " ".join(words(rng, 40)) for _ in range(3)]
    texts += [" ".join(words(rng, 200)) for _ in range(5)]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0, "x") for i, t in enumerate(texts)]


def test_near_duplicates_equal_all_pairs(spark, rows, monkeypatch):
    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i : i + 4]) for i in range(len(own) - 3)} if len(own) > 3 else {tuple(own)} - {()}

    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    for family in (4096, 3):
        monkeypatch.setattr(near_duplicates, "FAMILY_ROWS", family)
        found = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            i: (len(sets[i]), root[i], root[i] == i) for i in sets
        }


@pytest.mark.parametrize("crowd", [repeated_spans.CROWD, 2])
def test_repeated_strings_equal_a_count_of_all(spark, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    length = 100
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, SCHEMA), length).collect()}
    assert len(found) == len(rows)
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, np.int8)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = 1
        left = bytes(c for c, g in zip(text, gone) if not g)
        row = found[i]
        assert (row.n_bytes, row.n_removed) == (len(text), int(gone.sum()))
        assert row.n_spans == int((np.diff(np.concatenate(([0], gone))) == 1).sum())
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()
        assert row.text == left.decode("utf-8", "ignore")


def test_strings_around_a_crowded_anchor(spark, monkeypatch):
    rng = random.Random(8)
    line = " ".join(words(rng, 15))
    texts = [" ".join([*words(rng, 40), line, *words(rng, 40)]) for _ in range(12)]
    texts += [texts[0][100:] + "!", texts[1][:400] + "?", texts[2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sorts = remove_repeated_spans(docs, 120).orderBy("doc_id").collect()
    monkeypatch.setattr(repeated_spans, "CROWD", 5)
    assert remove_repeated_spans(docs, 120).orderBy("doc_id").collect() == sorts
    assert sum(r.n_removed > 0 for r in sorts) == 6


def test_lengths_beyond_the_sort_are_refused(spark, rows):
    with pytest.raises(ValueError, match="254 at most"):
        remove_repeated_spans(spark.createDataFrame(rows, SCHEMA), 255)


def test_quality_counts_and_verdicts(spark):
    good = [(i, " ".join(words(random.Random(i), 150)) + ".") for i in range(60)]
    noisy = [(100 + i, " ".join(w + "***" for w in words(random.Random(i), 150))) for i in range(15)]
    odd = [(200, None), (201, ""), (202, "a b a b a b"), (203, "x\n\nx\nx "), (200, None)]
    docs = spark.createDataFrame(good + noisy + odd, "doc_id long, text string")
    found = {r.doc_id: r for r in quality.rate_quality(docs).collect()}
    assert all(found[i].kept for i, _ in good)
    assert not any(found[i].kept for i, _ in noisy + odd)
    assert (found[202].n_repeat_words, found[203].n_dup_lines, found[200].n_words) == (6, 1, 0)
    assert found[100].n_symbols == 450


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    sizes = {i: rng.randrange(0, 40) for i in range(3000)}
    rows = [(i, "w " * n, ("a", "b", "c", None)[min(i % 5, 3)]) for i, n in sizes.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert sorted(found) == sorted(mix_sources(docs.repartition(5)).collect())
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        assert r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, wanted in target.items():
        assert wanted <= 2 * size[source] + 1e-6
        assert taken[source] == pytest.approx(wanted, rel=0.02)


def test_pivot_keeps_sum_and_mean():
    chances = np.full(7, 0.4)
    results = np.array([mixing.pivot(chances, seed) for seed in range(4000)])
    assert np.allclose(results.sum(1), 2.8)
    assert ((results > 0) & (results < 1)).sum(1).max() == 1
    assert np.allclose(results.mean(0), 0.4, atol=0.03)


def test_packing_places_every_token_once(spark, rows):
    docs = spark.createDataFrame(rows + rows[:2], SCHEMA)
    found = packing.pack_documents(docs, capacity=64).collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    by_sequence: dict[int, list] = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in found)
    assert len(by_sequence) <= -(-total // 64) + 1


def test_exchanges_empty_a_bin():
    lengths = [6, 3, 3, 5, 4, 5, 4]  # best fit in this order leaves a bin that swaps can empty
    bins = packing.empty_bins([[0, 1], [3, 4], [5, 6], [2]], lengths, 10)
    assert len(bins) == 3
    assert sorted(i for b in bins for i in b) == list(range(7))
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)


def test_held_out_languages(spark):
    rng = random.Random(2)
    sounds = {"aa": "bdgou", "bb": "kpteí", "cc": "szxña"}
    rows = [
        (i, " ".join("".join(rng.choices(sounds[lang], k=6)) for _ in range(40)), lang)
        for i, lang in enumerate(list(sounds) * 60)
    ]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    held = [r for r in rows[:-3] if r[0] % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, _, lang in held) >= 0.95 * len(held)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_training_windows_come_from_whole_texts(spark):
    texts = ["h" * 3000 + "b" * 27000, "short"]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    (long, short), _ = labelled_sample(docs, 2, 2000)
    assert short == b"short"
    assert 1900 < len(long) <= 2000
    assert 0.8 < long.count(b"b") / len(long) < 1


def test_scores_back_off_to_single_words(spark):
    texts = {1: "a b a b", 2: "a c", 3: "", 4: None, 5: "x x A b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    # Ten words: a 4, b 3, c 1, x 2; the pair "a b" comes twice in text 1 and once elsewhere.
    first = np.log(4 / 10) + np.log(1 / 4) + np.log(0.4 * 4 / 10) + np.log(1 / 4)
    assert found[1].log_score == pytest.approx(first)
    assert found[2].log_score == pytest.approx(np.log(4 / 10) + np.log(0.4 * 1 / 10))
    assert (found[3].n_words, found[4].n_words, found[3].mean_score) == (0, 0, None)


@pytest.mark.parametrize("least_share", [1e-6, 0.02, 0.1, 1.0])
@pytest.mark.parametrize("every_word_is_top", [True, False])
def test_every_word_is_scored_by_its_own_count(spark, monkeypatch, least_share, every_word_is_top):
    if not every_word_is_top:
        full = language_model.Vocabulary.__init__

        def few_top_words(self, *counts):
            full(self, *counts)
            self.top[self.top > 2] = -1

        monkeypatch.setattr(language_model.Vocabulary, "__init__", few_top_words)
    rng = random.Random(6)
    texts = [rng.choices("abcdefghijklmnopqrst", [2.0**-k for k in range(20)], k=rng.randrange(30)) for _ in range(40)]
    texts += [["x", "x", "x", "y"], ["y", "x", "x"], ["once"]]
    single = Counter(w for t in texts for w in t)
    double = Counter(p for t in texts for p in zip(t, t[1:]))
    total = sum(single.values())
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in score_texts(docs, least_share=least_share).collect()}
    for i, text in enumerate(texts):
        score = np.log(single[text[0]] / total) if text else 0
        for pair in zip(text, text[1:]):
            seen = double[pair] - list(zip(text, text[1:])).count(pair)
            score += np.log(seen / single[pair[0]] if seen else 0.4 * single[pair[1]] / total)
        assert found[i] == pytest.approx(score)


def test_repeating_oneself_does_not_raise_a_score(spark):
    rng = random.Random(9)
    common = words(rng, 12)
    texts = [" ".join(rng.choices(common, k=60)) for _ in range(30)] + ["zq xv " * 50]  # made-up junk words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.mean_score for r in score_texts(docs).collect()}
    assert min(found[i] for i in range(30)) > found[30]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for operator in (
        near_duplicates.near_duplicates,
        remove_repeated_spans,
        quality.rate_quality,
        mix_sources,
        packing.pack_documents,
        score_texts,
        lambda d: identify_languages(d, F.lit(False)),
    ):
        assert operator(docs).count() == 0
