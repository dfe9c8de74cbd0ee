"""Array helpers, suffix sorting and tokenising against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotbook.llm import induced_sort, repeated_spans, textcols
from lotbook.llm.tokens import WordEncoder, vocabulary

ODD_TEXTS = ["", None, " \t\n", "a", "a b", "é\x85é b\x0bc", "b\n\nb", "x" * 3000, "A a a A"]


def test_words_match_the_pattern():
    data, offsets = textcols.flat(pa.array(ODD_TEXTS))
    starts, ends, rows = textcols.words(data, offsets)
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in ODD_TEXTS]
    assert [found[a:b] for a, b in zip(rows, rows[1:])] == expected


def test_equal_spans_hash_alike_wherever_they_are():
    data = np.frombuffer(b"word other word wore", np.uint8)
    hashes = textcols.span_hashes(data, np.array([0, 5, 11, 16]), np.array([4, 10, 15, 20]))
    assert hashes[0] == hashes[2]
    assert len(set(hashes.tolist())) == 3


def test_short_rows_have_one_window_of_all_words():
    data, offsets = textcols.flat(pa.array(["a b", "a b c d e", "", "a b"]))
    starts, ends, rows = textcols.words(data, offsets)
    hashes, owner = textcols.windows(textcols.span_hashes(data, starts, ends), rows, 4)
    assert owner.tolist() == [0, 1, 1, 3]
    assert hashes[0] == hashes[3]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80), st.integers(1, 4))
def test_suffix_order_and_common_prefixes(part, times):
    text = bytes(part * times)
    order, common = induced_sort.suffix_order(np.frombuffer(text, np.uint8), 4)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    for k in range(1, len(text)):
        a, b = text[expected[k - 1] :], text[expected[k] :]
        length = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert common[k] == min(length, induced_sort.CAP)


def test_suffix_order_from_disk(monkeypatch):
    monkeypatch.setattr(induced_sort, "MEMORY_BYTES", 16)
    text = b"abracadabra" * 5
    order, _ = induced_sort.suffix_order(np.frombuffer(text, np.uint8), 128)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("remembered", [1_000_000, 2])
def test_word_ids_equal_those_of_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr("lotbook.llm.tokens.REMEMBERED_WORDS", remembered)
    encoder = WordEncoder(vocabulary("word_bpe_49k.json"))
    texts = ODD_TEXTS + ["It's we'LL, end.", "a<|endoftext|>b <|x", "İstanbul ΣΑΣ. ½", "e ́x", "한국어 👍🏽 12345"]
    for _ in range(2):
        ids, cuts = encoder.encode(*textcols.flat(pa.array(texts)))
        for text, a, b in zip(texts, cuts, cuts[1:]):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("length", [60, 90, 200])
def test_windows_around_an_anchor_repeat_as_counted(length):
    rng = np.random.default_rng(length)
    anchor = rng.integers(97, 101, 48)
    sides = [rng.integers(97, 99, length) for _ in range(4)]  # texts that differ late or early
    span = length - 48 + 1
    pieces, counts, places = [], [], []
    for k in range(60):
        before, after = (sides[rng.integers(4)].copy() for _ in range(2))
        before[: rng.integers(length)] = 97 + k % 7
        after[rng.integers(length) :] = 97 + k % 5
        place = int(rng.integers(0, span))
        first = int(rng.integers(0, min(place, 5) + 1))  # some windows belong to other anchors
        count = place - first + 1 if k % 3 else min(place + 1, 3)
        pieces.append(np.concatenate((before[length - place :], anchor, after))[: count + length - 1].astype(np.uint8))
        counts.append(count)
        places.append(place)
    data, offsets = np.concatenate(pieces), np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
    copies = rng.integers(1, 3, len(pieces))
    found = repeated_spans.repeated_windows(data, offsets, np.array(counts), np.array(places), copies, length)
    windows = [[(p[i : i + length].tobytes(), place - i) for i in range(n)] for p, n, place in zip(pieces, counts, places)]
    seen = Counter(w for own, k in zip(windows, copies) for w in own for _ in range(k))
    assert found.tolist() == [seen[w] > 1 for own in windows for w in own]
