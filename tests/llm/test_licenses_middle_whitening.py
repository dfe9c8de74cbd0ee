"""License scans, fill-in-the-middle texts and whitening against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from lotbook.llm import licenses, middle, whitening
from lotbook.llm.licenses import NOTICES, PHRASES, scan_licenses
from lotbook.llm.middle import fill_in_middle
from lotbook.llm.whitening import whiten

CLASHING = "doc_id long, text string, N string, labels int, form string, score string"


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(words: list[str]) -> list[tuple[int, str]]:
    found = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return sorted(found)


@pytest.fixture(scope="module")
def license_texts() -> list[str | None]:
    """Invented texts that name licenses, or nearly do, at every place of a block."""
    rng = random.Random(3)
    names = ["MIT License", "mit-license", "the GNU General\nPublic License", "CC BY-NC 4.0", "Apache License,", "MIT the license", "éMIT License"]
    texts: list[str | None] = [None, "", "mit", "MIT License", "cc by cc by", " ,;"]
    for n in (5, 250, 254, 255, 256, 257, 510, 512, 1100, 3000):
        own = ["".join(rng.choices("abcdé", k=4)) for _ in range(n)]
        for _ in range(3):
            own.insert(rng.randrange(n), rng.choice(names))
        own.insert(min(n, 254), "GNU General Public License")
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("part_bytes", [licenses.PART_BYTES, 500])
def test_license_names_are_found_in_every_place(spark, license_texts, monkeypatch, part_bytes):
    if part_bytes == 500:  # long texts in parts, in this process
        monkeypatch.setattr(licenses, "PART_BYTES", part_bytes)
        index = licenses.TemplateIndex(licenses.templates(PHRASES, {}, {}), {})
        for text in license_texts[6:]:
            data = np.frombuffer(text.encode(), np.uint8)
            found, n_words = set(), 0
            for part, starts, ends, rows, before in licenses.passages(data, np.array([0, len(data)])):
                n_words = before + len(starts)
                found |= {(before + w, t.label) for _, t, w, _ in licenses.found_templates(index, part, starts, ends, rows)}
            assert (n_words, sorted(found)) == (len(words_of(text)), places(words_of(text)))
        return
    docs = spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in enumerate(license_texts)] * 2, CLASHING)
    rows = scan_licenses(docs).collect()
    assert len(rows) == 2 * len(license_texts)
    for row in rows:
        words = words_of(license_texts[row.doc_id])
        expected = places(words)
        assert (row.n_words, row.n_base) == (len(words), len(expected))
        assert (row.first_word, row.last_word) == ((expected[0][0], expected[-1][0]) if expected else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in expected}))
        assert set(row.labels.split(",")) >= set(row.base_labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)


def test_notices_are_found_when_most_words_are_there(spark):
    rng = random.Random(1)
    texts, expected = [], []
    for label, notice in NOTICES.items():
        own = notice.split()
        distinct = set(words_of(notice))
        for dropped in (0, 0.1, 0.19, 0.25, 0.5):
            gone = set(rng.sample(sorted(distinct), int(dropped * len(distinct))))
            kept = [w for w in words_of(notice) if w not in gone]
            filler = ["filler%d" % rng.randrange(99) for _ in range(rng.randrange(600))]
            at = rng.randrange(len(filler) + 1)
            texts.append(" ".join(filler[:at] + kept + filler[at:]))
            expected.append((label, len(set(kept)) / len(distinct)))
        assert len(own) <= licenses.STEP_WORDS
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        label, share = expected[row.doc_id]
        blocks = [b for b in row.notices if b.label == label]
        assert bool(blocks) == (share >= 0.8)
        assert all(b.share == pytest.approx(share) for b in blocks)
        assert (label in row.labels.split(",")) or share < 0.8


def test_filters_drop_no_block_that_holds_a_template():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)]
    notices = {str(k): " ".join(rng.sample(vocabulary, rng.randrange(2, 15))) for k in range(12)}
    wanted = licenses.templates({}, {}, notices)
    index = licenses.TemplateIndex(wanted, {w.encode(): rng.randrange(9) for w in vocabulary})
    blocks = [sorted(rng.sample(range(len(index.vocabulary)), rng.randrange(1, 25))) for _ in range(500)]
    pairs = np.array([(b, rank) for b, ranks in enumerate(blocks) for rank in ranks])
    found = set(zip(*(x.tolist() for x in index.candidates(*pairs.T))))
    holding = {
        (b, k)
        for b, ranks in enumerate(blocks)
        for k, t in enumerate(wanted)
        if len({index.vocabulary[r] for r in ranks} & set(t.words)) >= t.needed
    }
    assert holding <= found
    assert len(found) < len(blocks) * len(wanted) / 2


def test_middles_are_cut_out_and_restored(spark):
    texts = ["", None, "\n", "one", "a\nb", "a\r\nb\n\nç\n", "keep <M> this", "<S", "x\n" * 5000 + "end é"] + [f"line {i}\n" * i for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in enumerate(texts)] + [(None, "q\n", *"x", 1, "y", "z")], CLASHING)
    rows = fill_in_middle(docs).collect()
    assert len(rows) == len(texts) + 1
    forms = set()
    for row in rows:
        if row.doc_id is None:
            continue
        text = texts[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        draws = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle_part, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or "<M>" in text:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle_part), f"<S>{suffix}<P>{prefix}<M>{middle_part}")
        else:
            expected = ("psm", len(prefix), len(middle_part), f"<P>{prefix}<S>{suffix}<M>{middle_part}")
        forms.add(expected[0])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(lines), *expected)
        assert row.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert forms == {"plain", "spm", "psm"}
    plain = fill_in_middle(docs, share=0).collect()
    assert {r.form for r in plain} == {"plain"}


def test_cutting_pieces_keeps_their_bytes():
    pieces = [middle.Piece(memoryview(b"abcdef"), 1, 5), middle.Piece(memoryview(b"xyz"), 0, 3)]
    parts = middle.cut(pieces, [0, 2, 5, 7])
    assert [bytes(p.bytes()) for p in parts] == [b"", b"bc", b"de", b"x", b"yz", b""]


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 300])
def test_cross_products_are_exact(rows):
    rng = np.random.default_rng(rows)
    x = rng.integers(-(2**40), 2**40, (rows, 5)) * np.array([0, 1, 1, 1, 1]) // np.array([1, 1, 2**20, 2**38, 1])
    own = np.column_stack((x, np.ones(rows, np.int64))).astype(object)
    assert (whitening.cross_products(x) == own.T @ own).all()


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 10)) + rng.normal(size=(500, 10)) / 9).astype("float32")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 10, [float("nan")] * 10, [1.0] * 9 + [float("-inf")], [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(900 + i, v, "y") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    found = sorted(whiten(frame, 8).collect())
    assert [r.vec_id for r in found] == list(range(500))
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    centred = len(x) * x - x.sum(0)
    assert [int(r.deviation) for r in found] == (centred**2).sum(1).tolist()
    whitened = np.array([r.whitened for r in found])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(8), atol=1e-8)
    assert found[0].identity_error < 1e-8 and found[0].n == 500
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found[0].explained, variances[:8] / variances.sum())


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    (row,) = whiten(spark.createDataFrame([(1, [0.5, 0.25])], schema)).collect()
    assert (row.n, row.deviation, row.whitened, row.explained) == (1, 0, [None, None], [0.0, 0.0])
    line = whiten(spark.createDataFrame([(i, [i / 4, i / 2]) for i in range(5)], schema)).collect()
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in line)
    with pytest.raises(Exception, match="must lie between"):
        whiten(spark.createDataFrame([(1, [1e30])], schema))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], CLASHING)
    assert scan_licenses(docs).count() == fill_in_middle(docs).count() == 0
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
