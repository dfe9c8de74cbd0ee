"""The pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_stages_keep_columns_and_clean_documents(spark, scratch_dir):
    passage = _text(1000, 60)
    texts = [_text(i) for i in range(20)]
    texts += [texts[0], texts[1] + " more", _text(50) + " " + passage, _text(51) + " " + passage]
    texts += [None, "", " ".join(w + "***" for w in _text(60).split())]
    rows = [(i, t, "en", f"s{i % 2}" if i else None, 0, "own", 7, "x") for i, t in enumerate(texts)]
    rows += [rows[2], (None, _text(70), None, None, None, None, None, None)]
    names = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int, copies string"
    spark.createDataFrame(rows, names).write.parquet(scratch_dir + "/documents.parquet")

    docs = start = spark.read.parquet(scratch_dir + "/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.dtypes == start.dtypes, name
        path = f"{scratch_dir}/{len(seen)}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        seen.append(docs.collect())
    good, single, cut, mixed = seen
    assert {r.doc_id for r in good} == {*range(24), None}
    assert {r.doc_id for r in single} == {*range(20), 22, 23, None}
    assert all(r.kept in ("own", None) and r.n_words in (7, None) for r in cut)
    left = {r.doc_id: r.text for r in cut}
    assert left[22].strip() == _text(50) and left[23].strip() == _text(51)
    assert left[5] == texts[5]
    assert {r.doc_id for r in mixed} <= set(left)
    places = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert places.count() == len(mixed)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(mixed)
