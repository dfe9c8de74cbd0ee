"""License notices in texts by an exact set-similarity join.

A text is read as overlapping blocks of words.  A block holds a notice if it has
at least CONTAINED percent of the notice's distinct words; short phrases need all
their words, next to each other.  The join looks at few blocks closely:

* words are ordered by their frequency in the whole corpus, rarest first;
* a block that shares enough words with a template also shares one of the
  rarest words of both (prefix filter), has enough words itself (length filter),
  and has enough of them left behind every shared word (positional filter);
* blocks that pass are compared with the template word by word.

The filters only drop pairs that cannot meet the threshold, so every block that
does is found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm import textcols

CONTAINED = 80
STEP_WORDS = 256  # a block is two steps; a template has one at most
PART_BYTES = textcols.BLOCK_BYTES

#: phrase: its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More phrases, which do not count as places of a license name.
VARIANTS = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
}
#: label: the notice that authors put into their files.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary""",
}

_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_CUT = re.compile(rb"[\x00-\x2F]")  # where a long text may be cut, in either case
_APART = np.array([bool(_GAP.match(bytes([byte]))) for byte in range(256)])


@dataclass(frozen=True)
class Template:
    """Words to look for; ``phrase`` means all of them in this order."""

    label: str
    words: tuple[bytes, ...]
    phrase: bool
    base: bool = False

    @property
    def needed(self) -> int:
        distinct = len(set(self.words))
        return distinct if self.phrase else -(-CONTAINED * distinct // 100)


def templates(phrases: dict[str, str], variants: dict[str, str], notices: dict[str, str]) -> list[Template]:
    def words(text: str) -> tuple[bytes, ...]:
        found = tuple(w for w in _GAP.split(text.encode().lower()) if w)
        if not 0 < len(found) <= STEP_WORDS:
            raise ValueError(f"a template must have 1 to {STEP_WORDS} words, not {len(found)}")
        return found

    return [
        *(Template(label, words(text), True, True) for text, label in phrases.items()),
        *(Template(label, words(text), True) for text, label in variants.items()),
        *(Template(label, words(text), False) for label, text in notices.items()),
    ]


class TemplateIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: list[Template], counts: dict[bytes, int]):
        self.templates = templates
        self.vocabulary = sorted({w for t in templates for w in t.words}, key=lambda w: (counts.get(w, 0), w))
        rank = {word: i for i, word in enumerate(self.vocabulary)}
        data, offsets = textcols.flat(pa.array(self.vocabulary, pa.binary()))
        hashes = textcols.span_hashes(data, offsets[:-1], offsets[1:])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.needed = np.array([t.needed for t in templates])
        self.sizes = np.array([len(set(t.words)) for t in templates])
        entries = sorted(
            (word, number, place)
            for number, t in enumerate(templates)
            for place, word in enumerate(sorted(rank[w] for w in set(t.words))[: self.sizes[number] - t.needed + 1])
        )
        words, self.entry_template, self.entry_place = np.array(entries).T
        self.entries = np.searchsorted(words, np.arange(len(rank) + 1))

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the order of frequencies, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def candidates(self, block: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(block, template) pairs that the filters leave.

        ``block`` and ``rank`` list each block's distinct template words, both ascending.
        """
        first = np.searchsorted(block, block)
        size = np.searchsorted(block, block, "right") - first
        left = size - (np.arange(len(block)) - first)
        count = np.diff(self.entries)[rank]
        word = np.repeat(np.arange(len(block)), count)
        entry = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + self.entries[rank[word]]
        template = self.entry_template[entry]
        needed = self.needed[template]
        in_prefix = (size[word] >= needed) & (left[word] >= needed)
        word, entry, template, needed = (x[in_prefix] for x in (word, entry, template, needed))
        if not len(word):
            return word, template

        pair = block[word] * len(self.templates) + template
        turn = np.argsort(pair, kind="stable")
        pair, word, entry, template, needed = (x[turn] for x in (pair, word, entry, template, needed))
        starts = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        shared = np.arange(len(pair)) - np.repeat(starts, np.diff(np.append(starts, len(pair))))
        most = shared + np.minimum(left[word], self.sizes[template] - self.entry_place[entry])
        kept = starts[np.minimum.reduceat(most - needed, starts) >= 0]
        return block[word[kept]], template[kept]


def passages(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """(bytes, word starts, word ends, word offsets per row, words before) of texts in lower case.

    A single text of over PART_BYTES comes in parts that overlap by STEP_WORDS words.
    """
    at, before, size = 0, 0, PART_BYTES if len(offsets) == 2 else len(data)
    while True:
        gap = _CUT.search(data, at + size) if at + size < len(data) else None
        stop = gap.start() if gap else len(data)
        part = textcols.lower(data[at:stop])
        rows = offsets if len(offsets) > 2 else np.array([0, len(part)])
        starts, ends, rows = textcols.words(part, rows, _APART)
        if stop < len(data) and len(starts) <= STEP_WORDS:
            size *= 2
            continue
        yield part, starts, ends, rows, before
        if stop == len(data):
            return
        at += int(starts[-STEP_WORDS])
        before += len(starts) - STEP_WORDS


def found_templates(
    index: TemplateIndex, part: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, Template, int, float]]:
    """(row, template, first word, share of the template's words) of every match.

    The first word is that of the phrase, or of the block that holds a notice.
    """
    rank = index.ranks(textcols.span_hashes(part, starts, ends))
    known = np.flatnonzero(rank >= 0)
    row = np.searchsorted(rows, known, "right") - 1
    steps = -(-np.diff(rows) // STEP_WORDS)
    blocks = np.cumsum(np.maximum(steps - 1, 1))
    first_block = blocks - np.maximum(steps - 1, 1)
    step = (known - rows[row]) // STEP_WORDS
    own = step < np.maximum(steps[row] - 1, 1)
    key = np.concatenate(((first_block[row] + step)[own], (first_block[row] + step - 1)[step > 0]))
    key = textcols.distinct(key * len(index.vocabulary) + np.concatenate((rank[known][own], rank[known][step > 0])))
    for block, number in zip(*index.candidates(key // len(index.vocabulary), key % len(index.vocabulary))):
        template = index.templates[number]
        owner = int(np.searchsorted(blocks, block, "right"))
        begin = int(rows[owner] + (block - first_block[owner]) * STEP_WORDS)
        end = min(begin + 2 * STEP_WORDS, int(rows[owner + 1]))
        words = [part[a:b].tobytes() for a, b in zip(starts[begin:end], ends[begin:end])]
        begin -= int(rows[owner])
        if template.phrase:
            length = len(template.words)
            for at in range(len(words) - length + 1):
                if tuple(words[at : at + length]) == template.words:
                    yield owner, template, begin + at, 1.0
        else:
            shared = len(set(template.words) & set(words))
            if shared >= template.needed:
                yield owner, template, begin, shared / len(set(template.words))


FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "notices array<struct<label: string, word: long, share: double>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    variants: dict[str, str] = VARIANTS,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """``docs`` with the licenses that each ``text`` names or grants.

    ``n_base``, ``first_word`` and ``last_word`` are the number of places of
    ``phrases`` and the first word of the first and last one; ``base_labels``
    their labels.  ``labels`` adds those of ``variants`` and ``notices``, ``score``
    is the largest share of a template found, and ``notices`` lists the blocks
    that hold a notice.  Null and empty texts have no words and no labels, rows
    without matches empty labels and the score 0.  Columns of ``docs`` with the
    names of added columns are replaced; every row is returned.

    Counts of the templates' own words are all that reaches the driver.
    """
    wanted = templates(phrases, variants, notices)
    unordered = TemplateIndex(wanted, {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(unordered.vocabulary) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in textcols.blocks(batch, "text"):
                for part, starts, ends, _, _ in passages(data, offsets):
                    rank = unordered.ranks(textcols.span_hashes(part, starts, ends))
                    total += np.bincount(rank + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(unordered.vocabulary, pa.binary()), pa.array(total[1:])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    index = TemplateIndex(wanted, {bytes(r.word): r.n for r in counts.collect()})

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = textcols.flat(batch.column("text"))
        n_words = np.zeros(batch.num_rows, np.int64)
        places, base, labels, shares, blocks = (defaultdict(set) for _ in range(5))
        for part, starts, ends, rows, before in passages(data, offsets):
            n_words = before + np.diff(rows)
            for row, template, word, share in found_templates(index, part, starts, ends, rows):
                labels[row].add(template.label)
                shares[row].add(share)
                if template.base:
                    base[row].add(template.label)
                    places[row].add((before + word, template.words))
                elif not template.phrase:
                    blocks[row].add((template.label, before + word, share))
        every = range(batch.num_rows)
        first = [min(places[r])[0] if places[r] else None for r in every]
        last = [max(places[r])[0] if places[r] else None for r in every]
        return [
            pa.array(n_words),
            pa.array([len(places[r]) for r in every], pa.int64()),
            pa.array(first, pa.int64()),
            pa.array(last, pa.int64()),
            pa.array([",".join(sorted(base[r])) for r in every]),
            pa.array([",".join(sorted(labels[r])) for r in every]),
            pa.array([max(shares[r], default=0.0) for r in every], pa.float64()),
            pa.array(
                [[dict(zip(("label", "word", "share"), b)) for b in sorted(blocks[r])] for r in every],
                pa.list_(pa.struct({"label": pa.string(), "word": pa.int64(), "share": pa.float64()})),
            ),
        ]

    return textcols.extended(docs, FOUND, scan)
