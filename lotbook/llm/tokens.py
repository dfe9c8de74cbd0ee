"""Token ids of whole text columns, encoding each distinct word once.

For vocabularies that never join characters across white space, the ids of a
text are those of its words in a row.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from lotbook.llm import textcols

REMEMBERED_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts by a tokenizer file; remembers up to REMEMBERED_WORDS words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = "<|endoftext|>"
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # word hashes in order
        self.slot = np.zeros(0, np.int64)  # where start and length have each of them
        self.start = self.length = np.zeros(0, np.int64)  # each word's place in ids
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode words: those of lower-case ASCII letters are single units of the model."""
        units = self.tokenizer.model
        ids: list[list[int] | None] = [
            [token.id for token in units.tokenize(w)] if w.isascii() and w.isalpha() and w.islower() else None
            for w in words
        ]
        others = [i for i, own in enumerate(ids) if own is None and self.mark not in words[i]]
        part: list[int] = []
        parts = [part]
        for token in self._encode(self.mark.join(words[i] for i in others)):
            if token == self.mark_id:
                parts.append(part := [])
            else:
                part.append(token)
        for i, own in zip(others, parts):
            ids[i] = own
        ids = [self._encode(w) if own is None else own for w, own in zip(words, ids)]
        length = np.array([len(x) for x in ids], np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(length.sum()))))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.slot = np.insert(self.slot, at, np.arange(len(self.start), len(self.start) + len(hashes)))
        self.start = np.concatenate((self.start, start))
        self.length = np.concatenate((self.length, length))

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @staticmethod
    def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, cut before a full stop or comma that follows a letter, where tokens end anyway."""
        starts, ends, _ = textcols.words(data, offsets)
        stop = np.flatnonzero((data[1:] == 44) | (data[1:] == 46)) + 1
        stop = stop[(data[stop - 1] | 32) - 97 < 26]
        starts = textcols.distinct(np.concatenate((starts, stop)))
        ends = textcols.distinct(np.concatenate((ends, stop)))
        return starts, ends, np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, id offsets per row) of a flat text column."""
        raw = data.tobytes()
        if b"<|" not in raw:  # else lower case could turn a text into a special token
            data = textcols.lower(data)
            raw = data.tobytes()
        starts, ends, rows = self._parts(data, offsets)
        hashes = textcols.span_hashes(data, starts, ends)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        slot = self.slot[at] if len(self.known) else at
        if new.any():
            turn = np.flatnonzero(new)
            turn = turn[np.argsort(hashes[turn], kind="stable")]
            turn = turn[np.concatenate(([True], hashes[turn][1:] != hashes[turn][:-1]))]
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[turn].tolist(), ends[turn].tolist())]
            slot[new] = len(self.start) + np.searchsorted(hashes[turn], hashes[new])
            self._learn(hashes[turn], words)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        length = self.length[slot]
        total = np.concatenate(([0], np.cumsum(length)))
        place = np.arange(total[-1]) + np.repeat(self.start[slot] - total[:-1], length)
        return self.ids[place], total[rows]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
