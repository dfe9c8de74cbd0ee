"""Fill-in-the-middle training texts by piece tables.

A document is a list of pieces, each a stretch of an immutable buffer: the
text's bytes or the marks.  Cutting splits pieces, arranging permutes them, and
output and checksums stream the stretches in order; text is copied only where a
caller wants the output as a column.  ``restore`` undoes an arrangement from the
output and its form alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.llm import textcols

MARKS = (b"<P>", b"<S>", b"<M>")  # stand before prefix, suffix and middle
#: form: order of the three marks (0 to 2), prefix (3), middle (4) and suffix (5).
FORMS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}


class Piece(NamedTuple):
    """Bytes ``start`` to ``stop`` of a buffer."""

    buffer: memoryview
    start: int
    stop: int

    def bytes(self) -> memoryview:
        return self.buffer[self.start : self.stop]


MARK_PIECES = [Piece(memoryview(mark), 0, len(mark)) for mark in MARKS]


def cut(pieces: Iterable[Piece], places: list[int]) -> list[Piece]:
    """The pieces, split so that one begins at each of the ascending ``places``."""
    out, at, places = [], 0, list(places)
    for piece in pieces:
        end = at + piece.stop - piece.start
        while places and places[0] <= end:
            middle = piece.start + places.pop(0) - at
            out.append(Piece(piece.buffer, piece.start, middle))
            at += middle - piece.start
            piece = Piece(piece.buffer, middle, piece.stop)
        out.append(piece)
        at = end
    return out


def restore(output: bytes, form: str) -> list[Piece]:
    """Pieces of the text that an output was made from."""
    pieces = [Piece(memoryview(output), 0, len(output))]
    if form == "plain":
        return pieces
    places, order = [0], FORMS[form]
    for part in order:
        if part < len(MARKS):
            at = output.index(MARKS[part], places[-1])
            places += [at, at + len(MARKS[part])]
    arranged = cut(pieces, places[1:])[1:]
    return [arranged[order.index(part)] for part in (3, 4, 5)]


def line_ends(text: np.ndarray) -> np.ndarray:
    """End of each line, its line feed included."""
    ends = np.flatnonzero(text == 10) + 1
    return ends if not len(text) or text[-1] == 10 else np.append(ends, len(text))


def sha256(pieces: Iterable[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.bytes())
    return digest.hexdigest()


def characters(piece: Piece) -> int:
    """Code points of a piece of UTF-8."""
    return len(str(piece.bytes(), "utf-8"))


ADDED = (
    "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string, output string"
)


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, spm_share: int = 50) -> DataFrame:
    """``docs`` with each ``text`` rearranged for fill-in-the-middle training.

    ``output`` holds a text's prefix, middle and suffix, cut between lines at two
    places drawn from a hash of ``seed`` and ``doc_id``, in the order prefix,
    suffix, middle (``form`` psm) or suffix, prefix, middle (spm, for ``spm_share``
    percent).  Texts that hold a mark, empty and null ones (taken as empty), and
    all but ``share`` percent of the others stay as they are (plain), with null
    ``prefix_chars`` and ``middle_chars``.  ``restored_sha256`` is the checksum of
    the text rebuilt from output and form.

    A null doc_id counts as an empty one; rows with equal doc_id are cut by the same
    draws.  Columns of ``docs`` with the names of added columns are replaced; every
    row is returned.
    """

    def arrange(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = textcols.flat(batch.column("text"))
        rows = []
        for key, start, stop in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
            text = data[start:stop]
            whole = text.tobytes()
            ends = line_ends(text)
            draw = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
            first, second, chance, order = (int.from_bytes(draw[i : i + 4], "big") for i in range(0, 16, 4))
            pieces = [Piece(memoryview(whole), 0, len(whole))]
            if not whole or any(mark in whole for mark in MARKS) or chance % 100 >= share:
                form, lengths = "plain", (None, None)
            else:
                form = "spm" if order % 100 < spm_share else "psm"
                units = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
                parts = cut(pieces, [int(ends[n - 1]) if n else 0 for n in units])
                lengths = characters(parts[0]), characters(parts[1])
                pieces = [(MARK_PIECES + parts)[part] for part in FORMS[form]]
            output = b"".join(piece.bytes() for piece in pieces)
            rebuilt = restore(output, form)
            rows.append((len(ends), form, *lengths, sha256(pieces), sha256(rebuilt), output))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        return [*arrays[:-1], arrays[-1].cast(pa.string())]

    return textcols.extended(docs, ADDED, arrange)
