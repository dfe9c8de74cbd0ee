"""Whole Arrow text columns as flat byte arrays: words, hashes and per-row sums.

A column of texts is one byte buffer plus row offsets, so counting or hashing
every word of a few thousand documents is a handful of array operations.
``blocks`` cuts a record batch into runs of rows of about a megabyte, which
bounds the temporary arrays; only a single longer row exceeds that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Table:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, BLOCK_BYTES * 2)
            cls.up, cls.down = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 1 << 64))
        return cls.up, cls.down


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string or binary column; a null row is empty."""
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    wide = str(column.type).startswith("large")
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows of about BLOCK_BYTES of text: (rows, bytes, row offsets)."""
    if not batch.num_rows:
        return
    data, offsets = flat(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        own = offsets[start : stop + 1]
        yield batch.slice(start, stop - start), data[own[0] : own[-1]], own - own[0]
        start = stop


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per byte or word) within each row."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def words(
    data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word offsets per row) of runs of bytes other than those ``apart`` (ASCII white space)."""
    inside = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span [start, end)."""
    up, down = _Table.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``size`` words within a row.

    A row with fewer words, but at least one, has a single run of all its words.
    """
    n = len(hashes)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out[: n - k] += hashes[k:] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(n) + size <= offsets[1:][rows]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        own = hashes[offsets[row] : offsets[row + 1]]
        total = sum(int(h) * pow(_BASE, 2 * k + 3, 1 << 64) for k, h in enumerate(own)) + len(own)
        out[offsets[row]] = total & _MASK
    keep[offsets[short]] = True
    return mix(out[keep]), rows[keep]


def extended(frame: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``frame`` with the columns of the DDL string ``added``, computed batch by batch.

    ``compute`` gets a record batch of at most about BLOCK_BYTES of ``text`` (or
    one row) and returns the new columns.  Columns of ``frame`` that have an
    added name, in any case, are replaced.
    """
    names = [field.name for field in StructType.fromDDL(added).fields]
    taken = {name.lower() for name in names}
    kept = [c for c in frame.columns if c.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in blocks(batch, "text"):
                columns = [rows.column(c) for c in kept] + compute(rows)
                yield pa.RecordBatch.from_arrays(columns, [*kept, *names])

    fields = [frame.schema[c] for c in kept] + StructType.fromDDL(added).fields
    return frame.mapInArrow(run, StructType(fields))
