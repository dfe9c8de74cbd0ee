"""External induced suffix sorting with common-prefix lengths.

The suffixes of a text are sorted by sorting a third of them, those that are
smaller than both neighbours, and inducing the rest: once a suffix has its
place, so has the one that starts a position earlier.  What is induced waits in
a priority queue ordered by first character and arrival.  The queue carries
tuples of position and common-prefix length with the entry before, so the
common prefixes come out with the order and no second pass over the text is
needed.  The small problem is solved by the same routine, recursively.

The queue, its output and the text are mapped from unnamed temporary files once
they exceed ``MEMORY_BYTES``: they are written and read front to back per
character, which suits a disk, and vanish with the process.  Run lengths, type
flags and the final order stay in memory, so a text must be a part of a corpus
of bounded size.
"""

from __future__ import annotations

import tempfile

import numpy as np

MEMORY_BYTES = 64 << 20
CAP = 254
SAME = 255


def spooled(size: int, dtype: type) -> np.ndarray:
    """A zeroed array in memory or, when large, in an unnamed file on disk."""
    if size * np.dtype(dtype).itemsize <= MEMORY_BYTES:
        return np.zeros(size, dtype)
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, dtype, "w+", shape=(size,))


class PrefixQueue:
    """Priority queue of (character, arrival) holding positions and common prefixes."""

    def __init__(self, counts: np.ndarray):
        self.start = np.concatenate(([0], np.cumsum(counts)))
        self.head = self.start[:-1].copy()
        self.position = spooled(int(self.start[-1]), np.int32)
        self.common = spooled(int(self.start[-1]), np.uint8)

    def push(self, chars: np.ndarray, positions: np.ndarray, common: np.ndarray) -> None:
        """Append entries that are sorted by character, each after its character's earlier ones."""
        first = np.flatnonzero(np.concatenate(([True], chars[1:] != chars[:-1])))
        own, sizes = chars[first], np.diff(np.concatenate((first, [len(chars)])))
        slots = np.repeat(self.head[own] - first, sizes) + np.arange(len(chars))
        common[first] = np.where(self.head[own] > self.start[own], np.minimum(common[first], 1), 0)
        self.head[own] += sizes
        self.position[slots] = positions
        self.common[slots] = common

    def pop(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """All entries with low <= character < high."""
        part = slice(self.start[low], self.start[high])
        return np.asarray(self.position[part]), np.asarray(self.common[part])


def longer(common: np.ndarray, by: np.ndarray | int) -> np.ndarray:
    """Common prefixes after putting ``by`` equal characters in front."""
    return np.where(common == SAME, SAME, np.minimum(common.astype(np.int64) + by, CAP)).astype(np.uint8)


def range_minima(values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """min(values[after + 1 : upto + 1]) for each pair."""
    if not len(after):
        return np.zeros(0, np.uint8)
    level = np.frexp((upto - after).astype(np.float64))[1] - 1
    table = [values]
    for k in range(int(level.max())):
        step = 1 << k
        longest = table[-1].copy()
        np.minimum(table[-1][:-step], table[-1][step:], out=longest[:-step])
        table.append(longest)
    table = np.concatenate(table)
    base = level.astype(np.int64) * len(values)
    return np.minimum(table[base + after + 1], table[base + upto + 1 - (1 << level)])


def _bounds(smaller: np.ndarray, larger: np.ndarray, size: int) -> list[int]:
    """Cut the alphabet into runs within which no character induces another."""
    if size <= 512:
        return list(range(size + 1))
    source = np.full(size, -1, np.int64)
    turn = np.argsort(smaller, kind="stable")
    source[larger[turn]] = smaller[turn]  # the largest is written last
    cuts, low = [0], 0
    while low < size:
        high, step = low + 1, 64
        while high < size:
            hit = source[high : high + step] >= low
            if hit.any():
                high += int(hit.argmax())
                break
            high, step = high + step, step * 2
        low = min(high, size)
        cuts.append(low)
    return cuts


def _induce(
    text: np.ndarray,
    size: int,
    wanted: np.ndarray,
    run: np.ndarray,
    lead: np.ndarray,
    seeds: np.ndarray,
    seed_common: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ``wanted`` suffixes, each not smaller than its successor, from sorted seeds.

    ``run`` is the number of equal characters that start at each position, ``lead`` that of those before it.
    Returns positions and common prefixes with the wanted suffix before.
    """
    before = np.flatnonzero(wanted[:-1] & (text[:-1] != text[1:]))
    chars = text[before]
    queue = PrefixQueue(np.bincount(chars, minlength=size))
    cuts = _bounds(text[before + 1], chars, size)
    seed_cut = np.searchsorted(text[seeds], cuts)
    total = int(np.count_nonzero(wanted))
    order, order_common, done = spooled(total, np.int32), spooled(total, np.uint8), 0
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        items, common = queue.pop(low, high)
        own = slice(seed_cut[k], seed_cut[k + 1])
        if not len(items) and own.start == own.stop:
            continue
        # Of runs of one character, the suffix with more of them comes later.
        items = items.astype(np.int64)
        if lead[items].any():
            items, common = _with_runs(text, items, common, lead)
        order[done : done + len(items)], order_common[done : done + len(items)] = items, common
        done += len(items)
        placed = np.concatenate((items, seeds[own]))
        common = np.concatenate((common, seed_common[own]))
        if len(items) and own.start < own.stop:
            key = text[placed].astype(np.int64)
            if high > low + 1:
                turn = np.argsort(key, kind="stable")
                placed, common, key = placed[turn], common[turn], key[turn]
                seed = (turn >= len(items)).astype(np.int8)
            else:
                seed = (np.arange(len(placed)) >= len(items)).astype(np.int8)
            seam = np.flatnonzero((np.diff(seed) == 1) & (key[1:] == key[:-1])) + 1
            common[seam] = np.minimum(np.minimum(run[placed[seam]], run[placed[seam - 1]]), CAP)
        back = placed - 1
        source = np.flatnonzero((back >= 0) & wanted[back] & (text[back] != text[placed]))
        if not len(source):
            continue
        back = back[source]
        chars = text[back]
        turn = np.argsort(chars, kind="stable")
        chars, back, source = chars[turn], back[turn], source[turn]
        shared = np.zeros(len(source), np.uint8)
        alike = np.flatnonzero(chars[1:] == chars[:-1]) + 1
        shared[alike] = longer(range_minima(common, source[alike - 1], source[alike]), 1)
        starts = np.flatnonzero(np.concatenate(([True], chars[1:] != chars[:-1])))
        shared[starts] = 1
        queue.push(chars, back, shared)
    return order, order_common


def _with_runs(
    text: np.ndarray, items: np.ndarray, common: np.ndarray, lead: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the suffixes that only put more of the same character in front of ``items``."""
    sizes = lead[items].astype(np.int64) + 1
    source = np.repeat(np.arange(len(items)), sizes)
    more = np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chars = text[items].astype(np.int64)[source]
    turn = np.lexsort((more, chars))  # stable, so items stay in order
    source, more, chars = source[turn], more[turn], chars[turn]
    shared = np.minimum(more, CAP).astype(np.uint8)
    shared[more == 0] = common[source[more == 0]]
    alike = np.flatnonzero((chars[1:] == chars[:-1]) & (more[1:] == more[:-1]) & (more[1:] > 0)) + 1
    shared[alike] = longer(range_minima(common, source[alike - 1], source[alike]), more[alike])
    return items[source] - more, shared


def suffix_order(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, common): sorted suffix positions of ``text`` and common prefixes with the one before.

    Characters are 1 to ``size`` - 1.  ``common`` stops at CAP.
    """
    n = len(text) + 1
    ended = spooled(n, text.dtype)
    ended[:-1] = text
    order, common = _sorted_suffixes(ended, size)
    return order[1:], common[1:]


def _sorted_suffixes(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``suffix_order``, for a text that ends with its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint8)
    change = np.flatnonzero(text[1:] != text[:-1])
    lengths = np.diff(np.concatenate(([-1], change, [n - 1])))
    ends = np.repeat(np.concatenate((change, [n - 1])), lengths).astype(np.int32)
    run = ends - np.arange(n, dtype=np.int32) + 1
    lead = np.repeat(lengths, lengths).astype(np.int32) - run
    rising = np.repeat(np.concatenate((text[change] < text[change + 1], [True])), lengths)
    falling = ~rising
    low = np.flatnonzero(rising[1:] & falling[:-1]).astype(np.int32) + 1

    def induced(seeds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
        down, down_common = _induce(text, size, falling, run, lead, seeds, common)
        mirrored = (size - 1 - text.astype(np.int64)).astype(text.dtype)
        above = np.concatenate(([0], down_common[:0:-1])).astype(np.uint8)
        inner = rising.copy()
        inner[-1] = False
        up, up_common = _induce(mirrored, size, inner, run, lead, down[::-1], above)
        return down, down_common, up[::-1], np.concatenate(([0], up_common[:0:-1])).astype(np.uint8)

    # Name the pieces between low points by their order; equal pieces share a name.
    first = low[np.argsort(text[low], kind="stable")]
    alike = np.concatenate(([False], text[first[1:]] == text[first[:-1]]))
    _, _, up, up_common = induced(first, np.where(alike, SAME, 0).astype(np.uint8))
    is_low = np.zeros(n, bool)
    is_low[low] = True
    name = np.cumsum(up_common != SAME) + 1
    pieces = is_low[up]
    sorted_low, names = up[pieces], name[pieces]
    names = np.cumsum(np.concatenate(([1], (names[1:] != names[:-1]).astype(np.int64)))) if len(names) else names
    if len(names) and names[-1] < len(names):
        spread = spooled(n, np.int32)
        spread[sorted_low] = names
        order, shared = suffix_order(spread[low[:-1]], int(names[-1]) + 1)
        sorted_low = low[order]
        skipped = low[np.minimum(order + shared, len(low) - 1)] - sorted_low
    else:
        skipped = np.zeros(len(sorted_low), np.int32)
    seeds = np.concatenate((low[-1:], sorted_low))
    common = np.concatenate(([0], _common(text, sorted_low, skipped))).astype(np.uint8)
    down, down_common, up, up_common = induced(seeds, common)

    order = np.concatenate((low[-1:], down, up)).astype(np.int32)
    common = np.concatenate(([0], down_common, up_common)).astype(np.uint8)
    chars = text[order]
    turn = np.argsort(chars, kind="stable")
    order, common, chars = order[turn], common[turn], chars[turn]
    seam = np.flatnonzero((chars[1:] == chars[:-1]) & rising[order[1:]] & falling[order[:-1]]) + 1
    common[seam] = np.minimum(np.minimum(run[order[seam]], run[order[seam - 1]]), CAP)
    return order, common


def _common(text: np.ndarray, order: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before, of which ``known`` characters are given."""
    common = np.minimum(known, CAP).astype(np.int64)
    if len(common):
        common[0] = 0
    active = np.flatnonzero(common < CAP)
    active = active[active > 0]
    while len(active):
        a, b = order[active] + common[active], order[active - 1] + common[active]
        active = active[text[a] == text[b]]
        common[active] += 1
        active = active[common[active] < CAP]
    return common
