"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: the position of the smallest
hash among its short substrings.  Equal strings hold equal anchors, so text
around anchors that occur once cannot repeat and is never moved.  What lies
around the others is dealt out by anchor and its suffixes are sorted by
external induced sorting; neighbours with a common prefix of ``length`` bytes
are the repeated strings.  An anchor in very many places would make one sort
grow with the corpus.  The strings around it are told apart by where they hold it:
those of one range share a longer core, by which they are dealt out instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotbook.llm import textcols
from lotbook.llm.induced_sort import CAP, suffix_order
from lotbook.llm.storage import stored

ANCHOR_BYTES = 48
SHARD_BYTES = 4 << 20
#: Places of an anchor beyond which its strings are dealt out by CORES longer cores,
#: or more in a large corpus, so that at most MOST_CROWDED anchors are treated so.
CROWD = 10_000
CORES = 8
MOST_CROWDED = 1_000_000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(hash, first, count, row, place): windows first .. first + count - 1 share this anchor.

    Windows are the strings of ``length`` bytes within a row; ``first`` counts
    from the row's start and the anchor's ``place`` from ``first``.  Of equal hashes
    in a window the first is its anchor.
    """
    size = min(ANCHOR_BYTES, length)
    span = length - size + 1
    n = len(data) - length + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return empty.astype(np.uint64), empty, empty, empty, empty
    starts = np.arange(len(data) - size + 1)
    hashes = textcols.span_hashes(data, starts, starts + size)
    best, where = hashes, starts  # smallest hash from each position on, over a doubling width
    width = 1
    while width < span:
        step = min(width, span - width)
        later = best[step:] < best[: len(best) - step]
        where = np.where(later, where[step:], where[: len(best) - step])
        best = np.minimum(best[step:], best[: len(best) - step])
        width += step
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][rows]
    where = np.where(inside, where[:n], -1)
    cut = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
    counts = np.diff(np.concatenate((cut, [n])))
    real = where[cut] >= 0
    cut, counts = cut[real], counts[real]
    return hashes[where[cut]], cut - offsets[rows[cut]], counts, rows[cut], where[cut] - cut


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` numbers each, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sorted_repeats(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Whether each of ``counts`` windows from each of ``starts`` has an equal among all of them."""
    sizes = counts + length
    text = np.ones(int(sizes.sum()), np.uint16)  # pieces end with 1, bytes are 2 to 257
    at = np.cumsum(sizes) - sizes
    text[_ranges(at, sizes - 1)] = data[_ranges(starts, sizes - 1)].astype(np.uint16) + 2
    order, common = suffix_order(text, 258)
    long = common >= length
    long[:-1] |= long[1:]
    repeated = np.zeros(len(text), bool)
    repeated[order[long]] = True
    return repeated[_ranges(at, counts)]


def by_core(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, places: np.ndarray, length: int, parts: int
) -> tuple[np.ndarray, ...]:
    """(piece, first, count, core): windows of each piece by where they hold the anchor, in ``parts`` ranges.

    Pieces have ``counts`` windows from ``starts`` on and their anchor ``places`` after that.  All
    windows of a range hold the same bytes around the anchor; ``core`` is their hash.
    Equal windows hold the anchor in the same place and have equal cores.
    """
    cuts = np.linspace(0, length - min(ANCHOR_BYTES, length) + 1, parts + 1).astype(int)
    ranges = []
    for low, high in zip(cuts, cuts[1:]):
        first = np.maximum(places - high + 1, 0)
        n = np.minimum(places - low, counts - 1) - first + 1
        own = np.flatnonzero((n > 0) & (high > low))
        anchor = starts[own] + places[own]
        core = textcols.span_hashes(data, anchor - low, anchor - high + 1 + length)
        ranges.append((own, first[own], n[own], textcols.mix(core ^ np.uint64(low + 1))))
    return tuple(np.concatenate(column) for column in zip(*ranges))


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, places: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Whether each of the pieces' first ``counts`` windows also starts elsewhere, one piece after the other.

    ``copies`` says how often each piece occurs in the corpus, ``places`` where its anchor stands.

    Only windows with equal cores and different text around them need to be sorted.
    """
    windows = np.cumsum(counts) - counts
    repeated = np.zeros(int(counts.sum()), bool)
    own, first, n, core = by_core(data, offsets[:-1], counts, places, length, 2)
    if not len(own):
        return repeated
    start = offsets[own] + first
    text = textcols.span_hashes(data, start, start + n + length - 1)
    turn = np.lexsort((text, core))
    own, first, n, core, start, text = (x[turn] for x in (own, first, n, core, start, text))

    new_core = np.concatenate(([True], core[1:] != core[:-1]))
    new_text = new_core | np.concatenate(([True], text[1:] != text[:-1]))
    which, one = np.cumsum(new_text) - 1, np.flatnonzero(new_text)
    often = np.bincount(which, copies[own]) > 1
    group = np.cumsum(new_core)[one]
    wanted = (np.bincount(group)[group] > 1) & (np.bincount(group, ~often)[group] > 0)
    found = np.repeat(often, n[one])
    if wanted.any():
        found[np.repeat(wanted, n[one])] |= sorted_repeats(data, start[one[wanted]], n[one[wanted]], length)
    repeated[_ranges(windows[own] + first, n)] = found[_ranges((np.cumsum(n[one]) - n[one])[which], n)]
    return repeated


def _runs(flags: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, offsets per piece) of runs of true flags within each piece's ``counts`` flags."""
    spaced = np.zeros(len(flags) + len(counts) + 1, np.int8)  # a gap before each piece and one at the end
    begin = np.cumsum(counts + 1) - counts
    spaced[_ranges(begin, counts)] = flags
    edges = np.flatnonzero(np.diff(spaced))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    piece = np.searchsorted(begin, starts, "right") - 1
    offsets = np.searchsorted(piece, np.arange(len(counts) + 1))
    return starts - begin[piece], ends - begin[piece], offsets


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, starts, ends): maximal byte ranges covered by strings that occur again.

    ``docs`` has (doc_id, text), doc_id unique and not null.  A string counts if
    the same ``length`` bytes start anywhere else, in the same document too.
    Documents without such strings, null and short texts have no row.  The sort
    compares up to CAP bytes, so a greater ``length`` is an error.
    """
    if length > CAP:
        raise ValueError(f"length is {length}, but can be {CAP} at most")
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def pieces_of(crowded: Broadcast | None) -> DataFrame:
        """Pieces around every anchor, or with longer cores around the ``crowded`` ones alone."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in textcols.blocks(batch, "text"):
                    hashes, first, count, row, place = anchors(data, offsets, length)
                    if crowded is not None:
                        at = np.flatnonzero(np.isin(hashes.view(np.int64), crowded.value))
                        first, count, row, place = (x[at] for x in (first, count, row, place))
                        own, skipped, count, hashes = by_core(data, first + offsets[row], count, place, length, CORES)
                        first, row, place = first[own] + skipped, row[own], place[own] - skipped
                    begin = first + offsets[row]
                    piece = textcols.span_hashes(data, begin, begin + count + length - 1)
                    ids = rows.column("doc_id").take(pa.array(row))
                    small = (pa.array(x.astype(np.int32)) for x in (first, count, place))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(piece.view(np.int64)), ids, *small],
                        ["anchor", "piece", "doc_id", "first", "count", "place"],
                    )

        found = texts.mapInArrow(find, "anchor long, piece long, doc_id long, first int, count int, place int")
        if crowded is not None:
            found = stored(found, "cores")  # few rows, so reading them again is cheaper than finding them again
        again = found.groupBy("anchor").agg(
            F.count("*").alias("places"), (F.min("piece") < F.max("piece")).alias("varied")
        )
        return stored(found.join(again.where("places > 1"), "anchor"), "anchors")

    found = pieces_of(None)
    crowded = F.col("varied") & (F.col("places") > max(CROWD, found.count() // MOST_CROWDED))
    anchors_to_split = found.where(crowded).select("anchor").distinct().toArrow()["anchor"].to_numpy()
    if len(anchors_to_split):
        finer = pieces_of(docs.sparkSession.sparkContext.broadcast(anchors_to_split))
        found = found.where(~crowded).union(finer)
    # Around an anchor that looks the same everywhere, all is repeated and there is nothing to sort.
    same = found.where("not varied").select(
        "doc_id", F.array(F.struct(F.col("first").alias("start"), F.expr(f"first + count + {length - 1}").alias("end")))
        .alias("spans")
    )
    varied = found.where("varied")
    distinct = varied.groupBy("anchor", "piece").agg(
        F.min(F.struct("doc_id", "first", "count", "place")).alias("at"), F.count("*").alias("copies")
    )
    wanted = distinct.groupBy("at.doc_id").agg(
        F.collect_list(F.struct("anchor", "piece", "at.first", "at.count", "at.place", "copies")).alias("pieces")
    )
    cut = F.expr(f"substring(text, piece.first + 1, piece.count + {length - 1})")
    pieces = (
        texts.join(wanted.hint("shuffle_hash"), "doc_id")
        .select("text", F.explode("pieces").alias("piece"))
        .select("piece.anchor", "piece.piece", "piece.count", "piece.place", "piece.copies", cut.alias("text"))
    )
    shards = max(1, distinct.count() * 3 * length // 2 // SHARD_BYTES)

    def sort_shard(shard: pa.Table) -> pa.Table:
        data, offsets = textcols.flat(shard["text"].combine_chunks())
        count, place, copies = (shard[c].to_numpy().astype(np.int64) for c in ("count", "place", "copies"))
        starts, ends, cuts = _runs(repeated_windows(data, offsets, count, place, copies, length), count)
        lists = [
            pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(x.astype(np.int32)))
            for x in (starts, ends + length - 1)
        ]
        return pa.table([shard["anchor"], shard["piece"], *lists], ["anchor", "piece", "starts", "ends"])

    spans = (
        pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(sort_shard, "anchor long, piece long, starts array<int>, ends array<int>")
        .where("size(starts) > 0")
    )
    shifted = F.transform(F.arrays_zip("starts", "ends"), lambda x: F.struct(
        (x["starts"] + F.col("first")).alias("start"), (x["ends"] + F.col("first")).alias("end")
    ))
    return (
        varied.join(spans, ["anchor", "piece"])
        .select("doc_id", shifted.alias("spans"))
        .union(same)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
        .select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of byte ranges as maximal ranges in order; ranges that touch become one."""
    turn = np.argsort(starts, kind="stable")
    starts, ends = starts[turn], np.maximum.accumulate(ends[turn])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[new], ends[np.concatenate((new[1:], [True]))]


def remove_repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` with its text less all strings of ``length`` bytes that occur again.

    All occurrences go, judged on the texts as given.  ``text`` holds what is
    left, without bytes of characters that a cut went through; n_bytes,
    n_removed, n_spans and kept_sha256 (of all remaining bytes) are added.  A
    null text counts as empty.  Rows without doc_id keep their text.  Other
    columns pass through, except those that have an added name.
    """
    added = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    others = [c for c in docs.columns if c.lower() not in added]
    whole = docs.select(*others, F.col("text").cast("binary").alias("__text"))
    spans = repeated_spans(docs, length).select(
        F.col("doc_id").alias("__id"), F.col("starts").alias("__starts"), F.col("ends").alias("__ends")
    )
    marked = whole.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("__id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, starts, ends in zip(*(batch.column(c) for c in ("__text", "__starts", "__ends"))):
                text = text.as_py() or b""
                removed = n = 0
                kept = text
                if starts.is_valid and len(starts):
                    low, high = merged(starts.values.to_numpy(), ends.values.to_numpy())
                    removed, n = int((high - low).sum()), len(low)
                    bounds = np.concatenate(([0], np.column_stack((low, high)).ravel(), [len(text)]))
                    kept = b"".join(text[a:b] for a, b in bounds.reshape(-1, 2))
                digest = hashlib.sha256(kept).hexdigest()
                if removed:
                    kept = kept.decode("utf-8", "ignore").encode()
                left.append((kept, len(text), removed, n, digest))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            new = [pa.array([x[k] for x in left], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + new, [*others, *added])

    new = "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    schema = StructType([docs.schema[c] for c in others] + StructType.fromDDL(new).fields)
    return marked.select(*others, "__text", "__starts", "__ends").mapInArrow(cut, schema)
