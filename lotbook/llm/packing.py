"""Packing tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut; the pieces of a shard are placed best
fit, longest first, and a local search then empties the last bins: it moves a
piece, or swaps one or two pieces for a shorter one, from the emptiest bin into
a fuller one, so that the sum of squared fills grows with every step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm import textcols
from lotbook.llm.storage import stored
from lotbook.llm.tokens import vocabulary, word_encoder

SHARD_PIECES = 50_000
GIVERS, PASSES = 16, 20


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions: longest piece first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(piece)
        else:
            room, at = capacity, len(bins)
            bins.append([piece])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _exchange(giver: list[int], taker: list[int], lengths: list[int], room: int) -> tuple[int, list[int], list[int]]:
    """(gain, pieces to give, pieces to get back) that fills ``taker`` most, within its room."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    gifts = [[a] for a in giver] + [[a, b] for i, a in enumerate(giver) for b in giver[:i]]
    for gift in gifts:
        size = sum(lengths[a] for a in gift)
        if len(gift) == 1 and best[0] < size <= room:
            best = (size, gift, [])
        for back in taker:
            if best[0] < size - lengths[back] <= room:
                best = (size - lengths[back], gift, [back])
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fewer bins for the same pieces where exchanges can empty one.

    The GIVERS emptiest bins give to all fuller ones, in up to PASSES passes.
    """
    fewest = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    for _ in range(PASSES):
        order = sorted((i for i in range(len(bins)) if fill[i] < capacity), key=fill.__getitem__)
        moved = False
        for giver in order[:GIVERS] if len(bins) > fewest else []:
            for taker in reversed(order):
                while taker != giver and capacity > fill[taker] >= fill[giver] > 0:
                    gain, gift, back = _exchange(bins[giver], bins[taker], lengths, capacity - fill[taker])
                    if not gain:
                        break
                    bins[taker] = [i for i in bins[taker] if i not in back] + gift
                    bins[giver] = [i for i in bins[giver] if i not in gift] + back
                    fill[taker] += gain
                    fill[giver] -= gain
                    moved = True
        if not moved:
            break
        bins, fill = [b for b in bins if b], [f for f in fill if f]
    return bins


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and ``end_id``, cut at ``capacity``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows, data, offsets in textcols.blocks(batch, "text"):
                ids, cuts = encoder.encode(data, offsets)
                out: list[tuple[int, int, int, int, int]] = []
                for row, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity]
                        out.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, piece, start, length, crc = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every row.

    ``tokenizer`` is a file whose vocabulary never crosses white space, by
    default ``word_bpe_49k.json`` in TOKENIZER_DIR.  A null or empty text is
    ``end_id`` alone.  Repeated rows are packed as often as they come.  Pieces
    of a sequence follow each other without gaps; sequences hold at most
    ``capacity`` tokens.  Other columns are ignored.

    Shards of about SHARD_PIECES pieces are packed on their own, which leaves
    at most about one bin more in each than packing all together.
    """
    tokenizer = tokenizer or vocabulary("word_bpe_49k.json")
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    shards = -(-pieces.count() // SHARD_PIECES)

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "start", "ids_crc32")])
        lengths = shard["length"].to_pylist()
        bins = [[i] for i, n in enumerate(lengths) if n == capacity]
        short = [i for i, n in enumerate(lengths) if n < capacity]
        sizes = [lengths[i] for i in short]
        bins += [[short[i] for i in b] for b in empty_bins(best_fit(sizes, capacity), sizes, capacity)]
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        sequence += shard["shard"][0].as_py() << 32
        return shard.drop(["shard"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)
        )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(shards, 1)))
    return pieces.withColumn("shard", dealt).groupBy("shard").applyInArrow(pack, schema)
