"""Exact top-k inner-product search with ball trees.

Candidates are dealt into shards; each shard is one ball tree.  A query visits
the nodes with the highest upper bound on the inner product first and stops at
the first bound below its k-th best score so far.  It searches its own shard
first and takes that score along to the others, where most nodes then fall away.

A task holds one shard's tree and lets the queries stream past it, so its memory
does not depend on their number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.llm.storage import stored

SHARD_ROWS = 16_384
# Queries that one task answers; each further block of them reads the shards once more.
BLOCK_QUERIES = 1 << 20
LEAF_ROWS = 128
# No inner product of vectors below this squared length leaves the range of a long.
SQUARED_LENGTH = 2.0**62


@dataclass
class Node:
    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[Node, Node] | None = None


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Tree of balls around ``vectors``, split between two far points."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows].astype(float)
    center = own.mean(0)
    distance = np.sqrt(((own - center) ** 2).sum(1))
    node = Node(center, float(distance.max()), rows)
    if len(rows) > LEAF_ROWS and node.radius > 0:
        a = own[distance.argmax()]
        b = own[((own - a) ** 2).sum(1).argmax()]
        turn = np.argsort(own @ (a - b), kind="stable")
        half = len(rows) // 2
        node.children = ball_tree(vectors, rows[turn[:half]]), ball_tree(vectors, rows[turn[half:]])
    return node


def search(
    tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, k: int, floor: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best rows other than ``own_id``, ties to smaller ids.

    Rows that score below ``floor`` may be missing.
    """
    norm = float(np.sqrt((query.astype(float) ** 2).sum()))

    def bound(node: Node) -> float:
        slack = 1e-9 * (float(np.abs(node.center).max(initial=0)) * len(query) + node.radius)
        return float(query @ node.center) + norm * (node.radius + slack) + 1e-3

    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = -np.inf if floor is None else floor
    queue = [(-bound(tree), 0, tree)]
    pushed = 0
    while queue and -queue[0][0] >= least:
        node = heapq.heappop(queue)[2]
        if node.children:
            for child in node.children:
                pushed += 1
                heapq.heappush(queue, (-bound(child), pushed, child))
            continue
        rows = node.rows[ids[node.rows] != own_id]
        scores = vectors[rows] @ query
        near = scores >= least
        best_ids = np.concatenate((best_ids, ids[rows[near]]))
        best = np.concatenate((best, scores[near]))
        turn = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[turn], best[turn]
        if len(best) == k:
            least = max(least, best[-1])
    return best_ids, best


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """One row per vector, cut or filled up with zeros to ``width``, by default that of the longest."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    longest = int(lengths.max(initial=0))
    rows = np.zeros((len(vectors), longest), np.int64)
    rows[np.arange(longest) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    if (rows.astype(float) ** 2).sum(1).max(initial=0) >= SQUARED_LENGTH:
        raise ValueError("a vector is too long for exact inner products; scale the embeddings down")
    if width is None or width == longest:
        return rows
    return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - longest))))


def _search_shards(k: int):
    """Answer queries from rows sorted so that each shard's candidates come before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, tree = None, [], None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "block", "asks")], 1)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(places)]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if place != tuple(places[start, :2]):
                    place, parts, tree = tuple(places[start, :2]), [], None
                if not places[start, 2]:
                    parts.append(rows.select(["vec_id", "vector"]))
                    continue
                if not parts:
                    continue
                if tree is None:
                    known = pa.Table.from_batches(parts).combine_chunks()
                    vectors, ids = matrix(known["vector"].combine_chunks()), known["vec_id"].to_numpy()
                    tree = ball_tree(vectors)
                asked = matrix(rows.column("vector"), vectors.shape[1])
                floors = rows.column("floor").to_pylist()
                found = []
                for query, own, floor in zip(asked, rows.column("vec_id").to_pylist(), floors):
                    near, scores = search(tree, vectors, ids, query, own, k, floor)
                    found.append((np.full(len(near), own), near, scores))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of every ``every``-th vector.

    ``vectors`` has (vec_id, embedding).  Components become floor(scale * x) and
    scores are exact integers; ties go to the smaller vec_id.  Queries are the
    rows whose vec_id is divisible by ``every``, candidates all rows but the
    query's own.  Vectors that are null or hold null, NaN or infinite components
    take no part, nor do rows without vec_id; rows that repeat id and vector
    count once; a shorter vector is filled up with zeros.  Whole vectors must be
    shorter than 2**31, beyond which scores may not fit a long: that is an error.
    """
    finite = (
        "embedding is not null and vec_id is not null and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(finite).select("vec_id", whole.alias("vector")).distinct()
    rows = stored(rows, "vectors")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    asks = F.col("vec_id") % every == 0
    blocks = max(1, -(-rows.where(asks).count() // BLOCK_QUERIES))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    none = F.lit(None).cast("long")

    known = rows.select("vec_id", "vector", F.lit(False).alias("asks"), none.alias("floor"), home.alias("shard"))
    known = known.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    queries = rows.where(asks).select(
        "vec_id", "vector", F.lit(True).alias("asks"), none.alias("floor"), home.alias("shard"), block.alias("block")
    )
    result = "query_id long, vec_id long, score long"

    def searched(asked: DataFrame) -> DataFrame:
        dealt = known.union(asked).repartition(shards * blocks, "shard", "block")
        return dealt.sortWithinPartitions("shard", "block", "asks").mapInArrow(_search_shards(k), result)

    found = searched(queries)
    if shards > 1:
        found = stored(found, "near")
        reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("reached")
        )
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
        away = (
            queries.join(reached, "vec_id", "left")
            .withColumn("other", others)
            .where("other != shard")
            .select("vec_id", "vector", "asks", F.col("reached").alias("floor"), F.col("other").alias("shard"), "block")
        )
        found = found.union(searched(away))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
