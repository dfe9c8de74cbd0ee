"""Near-duplicate documents by MinHash banding and sequential Bayesian verification.

A document is the set of its word shingles.  Documents with the same set are
one class from the start.  Banded MinHash keys propose which classes may be
similar; families of classes joined by shared keys are then verified where
their full sets lie together: signatures are compared batch by batch, a pair is
dropped as soon as the posterior probability of its reaching the threshold
falls below ``miss``, and what survives is confirmed on the full sets.

Text that many pages share can join a large part of a corpus into one family.
Such a family is first taken apart: only the signatures of classes that share a
key are compared, and what their surviving pairs join is a family of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm import textcols
from lotbook.llm.components import connected_components
from lotbook.llm.storage import stored

BANDS, ROWS = 30, 5
BATCH = 30
FAMILY_ROWS = 4096
_SLOPES = np.random.default_rng(20).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of BANDS * ROWS hash functions."""
    low = np.full(len(_SLOPES), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[start : start + 1024, None] * _SLOPES).min(0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def band_keys(marks: np.ndarray) -> np.ndarray:
    """One hash per band of a signature; similar sets share at least one."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in marks.reshape(BANDS, ROWS).astype(np.uint64).T:
        key = textcols.mix(key * np.uint64(0x100000001B3) + column)
    return key.view(np.int64)


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the sorted distinct shingle hashes of each; empty without words."""
    for rows, data, offsets in textcols.blocks(batch, "text"):
        data = textcols.lower(data)
        starts, ends, counts = textcols.words(data, offsets)
        hashes, owner = textcols.windows(textcols.span_hashes(data, starts, ends), counts, size)
        cuts = np.searchsorted(owner, np.arange(1, rows.num_rows))
        yield rows, [textcols.distinct(part) for part in np.split(hashes, cuts)]


@lru_cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """Per batch of hashes compared so far, the fewest matches with which a pair goes on.

    The similarity has a uniform prior, so after m matches among n hashes it is
    Beta(m + 1, n - m + 1); below the bound, the chance that it reaches the
    threshold is under ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            scale = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1)
            density = np.exp(scale + m * np.log(grid) + (n - m) * np.log1p(-grid))
            if density[grid >= threshold].mean() * (grid >= threshold).mean() >= miss:
                bounds.append(m)
                break
    return tuple(bounds)


def joined(
    marks: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    miss: float,
    split: int | None = None,
    confirm: Callable[[int, int], bool] = lambda x, y: True,
) -> np.ndarray:
    """Root position of each set after joining all pairs whose signatures survive and that ``confirm`` accepts.

    A pair already joined through others is not compared.  With ``split``, only
    pairs of one set before that position and one after it count.
    """
    n = len(sizes)
    root = np.arange(n)
    bounds = least_matches(percent / 100, miss)
    for x in range(1 if split is None else split, n):
        others = np.flatnonzero(root[: x if split is None else split] != root[x])
        small, large = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
        others = others[100 * small >= percent * large]
        matches = np.zeros(len(others), np.int64)
        for k, least in enumerate(bounds):
            if not len(others):
                break
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (marks[others, part] == marks[x, part]).sum(1)
            others, matches = others[matches >= least], matches[matches >= least]
        for y in others[np.argsort(-matches, kind="stable")]:
            if root[y] != root[x] and confirm(x, y):
                root[root == max(root[x], root[y])] = min(root[x], root[y])
    return root


def linked(sets: list[np.ndarray], percent: int, miss: float, split: int | None = None) -> np.ndarray:
    """Root position of each set after joining all pairs of similarity >= percent / 100; see :func:`joined`."""
    sizes = np.array([len(s) for s in sets])

    def similar(x: int, y: int) -> bool:
        at = np.searchsorted(sets[y], sets[x])
        shared = int((sets[y][np.minimum(at, sizes[y] - 1)] == sets[x]).sum())
        return 100 * shared >= percent * (int(sizes[x] + sizes[y]) - shared)

    return joined(np.array([signature(s) for s in sets]), sizes, percent, miss, split, similar)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Words are runs of bytes other than ASCII white space, A-Z in lower case.
    ``component_id`` is the smallest doc_id reachable over links of Jaccard
    similarity >= ``percent`` / 100; ``kept`` marks that document.  A text with
    fewer than ``shingle_words`` words is one shingle; null, empty and blank
    texts have none and link with nothing.  Rows that repeat a doc_id are
    returned as often as they come.  Rows without doc_id are returned with a
    null component and are kept.  Other columns of ``docs`` are ignored.

    The chance to miss a link is that of banding (under 1e-5 at a similarity of
    0.8, falling steeply above) plus ``miss`` for pairs near the threshold.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in shingle_sets(batch, shingle_words):
                sums = [int(s.sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                mixed = [int(textcols.mix(s).sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                keys = [band_keys(signature(s)) if len(s) else np.zeros(0, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        pa.array(np.array(mixed, np.uint64).view(np.int64)),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "sum", "mixed", "keys"],
                )

    schema = "doc_id long, n_shingles long, sum long, mixed long, keys array<long>"
    described = stored(texts.mapInArrow(describe, schema), "shingles")
    same = ["n_shingles", "sum", "mixed"]
    classes = (
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    )
    leaders = described.join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"
    ).select("doc_id", F.explode("keys").alias("key"))
    buckets = leaders.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    proposed = leaders.join(buckets.where("first < last"), "key")
    families = stored(
        connected_components(proposed.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))),
        "families",
    )
    families = _taken_apart(texts, families, shingle_words, percent, miss)
    links = _verified(texts, families, shingle_words, percent, miss)
    components = connected_components(links)
    named = classes.join(
        components.select(F.col("node").alias("class_id"), "component"), "class_id", "left"
    ).select(*same, F.coalesce("component", "class_id").alias("component"))
    grouped = described.drop("keys").join(named, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """``members`` of each ``group`` dealt into tasks (group, low, high) that cover all its pairs.

    A group of more than FAMILY_ROWS members is dealt over blocks of that size,
    and every pair of blocks is a task of its own, so no task holds more than
    two blocks however large the group is.  ``second`` marks the higher block.
    """
    sized = members.groupBy(group).agg(F.ceil(F.count("*") / FAMILY_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sized, group)
        .withColumn("block", block)
        .withColumn("other", other)
        .select(
            *members.columns,
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).alias("second"),
        )
    )


def _split(group: pa.Table) -> int | None:
    """Where the second block of a sorted task starts, if it has two."""
    if group["low"][0].as_py() == group["high"][0].as_py():
        return None
    return group.num_rows - int(group["second"].to_numpy().sum())


def _links(ids: np.ndarray, root: np.ndarray) -> pa.Table:
    found = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": ids[found], "b": ids[root[found]]})


TASK_ORDER = [("second", "ascending"), ("doc_id", "ascending")]


def _taken_apart(
    texts: DataFrame, families: DataFrame, shingle_words: int, percent: int, miss: float
) -> DataFrame:
    """``families`` with those of more than FAMILY_ROWS classes split where no banded pair survives.

    Verification drops the same pairs by the same signatures, so no link is lost.
    """
    sizes = families.groupBy("component").agg(F.count("*").alias("classes"))
    sized = families.join(sizes, "component")
    large = sized.where(F.col("classes") > FAMILY_ROWS).select(F.col("node").alias("doc_id"))
    if large.isEmpty():
        return families

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in shingle_sets(batch, shingle_words):
                marks = [signature(s) for s in sets]
                columns = [
                    rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                    pa.array([band_keys(m) for m in marks], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "marks", "keys"])

    def survive(group: pa.Table) -> pa.Table:
        group = group.sort_by(TASK_ORDER)
        marks = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint32).reshape(group.num_rows, -1)
        root = joined(marks, group["size"].to_numpy(), percent, miss, _split(group))
        return _links(group["doc_id"].to_numpy(), root)

    members = texts.join(large, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    signed = stored(members.mapInArrow(sign, "doc_id long, size long, marks binary, keys array<long>"), "signatures")
    banded = signed.select("doc_id", "size", "marks", F.explode("keys").alias("key"))
    pairs = _dealt(banded, "key").groupBy("key", "low", "high").applyInArrow(survive, "a long, b long")
    small = sized.where(F.col("classes") <= FAMILY_ROWS).select("node", "component")
    return stored(small.unionByName(connected_components(pairs).select("node", "component")), "families")


def _verified(
    texts: DataFrame, families: DataFrame, shingle_words: int, percent: int, miss: float
) -> DataFrame:
    """Confirmed links (a, b) that join each family's similar classes."""
    dealt = _dealt(families.select("component", F.col("node").alias("doc_id")), "component")
    tasks = F.struct("component", "low", "high", "second")
    members = dealt.groupBy("doc_id").agg(F.collect_list(tasks).alias("tasks"))
    members = texts.join(members, "doc_id").dropDuplicates(["doc_id"])
    members = members.select("doc_id", "text", F.explode("tasks").alias("task")).select("doc_id", "text", "task.*")

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by(TASK_ORDER)
        sets = [s for batch in group.to_batches() for _, part in shingle_sets(batch, shingle_words) for s in part]
        return _links(group["doc_id"].to_numpy(), linked(sets, percent, miss, _split(group)))

    return members.groupBy("component", "low", "high").applyInArrow(verify, "a long, b long")
