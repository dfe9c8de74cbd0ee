"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same number of times, usually a
fraction.  Whole copies are certain; the fractions are rounded in pairs: one of
two documents passes probability to the other, at random but with the right
mean, until one of them is 0 or 1.  So a group's total hardly moves, and at most
one document of it stays undecided.  Groups hold documents of similar length;
what they leave is combined group by group up to the source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.llm import textcols
from lotbook.llm.storage import stored

GROUP_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn.  Together
    the targets are ``share`` of all words, split by weight; a target stops at
    ``most`` times its source's size and the rest is shared by weight again.
    Only sums over sources reach the driver.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    sources = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    sources = stored(sources, "sources")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("limit") < F.col("weight") * level
        fixed, free = sources.agg(
            F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        following = (wanted - fixed) / free if free else level
        if following <= level:
            break
        level = following
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def pivot(chances: np.ndarray, seed: int | list[int]) -> np.ndarray:
    """Round ``chances`` in (0, 1) in pairs along the array; at most one stays between 0 and 1.

    ``seed`` fixes the random numbers.  Every result keeps its chance as mean,
    and their sum stays the same.
    """
    out = chances.astype(float).copy()
    draws = np.random.default_rng(seed).random(len(out))
    held = None
    for row, draw in enumerate(draws.tolist()):
        if held is None:
            held = row
            continue
        a, b = out[held], out[row]
        total = a + b
        if total <= 1:
            winner, loser = (held, row) if draw * total < a else (row, held)
            out[winner], out[loser] = total, 0.0
            held = winner if total < 1 - 1e-9 else None
            if held is None:
                out[winner] = 1.0
        else:
            winner, loser = (held, row) if draw * (2 - total) < 1 - b else (row, held)
            out[winner], out[loser] = 1.0, total - 1
            held = loser if total - 1 > 1e-9 else None
            if held is None:
                out[loser] = 0.0
    return out


def _settler(depth: int, last: bool, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Rounds the chances of one group; on the last level none stays undecided."""

    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])  # short ones stay open
        ids = group["doc_id"].fill_null(-1).to_numpy().astype(np.int64).view(np.uint64)
        key = int(textcols.mix(ids).sum(dtype=np.uint64))
        chances = pivot(group["chance"].to_numpy(), [key, depth, seed])
        if last:
            draw = np.random.default_rng([key, 0, seed]).random()
            chances = np.where((chances > 0) & (chances < 1), (draw < chances).astype(float), chances)
        return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(chances))

    return settle


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0), ``copies`` how often the
    mix takes the document, at most ``most`` times, and ``taken`` the words that
    gives.  See ``source_targets`` for the targets.  The same rows and seed give
    the same mix however they are partitioned.  Texts without words are taken
    as often as their source's rate says, rounded down.  An empty table gives none.
    """

    def count_words(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.diff(textcols.words(*textcols.flat(batch.column("text")))[2]).astype(np.int64))]

    named = docs.select("doc_id", "source", "text")
    sized = stored(textcols.extended(named, "size long", count_words).drop("text"), "sizes")
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rate = F.round(rate, 9)
    other = sources.withColumnRenamed("source", "its_source")
    known = sized.join(other, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    known = known.withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate))

    # Levels of the reduction tree: blocks of one length class, length classes, sources.
    length = F.floor(F.log2(F.col("size") + F.lit(1.0)))
    counts = known.groupBy("source", length.alias("length")).agg(
        F.ceil(F.count("*") / GROUP_ROWS).alias("blocks")
    ).withColumnsRenamed({"source": "its_source", "length": "its_length"})
    same_class = F.col("source").eqNullSafe(F.col("its_source")) & (F.col("length") == F.col("its_length"))
    open_rows = (
        known.where("chance > 0 and size > 0")
        .select("doc_id", "source", "size", "chance", length.alias("length"))
        .join(counts, same_class)
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")))
        .select("doc_id", "source", "size", "chance", "length", "block")
    )
    schema = open_rows.schema
    decided = None
    for level in (["source", "length", "block"], ["source", "length"], ["source"]):
        last = level == ["source"]
        settle = _settler(len(level), last, seed)
        rounded = open_rows.groupBy(*level).applyInArrow(settle, schema)
        rounded = rounded if last else stored(rounded, "rounded")
        done = rounded if last else rounded.where("chance in (0, 1)")
        decided = done if decided is None else decided.union(done)
        open_rows = rounded.where("chance not in (0, 1)")
    extra = (
        decided.where("chance = 1")
        .groupBy(F.col("doc_id").alias("its_id"), F.col("source").alias("its_source"), F.col("size").alias("its_size"))
        .agg(F.lit(1).alias("extra"))
    )
    alike = (
        F.col("doc_id").eqNullSafe(F.col("its_id"))
        & F.col("source").eqNullSafe(F.col("its_source"))
        & (F.col("size") == F.col("its_size"))
    )
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return known.join(extra, alike, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
