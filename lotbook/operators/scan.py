"""Skew-proof running totals per key.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts a whole key in one task,
so one account holding a third of all trades would serialise the job.  Here the
rows of a key are cut into ordered buckets (a trade day, a range of the
quantity axis): windows run per ``(key, bucket)``, a small table of per-bucket
totals gives each bucket its offset, and one join on ``(key, bucket)`` adds
it back.  The per-bucket totals are ordered per key; where a key may have very many
buckets, wider buckets around them split that table in the same way, level by
level.  Key and bucket travel as one struct: a null in it equals
another null, and the join reuses the partitioning of the windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_UNBOUNDED = Window.unboundedPreceding


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in order]


def _sort(order: Sequence[Column | str]) -> list[Column]:
    """Ascending sort orders with nulls last."""
    return [c.asc_nulls_last() for c in _cols(order)]


def _rank(order: Sequence[Column | str]) -> Column:
    """A struct that compares like ``_sort(order)`` (nulls last)."""
    return F.struct(*[F.struct(c.isNull(), c) for c in _cols(order)])


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null equal to null; the keys are those of ``left``."""
    names = {k: "_same_" + k for k in keys}
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()))
    return left.join(right.withColumnsRenamed(names), same, how).drop(*names.values())


def _plus(df: DataFrame, offset: str, own: str) -> Column:
    """``offset + own`` with every decimal place of ``own``."""
    kind = df.schema[own].dataType
    if not isinstance(kind, DecimalType):
        return F.col(offset) + F.col(own)
    wide = DecimalType(37, kind.scale)
    return F.col(offset).cast(wide) + F.col(own).cast(wide)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column | Sequence[Column] | None,
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    count_as: str | None = None,
    key_totals: bool = False,
    first_of_key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running sums per key in ``order``.

    ``order`` lists value expressions, sorted ascending with nulls last.
    ``bucket`` must never decrease along ``order`` within a key.  It may be a
    list of buckets, the widest first, each of which holds the next ones whole:
    then no task orders more than the rows of one narrowest bucket or the
    buckets within one wider one.  For every
    name in ``sums`` the result holds the running sum under that name; with
    ``key_totals`` also the key's grand total as ``<name>_total``.
    ``count_as`` adds the 1-based position in the key's order (and its total
    ``<count_as>_total`` with ``key_totals``).  ``first_of_key`` maps names to
    expressions taken from the key's first row.  Without a ``bucket`` each key
    is ordered whole, which takes one shuffle and no join.

    Bucket totals are read off the same window pass as the running sums.
    """
    keys = list(keys)
    first_of_key = dict(first_of_key or {})
    if bucket is None:
        return _whole_key_totals(df, keys, order, sums, count_as, key_totals, first_of_key)
    *wider, bucket = [bucket] if isinstance(bucket, Column) else bucket
    b = df.withColumn("_bk", bucket).withColumn("_at", F.struct(*keys, "_bk"))
    for name, expr in sums.items():
        b = b.withColumn("_v_" + name, expr)

    w_in = Window.partitionBy("_at").orderBy(*_sort(order))
    w_run = w_in.rowsBetween(_UNBOUNDED, Window.currentRow)
    w_all = w_in.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
    cols = [F.row_number().over(w_in).alias("_r_n"), F.count(F.lit(1)).over(w_all).alias("_b_n")]
    for name in sums:
        cols += [F.sum("_v_" + name).over(w_run).alias("_r_" + name),
                 F.sum("_v_" + name).over(w_all).alias("_b_" + name)]
    if first_of_key:
        first_row = F.struct(*[e.alias(n) for n, e in first_of_key.items()])
        cols.append(F.first(first_row).over(w_run).alias("_b_first"))
    b = b.select("*", *cols)

    counted = ["n", *sums]
    per_bucket = b.filter(F.col("_r_n") == 1).select(
        *keys, "_bk", "_at", *["_b_" + n for n in counted], *(["_b_first"] if first_of_key else []),
        *[w.alias(f"_wide_{i}") for i, w in enumerate(wider)])
    if wider:
        offsets = _nested_offsets(per_bucket, keys, len(wider), counted, key_totals, bool(first_of_key))
    else:
        w_key = Window.partitionBy(*keys).orderBy("_bk")
        w_prev = w_key.rowsBetween(_UNBOUNDED, -1)
        w_key_all = w_key.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
        offs = [F.coalesce(F.sum("_b_" + n).over(w_prev), F.lit(0)).alias("_o_" + n) for n in counted]
        if key_totals:
            offs += [F.sum("_b_" + n).over(w_key_all).alias("_k_" + n) for n in counted]
        if first_of_key:
            offs.append(F.first("_b_first").over(w_key_all).alias("_first"))
        offsets = per_bucket.select("_at", *offs)

    out = b.drop("_b_first").join(offsets, "_at")
    for name in sums:
        out = out.withColumn(name, _plus(out, "_o_" + name, "_r_" + name))
        if key_totals:
            out = out.withColumn(name + "_total", F.col("_k_" + name))
    if count_as:
        out = out.withColumn(count_as, (F.col("_o_n") + F.col("_r_n")).cast("bigint"))
        if key_totals:
            out = out.withColumn(count_as + "_total", F.col("_k_n").cast("bigint"))
    for name in first_of_key:
        out = out.withColumn(name, F.col("_first." + name))
    helper = [c for c in out.columns if c.startswith(("_v_", "_r_", "_o_", "_k_", "_b_"))]
    return out.drop("_bk", "_at", "_first", *helper)


def _whole_key_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], sums: Mapping[str, Column],
                      count_as: str | None, key_totals: bool, first_of_key: Mapping[str, Column]) -> DataFrame:
    """:func:`running_totals` for keys that are small enough for one task."""
    w = Window.partitionBy(*keys).orderBy(*_sort(order))
    run = w.rowsBetween(_UNBOUNDED, Window.currentRow)
    whole = w.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
    cols = [F.sum(value).over(run).alias(name) for name, value in sums.items()]
    if count_as:
        cols.append(F.row_number().over(w).cast("bigint").alias(count_as))
    if key_totals:
        cols += [F.sum(value).over(whole).alias(name + "_total") for name, value in sums.items()]
        if count_as:
            cols.append(F.count(F.lit(1)).over(whole).alias(count_as + "_total"))
    cols += [F.first(value).over(run).alias(name) for name, value in first_of_key.items()]
    return df.select("*", *cols)


def _nested_offsets(per_bucket: DataFrame, keys: Sequence[str], levels: int, counted: Sequence[str],
                    key_totals: bool, first: bool) -> DataFrame:
    """What comes before each bucket, from running totals of the bucket table within wider buckets."""
    table = per_bucket.select(
        *keys, F.col("_bk").alias("narrow"), F.col("_at").alias("place"),
        *[F.col("_b_" + n).alias("own_" + n) for n in counted],
        *([F.col("_b_first").alias("head")] if first else []),
        *[F.col(f"_wide_{i}").alias(f"wide_{i}") for i in range(levels)])
    run = running_totals(
        table, keys, [F.col(f"wide_{i}") for i in range(levels)], ["narrow"],
        sums={"upto_" + n: F.col("own_" + n) for n in counted}, key_totals=key_totals,
        first_of_key={"head": F.col("head")} if first else None)
    return run.select(
        F.col("place").alias("_at"),
        *[(F.col("upto_" + n) - F.col("own_" + n)).alias("_o_" + n) for n in counted],
        *([F.col(f"upto_{n}_total").alias("_k_" + n) for n in counted] if key_totals else []),
        *([F.col("head").alias("_first")] if first else []))


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column | None,
    order: Sequence[Column | str],
    carried: Mapping[str, Column],
) -> DataFrame:
    """For each name in ``carried``, the last non-null value so far in ``order``.

    The value of the current row counts.  Like :func:`running_totals` this runs
    per ``(key, bucket)``; a bucket's first rows take the last value of the
    nearest earlier bucket that had one.  Without a ``bucket`` each key is
    ordered whole.
    """
    keys = list(keys)
    if bucket is None:
        run = Window.partitionBy(*keys).orderBy(*_sort(order)).rowsBetween(_UNBOUNDED, Window.currentRow)
        return df.select("*", *[F.last(value, ignorenulls=True).over(run).alias(name)
                                for name, value in carried.items()])
    b = df.withColumn("_bk", bucket).withColumn("_at", F.struct(*keys, "_bk"))
    for name, expr in carried.items():
        b = b.withColumn("_c_" + name, expr)
    w_in = Window.partitionBy("_at").orderBy(*_sort(order))
    w_run = w_in.rowsBetween(_UNBOUNDED, Window.currentRow)
    w_all = w_in.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
    cols = [F.row_number().over(w_in).alias("_rn")]
    for name in carried:
        cols += [F.last("_c_" + name, ignorenulls=True).over(w_run).alias("_in_" + name),
                 F.last("_c_" + name, ignorenulls=True).over(w_all).alias("_bl_" + name)]
    b = b.select("*", *cols)
    per_bucket = b.filter(F.col("_rn") == 1).select(*keys, "_bk", "_at", *["_bl_" + n for n in carried])
    w_prev = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(_UNBOUNDED, -1)
    carry = per_bucket.select(
        "_at",
        *[F.last("_bl_" + n, ignorenulls=True).over(w_prev).alias("_p_" + n) for n in carried])
    out = b.join(carry, "_at")
    for name in carried:
        out = out.withColumn(name, F.coalesce(F.col("_in_" + name), F.col("_p_" + name)))
    helper = [c for c in out.columns if c.startswith(("_c_", "_in_", "_p_", "_bl_"))]
    return out.drop("_bk", "_at", "_rn", *helper)
