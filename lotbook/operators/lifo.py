"""Last-in-first-out matching by position levels.

A lot key's position moves up and down like a stack.  Every trade covers the levels
between the position before and after it; away from zero it opens lots, towards zero
it closes them, and a closed unit belongs to the latest lot opened at its level.

A key's trades are replayed in runs of RUN_TRADES.  What a run cannot match inside
itself, lots left open and units that close earlier lots, covers each level
at most once per kind.  The levels of keys with several runs are then cut into
LEVELS ranges, and each range is matched by itself.  No task holds a whole key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions import qty, round2
from lotbook.operators.ledger import LOT_KEY, realized_columns
from lotbook.operators.scan import join_keys

RUN_TRADES = 50_000
LEVELS = 1024
#: Levels are counted in whole ten-thousandths of a unit.
UNITS = 10_000
PART = "seq bigint, opens boolean, low bigint, high bigint"
MATCHED = "open_seq bigint, close_seq bigint, low bigint, high bigint"


def match_levels(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Match (group, seq, opens, low, high) in order; yields (group, open seq, close seq, low, high).

    A lot that stays open has no close seq, and levels closed without a lot have no open seq.
    """
    group, lots = None, []

    def rest() -> Iterator[tuple]:
        return ((group, seq, None, low, high) for seq, low, high in lots)

    for own, seq, opens, low, high in rows:
        if own != group:
            yield from rest()
            group, lots = own, []
        if opens:
            lots.append((seq, low, high))
            continue
        while high > low and lots and lots[-1][2] > low:
            opened, bottom, top = lots.pop()
            if top < high:  # levels above the latest lot belong to earlier trades
                yield group, None, seq, top, high
            yield group, opened, seq, max(bottom, low), min(top, high)
            if bottom < low:
                lots.append((opened, bottom, low))
            high = min(bottom, high)
        if high > low:
            yield group, None, seq, low, high
    yield from rest()


def _matched(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Run :func:`match_levels` over each ``group`` of ``parts`` by ``seq``."""
    kinds = [parts.schema[c] for c in group]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [column.to_pylist() for column in batch.columns]
                yield from zip(zip(*columns[: len(group)]), *columns[len(group) :])

        pending: list[tuple] = []
        for key, *values in match_levels(rows()):
            pending.append((*key, *values))
            if len(pending) == 10_000:
                yield batch_of(pending)
                pending = []
        if pending:
            yield batch_of(pending)

    names = [*group, "open_seq", "close_seq", "low", "high"]
    arrow = [{"string": pa.string(), "boolean": pa.bool_()}.get(k.dataType.simpleString(), pa.int64()) for k in kinds]
    arrow += [pa.int64()] * 4

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names)

    schema = ", ".join([f"{k.name} {k.dataType.simpleString()}" for k in kinds] + [MATCHED])
    ordered = parts.repartition(*group).sortWithinPartitions(*group, "seq")
    return ordered.select(*group, "seq", "opens", "low", "high").mapInArrow(run, schema)


def _parts(sequenced: DataFrame, lot_key: Sequence[str]) -> DataFrame:
    """Each trade's levels on the long and the short side, as opened or closed ones."""
    after = (F.col("held") * UNITS).cast("bigint")
    moved = F.when(F.col("side") == "BUY", F.col("q")).otherwise(-F.col("q"))
    before = after - (moved * UNITS).cast("bigint")

    def side(short: bool, start: Column, end: Column) -> Column:
        start, end = F.greatest(start, F.lit(0)), F.greatest(end, F.lit(0))
        return F.struct(F.lit(short).alias("short"), (end > start).alias("opens"),
                        F.least(start, end).alias("low"), F.greatest(start, end).alias("high"))

    sides = F.array(side(False, before, after), side(True, -before, -after))
    return (sequenced.select(*lot_key, "seq", F.greatest("bought", "sold").alias("most"),
                             (F.floor((F.col("seq") - 1) / RUN_TRADES)).cast("bigint").alias("run"),
                             (F.col("n_trades") > RUN_TRADES).alias("long_key"), F.explode(sides).alias("s"))
            .select(*lot_key, "seq", "most", "run", "long_key", "s.*").filter("high > low"))


def lifo_match(sequenced: DataFrame, lot_key: Sequence[str] = LOT_KEY) -> DataFrame:
    """Units ``q`` of each trade ``open_seq`` closed by ``close_seq``, null where they stay open.

    ``sequenced`` comes from :func:`lotbook.operators.ledger.sequence`.
    """
    key = list(lot_key)
    width = F.greatest(F.lit(1), F.ceil(F.col("most") * UNITS / LEVELS)).cast("bigint")
    parts = _parts(sequenced, key).withColumn("width", width)
    first = _matched(parts, [*key, "short", "long_key", "width", "run"])
    paired = F.col("open_seq").isNotNull() & F.col("close_seq").isNotNull()
    across = F.col("long_key") & ~paired
    ranges = F.sequence(F.floor(F.col("low") / F.col("width")), F.floor((F.col("high") - 1) / F.col("width")))
    left = first.filter(across).withColumn("level", F.explode(ranges)).select(
        *key, "short", "level", F.coalesce("open_seq", "close_seq").alias("seq"), F.col("close_seq").isNull().alias("opens"),
        F.greatest("low", F.col("level") * F.col("width")).alias("low"),
        F.least("high", (F.col("level") + 1) * F.col("width")).alias("high"))
    second = _matched(left, [*key, "short", "level"])
    columns = [*key, "open_seq", "close_seq", "low", "high"]
    both = first.filter(~across).select(*columns).union(second.select(*columns))
    units = F.sum(F.col("high") - F.col("low")).cast("decimal(22,0)") / UNITS
    return both.groupBy(*key, "open_seq", "close_seq").agg(units.cast("decimal(18,4)").alias("q"))


def realized_pnl_lifo(matched: DataFrame, sequenced: DataFrame, lot_key: Sequence[str] = LOT_KEY) -> DataFrame:
    """Realised P&L of every closed slice of :func:`lifo_match`."""
    key = list(lot_key)
    trades = sequenced.select(*key, "seq", "datetime", "side", qty("price").alias("price_d"), "symbol", "exchange", "segment")
    slices = matched.filter(F.col("close_seq").isNotNull())
    for leg in ("open", "close"):
        own = trades.withColumnsRenamed({c: f"{leg}_{c}" for c in trades.columns if c not in key})
        slices = join_keys(slices, own, [*key, f"{leg}_seq"])
    amounts = {f"{leg}_amount_d": (F.col("q") * F.col(f"{leg}_price_d")).cast("decimal(28,8)") for leg in ("open", "close")}
    long = F.col("close_side") == "SELL"
    gain = F.col("close_amount_d") - F.col("open_amount_d")
    priced = slices.withColumns(amounts).withColumns({
        "position": F.when(long, "LONG").otherwise("SHORT"), "pnl_d": F.when(long, gain).otherwise(-gain),
        "exchange": F.col("close_exchange"), "segment": F.col("close_segment"), "_c_symbol": F.col("close_symbol")})
    return realized_columns(priced, key)


def open_lots_lifo(matched: DataFrame, sequenced: DataFrame, lot_key: Sequence[str] = LOT_KEY) -> DataFrame:
    """Lots left open by :func:`lifo_match`."""
    key = list(lot_key)
    left = matched.filter(F.col("close_seq").isNull()).select(*key, F.col("open_seq").alias("seq"), F.col("q").alias("keep"))
    return join_keys(sequenced.drop("keep"), left, [*key, "seq"]).select(
        *key, "seq", "symbol", "exchange", "segment", "datetime", "side", round2("keep").alias("quantity"), "price",
        round2(F.col("keep") * qty("price")).alias("amount"))
