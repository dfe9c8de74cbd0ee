"""First-in-first-out lot accounting as set operations.

A trade first closes the oldest opposite lots and any remainder opens a lot,
so the open lots of a key always share one side.  It follows that the n-th
unit bought pairs with the n-th unit sold: per lot key, buys in replay order
own consecutive unit intervals ``[lo, hi)`` and so do sells, and every
overlap of a buy interval with a sell interval is one closed slice.  The
earlier of the two trades is its opening leg.

Running quantities come from :func:`lotbook.operators.scan.running_totals`
(bucketed by trade hour) and the overlap sweep from
:func:`lotbook.operators.scan.carry_last` (bucketed along the quantity axis),
so no step sorts a very long lot key in one task and nothing loops per trade.
Keys of up to ``whole_key`` trades need no buckets: they are shuffled once and
ordered whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions import qty, round2
from lotbook.functions.money import QTY_TYPE, ratio2
from lotbook.functions.dates import expiry_timestamp
from lotbook.operators.cleaning import LEDGER_SEGMENTS, TRADES_CTE, ratio_sql
from lotbook.operators.scan import carry_last, join_keys, running_totals

LOT_KEY = ("username", "scrip_name")
# Replay order within a lot key; ties are broken by every trade column.
TRADE_ORDER = ("datetime", "exchange", "segment", "symbol", "side", "amount", "quantity",
               "price", "expiry_date")
DEFAULT_AS_OF = "2025-12-31 23:59:59"
# Least width, in units, of one bucket of the quantity axis in the matching sweep,
# and most buckets of a lot key: keys that trade more have wider ones.
QUANTITY_BUCKET = 10_000
MOST_BUCKETS = 4096
# Spans of time whose trades of one lot key are summed in one task.  A key has few enough hours for
# one task to order their totals; ("month", "minute") suits keys with many millions of trades an hour.
TIME_BUCKETS = ("hour",)
# Most trades of a lot key that one task orders whole, in ledgers that tell long keys from others.
# Tasks get about as many trades in all, so that they are ordered in memory.
WHOLE_KEY = 100_000


def as_of_ts(as_of: str) -> Column:
    """Valuation cut-off; a bare date means the end of that day."""
    text = as_of if len(as_of) > 10 else as_of + " 23:59:59"
    return F.lit(text).cast("timestamp_ntz")


def ledger_trades(trades: DataFrame, segments: Sequence[str] = LEDGER_SEGMENTS,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trades the ledger replays: chosen segments, up to ``as_of``."""
    return trades.filter(F.col("segment").isin(*segments) & (F.col("datetime") <= as_of_ts(as_of)))


def _order(lot_key: Sequence[str]) -> list[Column]:
    """Replay order; a name that is not in the key breaks the last ties."""
    return [F.col(c) for c in (*TRADE_ORDER, *(c for c in ("scrip_name",) if c not in lot_key))]


def _deal(df: DataFrame, lot_key: Sequence[str], tasks: int | None) -> DataFrame:
    """``df`` with every lot key whole in one of ``tasks`` tasks; None leaves their number to Spark."""
    return df.repartition(tasks, *lot_key) if tasks else df.repartition(*lot_key)


def _time_buckets(units: Sequence[str]) -> list[Column]:
    day = F.to_date("datetime")
    spans = {"month": F.trunc(day, "month"), "day": day, "hour": F.struct(day, F.hour("datetime")),
             "minute": F.struct(day, F.hour("datetime"), F.minute("datetime"))}
    return [spans[unit] for unit in units]


def sequence(trades: DataFrame, lot_key: Sequence[str] = LOT_KEY,
             order: Sequence[Column] | None = None,
             time_buckets: Sequence[str] | None = TIME_BUCKETS, tasks: int | None = None) -> DataFrame:
    """Number each key's trades (``seq``) and give each its unit interval.

    Adds ``q`` (decimal quantity), ``seq``, ``lo``/``hi`` on its own side's
    axis, ``held`` (signed position after the trade), the key totals ``bought``/``sold``/``n_trades`` and the first
    trade's ``first_symbol``, ``first_exchange``, ``first_segment`` and
    ``first_expiry``.  ``order`` replaces the replay order; it must follow time.
    ``time_buckets`` names nested spans, the widest first: month, day, hour or minute;
    None orders each key whole, in ``tasks`` tasks.
    """
    whole = time_buckets is None
    t = (_deal(trades, lot_key, tasks) if whole else trades).withColumn("q", qty("quantity"))
    buy = F.col("side") == "BUY"
    zero = F.lit(0).cast("decimal(18,4)")
    out = running_totals(
        t, list(lot_key), None if whole else _time_buckets(time_buckets), order or _order(lot_key),
        sums={"cum_buy": F.when(buy, F.col("q")).otherwise(zero),
              "cum_sell": F.when(~buy, F.col("q")).otherwise(zero)},
        count_as="seq", key_totals=True,
        first_of_key={"first_symbol": F.col("symbol"), "first_scrip_name": F.col("scrip_name"),
                      "first_exchange": F.col("exchange"),
                      "first_segment": F.col("segment"), "first_expiry": F.col("expiry_date")})
    hi = F.when(buy, F.col("cum_buy")).otherwise(F.col("cum_sell"))
    return (out.withColumn("hi", hi).withColumn("lo", hi - F.col("q"))
            .withColumn("held", F.col("cum_buy") - F.col("cum_sell"))
            .withColumnRenamed("cum_buy_total", "bought")
            .withColumnRenamed("cum_sell_total", "sold")
            .withColumnRenamed("seq_total", "n_trades")
            .withColumn("match_side", F.col("side"))
            .drop("cum_buy", "cum_sell"))


def whole_key_positions(trades: DataFrame, lot_key: Sequence[str] = LOT_KEY, tasks: int | None = None) -> DataFrame:
    """Position after every trade of lot keys that one task can order.

    The lots open after a trade are the latest units of one side.  They cost
    what that side has traded so far less what its units cost that are closed,
    which is read off the trade that holds the last of them: a sweep along the
    quantity axis of the same key, so that everything happens after one shuffle.
    """
    keys, buy = list(lot_key), F.col("side") == "BUY"
    zero = F.lit(0).cast("decimal(18,4)")
    t = _deal(trades, keys, tasks).withColumn("q", qty("quantity")).withColumn("price_d", qty("price"))
    paid = (F.col("q") * F.col("price_d")).cast("decimal(28,8)")
    run = running_totals(
        t, keys, None, _order(keys),
        sums={"cum_buy": F.when(buy, F.col("q")).otherwise(zero), "cum_sell": F.when(~buy, F.col("q")).otherwise(zero),
              "buy_cost": F.when(buy, paid).otherwise(zero), "sell_cost": F.when(~buy, paid).otherwise(zero)},
        count_as="seq", first_of_key={"first_symbol": F.col("symbol"), "first_exchange": F.col("exchange"),
                                      "first_segment": F.col("segment")})
    run = run.withColumn("hi", F.when(buy, F.col("cum_buy")).otherwise(F.col("cum_sell")))
    own_cost = F.when(buy, F.col("buy_cost")).otherwise(F.col("sell_cost")).cast("decimal(28,8)")
    both = run.withColumn("asks", F.explode(F.array(F.lit(False), F.lit(True))))
    both = both.withColumn("at", F.when(F.col("asks"), F.least("cum_buy", "cum_sell")).otherwise(F.col("hi") - F.col("q")))
    trade = F.struct("hi", "price_d", own_cost.alias("cost"))
    swept = carry_last(both, keys, None, ["at", "asks", "seq"],
                       {"b": F.when(~F.col("asks") & buy, trade), "s": F.when(~F.col("asks") & ~buy, trade)})
    held = F.col("cum_buy") - F.col("cum_sell")

    def left(side: str, total: str) -> Column:
        later = (F.col(side + ".hi") - F.col("at")).cast(QTY_TYPE) * F.col(side + ".price_d")
        return (F.col(total).cast("decimal(28,8)")
                - (F.col(side + ".cost") - later).cast("decimal(28,8)")).cast("decimal(28,8)")

    cost = (F.when(held > 0, left("b", "buy_cost")).when(held < 0, -left("s", "sell_cost"))
            .otherwise(F.lit(0).cast("decimal(28,8)")))
    return _position_columns(swept.filter("asks").withColumn("held", held).withColumn("cost", cost), keys)


def _position_columns(run: DataFrame, lot_key: Sequence[str]) -> DataFrame:
    avg = F.when(F.col("held") == 0, F.lit(0.0)).otherwise(ratio2(F.col("cost"), F.col("held")))
    symbol = [] if "symbol" in lot_key else [F.col("first_symbol").alias("symbol")]
    return run.select(
        *lot_key, "seq", *symbol,
        F.col("first_exchange").alias("exchange"), F.col("first_segment").alias("segment"),
        "datetime", round2("held").alias("holding_quantity"), avg.alias("avg_price"),
        round2("cost").alias("holding_amount"))


def _other_names(lot_key: Sequence[str]) -> list[str]:
    """Name columns that are not part of the lot key."""
    return [c for c in ("scrip_name", "symbol") if c not in lot_key]


def sequence_trades(trades: DataFrame, lot_key: Sequence[str] = LOT_KEY) -> DataFrame:
    """Ledger trades with their replay number ``seq`` per lot key."""
    s = sequence(trades, lot_key)
    return s.select(*lot_key, "seq", "datetime", "exchange", "segment", *_other_names(lot_key),
                    "side", "amount", "quantity", "price", "expiry_date")


def unmatched(sequenced: DataFrame) -> DataFrame:
    """Trades with units that no opposite trade closes or is closed by, their number as ``keep``."""
    other_total = F.when(F.col("side") == "BUY", F.col("sold")).otherwise(F.col("bought"))
    keep = (F.col("hi") - F.greatest(F.col("lo"), other_total)).cast("decimal(18,4)")
    return sequenced.withColumn("keep", keep).filter(F.col("keep") > 0)


def expiry_trades(seq: DataFrame, lot_key: Sequence[str], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Synthetic closing trades for positions left open past their expiry.

    A key's expiry is its first trade's expiry date at 15:30.  When that lies
    before ``as_of`` and the net position is not flat, one trade of the
    opposite side at price 0 is appended after the key's last trade.
    """
    firsts = seq.filter(F.col("seq") == 1)
    net = F.col("bought") - F.col("sold")
    exp_ts = expiry_timestamp("first_expiry")
    side = F.when(net > 0, F.lit("SELL")).otherwise(F.lit("BUY"))
    q = F.abs(net).cast("decimal(18,4)")
    lo = F.when(net > 0, F.col("sold")).otherwise(F.col("bought"))
    rows = firsts.filter(F.col("first_expiry").isNotNull() & (exp_ts < as_of_ts(as_of)) & (net != 0))
    names = [F.col(c) if c in lot_key else F.col("first_" + c).alias(c)
             for c in ("scrip_name", "symbol")]
    return rows.select(
        *[c for c in lot_key if c not in ("scrip_name", "symbol")], *names,
        (F.col("n_trades") + 1).cast("bigint").alias("seq"),
        exp_ts.alias("datetime"),
        side.alias("match_side"),
        F.lit("EXPIRED").alias("side"),
        q.alias("q"),
        F.lit(0).cast("decimal(18,4)").alias("price_d"),
        F.col("first_exchange").alias("exchange"),
        F.col("first_segment").alias("segment"),
        lo.alias("lo"), (lo + q).alias("hi"), "bought", "sold")


def _events(seq: DataFrame, lot_key: Sequence[str], expiries: DataFrame | None) -> DataFrame:
    cols = [*lot_key, "seq", "datetime", "match_side", "side", "q", "price_d",
            *_other_names(lot_key), "exchange", "segment", "lo", "hi", "bought", "sold"]
    ev = seq.withColumn("price_d", qty("price")).select(*cols)
    if expiries is not None:
        ev = ev.unionByName(expiries.select(*cols))
    return ev.filter(F.col("q") > 0)


def match_slices(events: DataFrame, lot_key: Sequence[str],
                 quantity_bucket: float | None = QUANTITY_BUCKET) -> DataFrame:
    """Overlaps of buy and sell unit intervals: one row per closed slice.

    The sweep orders both sides by ``(lo, side)`` and carries the latest buy
    and sell forward; a row starts a slice when both carried intervals extend
    past its ``lo``.  Buckets of ``quantity_bucket`` units, or of the key's
    total by MOST_BUCKETS if that is more, split a long key into independent tasks;
    None orders each key whole.
    """
    leg = F.struct("seq", "hi", "datetime", "side", "price_d", "scrip_name", "symbol", "exchange",
                   "segment")
    buy = F.col("match_side") == "BUY"
    bucket = None
    if quantity_bucket is not None:
        width = F.greatest(F.lit(float(quantity_bucket)), F.greatest("bought", "sold").cast("double") / MOST_BUCKETS)
        bucket = F.floor(F.col("lo").cast("double") / width)
    swept = carry_last(
        events, list(lot_key), bucket,
        [F.col("lo"), F.col("match_side")],
        {"b": F.when(buy, leg), "s": F.when(~buy, leg)})
    hit = swept.filter(F.col("b").isNotNull() & F.col("s").isNotNull()
                       & (F.col("b.hi") > F.col("lo")) & (F.col("s.hi") > F.col("lo")))
    b_first = F.col("b.seq") < F.col("s.seq")
    opened = F.when(b_first, F.col("b")).otherwise(F.col("s"))
    closed = F.when(b_first, F.col("s")).otherwise(F.col("b"))
    return hit.select(
        *lot_key,
        (F.least(F.col("b.hi"), F.col("s.hi")) - F.col("lo")).cast("decimal(18,4)").alias("q"),
        opened.alias("o"), closed.alias("c"),
        F.when(b_first, F.lit("SELL")).otherwise(F.lit("BUY")).alias("close_match_side"))


def key_sizes(trades: DataFrame, lot_key: Sequence[str], most: int) -> tuple[int, DataFrame | None]:
    """Number of trades, and the lot keys with more than ``most`` of them, or None.

    There are few such keys: one per ``most`` trades at the most.
    """
    sizes = trades.groupBy(*lot_key).agg(F.count(F.lit(1)).alias("_trades"))
    long = F.collect_list(F.when(F.col("_trades") > most, F.struct(*lot_key)))
    count, rows = sizes.agg(F.coalesce(F.sum("_trades"), F.lit(0)), long).first()
    return count, trades.sparkSession.createDataFrame(rows, sizes.drop("_trades").schema) if rows else None


class Ledger:
    """Replay of one set of trades: sequenced trades, slices, lots, positions.

    Plans are built lazily; callers that use several outputs should persist
    or write :attr:`sequenced` first.
    """

    def __init__(self, trades: DataFrame, lot_key: Sequence[str] = LOT_KEY,
                 expire: bool = False, as_of: str = DEFAULT_AS_OF,
                 quantity_bucket: float | None = QUANTITY_BUCKET,
                 store: Callable[[DataFrame], DataFrame] | None = None,
                 time_buckets: Sequence[str] | None = TIME_BUCKETS, whole_key: int = 0):
        """``store`` materialises the sequenced trades (for example
        ``DataFrame.checkpoint``) when slices or lots first need them, so that
        no output replays the sequence.  With ``whole_key`` only lot keys of
        more trades than that are split into buckets, and tasks that order the
        others get about that many trades each."""
        self.lot_key = list(lot_key)
        self.as_of = as_of
        self.expire = expire
        self.store = store or (lambda df: df)
        self.long: Ledger | None = None
        self.tasks: int | None = None
        if whole_key:
            count, found = key_sizes(trades, self.lot_key, whole_key)
            tasks = -(-count // whole_key)
            if tasks > trades.sparkSession.sparkContext.defaultParallelism:
                self.tasks = tasks
            if found is not None:
                names = {k: "_long_" + k for k in self.lot_key}
                same = reduce(and_, (F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()))
                found = F.broadcast(found.withColumnsRenamed(names))
                self.long = Ledger(trades.join(found, same, "left_semi"), lot_key, expire, as_of, quantity_bucket,
                                   store, time_buckets)
                trades = trades.join(found, same, "left_anti")
            quantity_bucket = time_buckets = None
        self.trades = trades
        self.quantity_bucket = quantity_bucket
        self.time_buckets = time_buckets

    def _with_long(self, own: DataFrame, name: str) -> DataFrame:
        return own if self.long is None else own.unionByName(getattr(self.long, name))

    @cached_property
    def _sequenced(self) -> DataFrame:
        return self.store(sequence(self.trades, self.lot_key, time_buckets=self.time_buckets, tasks=self.tasks))

    @cached_property
    def sequenced(self) -> DataFrame:
        return self._with_long(self._sequenced, "sequenced")

    @cached_property
    def slices(self) -> DataFrame:
        expiries = expiry_trades(self._sequenced, self.lot_key, self.as_of) if self.expire else None
        events = _events(self._sequenced, self.lot_key, expiries)
        if self.tasks:
            events = _deal(events, self.lot_key, self.tasks)
        own = match_slices(events, self.lot_key, self.quantity_bucket)
        return self._with_long(own, "slices")

    # -- slices ---------------------------------------------------------------
    def fifo_match(self) -> DataFrame:
        s = self.slices
        return s.select(
            *self.lot_key, F.col("q").cast("double").alias("quantity"),
            F.col("o.seq").alias("open_seq"), F.col("o.datetime").alias("open_datetime"),
            F.col("o.side").alias("open_side"), F.col("o.price_d").cast("double").alias("open_price"),
            F.col("c.seq").alias("close_seq"), F.col("c.datetime").alias("close_datetime"),
            F.col("c.side").alias("close_side"),
            F.col("c.price_d").cast("double").alias("close_price"))

    def priced_slices(self) -> DataFrame:
        """Slices with exact amounts and P&L (decimals, unrounded)."""
        s = self.slices
        open_amt = (s["q"] * F.col("o.price_d")).cast("decimal(28,8)")
        close_amt = (s["q"] * F.col("c.price_d")).cast("decimal(28,8)")
        expired = F.col("c.side") == "EXPIRED"
        position = (F.when(expired, F.lit("EXPIRED"))
                     .when(F.col("close_match_side") == "SELL", F.lit("LONG"))
                     .otherwise(F.lit("SHORT")))
        long_like = F.col("close_match_side") == "SELL"
        pnl = F.when(long_like, close_amt - open_amt).otherwise(open_amt - close_amt)
        return s.select(
            *self.lot_key,
            F.col("o.seq").alias("open_seq"), F.col("c.seq").alias("close_seq"),
            F.col("c.scrip_name").alias("_c_scrip_name"), F.col("c.symbol").alias("_c_symbol"),
            F.col("c.exchange").alias("exchange"),
            F.col("c.segment").alias("segment"), "q",
            F.col("o.datetime").alias("open_datetime"), F.col("o.side").alias("open_side"),
            F.col("o.price_d").alias("open_price_d"), open_amt.alias("open_amount_d"),
            F.col("c.datetime").alias("close_datetime"), F.col("c.side").alias("close_side"),
            F.col("c.price_d").alias("close_price_d"), close_amt.alias("close_amount_d"),
            position.alias("position"), pnl.alias("pnl_d"))

    def realized_pnl(self) -> DataFrame:
        return realized_columns(self.priced_slices(), self.lot_key)

    # -- lots and positions ---------------------------------------------------
    def open_lots(self) -> DataFrame:
        price = qty("price")
        return unmatched(self.sequenced).select(
            *self.lot_key, "seq", *_other_names(self.lot_key), "exchange", "segment", "datetime", "side",
            round2("keep").alias("quantity"), F.col("price").alias("price"),
            round2(F.col("keep") * price).alias("amount"))

    def position_history(self) -> DataFrame:
        """Signed quantity, FIFO cost and average price after every trade."""
        return reduce(DataFrame.unionByName, self.position_parts())

    def position_parts(self) -> list[DataFrame]:
        """:meth:`position_history` in parts that share no lot key, each dealt out by it where keys are whole."""
        if self.time_buckets is None:
            return [whole_key_positions(self.trades, self.lot_key, self.tasks), *(self.long.position_parts() if self.long else [])]
        return [self._bucketed_positions()]

    def _bucketed_positions(self) -> DataFrame:
        """Positions of keys too long for one task.

        Cost is the running signed ``quantity x price`` plus the running
        realised P&L credited at each closing trade, which equals the signed
        cost of the lots still open.
        """
        pnl = (self.priced_slices().groupBy(*self.lot_key, F.col("close_seq").alias("seq"))
               .agg(F.sum("pnl_d").alias("pnl_at")))
        s = join_keys(self.sequenced, pnl, self.lot_key + ["seq"], "left")
        sign = F.when(F.col("side") == "BUY", F.lit(1)).otherwise(F.lit(-1))
        zero = F.lit(0).cast("decimal(28,8)")
        run = running_totals(
            s, self.lot_key, _time_buckets(self.time_buckets), [F.col("seq")],
            sums={"cost": (F.col("q") * qty("price") * sign).cast("decimal(28,8)")
                  + F.coalesce(F.col("pnl_at"), zero)})
        return _position_columns(run, self.lot_key)

    def expired_slices(self) -> DataFrame:
        p = self.priced_slices().filter(F.col("close_side") == "EXPIRED")
        return p.select(
            *self.lot_key, "open_seq", round2("q").alias("quantity"), "open_datetime", "open_side",
            F.col("open_price_d").cast("double").alias("open_price"),
            round2("open_amount_d").alias("open_amount"), "close_datetime",
            F.col("close_price_d").cast("double").alias("close_price"), "position",
            round2("pnl_d").alias("pnl_amount"), _pct("pnl_d", "open_amount_d").alias("pnl_percentage"))

    def reconciliation(self) -> DataFrame:
        keys = self.lot_key
        totals = self.sequenced.filter(F.col("seq") == 1).select(
            *keys, F.col("bought").cast("double").alias("bought"),
            F.col("sold").cast("double").alias("sold"))
        matched = self.slices.groupBy(*keys).agg(F.sum("q").alias("matched"))
        lots = self.open_lots().groupBy(*keys).agg(
            F.sum("quantity").alias("open_quantity"),
            F.sum(F.when(F.col("side") == "SELL", -F.col("quantity")).otherwise(F.col("quantity")))
            .alias("open_signed"))
        last = (self.position_history().groupBy(*keys)
                .agg(F.max_by("holding_quantity", "seq").alias("last_quantity")))
        for part in (matched, lots, last):
            totals = join_keys(totals, part, keys, "left")
        out = (totals.select(*keys, "bought", "sold",
                       F.coalesce(F.col("matched").cast("double"), F.lit(0.0)).alias("matched"),
                       F.coalesce("open_quantity", F.lit(0.0)).alias("open_quantity"),
                       F.coalesce("open_signed", F.lit(0.0)).alias("open_signed"),
                       "last_quantity"))
        tol = F.lit(0.0001)
        ok = ((F.abs(F.col("bought") + F.col("sold") - 2 * F.col("matched") - F.col("open_quantity"))
               <= tol)
              & (F.abs(F.col("last_quantity") - F.col("open_signed")) <= tol))
        return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def _pct(num: str, den: str) -> Column:
    return ratio2(F.col(num), F.col(den), 100)


def realized_columns(p: DataFrame, lot_key: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Rounded, double-typed realised P&L rows; names come from the closing trade.

    ``extra`` columns of ``p`` are kept at the end.
    """
    rest = [F.col("_c_" + c).alias(c) for c in _other_names(lot_key)]
    return p.select(
        *lot_key, "open_seq", "close_seq", *rest,
        "exchange", "segment", round2("q").alias("quantity"), "open_datetime", "open_side",
        F.col("open_price_d").cast("double").alias("open_price"),
        round2("open_amount_d").alias("open_amount"), "close_datetime", "close_side",
        F.col("close_price_d").cast("double").alias("close_price"),
        round2("close_amount_d").alias("close_amount"), "position",
        round2("pnl_d").alias("pnl_amount"),
        _pct("pnl_d", "open_amount_d").alias("pnl_percentage"), *extra)


# ---------------------------------------------------------------- DuckDB oracles
# The oracle pairs every buy with every overlapping sell of its key (an
# interval join) instead of sweeping, so it checks the engine by a different
# route.  It is quadratic per key and only meant for test-sized tables.

def _ledger_cte(segments: str = "'EQ', 'MF'") -> str:
    return TRADES_CTE + f""",
lt AS (SELECT * FROM consolidated
       WHERE segment IN ({segments}) AND datetime <= TIMESTAMP '2025-12-31 23:59:59'),
sq AS (SELECT *, row_number() OVER (PARTITION BY username, scrip_name ORDER BY
         datetime NULLS LAST, exchange NULLS LAST, segment NULLS LAST, symbol NULLS LAST,
         side NULLS LAST, amount NULLS LAST, quantity NULLS LAST, price NULLS LAST,
         expiry_date NULLS LAST) AS seq,
       CAST(quantity AS DECIMAL(18,4)) AS q, CAST(price AS DECIMAL(18,4)) AS p FROM lt),
iv AS (SELECT *, sum(q) OVER (PARTITION BY username, scrip_name, side ORDER BY seq
                              ROWS UNBOUNDED PRECEDING) AS hi FROM sq),
ivl AS (SELECT *, hi - q AS lo,
               sum(CASE WHEN side = 'BUY' THEN q ELSE 0 END) OVER k AS bought,
               sum(CASE WHEN side = 'SELL' THEN q ELSE 0 END) OVER k AS sold
        FROM iv WINDOW k AS (PARTITION BY username, scrip_name)),
pairs AS (
  SELECT b.username, b.scrip_name,
         CAST(least(b.hi, s.hi) - greatest(b.lo, s.lo) AS DECIMAL(18,4)) AS q,
         CASE WHEN b.seq < s.seq THEN b ELSE s END AS o,
         CASE WHEN b.seq < s.seq THEN s ELSE b END AS c
  FROM ivl b JOIN ivl s ON b.username = s.username AND b.scrip_name = s.scrip_name
   AND b.side = 'BUY' AND s.side = 'SELL' AND b.lo < s.hi AND s.lo < b.hi),
priced AS (
  SELECT *, CAST(CAST(q AS DECIMAL(38,4)) * o.p AS DECIMAL(28,8)) AS oa, CAST(CAST(q AS DECIMAL(38,4)) * c.p AS DECIMAL(28,8)) AS ca,
         CASE WHEN c.side = 'SELL' THEN 'LONG' ELSE 'SHORT' END AS position,
         CASE WHEN c.side = 'SELL' THEN CAST(CAST(q AS DECIMAL(38,4)) * c.p AS DECIMAL(28,8)) - CAST(CAST(q AS DECIMAL(38,4)) * o.p AS DECIMAL(28,8))
              ELSE CAST(CAST(q AS DECIMAL(38,4)) * o.p AS DECIMAL(28,8)) - CAST(CAST(q AS DECIMAL(38,4)) * c.p AS DECIMAL(28,8)) END AS pnl
  FROM pairs)"""


SEQUENCE_TRADES_SQL = _ledger_cte() + """
SELECT username, scrip_name, seq, datetime, exchange, segment, symbol, side, amount, quantity,
       price, expiry_date FROM sq"""

FIFO_MATCH_SQL = _ledger_cte() + """
SELECT username, scrip_name, CAST(q AS DOUBLE) AS quantity, o.seq AS open_seq,
       o.datetime AS open_datetime, o.side AS open_side, o.price AS open_price,
       c.seq AS close_seq, c.datetime AS close_datetime, c.side AS close_side,
       c.price AS close_price FROM pairs"""

REALIZED_PNL_SQL = _ledger_cte() + f"""
SELECT username, scrip_name, o.seq AS open_seq, c.seq AS close_seq, c.symbol AS symbol,
       c.exchange AS exchange, c.segment AS segment, CAST(round(q, 2) AS DOUBLE) AS quantity,
       o.datetime AS open_datetime, o.side AS open_side, o.price AS open_price,
       CAST(round(oa, 2) AS DOUBLE) AS open_amount, c.datetime AS close_datetime,
       c.side AS close_side, c.price AS close_price, CAST(round(ca, 2) AS DOUBLE) AS close_amount,
       position, CAST(round(pnl, 2) AS DOUBLE) AS pnl_amount,
       {ratio_sql("pnl", "oa", 100)} AS pnl_percentage
FROM priced"""

OPEN_LOTS_SQL = _ledger_cte() + """,
kept AS (SELECT *, hi - greatest(lo, CASE WHEN side = 'BUY' THEN sold ELSE bought END) AS keep
         FROM ivl)
SELECT username, scrip_name, seq, symbol, exchange, segment, datetime, side,
       CAST(round(keep, 2) AS DOUBLE) AS quantity, price,
       CAST(round(CAST(keep AS DECIMAL(38,4)) * p, 2) AS DOUBLE) AS amount
FROM kept WHERE keep > 0"""

POSITION_HISTORY_SQL = _ledger_cte() + f""",
cum AS (SELECT *, sum(CASE WHEN side = 'BUY' THEN q ELSE 0 END) OVER w AS cb,
               sum(CASE WHEN side = 'SELL' THEN q ELSE 0 END) OVER w AS cs
        FROM ivl WINDOW w AS (PARTITION BY username, scrip_name ORDER BY seq
                              ROWS UNBOUNDED PRECEDING)),
held AS (
  SELECT t.username, t.scrip_name, t.seq, t.datetime, t.cb - t.cs AS hq,
         sum(CASE WHEN i.side = 'BUY' THEN CAST(greatest(i.hi - greatest(i.lo, t.cs), 0) AS DECIMAL(38,4)) * i.p
                  ELSE -CAST(greatest(i.hi - greatest(i.lo, t.cb), 0) AS DECIMAL(38,4)) * i.p END) AS cost
  FROM cum t JOIN ivl i ON i.username = t.username AND i.scrip_name = t.scrip_name
   AND i.seq <= t.seq
  GROUP BY ALL),
firsts AS (SELECT username, scrip_name, symbol, exchange, segment FROM sq WHERE seq = 1)
SELECT h.username, h.scrip_name, h.seq, f.symbol, f.exchange, f.segment, h.datetime,
       CAST(round(hq, 2) AS DOUBLE) AS holding_quantity,
       CASE WHEN hq = 0 THEN 0.0 ELSE {ratio_sql("cost", "hq")} END AS avg_price,
       CAST(round(cost, 2) AS DOUBLE) AS holding_amount
FROM held h JOIN firsts f USING (username, scrip_name)"""
