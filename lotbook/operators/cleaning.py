"""Silver-layer cleaning: instruments and broker fills into the trade table.

The path from a raw statement line to a ledger trade is
``rename_companies -> normalize_trades -> validate_trades -> resolve_symbols ->
consolidate_fills``.  Every step is a projection, a join with a small lookup
or a partial-then-final aggregation, so nothing depends on row order and a hot
account is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.text import is_option
from lotbook.functions import (
    canonical_code,
    contract_name,
    dec,
    expiry_date,
    round2,
    slug,
    strip_ws,
    trade_timestamp,
)

LEDGER_SEGMENTS = ("EQ", "MF")
SIDES = ("BUY", "SELL")

TRADE_COLUMNS = [
    "username", "datetime", "exchange", "segment", "symbol", "scrip_name", "side",
    "amount", "quantity", "price", "expiry_date",
]
TRADE_GROUP = [
    "username", "datetime", "exchange", "segment", "symbol", "scrip_name", "side",
    "price", "expiry_date",
]


# ---------------------------------------------------------------- instruments

def load_instrument_master(instruments: DataFrame) -> DataFrame:
    """Clean instrument table with canonical codes and fund symbols.

    Rows without an ISIN are dropped (delisted or blank lines); repeats stay.
    Equity codes get the ``IN`` prefix, funds are coded by ISIN and take the
    upper-cased slug of their name as symbol, other types keep their symbol.
    """
    itype = F.col("instrument_type")
    code = (F.when(itype == "Equity", canonical_code("scrip_code", "IN"))
             .when(itype == "Mutual Fund", canonical_code("isin"))
             .otherwise(canonical_code("scrip_code")))
    symbol = F.when(itype == "Mutual Fund", F.upper(slug("scrip_name"))).otherwise(F.col("symbol"))
    return (instruments
            .filter(F.col("isin").isNotNull())
            .select("instrument_type", "isin", symbol.alias("symbol"), "scrip_name",
                    code.alias("scrip_code")))


def first_instrument_per(symbols: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One instrument row per ``key``: the first in ``order`` with nulls last.

    A repeated code in the master would otherwise multiply the rows it joins.
    The pick is an aggregate (``min_by`` over a struct sort key), so it is
    combined map-side and needs no window over a possibly hot key.
    """
    rank = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order])
    row = F.struct(*[F.col(c) for c in symbols.columns])
    picked = (symbols.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.min_by(row, rank).alias("_r")))
    return picked.select(*[F.col("_r." + c).alias(c) for c in symbols.columns])


# ---------------------------------------------------------------- fills

def rename_companies(fills: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Replace old company names by their new names, one hop only.

    Names match on ``lower(strip(company))``; when two old names normalise
    alike the smallest ``old_name`` wins.  Unmatched companies keep their text.
    """
    renames = (name_changes
               .select(F.lower(strip_ws("old_name")).alias("_old"), "old_name", "new_name")
               .groupBy("_old").agg(F.min_by("new_name", "old_name").alias("_new")))
    joined = fills.join(renames, F.lower(strip_ws(fills["company"])) == renames["_old"], "left")
    cols = [F.coalesce(F.col("_new"), fills["company"]).alias("company") if c == "company"
            else fills[c] for c in fills.columns]
    return joined.select(*cols)


def normalize_trades(fills: DataFrame) -> DataFrame:
    """Per-fill normalisation: timestamp, expiry, side, code, contract name, amount.

    Raw ``date``, ``trade_time`` and ``raw_side`` ride along so that rejects can
    be reported as the broker wrote them.
    """
    exp = expiry_date("expiry")
    return fills.select(
        "username",
        trade_timestamp("date", "trade_time").alias("datetime"),
        "company",
        contract_name("company", "instrument_type", "strike_price", exp).alias("scrip_name"),
        "exchange",
        "segment",
        canonical_code("scrip_code", "IN").alias("scrip_code"),
        "instrument_type",
        exp.alias("expiry_date"),
        F.coalesce(F.col("trade_num"), F.lit(0)).cast("bigint").alias("trade_num"),
        F.upper(strip_ws("side")).alias("side"),
        "quantity",
        "price",
        (F.col("price") * F.col("quantity")).alias("amount"),
        "source_file",
        F.col("date").alias("raw_date"),
        F.col("trade_time").alias("raw_time"),
        F.col("expiry").alias("raw_expiry"),
        F.col("strike_price").alias("raw_strike"),
    )


NORMALIZED_COLUMNS = [
    "username", "datetime", "company", "scrip_name", "exchange", "segment", "scrip_code",
    "instrument_type", "expiry_date", "trade_num", "side", "quantity", "price", "amount",
    "source_file",
]


def _rules() -> list[tuple[str, Column]]:
    """Validation rules of a normalised fill, in reporting order.

    The contract-name rule is stated on the name's parts (company, strike,
    expiry) so the filter never has to rebuild the name itself.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (strip_ws(c) == "")

    raw_exp = F.col("raw_expiry")
    option = is_option("instrument_type")
    no_name = F.when(option, F.col("company").isNull() | F.col("raw_strike").isNull()
                     | F.col("expiry_date").isNull()).otherwise(blank("company"))
    return [
        ("username", blank("username")),
        ("scrip_name", no_name),
        ("side", ~F.coalesce(F.col("side").isin(*SIDES), F.lit(False))),
        ("datetime", F.col("datetime").isNull()),
        ("expiry", raw_exp.isNotNull() & (strip_ws(raw_exp) != "") & F.col("expiry_date").isNull()),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("price", F.col("price").isNull() | (F.col("price") < 0)),
    ]


def error_mask() -> Column:
    """Bit ``i`` set when rule ``i`` fails; 0 means the fill is valid."""
    mask = F.lit(0)
    for i, (_, cond) in enumerate(_rules()):
        mask = mask + F.when(F.coalesce(cond, F.lit(True)), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def fill_errors(mask: Column) -> Column:
    """Names of the validation rules a fill breaks, in rule order, from its mask."""
    names = [F.when((mask.bitwiseAND(F.lit(1 << i))) != 0, F.array(F.lit(name))).otherwise(F.array())
             for i, (name, _) in enumerate(_rules())]
    return F.concat(*names).cast("array<string>")


def split_valid(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid fills, rejects with their error lists)."""
    tagged = normalized.withColumn("_mask", error_mask())
    valid = tagged.filter(F.col("_mask") == 0).drop("_mask")
    rejects = (tagged.filter(F.col("_mask") != 0)
               .withColumn("errors", fill_errors(F.col("_mask"))).drop("_mask"))
    return valid, rejects


def validate_trades(normalized: DataFrame) -> DataFrame:
    """Rejected fills with every failed rule, as the broker wrote them."""
    _, rejects = split_valid(normalized)
    return rejects.select(
        "username", "source_file", F.col("raw_date").alias("date"),
        F.col("raw_time").alias("trade_time"), "company", "side", "quantity", "price", "errors")


def resolve_symbols(normalized: DataFrame, symbols: DataFrame) -> DataFrame:
    """Attach the instrument symbol by canonical code; ``resolved`` flags a hit.

    The master is first cut to one row per code, so repeats never multiply fills.
    """
    order = ["instrument_type", "scrip_name", "isin", "symbol", "scrip_code"]
    lookup = (first_instrument_per(symbols.withColumn("scrip_code", canonical_code("scrip_code")),
                                   "scrip_code", order)
              .select(F.col("scrip_code").alias("_code"), F.col("symbol").alias("_symbol"),
                      F.lit(True).alias("_hit")))
    joined = normalized.join(lookup, normalized["scrip_code"] == lookup["_code"], "left")
    return joined.select(*[normalized[c] for c in normalized.columns],
                         F.col("_symbol").alias("symbol"),
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("resolved"))


def consolidate_fills(resolved_fills: DataFrame) -> DataFrame:
    """One trade per account, second, instrument, side and 2-place price.

    Quantities and ``price x quantity`` are summed exactly as decimals (partial
    aggregation runs before the shuffle, so a busy account is combined
    map-side) and then rounded half away from zero.  A null expiry is a group
    value like any other.
    """
    priced = resolved_fills.select(
        "username", "datetime", "exchange", "segment", "symbol", "scrip_name", "side",
        F.round(dec("price"), 2).alias("price"), "expiry_date",
        dec("quantity").alias("q"), (dec("price") * dec("quantity")).alias("pq"))
    grouped = priced.groupBy(*TRADE_GROUP).agg(F.sum("q").alias("q"), F.sum("pq").alias("pq"))
    return grouped.select(
        "username", "datetime", "exchange", "segment", "symbol", "scrip_name", "side",
        F.col("price").cast("double").alias("price"), "expiry_date",
        round2("pq").alias("amount"), round2("q").alias("quantity"))


class TradeBuild:
    """Outputs of the trade build: clean trades and the two reject streams."""

    def __init__(self, trades: DataFrame, rejects: DataFrame, unresolved: DataFrame):
        self.trades = trades
        self.rejects = rejects
        self.unresolved = unresolved


def build_trade_tables(fills: DataFrame, instruments: DataFrame, name_changes: DataFrame,
                       store: Callable[[DataFrame], DataFrame] | None = None) -> TradeBuild:
    """Raw fills to the consolidated trade table plus rejects and unresolved fills.

    A job that writes all three passes ``store``, which keeps the normalised
    fills, so they are cleaned once.
    """
    renamed = rename_companies(fills, name_changes)
    normalized = normalize_trades(renamed)
    normalized = store(normalized) if store else normalized
    valid, _ = split_valid(normalized)
    resolved = resolve_symbols(valid, load_instrument_master(instruments))
    trades = consolidate_fills(resolved.filter("resolved")).select(*TRADE_COLUMNS)
    rejects = validate_trades(normalized)
    unresolved = resolved.filter(~F.col("resolved")).select(
        "username", "source_file", "datetime", "scrip_code", "scrip_name", "side",
        "quantity", "price")
    return TradeBuild(trades, rejects, unresolved)


def build_trades(fills: DataFrame, instruments: DataFrame, name_changes: DataFrame) -> DataFrame:
    """The clean, resolved, consolidated trade table."""
    return build_trade_tables(fills, instruments, name_changes).trades


def filter_segments(trades: DataFrame, segments=LEDGER_SEGMENTS) -> DataFrame:
    """Keep the segments the ledger handles (equities and funds by default)."""
    return trades.filter(F.col("segment").isin(*segments))


# ---------------------------------------------------------------- DuckDB oracles
# DuckDB SQL over the raw tables (registered as views under their names),
# used by the tests to check the Spark plans above.

SLUG_SQL = (r"""regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace({c},"""
            r"""'[!"#$%&''()*+,\-./:;<=>?@\[\\\]^`{{|}}~]', '', 'g'), '^\s+|\s+$', '', 'g'),"""
            r"""'[ \t\r\n]', '_', 'g')), '_+', '_', 'g')""")
STRIP_SQL = "trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _strip(c: str) -> str:
    return STRIP_SQL.format(c=c)


def ratio_sql(num: str, den: str, factor: int = 1, places: int = 2) -> str:
    """Exact ``round(num * factor / den, places)``, half away from zero, as SQL.

    DuckDB divides decimals in floating point, which loses exact ties such as
    481.605; both operands are scaled to integers and divided exactly instead.
    Null when ``den`` is 0.
    """
    n = f"CAST(CAST({num} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    scale = 10 ** places
    q = (f"((abs({n}) * {2 * factor * scale} + abs({d})) // (2 * abs({d})))")
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {scale} END)")


INSTRUMENT_MASTER_SQL = f"""
SELECT instrument_type, isin,
       CASE WHEN instrument_type = 'Mutual Fund' THEN upper({SLUG_SQL.format(c='scrip_name')})
            ELSE symbol END AS symbol,
       scrip_name,
       CASE WHEN instrument_type = 'Equity' THEN 'IN' || upper({_strip('scrip_code')})
            WHEN instrument_type = 'Mutual Fund' THEN upper({_strip('isin')})
            ELSE upper({_strip('scrip_code')}) END AS scrip_code
FROM instruments WHERE isin IS NOT NULL
"""

_NORMALIZED_CTE = f"""
renames AS (
  SELECT lower({_strip('old_name')}) AS old_key, arg_min(new_name, old_name) AS new_name
  FROM name_changes GROUP BY 1),
renamed AS (
  SELECT f.* REPLACE (coalesce(r.new_name, f.company) AS company)
  FROM trade_fills f LEFT JOIN renames r ON lower({_strip('f.company')}) = r.old_key),
timed AS (
  SELECT *, replace(date, ' 00:00:00', '') || ' ' ||
         CASE WHEN trade_time IS NULL THEN '00:00:00'
              WHEN regexp_matches(trade_time, '^\\d{{2}}:\\d{{2}}$') THEN trade_time || ':00'
              ELSE trade_time END AS ts_text,
         CAST(try_strptime(expiry, '%d-%m-%Y') AS DATE) AS exp_d
  FROM __SOURCE__),
normalized AS (
  SELECT username,
         CASE WHEN regexp_full_match(ts_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_cast(ts_text AS TIMESTAMP) END AS datetime,
         company,
         upper({_strip('''CASE WHEN instrument_type = 'European Call' THEN company || '-CE-' ||
                  regexp_replace(CAST(CAST(strike_price AS DECIMAL(24,6)) AS VARCHAR), '\\.?0+$', '') || '-' ||
                  strftime(exp_d, '%d%b%Y')
              WHEN instrument_type = 'European Put' THEN company || '-PE-' ||
                  regexp_replace(CAST(CAST(strike_price AS DECIMAL(24,6)) AS VARCHAR), '\\.?0+$', '') || '-' ||
                  strftime(exp_d, '%d%b%Y')
              ELSE company END''')}) AS scrip_name,
         exchange, segment, 'IN' || upper({_strip('scrip_code')}) AS scrip_code, instrument_type,
         exp_d AS expiry_date, CAST(coalesce(trade_num, 0) AS BIGINT) AS trade_num,
         upper({_strip('side')}) AS side, quantity, price, price * quantity AS amount, source_file,
         date AS raw_date, trade_time AS raw_time, expiry AS raw_expiry
  FROM timed),
checked AS (
  SELECT *, list_filter([
      CASE WHEN username IS NULL OR {_strip('username')} = '' THEN 'username' END,
      CASE WHEN scrip_name IS NULL OR {_strip('scrip_name')} = '' THEN 'scrip_name' END,
      CASE WHEN side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'side' END,
      CASE WHEN datetime IS NULL THEN 'datetime' END,
      CASE WHEN raw_expiry IS NOT NULL AND {_strip('raw_expiry')} <> '' AND expiry_date IS NULL
           THEN 'expiry' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
      CASE WHEN price IS NULL OR price < 0 THEN 'price' END], lambda x: x IS NOT NULL) AS errors
  FROM normalized)"""

_MASTER_CTE = f"""
master AS ({INSTRUMENT_MASTER_SQL}),
code_pick AS (
  SELECT upper({_strip('scrip_code')}) AS code, symbol,
         row_number() OVER (PARTITION BY upper({_strip('scrip_code')})
           ORDER BY instrument_type NULLS LAST, scrip_name NULLS LAST, isin NULLS LAST,
                    symbol NULLS LAST, scrip_code NULLS LAST) AS rn
  FROM master WHERE scrip_code IS NOT NULL)"""

NORMALIZE_TRADES_SQL = ("WITH " + _NORMALIZED_CTE.replace("__SOURCE__", "trade_fills") + """
SELECT username, datetime, company, scrip_name, exchange, segment, scrip_code, instrument_type,
       expiry_date, trade_num, side, quantity, price, amount, source_file FROM normalized""")

VALIDATE_TRADES_SQL = ("WITH " + _NORMALIZED_CTE.replace("__SOURCE__", "trade_fills") + """
SELECT username, source_file, raw_date AS date, raw_time AS trade_time, company, side,
       quantity, price, errors FROM checked WHERE len(errors) > 0""")

RENAME_COMPANIES_SQL = ("WITH " + _NORMALIZED_CTE.replace("__SOURCE__", "renamed") + """
SELECT username, date, company, scrip_code, side, quantity, price, source_file FROM renamed""")

RESOLVE_SYMBOLS_SQL = ("WITH " + _NORMALIZED_CTE.replace("__SOURCE__", "trade_fills") + "," + _MASTER_CTE + """
SELECT n.username, n.datetime, n.scrip_code, n.scrip_name, n.side, n.quantity, n.price,
       p.symbol, p.code IS NOT NULL AS resolved
FROM normalized n LEFT JOIN (SELECT * FROM code_pick WHERE rn = 1) p ON n.scrip_code = p.code""")

TRADES_CTE = ("WITH " + _NORMALIZED_CTE.replace("__SOURCE__", "renamed") + "," + _MASTER_CTE + """,
resolved AS (
  SELECT c.*, p.symbol FROM checked c JOIN (SELECT * FROM code_pick WHERE rn = 1) p
    ON c.scrip_code = p.code WHERE len(c.errors) = 0),
consolidated AS (
  SELECT username, datetime, exchange, segment, symbol, scrip_name, side,
         CAST(round(CAST(price AS DECIMAL(18,6)), 2) AS DOUBLE) AS price, expiry_date,
         CAST(round(sum(CAST(price AS DECIMAL(38,6)) * CAST(quantity AS DECIMAL(18,6))), 2) AS DOUBLE)
           AS amount,
         CAST(round(sum(CAST(quantity AS DECIMAL(18,6))), 2) AS DOUBLE) AS quantity
  FROM resolved
  GROUP BY username, datetime, exchange, segment, symbol, scrip_name, side,
           round(CAST(price AS DECIMAL(18,6)), 2), expiry_date)""")

CONSOLIDATE_FILLS_SQL = TRADES_CTE + """
SELECT username, datetime, exchange, segment, symbol, scrip_name, side, price, expiry_date,
       amount, quantity FROM consolidated"""

BUILD_TRADES_SQL = TRADES_CTE + """
SELECT username, datetime, exchange, segment, symbol, scrip_name, side, amount, quantity, price,
       expiry_date FROM consolidated"""

FILTER_SEGMENTS_SQL = BUILD_TRADES_SQL + " WHERE segment IN ('EQ', 'MF')"
