"""Date and time expressions: trade timestamps, expiries, financial years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotbook.functions.text import _col

# Derivative contracts expire at the close of the trading session.
EXPIRY_TIME = "15:30:00"


def trade_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Naive exchange-local trade time from the statement's date and time cells.

    The date loses its ``' 00:00:00'`` part, a null time means midnight and
    ``HH:mm`` gets ``':00'``.  Text that is not ``yyyy-MM-dd HH:mm:ss`` gives
    null; no time zone is involved.
    """
    d = F.replace(_col(date_text), F.lit(" 00:00:00"), F.lit(""))
    t = F.coalesce(_col(time_text), F.lit("00:00:00"))
    t = F.when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(t)
    text = F.concat_ws(" ", d, t)
    # Exactly "yyyy-MM-dd HH:mm:ss": 19 characters with the space and colons in place.
    shaped = ((F.length(text) == 19) & (F.substring(text, 11, 1) == " ")
              & (F.substring(text, 14, 1) == ":") & (F.substring(text, 17, 1) == ":"))
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def expiry_date(text: Column | str) -> Column:
    """Statement expiry ``dd-MM-yyyy`` as a date; anything else is null."""
    return F.try_to_date(_col(text), "dd-MM-yyyy")


def expiry_timestamp(d: Column | str) -> Column:
    """An expiry date as the session close (15:30) of that day."""
    text = F.concat(F.date_format(_col(d), "yyyy-MM-dd"), F.lit(" " + EXPIRY_TIME))
    return text.try_cast("timestamp_ntz")


def session_date(text: Column | str) -> Column:
    """Calendar day of an exchange-local midnight such as ``... 00:00:00+05:30``.

    Only the first ten characters are read, so the offset never moves the day.
    """
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def financial_year(d: Column | str) -> Column:
    """April-to-March year label: 2024-03-31 is FY2023-24, 2024-04-01 FY2024-25."""
    y = F.year(F.add_months(_col(d), -3))
    return F.format_string("FY%d-%02d", y, (y + 1) % 100)


def holding_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor, not calendar days)."""
    secs = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(secs / F.lit(86400)).cast("bigint")
