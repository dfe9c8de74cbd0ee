"""String normalisation: slugs, canonical codes and contract names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation except the underscore, which a slug deletes.
PUNCTUATION_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^`{|}~]"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of a text: space, tab, LF, VT, FF and CR.
WHITESPACE = " \t\n\x0b\x0c\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def slug(c: Column | str) -> Column:
    """Lower-case identifier form of a name.

    Deletes ASCII punctuation except ``_``, strips outer white space, turns each
    space, tab, CR and LF into ``_``, lower-cases and collapses runs of ``_``:
    ``'Alpha Fund-Nifty 50 - Direct'`` gives ``'alpha_fundnifty_50_direct'``.
    """
    s = F.regexp_replace(_col(c), PUNCTUATION_CLASS, "")
    s = strip_ws(s)
    s = F.regexp_replace(s, r"[ \t\r\n]", "_")
    return F.regexp_replace(F.lower(s), r"_+", "_")


def canonical_code(c: Column | str, prefix: str = "") -> Column:
    """Trimmed, upper-cased code with an optional prefix (``IN`` for trades)."""
    code = F.upper(strip_ws(_col(c)))
    return F.concat(F.lit(prefix), code) if prefix else code


def strike_text(strike: Column | str) -> Column:
    """Strike price without trailing zeros: 100.0 gives '100', 102.5 stays."""
    s = _col(strike).cast("decimal(24,6)").cast("string")
    return F.regexp_replace(s, r"\.?0+$", "")


def contract_name(company: Column | str, instrument_type: Column | str,
                  strike: Column | str, expiry: Column | str) -> Column:
    """Lot name of a fill: options get ``COMPANY-CE-strike-DDMONYYYY``.

    ``expiry`` is a date column.  European calls use ``CE``, European puts
    ``PE``; every other instrument keeps the company text.  The result is
    stripped and upper-cased.
    """
    company, itype = _col(company), _col(instrument_type)
    kind = F.when(itype == "European Call", F.lit("CE")).when(itype == "European Put", F.lit("PE"))
    option = F.concat(company, F.lit("-"), kind, F.lit("-"), strike_text(strike), F.lit("-"),
                      F.date_format(_col(expiry), "ddMMMyyyy"))
    name = F.when(kind.isNotNull(), option).otherwise(company)
    return F.upper(strip_ws(name))


def is_option(instrument_type: Column | str) -> Column:
    return _col(instrument_type).isin("European Call", "European Put")
