"""Exact money and quantity arithmetic.

Quantities and prices are carried as decimals inside the ledger so running
sums never leave tiny false lots; outputs are rounded half away from zero to
two places and only then turned into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotbook.functions.text import _col

# Ledger quantity and price type: 18 digits, 4 after the point.
QTY_TYPE = "decimal(18,4)"
# Wider type used to read raw doubles without losing their printed digits.
RAW_TYPE = "decimal(18,6)"


def dec(c: Column | str, t: str = RAW_TYPE) -> Column:
    """Read a double as a decimal (``1.005`` stays ``1.005``)."""
    return _col(c).cast(t)


def qty(c: Column | str) -> Column:
    return _col(c).cast(QTY_TYPE)


def round2(c: Column | str) -> Column:
    """Round a decimal half away from zero to 2 places and return a double."""
    return F.round(_col(c), 2).cast("double")


def ratio2(num: Column, den: Column, factor: int = 1) -> Column:
    """``num * factor / den`` rounded once, half away from zero, to 2 places, as a double.

    Both are decimals of up to 8 places.  A decimal quotient would already be
    rounded to a few places, so the rounding is done on whole remainders.
    Null when ``den`` is 0.
    """
    n, d = num.cast("decimal(30,8)"), den.cast("decimal(30,8)")
    top = F.abs(n) * F.lit(200 * factor) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    whole = ((top - top % bottom) / bottom).cast("decimal(20,0)")
    value = (whole / F.lit(100)).cast("double") * F.signum(n.cast("double")) * F.signum(d.cast("double"))
    return F.when(d != 0, value + F.lit(0.0))


def cents(c: Column | str) -> Column:
    """A 2-decimal double as an exact count of hundredths (long)."""
    return F.rint(_col(c) * 100).cast("long")


def cents_product(price: Column | str, quantity: Column | str) -> Column:
    """``price x quantity`` of two 2-decimal values, rounded half away from zero.

    Both factors become exact hundredths, so the product is an exact count of
    ten-thousandths; rounding to cents is integer arithmetic.  The result is
    a double with at most 2 decimals, null when a factor is null.
    """
    v = cents(price) * cents(quantity)
    half = F.when(v < 0, F.lit(-50)).otherwise(F.lit(50))
    return ((v + half) - ((v + half) % 100)) / F.lit(10000.0)


def sum_cents(c: Column | str) -> Column:
    """Exact sum of 2-decimal doubles, as a double; null when all are null."""
    return F.sum(cents(c)) / F.lit(100.0)
