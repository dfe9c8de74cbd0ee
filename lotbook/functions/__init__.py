"""Column expressions shared by the table operators.

Each helper returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation; none of them is a Python UDF.
"""

from lotbook.functions.dates import (
    expiry_date,
    financial_year,
    holding_days,
    session_date,
    trade_timestamp,
)
from lotbook.functions.money import dec, qty, round2
from lotbook.functions.text import canonical_code, contract_name, slug, strip_ws

__all__ = [
    "canonical_code",
    "contract_name",
    "dec",
    "expiry_date",
    "financial_year",
    "holding_days",
    "qty",
    "round2",
    "session_date",
    "slug",
    "strip_ws",
    "trade_timestamp",
]
