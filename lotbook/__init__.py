"""lotbook: a Spark-native ledger for brokerage portfolios.

Broker trade statements, an instrument master and daily price bars go in;
clean trade tables, first-in-first-out lots, realised and unrealised profit and
loss, trading charges, daily valuations, dividend income, per-account reports
and trend forecasts come out.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
