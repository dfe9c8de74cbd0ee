"""Table operators: cleaning, ledger, charges, valuation, ranges, reports, forecasts."""
