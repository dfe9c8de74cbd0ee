"""Jobs and the query catalogue: whole-table runs from a landing folder."""
