"""Jobs that open a stored snapshot, run operators and return or write results."""
