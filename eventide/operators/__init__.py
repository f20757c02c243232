"""DataFrame operators: rows, joins, aggregates, state, windows, patterns."""
