"""DataFrame operators: dedup, search, aggregations, redaction, joins."""
