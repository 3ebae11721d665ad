"""DataFrame operators: merges, reshaping, joins, aggregates, quality, statistics."""
