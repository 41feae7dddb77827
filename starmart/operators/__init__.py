"""DataFrame operators: deduplication, surrogate keys, keyed loads, lookups,
data-quality checks and graph iterations."""
