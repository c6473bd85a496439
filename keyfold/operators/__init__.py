"""DataFrame operators: record checks, entity projections, keyed upsert."""
