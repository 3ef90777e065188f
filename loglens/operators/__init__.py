"""DataFrame transforms: validation, aggregation, ranking and text statistics."""
