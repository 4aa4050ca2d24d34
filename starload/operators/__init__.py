"""DataFrame-to-DataFrame transforms: joins, dimensions, aggregates, checks and reports."""
