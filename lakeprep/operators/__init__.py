"""DataFrame operators: projections, nested fields, profiling, aggregates, quality."""
