"""DataFrame-to-DataFrame operators of the retention engine."""
