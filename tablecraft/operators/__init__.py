"""Table operators: ingest by record spec, profiling, events, time series, alerts,
rectangles, feature screening and classification."""
