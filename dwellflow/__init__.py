"""Property-market data jobs on Spark: ingest, validate, store, monitor and analyse ads and sales."""
