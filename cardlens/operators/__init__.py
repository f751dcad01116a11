"""DataFrame-to-DataFrame operators: ingest, features, decoding, reports, models."""
