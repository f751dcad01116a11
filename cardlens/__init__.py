"""Credit-card default analytics on Spark: ingest, features, reports, models, segments."""

__version__ = "0.1.0"
