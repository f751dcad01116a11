"""End-to-end jobs: each takes a SparkSession and the tables folder."""
