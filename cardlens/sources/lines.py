"""Raw account export files read as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the export files under ``path`` as ``account_lines`` rows.

    Lines are read unchanged: they split on ``\\n`` only, so a trailing
    ``\\r`` stays part of the line (and makes it bad).  ``file_name`` comes
    from the file metadata.  The text source exposes no line numbers, so
    ``line_no`` is null and ``line_id`` comes from
    ``monotonically_increasing_id``: unique across the read, and stable for
    the same files and splits.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value"),
    )
