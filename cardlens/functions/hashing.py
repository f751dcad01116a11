"""Stable, engine-independent hashing of keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_number(key: Column, salt: str) -> Column:
    """First eight hex digits of md5('<key>:<salt>') read as an unsigned number.

    Unlike ``randomSplit`` or Spark's internal hashes this depends only on the
    key, so it is the same on every run, layout and engine.
    """
    digest = F.md5(F.concat(key.cast("string"), F.lit(f":{salt}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
