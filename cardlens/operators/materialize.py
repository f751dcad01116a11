"""Cut a plan's lineage when several actions reuse its result."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and reused by later actions.

    With a checkpoint directory set on the session (a shared folder on a
    cluster), the rows are written there with ``checkpoint()``, which cuts the
    lineage: a lost executor re-reads them instead of re-parsing the input.
    Without one, the rows are persisted to memory and disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
