"""Run a Python function over the rows of a table, one bounded Arrow slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.tables import read_table

#: Rows per slice: bounds what a worker holds as Python objects at a time.
SLICE_ROWS = 256


class Memo(dict):
    """A dict that computes missing values and keeps the first ``limit`` of them.

    Keys longer than ``longest`` are computed each time, so memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 500_000, longest: int = 40):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit and len(key) <= self.longest:
            self[key] = value
        return value


def map_slices(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """``start()`` gives a task's function from a slice of rows to a dict of output columns.

    The function gets a ``pyarrow.RecordBatch`` of at most :data:`SLICE_ROWS`
    rows and returns equally long columns (lists or arrays) by name.  Tables
    without rows give no output rows.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                work = work or start()
                columns = work(batch.slice(at, SLICE_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, fields)


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (null read as empty) of a documents table; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def file_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
