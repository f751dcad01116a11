"""Find documents with equal texts, however many copies one text has.

A text shared by a large part of all documents would send that part to one
task when rows are grouped by text.  So the most frequent texts are found
first, in one pass with few counters, and settled by a broadcast of their
winners.  All other texts are rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.batches import documents
from cardlens.llm.components import stored

#: Counters per task and at most as many broadcast winners.  What is left to the
#: shuffle has at most 2 / COUNTERS of the rows per text.
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space counts as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def kept_counters(counts: Counter, limit: int) -> Counter:
    """Misra-Gries reduction: lower all counters by the largest one beyond ``limit``, and keep those above zero."""
    if len(counts) <= limit:
        return counts
    values = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    cut = int(np.partition(values, len(values) - limit - 1)[len(values) - limit - 1])
    return Counter({key: count - cut for key, count in counts.items() if count > cut})


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` + 1 digests, among them each with over 2 / ``counters`` of the rows of ``rows``.

    Each task keeps a bounded number of counters.  Their sums are too low by
    at most 1 / ``counters`` of all rows, and add up to no more than all rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: Counter = Counter()
        for batch in batches:
            found = batch.column("digest").value_counts()
            kept.update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist())))
            kept = kept_counters(kept, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())], names=["digest", "counted"]
        )

    enough = max(1, rows.count() // (counters + 1))
    sums = rows.select("digest").mapInArrow(count, "digest binary, counted long").groupBy("digest").agg(F.sum("counted").alias("counted"))
    return sums.where(F.col("counted") > enough).select("digest")


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Per document the one that stays of its equals: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The smallest ``doc_id`` stays.  Of rows that repeat it with the same text,
    one stays.  A row without ``doc_id`` stays only if none of its equals has one.
    Columns besides ``doc_id`` and ``text`` are left out.
    """
    rows = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    winners = stored(
        rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")
        .groupBy("digest")
        .agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size"))
    )
    settled = rows.join(F.broadcast(winners), "digest")
    equals = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", "row", F.min(rank).over(equals).alias("first"), F.count(F.lit(1)).over(equals).alias("group_size")
    )
    return settled.unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stays = copy_groups(docs).where("kept").select(F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest"))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("row_id"), text_digest(F.col("text")).alias("row_digest"), F.struct("*").alias("document")
    )
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
    return rows.join(stays, same, "left_semi").dropDuplicates(["row_id", "row_digest"]).select("document.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, to drop copies before anything costly reads them."""
    return copy_groups(documents(spark, tables_dir))
