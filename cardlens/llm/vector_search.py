"""Exact search for the vectors with the highest inner products.

Vectors are stored by dimension.  A search adds up the products of one block of
dimensions after the other.  What the remaining dimensions can still add is
bounded by the lengths of both vectors there, so most candidates drop out after
the first block and the rest are compacted before the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.sources.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
SCALE = 256
DIMENSIONS_AT_ONCE = 16
CANDIDATE_BLOCK = 2048
QUERY_BLOCK = 256
#: Sums of whole numbers are exact in doubles up to here.
EXACT_DOUBLE = 2.0**53


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed as ``width``, ``ids`` and ``columns`` (dimension by dimension), up to ``rows`` in each.

    Components become ``floor(SCALE * x)``.  Null vectors, null ids and vectors
    with a null or non-finite component are left out; in a block, an id counts once.
    """
    usable = vectors.where(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            vectors = batch.column("embedding")
            starts = vectors.offsets.to_numpy()
            values = np.floor(SCALE * vectors.values.to_numpy())
            widths = np.diff(starts)
            out = []
            for width in np.unique(widths).tolist():
                _, at = np.unique(np.where(widths == width, ids, ids.min() - 1), return_index=True)
                at = at[widths[at] == width]
                for chosen in np.split(at, range(rows, len(at), rows)):
                    columns = values[starts[chosen][None, :] + np.arange(width)[:, None]]
                    out.append((width, ids[chosen].tobytes(), columns.tobytes()))
            for row in out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]], pa.int32()), *(pa.array([x], pa.binary()) for x in row[1:])],
                    names=["width", "ids", "columns"],
                )

    return usable.mapInArrow(pack, "width int, ids binary, columns binary")


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """``(query id, vector id, score)`` of the best ``k`` candidates per query; both arrays are dimension by dimension."""
    width = len(queries)
    top = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(width, 1)
    if top >= EXACT_DOUBLE:  # huge components: whole numbers of any size, without bounds
        exact = [[int(x) for x in column] for column in candidates.T]
        for at, query_id in enumerate(query_ids.tolist()):
            query = [int(x) for x in queries[:, at]]
            scores = [(-sum(a * b for a, b in zip(query, c)), i) for c, i in zip(exact, ids.tolist()) if i != query_id]
            for score, vec_id in sorted(scores)[:k]:
                yield query_id, vec_id, max(-(2**63), min(2**63 - 1, -score))
        return
    cuts = [*range(0, width, DIMENSIONS_AT_ONCE), width]
    query_rest, candidate_rest = (
        [np.sqrt((m[cut:] ** 2).sum(axis=0)) for cut in cuts[1:]] for m in (queries, candidates)
    )
    first = queries[: cuts[min(1, width)]].T @ candidates[: cuts[min(1, width)]]
    for at, query_id in enumerate(query_ids.tolist()):
        alive = np.flatnonzero(ids != query_id)
        score = first[at, alive]
        for block, start in enumerate(cuts[:-1]):
            if block:
                score = score + queries[start : cuts[block + 1], at] @ candidates[start : cuts[block + 1], alive]
            if len(alive) > k:
                open_mass = query_rest[block][at] * candidate_rest[block][alive] + 0.5
                enough = np.partition(score - open_mass, len(alive) - k)[len(alive) - k]
                stays = score + open_mass >= enough
                alive, score = alive[stays], score[stays]
        for best in np.lexsort((ids[alive], -score))[:k].tolist():
            yield query_id, int(ids[alive[best]]), int(score[best])


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest inner product per query: ``query_id, rank, vec_id, score``.

    Ties go to the smaller id; a query's own id is no candidate.  Only vectors
    of equal width are compared.  Repeated rows of one id count once.  Blocks
    of queries meet blocks of candidates, so no task holds either side whole.
    """
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = blocks(vectors, CANDIDATE_BLOCK).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    asked = blocks(queries, QUERY_BLOCK).select(
        "width",
        F.col("ids").alias("query_ids"),
        F.col("columns").alias("query_columns"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch.column("width")[row].as_py()
                query_ids, ids, query_columns, columns = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind)
                    for name, kind in (("query_ids", "i8"), ("ids", "i8"), ("query_columns", "f8"), ("columns", "f8"))
                )
                found = search_block(
                    query_ids, query_columns.reshape(width, -1), ids, columns.reshape(width, -1), k
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in list(zip(*found)) or [(), (), ()]], names=["query_id", "vec_id", "score"]
                )

    found = stored.join(asked, ["width", "slot"]).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth embedding, as the exact answer that approximate indexes are held to."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
