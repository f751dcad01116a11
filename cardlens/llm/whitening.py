"""Whiten vectors: project them on uncorrelated directions of equal variance.

Nearest-neighbour search and clustering compare whitened vectors more evenly,
as no direction dominates.  Vectors are handled as the row blocks of a
distributed matrix X: the product of X's transpose and X gives the covariance,
and the product of X and a small whitening matrix gives the projected rows.
Each vector that occurs several times counts once for the covariance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.components import stored
from cardlens.sources.tables import read_table

COMPONENTS = 16
#: Vector components are rounded down to this part of one, so that sums are exact.
STEPS = 64
#: Whole components beyond this are cut to it.
LARGEST = 2**40
BLOCK_ROWS = 1024

MATRIX_BLOCKS = T.StructType(
    [
        T.StructField("at", T.StructType([T.StructField("row", T.LongType()), T.StructField("column", T.LongType())])),
        T.StructField("matrix", MatrixUDT()),
    ]
)


def map_blocks(df: DataFrame, work: Callable[[dict], Iterator[dict]], schema: str | T.StructType) -> DataFrame:
    """``work`` turns a row of ``df`` into rows of ``schema``; binary columns come as arrays of whole numbers."""
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = df.sparkSession.createDataFrame([], schema).schema
    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {
                    name: np.frombuffer(column[at].as_buffer(), dtype=np.int64) if pa.types.is_binary(column.type) else column[at].as_py()
                    for name, column in zip(batch.schema.names, batch.columns)
                }
                for out in work(row):
                    yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pylist([out], schema=target)

    return df.mapInArrow(run, fields)


def row_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Usable vectors in blocks: ``part, block, width, ids, keys, entries``.

    ``entries`` holds whole components row by row, and ``keys`` a digest of each row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in batches:
            lists = batch.column("embedding")
            rows: dict[int, list] = {}
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), lists):
                if vector.is_valid and len(vector.values) and not vector.values.null_count:
                    entries = vector.values.to_numpy(zero_copy_only=False)
                    if np.isfinite(entries).all():
                        rows.setdefault(len(entries), []).append((vec_id, entries))
            for width, found in rows.items():
                for at in range(0, len(found), block_rows):
                    ids, entries = zip(*found[at : at + block_rows])
                    whole = np.clip(np.floor(np.array(entries, dtype=np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)
                    keys = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in whole]
                    columns = [[batch_part(batch)], [block], [width], [list(ids)], [keys], [whole.tobytes()]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names=names)
                    block += 1

    def batch_part(batch: pa.RecordBatch) -> int:
        return batch.column("part")[0].as_py()

    names = ["part", "block", "width", "ids", "keys", "entries"]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.binary()]
    given = vectors.select(
        F.spark_partition_id().alias("part"), F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    return given.mapInArrow(pack, "part int, block long, width int, ids array<long>, keys array<binary>, entries binary")


def with_distinct_rows(blocks: DataFrame) -> DataFrame:
    """``number, ids, entries`` of each block, and ``distinct``: which of its rows are the first of their equals.

    Numbers are consecutive over all blocks.  Only vectors of the most frequent width stay.
    """
    widths = blocks.groupBy("width").agg(F.sum(F.size("ids")).alias("rows"))
    blocks = blocks.join(F.broadcast(widths.orderBy(F.desc("rows"), F.desc("width")).limit(1).select("width")), "width", "left_semi")
    place = F.struct("part", "block", F.col("pos").alias("row"))
    firsts = (
        blocks.select("part", "block", F.posexplode("keys").alias("pos", "key"))
        .groupBy("key")
        .agg(F.min(place).alias("first"))
        .groupBy("first.part", "first.block")
        .agg(F.collect_list("first.row").alias("distinct"))
    )
    parts = blocks.groupBy("part").agg((F.max("block") + 1).alias("blocks"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("offset"))  # a row per task
    return (
        blocks.join(firsts, ["part", "block"], "left")
        .join(F.broadcast(offsets), "part")
        .select((F.col("offset") + F.col("block")).alias("number"), "width", "ids", F.coalesce("distinct", F.array()).alias("distinct"), "entries")
    )


def block_matrix(blocks: DataFrame, rows_per_block: int, columns_per_block: int, rows: int, columns: int) -> BlockMatrix:
    """A distributed matrix from a table of :data:`MATRIX_BLOCKS`, which need not pass through Python objects."""
    made = callMLlibFunc("createBlockMatrix", blocks, rows_per_block, columns_per_block, rows, columns)
    return BlockMatrix(made, rows_per_block, columns_per_block)


def dense(row: int, column: int, values: np.ndarray, transposed: bool = False) -> dict:
    """A block that holds ``values``, or its transpose."""
    shape = values.shape[::-1] if transposed else values.shape
    return {
        "at": {"row": row, "column": column},
        "matrix": {"type": 1, "numRows": shape[0], "numCols": shape[1], "values": values.ravel(), "isTransposed": not transposed},
    }


class Whitening:
    """The distributed matrix of centred rows, with its covariance and projections.

    Spark deals the blocks of a product to tasks by their row and column.  A
    product of X's transpose and X has one block only, which would put all of X
    into one task.  So the blocks of X lie in ``side`` columns in turn, those of
    the transpose in ``side`` rows, and the product has side x side blocks, whose
    sum is the covariance matrix.
    """

    def __init__(self, blocks: DataFrame, block_rows: int = BLOCK_ROWS):
        self.blocks, self.block_rows = blocks, block_rows
        shape = blocks.agg(F.max("number"), F.max("width"), F.sum(F.size("distinct"))).first()
        self.number, self.width, self.n = (shape[0] or 0) + 1, shape[1] or 0, shape[2] or 0
        self.side = int(np.ceil(np.sqrt(max(1, blocks.rdd.getNumPartitions()))))
        sums = map_blocks(blocks, distinct_sums, "dimension int, total long").groupBy("dimension").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        )
        self.sums = [int(r["total"]) for r in sums.orderBy("dimension").collect()]

    def matrix(self) -> BlockMatrix:
        """X: the centred rows of all blocks."""
        side, n, sums = self.side, self.n, self.sums
        made = map_blocks(self.blocks, lambda row: [dense(row["number"], row["number"] % side, centred(row, n, sums))], MATRIX_BLOCKS)
        return block_matrix(made, self.block_rows, self.width, self.number * self.block_rows, side * self.width)

    def covariance(self, x: BlockMatrix) -> np.ndarray:
        """The covariance of the distinct rows of X."""
        side, n, sums = self.side, self.n, self.sums

        def transposed(row: dict) -> list[dict]:
            counted = np.zeros((len(row["ids"]), 1))
            counted[row["distinct"]] = 1
            return [dense(row["number"] // side % side, row["number"], centred(row, n, sums) * counted, transposed=True)]

        made = map_blocks(self.blocks, transposed, MATRIX_BLOCKS)
        left = block_matrix(made, self.width, self.block_rows, side * self.width, self.number * self.block_rows)
        return left.multiply(x).blocks.map(lambda block: block[1].toArray()).treeReduce(np.add) / self.n

    def projected(self, x: BlockMatrix, directions: np.ndarray) -> DataFrame:
        """``number`` and ``values`` (a matrix) of the blocks of X times ``directions``."""
        width, kept = directions.shape
        copies = [((k, k), Matrices.dense(width, kept, directions.ravel(order="F"))) for k in range(self.side)]
        small = BlockMatrix(self.blocks.sparkSession.sparkContext.parallelize(copies), width, kept)
        made = callMLlibFunc("getMatrixBlocks", x.multiply(small)._java_matrix_wrapper._java_model)
        return made.toDF("at", "matrix").select(F.col("at._1").cast("long").alias("number"), "matrix")


def distinct_sums(row: dict) -> Iterator[pa.RecordBatch]:
    total = row["entries"].reshape(len(row["ids"]), -1)[row["distinct"]].sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["dimension", "total"])


def far_from_mean(entries: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n times each row less the sums, exactly; as Python numbers where 64 bits may not hold them."""
    small = n * (int(np.abs(entries).max(initial=0)) + 1) < 2**62 and max(map(abs, sums), default=0) < 2**62
    return entries * n - np.array(sums) if small else entries.astype(object) * n - np.array(sums, dtype=object)


def centred(row: dict, n: int, sums: list[int]) -> np.ndarray:
    return far_from_mean(row["entries"].reshape(-1, len(sums)), n, sums).astype(np.float64) / n


def deviations(far: np.ndarray) -> list[int | None]:
    """The sum of squares of each row, or None beyond 64 bits."""
    if np.abs(far).max(initial=0) < np.sqrt(2**62 / max(1, far.shape[1])):
        return (far.astype(np.int64) ** 2).sum(axis=1).tolist()
    exact = (far.astype(object) ** 2).sum(axis=1).tolist()
    return [total if total < 2**63 else None for total in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each row of ``vectors`` (``vec_id``, ``embedding``) on the leading ``components`` directions.

    Columns: ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (the squared distance from the mean, times n squared;
    null beyond 64 bits), ``whitened``, ``explained`` (the direction's share of
    the variance) and ``identity_error``: how far the covariance of the
    whitened distinct vectors is from the identity, at most.

    Vectors that are null or empty, hold null or non-finite components, or have
    another width than most take no part.  Directions without variance are left
    out, so equal vectors alone give no rows.  Repeated rows each give theirs.
    """
    spark = vectors.sparkSession
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    space = Whitening(stored(with_distinct_rows(stored(row_blocks(vectors, block_rows)))), block_rows)
    if space.n < 2:
        return spark.createDataFrame([], result)
    x = space.matrix()
    covariance = space.covariance(x)
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances) if variances[k] > variances.max() * space.width * np.finfo(float).eps][:components]
    explained = (variances[order] / np.trace(covariance)).tolist()
    n, width, sums, kept = space.n, space.width, space.sums, len(order)

    def measured(row: dict) -> list[dict]:
        far = far_from_mean(row["entries"].reshape(-1, width), n, sums)
        return [{"number": row["number"], "ids": row["ids"], "distinct": row["distinct"], "deviations": deviations(far)}]

    rows = map_blocks(space.blocks, measured, "number long, ids array<long>, distinct array<int>, deviations array<long>")
    projected = stored(
        rows.join(space.projected(x, directions[:, order] / np.sqrt(variances[order])), "number").select(
            "ids", "distinct", "deviations", "matrix"
        )
    )

    def values_of(row: dict) -> np.ndarray:
        return np.array(row["matrix"]["values"]).reshape((-1, kept), order="C" if row["matrix"]["isTransposed"] else "F")

    def products(row: dict) -> list[dict]:
        counted = values_of(row)[row["distinct"]]
        counted = np.hstack([counted, np.ones((len(counted), 1))])
        return [{"place": k, "total": total} for k, total in enumerate((counted.T @ counted).ravel().tolist())]

    sums_of = map_blocks(projected, products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    moments = np.array([r["total"] for r in sums_of.orderBy("place").collect()]).reshape(kept + 1, kept + 1) / n
    spread = moments[:kept, :kept] - np.outer(moments[kept, :kept], moments[kept, :kept])
    identity_error = float(np.abs(spread - np.eye(kept)).max())

    def unpacked(row: dict) -> Iterator[pa.RecordBatch]:
        rows = len(row["ids"])
        columns = [
            pa.array(row["ids"], pa.int64()).take(pa.array(np.repeat(np.arange(rows), kept))),
            pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
            pa.array(np.full(rows * kept, n, dtype=np.int64)),
            pa.array(row["deviations"], pa.int64()).take(pa.array(np.repeat(np.arange(rows), kept))),
            pa.array(values_of(row).ravel()),
            pa.array(np.tile(explained, rows)),
            pa.array(np.full(rows * kept, identity_error)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in result.split(", ")])

    return map_blocks(projected, unpacked, result)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings whitened, for searches and clusters that no single direction dominates."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
