"""Whitening of embedding vectors with distributed block matrices.

Vectors are rounded to integers, so that sums over any number of them are exact and copies are
recognised. The covariance comes from each distinct vector once: copies of a passage would otherwise
bend the space towards it. Centred rows are indexed and dealt into the blocks of a BlockMatrix; its
transpose times itself gives the scatter matrix, which is as small as the vectors are wide. That is
decomposed on the driver, and multiplying the blocks by the whitening matrix projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import configure, table_path
from ..sources.storage import written

#: Vectors are rounded down to multiples of 1 / SCALE.
SCALE = 256
#: Numbers in a block of rows.
BLOCK = 1 << 17
#: Components whose variance is a smaller share of the whole than this hold nothing but rounding errors.
FLAT = 1e-12


def _indexed(rows: DataFrame) -> DataFrame:
    """``rows`` written once, with ``index`` 0, 1, 2, ... in no given order."""
    kept = written(rows.withColumn("index", F.monotonically_increasing_id()), "whitening")  # holds partition and place in it
    part = F.shiftright("index", 33)
    # One row per partition.
    sizes = kept.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return kept.join(F.broadcast(before), part == F.col("part")).withColumn("index", F.col("before") + F.col("index") - F.shiftleft("part", 33)).drop("part", "before")


def _blocks(rows: DataFrame, values: Column, width: int, of: int) -> BlockMatrix:
    """The rows (index, values) as a matrix of ``of`` rows; an index that is missing is a row of zeros."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, of, width).toBlockMatrix(max(1, BLOCK // width), width)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """left times right. PySpark's own call takes no number of splits, without which all blocks of a long
    sum go to one task, and gives the product the block sizes of the left factor."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix. Products of blocks are added up in several tasks first."""
    splits = min(-(-matrix.numRows() // matrix.rowsPerBlock), matrix.blocks.getNumPartitions())
    return _product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()


@dataclass
class Whitening:
    """What was learned from the distinct vectors: their number, sums, and components by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) for rows whose vector has finite entries only; x has the entries as integers."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    whole = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select("vec_id", entries.alias("entries")).where(F.col("entries").isNotNull() & (F.size("entries") > 0) & whole).select(
        "vec_id", F.transform("entries", lambda c: F.floor(c * SCALE)).alias("x")
    )


def whiten(vectors: DataFrame, most: int = 4) -> tuple[DataFrame, Whitening | None, float]:
    """(rows, whitening, identity_error) for ``vectors`` (vec_id, embedding), projected on ``most`` components.

    rows has vec_id, x (the integer vector), index and ``whitened``, an array with a value for each
    component. Rows with a null, empty or incomplete vector are left out; all others must be equally
    long. Copies and repeated ids each keep a row. There are fewer components where the distinct
    vectors span fewer dimensions: none for a single vector, and for an empty table, whose whitening is None.
    identity_error is how far the covariance of the distinct whitened vectors is from the identity.
    """
    spark = vectors.sparkSession
    rows = _indexed(usable(vectors))
    distinct = written(rows.groupBy("x").agg(F.min("index").alias("index")), "whitening")
    n, width, widest = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None, 0.0
    if width != widest:
        raise ValueError(f"vectors have from {width} to {widest} entries")
    of = rows.count()
    sums = [r.s for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = F.zip_with("x", mean, lambda x, m: x - m)

    fit = _blocks(distinct, centred, width, of)
    variances, components = np.linalg.eigh(_scatter(fit) / n)
    variances, components = variances[::-1], components[:, ::-1]
    kept = int((variances[:most] > FLAT * variances.sum()).sum())
    learned = Whitening(n, sums, variances[:kept], components[:, :kept], float(variances.sum()))
    if not kept:
        return rows.withColumn("whitened", F.array().cast("array<double>")), learned, 0.0

    weights = learned.components / np.sqrt(learned.variances)
    local = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, weights.ravel("F").tolist()))], 1)
    factor = BlockMatrix(local, width, kept)
    error = float(np.abs(_scatter(_product(fit, factor)) / n - np.eye(kept)).max())
    projected = _product(_blocks(rows, centred, width, of), factor).toIndexedRowMatrix()
    values = MLUtils.convertVectorColumnsToML(callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model), "vector")
    return rows.join(values.select("index", vector_to_array("vector").alias("whitened")), "index"), learned, error


def component_values(vectors: DataFrame, most: int = 4) -> DataFrame:
    """A row per usable vector and component: its whitened value, and how far the vector lies from the mean.

    ``deviation`` is the sum of squares of n * x - S, with n distinct vectors and their sums S. It is exact,
    and null beyond 64 bits. ``explained`` is the component's share of the whole variance.
    """
    rows, learned, error = whiten(vectors, most)
    rows = rows.select("vec_id", "x", F.posexplode("whitened").alias("at", "whitened"))
    if learned is None:
        learned = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 1.0)
    whole = lambda c: c.cast("decimal(38,0)")
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, v: s + v)
    squares, along = total(F.transform("x", lambda v: v * v)), total(F.zip_with("x", F.array(*map(F.lit, learned.sums)).cast("array<bigint>"), lambda v, s: v * s))
    constant = F.lit(str(sum(s * s for s in learned.sums))).cast("decimal(38,0)")
    deviation = whole(F.lit(learned.n) * whole(F.lit(learned.n) * whole(squares) - 2 * whole(along))) + constant
    explained = F.array(*(F.lit(float(v / learned.total_variance)) for v in learned.variances)).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(learned.n).cast("long").alias("n"),
        deviation.try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    configure(spark)
    return component_values(spark.read.parquet(table_path(base_dir, "embeddings")))
