"""Whitening embeddings with distributed block matrices.

Whitened embeddings have uncorrelated components of variance one, ordered by how much of the
original variance they carry. Centred rows are numbered and put into blocks of a
BlockMatrix. Its transpose times itself is the scatter matrix, which has only as many rows as
a vector has components, so its eigenvectors are found in one place. Multiplying the blocks
by the whitening matrix then projects every row.

Components are counted in steps of 1/64, so sums and deviations are exact. Vectors that are
null or have null or non-finite components are left out; shorter vectors are filled with
zeros up to the longest. Repeated rows count each. Components without any variance (fewer
vectors than components, say) have a null value.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table
from feedpulse.llm.vectors import all_finite, in_steps
from feedpulse.session import work_dir

#: Rows of one block, and blocks that one task multiplies.
BLOCK_ROWS, TASK_BLOCKS = 1024, 64

#: Added to every component before sums are taken; the covariance does not depend on it.
OFFSET = 1_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id has the row's place in its partition in these bits


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` at ``path`` and give each a gapless ``index`` from 0 that no later run changes."""
    rows.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("id", _LOCAL_BITS))
    sizes = stored.groupBy("part").agg(F.count("*").alias("size"))  # a row per partition
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return stored.join(F.broadcast(starts), "part").withColumn("index", F.col("start") + place).drop("part", "start", "id")


def to_blocks(rows: DataFrame, values: Column, count: int, width: int) -> BlockMatrix:
    """Put the array column ``values`` of numbered rows into blocks of a matrix."""
    vectors = rows.select("index", array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself.

    The product is a single block. Python's ``multiply`` would gather all rows in one task for it, so
    the JVM's is called with a number of splits, whose partial products are then added up.
    """
    splits = math.ceil(matrix.numRows() / BLOCK_ROWS / TASK_BLOCKS)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Whitened values of vectors (vec_id, point: array of whole numbers), a row per vector and component.

    Returns vec_id, component (from 1, by falling variance), n, deviation (squared distance from the mean,
    times n squared; null beyond 64 bits), whitened, explained (share of all variance) and identity_error:
    how far the covariance of the whitened values is from the identity matrix, at most.
    """
    spark = vectors.sparkSession
    rows = numbered(vectors.select("vec_id", "point"), work_dir(spark, "whitening"))
    count, width = rows.agg(F.count("*"), F.max(F.size("point"))).first()
    if not width:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    entry = lambda i: F.coalesce(F.get("point", F.lit(i)), F.lit(0)) + OFFSET
    sums = rows.agg(*(F.sum(entry(i)) for i in range(width))).first()
    gaps = [(entry(i) * count - total).cast("decimal(19,0)") for i, total in enumerate(sums)]  # n times the distance from the mean
    matrix = to_blocks(rows, F.array(*(gap.cast("double") / count for gap in gaps)), count, width)

    covariance = scatter(matrix) / count
    variances, directions = (x[..., ::-1][..., :components] for x in np.linalg.eigh(covariance))
    varied = variances > np.trace(covariance) * 1e-12  # below, there is rounding only
    weights = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1.0)), 0.0)
    local = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *weights.shape))
    error = np.abs(scatter(projected) / count - np.eye(len(varied)))[varied][:, varied].max(initial=0.0)

    whitened = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    constants = F.array(*(F.struct(F.lit(bool(ok)).alias("varied"), F.lit(float(share)).alias("explained"))
                          for ok, share in zip(varied, np.where(varied, variances, 0.0) / (np.trace(covariance) or 1.0), strict=True)))
    deviation = reduce(Column.__add__, (gap * gap for gap in gaps)).try_cast("long")
    return (rows.select("index", "vec_id", deviation.alias("deviation"))
            .join(spark.createDataFrame(whitened, "index long, row array<double>"), "index")
            .select("vec_id", "deviation", F.posexplode(F.arrays_zip("row", constants.alias("about"))).alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    F.when(F.col("value.about.varied"), F.col("value.row")).alias("whitened"),
                    F.col("value.about.explained").alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """The first whitened components of every usable embedding."""
    usable = corpus_table(spark, folder, "embeddings").where(all_finite("embedding"))
    return whiten(usable.select("vec_id", in_steps("embedding", 64).alias("point")), components)
