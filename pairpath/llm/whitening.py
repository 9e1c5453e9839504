"""Whitening of embedding vectors with Spark's distributed block matrices.

Centred vectors become the rows of a block matrix. Its transpose times itself
is the scatter matrix, whose size depends on the dimension alone, so its
eigenvectors are found in one place. Multiplying the block matrix by them,
each over the root of its eigenvalue, gives coordinates that are uncorrelated
and vary by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import number_chunks, stored

COMPONENTS = 8
SCALE = 1024  # steps per unit in which entries are measured
SHIFT = 100_000
BLOCK_VALUES = 1 << 18  # entries of a block, 2 MiB
# Eigenvalues below this part of the largest are rounding errors of a direction without variance.
LEAST_EIGENVALUE = 1e-12


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the usable rows: entries rounded down to whole steps.

    Rows whose vector is NULL or empty, or holds NULL, NaN or infinite entries,
    are left out, and so are vectors whose length differs from that of most
    rows (on ties, the longer ones stay), as no covariance covers both.
    """
    entry = F.col("embedding").cast("array<double>")
    rows = embeddings.select("vec_id", entry.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("v") == (usual.d if usual else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the shared dimension summed in ``splits`` parts.

    A small result of a long shared dimension has one block, which one task
    would compute. The Python class leaves this argument of the method out.
    """
    wrapped = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(wrapped, left.rowsPerBlock, right.colsPerBlock)


def _directions(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues by falling size, with their share of the whole variance, and whitening columns."""
    values, vectors = np.linalg.eigh(scatter / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = np.flatnonzero(values[:components] > max(values[0], 0) * LEAST_EIGENVALUE)
    return values[used] / np.trace(scatter / n) if len(used) else values[used], vectors[:, used] / np.sqrt(values[used])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, by falling variance from 1 up.

    Columns: ``vec_id, component, n`` (usable vectors), ``deviation`` (squared
    distance of the vector from the mean, times ``n`` squared, a whole number),
    ``whitened`` (the coordinate), ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the coordinates' covariance is
    from the identity). See :func:`whole_vectors` for rows left out. Rows that
    repeat a ``vec_id`` or have none are kept one by one, extra columns are
    ignored, and directions without variance give no component: equal vectors,
    a single one or an empty table give no rows. A ``deviation`` past 64 bits
    fails the job.
    """
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings).withColumn("_part", F.spark_partition_id())
                  .withColumn("_rid", F.monotonically_increasing_id()), "whitening")
    sums = [r.s for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    n, d = rows.count(), len(sums)
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(rows.schema["vec_id"].dataType.simpleString())
    if not n:
        return spark.createDataFrame([], schema)

    total = F.array(*map(F.lit, sums))
    away = F.zip_with("x", total, lambda x, s: x * n - s)  # n times the centred entry
    numbered = number_chunks(rows, [], "_part", "_rid", "index").select("index", "vec_id", away.alias("away"))
    centred = numbered.select("index", array_to_vector(F.transform("away", lambda a: a / F.lit(float(n)))).alias("vector"))
    block_rows = max(BLOCK_VALUES // d, 1)
    x = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, d).toBlockMatrix(block_rows, d)
    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scatter = _product(x.transpose(), x, splits).toLocalMatrix().toArray()
    explained, columns = _directions(scatter, n, components)
    k = len(explained)
    if not k:
        return spark.createDataFrame([], schema)
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(d, k, columns.ravel("F")))], 1), d, k)

    def rows_of(block: tuple) -> Iterator[tuple[int, list[float]]]:
        (i, _), matrix = block
        return ((i * block_rows + r, y) for r, y in enumerate(matrix.toArray().tolist()))

    y = stored(x.multiply(whitening).blocks.flatMap(rows_of).toDF("index long, y array<double>"), "whitening")
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    off = F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(F.col("y")[i], F.col("y")[j]) - float(i == j)) for i, j in pairs])
    error = y.agg(off.alias("e")).first().e
    squares = F.aggregate("away", F.lit(0).cast("long"), lambda a, b: a + b * b)
    return numbered.select("index", "vec_id", squares.alias("deviation")).join(y, "index").select(
        "vec_id", "deviation", F.posexplode("y").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained.tolist()))[F.col("i")].alias("explained"), F.lit(error).alias("identity_error"))
