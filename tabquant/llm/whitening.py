"""Whitening of embeddings with MLlib's BlockMatrix.

Vectors are put on a fixed grid of whole numbers, centred and laid out as blocks of
rows. One block product gives the scatter matrix, whose small eigenproblem is solved
on the driver; another projects all rows on the components found.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabquant.llm.words import stored

#: Values of a block of rows: 1 MB of doubles.
BLOCK_VALUES = 1 << 17
#: Entries at or beyond this size have no whole number on the grid and count as not finite.
LARGEST = 2.0 ** 50


def grid_vector(vector: Column) -> Column:
    """A vector on the grid: ``floor(1024 * c) + 100000`` for each entry; null if any is null or not finite."""
    entry = lambda c: c.cast("double")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(entry(c)) < LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(entry(c) * 1024) + 100_000))


def _row_blocks(rows: DataFrame, centred: Column, height: int, width: int) -> RDD:
    """Each block's number and its ``height`` centred rows; places without a row are zeros."""
    gathered = rows.groupBy("block").agg(F.collect_list(F.struct("place", centred.alias("x"))).alias("rows"))

    def block(row):
        values = np.zeros((height, width))
        values[[r.place for r in row.rows]] = [r.x for r in row.rows]
        return row.block, DenseMatrix(height, width, values.ravel(), isTransposed=True)

    return gathered.rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)


def _arranged(blocks: RDD, count: int, columns: int, height: int, width: int) -> BlockMatrix:
    """Blocks 0 to ``count`` as one matrix, ``columns`` of them side by side; absent ones are zeros."""
    return BlockMatrix(blocks.map(lambda b: (divmod(b[0], columns), b[1])), height, width,
                       -(-count // columns) * height, columns * width)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector and leading component, with the whitened coordinate.

    Vectors that are null or hold null or non-finite entries are left out, as are
    empty ones and those of another length than the commonest (the longer at a tie).
    All others, repeats included, are the fit list. Columns: ``key``, ``component``
    (from 1, by falling variance), ``n`` (length of the fit list), ``deviation``
    (exact sum over dimensions of ``(n * x - S)`` squared as a decimal, S being the
    fit list's sum; null beyond 38 digits), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (how far the covariance of the whitened vectors
    is from the identity at worst). A component without variance has null in
    ``whitened`` and 0 in ``explained``.
    """
    spark = vectors.sparkSession
    fit = vectors.select(F.col(key).alias("key"), grid_vector(F.col(vector)).alias("x")).where(F.size("x") > 0)
    fit = stored(fit.withColumn("row", F.monotonically_increasing_id()), "grid-vectors")
    schema = (f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    common = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    width, n = common
    fit = fit.where(F.size("x") == width)
    sums = [r.total for r in fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()]
    means = np.array([float(s) / n for s in sums])

    # a task's rows are numbered from a multiple of 2^33; blocks follow each other task by task
    height = max(1, BLOCK_VALUES // width)
    part, place = F.shiftright("row", 33), F.col("row").bitwiseAND(2**33 - 1)
    parts, most = fit.agg(F.max(part) + 1, F.floor(F.max(place) / height) + 1).first()
    rows = fit.withColumns({"block": (part * most + F.floor(place / height)), "place": place % height})
    centred = F.zip_with("x", F.array(*[F.lit(float(m)) for m in means]), lambda x, m: x - m)

    blocks, count = _row_blocks(rows, centred, height, width), parts * most
    tall = _arranged(blocks, count, 1, height, width)
    # Python's multiply() lacks the number of splits, without which one task multiplies all blocks
    splits = max(1, blocks.getNumPartitions())
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    scatter = np.array(product.toLocalMatrix().toArray()).reshape(width, width)
    values, directions = np.linalg.eigh((scatter + scatter.T) / 2 / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    kept = values > max(values[0], 0) * width * np.finfo(float).eps
    share = np.where(kept, values / max(scatter.trace() / n, np.finfo(float).tiny), 0.0)
    matrix = np.where(kept, directions / np.sqrt(np.where(kept, values, 1.0)), 0.0)

    # a square arrangement of blocks is dealt to all tasks, a column of them only to the square root of their number
    columns = isqrt(count - 1) + 1
    wide = _arranged(blocks, count, columns, height, width)
    k = len(values)
    diagonal = spark.sparkContext.parallelize([(i, i) for i in range(columns)]).map(
        lambda at: (at, DenseMatrix(width, k, matrix.ravel(), isTransposed=True)))
    projected = wide.multiply(BlockMatrix(diagonal, width, k, columns * width, columns * k)).blocks.flatMap(lambda b: [
        (b[0][0] * columns + b[0][1], i, [float(v) for v in r]) for i, r in enumerate(b[1].toArray())])
    coordinates = spark.createDataFrame(projected, "block long, place long, whitened array<double>")

    wide_n = F.lit(n).cast("decimal(20,0)")
    offset = lambda x, s: F.try_subtract(F.try_multiply(x.cast("decimal(20,0)"), wide_n).cast("decimal(38,0)"), s)
    squares = F.zip_with("x", F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums]),
                         lambda x, s: F.try_multiply(offset(x, s), offset(x, s)).cast("decimal(38,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"),
                            lambda a, b: F.try_add(a, b).cast("decimal(38,0)"))
    found = stored(rows.select("key", "block", "place", deviation.alias("deviation")).join(
        coordinates, ["block", "place"]).select("key", "deviation", "whitened"), "whitened")
    blocks.unpersist()

    pairs = [(i, j) for i in range(k) for j in range(i, k) if kept[i] and kept[j]]
    at = lambda i: F.get("whitened", F.lit(i))
    covariances = found.agg(*[F.covar_pop(at(i), at(j)) for i, j in pairs]).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs)), default=0.0)
    parts_of = F.array(*[F.struct(
        F.lit(i + 1).alias("component"), (at(i) if kept[i] else F.lit(None).cast("double")).alias("whitened"),
        F.lit(float(share[i])).alias("explained")) for i in range(k)])
    return found.select("key", "deviation", F.inline(parts_of)).select(
        F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(float(error)).alias("identity_error"))
