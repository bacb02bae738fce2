"""Whitens embedding vectors: rotated to the directions of most variance, with a variance of one in each.

Equal vectors are brought together first, so each distinct one is fitted and whitened once,
however many rows have it, and the result is joined back to the rows. The fit is a
covariance matrix: tasks centre their distinct vectors, multiply them with their weights,
and Spark adds the tasks' matrices up. Only sums and that matrix, whose sizes follow the
number of dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.llm.arrays import list_column
from tesoro.session import checkpointed

#: A vector that more than one row in HOT has goes to all tasks; fewer than HOT vectors can be that frequent.
HOT = 1000
KEYS = ["key", "key2"]


def grid_vector(vector: Column, scale: int) -> Column:
    """The entries as whole numbers of ``1 / scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def is_finite(vector: Column) -> Column:
    """False for null, and for vectors with an entry that is null, infinite or not a number."""
    limit = float("inf")
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < limit), F.lit(False))), F.lit(False))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """A list column as the rows of a matrix, shorter lists filled up with zeros."""
    sizes = np.asarray(column.value_lengths())
    values = np.asarray(column.flatten())
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), dtype=values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def covariance(vectors: DataFrame, total: int, sums: list[int]) -> np.ndarray:
    """Covariance of ``x``, weighted by ``weight``, with the divisor ``total``; centred before it is multiplied."""
    width = len(sums)
    mean = np.array([s / total for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((width, width))
        for batch in batches:
            centred = matrix_of(batch.column("x"), width) - mean
            out += (centred * np.asarray(batch.column("weight"))[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(out.ravel())], ["cell", "value"])

    cells = vectors.select("x", "weight").mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros(width * width)
    for cell, value in cells:
        out[cell] = value
    return out.reshape(width, width) / total


def whitened_vectors(vectors: DataFrame, total: int, sums: list[int], directions: np.ndarray) -> DataFrame:
    """The keys and ``copies`` of each distinct vector with its ``deviation`` and its coordinates, ``whitened``."""
    width, components = directions.shape
    mean = np.array([s / total for s in sums])

    def deviations(x: np.ndarray) -> pa.Array:
        most = total * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
        if width * most * most < 2**63:
            return pa.array(((total * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1))
        exact = ((total * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
        return pa.array([v if v < 2**63 else None for v in exact], pa.int64())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column("x"), width)
            own = [batch.column(name) for name in (*KEYS, "copies", "weight")]
            values = list_column(((x - mean) @ directions).ravel(), np.full(len(x), components))
            yield pa.RecordBatch.from_arrays([*own, deviations(x), values], [*KEYS, "copies", "weight", "deviation", "whitened"])

    return vectors.mapInArrow(whiten, "key bigint, key2 bigint, copies bigint, weight bigint, deviation bigint, whitened array<double>")


def identity_gap(whitened: DataFrame, total: int, live: int) -> float:
    """The largest entry of the covariance of the first ``live`` coordinates less the identity matrix."""
    pairs = [(i, j) for i in range(live) for j in range(i + 1)]
    if not pairs:
        return 0.0
    # the coordinates are centred, as the vectors were before they were turned
    found = whitened.agg(*(F.sum(F.col("weight") * F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(value / total - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256,
           weigh_copies: bool = False) -> DataFrame:
    """One row for each usable vector and each of its first ``components`` coordinates.

    Entries are rounded down to multiples of ``1 / scale``. Each distinct vector then counts once
    in the fit, or as often as it occurs with ``weigh_copies``. Returns ``id_col``, ``component``
    (from 1, by falling variance), ``n`` (vectors in the fit), ``deviation`` (the squared distance
    from the mean in grid units, times ``n`` squared; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity).

    Null vectors and those with an entry that is null or not finite are left out, shorter ones are
    filled up with zeros, repeated rows stay, other columns are dropped, and an empty table gives
    no rows. Along a component without variance ``whitened`` is null.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    x = grid_vector(F.col("vector"), scale)
    usable = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(is_finite(F.col("vector"))).select("id", x.alias("x"))
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("bigint")
    keys = (F.xxhash64("x").alias("key"), F.xxhash64(F.lit(scale), "x").alias("key2"))
    vectors = checkpointed(usable.groupBy("x").agg(F.count("*").alias("copies")).select("x", "copies", weight.alias("weight"), *keys))
    # a leading entry of one adds up to the size of the fit
    counted = vectors.select("copies", "weight", F.posexplode(F.concat(F.array(F.lit(1).cast("bigint")), "x")).alias("place", "value"))
    amount = F.col("value").cast("decimal(38,0)") * F.col("weight").cast("decimal(19,0)")
    found = {r.place: (int(r.total), r.copies) for r in counted.groupBy("place").agg(F.sum(amount).alias("total"), F.sum("copies").alias("copies")).collect()}
    schema = f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if len(found) < 2:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    (total, n_rows), sums = found[0], [found[k][0] for k in range(1, len(found))]

    matrix = covariance(vectors, total, sums)
    variances, directions = np.linalg.eigh(matrix)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    live = int((variances > variances[0] * 1e-12).sum())
    scales = np.ones(len(variances))
    scales[:live] = 1 / np.sqrt(variances[:live])
    whitened = checkpointed(whitened_vectors(vectors, total, sums, directions * scales))
    error = identity_gap(whitened, total, live)

    keyed = usable.select("id", *keys)
    hot = F.broadcast(whitened.filter(F.col("copies") * HOT > n_rows))
    found_hot = keyed.join(hot, KEYS)
    found_rest = keyed.join(hot.select(*KEYS), KEYS, "left_anti").join(whitened, KEYS)
    each = found_hot.union(found_rest).select("id", "deviation", F.posexplode("whitened").alias("place", "value"))
    shares = F.array(*(F.lit(float(v)) for v in variances / (np.trace(matrix) or 1.0)))
    return each.select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(total).cast("bigint").alias("n"), "deviation",
        F.when(F.col("place") < live, F.col("value")).alias("whitened"), shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"))
