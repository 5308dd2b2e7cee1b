"""Embeddings turned into uncorrelated components of equal variance, from exact whole-number statistics.

Components of vectors count as whole numbers.  Each task writes the vectors' bits as planes, one per
dimension and power of two, with 64 vectors to a machine word: the products of two dimensions,
summed over all vectors, are then counts of the bits that two planes share.  The sums are exact
whatever the order, and are centred as whole numbers before the one decomposition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.nearest import whole_components

# Vectors whose planes are compared at once.
PLANE_VECTORS = 8_192
WHOLE = pa.decimal128(38, 0)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit b of column d of all rows, packed into words, as row d * bits + b; the values are not negative."""
    rows = -(-len(values) // 64) * 64
    planes = np.zeros((values.shape[1], bits, rows), dtype=np.uint8)
    for bit in range(bits):
        planes[:, bit, :len(values)] = (values.T >> bit) & 1
    return np.packbits(planes, axis=2).view(np.uint64).reshape(values.shape[1] * bits, -1)


def cross_products(values: np.ndarray, bits: int) -> np.ndarray:
    """Sum over the rows of the products of every two columns, exactly; the lower half is left at zero."""
    planes, width = bit_planes(values, bits), values.shape[1]
    # Sums over so few vectors fit 64 bits up to this size; beyond it they are Python numbers.
    kind = np.int64 if 2 * bits + PLANE_VECTORS.bit_length() < 62 else object
    powers = np.array([1 << bit for bit in range(bits)], dtype=kind)
    out = np.zeros((width, width), dtype=kind)
    for column in range(width):
        others = planes[column * bits:]
        for bit in range(bits):
            shared = np.bitwise_count(others & planes[column * bits + bit]).sum(axis=1, dtype=np.int64)
            out[column, column:] += (shared.reshape(-1, bits).astype(kind) @ powers) * powers[bit]
    return out


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def scatter(vectors: DataFrame, width: int, low: int, high: int) -> list[list[int]]:
    """Exact sums of products of the values less `low`, with a leading column of ones: so the first
    row holds the number of vectors and the sums."""
    bits = max(1, (high - low).bit_length())

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            values = np.insert(vectors_of(batch["x"], width) - low, 0, 1, axis=1)
            for start in range(0, len(values), PLANE_VECTORS):
                total += cross_products(values[start:start + PLANE_VECTORS], bits)
        i, j = np.triu_indices(width + 1)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                               pa.array(map(Decimal, total[i, j]), WHOLE)], ["i", "j", "total"])

    out = [[0] * (width + 1) for _ in range(width + 1)]
    for i, j, total in (vectors.mapInArrow(sums, "i int, j int, total decimal(38, 0)").groupBy("i", "j")
                        .agg(F.sum("total")).collect()):
        out[i][j] = out[j][i] = int(total)
    return out


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Every vector's place along the `components` directions of largest variance, in units of the deviation.

    Values c count as x = floor(`scale` * c).  Mean and covariance are over the distinct vectors, n in
    number, so copies carry no weight.  Returns, per vector and component (numbered from 1 by
    falling variance): the id column, `component`, `n`, `deviation` (squared distance of n * x from
    the sum of all vectors, an exact decimal), `whitened`, `explained` (the component's share of the
    variance) and `identity_error` (how far the covariance of `whitened` is from the identity).

    Vectors that are null or hold null or non-finite values are left out; missing values of a
    shorter vector count as zero; repeated rows and ids each get their result.  Along a component
    without variance, as with a single distinct vector, `whitened` is null.  Without vectors the
    result is empty.
    """
    points = vectors.select(F.col(id_column).alias("id"), whole_components(F.col(vector_column), scale).alias("x")).where(
        "x is not null")
    width, low, high = points.agg(F.max(F.size("x")), F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    width, low, high = width or 0, min(low or 0, 0), max(high or 0, 0)
    points = points.withColumn("x", F.when(F.size("x") == width, F.col("x")).otherwise(
        F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))))
    sums = scatter(points.select("x").distinct(), width, low, high)
    n, shifted = sums[0][0], sums[0][1:]
    total = [s + n * low for s in shifted]
    covariance = np.array([[(n * sums[i + 1][j + 1] - shifted[i] * shifted[j]) / (n * n) for j in range(width)]
                           for i in range(width)] if n else []).reshape(width, width)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    spread = values > np.finfo(float).eps * width * max(values, default=0)
    axes = directions[:, spread] / np.sqrt(values[spread])
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(axes.shape[1])).max(initial=0))
    explained = (values / (np.trace(covariance) or 1)).tolist()

    largest = max(-low, high) * max([1, *map(abs, total)]) * max(width, 1)
    kind = np.int64 if max(largest, max(-low, high) ** 2 * width) < 2 ** 62 else object
    mean = np.array([t / n for t in total]) if n else np.zeros(width)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sum_of, square = np.array(total, dtype=kind), sum(t * t for t in total)
        for batch in batches:
            x = vectors_of(batch["x"], width) if width else np.zeros((len(batch), 0), dtype=np.int64)
            exact = x.astype(kind)
            squares, products = ((exact * exact).sum(axis=1).astype(object), (exact @ sum_of).astype(object))
            deviation = n * n * squares - 2 * n * products + square
            places = np.full((len(x), len(values)), np.nan)
            places[:, spread] = (x - mean) @ axes
            yield pa.record_batch([batch["id"], pa.array(map(Decimal, deviation), WHOLE),
                                   pa.array(list(places), pa.list_(pa.float64()))], ["id", "deviation", "places"])

    kept = f"id {points.schema['id'].dataType.simpleString()}, deviation decimal(38, 0), places array<double>"
    return points.mapInArrow(place, kept).select(
        "id", "deviation", F.posexplode("places").alias("number", "whitened")).select(
        F.col("id").alias(id_column), (F.col("number") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("number")).alias("explained"),
        F.lit(error).alias("identity_error"))
