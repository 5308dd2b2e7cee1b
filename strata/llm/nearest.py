"""Exact top-k search by inner product, pruning whole blocks of vectors.

Queries and vectors are dealt onto a grid of cells, each a bounded share of both.  Within a
cell the vectors lie in blocks that know the largest and smallest value of every component,
which bounds any score within the block.  Each query visits its most promising blocks first
and stops where the bounds fall below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 256
CELL_VECTORS = 16_384
CELL_QUERIES = 2_048
# Candidates held in a cell before only the best k per query are kept.
HELD = 2_000_000


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; NULL for vectors that hold missing or non-finite values."""
    value = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * value(x)).cast("long")))


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of float64, filled up with zeros; sums of whole numbers are exact up to 2 ** 53."""
    out = np.zeros((len(lists), width))
    for row, values in enumerate(lists):
        values = values.values.to_numpy()
        out[row, :len(values)] = values
    return out


def widest(lists: pa.ChunkedArray) -> int:
    return max(map(len, lists.to_pylist()), default=0)


def best_of(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: highest score, then smallest id."""
    query, ids, score = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def search_cell(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number of the query, id and score of the best k vectors of the cell for each query."""
    # Vectors with the same largest components point the same way, which tightens their block's bounds.
    order = np.lexsort((ids, *np.argsort(vectors, axis=1)[:, -2:].T))
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK_VECTORS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    top = np.full((len(queries), k), -np.inf)
    found, held = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))], 0
    for visit in range(len(starts)):
        block = visits[:, visit]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= top[:, 0])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            asking = open_[block[open_] == b]
            part = slice(starts[b], starts[b] + BLOCK_VECTORS)
            scores = queries[asking] @ vectors[part].T
            scores[query_ids[asking][:, None] == ids[part][None, :]] = -np.inf
            merged = np.concatenate([top[asking], scores], axis=1)
            top[asking] = np.sort(np.partition(merged, -k, axis=1)[:, -k:], axis=1)
            row, column = np.nonzero((scores >= top[asking][:, :1]) & (scores > -np.inf))
            found.append((asking[row], ids[part][column], scores[row, column]))
            held += len(row)
            if held > HELD:
                found = [best_of(found, k)]
                held = len(found[0][0])
    return best_of(found, k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The `k` vectors with the highest inner product for every query, exactly.

    Components x count as floor(`scale` * x).  Both tables have the id and the vector column; a
    query does not find vectors with its own id.  Returns `query_id`, `rank` (from 1), the id
    column and `score`; equal scores are ranked by id.

    Vectors that are null or hold null or non-finite components take no part, nor do rows without
    id; missing components of a shorter vector count as zero; repeated rows count
    once; with fewer than `k` others, a query gets them all; empty tables give an empty result.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_column).cast("long").alias("id"), whole_components(F.col(vector_column), scale).alias("v"))
                .where("id is not null and v is not null").dropDuplicates(["id"]))

    vectors, queries = prepared(vectors), prepared(queries)
    rows, columns = (max(1, math.ceil(df.count() / size))
                     for df, size in ((vectors, CELL_VECTORS), (queries, CELL_QUERIES)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stock = vectors.select("id", "v", own(rows).alias("r"), every(columns).alias("c"))
    asked = queries.select("id", "v", every(rows).alias("r"), own(columns).alias("c"))

    def search(stock: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not stock.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        width = max(widest(stock["v"]), widest(asked["v"]))
        query_ids = asked["id"].to_numpy()
        query, ids, score = search_cell(stock["id"].to_numpy(), matrix(stock["v"], width), query_ids,
                                        matrix(asked["v"], width), k)
        return pa.table([query_ids[query], ids, score.astype(np.int64)], names=names)

    found = stock.groupBy("r", "c").cogroup(asked.groupBy("r", "c")).applyInArrow(
        search, "query_id bigint, id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
