"""Distributed ranking: positions of sort keys, order statistics, top-k per group.

Spark's ranking windows put a whole window partition into one task.  Grouped by
species (three values) that caps the parallelism at three.  The helpers here rank
the *distinct* keys instead and split the key table into sorted ranges when it is
large, so that no task ever holds more than one range, whatever the skew of the
groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.paths import materialize

# A side table up to this many rows is broadcast; above it a shuffle join is used.
BROADCAST_ROWS = 2_000_000
# Distinct keys per sorted range when the key table is split across tasks.
KEYS_PER_RANGE = 4_000_000


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
               small_rows: int | None = None, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a side table on `keys`, NULL matching NULL.

    The side is broadcast outright only when the caller knows its row count
    (`small_rows`) and it is within `max_broadcast_rows`.  Otherwise the choice is
    Spark's: a broadcast when the side's measured size (file statistics, or the
    shuffle output AQE sees at run time) is under the broadcast threshold, else a
    shuffle join whose skewed partitions AQE splits.
    """
    tmp = [f"__j{i}" for i in range(len(keys))]
    side = small.select(*[F.col(k).alias(t) for k, t in zip(keys, tmp)],
                        *[c for c in small.columns if c not in keys])
    if small_rows is not None and small_rows <= max_broadcast_rows:
        side = F.broadcast(side)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, tmp)])
    return big.join(side, cond, how).drop(*tmp)


def key_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                  keys_per_range: int | None = None) -> DataFrame:
    """`counted_key_positions` without the key count."""
    return counted_key_positions(df, order_cols, group_cols, keys_per_range)[0]


def counted_key_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                          keys_per_range: int | None = None) -> tuple[DataFrame, int]:
    """One row per distinct (group_cols, order_cols) with its place in ascending order.

    Columns added: `_rows` (input rows with that key), `_before` (rows of the same
    group strictly before the key; NULL sorts first and NaN after all numbers) and
    `_group_rows` (rows in the group).  Tied rows share one key, hence one `_before`.

    The key table is materialized (a checkpoint) and counted.  Up to `keys_per_range`
    keys it is ranked with windows directly.  A larger one is range partitioned on
    the full key, materialized again so that every branch sees the same ranges,
    numbered within each range and shifted by the rows of earlier ranges.  The result
    is materialized too, so the callers' joins read it rather than recompute it.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys_per_range = keys_per_range or KEYS_PER_RANGE
    keys = df.groupBy(*group_cols, *order_cols).agg(F.count(F.lit(1)).alias("_rows"))
    upto_here = Window.unboundedPreceding, Window.currentRow
    within = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(*upto_here)
    keys = materialize(keys)
    n_keys = keys.count()
    if n_keys <= keys_per_range:
        ranked = (keys.withColumn("_before", F.sum("_rows").over(within) - F.col("_rows"))
                  .withColumn("_group_rows", F.sum("_rows").over(Window.partitionBy(*group_cols))))
        return materialize(ranked), n_keys

    ranges = math.ceil(n_keys / keys_per_range)
    tagged = materialize(keys.repartitionByRange(ranges, *group_cols, *order_cols)
                         .withColumn("_range", F.spark_partition_id()))
    range_rows = tagged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_rows.select("_range", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset"))
    in_range = Window.partitionBy("_range").orderBy(*group_cols, *order_cols).rowsBetween(*upto_here)
    placed = (tagged.withColumn("_run", F.sum("_rows").over(in_range))
              .join(F.broadcast(offsets), "_range")
              .withColumn("_global_before", F.col("_offset") + F.col("_run") - F.col("_rows"))
              .drop("_run", "_offset", "_range"))
    if not group_cols:
        total = int(range_rows.agg(F.sum("_range_rows")).first()[0])
        return materialize(placed.withColumnRenamed("_global_before", "_before")
                           .withColumn("_group_rows", F.lit(total))), n_keys
    starts = placed.groupBy(*group_cols).agg(F.min("_global_before").alias("_start"),
                                             F.sum("_rows").alias("_group_rows"))
    return materialize(join_small(placed, starts, group_cols, how="inner")
                       .withColumn("_before", F.col("_global_before") - F.col("_start"))
                       .drop("_global_before", "_start")), n_keys


def order_statistics(df: DataFrame, value: str, group_cols: Sequence[str],
                     stats: Sequence[tuple[str, float, str]], drop_nan: bool = True) -> DataFrame:
    """Exact order statistics of `value` per group, over non-NULL values (NaN left out unless `drop_nan`
    is False, in which case NaN ranks above all numbers).

    `stats` holds (output name, fraction q, method): "lower" gives the value at
    1-based position ceil(q * n) (q = 0.5 is the lower median), "linear" interpolates
    between the values at 0-based positions floor(q(n-1)) and ceil(q(n-1)).
    Output: group_cols, `rows` (n) and one column per statistic.
    """
    clean = df.filter(F.col(value).isNotNull())
    if drop_nan:
        clean = clean.filter(~F.isnan(F.col(value)))
    pos = key_positions(clean, [value], group_cols)
    n = F.col("_group_rows")
    covers = lambda p: (F.col("_before") <= p) & (p < F.col("_before") + F.col("_rows"))
    aggs, finals = [], []
    for name, q, method in stats:
        if method == "lower":
            p = F.greatest(F.ceil(F.lit(q) * n) - 1, F.lit(0))
            aggs.append(F.min(F.when(covers(p), F.col(value))).alias(name))
            finals.append(F.col(name))
        elif method == "linear":
            exact = F.lit(q) * (n - 1)
            lo, hi = F.floor(exact), F.ceil(exact)
            aggs.append(F.min(F.when(covers(lo), F.col(value))).alias(f"{name}__lo"))
            aggs.append(F.min(F.when(covers(hi), F.col(value))).alias(f"{name}__hi"))
            aggs.append(F.first(exact - lo).alias(f"{name}__w"))
            finals.append((F.col(f"{name}__lo") + F.col(f"{name}__w") * (F.col(f"{name}__hi") - F.col(f"{name}__lo")))
                          .alias(name))
        else:
            raise ValueError(f"unknown method {method}")
    out = pos.groupBy(*group_cols).agg(F.first("_group_rows").alias("rows"), *aggs)
    return out.select(*group_cols, "rows", *finals)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_cols: Sequence[str], position: str = "position", salts: int = 64) -> DataFrame:
    """The first `k` rows of each group in `order`, numbered 1..k in `position`.

    Rows are first ranked within (group, salt) slices, where the salt is a hash of
    `salt_cols`; only the k best of each slice go on to the final per-group ranking,
    so a group holding most of the rows is still spread over `salts` tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    sliced = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    best = (df.withColumn("__salt", salt)
            .withColumn("__r", F.row_number().over(sliced))
            .filter(F.col("__r") <= k)
            .drop("__r", "__salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return best.withColumn(position, F.row_number().over(final)).filter(F.col(position) <= k)
