"""Feature transforms: z-scores, products, ratios, interactions, one-hot flags, ids and ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import flag, round_half_up, safe_divide
from strata.operators.ranking import counted_key_positions, join_small
from strata.sources.paths import materialize


def column_stat_exprs(cols: Sequence[str]) -> list:
    """Mean and sample standard deviation of each column, as aggregate expressions."""
    return [agg for c in cols for agg in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]


def stats_from_row(row, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def fit_column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Whole-table mean and sample standard deviation of each column, in one aggregate.

    The result is a handful of numbers (two per column), returned to the caller so
    that the scoring step can use them as literals.
    """
    return stats_from_row(df.agg(*column_stat_exprs(cols)).first(), cols)


def _z(c: str, mean: float | None, sd: float | None):
    if mean is None or sd is None or sd == 0.0:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, cols: Sequence[str], stats: Mapping[str, tuple] | None = None,
                suffix: str = "_standardized") -> DataFrame:
    """Add `<col><suffix>` = (x - mean) / stddev with whole-table statistics; unrounded.

    NULL when the standard deviation is 0 or NULL (fewer than two rows); NaN when the
    column holds a NaN, since its mean and deviation are then NaN.
    """
    stats = stats if stats is not None else fit_column_stats(df, cols)
    return df.withColumns({f"{c}{suffix}": _z(c, *stats[c]) for c in cols})


def standardize_within(df: DataFrame, by: Sequence[str], cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Z-scores using the mean and sample deviation of the row's own group."""
    stats = df.groupBy(*by).agg(*[a for c in cols for a in (F.avg(c).alias(f"__m_{c}"),
                                                          F.stddev_samp(c).alias(f"__s_{c}"))])
    joined = join_small(df, stats, list(by))
    return joined.withColumns(
        {f"{c}{suffix}": safe_divide(F.col(c) - F.col(f"__m_{c}"), F.col(f"__s_{c}")) for c in cols}
    ).drop(*[f"__{k}_{c}" for c in cols for k in ("m", "s")])


def add_products(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add `out = left * right` for each (out, left, right); unrounded."""
    return df.withColumns({out: F.col(a) * F.col(b) for out, a, b in pairs})


def add_ratios(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add `out = num / den` for each (out, num, den); NULL on a zero denominator; unrounded."""
    return df.withColumns({out: safe_divide(a, b) for out, a, b in pairs})


def add_interactions(df: DataFrame, pairs: Sequence[tuple[str, str, str]], scale: int = 3) -> DataFrame:
    """Add `out = round(left * right, scale)` for each (out, left, right)."""
    return df.withColumns({out: round_half_up(F.col(a) * F.col(b), scale) for out, a, b in pairs})


def add_total(df: DataFrame, cols: Sequence[str], out: str, scale: int = 3) -> DataFrame:
    """Add `out`, the unrounded sum of `cols` rounded once."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return df.withColumn(out, round_half_up(total, scale))


def one_hot(df: DataFrame, c: str, categories: Sequence[str], prefix: str = "is_") -> DataFrame:
    """Add an integer 0/1 flag per category; an unknown or NULL value gives all zeros."""
    return df.withColumns({f"{prefix}{v}": flag(F.col(c) == F.lit(v)).cast("int") for v in categories})


def add_record_id(df: DataFrame, order_by: Sequence[str], name: str = "record_id",
                  ranges: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps, ascending in `order_by` (NULL first, NaN last).

    The rows are range partitioned on the order key (sampled boundaries, so the
    ranges hold similar row counts when the key is unique), sorted within each range
    and tagged with their position in it, and materialized so that every later read
    sees the same ranges.  The ids are the position plus the rows of all earlier
    ranges, an offset table of one row per range.  One shuffle of the rows, no window
    over them and no join back.  With a unique key the numbering does not depend on
    how the input is partitioned; rows tied on the key get consecutive ids in any
    order.  `ranges` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    order_by = list(order_by)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(df.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by)
                         .withColumn("__pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__pos"), 33)
    sizes = tagged.groupBy(part.alias("__range")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__range"))
    local = F.col("__pos").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.select(*df.columns, (F.col("__offset") + local + 1).cast("bigint").alias(name))


def percentile_ranks(df: DataFrame, by: str, cols: Sequence[str], names: Sequence[str] | None = None,
                     scale: int = 3) -> DataFrame:
    """Add (rank - 1) / (n - 1) of each column ascending within `by`, rounded.

    Ties share the lowest rank, NaN ranks above all numbers and a one-row group gets
    0.0.  All columns are ranked together on one table of distinct (group, column,
    value) keys, which are far fewer than rows when values repeat, built in a single
    pass; each column's ranks are then joined back.
    """
    names = list(names) if names is not None else [f"{c}_percentile" for c in cols]
    long = df.select(F.col(by), F.explode(F.array(*[F.struct(F.lit(c).alias("__m"), F.col(c).alias("__v"))
                                                   for c in cols])).alias("__e")).select(by, "__e.__m", "__e.__v")
    pos, n_keys = counted_key_positions(long, ["__v"], [by, "__m"])
    pct = (F.when(F.col("_group_rows") > 1, F.col("_before") / (F.col("_group_rows") - 1))
           .otherwise(F.lit(0.0)))
    ranked = pos.select(by, "__m", "__v", round_half_up(pct, scale).alias("__pct"))
    out = df
    for c, name in zip(cols, names):
        side = ranked.filter(F.col("__m") == F.lit(c)).select(by, F.col("__v").alias(c), F.col("__pct").alias(name))
        out = join_small(out, side, [by, c], small_rows=n_keys)
    return out
