"""Aggregations: column statistics, group summaries, correlation and covariance, sketches, histograms."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import round_half_up, safe_divide


def _rows_of(structs: Sequence[Column]) -> Column:
    """Turn several structs of one aggregate row into rows (a long table)."""
    return F.explode(F.array(*structs)).alias("__r")


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: rows, mean and sample standard deviation over the whole table; unrounded."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"__m_{c}"), F.stddev_samp(c).alias(f"__s_{c}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("rows"),
                        F.col(f"__m_{c}").alias("mean"), F.col(f"__s_{c}").alias("stddev")) for c in cols]
    return one.select(_rows_of(structs)).select("__r.*")


def group_summary(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  extra_means: Sequence[str] = (), scale: int = 3, count_name: str = "record_count") -> DataFrame:
    """Per group: row count, and avg/std/min/max of each measure, plus means of extra columns.

    One aggregate (partial on each map task, final after the shuffle); every statistic
    is rounded half away from zero.  Means skip NULLs; the standard deviation is the
    sample form and is NULL for a one-row group.  NaN counts as greater than every number: it
    makes mean, deviation and maximum NaN, and the minimum only where all values are NaN.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for m in measures:
        aggs += [round_half_up(F.avg(m), scale).alias(f"avg_{m}"),
                 round_half_up(F.stddev_samp(m), scale).alias(f"std_{m}"),
                 round_half_up(F.min(m), scale).alias(f"min_{m}"),
                 round_half_up(F.max(m), scale).alias(f"max_{m}")]
    aggs += [round_half_up(F.avg(c), scale).alias(f"avg_{c}") for c in extra_means]
    return df.groupBy(*keys).agg(*aggs)


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str], scale: int = 3) -> DataFrame:
    """Per group, the rounded mean of each column (a mean of per-row values, NULLs skipped)."""
    return df.groupBy(*keys).agg(*[round_half_up(F.avg(c), scale).alias(f"avg_{c}") for c in cols])


def _pearson(a: str, b: str) -> tuple[Column, Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    r = safe_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # Keep rounding noise inside [-1, 1]; NaN passes through.
    bounded = F.when(F.isnan(r), r).when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return F.count_if(both), bounded


def correlations(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson r for each unordered pair of columns, over rows where both are present.

    One row per (group, column_a, column_b) with `pairs` and `correlation`; NULL for
    fewer than two pairs or a constant column, NaN when a value is NaN.  All pairs
    come from one aggregate.
    """
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        n, r = _pearson(a, b)
        aggs += [n.alias(f"__n{i}"), r.alias(f"__r{i}")]
    one = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(f"__n{i}").alias("pairs"), F.col(f"__r{i}").alias("correlation"))
               for i, (a, b) in enumerate(pairs)]
    return one.select(*by, _rows_of(structs)).select(*by, "__r.*")


def covariance(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance for every ordered pair of columns (diagonal included), from one aggregate."""
    uniq = list(combinations(range(len(cols)), 2)) + [(i, i) for i in range(len(cols))]
    one = df.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"__c{i}_{j}") for i, j in uniq])
    structs = []
    for i, j in product(range(len(cols)), repeat=2):
        lo, hi = min(i, j), max(i, j)
        structs.append(F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"),
                                F.col(f"__c{lo}_{hi}").alias("covariance")))
    return one.select(_rows_of(structs)).select("__r.*")


def long_measures(df: DataFrame, keep: Sequence[str], cols: Sequence[str], name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """Unpivot the measure columns into (name, value) rows, keeping the `keep` columns."""
    return df.unpivot(list(keep), list(cols), name, value)


def approx_quantiles(df: DataFrame, by: Sequence[str], cols: Sequence[str], qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group and column, NaN and NULL left out.

    `percentile_approx` keeps a mergeable sketch per group, combined map-side, so a hot
    group costs one sketch per task; the rank error is at most 1 / accuracy.
    """
    long = long_measures(df, by, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = long.groupBy(*by, "column_name").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("__v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select(*by, "column_name", F.arrays_zip(qarr.alias("q"), F.col("__v").alias("value")).alias("__z"))
            .select(*by, "column_name", F.explode("__z").alias("__e"))
            .select(*by, "column_name", F.col("__e.q").alias("q"), F.col("__e.value").alias("value")))


def approx_medians(df: DataFrame, by: Sequence[str], cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median per group and column (NaN and NULL left out)."""
    long = long_measures(df, by, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_value"))


def histograms(df: DataFrame, by: Sequence[str], cols: Sequence[str], width: float) -> DataFrame:
    """Fixed-width bin counts per group and column; bin_start = floor(x / width) * width, NaN left out."""
    long = long_measures(df, by, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    binned = long.withColumn("bin_start", F.floor(F.col("value") / F.lit(width)) * F.lit(width))
    return binned.groupBy(*by, "column_name", "bin_start").agg(F.count(F.lit(1)).alias("count"))


def approx_distinct(df: DataFrame, by: Column, value: str, log_entries: int = 14) -> DataFrame:
    """Rows and distinct `value` per group, from one theta sketch a group, merged on the map side.

    A sketch keeps up to 2 ** `log_entries` hashes: counts up to there are exact, larger ones have a
    standard error of about 2 ** (-`log_entries` / 2), below 1 % by default.
    """
    out = df.groupBy(by.alias("__g")).agg(F.count(F.lit(1)).alias("rows"),
                                          F.theta_sketch_agg(value, log_entries).alias("__sketch"))
    return out.select("__g", "rows", F.theta_sketch_estimate("__sketch").alias("distinct_readings"))
