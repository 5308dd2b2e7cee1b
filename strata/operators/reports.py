"""Operational reports over readings: reconciliation, orphans, arrival delay, freshness, trends, outliers, drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import MICROS_PER_SECOND, round_half_up, safe_divide, seconds_between, site_key, utc_date, utc_month
from strata.operators.ranking import join_small, order_statistics
from strata.operators.stats import long_measures
from strata.sources.paths import materialize


def batch_reconciliation(readings: DataFrame, batches: DataFrame, batch: str = "batch_id",
                         row_id: str = "reading_id", declared: str = "declared_rows") -> DataFrame:
    """Declared rows per batch against delivered rows and distinct ids.

    Delivered rows and distinct ids come from two stacked aggregates (by batch and id,
    then by batch), both combined map-side.  Status: missing_declaration, match,
    mismatch, or unknown_batch for batches seen only in the readings.
    """
    per_id = readings.groupBy(batch, row_id).agg(F.count(F.lit(1)).alias("__n"))
    delivered = per_id.groupBy(batch).agg(F.sum("__n").alias("delivered_rows"),
                                          F.count(F.lit(1)).alias("distinct_readings"))
    declared_side = batches.select(F.col(batch).alias("__b"), F.col(declared).alias("declared_rows"),
                                   F.lit(True).alias("__known"))
    joined = declared_side.join(delivered, F.col("__b") == F.col(batch), "full_outer")
    status = (F.when(F.col("__known").isNull(), F.lit("unknown_batch"))
              .when(F.col("declared_rows").isNull(), F.lit("missing_declaration"))
              .when(F.col("declared_rows") == F.coalesce(F.col("distinct_readings"), F.lit(0)), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select(F.coalesce(F.col("__b"), F.col(batch)).alias(batch),
                         F.col("declared_rows").cast("bigint"),
                         F.coalesce("delivered_rows", F.lit(0)).cast("bigint").alias("delivered_rows"),
                         F.coalesce("distinct_readings", F.lit(0)).cast("bigint").alias("distinct_readings"),
                         status.alias("status"))


def orphan_count(df: DataFrame, key: Column, targets: DataFrame, target_key: str, name: str) -> DataFrame:
    """(check_name, checked, orphans): rows of `df` whose key matches no `targets` key (repeats counted)."""
    keyed = df.select(key.alias("__k"))
    known = targets.select(F.col(target_key).alias("__k")).distinct().withColumn("__hit", F.lit(True))
    flagged = join_small(keyed, known, ["__k"])
    return flagged.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).cast("bigint").alias("checked"),
                       F.count_if(F.col("__hit").isNull()).cast("bigint").alias("orphans"))


def late_arrivals(readings: DataFrame, late_after_s: int = 86_400) -> DataFrame:
    """Arrival delay per clean site code over rows measured no later than they arrived.

    readings, late_readings (delay above `late_after_s`), max_delay_s and the lower
    median of the delays (an actual delay), computed exactly by distributed ranking.
    """
    valid = readings.filter(F.col("measured_at").isNotNull() & (F.col("measured_at") <= F.col("ingested_at")))
    delays = valid.select(site_key("site_code").alias("site_code"),
                          seconds_between("ingested_at", "measured_at").alias("delay_s"),
                          ((F.unix_micros("ingested_at") - F.unix_micros("measured_at"))
                           > F.lit(late_after_s * MICROS_PER_SECOND)).alias("__late"))
    counts = delays.groupBy("site_code").agg(F.count(F.lit(1)).alias("readings"),
                                             F.count_if("__late").alias("late_readings"),
                                             F.max("delay_s").alias("max_delay_s"))
    median = order_statistics(delays, "delay_s", ["site_code"], [("median_delay_s", 0.5, "lower")])
    return join_small(counts, median.drop("rows"), ["site_code"]).select(
        "site_code", F.col("readings").cast("bigint"), F.col("late_readings").cast("bigint"),
        F.col("max_delay_s").cast("bigint"), F.col("median_delay_s").cast("bigint"))


def site_freshness(readings: DataFrame, sites: DataFrame, as_of: datetime, quiet_after: timedelta = timedelta(days=7)
                   ) -> DataFrame:
    """Last arrival per active site up to `as_of`, and whether the site has gone quiet."""
    last = (readings.filter(F.col("ingested_at") <= F.lit(as_of))
            .groupBy(site_key("site_code").alias("site_code"))
            .agg(F.max("ingested_at").alias("last_ingested_at")))
    active = sites.filter(F.col("active")).select("site_code")
    joined = join_small(active, last, ["site_code"])
    stale = F.col("last_ingested_at").isNull() | (F.col("last_ingested_at") < F.lit(as_of - quiet_after))
    return joined.select("site_code", "last_ingested_at", stale.alias("stale"))


def site_species_summary(silver: DataFrame, sites: DataFrame, measures: Sequence[str], species: str = "species"
                         ) -> DataFrame:
    """Per (clean site code, species): rows and rounded mean measures, with the site's name and habitat.

    Aggregated first, then joined: the join sees one row per group, not one per reading.
    """
    agg = silver.groupBy(site_key("site_code").alias("site_code"), F.col(species)).agg(
        F.count(F.lit(1)).alias("record_count"), *[round_half_up(F.avg(m)).alias(f"avg_{m}") for m in measures])
    attrs = sites.select("site_code", "site_name", "habitat")
    return join_small(agg, attrs, ["site_code"]).select(
        "site_code", species, "site_name", "habitat", F.col("record_count").cast("bigint"),
        *[f"avg_{m}" for m in measures])


def daily_trend(silver: DataFrame, species: str = "species") -> DataFrame:
    """Per (UTC measurement date, species): rows and unrounded mean petal and sepal length."""
    dated = silver.filter(F.col("measured_at").isNotNull()).withColumn("measured_date", utc_date("measured_at"))
    return dated.groupBy("measured_date", species).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg("petal_length_cm").alias("avg_petal_length_cm"),
        F.avg("sepal_length_cm").alias("avg_sepal_length_cm"))


def rolling_means(silver: DataFrame, value: str = "petal_length_cm", days: int = 7, species: str = "species"
                  ) -> DataFrame:
    """Trailing `days`-day mean of `value` per species, weighted by rows, for each (date, species) with rows.

    Rows are first summed per day, so the window runs over one row per (day, species).
    """
    dated = silver.filter(F.col("measured_at").isNotNull()).withColumn("measured_date", utc_date("measured_at"))
    daily = dated.groupBy("measured_date", species).agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s"))
    w = (Window.partitionBy(species).orderBy(F.unix_date("measured_date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("measured_date", species, F.sum("__n").over(w).cast("bigint").alias("rolling_rows"),
                        (F.sum("__s").over(w) / F.sum("__n").over(w)).alias(f"rolling_avg_{value}"))


def zscore_outliers(silver: DataFrame, measures: Sequence[str], z_names: Sequence[str], limit: float = 3.0,
                    species: str = "species") -> DataFrame:
    """Rows whose |z| exceeds `limit` on any measure (NULL and NaN never qualify)."""
    absz = {m: F.when(F.col(z).isNotNull() & ~F.isnan(z), F.abs(F.col(z))) for m, z in zip(measures, z_names)}
    hits = [(absz[m] > limit, m) for m in measures]
    any_hit = F.lit(False)
    for cond, _ in hits:
        any_hit = any_hit | F.coalesce(cond, F.lit(False))
    return silver.filter(any_hit).select(
        "reading_id", site_key("site_code").alias("site_code"), species,
        F.greatest(*absz.values()).alias("max_abs_z"),
        F.concat_ws(",", *[F.when(cond, F.lit(m)) for cond, m in hits]).alias("outlier_columns"))


def unit_slips(readings: DataFrame, silver: DataFrame, measures: Sequence[str], low: float = 5.0,
               high: float = 20.0, species: str = "species") -> DataFrame:
    """Raw values between `low` and `high` times the lower median of their species' silver values.

    The medians come from exact distributed ranking of the silver values; the table
    of medians has one row per (species, measure) and is joined to the raw rows.
    """
    silver_long = long_measures(silver, [species], measures)
    medians = order_statistics(silver_long, "value", [species, "column_name"], [("__median", 0.5, "lower")],
                               drop_nan=False)
    raw_long = long_measures(readings.filter(F.col(species).isNotNull()), ["reading_id", species], measures)
    joined = join_small(raw_long, medians.drop("rows"), [species, "column_name"], how="inner")
    ratio = safe_divide(F.col("value"), F.col("__median"))
    return (joined.withColumn("ratio", ratio)
            .filter((F.col("ratio") >= low) & (F.col("ratio") <= high) & ~F.isnan("ratio"))
            .select("reading_id", species, "column_name", "value", "ratio"))


def iqr_outliers(silver: DataFrame, measures: Sequence[str], k: float = 1.5, species: str = "species"
                 ) -> DataFrame:
    """(row, measure) pairs outside [q1 - k*IQR, q3 + k*IQR] of their species (linear-interpolated quartiles)."""
    long = long_measures(silver, ["reading_id", species], measures).filter(~F.isnan("value"))
    quart = order_statistics(long, "value", [species, "column_name"], [("q1", 0.25, "linear"), ("q3", 0.75, "linear")])
    fences = quart.select(species, "column_name",
                          (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("fence_low"),
                          (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("fence_high"))
    joined = join_small(long, fences, [species, "column_name"], how="inner")
    return (joined.filter((F.col("value") < F.col("fence_low")) | (F.col("value") > F.col("fence_high")))
            .select("reading_id", species, "column_name", "value", "fence_low", "fence_high"))


def monthly_psi(silver: DataFrame, measures: Sequence[str], width: float = 0.5, floor_share: float = 0.0001
                ) -> DataFrame:
    """Population stability index of each measure per UTC month against the whole table, on fixed bins.

    psi = sum over bins of (p - q) * ln(p / q), shares floored at `floor_share`.  Bins a
    month lacks contribute the term with p at the floor; that part is the whole-table
    sum of those terms minus the month's own bins, so no month-by-bin product is built.
    """
    rows = silver.filter(F.col("measured_at").isNotNull()).withColumn("month", utc_month("measured_at"))
    long = long_measures(rows, ["month"], measures).filter(~F.isnan("value"))
    binned = long.withColumn("__bin", F.floor(F.col("value") / F.lit(width)))
    cell = materialize(binned.groupBy("month", "column_name", "__bin").agg(F.count(F.lit(1)).alias("__c")))
    month_rows = cell.groupBy("month", "column_name").agg(F.sum("__c").alias("rows"))
    whole_bin = cell.groupBy("column_name", "__bin").agg(F.sum("__c").alias("__cq"))
    whole_rows = whole_bin.groupBy("column_name").agg(F.sum("__cq").alias("__nq"))
    fl = F.lit(floor_share)
    q = join_small(whole_bin, whole_rows, ["column_name"]).withColumn(
        "__q", F.greatest(F.col("__cq") / F.col("__nq"), fl))
    absent_term = (fl - F.col("__q")) * F.log(fl / F.col("__q"))
    q = q.withColumn("__t0", absent_term)
    base = q.groupBy("column_name").agg(F.sum("__t0").alias("__base"))
    cells = join_small(join_small(cell, month_rows, ["month", "column_name"]),
                       q.select("column_name", "__bin", "__q", "__t0"), ["column_name", "__bin"])
    p = F.greatest(F.col("__c") / F.col("rows"), fl)
    per_month = (cells.withColumn("__d", (p - F.col("__q")) * F.log(p / F.col("__q")) - F.col("__t0"))
                 .groupBy("month", "column_name").agg(F.first("rows").alias("rows"), F.sum("__d").alias("__d")))
    return join_small(per_month, base, ["column_name"]).select(
        "month", "column_name", F.col("rows").cast("bigint"), (F.col("__d") + F.col("__base")).alias("psi"))


def reporting_gaps(readings: DataFrame, sites: DataFrame, start: datetime, end: datetime,
                   time_col: str = "ingested_at") -> DataFrame:
    """Per active site, the whole UTC hours of [start, end) with and without any arriving reading.

    Readings are first reduced to distinct (site, hour) pairs, so the window that finds
    the silences runs over at most one row per hour of the period for each site,
    however many readings a busy site sends.  Output: site_code, hours_with_readings,
    silent_hours, longest_silence_hours (counting the stretches before the first and
    after the last reporting hour) and last_reporting_hour.
    """
    micros_per_hour = 3_600 * MICROS_PER_SECOND
    start_us = int(start.timestamp()) * MICROS_PER_SECOND
    total = int((end - start).total_seconds() // 3_600)
    t = F.unix_micros(time_col)
    hour = F.floor((t - F.lit(start_us)) / F.lit(micros_per_hour)).cast("bigint")
    hours = (readings.filter((t >= F.lit(start_us)) & (t < F.lit(start_us + total * micros_per_hour)))
             .select(site_key("site_code").alias("site_code"), hour.alias("hour")).distinct())
    w = Window.partitionBy("site_code").orderBy("hour")
    gaps = hours.withColumn("gap", F.col("hour") - F.coalesce(F.lag("hour").over(w), F.lit(-1)) - 1)
    per_site = gaps.groupBy("site_code").agg(F.count(F.lit(1)).alias("hours_with_readings"),
                                             F.max("gap").alias("__inner"), F.max("hour").alias("__last"))
    active = sites.filter(F.col("active")).select("site_code")
    joined = join_small(active, per_site, ["site_code"])
    with_hours = F.coalesce(F.col("hours_with_readings"), F.lit(0)).cast("bigint")
    tail = F.lit(total) - F.col("__last") - 1
    longest = F.coalesce(F.greatest(F.col("__inner"), tail), F.lit(total)).cast("bigint")
    last_hour = F.timestamp_micros(F.lit(start_us) + F.col("__last") * F.lit(micros_per_hour))
    return joined.select("site_code", with_hours.alias("hours_with_readings"),
                         (F.lit(total) - with_hours).alias("silent_hours"), longest.alias("longest_silence_hours"),
                         last_hour.alias("last_reporting_hour"))
