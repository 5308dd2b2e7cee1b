"""Named jobs over a folder of source tables.

Each job takes a session and the folder holding the Parquet source tables
(`flower_readings.parquet`, `sites.parquet`, ...) and returns a DataFrame.  Jobs over
clean readings derive them from the raw readings on the fly.  One pass over them is
lazy; where a job needs several (statistics or ranks before the result) it stores the
columns it uses under `spark.checkpoint.dir` when called.  `refresh.py` holds the jobs
that write catalog tables.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import decode, is_finite, site_key
from strata.operators import discriminant, models, quality, reports, stats, versions
from strata.operators.clean import Order, conform, decode_labels_from_table, deduplicate, drop_incomplete
from strata.operators.features import (add_interactions, add_record_id, add_total, fit_column_stats, one_hot,
                                       percentile_ranks, standardize, standardize_within)
from strata.operators.ranking import top_k_per_group
from strata.plans.layers import bronze, clean, gold_summary, silver, silver_schema
from strata.sources import csv_files
from strata.sources.paths import materialize, read_source
from strata.spec import DEFAULT_RUN_AT, DEFAULT_SPEC as SPEC, MEASURES

log = logging.getLogger(__name__)

KNOWN_CODES = [c for c, _ in SPEC.mapping]
# The time at which freshness is judged by default: the end of the measuring period.
FRESHNESS_AS_OF = datetime(2026, 12, 31, tzinfo=timezone.utc)
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


# ---------------------------------------------------------------- inputs

def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings table of the folder."""
    return read_source(spark, folder, "flower_readings")


def decoded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with the species decoded from the code (the typed label is not used)."""
    return readings(spark, folder).withColumn(SPEC.label, decode(SPEC.code, SPEC.mapping))


def bronze_rows(spark: SparkSession, folder: str, at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Bronze rows of the raw readings, stamped with run time `at`."""
    return bronze(readings(spark, folder), at)


def silver_rows(spark: SparkSession, folder: str, at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The whole silver table derived from the raw readings (bronze, then cleaning)."""
    return silver(bronze_rows(spark, folder, at), at)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows without z-scores and lineage; lazy, so that a job computes only what it reads."""
    return clean(decoded_readings(spark, folder).select("reading_id", "site_code", *SPEC.dedup_key, SPEC.code,
                                                        "measured_at"))


def stored_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Ids, species and measures of the silver rows, stored once for jobs that read them more than once."""
    return materialize(clean_rows(spark, folder).select("reading_id", "site_code", *SPEC.dedup_key, SPEC.code))


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """`stored_measures` with their whole-table z-scores."""
    return standardize(stored_measures(spark, folder), SPEC.measures, suffix=SPEC.z_suffix)


def species_summary(spark: SparkSession, folder: str, at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The gold species summary computed from the raw readings, without writing any table."""
    return gold_summary(clean_rows(spark, folder), at)


# ---------------------------------------------------------------- cleaning steps

def decode_species_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Species name from the code, with the mapping read from the species code table."""
    codes = read_source(spark, folder, "species_codes")
    out = decode_labels_from_table(readings(spark, folder), SPEC.code, codes, "code", "species", SPEC.label)
    return out.select("reading_id", SPEC.code, SPEC.label)


def deduplicate_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (measures, species); the smallest id, then earliest arrival, survives."""
    survivor = (Order("reading_id"), Order("ingested_at"))
    rows = decoded_readings(spark, folder).select("reading_id", *SPEC.dedup_key, "ingested_at")
    out = deduplicate(rows, SPEC.dedup_key, survivor)
    return out.select("reading_id", *SPEC.measures, SPEC.label)


def drop_incomplete_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose four measures and decoded species are all present (NaN counts as present)."""
    out = drop_incomplete(decoded_readings(spark, folder), SPEC.dedup_key)
    return out.select("reading_id", *SPEC.measures, SPEC.label)


def conform_silver_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The silver build conformed to the silver column contract: names, order and types."""
    return conform(silver_rows(spark, folder), silver_schema(SPEC))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per critical bronze column before cleaning, plus the total row count."""
    return quality.null_profile(bronze_rows(spark, folder), SPEC.dedup_key)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each refresh stage: loaded, deduplicated, NULL-filtered, read by gold, written as features.

    The gold step reads every silver row and writes one feature row for each.
    """
    return quality.stage_counts(decoded_readings(spark, folder), SPEC.dedup_key, [
        ("bronze_loaded", "loaded"), ("after_dedup", "deduplicated"), ("after_null_filter", "complete"),
        ("gold_input", "complete"), ("features_written", "complete")])


def silver_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows the silver refresh drops, per (measures, species) key: duplicates beyond the survivor,
    or every row of a key with a missing part, with the surviving reading id."""
    b = bronze_rows(spark, folder)
    order = F.struct(F.col("reading_id"), F.col("measured_at").isNull(), F.col("measured_at"), F.col("site_code"))
    survivor = F.struct(order.alias("__o"), F.col("reading_id").alias("reading_id"))
    return quality.cleaning_losses(b, SPEC.dedup_key, survivor, "reading_id")


def row_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw reading scored by the share of its ten presence, range and time checks it passes."""
    checks = quality.reading_checks(SPEC.measures)
    return quality.quality_score(decoded_readings(spark, folder), checks, ["reading_id"])


# ---------------------------------------------------------------- features

def measure_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table mean and sample deviation of each measure over silver: the z-score statistics."""
    return stats.column_stats(clean_rows(spark, folder), SPEC.measures)


def standardize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The four whole-table z-scores of every silver row."""
    return scored_rows(spark, folder).select("reading_id", *SPEC.z_names)


def measure_areas_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Sepal and petal areas and the two sepal-to-petal ratios of every silver row."""
    return clean_rows(spark, folder).select("reading_id", *SPEC.product_names, *SPEC.ratio_names)


def interaction_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The two rounded interaction products and the rounded total area of every silver row."""
    df = add_interactions(clean_rows(spark, folder), SPEC.interactions)
    df = add_total(df, SPEC.product_names, SPEC.total_name)
    return df.select("reading_id", *[i[0] for i in SPEC.interactions], SPEC.total_name)


def species_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 species flags of every raw reading; unknown species give all zeros."""
    df = one_hot(decoded_readings(spark, folder), SPEC.label, SPEC.species)
    return df.select("reading_id", *[f"is_{s}" for s in SPEC.species])


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows numbered 1..N in (measures, species) order."""
    df = add_record_id(clean_rows(spark, folder), SPEC.dedup_key)
    return df.select("record_id", "reading_id", *SPEC.dedup_key)


def species_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile rank of each measure within the row's species, rounded to 3 places."""
    df = percentile_ranks(stored_measures(spark, folder), SPEC.label, SPEC.measures, SPEC.percentile_names)
    return df.select("reading_id", SPEC.label, *SPEC.percentile_names)


def species_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded means of both areas and both ratios per species."""
    return stats.group_means(clean_rows(spark, folder), [SPEC.label, SPEC.code],
                             [*SPEC.product_names, *SPEC.ratio_names])


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each pair of measures over silver."""
    return stats.correlations(clean_rows(spark, folder), SPEC.measures)


def per_species_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each pair of measures within each species."""
    return stats.correlations(clean_rows(spark, folder), SPEC.measures, by=[SPEC.label])


def measure_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance matrix of the four measures over silver (16 rows)."""
    return stats.covariance(clean_rows(spark, folder), SPEC.measures)


def per_species_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores against the mean and deviation of the row's own species."""
    df = standardize_within(stored_measures(spark, folder), [SPEC.label], SPEC.measures, suffix="_species_z")
    return df.select("reading_id", SPEC.label, *[f"{m}_species_z" for m in SPEC.measures])


# ---------------------------------------------------------------- versions and corrections

VERSION_VALUES = [*MEASURES, "target"]


def latest_reading_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of every reading, with its number of distinct versions."""
    return versions.latest_version(readings(spark, folder), "reading_id", "ingested_at")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once with every column identical, and how often."""
    return versions.exact_copies(readings(spark, folder), ["reading_id", "ingested_at"])


def conflicting_resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings re-sent with different values: variants, first and last arrival, changed columns."""
    return versions.conflicting_versions(readings(spark, folder), "reading_id", VERSION_VALUES, "ingested_at")


CURRENT_COLUMNS = ["reading_id", "batch_id", "site_code", *MEASURES, "target", "measured_at", "ingested_at"]


# Which of several deliveries of a reading counts: the latest, then the greatest by its values.
DELIVERY_ORDER = ["ingested_at", *MEASURES, "target", "measured_at", "batch_id", "site_code"]


def latest_deliveries(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The delivery of each reading that counts before any correction, with `more` columns where needed."""
    return versions.latest_row(readings(spark, folder).select(*CURRENT_COLUMNS, *more), "reading_id", DELIVERY_ORDER)


def corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings: the latest delivery of each reading with its last correction applied."""
    corrections = read_source(spark, folder, "reading_corrections")
    return versions.apply_corrections(latest_deliveries(spark, folder), corrections, "reading_id", VERSION_VALUES)


# The two points in time that `current_readings_change_feed` compares.
FEED_TIMES = (datetime(2026, 8, 1, tzinfo=timezone.utc), datetime(2026, 9, 1, tzinfo=timezone.utc))


def current_readings_change_feed(spark: SparkSession, folder: str,
                                 times: tuple[datetime, datetime] = FEED_TIMES) -> DataFrame:
    """Readings inserted, updated or deleted between two points in time, for copies that follow the current readings."""
    states = versions.states_at(readings(spark, folder), read_source(spark, folder, "reading_corrections"), "reading_id",
                                VERSION_VALUES, times)
    return versions.change_feed(states, "reading_id", VERSION_VALUES)


def reading_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's values over time, from deliveries and corrections, with validity intervals."""
    corrections = read_source(spark, folder, "reading_corrections")
    return versions.version_history(readings(spark, folder), corrections, "reading_id", VERSION_VALUES)


# ---------------------------------------------------------------- quality reports

def species_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Typed species labels against the decoded code, counted per site and outcome."""
    return quality.label_agreement(readings(spark, folder), "species_label", SPEC.code, SPEC.mapping)


def range_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking range rules (NULL, NaN, non-positive, too large, unknown code, future time)."""
    return quality.range_rule_violations(readings(spark, folder), SPEC.measures, KNOWN_CODES)


def batch_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload batch: incomplete, duplicated and unknown-code rows and the incomplete share."""
    return quality.batch_scorecard(decoded_readings(spark, folder), SPEC.measures, SPEC.label, SPEC.code, KNOWN_CODES)


def source_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and data quality per sending software version, to spot a faulty release."""
    return quality.version_comparison(readings(spark, folder), SPEC.measures, "petal_width_cm",
                                      ["source", "source_version"])


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared rows per upload batch against delivered rows and distinct readings."""
    return reports.batch_reconciliation(readings(spark, folder), read_source(spark, folder, "upload_batches"))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References that point to nothing: unknown batches, unknown sites, corrections of unknown readings."""
    r = readings(spark, folder)
    checks = [
        reports.orphan_count(r, F.col("batch_id"), read_source(spark, folder, "upload_batches"), "batch_id",
                             "reading_batch"),
        reports.orphan_count(r, site_key("site_code"), read_source(spark, folder, "sites"), "site_code",
                             "reading_site"),
        reports.orphan_count(read_source(spark, folder, "reading_corrections"), F.col("reading_id"), r, "reading_id",
                             "correction_reading"),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay per site: readings, late readings, longest and median delay."""
    return reports.late_arrivals(readings(spark, folder))


def site_freshness(spark: SparkSession, folder: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Last arrival per active site up to `as_of`, and whether the site has gone quiet."""
    return reports.site_freshness(readings(spark, folder), read_source(spark, folder, "sites"), as_of)


# The measuring period of the readings, [start, end) in UTC.
PERIOD = (datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2027, 1, 1, tzinfo=timezone.utc))


def site_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per active site, the hours of the measuring period with and without arriving readings, and the
    longest silence: a quiet site or a broken instrument."""
    return reports.reporting_gaps(readings(spark, folder), read_source(spark, folder, "sites"), *PERIOD)


def unit_slip_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values 5 to 20 times their species' median: likely entered in millimetres."""
    return reports.unit_slips(decoded_readings(spark, folder), clean_rows(spark, folder), SPEC.measures)


# ---------------------------------------------------------------- summaries over silver

def site_species_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rounded mean measures per clean site code and species, with site attributes."""
    return reports.site_species_summary(clean_rows(spark, folder), read_source(spark, folder, "sites"),
                                        SPEC.measures)


def daily_species_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows and mean petal and sepal length per species, by UTC measurement date."""
    return reports.daily_trend(clean_rows(spark, folder))


def rolling_7day_means(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean petal length per species, weighted by rows."""
    return reports.rolling_means(clean_rows(spark, folder))


def zscore_outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with a whole-table |z| above three on any measure."""
    return reports.zscore_outliers(scored_rows(spark, folder), SPEC.measures, SPEC.z_names)


def measure_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Counts in 0.25 cm bins of each measure per species."""
    return stats.histograms(clean_rows(spark, folder), [SPEC.label], SPEC.measures, 0.25)


def top_petal_area_per_species(spark: SparkSession, folder: str) -> DataFrame:
    """The ten silver rows with the largest petal area in each species."""
    s = clean_rows(spark, folder).filter(is_finite("petal_area_cm2"))
    order = [F.col("petal_area_cm2").desc(), F.col("reading_id").asc(), F.col("sepal_length_cm").asc()]
    top = top_k_per_group(s, [SPEC.label], order, 10, salt_cols=["reading_id", *SPEC.measures])
    return top.select(SPEC.label, F.col("position").cast("int"), "reading_id", "petal_area_cm2")


def monthly_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of each measure per month against the whole table."""
    return reports.monthly_psi(clean_rows(spark, folder), SPEC.measures)


def iqr_outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver values outside 1.5 interquartile ranges of their species."""
    return reports.iqr_outliers(stored_measures(spark, folder), SPEC.measures)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of each measure per species (rank error at most 0.01)."""
    return stats.approx_quantiles(clean_rows(spark, folder), [SPEC.label], SPEC.measures, DECILES)


def approx_distinct_readings_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reading ids per site, exact for small sites."""
    out = stats.approx_distinct(readings(spark, folder), site_key("site_code"), "reading_id")
    return out.withColumnRenamed("__g", "site_code")


def approx_site_species_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of each measure per site and species, with exact row counts."""
    s = clean_rows(spark, folder).withColumn("site_code", site_key("site_code"))
    return stats.approx_medians(s, ["site_code", SPEC.label], SPEC.measures).select(
        "site_code", SPEC.label, "column_name", F.col("rows").cast("bigint"), "median_value")


# ---------------------------------------------------------------- uploaded files

def reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded CSV lines of the folder."""
    return read_source(spark, folder, "reading_files")


def csv_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the uploaded files as typed bronze rows (no table written)."""
    return csv_files.file_bronze_rows(reading_files(spark, folder), DEFAULT_RUN_AT)[0]


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded lines that fail validation, with the first failing reason."""
    return csv_files.file_bronze_rows(reading_files(spark, folder), DEFAULT_RUN_AT)[1]


def validate_measure_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed CSV column, non-empty values checked and how many cannot be read."""
    return csv_files.validate_types(reading_files(spark, folder))


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Header layouts of the uploaded files, with the files and data lines using each."""
    return csv_files.header_layouts(reading_files(spark, folder))


# ---------------------------------------------------------------- models

def z_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose four z-scores are all finite."""
    return models.finite_rows(scored_rows(spark, folder), SPEC.z_names)


def species_feature_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Per species mean of the four z-scores: the nearest-centroid model."""
    out = models.class_centroids(z_rows(spark, folder), SPEC.label, SPEC.z_names)
    return out.select(SPEC.label, F.col("rows").cast("bigint"), *[f"{z}_mean" for z in SPEC.z_names])


def nearest_centroid_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Species of each row with finite measures, predicted from the nearest species centroid of its z-scores.

    The z-scores are fitted on these rows alone, and are 0 for a measure that does not vary.
    """
    scored = standardize(stored_measures(spark, folder).filter(models.all_finite(MEASURES)), MEASURES, suffix=SPEC.z_suffix)
    return models.nearest_centroid(scored.fillna(0.0, SPEC.z_names), SPEC.label, SPEC.z_names, ["reading_id", SPEC.label])


def centroid_classifier_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the nearest-centroid predictions."""
    scored = nearest_centroid_classifier(spark, folder)
    return scored.groupBy(SPEC.label, "predicted_species").agg(F.count(F.lit(1)).alias("rows"))


# Share of held-out readings whose species a model must predict before it may be used, from so many readings on.
LEAST_AGREEMENT, LEAST_HELD_OUT = 0.85, 100


def species_model(rows: DataFrame) -> list[discriminant.NormalClass]:
    """Each species as a normal distribution of the four measures, fitted on nine tenths of the rows and checked on the rest.

    A second fit leaves out values far from their species, such as unit slips.
    """
    held_out = F.pmod(F.xxhash64(*MEASURES), F.lit(10)) == 0
    training = rows.filter(~held_out)
    first = discriminant.fit_classes(training, SPEC.label, MEASURES)
    model = discriminant.fit_classes(discriminant.without_far_rows(training, SPEC.label, MEASURES, first), SPEC.label, MEASURES)
    predicted = discriminant.add_class_probabilities(rows.filter(held_out), model, SPEC.species, MEASURES, F.lit(True))
    checked = predicted.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col(SPEC.label)).alias("right")).first()
    log.info("species model: %s of %s held-out readings predicted", checked["right"], checked["n"])
    if checked["n"] >= LEAST_HELD_OUT and checked["right"] < LEAST_AGREEMENT * checked["n"]:
        raise ValueError(f"the species model predicts only {checked['right']} of {checked['n']} held-out readings")
    return model


def predict_unknown_species(spark: SparkSession, folder: str) -> DataFrame:
    """Species of the readings without a known code, predicted from their measures alone.

    The model is trained on the clean readings.  Every such reading is returned; those with a
    missing or non-finite measure have no prediction.
    """
    model = species_model(stored_measures(spark, folder).filter(models.all_finite(MEASURES)))
    unknown = readings(spark, folder).filter(F.col(SPEC.code).isNull() | ~F.col(SPEC.code).isin(KNOWN_CODES))
    return discriminant.add_class_probabilities(
        unknown.select("reading_id", *MEASURES, SPEC.code, "species_label"), model, SPEC.species, MEASURES,
        models.all_finite(MEASURES), "predicted_species")


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Principal components of the four z-scores: variance, share and loadings."""
    return models.principal_components(spark, z_rows(spark, folder), SPEC.z_names)


def plausible_measures():
    """Whether all four measures pass the range checks (a number above 0 and below 20)."""
    checks = quality.reading_checks(SPEC.measures)
    plausible = F.lit(True)
    for m in SPEC.measures:
        plausible = plausible & checks[f"{m}_in_range"]
    return plausible


def kmeans_measure_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Three clusters of the standardized measures, next to each row's species.

    A single NaN makes a column's whole-table z-scores NaN, and a few tenfold values would each
    take a cluster of their own, so statistics and clusters are fitted on plausible rows.  Every
    silver row is returned; rows with a NaN measure have no cluster.
    """
    rows = stored_measures(spark, folder)
    scored = standardize(rows, SPEC.measures, fit_column_stats(rows.filter(plausible_measures()), SPEC.measures))
    return models.kmeans_clusters(scored, SPEC.z_names, ["reading_id", SPEC.label, *SPEC.z_names],
                                  typical=plausible_measures())


def kmeans_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and species mix of each of the three k-means clusters, and of the rows without one."""
    return models.cluster_profile(kmeans_measure_clusters(spark, folder), SPEC.label, SPEC.species)


def logistic_species_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic model of species on the feature table's z-scores, scoring every row."""
    rows = models.finite_rows(add_record_id(scored_rows(spark, folder), SPEC.dedup_key), SPEC.z_names)
    return models.logistic_scores(rows, SPEC.z_names, SPEC.code, SPEC.species, ["record_id"])
