"""The refinery layers: bronze (raw + lineage), silver (clean), gold (summary and features).

Each builder is a DataFrame -> DataFrame function over the operators.  `silver` and
`gold_features` store intermediate rows (checkpoints) where they need two passes; the
others are lazy.  `refresh.py` writes the layers in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.clean import (Order, conform, decode_labels, deduplicate, drop_incomplete, select_features,
                                   sort_rows, stamp_lineage)
from strata.operators.features import (add_interactions, add_products, add_ratios, add_record_id, add_total,
                                       one_hot, percentile_ranks, standardize)
from strata.operators.stats import group_summary
from strata.sources.paths import materialize
from strata.spec import DEFAULT_SPEC, QUALITY_SCORE, ReadingSpec


def bronze_columns(spec: ReadingSpec = DEFAULT_SPEC) -> list[str]:
    return [spec.row_id, "site_code", *spec.measures, spec.code, spec.label, "measured_at",
            "_ingestion_timestamp", "_source", "_source_version"]


def bronze(raw: DataFrame, at: datetime, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Every raw row, unchanged, with the species decoded from its code and lineage stamped.

    Nothing is filtered: repeats stay repeated and NaN, negative and zero measures are kept.
    The typed species label of the source is not used.
    """
    decoded = decode_labels(raw, spec.code, spec.mapping, spec.label)
    stamped = stamp_lineage(decoded, _ingestion_timestamp=at).withColumns(
        {"_source": F.col("source"), "_source_version": F.col("source_version")})
    return stamped.select(*bronze_columns(spec))


def silver_schema(spec: ReadingSpec = DEFAULT_SPEC) -> list[tuple[str, str]]:
    """The silver column contract: names and types, in order."""
    return ([(spec.row_id, "bigint"), ("site_code", "string")]
            + [(m, "double") for m in spec.measures]
            + [(z, "double") for z in spec.z_names]
            + [(p, "double") for p in spec.product_names]
            + [(r, "double") for r in spec.ratio_names]
            + [(spec.code, "int"), (spec.label, "string"), ("measured_at", "timestamp"),
               ("_ingestion_timestamp", "timestamp"), ("_silver_processed_timestamp", "timestamp"),
               ("_data_quality_score", "double"), ("_transformation_version", "string"), ("_source", "string")])


# Survivor of a duplicate group in silver: smallest id, then earliest measurement
# (missing times last), then smallest site code.
SILVER_SURVIVOR = (Order("reading_id"), Order("measured_at", nulls_last=True), Order("site_code"))


def clean(rows: DataFrame, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Complete rows, one per distinct measures and species, with areas and ratios; lazy.

    Incomplete rows are dropped first, at the scan: the filter covers key columns only, so
    it drops whole duplicate groups and the survivors are the same.  Columns of the silver
    schema that `rows` lacks are left out, so select only what is needed.
    """
    survivors = deduplicate(drop_incomplete(rows, spec.dedup_key), spec.dedup_key, SILVER_SURVIVOR)
    derived = add_ratios(add_products(survivors, spec.products), spec.ratios)
    return conform(derived, [(name, dtype) for name, dtype in silver_schema(spec) if name in derived.columns])


def silver(bronze_df: DataFrame, at: datetime, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean bronze into the 22-column silver table, z-scores and lineage included.

    The z-scores need statistics over all clean rows first, so these are stored once (a
    checkpoint) and the deduplication does not run twice.  Jobs that read no z-score use
    `clean`.
    """
    scored = standardize(materialize(clean(bronze_df, spec)), spec.measures, suffix=spec.z_suffix)
    stamped = stamp_lineage(scored, _silver_processed_timestamp=at, _data_quality_score=QUALITY_SCORE,
                            _transformation_version=spec.transformation_version)
    return conform(stamped, silver_schema(spec))


def summary_columns(spec: ReadingSpec = DEFAULT_SPEC) -> list[str]:
    stats = [f"{s}_{m}" for m in spec.measures for s in ("avg", "std", "min", "max")]
    extra = [f"avg_{c}" for c in (*spec.product_names, *spec.ratio_names)]
    return [spec.label, spec.code, "record_count", *stats, *extra, "_gold_processed_timestamp",
            "_aggregation_version"]


def gold_summary(silver_df: DataFrame, at: datetime, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (species, code): count and rounded mean, spread and range of each measure, plus mean areas and
    ratios; ordered by code."""
    summary = group_summary(silver_df, [spec.label, spec.code], spec.measures,
                            extra_means=[*spec.product_names, *spec.ratio_names])
    stamped = stamp_lineage(summary, _gold_processed_timestamp=at, _aggregation_version=spec.aggregation_version)
    return sort_rows(stamped.select(*summary_columns(spec)), [spec.code])


def feature_groups(spec: ReadingSpec = DEFAULT_SPEC) -> dict[str, list[str]]:
    """The feature table's columns by group, in output order."""
    return {
        "identity": ["record_id", spec.label, spec.code],
        "measures": list(spec.measures),
        "standardized": spec.z_names,
        "areas": [*spec.product_names, spec.total_name],
        "ratios": spec.ratio_names,
        "interactions": [i[0] for i in spec.interactions],
        "ranks": list(spec.percentile_names),
        "flags": [f"is_{s}" for s in spec.species],
        "lineage": ["_gold_processed_timestamp", "_feature_engineering_version", "_is_ml_ready"],
    }


def feature_columns(spec: ReadingSpec = DEFAULT_SPEC) -> list[str]:
    return [c for group in feature_groups(spec).values() for c in group]


def gold_features(silver_df: DataFrame, at: datetime, spec: ReadingSpec = DEFAULT_SPEC) -> DataFrame:
    """The ML feature table: one row per silver row with ids, per-species ranks, flags and interactions.

    Silver values pass through unrounded; what gold computes is rounded to 3 places.
    """
    df = add_record_id(silver_df, spec.dedup_key)
    df = percentile_ranks(df, spec.label, spec.measures, spec.percentile_names)
    df = one_hot(df, spec.label, spec.species)
    df = add_interactions(df, spec.interactions)
    df = add_total(df, spec.product_names, spec.total_name)
    df = stamp_lineage(df, _gold_processed_timestamp=at, _feature_engineering_version=spec.feature_version,
                       _is_ml_ready=True)
    return select_features(df, feature_groups(spec))
