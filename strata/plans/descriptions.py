"""Comments and properties written with the refinery tables."""

from __future__ import annotations

BRONZE_COMMENT = ("Bronze layer: every raw flower reading as delivered, one row per delivered row, with the "
                  "species decoded from its code and load lineage.")
SILVER_COMMENT = ("Silver layer: readings deduplicated on measures and species, without missing values, with "
                  "z-scores, areas and sepal-to-petal ratios, cast to a fixed schema.")
SUMMARY_COMMENT = ("Gold layer: per-species count, mean, spread and range of each measure, with mean areas and "
                   "ratios, rounded to three decimals.")
FEATURES_COMMENT = ("Gold layer: machine-learning features per cleaned reading: record id, per-species "
                    "percentile ranks, one-hot species flags, interaction terms and total area.")
QUARANTINE_COMMENT = "Uploaded file lines rejected by validation, with the first failing reason."

BRONZE_PROPERTIES = {"layer": "bronze", "source_table": "flower_readings", "load_mode": "full_refresh"}

BRONZE_COLUMN_COMMENTS = {
    "reading_id": "Reading id sent by the device; repeats when a reading is re-sent",
    "site_code": "Collection site code as delivered",
    "sepal_length_cm": "Sepal length in centimetres, as delivered",
    "sepal_width_cm": "Sepal width in centimetres, as delivered",
    "petal_length_cm": "Petal length in centimetres, as delivered",
    "petal_width_cm": "Petal width in centimetres, as delivered",
    "target": "Species code (0 = setosa, 1 = versicolor, 2 = virginica)",
    "species": "Species decoded from the code; NULL for an unknown code",
    "measured_at": "When the flower was measured (UTC)",
    "_ingestion_timestamp": "Run time of the load that wrote the row",
    "_source": "Sending software",
    "_source_version": "Version of the sending software",
}

SILVER_COLUMN_COMMENTS = {
    "reading_id": "Reading id of the surviving row of its duplicate group",
    "site_code": "Collection site code as delivered",
    "sepal_length_cm": "Sepal length in centimetres",
    "sepal_width_cm": "Sepal width in centimetres",
    "petal_length_cm": "Petal length in centimetres",
    "petal_width_cm": "Petal width in centimetres",
    "sepal_length_cm_standardized": "Z-score of sepal length over the whole silver table",
    "sepal_width_cm_standardized": "Z-score of sepal width over the whole silver table",
    "petal_length_cm_standardized": "Z-score of petal length over the whole silver table",
    "petal_width_cm_standardized": "Z-score of petal width over the whole silver table",
    "sepal_area_cm2": "Sepal length times sepal width",
    "petal_area_cm2": "Petal length times petal width",
    "sepal_petal_length_ratio": "Sepal length over petal length; NULL when petal length is zero",
    "sepal_petal_width_ratio": "Sepal width over petal width; NULL when petal width is zero",
    "target": "Species code",
    "species": "Species name",
    "measured_at": "When the flower was measured (UTC)",
    "_ingestion_timestamp": "Run time of the bronze load",
    "_silver_processed_timestamp": "Run time of the silver build",
    "_data_quality_score": "Quality score of the row",
    "_transformation_version": "Version of the silver transformation",
    "_source": "Sending software",
}

FEATURE_COLUMN_COMMENTS = {
    "record_id": "Row number 1..N in measure and species order",
    "species": "Species name, the label to predict",
    "target": "Species code",
    "total_area_cm2": "Sepal area plus petal area, rounded to three decimals",
    "sepal_length_x_petal_length": "Sepal length times petal length, rounded",
    "sepal_width_x_petal_width": "Sepal width times petal width, rounded",
    "is_setosa": "1 for setosa, else 0",
    "is_versicolor": "1 for versicolor, else 0",
    "is_virginica": "1 for virginica, else 0",
}
