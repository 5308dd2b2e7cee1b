"""Models against numpy on invented data, and sketches against exact ranks on the sample tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from strata.plans import jobs
from strata.spec import MEASURES

Z = [f"z{i}" for i in range(4)]


@pytest.fixture(scope="module")
def clusters(spark):
    # Three well separated invented classes in four dimensions, plus noise.
    rng = np.random.default_rng(11)
    centers = {"setosa": [-2, 1, -2, -2], "versicolor": [0, -1, 0.5, 0.3], "virginica": [1.5, 0, 1.8, 1.9]}
    rows = []
    rid = 0
    for code, (name, c) in enumerate(centers.items()):
        for p in rng.normal(c, 0.45, size=(120, 4)):
            rid += 1
            rows.append((rid, name, code, *map(float, p)))
    return spark.createDataFrame(rows, "rid long, species string, target long, z0 double, z1 double, z2 double, "
                                       "z3 double"), rows


def _exact_values(spark, folder, by):
    s = jobs.silver_rows(spark, folder).toPandas()
    long = s.melt(id_vars=by, value_vars=list(MEASURES), var_name="column_name", value_name="value")
    return long[long["value"].notna() & ~np.isnan(long["value"].astype(float))]


def test_approx_quantiles_meet_the_rank_bound(spark, small):
    long = _exact_values(spark, small, ["species"])
    for r in jobs.approx_measure_quantiles(spark, small).collect():
        vals = long[(long["species"] == r["species"]) & (long["column_name"] == r["column_name"])]["value"]
        n = len(vals)
        below, upto = (vals < r["value"]).sum(), (vals <= r["value"]).sum()
        assert below <= (r["q"] + 0.01) * n and upto >= (r["q"] - 0.01) * n


def test_approx_medians_meet_the_rank_bound(spark, small):
    s = jobs.silver_rows(spark, small).withColumn("site_code", F.upper(F.trim("site_code")))
    long = _exact_values(spark, small, ["site_code", "species"])
    long["site_code"] = long["site_code"].str.strip().str.upper()
    for r in jobs.approx_site_species_medians(spark, small).collect():
        vals = long[(long["site_code"] == r["site_code"]) & (long["species"] == r["species"])
                    & (long["column_name"] == r["column_name"])]["value"]
        n = len(vals)
        assert r["rows"] == n
        below, upto = (vals < r["median_value"]).sum(), (vals <= r["median_value"]).sum()
        assert below <= 0.51 * n and upto >= 0.49 * n
    assert s.count() > 0


def test_approx_distinct_within_five_percent(spark, medium):
    raw = jobs.readings(spark, medium).toPandas()
    raw["site"] = raw["site_code"].str.strip().str.upper()
    exact = raw.groupby("site")["reading_id"].nunique()
    for r in jobs.approx_distinct_readings_per_site(spark, medium).collect():
        e = exact[r["site_code"]]
        assert r["distinct_readings"] == e if e < 100 else math.isclose(r["distinct_readings"], e, rel_tol=0.05)


def test_nearest_centroid_jobs_match_the_expected_sql_on_clean_readings(spark, tmp_path):
    from datetime import datetime, timezone

    from strata.plans.sql import expected_sql
    from tests.oracle import assert_same_rows, duckdb_rows

    # Readings made up for the test: three species around distinct centres, every
    # measure finite, so the whole-table z-scores are finite too.
    rng = np.random.default_rng(5)
    centres = [(5.0, 3.4, 1.5, 0.2), (5.9, 2.8, 4.3, 1.3), (6.6, 3.0, 5.6, 2.0)]
    at = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rows = []
    for code, centre in enumerate(centres):
        for p in rng.normal(centre, 0.3, size=(60, 4)):
            rid = len(rows) + 1
            rows.append((rid, 1, "AB-0001", *[round(float(x), 2) for x in p], code, None, at, at, "lab_scanner", "1.0",
                         None))
    schema = ("reading_id long, batch_id long, site_code string, sepal_length_cm double, sepal_width_cm double, "
              "petal_length_cm double, petal_width_cm double, target long, species_label string, "
              "measured_at timestamp, ingested_at timestamp, source string, source_version string, notes string")
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/flower_readings.parquet")
    for name in ("nearest_centroid_classifier", "centroid_classifier_confusion", "species_feature_centroids"):
        df = getattr(jobs, name)(spark, folder)
        cols, expected = duckdb_rows(folder, expected_sql(name))
        got = df.collect()
        assert got and df.columns == cols
        assert_same_rows(got, expected, cols)
