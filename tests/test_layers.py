"""The layers on a small invented input with known results, and on edge cases."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import stage_counts
from strata.plans.layers import bronze, feature_columns, gold_features, gold_summary, silver, silver_schema
from strata.spec import DEFAULT_SPEC, MEASURES

AT = datetime(2027, 1, 1, tzinfo=timezone.utc)

RAW_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("target", T.LongType()), T.StructField("species_label", T.StringType()),
    T.StructField("measured_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("source_version", T.StringType()),
    T.StructField("notes", T.StringType()),
])

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Invented measurements: ties on single measures, a duplicate (rows 4 and 7), a
# one-row species, a missing measure and an unmapped code.
GOLDEN = [
    (1, 2.0, 1.0, 1.0, 1.0, 0),
    (2, 4.0, 1.0, 2.0, 0.5, 0),
    (3, 4.0, 3.0, 4.0, 2.0, 0),
    (4, 6.0, 2.0, 3.0, 1.0, 1),
    (5, 8.0, 4.0, 2.0, 2.0, 1),
    (6, 6.0, 1.0, 6.0, 0.5, 2),
    (7, 6.0, 2.0, 3.0, 1.0, 1),
    (8, None, 2.0, 2.0, 1.0, 0),
    (9, 5.0, 2.0, 2.0, 1.0, 9),
]


def raw_frame(spark, rows):
    full = [(rid, 1, "AB-0001", m1, m2, m3, m4, code, None, T0, T0, "lab_scanner", "1.0", None)
            for rid, m1, m2, m3, m4, code in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    b = bronze(raw_frame(spark, GOLDEN), AT)
    clean_rows = silver(b, AT)
    return b, clean_rows


def by_id(df):
    return {r["reading_id"]: r for r in df.collect()}


def test_bronze_keeps_every_row_and_decodes(golden):
    b, _ = golden
    rows = by_id(b)
    assert len(rows) == 9
    assert rows[9]["species"] is None and rows[1]["species"] == "setosa" and rows[6]["species"] == "virginica"
    assert b.columns[-3:] == ["_ingestion_timestamp", "_source", "_source_version"]


def test_silver_counts_and_schema(golden):
    b, clean_rows = golden
    stages = stage_counts(b, DEFAULT_SPEC.dedup_key, [("a", "loaded"), ("b", "deduplicated"), ("c", "complete")])
    assert [tuple(r) for r in stages.collect()] == [(1, "a", 9), (2, "b", 8), (3, "c", 6)]
    assert clean_rows.count() == 6
    assert [(f.name, f.dataType.simpleString()) for f in clean_rows.schema.fields] == \
        [(n, "int" if t == "int" else t) for n, t in silver_schema()]


def test_silver_values(golden):
    _, clean_rows = golden
    rows = by_id(clean_rows)
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    expected_z = {1: -1.430194, 2: -0.476731, 3: -0.476731, 4: 0.476731, 5: 1.430194, 6: 0.476731}
    for rid, z in expected_z.items():
        assert rows[rid]["sepal_length_cm_standardized"] == pytest.approx(z, abs=1e-6)
    assert rows[3]["sepal_area_cm2"] == 12 and rows[3]["petal_area_cm2"] == 8
    assert rows[5]["sepal_petal_length_ratio"] == 4 and rows[2]["sepal_petal_width_ratio"] == 2
    assert rows[1]["_data_quality_score"] == 1.0 and rows[1]["_transformation_version"] == "1.0.0"


def test_summary(golden):
    _, clean_rows = golden
    out = gold_summary(clean_rows, AT).collect()
    assert [r["target"] for r in out] == [0, 1, 2]
    setosa, versicolor, virginica = out
    assert setosa["record_count"] == 3 and setosa["avg_sepal_length_cm"] == 3.333
    assert setosa["std_sepal_length_cm"] == 1.155 and setosa["min_sepal_length_cm"] == 2
    assert setosa["avg_petal_area_cm2"] == 3.333 and setosa["avg_sepal_petal_length_ratio"] == 1.667
    assert versicolor["std_sepal_length_cm"] == 1.414 and versicolor["avg_sepal_area_cm2"] == 22
    assert virginica["std_sepal_length_cm"] is None and virginica["record_count"] == 1
    assert len(out[0]) == 25


def test_features(golden):
    _, clean_rows = golden
    f = gold_features(clean_rows, AT)
    assert f.columns == feature_columns()
    got = {r["record_id"]: r for r in f.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    by_m1 = {(r["sepal_length_cm"], r["sepal_width_cm"]): r for r in got.values()}
    r1 = by_m1[(2.0, 1.0)]
    assert r1["record_id"] == 1 and r1["sepal_length_percentile"] == 0 and r1["total_area_cm2"] == 3
    r3 = by_m1[(4.0, 3.0)]
    assert r3["sepal_length_percentile"] == 0.5 and r3["sepal_width_percentile"] == 1
    assert r3["sepal_length_x_petal_length"] == 16 and r3["sepal_width_x_petal_width"] == 6
    r6 = by_m1[(6.0, 1.0)]
    assert r6["sepal_length_percentile"] == 0 and r6["is_virginica"] == 1 and r6["is_setosa"] == 0
    assert all(r["_is_ml_ready"] for r in got.values())


def test_empty_input_gives_empty_tables_with_schemas(spark):
    b = bronze(raw_frame(spark, []), AT)
    clean_rows = silver(b, AT)
    assert clean_rows.count() == 0 and len(clean_rows.columns) == 22
    assert gold_summary(clean_rows, AT).count() == 0
    assert gold_features(clean_rows, AT).count() == 0


def test_one_row_gives_null_z_and_zero_rank(spark):
    clean_rows = silver(bronze(raw_frame(spark, [(1, 5.0, 2.0, 2.0, 0.0, 1)]), AT), AT)
    row = clean_rows.first()
    assert row["sepal_length_cm_standardized"] is None
    assert row["sepal_petal_width_ratio"] is None
    f = gold_features(clean_rows, AT).first()
    assert f["sepal_length_percentile"] == 0.0 and f["record_id"] == 1


def test_nan_passes_the_filter_and_spreads_to_z(spark):
    rows = [(1, float("nan"), 2.0, 2.0, 1.0, 0), (2, 5.0, 3.0, 2.0, 1.0, 0), (3, 6.0, 2.5, 2.5, 1.5, 1)]
    clean_rows = silver(bronze(raw_frame(spark, rows), AT), AT)
    got = by_id(clean_rows)
    assert len(got) == 3
    assert all(math.isnan(r["sepal_length_cm_standardized"]) for r in got.values())
    assert not math.isnan(got[2]["sepal_width_cm_standardized"])
    f = {r["sepal_width_cm"]: r for r in gold_features(clean_rows, AT).collect()}
    assert f[2.0]["record_id"] == 3


def test_rounding_is_half_up(spark):
    rows = [(1, 0.5005, 1.0, 1.0, 0.5, 0), (2, 0.5005, 1.0, 1.0, 0.6, 0)]
    clean_rows = silver(bronze(raw_frame(spark, rows), AT), AT)
    summary = gold_summary(clean_rows, AT).first()
    assert summary["avg_sepal_length_cm"] == 0.501


def test_layers_follow_the_column_roles_of_a_spec(spark):
    from dataclasses import replace

    names = ("m_a", "m_b", "m_c", "m_d")
    spec = replace(DEFAULT_SPEC, measures=names, code="class_code", label="class_name",
                   mapping=((0, "alpha"), (1, "beta")),
                   products=(("area_ab", "m_a", "m_b"), ("area_cd", "m_c", "m_d")),
                   ratios=(("ratio_ac", "m_a", "m_c"), ("ratio_bd", "m_b", "m_d")),
                   interactions=(("ac", "m_a", "m_c"), ("bd", "m_b", "m_d")),
                   percentile_names=("pa", "pb", "pc", "pd"))
    renamed = raw_frame(spark, GOLDEN).withColumnsRenamed(
        {**dict(zip(MEASURES, names)), "target": "class_code"})
    clean_rows = silver(bronze(renamed, AT, spec), AT, spec)
    assert clean_rows.count() == 5
    assert "m_a_standardized" in clean_rows.columns and "ratio_bd" in clean_rows.columns
    summary = gold_summary(clean_rows, AT, spec)
    assert [r["class_name"] for r in summary.collect()] == ["alpha", "beta"]
    features = gold_features(clean_rows, AT, spec)
    assert features.columns[:3] == ["record_id", "class_name", "class_code"]
    assert {"is_alpha", "is_beta", "pa", "ac"} <= set(features.columns)
    assert sorted(r["record_id"] for r in features.collect()) == [1, 2, 3, 4, 5]


def test_silver_losses_account_for_every_dropped_row(spark, medium):
    from strata.plans import jobs

    losses = jobs.silver_losses(spark, medium)
    dropped = losses.agg(F.sum("dropped_rows")).first()[0]
    assert dropped == jobs.bronze_rows(spark, medium).count() - jobs.silver_rows(spark, medium).count()
    assert losses.filter(F.col("reason") == "duplicate").filter(F.col("kept_reading_id").isNull()).count() == 0


def test_full_refresh_writes_four_tables_and_logs_each_run(spark):
    import os
    import tempfile
    import uuid

    from strata.plans.refresh import Refinery, run_pipeline

    namespace = f"spark_catalog.r_{uuid.uuid4().hex[:8]}"
    location = os.path.join(tempfile.mkdtemp(prefix="strata-refresh-"), "db")
    run = Refinery(namespace, AT)
    log = f"{namespace}.refresh_log"
    first = {r["table_name"]: r["row_count"] for r in
             run_pipeline(spark, raw_frame(spark, GOLDEN), run, location, log_table=log).collect()}
    assert first == {f"{namespace}.bronze_readings": 9, f"{namespace}.silver_readings": 6,
                     f"{namespace}.gold_species_summary": 3, f"{namespace}.gold_reading_features": 6}
    run_pipeline(spark, raw_frame(spark, GOLDEN[:5]), run, location, log_table=log)
    history = spark.table(log)
    assert history.count() == 8 and history.select("run_id").distinct().count() == 2
    assert spark.table(f"{namespace}.silver_readings").count() == 5
