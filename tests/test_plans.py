"""Physical plans: built-in expressions only, pushed-down scans, map-side aggregation, no row funnel."""

from __future__ import annotations

import pytest

from strata.operators.versions import exact_copies
from strata.plans import jobs

CORE = ["species_summary", "deduplicate_measurements", "latest_reading_version", "corrections_merge",
        "late_arrival_report", "csv_file_rows", "species_percentile_ranks", "record_ids", "monthly_feature_drift"]


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_the_plan(spark, small, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, small), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_deduplication_combines_on_the_map_side(spark, small, capsys):
    plan = plan_of(jobs.deduplicate_measurements(spark, small), capsys)
    assert "partial_min" in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small, capsys):
    from pyspark.sql import functions as F

    df = jobs.readings(spark, small).filter(F.col("source") == "lab_scanner").select("reading_id", "source")
    plan = plan_of(df, capsys)
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,lab_scanner)]" in plan
    assert "ReadSchema: struct<reading_id:bigint,source:string>" in plan


def test_percentile_ranks_join_back_by_broadcast(spark, small, capsys):
    plan = plan_of(jobs.species_percentile_ranks(spark, small), capsys)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_summary_filters_at_the_scan_and_reads_only_its_columns(spark, small, capsys):
    plan = plan_of(jobs.species_summary(spark, small), capsys)
    assert "IsNotNull(sepal_length_cm)" in plan and "IsNotNull(petal_width_cm)" in plan
    assert "notes" not in plan and "batch_id" not in plan
    # Nothing was stored before: the plan starts at the Parquet scan.
    assert "Scan parquet" in plan and "Scan ExistingRDD" not in plan


def test_merge_shuffles_no_unused_column(spark, small, capsys):
    plan = plan_of(jobs.corrections_merge(spark, small), capsys)
    assert "notes" not in plan and "source_version" not in plan


def test_copies_are_found_by_hash_before_whole_rows_are_held(spark, small, capsys):
    plan = plan_of(jobs.exact_duplicate_report(spark, small), capsys)
    assert "LeftSemi" in plan and "Keys [1]: [__hash" in plan
    assert "SortMergeJoin" not in plan


def test_equal_rows_count_as_copies_whatever_their_nan_or_zero(spark):
    rows = [(1, float("nan"), None), (1, float("nan"), None), (2, 0.0, "a"), (2, -0.0, "a"), (3, 1.0, None), (3, None, "1.0")]
    copies = exact_copies(spark.createDataFrame(rows, "id long, x double, note string"), ["id"])
    assert sorted(map(tuple, copies.collect())) == [(1, 2), (2, 2)]
