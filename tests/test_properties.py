"""Laws the jobs obey on the sample tables, and on random frames drawn by hypothesis."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.clean import Order, deduplicate
from strata.plans import jobs
from strata.spec import MEASURES


@pytest.fixture(scope="module")
def silver(spark, medium):
    return jobs.silver_rows(spark, medium)


def test_finite_z_columns_have_mean_zero_and_deviation_one(silver):
    for m in MEASURES:
        z = f"{m}_standardized"
        row = silver.agg(F.avg(z).alias("m"), F.stddev_samp(z).alias("s")).first()
        if row["m"] is not None and not math.isnan(row["m"]):
            assert row["m"] == pytest.approx(0.0, abs=1e-9) and row["s"] == pytest.approx(1.0, abs=1e-9)


def test_summary_counts_add_up_to_silver(spark, medium, silver):
    summary = jobs.species_summary(spark, medium)
    assert summary.agg(F.sum("record_count")).first()[0] == silver.count()


def test_ranks_lie_in_the_unit_interval(spark, medium):
    ranks = jobs.species_percentile_ranks(spark, medium)
    for name in ("sepal_length_percentile", "sepal_width_percentile", "petal_length_percentile",
                 "petal_width_percentile"):
        lo, hi = ranks.agg(F.min(name), F.max(name)).first()
        assert 0.0 <= lo <= hi <= 1.0


def test_species_flags_sum_to_at_most_one(spark, medium):
    flags = jobs.species_one_hot(spark, medium)
    assert flags.filter((F.col("is_setosa") + F.col("is_versicolor") + F.col("is_virginica")) > 1).count() == 0


def test_quarantine_and_ingest_cover_every_data_line(spark, medium):
    from strata.sources.csv_files import split_by_header

    lines = split_by_header(jobs.reading_files(spark, medium)).count()
    assert jobs.csv_file_rows(spark, medium).count() + jobs.csv_quarantine(spark, medium).count() == lines


values = st.sampled_from([0.0, -0.0, 1.0, 2.5, float("nan"), None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), values, values), min_size=0, max_size=25))
def test_deduplication_keeps_one_row_per_key_and_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, rid, a, b) for i, (rid, a, b) in enumerate(rows)],
                               "pos long, rid long, a double, b double")
    once = deduplicate(df, ["a", "b"], (Order("rid"), Order("pos")))

    def key(v):
        return "null" if v is None else ("nan" if math.isnan(v) else v + 0.0)

    expected = {}
    for pos, (rid, a, b) in enumerate(rows):
        k = (key(a), key(b))
        if k not in expected or (rid, pos) < expected[k]:
            expected[k] = (rid, pos)
    got = {(key(r["a"]), key(r["b"])): (r["rid"], r["pos"]) for r in once.collect()}
    assert got == expected
    twice = deduplicate(once, ["a", "b"], (Order("rid"), Order("pos")))
    assert {(key(r["a"]), key(r["b"])): (r["rid"], r["pos"]) for r in twice.collect()} == expected
