"""Operators against brute-force versions on small frames built here, odd rows included."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.clean import Order, deduplicate
from strata.operators.features import add_record_id, percentile_ranks
from strata.operators.ranking import counted_key_positions, order_statistics, top_k_per_group
from strata.operators.stats import approx_distinct, correlations, covariance

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("g", T.StringType()),
                       T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def frame(spark, n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "a", "a", "b", "c", None])
        x = rnd.choice([1.0, 2.0, 2.0, 3.5, -0.0, 0.0, float("nan"), None, rnd.random()])
        y = rnd.choice([1.0, 2.0, 5.0, None, rnd.random() * 10])
        rows.append((i, g, x, y))
    return spark.createDataFrame(rows, SCHEMA), rows


def _sort_key(v):
    # Spark's ascending order: NULL first, then numbers, NaN last; -0.0 equals 0.0.
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v + 0.0)


@pytest.mark.parametrize("keys_per_range", [1_000_000, 7])
def test_key_positions_match_brute_force(spark, keys_per_range):
    df, rows = frame(spark)
    pos, n = counted_key_positions(df, ["x"], ["g"], keys_per_range=keys_per_range)
    got = {(r["g"], _sort_key(r["x"])): (r["_before"], r["_rows"], r["_group_rows"]) for r in pos.collect()}
    assert len(got) == n
    for g in {r[1] for r in rows}:
        vals = [_sort_key(r[2]) for r in rows if r[1] == g]
        for v in set(vals):
            before = sum(1 for w in vals if w < v)
            assert got[(g, v)] == (before, vals.count(v), len(vals))


@pytest.mark.parametrize("ranges", [1, 5, 64])
def test_record_ids_are_gap_free_and_ordered(spark, ranges):
    df, rows = frame(spark)
    out = add_record_id(df, ["x", "id"], ranges=ranges).collect()
    ids = sorted(r["record_id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r["record_id"])
    keys = [(_sort_key(r["x"]), r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_record_ids_do_not_depend_on_partitioning(spark):
    df, _ = frame(spark)
    a = {r["id"]: r["record_id"] for r in add_record_id(df, ["x", "id"]).collect()}
    b = {r["id"]: r["record_id"] for r in add_record_id(df.repartition(7, "y"), ["x", "id"]).collect()}
    assert a == b


def test_record_ids_with_repeated_keys_stay_gap_free(spark):
    df, rows = frame(spark)
    out = add_record_id(df, ["g"]).collect()
    assert sorted(r["record_id"] for r in out) == list(range(1, len(rows) + 1))
    ordered = [r["g"] for r in sorted(out, key=lambda r: r["record_id"])]
    keyed = [(0, "") if g is None else (1, g) for g in ordered]
    assert keyed == sorted(keyed)


def test_percentile_ranks_brute_force(spark):
    df, rows = frame(spark)
    clean = df.filter(F.col("g").isNotNull())
    out = percentile_ranks(clean, "g", ["x", "y"], ["px", "py"]).collect()
    for r in out:
        group = [q for q in rows if q[1] == r["g"]]
        for col, idx, name in (("x", 2, "px"), ("y", 3, "py")):
            vals = [_sort_key(q[idx]) for q in group]
            v = _sort_key(r[col])
            expect = 0.0 if len(vals) == 1 else sum(1 for w in vals if w < v) / (len(vals) - 1)
            assert r[name] == pytest.approx(round(expect + 1e-12, 3), abs=1e-9)
            assert 0.0 <= r[name] <= 1.0


def test_order_statistics_match_numpy(spark):
    df, rows = frame(spark, n=500)
    out = {r["g"]: r for r in order_statistics(df, "y", ["g"], [("med", 0.5, "lower"), ("q1", 0.25, "linear"),
                                                                  ("q3", 0.75, "linear")]).collect()}
    for g, r in out.items():
        vals = sorted(q[3] for q in rows if q[1] == g and q[3] is not None)
        assert r["rows"] == len(vals)
        assert r["med"] == vals[math.ceil(len(vals) / 2) - 1]
        assert r["q1"] == pytest.approx(float(np.percentile(vals, 25)))
        assert r["q3"] == pytest.approx(float(np.percentile(vals, 75)))


def test_top_k_matches_sorting(spark):
    df, rows = frame(spark, n=400)
    clean = df.filter(F.col("y").isNotNull() & F.col("g").isNotNull())
    top = top_k_per_group(clean, ["g"], [F.col("y").desc(), F.col("id").asc()], 5, salt_cols=["id"], salts=4)
    got = {(r["g"], r["position"]): r["id"] for r in top.collect()}
    for g in {"a", "b", "c"}:
        ranked = sorted((q for q in rows if q[1] == g and q[3] is not None), key=lambda q: (-q[3], q[0]))[:5]
        assert [got[(g, i + 1)] for i in range(len(ranked))] == [q[0] for q in ranked]


def test_deduplicate_survivor_and_idempotence(spark):
    rows = [Row(id=3, k=1.0, t=None), Row(id=1, k=1.0, t=5), Row(id=1, k=1.0, t=2), Row(id=2, k=-0.0, t=1),
            Row(id=4, k=0.0, t=1), Row(id=5, k=float("nan"), t=1), Row(id=6, k=float("nan"), t=0),
            Row(id=7, k=None, t=1), Row(id=8, k=None, t=1)]
    df = spark.createDataFrame(rows, "id long, k double, t long")
    once = deduplicate(df, ["k"], (Order("id"), Order("t", nulls_last=True)))
    got = sorted((_sort_key(r["k"]), r["id"], r["t"]) for r in once.collect())
    assert [(g[1], g[2]) for g in got] == [(7, 1), (2, 1), (1, 2), (5, 1)]
    twice = deduplicate(once, ["k"], (Order("id"), Order("t", nulls_last=True)))
    norm = lambda d: sorted((_sort_key(r["k"]), r["id"], r["t"]) for r in d.collect())
    assert norm(twice) == norm(once)


def test_correlation_and_covariance_match_numpy(spark):
    rnd = random.Random(5)
    pts = [(rnd.random(), rnd.random() * 3 + 1) for _ in range(200)]
    df = spark.createDataFrame([(a, b, a * 2 + b, 1.0) for a, b in pts], "a double, b double, c double, k double")
    corr = {(r["column_a"], r["column_b"]): r for r in correlations(df, ["a", "b", "c", "k"]).collect()}
    arr = np.array([[a, b, a * 2 + b] for a, b in pts])
    assert corr[("a", "c")]["correlation"] == pytest.approx(np.corrcoef(arr[:, 0], arr[:, 2])[0, 1])
    assert corr[("a", "k")]["correlation"] is None and corr[("a", "b")]["pairs"] == 200
    cov = {(r["column_a"], r["column_b"]): r["covariance"] for r in covariance(df, ["a", "b", "c"]).collect()}
    assert cov[("b", "c")] == pytest.approx(np.cov(arr[:, 1], arr[:, 2])[0, 1])
    assert cov[("b", "c")] == cov[("c", "b")]


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [("s1", i % 37) for i in range(500)] + [("s2", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "site string, rid long")
    out = {r["__g"]: r for r in approx_distinct(df, F.col("site"), "rid").collect()}
    assert out["s1"]["distinct_readings"] == 37 and out["s1"]["rows"] == 500
    assert abs(out["s2"]["distinct_readings"] - 5000) <= 250


def test_validate_types_counts_values_a_cast_would_reject(spark):
    from strata.operators.quality import validate_types

    # Text values made up for the test: numbers, junk and blanks.
    df = spark.createDataFrame([("1.5", "7"), ("abc", "x"), ("", None), (None, "12")], "a string, b string")
    out = {r["column_name"]: (r["checked"], r["invalid"]) for r in validate_types(df, [("a", "double"), ("b", "int")]).collect()}
    assert out == {"a": (3, 2), "b": (3, 1)}


def test_sort_rows_puts_null_first_and_nan_last(spark):
    from strata.operators.clean import sort_rows

    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,), (-2.0,)], "v double")
    got = [r["v"] for r in sort_rows(df, ["v"]).collect()]
    assert got[0] is None and got[1:3] == [-2.0, 1.0] and math.isnan(got[3])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_raises_on_a_value_it_cannot_cast(spark, ansi):
    from strata.operators.clean import conform

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("7", 3), (None, None)], "a string, b long")
        assert [tuple(r) for r in conform(good, [("b", "int"), ("a", "int")]).collect()] == [(3, 7), (None, None)]
        for bad in [("seven", 3), ("7", 2 ** 40)]:
            with pytest.raises(Exception, match="cannot be cast"):
                conform(spark.createDataFrame([bad], "a string, b long"), [("a", "int"), ("b", "int")]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
