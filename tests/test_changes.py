"""Versions, change feeds, incremental summaries, repairs and predictions on small invented readings."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators import versions
from strata.plans import catalog_jobs, jobs
from strata.sources.csv_files import file_bronze_rows, repaired_rows
from strata.spec import DEFAULT_RUN_AT, MEASURES

NAN = float("nan")
DAY = lambda n: datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(days=n)
DELIVERIES = "reading_id long, v double, target long, ingested_at timestamp"
CORRECTIONS = "correction_id long, reading_id long, op string, v double, target long, changed_at timestamp"


def test_values_that_return_are_a_version_of_their_own(spark):
    deliveries = spark.createDataFrame(
        [(1, 1.0, 0, DAY(0)), (1, 2.0, 0, DAY(1)), (1, 1.0, 0, DAY(2)), (1, 1.0, 0, DAY(3)), (1, 1.0, 0, DAY(3)),
         (2, NAN, None, DAY(0)), (2, NAN, None, DAY(1)), (2, None, None, DAY(1)), (3, 1.0, 0, DAY(0)), (3, 1.0, 0, DAY(4))], DELIVERIES)
    corrections = spark.createDataFrame([(1, 3, "upsert", 1.0, 0, DAY(2)), (2, 9, "delete", None, None, DAY(2))], CORRECTIONS)
    rows = versions.version_history(deliveries, corrections, "reading_id", ["v", "target"]).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.reading_id, r.version)):
        got.setdefault(r.reading_id, []).append(str(r.v))
    assert got == {1: ["1.0", "2.0", "1.0"], 2: ["nan", "None", "nan"], 3: ["1.0", "1.0", "1.0"]}


def test_applying_the_feed_gives_the_later_state(spark):
    rng = random.Random(2)
    value = lambda: rng.choice([None, NAN, 0.0, -0.0, 1.0, 2.0])
    deliveries = spark.createDataFrame([(rng.randrange(60), value(), rng.choice([0, 1, None]), DAY(rng.randrange(20)))
                                        for _ in range(150)], DELIVERIES)
    corrections = spark.createDataFrame([(i, rng.randrange(70), rng.choice(["upsert", "upsert", "delete"]), value(), 1,
                                          DAY(rng.randrange(20))) for i in range(60)], CORRECTIONS)
    values = ["v", "target"]

    def state(at):
        base = versions.latest_row(deliveries.filter(F.col("ingested_at") <= at), "reading_id", ["ingested_at", *values])
        merged = versions.apply_corrections(base, corrections.filter(F.col("changed_at") <= at), "reading_id", values)
        return {r.reading_id: (str(r.v).replace("-0", "0"), r.target) for r in merged.collect()}

    before, after = state(DAY(8)), state(DAY(14))
    feed = versions.change_feed(versions.states_at(deliveries, corrections, "reading_id", values, [DAY(8), DAY(14)]),
                                "reading_id", values).collect()
    assert {r.change for r in feed} == {"insert", "update", "delete"}
    for r in feed:
        assert (r.reading_id in before, r.reading_id in after) == {"insert": (False, True), "update": (True, True),
                                                                  "delete": (True, False)}[r.change]
        new = (str(r.v).replace("-0", "0"), r.target)
        assert before.get(r.reading_id) != new
        before.pop(r.reading_id, None) if r.change == "delete" else before.update({r.reading_id: new})
    assert before == after


# Uploaded lines with faults made up for the test, and whether they have one clear reading.
FAULTY = [("1,A,2026-03-01T10:00:00,5.1cm,3,1,0.2 CM,0,x", True), ("2,A,01/02/2026 10:30,5,3,1,.2,1.0,x", True),
          ("3,A,31/02/2026 10:30,5,3,1,.2,1,x", False), ("4,A,,5,3,1,.2,1.5,x", False), ("5,A,,5 mm,3,1,.2cm,1,x", False),
          ("6,A,1/2/2026 10:30,5,3,1,.2,1,x", False), ("7,A,,cm,3,1,.2,1,x", False), ("8,A,,5,3,1,.2cm", False),
          ("9,A,01/02/2026 24:30,5,3,1,.2,1,x", False), (" 10 ,A,, 5.5 cm ,NA,,.2,-1.00,x", True)]


def test_only_clear_faults_are_repaired(spark):
    header = "reading_id,site_code,measured_at,sepal_length_cm,sepal_width_cm,petal_length_cm,petal_width_cm,target,species"
    lines = [header, *[line for line, _ in FAULTY], "11,A,,5,3,1,.2,1,x"]
    files = spark.createDataFrame([("f", i, line, DAY(0)) for i, line in enumerate(lines, 1)],
                                  "file_name string, line_no long, line string, received_at timestamp")
    valid, rejected = file_bronze_rows(files, DAY(0))
    assert [r.line_no for r in valid.collect()] == [12] and rejected.count() == len(FAULTY)
    rows = {r.line_no: r for r in repaired_rows(files, rejected, DAY(0)).collect()}
    assert sorted(rows) == [i for i, (_, clear) in enumerate(FAULTY, 2) if clear]
    assert (rows[2].sepal_length_cm, rows[2].petal_width_cm, rows[3].target, rows[11].target) == (5.1, 0.2, 1, -1)
    assert rows[3].measured_at.astimezone(timezone.utc) == datetime(2026, 2, 1, 10, 30, tzinfo=timezone.utc)


def test_a_second_repair_adds_nothing(spark, small):
    added = catalog_jobs.csv_quarantine_repair(spark, small)
    run = catalog_jobs.own_refinery(spark, "repair")
    bronze, quarantine = (spark.table(f"{run.namespace}.{t}") for t in ("bronze_file_readings", "quarantine_file_lines"))
    before = bronze.count(), quarantine.count()
    assert added.count() > 0
    assert catalog_jobs.quarantine_repair(spark, run, jobs.reading_files(spark, small), DEFAULT_RUN_AT).count() == 0
    assert (spark.table(f"{run.namespace}.bronze_file_readings").count(),
            spark.table(f"{run.namespace}.quarantine_file_lines").count()) == before
    assert before[0] + before[1] == jobs.csv_file_rows(spark, small).count() + jobs.csv_quarantine(spark, small).count()


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_unknown_species_are_predicted_from_measures(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = jobs.predict_unknown_species(spark, folder).collect()
    raw = jobs.readings(spark, folder)
    assert len(rows) == raw.filter("target is null or target not in (0, 1, 2)").count()
    by_measures, agree, named = {}, 0, 0
    for r in rows:
        given = [r[m] for m in MEASURES]
        p = {"setosa": r.p_setosa, "versicolor": r.p_versicolor, "virginica": r.p_virginica}
        if any(m is None or m != m or abs(m) == float("inf") for m in given):
            assert r.predicted_species is None and set(p.values()) == {None}
            continue
        assert abs(sum(p.values()) - 1) < 1e-9 and p[r.predicted_species] == max(p.values())
        assert by_measures.setdefault(tuple(given), p) == p
        label = (r.species_label or "").strip().lower().removeprefix("i. ").strip()
        named += label in p
        agree += label == r.predicted_species
    assert named < 100 or agree >= 0.85 * named
