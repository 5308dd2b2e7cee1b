"""Catalog tables, uploaded CSV lines, incremental loads and date-partitioned exports."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import csv_files
from strata.sources.export import export_by_date, read_export
from strata.sources.tables import (audit_tables, comment_columns, comment_table, ensure_namespace, overwrite_table,
                                   read_comments, read_properties, set_properties)

AT = datetime(2027, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def namespace(spark):
    name = f"spark_catalog.t_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name, os.path.join(tempfile.mkdtemp(prefix="strata-ns-"), "db"))
    return name


def test_overwrite_replaces_rows_and_schema(spark, namespace):
    name = f"{namespace}.replaced"
    overwrite_table(spark.range(5).withColumn("old", F.lit("x")), name, comment="first")
    overwrite_table(spark.range(3).select((F.col("id") * 2).alias("doubled")), name, comment="second")
    back = spark.table(name)
    assert back.columns == ["doubled"] and sorted(r[0] for r in back.collect()) == [0, 2, 4]
    assert spark.catalog.getTable(name).description == "second"


def test_failed_write_keeps_the_previous_table(spark, namespace):
    name = f"{namespace}.kept"
    overwrite_table(spark.range(4), name, comment="it's the old one", properties={"layer": "bronze"})
    failing = spark.range(10).withColumn("boom", F.raise_error(F.lit("failure made up for the test")))
    with pytest.raises(Exception):
        overwrite_table(failing, name, comment="never")
    assert spark.table(name).count() == 4
    assert spark.catalog.getTable(name).description == "it's the old one"
    assert read_properties(spark, name, ["layer"]).first()["value"] == "bronze"
    # A rerun after the failure succeeds without any cleanup.
    overwrite_table(spark.range(2), name)
    assert spark.table(name).count() == 2


def test_comments_and_properties_read_back_unchanged(spark, namespace):
    name = f"{namespace}.described"
    overwrite_table(spark.range(2).withColumn("v", F.lit(1.0)), name,
                    column_comments={"id": "the id's \"key\""})
    comment_table(spark, name, "a table's comment, with 'quotes'")
    warnings = comment_columns(spark, name, {"v": "value — ✓", "missing": "x"}, strict=False)
    assert warnings and "missing" in warnings[0]
    with pytest.raises(ValueError):
        comment_columns(spark, name, {"missing": "x"}, strict=True)
    rows = [tuple(r) for r in read_comments(spark, name).collect()]
    assert rows == [("id", "the id's \"key\""), ("v", "value — ✓"), (None, "a table's comment, with 'quotes'")]
    props = {"note": "it's \"checked\"", "label": "Blüte ✓"}
    set_properties(spark, name, props)
    assert {r["property"]: r["value"] for r in read_properties(spark, name, list(props)).collect()} == props


def test_audit_reports_rows_columns_and_schema(spark, namespace):
    name = f"{namespace}.audited"
    overwrite_table(spark.range(7).withColumn("s", F.lit("a")), name)
    row = audit_tables(spark, [name]).first()
    assert (row["row_count"], row["column_count"], row["schema"]) == (7, 2, "id bigint, s string")
    with pytest.raises(Exception):
        audit_tables(spark, [f"{namespace}.absent"]).collect()


FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType()), T.StructField("received_at", T.TimestampType())])

HEADER_A = "reading_id,site_code,measured_at,sepal_length_cm,sepal_width_cm,petal_length_cm,petal_width_cm,target,species"
HEADER_B = "reading_id,site_code,measured_at,petal_length_cm,petal_width_cm,sepal_length_cm,sepal_width_cm,species,target"

# Uploaded lines made up for the test, with the dirty forms files arrive with.
LINES = [
    ("a.csv", 1, HEADER_A + "\r"),
    ("a.csv", 2, "1,ab-1, 2026-03-01T10:00:00Z,5.1,3.5,1.4,0.2,0, Setosa\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, "2,AB-1,2026-03-01 10:00:00,NA,,1.4,0.2,1,"),
    ("a.csv", 5, "3,AB-1,2026-03-01T10:00:00Z,5.1 cm,3.5,1.4,0.2,0,setosa"),
    ("a.csv", 6, "4,AB-1,2026-03-01T10:00:00Z,5.1,3.5,1.4,0.2,1.0,setosa"),
    ("a.csv", 7, "5,AB-1,01/03/2026 10:00,5.1,3.5,1.4,0.2,2,virginica"),
    ("a.csv", 8, "x6,AB-1,2026-03-01T10:00:00Z,5.1,3.5,1.4,0.2,2,virginica"),
    ("a.csv", 9, "7,AB-1,2026-03-01T10:00:00Z,5.1,3.5,1.4"),
    ("a.csv", 10, "8,AB-1,,5.1,3.5,1.4,0.2,9,"),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, "9,CD-2,2026-04-01T00:00:00,4.0,1.2,6.3,3.3,VERSICOLOR,1"),
    ("b.csv", 3, "   "),
    ("b.csv", 4, "10,CD-2,2026-02-30T00:00:00,4.0,1.2,6.3,3.3,versicolor,1"),
]


@pytest.fixture(scope="module")
def uploaded(spark):
    received = datetime(2026, 5, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(*line, received) for line in LINES], FILE_SCHEMA)


def test_csv_lines_split_into_valid_and_quarantined(uploaded):
    valid, rejected = csv_files.file_bronze_rows(uploaded, AT)
    good = {r["reading_id"]: r for r in valid.collect()}
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in rejected.collect()}
    assert sorted(good) == [1, 2, 8, 9]
    assert good[1]["site_code"] == "ab-1" and good[1]["species_label"] == "setosa" and good[1]["species"] == "setosa"
    assert good[2]["sepal_length_cm"] is None and good[2]["sepal_width_cm"] is None and good[2]["species_label"] is None
    assert good[8]["measured_at"] is None and good[8]["species"] is None
    assert good[9]["sepal_length_cm"] == 6.3 and good[9]["petal_length_cm"] == 4.0 and good[9]["target"] == 1
    assert good[1]["measured_at"] == datetime(2026, 3, 1, 10, tzinfo=timezone.utc).astimezone().replace(tzinfo=None)
    assert bad == {("a.csv", 5): "bad_number", ("a.csv", 6): "bad_target", ("a.csv", 7): "bad_time",
                   ("a.csv", 8): "bad_reading_id", ("a.csv", 9): "field_count", ("b.csv", 4): "bad_time"}
    assert all(not line.endswith("\r") for line in (r["line"] for r in rejected.collect()))


def test_validate_types_counts_unreadable_values(uploaded):
    out = {r["column_name"]: (r["checked"], r["invalid"]) for r in csv_files.validate_types(uploaded).collect()}
    assert out["sepal_length_cm"] == (9, 2)
    assert out["target"] == (9, 1)
    assert out["measured_at"] == (8, 2)
    assert out["reading_id"] == (9, 1)


def test_header_layouts(uploaded):
    out = {r["header"]: (r["files"], r["data_lines"]) for r in csv_files.header_layouts(uploaded).collect()}
    assert out == {HEADER_A: (1, 8), HEADER_B: (1, 2)}


def test_date_export_round_trip_and_pruning(spark, capsys):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-exp-"), "out")
    rows = spark.createDataFrame(
        [(1, datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc)), (2, datetime(2026, 1, 2, 0, 30, tzinfo=timezone.utc)),
         (3, None), (3, None)], "id long, measured_at timestamp")
    export_by_date(rows, path)
    back = read_export(spark, path)
    assert sorted((r["id"], str(r["measured_date"])) for r in back.collect()) == \
        [(1, "2026-01-01"), (2, "2026-01-02"), (3, "None"), (3, "None")]
    pruned = back.filter(F.col("measured_date") == F.lit("2026-01-02").cast("date"))
    pruned.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(measured_date" in plan and pruned.count() == 1


def test_overwrite_repairs_a_stop_between_its_renames(spark):
    import uuid

    from strata.sources.tables import overwrite_table

    name = f"spark_catalog.default.swap_{uuid.uuid4().hex[:8]}"
    overwrite_table(spark.range(3), name)
    # As an interrupted overwrite leaves it: moved away, and nothing in its place.
    spark.sql(f"ALTER TABLE {name} RENAME TO {name.removeprefix('spark_catalog.')}__retired_1")
    with pytest.raises(Exception, match="broken write"):
        overwrite_table(spark.range(5).selectExpr("if(id >= 0, raise_error('broken write'), id) AS id"), name)
    assert spark.table(name).count() == 3
    overwrite_table(spark.range(5), name)
    assert spark.table(name).count() == 5
