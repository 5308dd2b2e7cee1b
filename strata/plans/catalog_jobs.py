"""Named jobs that write tables: the layer refresh, table metadata, audits, incremental loads and exports.

Tables go to the namespace `REFINERY_NAMESPACE` of the session catalog; when the
namespace does not exist yet it is created in a fresh folder under the session's
shared folder (`spark.checkpoint.dir`, else the warehouse).  Each job returns what
it wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import decode_labels
from strata.plans import descriptions as D
from strata.operators.ranking import join_small
from strata.operators.versions import apply_corrections
from strata.plans.incremental_summary import SummaryState, add_arrivals, read_summary
from strata.plans.jobs import VERSION_VALUES, bronze_rows, latest_deliveries, readings, reading_files
from strata.plans.layers import bronze, bronze_columns
from strata.plans.refresh import (Refinery, append_run_log, prepare_namespace, refresh_from_bronze, run_pipeline,
                                  write_bronze, write_features, write_silver, write_summary)
from strata.sources import csv_files
from strata.sources.export import export_by_date, read_export
from strata.sources.incremental import append_increment, read_increments
from strata.sources.paths import materialize, new_folder, read_source
from strata.sources.tables import (audit_tables as audit, comment_columns, comment_table, overwrite_table,
                                   preview, read_comments, read_properties, read_table, set_properties)
from strata.spec import DEFAULT_RUN_AT, DEFAULT_SPEC as SPEC

REFINERY_NAMESPACE = "spark_catalog.strata_refinery"


def refinery(spark: SparkSession, at: datetime = DEFAULT_RUN_AT, format: str = "parquet") -> Refinery:
    """The refinery's namespace, created in a fresh shared folder when missing."""
    run = Refinery(REFINERY_NAMESPACE, at, format)
    prepare_namespace(spark, run.namespace)
    return run


def own_refinery(spark: SparkSession, job: str, **table_names: str) -> Refinery:
    """A refinery in the job's own namespace, so that no other job replaces its tables; layers may be renamed."""
    spec = replace(SPEC, table_names={**SPEC.table_names, **table_names})
    run = Refinery(f"{REFINERY_NAMESPACE}_{job}", DEFAULT_RUN_AT, spec=spec)
    prepare_namespace(spark, run.namespace)
    return run


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze table with every raw reading; returns the table read back."""
    run = refinery(spark)
    return read_table(spark, write_bronze(spark, readings(spark, folder), run))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze, then clean it into the silver table; returns silver read back."""
    run = refinery(spark)
    write_bronze(spark, readings(spark, folder), run)
    return read_table(spark, write_silver(spark, run))


def _through_silver(spark: SparkSession, folder: str) -> Refinery:
    """Refresh bronze and silver; returns the run."""
    run = refinery(spark)
    write_bronze(spark, readings(spark, folder), run)
    write_silver(spark, run)
    return run


def gold_species_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze and silver, write the species summary; returns it read back."""
    run = _through_silver(spark, folder)
    return read_table(spark, write_summary(spark, run)).orderBy(SPEC.code)


def gold_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze and silver, write the feature table; returns it read back."""
    run = _through_silver(spark, folder)
    return read_table(spark, write_features(spark, run))


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """All four layers in order; returns the audit of the written tables."""
    run = refinery(spark)
    return run_pipeline(spark, readings(spark, folder), run)


def refresh_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh with its run log; returns the log rows this run appended (without the run id)."""
    run = refinery(spark)
    log_table = f"{run.namespace}.refresh_log"
    audit = run_pipeline(spark, readings(spark, folder), run)
    run_id = append_run_log(audit, run, log_table)
    return read_table(spark, log_table).filter(F.col("run_id") == run_id).drop("run_id")


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the four tables and re-read each one: row count, column count and schema."""
    run = refinery(spark)
    run_pipeline(spark, readings(spark, folder), run)
    return audit(spark, run.tables)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten silver rows in (measures, species) order."""
    run = _through_silver(spark, folder)
    return preview(read_table(spark, run.table("silver")), SPEC.dedup_key).select("reading_id", *SPEC.dedup_key)


def overwrite_table_safely(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a table holding other columns with the bronze rows; returns the table read back."""
    run = refinery(spark)
    name = f"{run.namespace}.overwrite_target"
    older = readings(spark, folder).select("reading_id", F.lit("previous").alias("note"))
    overwrite_table(older, name, run.format, comment="previous content")
    overwrite_table(bronze_rows(spark, folder), name, run.format, comment=D.BRONZE_COMMENT)
    return read_table(spark, name)


# Property values with quotes and non-ASCII text, which must read back unchanged.
EXAMPLE_PROPERTIES = {"steward": "flower lab", "note": "it's \"checked\" daily", "label": "Blüte ✓"}


def table_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze, set properties with quotes and non-ASCII text, and read them back."""
    run = refinery(spark)
    name = write_bronze(spark, readings(spark, folder), run)
    set_properties(spark, name, EXAMPLE_PROPERTIES)
    return read_properties(spark, name, list(EXAMPLE_PROPERTIES))


def table_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comment the bronze table and its columns (lenient: a missing column only warns); read them back."""
    run = refinery(spark)
    name = write_bronze(spark, readings(spark, folder), run)
    comment_table(spark, name, D.BRONZE_COMMENT + " It's refreshed daily.")
    comment_columns(spark, name, {**D.BRONZE_COLUMN_COMMENTS, "not_a_column": "ignored"}, strict=False)
    return read_comments(spark, name)


def csv_file_ingest(spark: SparkSession, folder: str, at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Load the valid lines of the uploaded files into a bronze table and the rest into a quarantine table."""
    run = refinery(spark, at)
    return read_table(spark, _write_files(spark, reading_files(spark, folder), run, at))


def _write_files(spark: SparkSession, files: DataFrame, run: Refinery, at: datetime) -> str:
    """Write valid lines to bronze and the others to quarantine; returns the name of the bronze table."""
    valid, rejected = csv_files.file_bronze_rows(files, at)
    bronze_name = overwrite_table(valid, f"{run.namespace}.bronze_file_readings", run.format,
                                  comment="Bronze rows loaded from uploaded CSV files.")
    overwrite_table(rejected, f"{run.namespace}.quarantine_file_lines", run.format, comment=D.QUARANTINE_COMMENT)
    return bronze_name


def quarantine_repair(spark: SparkSession, run: Refinery, files: DataFrame, at: datetime) -> DataFrame:
    """Move quarantined lines whose fault has one clear reading to the bronze table of uploaded lines.

    Returns the lines moved in this run.  Lines that bronze holds already are not added again, so a
    repeated run, or one after a stop between the two writes, adds nothing twice.
    """
    bronze_name, quarantine_name = (f"{run.namespace}.{table}" for table in ("bronze_file_readings", "quarantine_file_lines"))
    line = ["file_name", "line_no"]
    quarantined = read_table(spark, quarantine_name)
    repaired = materialize(csv_files.repaired_rows(files, quarantined, at))
    added = materialize(join_small(repaired, read_table(spark, bronze_name).select(*line), line, how="left_anti"))
    added.write.format(run.format).mode("append").saveAsTable(bronze_name)
    overwrite_table(join_small(quarantined, repaired.select(*line), line, how="left_anti"), quarantine_name, run.format,
                    comment=D.QUARANTINE_COMMENT)
    return added


def csv_quarantine_repair(spark: SparkSession, folder: str, at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Load the uploaded files, then recover quarantined lines with a unit suffix, a fraction of zero or another
    date form; returns the recovered lines as bronze holds them after a second, empty repair."""
    run, files = own_refinery(spark, "repair"), reading_files(spark, folder)
    _write_files(spark, files, run, at)
    added = quarantine_repair(spark, run, files, at)
    quarantine_repair(spark, run, files, at)
    line = ["file_name", "line_no"]
    return join_small(read_table(spark, f"{run.namespace}.bronze_file_readings"), added.select(*line), line, how="left_semi")


def current_readings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver and gold from the current readings, so that re-sends, corrections and deletions reach them;
    returns the species summary read back."""
    run = own_refinery(spark, "current", bronze="current_readings")
    current = apply_corrections(latest_deliveries(spark, folder, "source", "source_version"),
                                read_source(spark, folder, "reading_corrections"), "reading_id", VERSION_VALUES)
    refresh_from_bronze(spark, bronze(current, run.at, run.spec), run)
    return read_table(spark, run.table("summary")).orderBy(SPEC.code)


def combined_sources_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refine instrument readings and the valid lines of uploaded files together; returns silver read back."""
    run = own_refinery(spark, "combined")
    uploaded = read_table(spark, _write_files(spark, reading_files(spark, folder), run, run.at))
    rows = bronze_rows(spark, folder, run.at).unionByName(
        uploaded.withColumn("_source_version", F.lit(None).cast("string")).select(*bronze_columns(SPEC)))
    refresh_from_bronze(spark, rows, run)
    return read_table(spark, run.table("silver"))


# Readings that arrived before this time are counted in the first of two runs.
SUMMARY_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def incremental_species_summary(spark: SparkSession, folder: str, cutoff: datetime = SUMMARY_CUTOFF) -> DataFrame:
    """The species summary from two runs over newly arrived readings, the second one repeated; read back from its table."""
    run, raw = own_refinery(spark, "incremental"), readings(spark, folder)
    state = SummaryState(new_folder(spark, "species-summary"), run.spec)
    latest = raw.agg(F.max("ingested_at")).first()[0]
    add_arrivals(spark, raw, state, cutoff - timedelta(microseconds=1))
    for _ in range(2):
        if latest is not None:
            add_arrivals(spark, raw, state, latest.astimezone(timezone.utc))
        overwrite_table(read_summary(spark, state, run.at), run.table("summary"), run.format, comment=D.SUMMARY_COMMENT)
    return read_table(spark, run.table("summary")).orderBy(SPEC.code)


# Arrival cutoffs and run times of the two increments loaded by `incremental_bronze_append`.
INCREMENT_CUTOFFS = (datetime(2026, 7, 1, tzinfo=timezone.utc), datetime(2026, 10, 1, tzinfo=timezone.utc))
INCREMENT_RUN_TIMES = (datetime(2026, 7, 1, 6, tzinfo=timezone.utc), datetime(2026, 10, 1, 6, tzinfo=timezone.utc))


def incremental_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Two arrival-time increments into a bronze folder, then the second again (a no-op)."""
    target, log_path = new_folder(spark, "bronze_increments"), new_folder(spark, "bronze_increment_log")
    raw = readings(spark, folder)
    cols = [*bronze_columns(SPEC), "ingested_at"]

    def shaped(at):
        return lambda rows: _bronze_with_arrival(rows, at, cols)

    for cutoff, at in zip(INCREMENT_CUTOFFS, INCREMENT_RUN_TIMES):
        append_increment(spark, raw, "ingested_at", cutoff, target, log_path, shaped(at))
    append_increment(spark, raw, "ingested_at", INCREMENT_CUTOFFS[1], target, log_path, shaped(INCREMENT_RUN_TIMES[1]))
    return read_increments(spark, target, log_path).select(*cols)


def _bronze_with_arrival(rows: DataFrame, at: datetime, cols: list[str]) -> DataFrame:
    """Bronze rows of one increment, keeping the arrival time."""
    decoded = decode_labels(rows, SPEC.code, SPEC.mapping, SPEC.label)
    return decoded.withColumns({"_ingestion_timestamp": F.lit(at), "_source": F.col("source"),
                                "_source_version": F.col("source_version")}).select(*cols)


def partitioned_bronze_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows written to a folder partitioned by UTC measurement date, read back."""
    path = new_folder(spark, "bronze_by_date")
    export_by_date(bronze_rows(spark, folder), path)
    return read_export(spark, path).select(*bronze_columns(SPEC), "measured_date")
