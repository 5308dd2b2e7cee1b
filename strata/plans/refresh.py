"""The full refresh: build bronze, silver, the species summary and the feature table, writing each in turn.

Every step reads the table the previous step wrote, replaces its own table whole
(staged, so a failed write leaves the previous table readable), describes it and
audits it.  The first failing step raises and later steps do not run.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import key_counts, stage_totals
from strata.plans import descriptions as D
from strata.plans.layers import bronze, gold_features, gold_summary, silver
from strata.sources.paths import new_folder
from strata.sources.tables import audit_tables, ensure_namespace, overwrite_table, read_table
from strata.spec import DEFAULT_SPEC, ReadingSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refinery:
    """Where and how a refresh writes: namespace, run time, table format and column roles."""

    namespace: str
    at: datetime
    format: str = "parquet"
    spec: ReadingSpec = DEFAULT_SPEC

    def table(self, layer: str) -> str:
        return f"{self.namespace}.{self.spec.table_names[layer]}"

    @property
    def tables(self) -> list[str]:
        return [self.table(layer) for layer in ("bronze", "silver", "summary", "features")]


def prepare_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing, by default in a fresh folder under the session's shared folder."""
    if not spark.catalog.databaseExists(namespace):
        ensure_namespace(spark, namespace, location or new_folder(spark, namespace.split(".")[-1]))


def write_bronze(spark: SparkSession, raw: DataFrame, run: Refinery) -> str:
    """Load every raw row into bronze; a failed column comment fails the step."""
    return write_bronze_rows(spark, bronze(raw, run.at, run.spec), run)


def write_bronze_rows(spark: SparkSession, rows: DataFrame, run: Refinery) -> str:
    """Replace bronze by rows that have its columns already, from whichever sources."""
    name = overwrite_table(rows, run.table("bronze"), run.format,
                           comment=D.BRONZE_COMMENT, column_comments=D.BRONZE_COLUMN_COMMENTS,
                           properties=D.BRONZE_PROPERTIES, strict_comments=True)
    _log_audit(spark, name)
    return name


def write_silver(spark: SparkSession, run: Refinery) -> str:
    """Clean bronze into silver.  Logs the NULL profile of bronze and the row counts after deduplication
    and after the NULL filter, from one aggregate over the key columns."""
    source, cols = read_table(spark, run.table("bronze")), run.spec.dedup_key
    nulls = [F.sum(F.when(F.col(c).isNull(), F.col("copies")).otherwise(0)).alias(c) for c in cols]
    log.info("%s before cleaning, with NULLs per column: %s", run.table("bronze"),
             key_counts(source, cols).agg(*stage_totals(cols).values(), *nulls).first().asDict())
    name = overwrite_table(silver(source, run.at, run.spec), run.table("silver"), run.format,
                           comment=D.SILVER_COMMENT, column_comments=D.SILVER_COLUMN_COMMENTS, strict_comments=False)
    _log_audit(spark, name)
    return name


def write_summary(spark: SparkSession, run: Refinery) -> str:
    source = read_table(spark, run.table("silver"))
    name = overwrite_table(gold_summary(source, run.at, run.spec), run.table("summary"), run.format,
                           comment=D.SUMMARY_COMMENT)
    _log_audit(spark, name)
    return name


def write_features(spark: SparkSession, run: Refinery) -> str:
    """Build the feature table; comment failures only warn; the audit reports rows and distinct species."""
    source = read_table(spark, run.table("silver"))
    name = overwrite_table(gold_features(source, run.at, run.spec), run.table("features"), run.format,
                           comment=D.FEATURES_COMMENT, column_comments=D.FEATURE_COLUMN_COMMENTS,
                           strict_comments=False)
    written = read_table(spark, name).agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct(run.spec.label).alias("species")).first()
    log.info("%s: %s rows, %s species", name, written["rows"], written["species"])
    return name


def _log_audit(spark: SparkSession, name: str) -> None:
    for row in audit_tables(spark, [name]).collect():
        log.info("audit %s", row.asDict())


def run_pipeline(spark: SparkSession, raw: DataFrame, run: Refinery, location: str | None = None,
                 log_table: str | None = None) -> DataFrame:
    """Full refresh in order (bronze, silver, summary, features); returns the audit of the four tables.

    A failing step raises at once, so later steps never run on a stale input.  With
    `log_table`, a successful run appends its audit rows, its run time and a run id to
    that table, a history of every refresh.
    """
    return refresh_from_bronze(spark, bronze(raw, run.at, run.spec), run, location, log_table)


def refresh_from_bronze(spark: SparkSession, rows: DataFrame, run: Refinery, location: str | None = None,
                        log_table: str | None = None) -> DataFrame:
    """`run_pipeline` for rows that have the bronze columns already, from whichever sources."""
    prepare_namespace(spark, run.namespace, location)
    write_bronze_rows(spark, rows, run)
    write_silver(spark, run)
    write_summary(spark, run)
    write_features(spark, run)
    audit = audit_tables(spark, run.tables)
    if log_table:
        append_run_log(audit, run, log_table)
    return audit


def append_run_log(audit: DataFrame, run: Refinery, log_table: str) -> str:
    """Append one row per written table, with the run time and a fresh run id; returns the run id."""
    run_id = uuid.uuid4().hex
    rows = audit.select(F.lit(run_id).alias("run_id"), F.lit(run.at).alias("run_at"), "table_name", "row_count",
                        "column_count", "schema")
    rows.write.format(run.format).mode("append").saveAsTable(log_table)
    return run_id
