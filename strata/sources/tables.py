"""Sources and sinks in the session catalog: reads, safe overwrites, table metadata and audits."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Formats whose overwrite is transactional (the old snapshot stays readable on failure).
TRANSACTIONAL_FORMATS = {"delta", "iceberg"}


def ingest(spark: SparkSession, source: str, format: str = "parquet",
           columns: Mapping[str, str] | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read raw records with a distributed scan and keep every row.

    `columns` renames source columns (source name -> output name) and keeps only those.
    """
    reader = spark.read.format(format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(source)
    if columns:
        df = df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by its qualified name."""
    return spark.table(name)


def quote_name(name: str) -> str:
    """Quote each part of a qualified name for SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def sql_string(text: str) -> str:
    """A SQL string literal with quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing; `location` applies only on creation."""
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}{loc}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _with_column_comments(df: DataFrame, comments: Mapping[str, str], strict: bool) -> DataFrame:
    missing = [c for c in comments if c not in df.columns]
    if missing:
        msg = f"columns not in the table, comments not applied: {missing}"
        if strict:
            raise ValueError(msg)
        log.warning(msg)
    for c, text in comments.items():
        if c in df.columns:
            df = df.withMetadata(c, {**df.schema[c].metadata, "comment": text})
    return df


def overwrite_table(df: DataFrame, name: str, format: str = "parquet", comment: str | None = None,
                    column_comments: Mapping[str, str] | None = None, properties: Mapping[str, str] | None = None,
                    strict_comments: bool = True) -> str:
    """Replace a table's rows and schema whole, keeping the old table readable if the write fails.

    For non-transactional formats the rows go to a uniquely named staging table in the
    same namespace, which is described (comments, properties) before the swap: the old
    table is renamed away, the staging table renamed in, and the old one dropped.  A
    failed write leaves the previous table untouched; only its own staging data is
    left behind, under a name no reader uses.  The two renames are not one atomic
    step; after a stop between them the next overwrite first puts the old table back.  Column comments travel as field metadata, so they are written with the
    rows.  Returns the table name.
    """
    spark = df.sparkSession
    df = _with_column_comments(df, column_comments or {}, strict_comments)
    if format.lower() in TRANSACTIONAL_FORMATS:
        df.write.format(format).mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
        _describe(spark, name, comment, properties)
        return name
    restore_retired(spark, name)
    token = f"{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    staging, retired = f"{name}__staging_{token}", f"{name}__retired_{token}"
    df.write.format(format).mode("errorifexists").saveAsTable(staging)
    _describe(spark, staging, comment, properties)
    if table_exists(spark, name):
        _rename(spark, name, retired)
        try:
            _rename(spark, staging, name)
        except Exception:
            _rename(spark, retired, name)
            raise
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(retired)}")
    else:
        _rename(spark, staging, name)
    return name


def restore_retired(spark: SparkSession, name: str) -> None:
    """Where no table has the name, rename the last one back that an interrupted overwrite moved away."""
    if table_exists(spark, name):
        return
    namespace, _, table = name.rpartition(".")
    place = f" IN {quote_name(namespace)}" if namespace else ""
    names = [row["tableName"] for row in spark.sql(f"SHOW TABLES{place} LIKE {sql_string(table + '__retired_*')}").collect()]
    if names:
        _rename(spark, f"{namespace}.{max(names)}" if namespace else max(names), name)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename within the table's catalog; the new name is given without the catalog part."""
    parts = new.split(".")
    target = ".".join(parts[-2:]) if len(parts) > 2 else new
    spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(target)}")


def _describe(spark: SparkSession, name: str, comment: str | None, properties: Mapping[str, str] | None) -> None:
    if comment is not None:
        comment_table(spark, name, comment)
    if properties:
        set_properties(spark, name, properties)


def set_properties(spark: SparkSession, name: str, props: Mapping[str, str]) -> None:
    """Set key/value table properties; existing other properties are kept."""
    body = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({body})")


def read_properties(spark: SparkSession, name: str, keys: Sequence[str]) -> DataFrame:
    """The given property keys of a table as read back: (property, value)."""
    shown = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}")
    return (shown.filter(F.col("key").isin(list(keys)))
            .select(F.col("key").alias("property"), F.col("value").alias("value")))


def comment_table(spark: SparkSession, name: str, text: str) -> None:
    spark.sql(f"COMMENT ON TABLE {quote_name(name)} IS {sql_string(text)}")


def comment_columns(spark: SparkSession, name: str, comments: Mapping[str, str], strict: bool = True) -> list[str]:
    """Comment columns one statement at a time; returns the warnings.

    In strict mode any failure (such as a column missing from the table) raises after
    the other comments are applied; otherwise it is logged and returned.
    """
    warnings = []
    present = set(spark.table(name).columns)
    for c, text in comments.items():
        if c not in present:
            warnings.append(f"{c}: not a column of the table")
            continue
        try:
            spark.sql(f"ALTER TABLE {quote_name(name)} ALTER COLUMN {quote_name(c)} COMMENT {sql_string(text)}")
        except Exception as exc:
            warnings.append(f"{c}: {type(exc).__name__}")
    if warnings:
        if strict:
            raise ValueError(f"column comments failed on {name}: {warnings}")
        for w in warnings:
            log.warning("column comment not applied on %s: %s", name, w)
    return warnings


def read_comments(spark: SparkSession, name: str) -> DataFrame:
    """Column comments in table order, plus a row with column_name NULL holding the table comment."""
    cols = spark.catalog.listColumns(name)
    table_comment = spark.catalog.getTable(name).description
    rows = [(i, c.name, c.description) for i, c in enumerate(cols)] + [(len(cols), None, table_comment)]
    schema = T.StructType([T.StructField("ord", T.IntegerType()), T.StructField("column_name", T.StringType()),
                           T.StructField("comment", T.StringType())])
    return spark.createDataFrame(rows, schema).orderBy("ord").select("column_name", "comment")


def schema_string(schema: T.StructType) -> str:
    """Column names and types in order, as 'name type' joined by ', '."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def audit_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Re-read each table: (table_name, row_count, column_count, schema).

    Row counts are aggregates run by Spark on each table; the column count and schema
    come from the catalog.  A missing table raises.
    """
    parts = []
    for name in names:
        df = spark.table(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(schema_string(df.schema)).alias("schema")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first n rows in a repeatable order (NULL first, NaN last)."""
    return df.orderBy(*order_by).limit(n)
