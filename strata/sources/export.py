"""Date-partitioned folder exports for downstream readers that prune by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date


def export_by_date(df: DataFrame, path: str, time_col: str = "measured_at", date_col: str = "measured_date") -> None:
    """Write `df` under `path`, one partition per UTC date of `time_col` (NULL in the default partition).

    The folder's previous content is replaced.  A rebalance hint clusters rows by date
    before the write, so each task writes few partitions; AQE splits a date holding a
    large share of the rows over several tasks instead of one.
    """
    dated = df.withColumn(date_col, utc_date(time_col))
    (dated.hint("rebalance", date_col)
     .write.mode("overwrite").partitionBy(date_col).parquet(path))


def read_export(spark: SparkSession, path: str, date_col: str = "measured_date") -> DataFrame:
    """Read an export back; a filter on the date column prunes partitions."""
    return spark.read.parquet(path).withColumn(date_col, F.col(date_col).cast("date"))
