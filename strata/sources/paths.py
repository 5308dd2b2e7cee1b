"""Where jobs put durable intermediate data: the shared folder the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, `spark.checkpoint.dir`; a local session may use its warehouse folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared folder (not created yet)."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, in any storage Spark can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into durable storage and continue from there, cutting its lineage.

    Uses Spark's reliable checkpoint (files in `spark.checkpoint.dir`, which survive
    the loss of an executor); without a checkpoint folder the rows are written as
    Parquet under the shared folder and read back.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None):
        try:
            return df.checkpoint(eager=True)
        except Exception as exc:
            # The setting was given after the context started, so the context has no folder.
            if "checkpoint directory" not in str(exc).lower():
                raise
    path = new_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored in `folder` (a distributed scan that keeps every row)."""
    from strata.sources.tables import ingest

    return ingest(spark, f"{folder.rstrip('/')}/{name}.parquet", format="parquet")
