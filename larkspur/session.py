"""Session settings shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and parse wall-clock times in UTC.

    Event times are epoch numbers, so the instants never depend on the zone;
    but parsing ``dd/MM/yyyy:HH:mm:ss`` text and formatting window bounds
    do, and every job defines them in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and intermediate tables must live on storage that
    every executor sees, so jobs never fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running "
            "jobs that write checkpoints or intermediate tables")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/larkspur/{job}/{uuid.uuid4().hex}"


def keep(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back.

    Cuts the lineage with files that every executor sees, so a lost executor
    costs only its own tasks.  Joins on the result shuffle both sides, which
    lets adaptive execution split a hot key.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
