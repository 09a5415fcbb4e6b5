"""Table helpers: working folders and named tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints of this session.

    It is the cluster's ``spark.checkpoint.dir``, which every executor sees.  A
    local session, whose executors share the driver's disk, may leave it unset
    and then uses its warehouse folder; a cluster session may not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's checkpoint
    folder when one is configured, else use one under :func:`work_root`."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier version
    whole, and return the stored table read back (which cuts the lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL clients, replacing an earlier
    registration."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
