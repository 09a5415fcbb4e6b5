"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnwise.sources.tables import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
