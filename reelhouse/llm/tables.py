"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a new folder under `spark.checkpoint.dir` and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before the table, and a table that is read twice is computed once.
    """
    path = _new_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_path(spark: SparkSession) -> str:
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def shared_folder(df: DataFrame) -> str:
    """A new path under `spark.checkpoint.dir`, for files in a format of their own."""
    return _new_path(df.sparkSession)
