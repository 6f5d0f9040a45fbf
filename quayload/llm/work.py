"""Intermediate tables in the cluster's shared folder.

A table that several later steps read is written once as Parquet under the
session's ``spark.checkpoint.dir``, so that a lost executor costs only the
tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def shared_folder(df: DataFrame) -> str:
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def new_path(df: DataFrame, label: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{shared_folder(df)}/corpus/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a table written once in the shared folder."""
    path = new_path(df, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
