"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir`.

    Only a local session without one gets a temporary folder, as all its tasks
    share the machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def kept(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared folder and read it from there."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def documents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """The documents table, only the named columns."""
    return spark.read.parquet(f"{tables}/documents.parquet").select(*columns)
