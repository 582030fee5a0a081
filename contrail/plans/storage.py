"""Small helpers for the Parquet tables the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet data file, at any depth."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never one named by a caller or the data)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_table(spark: SparkSession, path: str, empty_schema: T.StructType | None = None) -> DataFrame:
    """Read a written table; an absent table reads as empty when a schema is given."""
    if empty_schema is not None and not has_data(spark, path):
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(path)
