"""Parquet storage helpers: existence checks, typed reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what ``path`` holds, in order; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def path_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema (no footer inference across files)."""
    return spark.read.schema(schema).parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a directory as is, a single file as a glob
    matching only itself (the source requires a directory or a pattern)."""
    if path_is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def write_counted(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written, measured by the
    write itself through an observation (no second pass over the data)."""
    observation = Observation()
    # Static: an overwrite replaces all of ``path``, also partitions that got no new rows.
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage like a checkpoint, survives lost executors, and gives the planner
    the true size, so it broadcasts a small result by its own threshold. (A chain of
    checkpoints keeps multiplied size estimates instead, which loops of joins blow up.)
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
