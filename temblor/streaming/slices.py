"""Bounded batches of a Parquet log whose files can have any size.

Spark's file stream hands out whole files, so a large file would be one unbounded batch. Here a
small list stands between the two: it names ranges of rows of the log's files, and is itself the stream.
Each list file holds one range, or as many small ones as fit in a batch: a log of many small files
then takes as many batches as its rows need, not one for each file. The stream's checkpoint then tells which range comes next, so a
restart goes on inside a file. A batch reads its ranges alone: their arrival times let Spark
skip all other row groups of a large file.
"""

from __future__ import annotations

import json
import time
from collections import Counter
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .runner import drain

#: Most rows of a range, and of a batch of small ranges.
SLICE_ROWS = 1_000_000
#: Most rows of a batch that one task gets. Spark gives a row group to one task, and a whole batch may lie in one.
TASK_ROWS = 25_000
SLICES = schemas.schema(("path", "string"), ("first_row", "bigint"), ("last_row", "bigint"), ("first_ms", "bigint"), ("last_ms", "bigint"), ("whole", "boolean"))


def list_slices(spark: SparkSession, log_path: str, folder: str, rows: int = SLICE_ROWS, packed: bool = False) -> int:
    """Add the ranges of files that ``folder`` doesn't list yet, oldest arrivals first; returns how many list files that took.

    A list file names one range or, if ``packed``, consecutive ranges of at most ``rows`` rows together.

    It reads one column of new files only. Files already listed must not change.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(hadoop.Path(folder))
    listed = spark.read.schema(SLICES).json(folder)
    known = {r.path for r in listed.select("path").distinct().collect()}
    n_listed = listed.select("_metadata.file_path").distinct().count()
    plain = lambda path: hadoop.Path(unquote(path)).toString()  # Spark writes one path in several ways
    new = [f for f in map(plain, spark.read.schema(schemas.MESSAGES).parquet(log_path).inputFiles()) if f not in known]
    if not new:
        return 0
    at = spark.read.schema(schemas.MESSAGES).parquet(*new).select("arrival_ms", "_metadata.file_path", "_metadata.row_index")
    dated = F.count("arrival_ms") == F.count(F.lit(1))  # rows without an arrival time fit no range of times
    ranges = at.groupBy("file_path", F.expr(f"row_index div {rows}")).agg(
        F.min("row_index").alias("first_row"), F.max("row_index").alias("last_row"),
        F.when(dated, F.min("arrival_ms")).alias("first_ms"), F.when(dated, F.max("arrival_ms")).alias("last_ms"),
    )
    found = ranges.orderBy(F.col("first_ms").asc_nulls_first(), "file_path", "first_row").collect()
    ranges_of = Counter(row.file_path for row in found)
    lists, room = [], 0
    for row in found:
        n_rows = row.last_row - row.first_row + 1
        if not packed or n_rows > room:
            lists.append([])
            room = rows
        room -= n_rows
        lists[-1].append(json.dumps(row.asDict() | {"path": plain(row.file_path), "whole": ranges_of[row.file_path] == 1}))
    for number, lines in enumerate(lists, n_listed):
        # Hidden until complete, so a stream never sees half a list.
        hidden, final = (hadoop.Path(folder, f"{prefix}{number:012d}.json") for prefix in ("_", ""))
        out = files.create(hidden, True)
        out.write(bytearray("\n".join(lines).encode()))
        out.close()
        files.rename(hidden, final)
        time.sleep(0.002)  # the stream takes files by their time
    return len(lists)


def slice_stream(spark: SparkSession, folder: str, per_batch: int = 1) -> DataFrame:
    """The stream of listed ranges, ``per_batch`` list files at a time."""
    return spark.readStream.schema(SLICES).option("maxFilesPerTrigger", per_batch).json(folder)


def read_slices(spark: SparkSession, ranges: DataFrame) -> DataFrame:
    """The log rows of a batch of ranges, dealt evenly to tasks: judging a message costs far more than moving it."""
    parts = ranges.collect()
    whole = [r.path for r in parts if r.whole]
    rows = spark.read.schema(schemas.MESSAGES).parquet(*whole) if whole else spark.createDataFrame([], schemas.MESSAGES)
    for r in (r for r in parts if not r.whole):
        one = spark.read.schema(schemas.MESSAGES).parquet(r.path).where(F.col("_metadata.row_index").between(r.first_row, r.last_row))
        rows = rows.unionByName(one if r.first_ms is None else one.where(F.col("arrival_ms").between(r.first_ms, r.last_ms)))
    tasks = -(-sum(r.last_row - r.first_row + 1 for r in parts) // TASK_ROWS)
    return rows.repartition(tasks) if tasks > 1 else rows


def drain_log(
    spark: SparkSession, log_path: str, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str,
    max_files: int | None = None, rows: int = SLICE_ROWS,
) -> None:
    """Process the log's new rows with ``handle`` in batches of at most ``rows`` rows, however many files
    they fill; with ``max_files``, in batches of so many files or parts of large files."""
    folder = f"{checkpoint}-slices"
    list_slices(spark, log_path, folder, rows, packed=max_files is None)
    drain(slice_stream(spark, folder, max_files or 1), lambda batch, number: handle(read_slices(spark, batch), number), checkpoint, name)
