"""Run a file-source stream to the end of its input with a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.storage import stream_source_path


#: Most bytes of files in a batch, unless their number is given.
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    """A file stream over ``path`` (a folder, or one file) taking at most ``max_files``
    files per batch, or as many as have ``BATCH_BYTES`` together, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    bound = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*bound).parquet(stream_source_path(spark, path))


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process every available batch with ``handle`` and stop. Raises the stream's
    error, leaving the checkpoint at the last committed batch for a restart."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
