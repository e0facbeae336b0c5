"""Session settings and run-scoped storage locations.

Every job calls :func:`configure` first: the session may come from a caller
that has not set a UTC time zone or the Parquet timestamp type, and both
change results (event dates) or performance (row-group skipping on time).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps carry no min/max statistics, so time filters would read every row group.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Texts can be long; smaller batches keep Python workers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    # JSON objects may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for run outputs and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder (which becomes the context's checkpoint
    directory, so later calls find it again); on a cluster a machine-local folder would be wrong, so an unset
    setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and chosen.isDefined():
        root = chosen.get().rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="temblor-")
    if not chosen.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def resolve_as_of(as_of: str | datetime | None) -> datetime:
    """The run time: a pinned instant, or now. Naive values are taken as UTC."""
    if as_of is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def as_of_column(as_of: str | datetime | None) -> Column:
    """``as_of`` as a timestamp literal, fixed once per run."""
    return F.lit(resolve_as_of(as_of)).cast("timestamp")


def table_path(base_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")
