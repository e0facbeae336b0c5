"""The service's own stores: raw archive, message log, lake, quarantine, staging and
the events table, each a Parquet location under one deployment root.

Every append-style store is written in tagged slices, ``<store>/batch=<tag>/...``.
A writer overwrites only its own slice, so a replayed stream batch (same tag)
replaces what it wrote before instead of adding a second copy, and checks for
"already stored" rows read every slice except the writer's own.

- archive: slices partitioned by ``fetch_date``; a snapshot name is stored once.
- message log: ``value``, ``arrival_ms``.
- lake: the nine typed columns, partitioned by event month; duplicates kept.
- quarantine: rejected messages with their raw value and reason.
- staging: the seven serving columns, replaced by each load (not sliced).
- events: the serving table, partitioned by event month; one row per id.
- log position: the last messages that runs have loaded from a log.
- stage counts: how many rows each stage of each run handled.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from .. import schemas
from .storage import folder_names, path_exists, read_parquet, read_parquet_or_empty, write_counted

BATCH = "batch"
SEED = "seed"
#: Most rows that one task writes where their number is known. Sorting and encoding them takes far longer than their size suggests.
WRITE_ROWS = 100_000


def _stored(schema: StructType, date_col: str | None) -> StructType:
    fields = [f for f in schema.fields if f.name != date_col]
    extra = [StructField(BATCH, StringType(), True)]
    if date_col:
        extra.append(StructField(date_col, DateType(), True))
    return StructType(fields + extra)


@dataclass(frozen=True)
class Store:
    """One sliced Parquet store: its logical schema and optional date partition.

    ``date_col`` is a partition column derived from timestamp column ``date_of``, by day
    or by month. Rows are rebalanced on it before writing (a few files per partition,
    with skewed partitions split by adaptive execution) and sorted by ``date_of`` inside
    files, so time filters skip row groups.
    """

    path: str
    schema: StructType
    date_col: str | None = None
    date_of: str | None = None
    monthly: bool = False
    base: str | None = None

    @property
    def stored_schema(self) -> StructType:
        return _stored(self.schema, self.date_col)

    def read(self, spark: SparkSession, exclude_tag: str | None = None, since: Column | None = None) -> DataFrame:
        """All rows of the store: its base table (if any) and every slice, optionally
        without one writer's slice, or only rows whose time is ``since`` or later."""
        df = read_parquet_or_empty(spark, self.path, self.stored_schema)
        if exclude_tag is not None:
            df = df.where(F.col(BATCH) != F.lit(exclude_tag))
        if since is not None and self.date_col:  # named after the time's own filter, so that Spark skips whole partitions
            df = df.where(F.col(self.date_col) >= (F.trunc(since, "month") if self.monthly else F.to_date(since)))
        df = df.select(*self.schema.fieldNames())
        if self.base is not None:
            df = self.read_base(spark).unionByName(df)
        return df if since is None else df.where(F.col(self.date_of) >= since)

    def read_base(self, spark: SparkSession) -> DataFrame:
        """The rows of the base table alone."""
        return read_parquet(spark, self.base, self.schema)

    def read_slices(self, spark: SparkSession, tags: list[str]) -> DataFrame:
        """The rows of some slices alone."""
        df = read_parquet_or_empty(spark, self.path, self.stored_schema)
        return df.where(F.col(BATCH).isin(tags)).select(*self.schema.fieldNames())

    def slice_names(self, spark: SparkSession) -> list[str]:
        """Tags of all slices, empty ones too, from the names of their folders."""
        return [name.removeprefix(f"{BATCH}=") for name in folder_names(spark, self.path) if name.startswith(f"{BATCH}=")]

    def tags(self, spark: SparkSession) -> list[str]:
        """Tags of the slices that hold rows, in order; there is one per run that wrote some."""
        slices = read_parquet_or_empty(spark, self.path, self.stored_schema).select(BATCH).distinct()
        return sorted(row[BATCH] for row in slices.collect())

    def slice_count(self, spark: SparkSession) -> int:
        """How many slices hold rows."""
        return len(self.tags(spark))

    def is_complete(self, spark: SparkSession, tag: str) -> bool:
        """Whether slice ``tag`` was written to its end, with or without rows."""
        return path_exists(spark, os.path.join(self.path, f"{BATCH}={tag}", "_SUCCESS"))

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path) or (self.base is not None and path_exists(spark, self.base))

    def read_slice(self, spark: SparkSession, tag: str) -> DataFrame:
        df = read_parquet_or_empty(spark, self.path, self.stored_schema)
        return df.where(F.col(BATCH) == F.lit(tag)).select(*self.schema.fieldNames())

    def partition_value(self) -> Column:
        day = F.to_date(F.col(self.date_of))
        return F.trunc(day, "month") if self.monthly else day

    def write_slice(self, rows: DataFrame, tag: str, n_rows: int | None = None) -> int:
        """Replace slice ``tag`` with ``rows``; returns the number of rows written.

        With their number given as ``n_rows``, rows of a dated store are dealt to tasks by time, so
        that many rows of one month don't wait for one task. It reads ``rows`` twice: keep them.
        """
        cols = [F.col(c) for c in self.schema.fieldNames() if c != self.date_col]
        target = os.path.join(self.path, f"{BATCH}={tag}")
        if not self.date_col:
            return write_counted(rows.select(*cols), target, "overwrite")
        dated = rows.select(*cols, self.partition_value().alias(self.date_col))
        if n_rows is None or n_rows <= WRITE_ROWS:
            dealt = dated.hint("rebalance", self.date_col)
        else:  # the hash parts rows of the same time
            dealt = dated.repartitionByRange(-(-n_rows // WRITE_ROWS), self.date_of, F.xxhash64(*cols))
        return write_counted(dealt.sortWithinPartitions(self.date_col, self.date_of), target, "overwrite", [self.date_col])


@dataclass(frozen=True)
class Stores:
    """Locations of one deployment's stores under ``root``.

    ``lake_base`` and ``events_base`` name existing read-only tables (the lake's and
    the events table's history so far). They are read as the bottom layer of those
    stores and never copied or written; new rows go to slices under ``root``.
    """

    root: str
    lake_base: str | None = None
    events_base: str | None = None

    @property
    def archive(self) -> Store:
        return Store(os.path.join(self.root, "archive"), schemas.ARCHIVE, "fetch_date", "fetched_at")

    @property
    def log(self) -> Store:
        return Store(os.path.join(self.root, "message_log"), schemas.LOG)

    @property
    def lake(self) -> Store:
        return Store(
            os.path.join(self.root, "lake"), schemas.LAKE, "event_month", "event_time", monthly=True, base=self.lake_base
        )

    @property
    def quarantine(self) -> Store:
        return Store(os.path.join(self.root, "quarantine"), schemas.QUARANTINE)

    @property
    def events(self) -> Store:
        return Store(
            os.path.join(self.root, "events"), schemas.EVENTS, "event_month", "event_time", monthly=True,
            base=self.events_base,
        )

    @property
    def position(self) -> Store:
        return Store(os.path.join(self.root, "log_position"), schemas.POSITION)

    @property
    def counts(self) -> Store:
        return Store(os.path.join(self.root, "stage_counts"), schemas.STAGE_COUNTS)

    def record(self, spark: SparkSession, run_id: str, as_of: datetime, counts: dict[str, int]) -> None:
        """Store how many rows each stage of a run handled; a run that is repeated under its id replaces its own."""
        rows = [(run_id, as_of, stage, n) for stage, n in counts.items()]
        self.counts.write_slice(spark.createDataFrame(rows, schemas.STAGE_COUNTS).coalesce(1), run_id)

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "staging")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def _ensure(spark: SparkSession, store: Store) -> bool:
    if store.exists(spark):
        return False
    store.write_slice(spark.createDataFrame([], store.schema), SEED)
    return True


def setup(spark: SparkSession, stores: Stores) -> dict[str, bool]:
    """Create the lake, quarantine, staging and events stores when absent.

    A store exists when its folder or its base table does; existing stores are not
    touched, so a second setup changes nothing. Returns which stores were created.
    """
    created = {
        "events": _ensure(spark, stores.events),
        "lake": _ensure(spark, stores.lake),
        "quarantine": _ensure(spark, stores.quarantine),
    }
    if path_exists(spark, stores.staging):
        created["staging"] = False
    else:
        truncate_staging(spark, stores.staging)
        created["staging"] = True
    return created


# -- staging ---------------------------------------------------------------------------


def replace_staging(rows: DataFrame, path: str) -> int:
    """Replace the staging table's rows; returns how many were staged."""
    return write_counted(rows.select(*schemas.STAGING_COLUMNS), path, "overwrite")


def truncate_staging(spark: SparkSession, path: str) -> None:
    """Empty staging, keeping its schema."""
    spark.createDataFrame([], schemas.STAGING).write.mode("overwrite").parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, schemas.STAGING)

