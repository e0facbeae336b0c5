"""Lake jobs: staging, validation, compaction, re-layout and revision audits."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import as_of_column, configure, resolve_as_of, run_dir
from ..functions.timefmt import epoch_ms
from ..operators import messages as msg
from ..operators.serving import limit_violation, stage, within_limits
from ..operators.survivors import (
    ORDER_TAIL,
    first_per_key,
    latest_delivery_order,
)
from ..schemas import EVENT_COLUMNS, LAKE_COLUMNS, STAGING_COLUMNS, VERSION_FIELDS
from ..sources import tables
from ..sources.stores import Stores, read_staging, replace_staging
from ..sources.storage import write_counted
from .log import judged_log

LAKE_CONSTRAINT_VIOLATIONS_SQL = """
SELECT id, place, arrival_ms, event_time,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN length(id) > 50 THEN 'id_too_long'
            ELSE 'place_too_long' END AS reason
FROM quake_lake
WHERE id IS NULL OR length(id) > 50 OR length(place) > 255
"""

LAKE_SCAN_SQL = "SELECT * FROM quake_lake"

LAKE_TO_STAGING_SQL = """
SELECT id, magnitude, place, event_time, longitude, latitude, depth
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ms ASC NULLS FIRST,
         magnitude ASC NULLS LAST, place ASC NULLS LAST, time ASC NULLS LAST,
         longitude ASC NULLS LAST, latitude ASC NULLS LAST, depth ASC NULLS LAST) AS rn
  FROM quake_lake
  WHERE length(id) <= 50 AND (place IS NULL OR length(place) <= 255))
WHERE rn = 1
"""


def lake_to_staging(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """Read the whole lake, keep one row per id (earliest delivery) and replace the
    staging table with the seven serving columns. Returns the staged rows; the stores'
    ``counts`` keep how many were read and staged."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "lake_to_staging"))
    lake = tables.lake(spark, base_dir)
    counts = {"read": lake.count(), "staged": replace_staging(stage(lake), stores.staging)}
    stores.record(spark, f"stage-{uuid.uuid4().hex[:8]}", resolve_as_of(None), counts)
    return read_staging(spark, stores.staging)


def lake_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole lake, duplicates included."""
    return tables.lake(spark, base_dir)


def lake_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lake rows (duplicates kept) that break the serving table's limits, with why."""
    lake = tables.lake(spark, base_dir).withColumn("reason", limit_violation(F.col("id"), F.col("place")))
    return lake.where(F.col("reason").isNotNull()).select("id", "place", "arrival_ms", "event_time", "reason")


def lake_exact_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the lake without whole-row duplicates (every distinct delivery kept)."""
    configure(spark)
    stores = Stores(out_dir or run_dir(spark, "lake_exact_dedup"))
    stores.lake.write_slice(tables.lake(spark, base_dir).dropDuplicates(LAKE_COLUMNS), "compacted")
    return stores.lake.read(spark)


def lake_repartition_by_date(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the lake partitioned by UTC event date, every row kept; returns the new
    table with its event_date column."""
    configure(spark)
    out_dir = out_dir or f"{run_dir(spark, 'lake_repartition')}/lake_by_date"
    lake = tables.lake(spark, base_dir)
    read = lake.count()
    rows = lake.withColumn("event_date", F.to_date("event_time"))
    # Few files per date; adaptive execution splits a date holding a large share of rows.
    laid_out = rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "event_time")
    written = write_counted(laid_out, out_dir, "errorifexists", ["event_date"])
    if written != read:
        raise RuntimeError(f"repartitioned lake has {written} rows, input {read}")
    schema = tables.lake(spark, base_dir).schema.add("event_date", "date")
    return spark.read.schema(schema).parquet(out_dir).select(*LAKE_COLUMNS, "event_date")


def lake_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose delivered values changed across lake rows: distinct versions, rows,
    and the first and last delivered magnitude and place."""
    lake = tables.lake(spark, base_dir)
    first_order = [F.col("arrival_ms").asc_nulls_first()] + [F.col(c).asc_nulls_last() for c in ORDER_TAIL]
    last_order = [F.col("arrival_ms").desc_nulls_last()] + [F.col(c).desc_nulls_first() for c in ORDER_TAIL]
    counts = lake.groupBy("id").agg(
        F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("versions") > 1)
    first = first_per_key(lake, ["id"], first_order).select(
        "id", F.col("magnitude").alias("first_magnitude"), F.col("place").alias("first_place")
    )
    last = first_per_key(lake, ["id"], last_order).select(
        "id", F.col("magnitude").alias("last_magnitude"), F.col("place").alias("last_place")
    )
    return counts.join(first, "id").join(last, "id").select(
        "id", "versions", "rows", "first_magnitude", "last_magnitude", "first_place", "last_place"
    )


def table_lake_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events whose magnitude or place differs from their latest lake version."""
    latest = first_per_key(tables.lake(spark, base_dir), ["id"], latest_delivery_order()).select(
        "id", F.col("magnitude").alias("lake_magnitude"), F.col("place").alias("lake_place")
    )
    stored = tables.events(spark, base_dir).select(
        "id", F.col("magnitude").alias("stored_magnitude"), F.col("place").alias("stored_place")
    )
    same = F.col("stored_magnitude").eqNullSafe(F.col("lake_magnitude")) & F.col("stored_place").eqNullSafe(
        F.col("lake_place")
    )
    return stored.join(latest, "id").where(~same).select(
        "id", "stored_magnitude", "lake_magnitude", "stored_place", "lake_place"
    )


def merge_backlog(spark: SparkSession, base_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Lake events (within the table limits) that the events table lacks, with their
    row count, first arrival and whole hours waited until ``as_of``."""
    # One row per id before the join, so that an event delivered very often is no hot key.
    per_id = (
        within_limits(tables.lake(spark, base_dir))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("arrival_ms").alias("first_arrival_ms"))
        .join(tables.events(spark, base_dir).select("id"), "id", "left_anti")
    )
    waited = F.floor((epoch_ms(as_of_column(as_of)) - F.col("first_arrival_ms")) / F.lit(3_600_000)).cast("bigint")
    return per_id.withColumn("waiting_hours", waited)


def lake_rebuild_events(
    spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, stores_root: str | None = None
) -> DataFrame:
    """Backfill: rebuild the events table from the full lake (lake plus the accepted log
    rows) into a new location, then swap it in as the live table only when complete."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "lake_rebuild"))
    full_lake = tables.lake(spark, base_dir).unionByName(msg.lake_rows(judged_log(spark, base_dir)))
    rebuilt = stage(full_lake).select(*STAGING_COLUMNS, as_of_column(as_of).alias("created_at"))
    building = Stores(f"{stores.root}/_building-{uuid.uuid4().hex[:8]}")
    building.events.write_slice(rebuilt.select(*EVENT_COLUMNS), "rebuild")
    swap_in(spark, building.events.path, stores.events.path)
    return stores.events.read(spark)


def swap_in(spark: SparkSession, new_path: str, live_path: str) -> None:
    """Make a completely written table live: the previous live table (if any) is moved
    aside, never deleted, then the new one is renamed into place."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    live = jvm.org.apache.hadoop.fs.Path(live_path)
    fs = live.getFileSystem(conf)
    if fs.exists(live):
        aside = jvm.org.apache.hadoop.fs.Path(f"{live_path}.replaced-{uuid.uuid4().hex[:8]}")
        if not fs.rename(live, aside):
            raise RuntimeError(f"could not move {live_path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(new_path), live):
        raise RuntimeError(f"could not move {new_path} to {live_path}")
