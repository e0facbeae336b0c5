"""Feed jobs: classify fetches, archive bodies, flatten features into messages, and
audit the feed's health and coverage."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import as_of_column, configure, resolve_as_of, run_dir
from ..operators import messages as msg
from ..operators import snapshots as snap
from ..operators.survivors import ORDER_TAIL, ascending_nulls_last, first_per_key
from ..schemas import EVENT_COLUMNS, STAGING_COLUMNS
from ..sources import tables
from ..sources.stores import Stores
from .log import accepted_log

POLL_INTERVAL_MINUTES = 15
GAP_MINUTES = 20

SNAPSHOT_GAPS_SQL = """
WITH ordered AS (
  SELECT feed, fetched_at,
         lead(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at, fetch_id) AS next_at
  FROM feed_snapshots)
SELECT feed, fetched_at AS gap_start, next_at AS gap_end,
       CAST(floor((epoch_us(next_at) - epoch_us(fetched_at)) / 900000000.0 + 0.5) AS BIGINT) - 1
         AS missed_polls
FROM ordered
WHERE next_at IS NOT NULL AND epoch_us(next_at) - epoch_us(fetched_at) > 1200000000
"""


def parsed_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.parse_snapshots(tables.snapshots(spark, base_dir))


def snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetch with its outcome (ok, http_error, not_json, no_features), feature
    count and the count its metadata declares."""
    parsed = parsed_snapshots(spark, base_dir)
    return parsed.select("fetch_id", "feed", "fetched_at", "outcome", "feature_count", "declared_count")


def feature_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per feature of every good snapshot."""
    features = snap.explode_features(parsed_snapshots(spark, base_dir))
    return snap.typed_features(features)


def feed_messages_of(parsed: DataFrame) -> DataFrame:
    return snap.feature_messages(snap.explode_features(parsed))


def snapshot_to_messages(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """Publish one seven-field JSON message per feature of every good snapshot to the
    message log, and return the published (value, arrival_ms) rows read back."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "snapshot_to_messages"))
    tag = f"publish-{uuid.uuid4().hex[:8]}"
    stores.log.write_slice(feed_messages_of(parsed_snapshots(spark, base_dir)), tag)
    return stores.log.read_slice(spark, tag)


def snapshot_archive(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """Archive every fetch with status 200 and a JSON object body, unparsed, under its
    snapshot name; names already archived are not written again. Returns the archive; the stores' ``counts``
    keep how many fetches were read, had failed and were archived."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "snapshot_archive"))
    tag = f"archive-{uuid.uuid4().hex[:8]}"
    # Kept for several uses; losing it only means parsing again.
    parsed = parsed_snapshots(spark, base_dir).drop("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes = {row["outcome"]: row["count"] for row in parsed.groupBy("outcome").count().collect()}
        counts = {"fetched": sum(outcomes.values()), "failed": sum(outcomes.get(o, 0) for o in (snap.HTTP_ERROR, snap.NOT_JSON))}
        counts["archived"] = archive_new(spark, stores, parsed, tag).count()
    finally:
        parsed.unpersist()
    stores.record(spark, tag, resolve_as_of(None), counts)
    return stores.archive.read(spark)


def new_archive_rows(spark: SparkSession, stores: Stores, parsed: DataFrame, tag: str) -> DataFrame:
    """Archive rows of ``parsed``, each name once, whose names no slice but ``tag`` holds."""
    names = snap.archive_rows(parsed).groupBy("snapshot_name").agg(F.min("fetch_id").alias("fetch_id"))
    known = stores.archive.read(spark, exclude_tag=tag).select("snapshot_name")
    chosen = names.join(known, "snapshot_name", "left_anti").select("fetch_id")
    return snap.archive_rows(parsed).join(chosen, "fetch_id", "left_semi")


def archive_new(spark: SparkSession, stores: Stores, parsed: DataFrame, tag: str) -> DataFrame:
    """Write the archive rows of ``parsed`` whose names no other slice holds into slice
    ``tag``; returns those rows (from the written slice)."""
    stores.archive.write_slice(new_archive_rows(spark, stores, parsed, tag), tag)
    return stores.archive.read_slice(spark, tag)


def ingest(spark: SparkSession, stores: Stores, parsed: DataFrame) -> dict[str, int]:
    """Publish and archive the fetches of ``parsed`` that the archive lacks; returns how many
    messages were published and how many fetches archived."""
    # Publish first. The tag counts finished ingests, so a run that follows a crash before the
    # archive was written replaces the slice that the crashed one published.
    tag = f"ingest-{stores.archive.slice_count(spark):08d}"
    fresh = new_archive_rows(spark, stores, parsed, tag).select("fetch_id")
    published = stores.log.write_slice(feed_messages_of(parsed.join(fresh, "fetch_id", "left_semi")), tag)
    return {"published": published, "archived": archive_new(spark, stores, parsed, tag).count()}


def ingest_run(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """One scheduled ingest: archive each fetched snapshot and publish its features,
    both from one parse of each body; report per fetch whether it was archived and how
    many messages it published. Fetches already archived are skipped on a rerun."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "ingest_run"))
    parsed = parsed_snapshots(spark, base_dir).checkpoint(eager=True)
    ingest(spark, stores, parsed)
    return parsed.select(
        "fetch_id",
        F.col("outcome").isin(snap.OK, snap.NO_FEATURES).alias("archived"),
        F.when(F.col("outcome") == snap.OK, F.col("feature_count")).otherwise(F.lit(0)).cast("int").alias("published"),
    )


def feed_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and UTC fetch day: fetches, failed and empty fetches, features delivered."""
    scan = snapshot_scan(spark, base_dir)
    ok = F.col("outcome") == snap.OK
    return scan.groupBy("feed", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("outcome").isin(*snap.FAILED_OUTCOMES), True)).alias("failed"),
        F.count(F.when(ok & (F.col("feature_count") == 0), True)).alias("empty"),
        F.coalesce(F.sum(F.when(ok, F.col("feature_count"))), F.lit(0)).cast("bigint").alias("features"),
        F.max(F.when(ok, F.col("feature_count"))).cast("int").alias("max_features"),
    )


def snapshot_gaps(spark: SparkSession, base_dir: str, interval_minutes: int = POLL_INTERVAL_MINUTES,
                  gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Missed polls per feed: consecutive fetches more than ``gap_minutes`` apart, with
    how many polls of ``interval_minutes`` were missed (rounded, halves up)."""
    fetches = tables.snapshots(spark, base_dir).select("feed", "fetch_id", "fetched_at")
    # A feed's fetches are bounded by its poll rate (about 35,000 a year), so one window
    # partition per feed stays small however large the rest of the data grows.
    w = Window.partitionBy("feed").orderBy("fetched_at", "fetch_id")
    pairs = fetches.withColumn("gap_end", F.lead("fetched_at").over(w)).where(F.col("gap_end").isNotNull())
    span_us = F.unix_micros("gap_end") - F.unix_micros("fetched_at")
    interval_us = interval_minutes * 60 * 1_000_000
    return pairs.where(span_us > gap_minutes * 60 * 1_000_000).select(
        "feed",
        F.col("fetched_at").alias("gap_start"),
        "gap_end",
        (F.floor((span_us + interval_us // 2) / F.lit(interval_us)) - 1).cast("bigint").alias("missed_polls"),
    )


def archive_replay_backfill(
    spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the events table from the raw archive alone: per id, the first-seen valid
    version (earliest fetch, then position in the feed). Written to a new location;
    the live table is not read or touched."""
    configure(spark)
    parsed = parsed_snapshots(spark, base_dir)
    published = feed_messages_of(parsed)
    judged = msg.accepted(msg.judge_messages(published))
    order = [F.col("fetched_at").asc(), F.col("position").asc()] + ascending_nulls_last(ORDER_TAIL)
    first = first_per_key(judged, ["id"], order)
    rebuilt = first.select(*STAGING_COLUMNS, as_of_column(as_of).alias("created_at")).select(*EVENT_COLUMNS)
    stores = Stores(out_dir or run_dir(spark, "archive_replay_backfill"))
    stores.events.write_slice(rebuilt, "rebuild")
    return stores.events.read(spark)


def archive_log_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids listed in archived snapshots that never reached the lake or the message log,
    with when they were first seen and in how many snapshots."""
    archived = feature_flatten(spark, base_dir).where(F.col("id").isNotNull())
    # Distinct first: the partial aggregate collapses a hot id before the shuffle, so the
    # anti join's build side holds each id once.
    delivered = (
        tables.lake(spark, base_dir).select("id").unionByName(accepted_log(spark, base_dir).select("id")).distinct()
    )
    listed = archived.groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"), F.count_distinct("fetch_id").alias("snapshots")
    )
    return listed.join(delivered, "id", "left_anti")
