"""Streaming jobs over the service's tables: each returns its final result once the
input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import configure, run_dir, table_path
from ..operators import messages as msg
from ..operators import snapshots as snap
from ..operators.serving import absent_from
from ..operators.survivors import ORDER_TAIL, ascending_nulls_last, first_per_key
from ..sources import tables
from ..sources.merging import cover_base, summary
from ..sources.stores import SEED, Store, Stores, setup
from .load import batch_tag, consume_log, merge_waiting
from .runner import drain, read_stream
from .slices import drain_log

WINDOW_MINUTES = 15
# A batch under this many rows is checked against large id sets through a broadcast.
BATCH_ROWS = 1_000_000


class StopAfterLakeWrite(RuntimeError):
    """Raised on purpose to stop a stream between a batch's lake write and its merge."""


def _log_path(base_dir: str) -> str:
    return table_path(base_dir, tables.MESSAGES)


def _seeded(spark: SparkSession, base_dir: str, stores_root: str | None, job: str) -> Stores:
    stores = Stores(
        stores_root or run_dir(spark, job),
        lake_base=table_path(base_dir, tables.LAKE),
        events_base=table_path(base_dir, tables.EVENTS),
    )
    setup(spark, stores)
    return stores


def stream_consume(spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None) -> DataFrame:
    """Consume the log as a checkpointed stream in bounded batches; returns the lake
    rows the stream appended (rejects are in quarantine)."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "stream_consume"))
    setup(spark, stores)
    consume_log(spark, _log_path(base_dir), stores, "consume", max_files=max_files)
    return stores.lake.read(spark, exclude_tag=SEED)


def stream_incremental_load(
    spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None
) -> DataFrame:
    """The continuous load: ids waiting in the lake are merged first, then each log
    batch is validated into the lake and its new ids merged. Returns the events table."""
    configure(spark)
    stores = _seeded(spark, base_dir, stores_root, "stream_incremental_load")
    merge_waiting(spark, stores)
    consume_log(spark, _log_path(base_dir), stores, "incremental", max_files=max_files, merge=True)
    return stores.events.read(spark)


def stream_restart_resume(
    spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None
) -> DataFrame:
    """Stop the incremental load between its first batch's lake write and merge, then
    restart from the same checkpoint until drained. Returns the events table."""
    configure(spark)
    stores = _seeded(spark, base_dir, stores_root, "stream_restart_resume")
    merge_waiting(spark, stores)

    def stop_once(batch_id: int, step: str) -> None:
        if step == "lake" and batch_id == 0:
            raise StopAfterLakeWrite(f"stopped after the lake write of batch {batch_id}")

    try:
        consume_log(spark, _log_path(base_dir), stores, "resumed", max_files=max_files, merge=True, hook=stop_once)
    except Exception as stopped:
        if "StopAfterLakeWrite" not in str(stopped) and not isinstance(stopped, StopAfterLakeWrite):
            raise
    consume_log(spark, _log_path(base_dir), stores, "resumed", max_files=max_files, merge=True)
    return stores.events.read(spark)


def stream_running_stats(
    spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None
) -> DataFrame:
    """Keep the events table's summary current as the incremental load merges batches:
    one stats row is stored per merged batch; returns the latest. Each part of the table has its
    sums stored, so a batch reads no other part's events."""
    configure(spark)
    stores = _seeded(spark, base_dir, stores_root, "stream_running_stats")
    merge_waiting(spark, stores)
    stats = Store(f"{stores.root}/running_stats", schemas.schema(
        ("batch_id", "bigint"), ("total_earthquakes", "bigint"), ("avg_magnitude", "double"),
        ("max_magnitude", "double"), ("min_magnitude", "double"), ("latest_event", "timestamp"),
    ))

    def record(batch_id: int, step: str) -> None:
        if step == "merged":
            row = summary(spark, stores).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
            stats.write_slice(row, batch_tag("stats", batch_id))

    cover_base(spark, stores)
    stats.write_slice(summary(spark, stores).select(F.lit(-1).cast("bigint").alias("batch_id"), "*"), "start")
    consume_log(spark, _log_path(base_dir), stores, "running", max_files=max_files, merge=True, hook=record)
    latest = stats.read(spark).orderBy(F.col("batch_id").desc()).limit(1)
    return latest.drop("batch_id")


def stream_snapshot_ingest(
    spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None
) -> DataFrame:
    """Ingest snapshots as a stream: archive each good fetch once and publish its
    features to the message log. Returns the archive."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "stream_snapshot_ingest"))
    source = table_path(base_dir, tables.SNAPSHOTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag("ingest", batch_id)
        parsed = snap.parse_snapshots(batch).persist()
        try:
            rows = snap.archive_rows(parsed).dropDuplicates(["snapshot_name"])
            known = stores.archive.read(spark, exclude_tag=tag).select("snapshot_name")
            fresh = rows.join(known, "snapshot_name", "left_anti").persist()
            stores.archive.write_slice(fresh, tag)
            publish = parsed.join(fresh.select("fetch_id"), "fetch_id", "left_semi")
            stores.log.write_slice(snap.feature_messages(snap.explode_features(publish)), tag)
            fresh.unpersist()
        finally:
            parsed.unpersist()

    drain(read_stream(spark, source, schemas.SNAPSHOTS, max_files), handle, stores.checkpoint("ingest"), "ingest")
    return stores.archive.read(spark)


def _first_accepted(stores_root: str, spark: SparkSession, base_dir: str, max_files: int | None, name: str) -> Store:
    """Stream the log and keep each id's first accepted delivery (smallest arrival_ms,
    then smaller message_id, then values ascending) in a store; rows never change."""
    first_rows = Store(f"{stores_root}/first_deliveries", schemas.schema(
        ("message_id", "bigint"), ("id", "string"), ("magnitude", "double"), ("place", "string"),
        ("time", "bigint"), ("longitude", "double"), ("latitude", "double"), ("depth", "double"),
        ("event_time", "timestamp"), ("arrival_ms", "bigint"),
    ))
    order = [F.col("arrival_ms").asc(), F.col("message_id").asc()] + ascending_nulls_last(ORDER_TAIL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(name, batch_id)
        accepted = msg.accepted(msg.judge_messages(batch)).select("message_id", *schemas.LAKE_COLUMNS)
        # Kept for the checks and the write; losing it only means judging the batch again.
        firsts = first_per_key(accepted, ["id"], order).persist()
        try:
            seen = first_rows.read(spark, exclude_tag=tag).select("id")
            first_rows.write_slice(absent_from(firsts, seen, BATCH_ROWS), tag)
        finally:
            firsts.unpersist()

    drain_log(spark, _log_path(base_dir), handle, f"{stores_root}/checkpoints/{name}", name, max_files)
    return first_rows


def stream_dedup_events(spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None) -> DataFrame:
    """Each event id once, at its first accepted delivery in the log stream."""
    configure(spark)
    root = stores_root or run_dir(spark, "stream_dedup_events")
    first_rows = _first_accepted(root, spark, base_dir, max_files, "dedup")
    return first_rows.read(spark).select(*schemas.LAKE_COLUMNS)


def stream_hourly_event_counts(
    spark: SparkSession, base_dir: str, max_files: int | None = None, stores_root: str | None = None
) -> DataFrame:
    """Distinct events per event-time hour, each counted once in the hour of its first
    accepted delivery, however late it arrives."""
    configure(spark)
    root = stores_root or run_dir(spark, "stream_hourly_event_counts")
    first_rows = _first_accepted(root, spark, base_dir, max_files, "hourly")
    return first_rows.read(spark).groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude")
    )


def stream_arrival_windows(
    spark: SparkSession, base_dir: str, max_files: int | None = None, minutes: int = WINDOW_MINUTES, stores_root: str | None = None
) -> DataFrame:
    """Messages, accepted, rejected and distinct events per arrival window of the log
    stream. Each batch stores per-(window, id) partial counts; the result merges them,
    so rows arriving out of order still count in their own window."""
    configure(spark)
    root = stores_root or run_dir(spark, "stream_arrival_windows")
    partials = Store(f"{root}/window_partials", schemas.schema(
        ("window_start", "timestamp"), ("id", "string"), ("messages", "bigint"),
        ("accepted", "bigint"), ("rejected", "bigint"),
    ))
    width_ms = minutes * 60 * 1000

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = msg.judge_messages(batch)
        start = F.timestamp_millis(F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(width_ms)))
        ok = F.col("reject_reason").isNull()
        part = judged.groupBy(start.alias("window_start"), F.when(ok, F.col("id")).alias("id")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(ok, True)).alias("accepted"),
            F.count(F.when(~ok, True)).alias("rejected"),
        )
        partials.write_slice(part, batch_tag("windows", batch_id))

    drain_log(spark, _log_path(base_dir), handle, f"{root}/checkpoints/windows", "windows", max_files)
    return partials.read(spark).groupBy("window_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("accepted").cast("bigint").alias("accepted"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.count_distinct(F.when(F.col("accepted") > 0, F.col("id"))).alias("events"),
    )


def stream_strong_alerts(
    spark: SparkSession, base_dir: str, threshold: float = 4.0, max_files: int | None = None, stores_root: str | None = None
) -> DataFrame:
    """One alert per event the events table lacks, at its first accepted delivery with
    magnitude at or above ``threshold``; later deliveries never alert again."""
    configure(spark)
    root = stores_root or run_dir(spark, "stream_strong_alerts")
    alerts = Store(f"{root}/alerts", schemas.schema(
        ("id", "string"), ("magnitude", "double"), ("place", "string"), ("event_time", "timestamp"),
        ("alert_arrival_ms", "bigint"),
    ))
    known_ids = tables.events(spark, base_dir).select("id")
    order = [F.col("arrival_ms").asc(), F.col("magnitude").desc(), F.col("message_id").asc()] + ascending_nulls_last(
        ["place", "time", "longitude", "latitude", "depth"]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag("alerts", batch_id)
        strong = msg.accepted(msg.judge_messages(batch)).where(F.col("magnitude") >= F.lit(threshold))
        # One row for each id, kept for the checks and the write.
        first = first_per_key(strong, ["id"], order).persist()
        try:
            known = known_ids.unionByName(alerts.read(spark, exclude_tag=tag).select("id"))
            fresh = absent_from(first, known, BATCH_ROWS)
            alerts.write_slice(
                fresh.select("id", "magnitude", "place", "event_time", F.col("arrival_ms").alias("alert_arrival_ms")), tag
            )
        finally:
            first.unpersist()

    drain_log(spark, _log_path(base_dir), handle, f"{root}/checkpoints/alerts", "alerts", max_files)
    return alerts.read(spark)

