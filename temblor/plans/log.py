"""Message-log jobs: validation, encoding, the lake append, and delivery audits."""

from __future__ import annotations

import uuid
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import configure, resolve_as_of, run_dir
from ..functions.timefmt import epoch_ms, utc_date_of_ms
from ..operators import messages as msg
from ..operators.survivors import ascending_nulls_last, first_per_key, latest_delivery_order
from ..schemas import LAKE_COLUMNS, VERSION_FIELDS
from ..sources import tables
from ..sources.stores import Stores

LATE_LAG_MS = 3_600_000


def judged_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.judge_messages(tables.messages(spark, base_dir))


def accepted_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows accepted by validation, with message_id and the lake's nine columns."""
    return msg.accepted(judged_log(spark, base_dir)).select("message_id", *LAKE_COLUMNS)


def delivered_rows(spark: SparkSession, base_dir: str, lake_with_arrival_only: bool = True) -> DataFrame:
    """Lake rows plus accepted log rows, in the lake's nine columns. Lake rows without an
    arrival time are left out unless ``lake_with_arrival_only`` is False."""
    lake = tables.lake(spark, base_dir)
    if lake_with_arrival_only:
        lake = lake.where(F.col("arrival_ms").isNotNull())
    return lake.unionByName(accepted_log(spark, base_dir).select(*LAKE_COLUMNS))


def message_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row judged: typed fields for good messages, one reject reason for bad."""
    return judged_log(spark, base_dir).select(
        "message_id", "arrival_ms", "reject_reason", *msg.TYPED_FIELDS
    )


def message_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lake rows encoded as seven-field UTF-8 JSON messages (duplicates kept)."""
    return msg.encode_events(tables.lake(spark, base_dir))


def messages_to_lake(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """Validate the whole log: accepted rows go to the lake, rejects to quarantine, and
    accepted plus rejected must equal the rows read. Returns the rows appended; the stores'
    ``counts`` keep the three numbers."""
    configure(spark)
    stores = Stores(stores_root or run_dir(spark, "messages_to_lake"))
    # Kept for the two writes; losing it only means validating again.
    judged = judged_log(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tag = f"load-{uuid.uuid4().hex[:8]}"
        saved = stores.lake.write_slice(msg.lake_rows(judged), tag)
        quarantined = stores.quarantine.write_slice(msg.quarantine_rows(judged), tag)
    finally:
        judged.unpersist()
    read = tables.messages(spark, base_dir).count()
    stores.record(spark, tag, resolve_as_of(None), {"pulled": read, "saved": saved, "rejected": quarantined})
    if saved + quarantined != read:
        raise RuntimeError(f"log rows read {read} != saved {saved} + quarantined {quarantined}")
    return stores.lake.read_slice(spark, tag)


def reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected log rows per UTC arrival day and reason, with their share of the day."""
    judged = judged_log(spark, base_dir).withColumn("arrival_date", utc_date_of_ms(F.col("arrival_ms")))
    per_reason = judged.groupBy("arrival_date", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("message_id").alias("messages")
    )
    # per_reason has at most (reasons + 1) rows per day, so the day window stays tiny.
    day_total = F.sum("rejected").over(Window.partitionBy("arrival_date"))
    return (
        per_reason.withColumn("share", F.col("rejected") / day_total)
        .where(F.col("reject_reason").isNotNull())
        .select("arrival_date", "reject_reason", "rejected", "messages", "share")
    )


def redelivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate delivery per UTC arrival day: rows, distinct messages, exact copies,
    distinct accepted events and deliveries per event."""
    judged = judged_log(spark, base_dir).withColumn("arrival_date", utc_date_of_ms(F.col("arrival_ms")))
    whole = judged.groupBy("arrival_date", "message_id", "publish_time", "arrival_ms", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(F.col("reject_reason").isNull(), True)).alias("accepted_copies"),
        F.first("id", ignorenulls=True).alias("id"),
    )
    daily = whole.groupBy("arrival_date").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("message_id").alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_copies"),
        F.count_distinct(F.when(F.col("accepted_copies") > 0, F.col("id"))).alias("events"),
        F.sum("accepted_copies").alias("accepted"),
    )
    return daily.select(
        "arrival_date",
        F.col("rows").cast("bigint"),
        "messages",
        F.col("exact_copies").cast("bigint"),
        "events",
        F.when(F.col("events") > 0, F.col("accepted") / F.col("events")).alias("deliveries_per_event"),
    )


def approx_distinct_ids_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct event ids per UTC arrival day across lake and log (HyperLogLog
    sketches merge across tasks, so a hot id costs nothing extra)."""
    rows = delivered_rows(spark, base_dir)
    return rows.groupBy(utc_date_of_ms(F.col("arrival_ms")).alias("arrival_date")).agg(
        F.approx_count_distinct("id", rsd).alias("distinct_ids")
    )


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Each id's first delivery: smallest arrival_ms, ties by earliest event_time."""
    order = [F.col("arrival_ms").asc(), F.col("event_time").asc()]
    return first_per_key(rows.select("id", "arrival_ms", "event_time"), ["id"], order)


def approx_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of first-delivery lag (seconds) per UTC arrival day."""
    first = first_deliveries(delivered_rows(spark, base_dir))
    lag_s = (F.col("arrival_ms") - epoch_ms(F.col("event_time"))) / 1000.0
    q = F.percentile_approx(lag_s, [0.5, 0.95], accuracy)
    daily = first.groupBy(utc_date_of_ms(F.col("arrival_ms")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    )
    return daily.select("arrival_date", "events", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"))


def network_delivery_latency(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """First-delivery lag per contributing network (the id's two-letter prefix) and UTC
    arrival day: events, median and 95th percentile lag in seconds, and the share of
    events first delivered more than an hour late. Spots a lagging contributor."""
    first = first_deliveries(delivered_rows(spark, base_dir))
    lag_s = (F.col("arrival_ms") - epoch_ms(F.col("event_time"))) / 1000.0
    q = F.percentile_approx(lag_s, [0.5, 0.95], accuracy)
    daily = first.groupBy(
        F.lower(F.substring("id", 1, 2)).alias("network"), utc_date_of_ms(F.col("arrival_ms")).alias("arrival_date")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        q.alias("q"),
        F.avg((lag_s > LATE_LAG_MS / 1000).cast("double")).alias("late_share"),
    )
    return daily.select(
        "network", "arrival_date", "events",
        F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"), "late_share",
    )


def late_events(spark: SparkSession, base_dir: str, lag_ms: int = LATE_LAG_MS) -> DataFrame:
    """Events first delivered more than ``lag_ms`` after their time, or dated after it."""
    first = first_deliveries(delivered_rows(spark, base_dir))
    lag = F.col("arrival_ms") - epoch_ms(F.col("event_time"))
    return first.select(
        "id", "event_time", F.col("arrival_ms").alias("first_arrival_ms"), lag.alias("lag_ms")
    ).where((F.col("lag_ms") > lag_ms) | (F.col("lag_ms") < 0))


def _version_key():
    return F.struct(*[F.col(c) for c in VERSION_FIELDS])


def latest_version_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event, its most recently delivered version across lake and log, with how many
    distinct versions were delivered."""
    rows = delivered_rows(spark, base_dir, lake_with_arrival_only=False)
    latest = first_per_key(rows, ["id"], latest_delivery_order())
    versions = rows.groupBy("id").agg(F.count_distinct(_version_key()).alias("versions"))
    return latest.join(versions, "id").select(
        "id", "magnitude", "place", "event_time", "longitude", "latitude", "depth",
        F.col("arrival_ms").alias("last_arrival_ms"), "versions",
    )


def most_delivered_id(rows: DataFrame) -> DataFrame:
    """The id with the most deliveries (ties: smallest id), as a one-row frame."""
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("id").asc()).limit(1).select("id")


def event_version_history(spark: SparkSession, base_dir: str, event_id: str | None = None) -> DataFrame:
    """How one event's values changed over its deliveries across lake and log: one row
    per distinct version with its first and last arrival and delivery count. Without an
    ``event_id``, traces the most delivered event."""
    rows = delivered_rows(spark, base_dir, lake_with_arrival_only=False)
    if event_id is not None:
        mine = rows.where(F.col("id") == F.lit(event_id))
    else:
        mine = rows.join(F.broadcast(most_delivered_id(rows)), "id", "left_semi")
    versions = mine.groupBy(*VERSION_FIELDS).agg(
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    order = [F.col("first_arrival_ms").asc_nulls_first()] + ascending_nulls_last(VERSION_FIELDS)
    # One event's versions are few (each is a revision), so one window partition is fine.
    numbered = versions.withColumn("version_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(
        "version_no", *VERSION_FIELDS, "first_arrival_ms", "last_arrival_ms", "deliveries"
    )

