"""Scheduled runs: from fetched snapshots, or from the message log alone, to the events table that the service reads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import as_of_column, configure, resolve_as_of
from ..operators import messages as msg
from ..operators import snapshots as snap
from ..operators.serving import earliest_deliveries, stage
from ..sources import tables
from ..sources.merging import FILTERED_ROWS
from ..sources.storage import written
from ..sources.stores import Stores, replace_staging, setup
from .feed import ingest, parsed_snapshots
from .load import deployment, merge_staging

DAY_MS = 86_400_000
AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
RUN_STAGES = ("pulled", "saved", "rejected", "staged", "inserted")


@contextmanager
def judged_once(messages: DataFrame) -> Iterator[DataFrame]:
    """``messages`` with their judgement, kept while the block runs: each is read and judged once."""
    judged = msg.judge_messages(messages).persist()
    try:
        yield judged
    finally:
        judged.unpersist()


def consume(judged: DataFrame, stores: Stores, tag: str) -> dict[str, int]:
    """Append accepted messages to the lake and quarantine the rest, as slice ``tag`` of both.

    The lake comes last, so its complete slice tells that the messages are done; until then a
    resumed run replaces both slices.
    """
    rejected = stores.quarantine.write_slice(msg.quarantine_rows(judged), tag)
    saved = stores.lake.write_slice(msg.lake_rows(judged), tag)
    return {"pulled": saved + rejected, "saved": saved, "rejected": rejected}


def next_load(spark: SparkSession, stores: Stores) -> int:
    """Number of the next load of new messages."""
    return sum(stores.position.is_complete(spark, name) for name in stores.position.slice_names(spark))


def load_tag(number: int) -> str:
    """The slice that load ``number`` writes."""
    return f"messages-{number:08d}"


def load_new_messages(spark: SparkSession, log: DataFrame, stores: Stores, until_ms: int | None = None) -> dict[str, int]:
    """:func:`consume` what ``log`` got since the last call, up to arrivals before ``until_ms`` if given.

    Messages enter a log in the order of arrival_ms, so the last arrival and the messages that came
    with it mark the place; row groups before it aren't read. The place moves on after the lake has
    its slice. A call that follows a crash takes the same slices again, so no message is lost or doubled.
    """
    number = next_load(spark, stores)
    last = stores.position.read(spark).agg(F.max("arrival_ms")).first()[0]
    fresh = log if until_ms is None else log.where(F.col("arrival_ms") < until_ms)
    if last is not None:
        seen = stores.position.read(spark).where(F.col("arrival_ms") == last).distinct()
        fresh = fresh.where(F.col("arrival_ms") >= last).join(F.broadcast(seen), ["arrival_ms", "message_id"], "left_anti")
    with judged_once(fresh) as judged:
        newest = judged.agg(F.max("arrival_ms")).first()[0]
        if newest is None:
            return dict.fromkeys(("pulled", "saved", "rejected"), 0)
        counts = consume(judged, stores, load_tag(number))
        # Earlier slices of the place keep what came with the same arrival before.
        stores.position.write_slice(judged.where(F.col("arrival_ms") == newest).select("arrival_ms", "message_id"), f"{number:08d}")
    return counts


def scheduled_run(
    spark: SparkSession, base_dir: str, as_of: str | datetime = AS_OF, stores_root: str | None = None
) -> DataFrame:
    """Archive and publish new fetches, load what the log holds since the last run into the lake,
    stage the whole lake, and insert ids that the events table lacks, stamped ``as_of``.

    Returns the events table. Each stage reads what the one before it wrote under ``stores_root``,
    and skips what an earlier run finished, so a repeated or resumed run changes no row.
    :func:`stage_counts` has the rows that each stage handled.
    """
    configure(spark)
    stores = deployment(spark, base_dir, stores_root, "scheduled_run")
    setup(spark, stores)
    parsed = parsed_snapshots(spark, base_dir).checkpoint(eager=True)
    counts = {"fetched": parsed.count(), "failed": parsed.where(F.col("outcome").isin(snap.HTTP_ERROR, snap.NOT_JSON)).count()}
    counts |= ingest(spark, stores, parsed) | load_new_messages(spark, tables.messages(spark, base_dir), stores)

    for tag in stores.log.tags(spark):  # what this and earlier runs published, one slice per run
        if stores.lake.is_complete(spark, tag):
            continue
        messages = stores.log.read_slice(spark, tag).withColumn("message_id", F.xxhash64("value", "arrival_ms"))
        with judged_once(messages) as judged:
            counts |= {name: counts[name] + n for name, n in consume(judged, stores, tag).items()}

    counts["staged"] = replace_staging(stage(stores.lake.read(spark)), stores.staging)
    run_id = uuid.uuid4().hex[:12]
    counts["inserted"] = merge_staging(spark, stores, as_of_column(as_of), f"run-{run_id}")
    stores.record(spark, run_id, resolve_as_of(as_of), counts)
    return stores.events.read(spark)


def daily_load_runs(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """Load the message log with one run at the end of each UTC day on which messages arrived.

    Each run takes what arrived since the one before it, appends it to the lake, stages the whole
    lake and inserts the ids that the events table lacks, stamped with the run's time. Returns each
    run's row counts. Repeated over the same ``stores_root``, the runs find nothing new.

    The lake's given table stays as it is, so its earliest deliveries are found once for all runs.
    The first run merges every id that waits; later ones find new ids among their own messages alone.
    """
    configure(spark)
    stores = deployment(spark, base_dir, stores_root, "daily_load_runs")
    setup(spark, stores)
    log = tables.messages(spark, base_dir)
    days = log.select(F.expr(f"arrival_ms div {DAY_MS}").alias("day")).distinct().orderBy("day").collect()  # one row per day
    given = stores.lake.read_base(spark)
    if len(days) > 1:
        given = written(earliest_deliveries(given), "earliest_deliveries")
    added = Stores(stores.root).lake  # the slices without the given table
    call = uuid.uuid4().hex[:12]
    for number, row in enumerate(days):
        run_at = datetime.fromtimestamp((row.day + 1) * DAY_MS // 1000, timezone.utc)
        tag = load_tag(next_load(spark, stores))
        counts = load_new_messages(spark, log, stores, (row.day + 1) * DAY_MS)
        counts["staged"] = replace_staging(stage(given.unionByName(added.read(spark))), stores.staging)
        among = None
        if number:
            among = added.read_slice(spark, tag).select("id")
            among = F.broadcast(among) if counts["saved"] <= FILTERED_ROWS else among
        counts["inserted"] = merge_staging(spark, stores, as_of_column(run_at), f"daily-{call}-{number:05d}", among)
        stores.record(spark, f"daily-{call}-{number:05d}", run_at, counts)
    runs = stores.counts.read(spark).where(F.col("run_id").startswith(f"daily-{call}")).groupBy(F.col("as_of").alias("run_at"))
    return runs.agg(*(F.max(F.when(F.col("stage") == name, F.col("n_rows"))).alias(name) for name in RUN_STAGES))


def stage_counts(spark: SparkSession, stores_root: str) -> DataFrame:
    """(run_id, as_of, stage, n_rows) of every finished run or stream batch into ``stores_root``."""
    return Stores(stores_root).counts.read(spark)
