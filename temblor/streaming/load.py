"""The log consumer: validate each batch into the lake and quarantine, and optionally
merge its new ids into the events table (the incremental load)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as msg
from ..operators.serving import stage
from ..sources.merging import insert_new
from ..sources.storage import folder_names, written
from ..sources.stores import Stores
from .slices import SLICE_ROWS, drain_log

BatchHook = Callable[[int, str], None]


def batch_tag(stream: str, batch_id: int) -> str:
    return f"{stream}-{batch_id:08d}"


def consume_log(
    spark: SparkSession,
    log_path: str,
    stores: Stores,
    stream: str,
    max_files: int | None = None,
    merge: bool = False,
    hook: BatchHook | None = None,
    slice_rows: int = SLICE_ROWS,
) -> dict[str, int]:
    """Drain the message log at ``log_path`` into ``stores``, in batches of at most
    ``slice_rows`` rows or, with ``max_files``, of so many ranges of at most that size; returns how many rows this call pulled, saved, rejected and,
    with ``merge``, inserted.

    Per batch: accepted rows go to the lake and rejects to quarantine; with ``merge``,
    ids the events table lacks are inserted (stamped with the batch's run time) and an
    empty batch skips the merge. A batch that was stopped after both writes goes on from
    what it wrote: its messages aren't read and judged again. ``hook(batch_id, step)`` is
    called after the lake write ("lake") and after the merge ("merged"). Each batch's counts
    are kept in the stores' ``counts`` under its tag.
    """
    total = dict.fromkeys(("pulled", "saved", "rejected") + (("inserted",) if merge else ()), 0)

    # The checkpoint fixes the rows of every batch that it has begun, so these have the same slices in a restart.
    begun = set(folder_names(spark, os.path.join(stores.checkpoint(stream), "offsets")))

    def judge(batch: DataFrame, tag: str) -> tuple[int, int]:
        judged = msg.judge_messages(batch).persist()
        try:
            saved = stores.lake.write_slice(msg.lake_rows(judged), tag, msg.accepted(judged).count())
            return saved, stores.quarantine.write_slice(msg.quarantine_rows(judged), tag)
        finally:
            judged.unpersist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(stream, batch_id)
        stopped = str(batch_id) in begun and not stores.counts.is_complete(spark, tag)
        if stopped and stores.lake.is_complete(spark, tag) and stores.quarantine.is_complete(spark, tag):
            saved, rejected = (store.read_slice(spark, tag).count() for store in (stores.lake, stores.quarantine))
        else:
            saved, rejected = judge(batch, tag)
        if hook:
            hook(batch_id, "lake")
        inserted = 0
        if merge and saved:
            run_time = F.lit(datetime.now(timezone.utc)).cast("timestamp")
            inserted = insert_new(spark, stores, stage(stores.lake.read_slice(spark, tag)), run_time, tag)
            if hook:
                hook(batch_id, "merged")
        counts = {"pulled": saved + rejected, "saved": saved, "rejected": rejected} | ({"inserted": inserted} if merge else {})
        stores.record(spark, tag, datetime.now(timezone.utc), counts)
        total.update({name: total[name] + n for name, n in counts.items()})

    drain_log(spark, log_path, handle, stores.checkpoint(stream), stream, max_files, slice_rows)
    return total


def waiting_rows(spark: SparkSession, stores: Stores) -> DataFrame:
    """Lake rows of the ids that the events table lacks. They are found by their ids alone, so that
    staging them sorts no rows of events stored long ago."""
    lake, known = stores.lake.read(spark), stores.events.read(spark).select("id")
    ids = lake.select("id").distinct().join(known, "id", "left_anti")
    return lake.join(written(ids, "waiting_ids"), "id", "left_semi")


def merge_waiting(spark: SparkSession, stores: Stores) -> int:
    """Merge ids already waiting in the lake (before a stream starts) into the events
    table. Each run adds a slice of its own with ids that no other slice has, so a rerun
    changes no row."""
    run_time = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    return insert_new(spark, stores, stage(waiting_rows(spark, stores)), run_time, f"waiting-{uuid.uuid4().hex[:8]}")
