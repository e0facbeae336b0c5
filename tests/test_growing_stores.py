"""Logs read range by range, merges that read few slices, stored sums, and counts of every job. All events are made up."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from temblor.operators.listings import strongest, summary
from temblor.operators.serving import stage
from temblor.plans import feed, lake, load, log, scheduled, serving
from temblor.schemas import EVENTS, MESSAGES, STAGING
from temblor.sources import merging
from temblor.sources import stores as sources_stores
from temblor.sources.stores import Stores, setup
from temblor.streaming import jobs as streams
from temblor.streaming import jobs
from temblor.streaming import slices
from temblor.streaming.load import consume_log

from .tables import T0, event, write_tables

DAY = timedelta(days=1)


def message(number, arrival_ms, id_=None, magnitude=4.5):
    value = {"id": id_ or f"e{number}", "magnitude": magnitude, "place": "Testland", "time": 1773100800000, "longitude": 1, "latitude": 2, "depth": 3}
    return (number, T0, arrival_ms, json.dumps(value).encode())


def staged(spark, *ids):
    return spark.createDataFrame([(i, 5.0, "Testland", T0, 0.0, 0.0, 0.0) for i in ids], STAGING)


def test_a_batch_of_one_month_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(sources_stores, "WRITE_ROWS", 20)
    spark.createDataFrame([message(n, 1000 + n) for n in range(100)], MESSAGES).write.parquet(f"{scratch}/log")
    stores = Stores(f"{scratch}/stores")
    setup(spark, stores)
    assert consume_log(spark, f"{scratch}/log", stores, "s")["saved"] == 100
    lake = spark.read.parquet(stores.lake.path)
    assert lake.select("id").distinct().count() == lake.count() == 100
    files = lake.groupBy("_metadata.file_path").count().collect()
    assert len(files) > 2 and max(r["count"] for r in files) < 60


def test_one_large_file_drains_in_bounded_batches(spark, scratch):
    rows = spark.createDataFrame([message(n, 1000 + n) for n in range(100)], MESSAGES)
    rows.coalesce(1).sortWithinPartitions("arrival_ms").write.parquet(f"{scratch}/log")
    stores = Stores(f"{scratch}/stores")
    setup(spark, stores)

    def crash(batch_id, step):
        if batch_id == 4:
            raise RuntimeError("made-up crash inside the file")

    with pytest.raises(Exception, match="made-up crash"):
        consume_log(spark, f"{scratch}/log", stores, "ranges", hook=crash, slice_rows=10)
    rest = consume_log(spark, f"{scratch}/log", stores, "ranges", slice_rows=10)
    assert rest["pulled"] == 60  # the failed batch and the five after it
    saved = stores.counts.read(spark).where("stage = 'saved'").collect()
    assert sorted(r.n_rows for r in saved) == [10] * 10
    assert stores.lake.read(spark).select("id").distinct().count() == stores.lake.read(spark).count() == 100


def test_a_batch_from_one_file_is_dealt_to_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(slices, "TASK_ROWS", 5)
    spark.createDataFrame([message(n, 1000 + n) for n in range(40)], MESSAGES).coalesce(1).write.parquet(f"{scratch}/log")
    slices.list_slices(spark, f"{scratch}/log", f"{scratch}/list")
    rows = slices.read_slices(spark, spark.read.schema(slices.SLICES).json(f"{scratch}/list"))
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and sum(t["count"] for t in tasks) == 40


def test_small_files_load_in_full_batches(spark, scratch):
    for n in range(6):
        spark.createDataFrame([message(n, 1000 + n), message(10 + n, 1000 + n)], MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    stores = Stores(f"{scratch}/stores")
    setup(spark, stores)
    assert consume_log(spark, f"{scratch}/log", stores, "packed", slice_rows=5)["pulled"] == 12
    assert sorted(r.n_rows for r in stores.counts.read(spark).where("stage = 'saved'").collect()) == [4, 4, 4]


def test_many_small_files_share_a_batch(spark, scratch):
    base = write_tables(spark, f"{scratch}/tables")
    for n in range(6):
        spark.createDataFrame([message(n, 1000 + n), message(10 + n, 1000 + n, "same")], MESSAGES).coalesce(1).write.mode("append").parquet(f"{base}/feed_messages.parquet")
    events = jobs.stream_dedup_events(spark, base, stores_root=f"{scratch}/firsts").collect()
    assert sorted(r.id for r in events) == [*(f"e{n}" for n in range(6)), "same"]
    assert os.listdir(f"{scratch}/firsts/first_deliveries") == ["batch=dedup-00000000"]


def test_small_merges_skip_slices_without_their_ids(spark, scratch):
    base = write_tables(spark, f"{scratch}/tables", quake_events=[event(f"old{n}", 4.0 + n / 100) for n in range(50)])
    stores = Stores(f"{scratch}/stores", events_base=f"{base}/quake_events.parquet")
    setup(spark, stores)
    as_of = F.lit(T0).cast("timestamp")
    for k in range(4):
        assert merging.insert_new(spark, stores, staged(spark, *(f"s{k}-{n}" for n in range(30))), as_of, f"run{k}") == 30
    assert merging.parts_that_may_hold(spark, stores, staged(spark, "s2-7", "new")) == ["run2"]
    assert merging.parts_that_may_hold(spark, stores, staged(spark, "old3")) == [merging.BASE]
    ids = ["s0-1", "old49", "s3-29", "n1", "n2"]
    assert merging.insert_new(spark, stores, staged(spark, *ids), as_of, "mixed") == 2
    assert merging.insert_new(spark, stores, staged(spark, *ids), as_of, "mixed") == 2  # a replay replaces its slice
    assert merging.insert_new(spark, stores, staged(spark, *ids), as_of, "again") == 0
    everything = stores.events.read(spark)
    assert everything.count() == everything.select("id").distinct().count() == 172

    # A slice without an index entry, as after a crash, is read itself.
    stores.events.write_slice(spark.createDataFrame([event("unindexed", 9.0), event("odd", float("nan")), event("none", None)], EVENTS), "bare")
    assert "bare" in merging.parts_that_may_hold(spark, stores, staged(spark, "zz"))
    assert str(merging.summary(spark, stores).collect()) == str(summary(stores.events.read(spark)).collect())  # NaN equals nothing
    listed = serving.strong_events(spark, base, stores_root=stores.root)
    assert str(listed.collect()) == str(strongest(stores.events.read(spark), 4.0, 100).select(*listed.columns).collect())


def test_recent_events_read_only_their_months(spark, scratch):
    base = write_tables(spark, f"{scratch}/tables")
    stores = Stores(f"{scratch}/stores")
    rows = [event("march", 1.0), event("january", 1.0, -60 * 24 * 60), event("no time", 1.0, None)]
    stores.events.write_slice(spark.createDataFrame(rows, EVENTS), "one")
    cutoff = F.lit(T0 - DAY).cast("timestamp")
    plan = stores.events.read(spark, since=cutoff)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan and "event_month#" in plan.split("PartitionFilters")[1]
    found = serving.recent_events(spark, base, as_of=T0, stores_root=stores.root)
    assert [r.id for r in found.collect()] == ["march"]


def test_messages_logged_between_runs_are_loaded_once(spark, scratch):
    root = f"{scratch}/stores"
    first = write_tables(spark, f"{scratch}/a", feed_messages=[message(1, 5), message(2, 6)])
    scheduled.scheduled_run(spark, first, stores_root=root)
    grown = write_tables(spark, f"{scratch}/b", feed_messages=[message(1, 5), message(2, 6), message(3, 6), message(4, 9)])
    for _ in range(2):
        ids = [r.id for r in scheduled.scheduled_run(spark, grown, stores_root=root).collect()]
        assert sorted(ids) == ["e1", "e2", "e3", "e4"]
        assert Stores(root).lake.read(spark).count() == 4


def test_daily_runs_end_like_one_load(spark, scratch):
    day = 86_400_000
    rows = [message(1, 5), message(2, day - 1), message(3, day), message(4, 3 * day, "e1"), (5, T0, 3 * day + 1, b"{broken")]
    base = write_tables(spark, f"{scratch}/tables", feed_messages=rows, quake_events=[event("e3", 4.0)])
    runs = scheduled.daily_load_runs(spark, base, stores_root=f"{scratch}/daily").orderBy("run_at").collect()
    assert [tuple(r)[1:] for r in runs] == [(2, 2, 0, 2, 2), (1, 1, 0, 3, 0), (2, 1, 1, 3, 0)]
    assert [r.run_at.day for r in runs] == [2, 3, 5]
    once = load.load_run(spark, base, stores_root=f"{scratch}/once").select("id")
    daily = Stores(f"{scratch}/daily", events_base=f"{base}/quake_events.parquet").events.read(spark).select("id")
    assert sorted(once.collect()) == sorted(daily.collect())
    again = scheduled.daily_load_runs(spark, base, stores_root=f"{scratch}/daily").collect()
    assert {(r.pulled, r.inserted) for r in again} == {(0, 0)}


def test_daily_runs_read_the_given_lake_once(spark, scratch, monkeypatch):
    day = 86_400_000

    def stored(id_, arrival_ms, magnitude=1.0):
        return (id_, magnitude, "p", 1, 0.0, 0.0, 0.0, T0, arrival_ms)

    # Repeated and null ids, ids too long for the table, and rows without an arrival time.
    given = [stored("e1", 9 * day), stored("e1", None, 7.0), stored("e1", None, 8.0), stored("w", 3), stored("w", 3), stored(None, 1), stored("x" * 51, 1), stored("late", 9 * day)]
    rows = [message(1, 5), message(2, day, "late"), message(3, day, "late"), message(4, day), message(5, 2 * day, "new"), (None, T0, 2 * day, b"{broken")]
    base = write_tables(spark, f"{scratch}/tables", feed_messages=rows, quake_lake=given, quake_events=[event("e3", 4.0)])
    staged, merged = [], []

    def staging(frame, path):
        staged.append((frame.inputFiles(), {r.id: r.magnitude for r in frame.collect()}))
        return replace_staging(frame, path)

    def merging(spark, stores, as_of, tag, among=None):
        merged.append(None if among is None else {r.id for r in among.collect()})
        return merge_staging(spark, stores, as_of, tag, among)

    replace_staging, merge_staging = scheduled.replace_staging, scheduled.merge_staging
    monkeypatch.setattr(scheduled, "replace_staging", staging)
    monkeypatch.setattr(scheduled, "merge_staging", merging)
    runs = scheduled.daily_load_runs(spark, base, stores_root=f"{scratch}/daily").orderBy("run_at").collect()
    assert len(staged) == 3 and not any("quake_lake.parquet" in f for files, _ in staged for f in files)
    assert merged == [None, {"late", "e4"}, {"new"}]
    lake = Stores(f"{scratch}/daily", lake_base=f"{base}/quake_lake.parquet").lake.read(spark)
    assert staged[-1][1] == {r.id: r.magnitude for r in stage(lake).collect()} and staged[-1][1]["e1"] == 7.0
    assert [(r.pulled, r.staged, r.inserted) for r in runs] == [(1, 3, 3), (3, 4, 1), (2, 5, 1)]


def test_every_job_keeps_its_counts(spark, scratch):
    fetch = json.dumps({"features": []})
    base = write_tables(
        spark, f"{scratch}/tables", feed_snapshots=[(1, "f", T0, 200, fetch), (2, "f", T0, 503, "down")],
        feed_messages=[message(1, 5), (2, T0, 6, b"{broken")], quake_lake=[("l", 1.0, "p", 1, 0.0, 0.0, 0.0, T0, 1)] * 2,
    )
    jobs = {
        feed.snapshot_archive: {"fetched": 2, "failed": 1, "archived": 1},
        log.messages_to_lake: {"pulled": 2, "saved": 1, "rejected": 1},
        lake.lake_to_staging: {"read": 2, "staged": 1},
        load.staging_merge_events: {"staged": 1, "inserted": 1},
        streams.stream_incremental_load: {"pulled": 2, "saved": 1, "rejected": 1, "inserted": 1},
    }
    for job, expected in jobs.items():
        root = f"{scratch}/{job.__name__}"
        job(spark, base, stores_root=root)
        assert {r.stage: r.n_rows for r in scheduled.stage_counts(spark, root).collect()} == expected, job.__name__
    root = f"{scratch}/load_run"
    load.load_run(spark, base, stores_root=root)
    (run,) = [r.run_id for r in scheduled.stage_counts(spark, root).where("stage = 'staged'").collect()]
    kept = scheduled.stage_counts(spark, root).where(F.col("run_id") == run)
    assert {r.stage: r.n_rows for r in kept.collect()} == {"pulled": 2, "saved": 1, "rejected": 1, "staged": 2, "inserted": 2}


def test_ids_keep_their_written_form(spark, scratch):
    written = ["10.0", "1.50", "1e5", "-7", '"s"']
    feature = '{"properties": {"id": 3.0, "mag": 1, "time": 5, "x\\"id": 4.0}, "id": %s, "geometry": null}'
    body = '{"features": [%s]}' % ", ".join(feature % i for i in written)
    value = '{"extra": {"id": 3.0}, "id": %s, "magnitude": 1, "place": "id: 5", "time": 5, "longitude": 1, "latitude": 2, "depth": 3}'
    base = write_tables(
        spark, f"{scratch}/tables", feed_snapshots=[(1, "f", T0, 200, body)],
        feed_messages=[(n, T0, n, (value % i).encode()) for n, i in enumerate(written + ["01"])],
    )
    expected = ["10.0", "1.50", "1e5", "-7", "s"]
    assert [r.id for r in feed.feature_flatten(spark, base).orderBy("position").collect()] == expected
    rows = log.message_validate(spark, base).orderBy("message_id").collect()
    assert [r.id for r in rows] == [*expected, None] and rows[-1].reject_reason == "malformed"
    published = [json.loads(r.value)["id"] for r in feed.snapshot_to_messages(spark, base).collect()]
    assert sorted(published, key=str) == sorted([10.0, 1.5, 1e5, -7, "s"], key=str)
