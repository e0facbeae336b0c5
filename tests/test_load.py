"""Merge and stream scenarios: insert-only merges, replays, restarts and batch sizes."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from temblor.operators import messages as msg
from temblor.operators.serving import new_events, stage
from temblor.plans import load
from temblor.schemas import EVENT_COLUMNS, EVENTS, MESSAGES
from temblor.sources.stores import Stores, setup
from temblor.streaming import jobs as streams
from temblor.streaming.load import consume_log, merge_waiting, waiting_rows

from .tables import T0, event, write_tables

DAY_MS = 86_400_000
T0_MS = int(T0.timestamp() * 1000)


def msg_row(mid, id_, mag, arrival, time_ms=T0_MS):
    value = {"id": id_, "magnitude": mag, "place": f"near {id_}", "time": time_ms,
             "longitude": 1.0, "latitude": 2.0, "depth": 3.0}
    return (mid, None, arrival, json.dumps(value).encode())


def write_log_batches(spark, folder, batches):
    """One Parquet file per batch, written in order (the file stream takes oldest first)."""
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, MESSAGES)
        df.coalesce(1).write.mode("append").parquet(folder)
        os.utime(folder, None)


BATCHES = [
    [msg_row(1, "a", 1.0, 1000), msg_row(2, "b", 4.0, 1001), msg_row(3, "b", 4.0, 1002)],
    [msg_row(4, "b", 4.3, 2000, T0_MS + DAY_MS), msg_row(5, "c", 2.0, 2001)],
    [msg_row(6, "d", 5.0, 3000, T0_MS - 365 * DAY_MS)],
]


def table(stores, spark):
    return {r["id"]: r["magnitude"] for r in stores.events.read(spark).collect()}


def test_incremental_merge_per_batch(spark, scratch):
    log = f"{scratch}/log"
    write_log_batches(spark, log, BATCHES)
    stores = Stores(f"{scratch}/stores")
    setup(spark, stores)
    total = consume_log(spark, log, stores, "s1", max_files=1, merge=True)
    assert total == {"pulled": 6, "saved": 6, "rejected": 0, "inserted": 4}
    batches = stores.counts.read(spark).where("stage = 'inserted'").orderBy("run_id").collect()
    assert [(r.run_id, r.n_rows) for r in batches] == [("s1-00000000", 2), ("s1-00000001", 1), ("s1-00000002", 1)]
    assert table(stores, spark) == {"a": 1.0, "b": 4.0, "c": 2.0, "d": 5.0}
    assert stores.lake.read(spark).count() == 6
    # A rerun from the same checkpoint finds nothing new.
    consume_log(spark, log, stores, "s1", max_files=1, merge=True)
    assert stores.lake.read(spark).count() == 6 and stores.events.read(spark).count() == 4


def test_restart_after_lake_write_loses_nothing(spark, scratch):
    log = f"{scratch}/log"
    write_log_batches(spark, log, BATCHES)
    stores = Stores(f"{scratch}/stores")
    setup(spark, stores)

    def crash(batch_id, step):
        if batch_id == 1 and step == "lake":
            raise RuntimeError("made-up crash between the lake write and the merge")

    try:
        consume_log(spark, log, stores, "s2", max_files=1, merge=True, hook=crash)
    except Exception:
        pass
    assert table(stores, spark) == {"a": 1.0, "b": 4.0}
    consume_log(spark, log, stores, "s2", max_files=1, merge=True)
    assert table(stores, spark) == {"a": 1.0, "b": 4.0, "c": 2.0, "d": 5.0}
    assert stores.lake.read(spark).count() == 6


@pytest.mark.parametrize("stopped_at, judged", [("hook", [0, 1, 2]), ("quarantine", [0, 1, 1, 2])])
def test_a_restart_judges_again_only_what_it_must(spark, scratch, monkeypatch, stopped_at, judged):
    log = f"{scratch}/log"
    broken = (7, None, 2002, b"{broken")  # made up, like all messages here
    write_log_batches(spark, log, [BATCHES[0], [*BATCHES[1], broken], BATCHES[2]])
    stores = Stores(f"{scratch}/stores")
    setup(spark, stores)
    calls, stops = [], ["once"]
    judge, quarantine_rows = msg.judge_messages, msg.quarantine_rows

    def counted(batch):
        calls.append(batch.agg(F.min("arrival_ms")).first()[0] // 1000 - 1)
        return judge(batch)

    def stop(number, *_):
        if number == 1 and stops:
            stops.pop()
            raise RuntimeError("made-up crash")

    def quarantined(rows):
        if stopped_at == "quarantine":
            stop(calls[-1])
        return quarantine_rows(rows)

    monkeypatch.setattr(msg, "judge_messages", counted)
    monkeypatch.setattr(msg, "quarantine_rows", quarantined)
    with pytest.raises(Exception, match="made-up crash"):
        consume_log(spark, log, stores, "s", max_files=1, merge=True, hook=stop if stopped_at == "hook" else None)
    total = consume_log(spark, log, stores, "s", max_files=1, merge=True)
    assert calls == judged
    assert total == {"pulled": 4, "saved": 3, "rejected": 1, "inserted": 2}
    assert table(stores, spark) == {"a": 1.0, "b": 4.0, "c": 2.0, "d": 5.0}
    assert stores.lake.read(spark).count() == 6 and stores.quarantine.read(spark).count() == 1


def test_batch_size_does_not_change_the_table(spark, scratch):
    log = f"{scratch}/log"
    write_log_batches(spark, log, BATCHES)
    finals = []
    for i, size in enumerate([1, 2, 3]):
        stores = Stores(f"{scratch}/stores{i}")
        setup(spark, stores)
        consume_log(spark, log, stores, f"b{i}", max_files=size, merge=True)
        finals.append(stores.events.read(spark).drop("created_at").collect())
    assert sorted(finals[0]) == sorted(finals[1]) == sorted(finals[2])


def test_merge_is_insert_only_and_idempotent(spark, scratch):
    lake = spark.createDataFrame(
        [("a", 9.0, "p", 1, 0.0, 0.0, 0.0, T0, 5), ("z", 1.0, "p", 1, 0.0, 0.0, 0.0, T0, 5)],
        "id string, magnitude double, place string, time bigint, longitude double, latitude double, depth double, event_time timestamp, arrival_ms bigint",
    )
    target = spark.createDataFrame([("a", 1.0, "p", T0, 0.0, 0.0, 0.0, T0)], ", ".join(
        f"{c} {t}" for c, t in zip(EVENT_COLUMNS, ["string", "double", "string", "timestamp", "double", "double", "double", "timestamp"])
    ))
    as_of = F.lit(T0 + timedelta(days=1)).cast("timestamp")
    fresh = new_events(stage(lake), target, as_of, batch_limit=10).collect()
    assert [r["id"] for r in fresh] == ["z"]
    merged = target.unionByName(new_events(stage(lake), target, as_of))
    assert new_events(stage(lake), merged, as_of).count() == 0


def test_staging_survivor_rules(spark):
    rows = [
        ("k", 2.0, "later", 1, 0.0, 0.0, 0.0, T0, 20),
        ("k", 3.0, "older", 1, 0.0, 0.0, 0.0, T0, None),
        ("k", 1.0, "older-too", 1, 0.0, 0.0, 0.0, T0, None),
        ("x" * 51, 1.0, "long id", 1, 0.0, 0.0, 0.0, T0, 1),
        ("p", 1.0, "q" * 256, 1, 0.0, 0.0, 0.0, T0, 1),
        ("p", 2.0, "fits", 1, 0.0, 0.0, 0.0, T0, 2),
        ("None", 1.0, "None", 1, 0.0, 0.0, 0.0, T0, 1),
    ]
    lake = spark.createDataFrame(rows, "id string, magnitude double, place string, time bigint, longitude double, latitude double, depth double, event_time timestamp, arrival_ms bigint")
    got = {r["id"]: (r["magnitude"], r["place"]) for r in stage(lake).collect()}
    assert got == {"k": (1.0, "older-too"), "p": (2.0, "fits"), "None": (1.0, "None")}


def test_load_run_twice_changes_nothing(spark, scratch, sf001):
    root = f"{scratch}/stores"
    first = spark.createDataFrame(load.load_run(spark, sf001, as_of=T0, stores_root=root).collect(), EVENTS)
    lake1 = Stores(root).lake.read(spark).count()
    second = load.load_run(spark, sf001, as_of=T0, stores_root=root)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert Stores(root).lake.read(spark).count() == lake1


def test_stream_forms_equal_load_run(spark, scratch, sf001):
    batch = load.load_run(spark, sf001, as_of=T0, stores_root=f"{scratch}/a").drop("created_at")
    stream = streams.stream_incremental_load(spark, sf001, stores_root=f"{scratch}/b").drop("created_at")
    resumed = streams.stream_restart_resume(spark, sf001, stores_root=f"{scratch}/c").drop("created_at")
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    assert resumed.exceptAll(stream).count() == 0 and stream.exceptAll(resumed).count() == 0


def test_events_table_setup_keeps_existing(spark, scratch, sf001):
    from temblor.sources import tables

    out = load.events_table_setup(spark, sf001, stores_root=f"{scratch}/s")
    src = tables.events(spark, sf001)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_empty_log_still_merges_waiting_lake_rows(spark, scratch):
    lake_rows = [("w1", 2.0, "p", T0_MS, 0.0, 0.0, 0.0, T0, 5)]
    base = write_tables(spark, f"{scratch}/in", quake_lake=lake_rows)
    out = load.load_run(spark, base, as_of=T0, stores_root=f"{scratch}/s")
    assert [r["id"] for r in out.collect()] == ["w1"]


def test_staging_is_empty_after_merge_and_keeps_schema(spark, scratch, sf001):
    from temblor.schemas import STAGING

    out = load.staging_truncate(spark, sf001, as_of=T0, stores_root=f"{scratch}/s")
    assert out.count() == 0 and out.schema == STAGING


def test_only_rows_of_waiting_events_are_staged(spark, scratch):
    def delivery(id_, magnitude, arrival):
        return (id_, magnitude, None, T0_MS, 1.0, 2.0, 3.0, T0, arrival)

    lake = [delivery("a", 1.0, 5), delivery("b", 2.0, 7), delivery("b", 2.5, 6), delivery("b", 2.5, 6), delivery("x" * 51, 3.0, 1)]
    base = write_tables(spark, f"{scratch}/in", quake_lake=lake, quake_events=[event("a", 9.0)])
    stores = load.deployment(spark, base, f"{scratch}/stores", "waiting")
    setup(spark, stores)
    assert sorted(r["id"] for r in waiting_rows(spark, stores).collect()) == ["b"] * 3 + ["x" * 51]
    assert merge_waiting(spark, stores) == 1
    assert table(stores, spark) == {"a": 9.0, "b": 2.5}
