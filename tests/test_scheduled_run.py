"""From fetched snapshots to what the service lists, and audits across the stages. Events are made up."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from temblor.plans import log, scheduled, seismology, serving

from .tables import T0, event, write_tables

HOUR = timedelta(hours=1)


def body(*ids, magnitude=5.0, time=T0, place="Testland"):
    def feature(id_):
        properties = {"mag": magnitude, "place": place, "time": int(time.timestamp() * 1000)}
        return {"id": id_, "properties": properties, "geometry": {"coordinates": [1.0, 2.0, 3.0]}}

    return json.dumps({"features": [feature(i) for i in ids]})


def lake_row(id_, arrival_ms=1, place="Testland", lat=2.0, lon=1.0, time=T0, magnitude=4.5):
    return (id_, magnitude, place, int(time.timestamp() * 1000), lon, lat, 3.0, time, arrival_ms)


@pytest.fixture()
def base(spark, scratch):
    message = {"id": "logged", "magnitude": 4.2, "place": None, "time": 1773100800000, "longitude": 1, "latitude": 2, "depth": 3}
    return write_tables(
        spark,
        scratch + "/tables",
        feed_snapshots=[
            (1, "day", T0 + HOUR, 200, body("fetched", "taken-back")),
            (2, "day", T0 + 2 * HOUR, 200, body("fetched")),
            (3, "day", T0 + 3 * HOUR, 500, "down"),
            (4, "day", T0 + 4 * HOUR, 200, body()),
            (5, "day", T0 + 30 * HOUR, 200, body("later", time=T0 + 29 * HOUR)),
        ],
        feed_messages=[(1, T0, 5, json.dumps(message).encode()), (2, T0, 6, b"{broken")],
        quake_lake=[lake_row("in-lake"), lake_row("in-lake"), lake_row("x" * 51), lake_row("stored")],
        quake_events=[event("stored", 4.9), event("only-stored", 1.0)],
    )


def counts_of(spark, root):
    rows = scheduled.stage_counts(spark, root).collect()
    by_run = {}
    for row in rows:
        by_run.setdefault(row.run_id, {})[row.stage] = row.n_rows
    return list(by_run.values())


def test_the_service_lists_what_the_feed_delivered(spark, base, scratch):
    root = scratch + "/run"
    first = sorted(map(tuple, scheduled.scheduled_run(spark, base, stores_root=root).collect()))
    assert [r[0] for r in first] == ["fetched", "in-lake", "later", "logged", "only-stored", "stored", "taken-back"]
    strong = [r.id for r in serving.strong_events(spark, base, stores_root=root).collect()]
    assert set(strong) == {"fetched", "in-lake", "later", "logged", "stored", "taken-back"}
    assert serving.event_stats(spark, base, stores_root=root).first()[0] == 7
    expected = {"fetched": 5, "failed": 1, "published": 4, "archived": 4, "pulled": 6, "saved": 5, "rejected": 1, "staged": 6, "inserted": 5}
    assert counts_of(spark, root) == [expected]

    again = scheduled.scheduled_run(spark, base, as_of="2027-01-01", stores_root=root)
    assert sorted(map(tuple, again.collect())) == first
    assert sorted(c["inserted"] for c in counts_of(spark, root)) == [0, 5]


@pytest.mark.parametrize("step", ["ingest", "consume", "replace_staging", "merge_staging"])
def test_a_resumed_run_ends_like_an_undisturbed_one(spark, base, scratch, monkeypatch, step):
    work = getattr(scheduled, step)

    def crash(*args):
        work(*args)
        raise RuntimeError("lost the driver")

    with monkeypatch.context() as m:
        m.setattr(scheduled, step, crash)
        with pytest.raises(RuntimeError):
            scheduled.scheduled_run(spark, base, stores_root=scratch + "/broken")
    resumed = scheduled.scheduled_run(spark, base, stores_root=scratch + "/broken")
    whole = scheduled.scheduled_run(spark, base, stores_root=scratch + "/whole")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_catalogue_joins_reports_of_one_quake(spark, scratch):
    second = timedelta(seconds=1)
    chain = [lake_row(f"c{i:02}", arrival_ms=i, time=T0 + 15 * i * second, magnitude=float(i)) for i in range(20)]
    odd = [lake_row("far", lat=50.0), lake_row("lost", lat=float("nan")), lake_row("c03", arrival_ms=None, magnitude=9.0)]
    base = write_tables(spark, scratch + "/tables", quake_lake=chain + odd)
    rows = {r.quake_id: r for r in seismology.quake_catalogue(spark, base).collect()}
    assert set(rows) == {"c00", "far", "lost"}
    assert rows["c00"].ids == [f"c{i:02}" for i in range(20)]
    assert (rows["c00"].preferred_id, rows["c00"].magnitude) == ("c19", 19.0)


def test_catalogue_holds_every_delivered_id_once(spark, sf001):
    ids = seismology.quake_catalogue(spark, sf001).select(F.explode("ids").alias("id"))
    held = Counter(r.id for r in ids.collect())
    assert set(held.values()) == {1}
    assert set(held) == {r.id for r in log.latest_version_table(spark, sf001).select("id").collect()}
