"""Reruns and replays: nothing is lost, doubled or changed. Rows and texts here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from temblor.functions.json_values import as_number, json_object
from temblor.operators.components import connected_components
from temblor.plans import feed
from temblor.sources.stores import Store, Stores
from temblor.schemas import EVENTS
from temblor.streaming import jobs


def _event(spark, day):
    row = ("kq1", 1.0, "somewhere", day, 0.0, 0.0, 1.0, day)
    return spark.createDataFrame([row], EVENTS)


def test_a_rewritten_slice_is_replaced_as_a_whole(spark, scratch):
    events = Stores(scratch).events
    events.write_slice(_event(spark, dt.datetime(2026, 1, 5)), "load")
    events.write_slice(_event(spark, dt.datetime(2026, 3, 5)), "load")
    assert [r.event_time.month for r in events.read(spark).collect()] == [3]
    events.write_slice(_event(spark, dt.datetime(2026, 3, 5)).limit(0), "load")
    assert events.read(spark).count() == 0


def test_ingest_publishes_once_after_a_crash_between_its_writes(spark, sf001, scratch, monkeypatch):
    def crash(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(feed, "archive_new", crash)
        with pytest.raises(RuntimeError):
            feed.ingest_run(spark, sf001, scratch)
    report = feed.ingest_run(spark, sf001, scratch)
    published = report.agg(F.sum("published")).first()[0]
    assert published > 0
    assert Stores(scratch).log.read(spark).count() == published
    feed.ingest_run(spark, sf001, scratch)
    assert Stores(scratch).log.read(spark).count() == published


def test_a_second_incremental_load_changes_no_row(spark, sf001, scratch):
    first = {r.id: str(r) for r in jobs.stream_incremental_load(spark, sf001, stores_root=scratch).collect()}
    again = {r.id: str(r) for r in jobs.stream_incremental_load(spark, sf001, stores_root=scratch).collect()}
    assert first == again


@pytest.mark.parametrize(
    "text, good",
    [
        ('{"a": 1}', True),
        (' {"a": 1, "a": 2} ', True),
        ('{"a": 1} junk', False),
        ('{"a": 1}{"b": 2}', False),
        ('{"a": 1}] junk', False),
        ('{"a": 1},0] junk', False),
        ("[1]", False),
        ('{"a": ', False),
        ("", False),
        (None, False),
    ],
)
def test_only_one_complete_object_is_json(spark, text, good):
    from temblor.config import configure

    configure(spark)
    rows = spark.createDataFrame([(text,)], "t string").select(json_object(F.col("t")).isNotNull().alias("ok"))
    assert rows.first().ok is good


def test_number_texts(spark):
    texts = ["4.5", "-1e3", "NaN", "4.5d", "0x1p3", "abc", "true"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.n is not None for r in rows.select("i", as_number(F.col("t")).alias("n")).orderBy("i").collect()]
    assert found == [True, True, True, False, False, False, False]


def test_components_of_a_long_chain(spark):
    chain = [0, *range(2, 1000), 1, *range(1000, 1999)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    labels = connected_components(edges).collect()
    assert len(labels) == len(chain) and {r.component for r in labels} == {0}
