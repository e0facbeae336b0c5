"""Snapshot classification, flattening and message publishing on hand-written bodies."""

import json

import pytest
from pyspark.sql import functions as F

from temblor.operators import snapshots as snap
from temblor.plans import feed
from temblor.schemas import SNAPSHOTS

from .helpers import assert_same_rows, spark_rows, utc
from .tables import T0, write_tables

GOOD = {
    "type": "FeatureCollection",
    "metadata": {"count": 2},
    "features": [
        {
            "type": "Feature",
            "id": "q1",
            "properties": {"mag": 4.5, "place": "10 km N of Alder", "time": 1772323200123, "extra": 1},
            "geometry": {"type": "Point", "coordinates": [-120.5, 36.25, 10]},
        },
        {
            "type": "Feature",
            "id": "q2",
            "properties": {"mag": -0.3, "place": 'Peña "Alta"', "time": 1772323260000},
            "geometry": {"type": "Point", "coordinates": [179.99, -17.8, -1.2]},
        },
        {"type": "Feature", "id": 5, "properties": {"mag": "4.1", "time": 1772323200123.9}, "geometry": None},
        {"type": "Feature", "id": "q4", "properties": {"mag": True, "place": "x", "time": 1}, "geometry": {"coordinates": [1, 2]}},
    ],
}


def snapshots(spark, bodies):
    rows = [(i, "test_feed_day", utc(2026, 3, 1, 0, 15, i), status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, SNAPSHOTS)


def test_outcomes_and_counts(spark):
    # Made-up failed responses: an HTML error page, a cut-off body, an object without features.
    bodies = [
        (200, json.dumps(GOOD)),
        (503, "<html><body>busy</body></html>"),
        (200, json.dumps(GOOD)[:80]),
        (200, json.dumps({"type": "FeatureCollection", "metadata": {"count": "3"}})),
        (200, json.dumps({"features": [], "metadata": {"count": 0}})),
        (429, json.dumps(GOOD)),
        (200, "503"),
    ]
    rows = snap.parse_snapshots(snapshots(spark, bodies)).orderBy("fetch_id").collect()
    assert [r["outcome"] for r in rows] == ["ok", "http_error", "not_json", "no_features", "ok", "http_error", "not_json"]
    assert [r["feature_count"] for r in rows] == [4, None, None, None, 0, None, None]
    assert [r["declared_count"] for r in rows] == [2, None, None, 3, 0, 2, None]


def test_typed_features(spark):
    parsed = snap.parse_snapshots(snapshots(spark, [(200, json.dumps(GOOD))]))
    rows = snap.typed_features(snap.explode_features(parsed)).orderBy("position").collect()
    assert [r["id"] for r in rows] == ["q1", "q2", "5", "q4"]
    assert rows[0]["depth"] == 10.0 and rows[0]["time"] == 1772323200123
    assert rows[1]["place"] == 'Peña "Alta"'
    assert rows[2]["magnitude"] == 4.1 and rows[2]["time"] == 1772323200123 and rows[2]["place"] is None
    assert rows[2]["longitude"] is None and rows[3]["depth"] is None and rows[3]["magnitude"] is None


def test_messages_keep_json_types(spark):
    parsed = snap.parse_snapshots(snapshots(spark, [(200, json.dumps(GOOD))]))
    rows = snap.feature_messages(snap.explode_features(parsed)).orderBy("position").collect()
    values = [json.loads(r["value"].decode("utf-8")) for r in rows]
    assert values[0] == {
        "id": "q1", "magnitude": 4.5, "place": "10 km N of Alder", "time": 1772323200123,
        "longitude": -120.5, "latitude": 36.25, "depth": 10,
    }
    assert values[2] == {
        "id": 5, "magnitude": "4.1", "place": None, "time": 1772323200123.9,
        "longitude": None, "latitude": None, "depth": None,
    }
    assert rows[0]["arrival_ms"] == 1772324100000


def test_archive_rows_name_and_count(spark):
    parsed = snap.parse_snapshots(
        snapshots(spark, [(200, json.dumps(GOOD)), (200, json.dumps({"type": "x"})), (503, "busy")])
    )
    rows = snap.archive_rows(parsed).orderBy("fetch_id").collect()
    assert [r["snapshot_name"] for r in rows] == [
        "raw/test_feed_day/feed_20260301_001500.json",
        "raw/test_feed_day/feed_20260301_001501.json",
    ]
    assert [r["feature_count"] for r in rows] == [4, None]
    assert rows[0]["body"] == json.dumps(GOOD)
    assert str(rows[0]["fetch_date"]) == "2026-03-01"


def test_flatten_counts_match_scan(spark, sf001):
    from temblor.plans import feed

    scan = feed.snapshot_scan(spark, sf001)
    total = scan.where(F.col("outcome") == "ok").agg(F.sum("feature_count")).first()[0]
    assert feed.feature_flatten(spark, sf001).count() == total


def _all_of(spark, base):
    messages = spark_rows(feed.feed_messages_of(feed.parsed_snapshots(spark, base)).drop("fetched_at"))
    read = [(str(json.loads(value)), *more) for value, *more in messages]  # 1.5E3 and 1500.0 are the same value
    return [spark_rows(feed.snapshot_scan(spark, base)), spark_rows(feed.feature_flatten(spark, base)), read]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_long_bodies_are_read_feature_by_feature(spark, data_root, monkeypatch, scale):
    whole = _all_of(spark, f"{data_root}/{scale}")
    monkeypatch.setattr(snap, "WHOLE_BYTES", 0)
    for by_feature, expected in zip(_all_of(spark, f"{data_root}/{scale}"), whole):
        assert expected
        assert_same_rows(by_feature, expected)


def test_odd_bodies_read_feature_by_feature(spark, scratch, monkeypatch):
    bodies = [
        '{"features": [{"id": 10.0, "properties": {"mag": "1.5"}}, 3, null, "s", [1, 2]], "metadata": {"count": "5"}}', ' {"features": []} ',
        '{"features": [{"id": 1}], "features": [{"id": 2}, {}]}', '{"features": {"a": 1}}', '{"features": "[1]", "metadata": 7}', "{}", "[1]", "", None,
        '{"features": [{"id": 1},', '{"features": []} x', '{"features": []}, {"features": []}', '{"features": [NaN]}',
    ]
    base = write_tables(spark, scratch, feed_snapshots=[(i, "a", T0, 200, body) for i, body in enumerate(bodies)])
    whole = _all_of(spark, base)
    monkeypatch.setattr(snap, "WHOLE_BYTES", 0)
    for by_feature, expected in zip(_all_of(spark, base), whole):
        assert_same_rows(by_feature, expected)
    assert [row[3] for row in sorted(whole[0])] == ["ok"] * 3 + ["no_features"] * 3 + ["not_json"] * 7
