"""Corrected events, event details, the field profile and the density map against direct versions."""

import json
import os
from collections import defaultdict
from datetime import timedelta

import duckdb
import numpy as np
import pytest

from temblor.plans import  documents, hazard, log, seismology
from temblor.sources import tables

from .helpers import assert_same_rows, spark_rows
from .tables import T0, event, write_tables
from .test_seismology import haversine

DAY = timedelta(days=1)


def fetch(n, hours, ids, feed="a", **properties):
    features = [{"id": i, "properties": {"mag": 3, "time": int(T0.timestamp() * 1000), **properties}} for i in ids]
    return (n, feed, T0 + timedelta(hours=hours), 200, json.dumps({"features": features}))


def delivery(id_, magnitude, place, arrival):
    return (id_, magnitude, place, int(T0.timestamp() * 1000), 20.0, 10.0, 5.0, T0, arrival)


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corrected"))
    lake = [delivery("revised", 4.0, "old", 1), delivery("revised", 4.5, "new", 2), delivery("long", 3.5, "x" * 256, 1), delivery("nan", float("nan"), None, 1)]
    polls = [fetch(1, 1, ["gone", "back", "elsewhere", "stays"]), fetch(2, 2, ["stays"]), fetch(3, 3, ["stays", "back"])]
    polls += [fetch(4, 25, ["new"]), (5, "a", T0 + timedelta(hours=1.5), 503, "")]  # "stays" aged out by then
    write_tables(
        spark, base, quake_lake=lake, feed_polls=polls, feed_snapshots=[fetch(6, 2, ["elsewhere"], feed="b")],
        quake_events=[event(i, 3.0) for i in ("gone", "back", "elsewhere", "stays", "revised", "long")] + [event("nan", float("nan"))],
    )
    return base


def bodies(base, *names):
    """(fetched_at, fetch_id, parsed body) of good fetches, read without Spark."""
    for name in names:
        for at, n, body in duckdb.sql(f"SELECT fetched_at, fetch_id, body FROM '{base}/{name}.parquet' WHERE http_status = 200").fetchall():
            try:
                parsed = json.loads(body)
            except ValueError:
                continue
            if isinstance(parsed, dict):
                yield at, n, parsed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_details_come_from_the_last_listing(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    last = {}
    for at, n, body in bodies(base, "feed_snapshots", "feed_polls"):
        for position, f in enumerate(body["features"] if isinstance(body.get("features"), list) else []):
            key = (at, n, -position)
            if isinstance(f, dict) and isinstance(f.get("id"), str) and key > last.get(f["id"], (key[0] - 9999 * DAY,))[:3]:
                last[f["id"]] = (*key, f.get("properties") or {})
    found = documents.event_details(spark, base).collect()
    assert len(found) == tables.events(spark, base).select("id").distinct().count()
    text = lambda v: v if isinstance(v, str) else None
    actual = [(r.id, r.listed_at is not None, r.status, r.mag_type) for r in found]
    expected = [(r.id, r.id in last, *(text(last[r.id][3].get(k)) if r.id in last else None for k in ("status", "magType"))) for r in found]
    assert_same_rows(actual, expected)
    numbers = [r for r in found if r.id in last and isinstance(last[r.id][3].get("rms"), float)]
    assert numbers and all(r.rms == last[r.id][3]["rms"] for r in numbers)


def test_details_of_odd_properties(spark, scratch):
    fetches = [
        fetch(1, 1, ["a"], status="reviewed", nst=5),
        fetch(2, 2, ["a", "a"], status=7, magType="ml", nst="12.9", gap="x", rms=None, updated=1_000.7),
        fetch(3, 2, ["b"], nst=1e12, gap=True, updated=1e300),
    ]
    base = write_tables(spark, scratch, feed_polls=fetches, quake_events=[event(i, 3.0) for i in "abc"])
    rows = {r.id: r for r in documents.event_details(spark, base).collect()}
    assert tuple(rows["a"])[2:7] == (None, "ml", 12, None, None) and rows["a"].updated.microsecond == 0
    assert tuple(rows["b"])[2:] == (None,) * 6 and tuple(rows["c"])[1:] == (None,) * 7


def count_values(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            p = f"{path}.{k}" if path else k
            out[p, kind(v)] += 1
            count_values(v, p, out)
    elif isinstance(value, list):
        for v in value:
            out[f"{path}[]", kind(v)] += 1
            count_values(v, f"{path}[]", out)


def kind(v):
    if v is None or isinstance(v, (bool, str)):
        return {type(None): "null", bool: "boolean", str: "string"}[type(v)]
    return "object" if isinstance(v, dict) else "array" if isinstance(v, list) else "number"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile_counts_every_value(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    values, seen = defaultdict(int), defaultdict(list)
    for at, _, body in bodies(base, "feed_snapshots"):
        mine = defaultdict(int)
        count_values(body, "", mine)
        for key, n in mine.items():
            values[key] += n
            seen[key].append(at)
    expected = [(*key, n, len(seen[key]), min(seen[key]), max(seen[key])) for key, n in values.items()]
    found = documents.feed_field_profile(spark, base).selectExpr("path", "type", "values", "snapshots", "unix_micros(first_fetched_at)", "unix_micros(last_fetched_at)")
    micros = lambda t: round(t.timestamp() * 1_000_000)
    assert_same_rows(spark_rows(found), [(*row[:4], micros(row[4]), micros(row[5])) for row in expected])


def test_field_profile_of_odd_documents(spark, scratch):
    deep = '{"a": 1, "a": null, "": [[1, [true]], {"b.c": "x"}], "d": {"": {"e": 0}}, "\\ud800": ' + "9" * 900 + "}"
    fetches = [(i, "a", T0, 200, body) for i, body in enumerate([deep, "{}", "[1]", "{", None])] + [(9, "a", T0, 500, '{"no": 1}')]
    base = write_tables(spark, scratch, feed_snapshots=fetches)
    found = {(r.path, r.type): r["values"] for r in documents.feed_field_profile(spark, base).collect()}
    assert found == {
        ("a", "null"): 1, ("", "array"): 1, ("[]", "array"): 1, ("[]", "object"): 1, ("[][]", "number"): 1, ("[][]", "array"): 1,
        ("[][][]", "boolean"): 1, ("[].b.c", "string"): 1, ("?", "number"): 1,
        ("d", "object"): 1, ("d.", "object"): 1, ("d..e", "number"): 1,
    }


def every_cell(lat, lon, reach=300.0, width=100.0):
    """Counts and densities of all cells from all sources."""
    south, west = np.meshgrid(np.arange(-90, 90), np.arange(-180, 180), indexing="ij")
    count, density = np.zeros(south.shape, int), np.zeros(south.shape)
    for a, b in zip(lat, lon):
        d = haversine(a, b, south + 0.5, west + 0.5)
        count += d <= reach
        density += np.where(d <= reach, 1000 * np.exp(-(d**2) / (2 * width**2)) / (2 * np.pi * width**2), 0)
    return {(int(y), int(x)): (int(count[y + 90, x + 180]), density[y + 90, x + 180]) for y, x in zip(south[count > 0], west[count > 0])}


def check_cells(found, expected):
    assert {(r.cell_lat, r.cell_lon): r.sources for r in found} == {cell: n for cell, (n, _) in expected.items()}
    assert all(np.isclose(r.density, expected[r.cell_lat, r.cell_lon][1], rtol=1e-9) for r in found)


def test_density_near_poles_and_the_180th_meridian(spark):
    points = [(90.0, 0.0), (-89.9, 12.0), (87.2, -170.0), (86.0, 5.0), (51.5, 179.99), (-17.0, -180.0), (0.0, 180.0), (0.5, 0.5), (0.5, 0.5)]
    found = hazard.smoothed_density(spark.createDataFrame(points + [(float("nan"), 1.0)], "lat double, lon double"), 100.0, 300.0).collect()
    check_cells(found, every_cell(*zip(*points)))


def test_density_map_of_mainshocks(spark, data_root):
    base = f"{data_root}/odd"
    main = {r.id for r in seismology.aftershock_declustering(spark, base).where("is_mainshock").collect()}
    rows = [r for r in tables.events(spark, base).collect() if r.id in main and r.magnitude >= 2.5 and r.latitude == r.latitude and r.longitude == r.longitude]
    check_cells(hazard.smoothed_seismicity(spark, base).collect(), every_cell([r.latitude for r in rows], [r.longitude for r in rows]))
