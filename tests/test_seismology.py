"""Seismology jobs against brute-force versions computed in NumPy over all pairs."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from temblor.operators.spatial import pairs_within
from temblor.plans import seismology as S
from temblor.sources import tables

from .tables import T0, event, write_tables

R = 6371.0


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * R * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def load_points(spark, base, where=None):
    df = tables.events(spark, base).where(
        "event_time is not null and latitude is not null and longitude is not null"
    )
    if where:
        df = df.where(where)
    pdf = df.selectExpr("id", "magnitude", "latitude", "longitude", "unix_micros(event_time) AS t_us").toPandas()
    return pdf


def brute_duplicates(pdf, seconds=16, km=100.0):
    ids = pdf["id"].tolist()
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lat, lon, t = pdf["latitude"].values, pdf["longitude"].values, pdf["t_us"].values
    for i in range(len(ids)):
        d = haversine(lat[i], lon[i], lat, lon)
        near = np.where((np.abs(t - t[i]) <= seconds * 1_000_000) & (d <= km))[0]
        for j in near:
            if j != i:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def brute_declustering(pdf):
    pdf = pdf[pdf["magnitude"].notna() & ~np.isnan(pdf["magnitude"].astype(float))].copy()
    pdf = pdf.sort_values(by=["magnitude", "t_us", "id"], ascending=[False, True, True]).reset_index(drop=True)
    m, lat, lon, t = pdf["magnitude"].values, pdf["latitude"].values, pdf["longitude"].values, pdf["t_us"].values
    assigned = [None] * len(pdf)
    for i in range(len(pdf)):
        if assigned[i] is not None:
            continue
        assigned[i] = pdf["id"][i]
        L, T = S.window_km(m[i]), S.window_days(m[i])
        dt_days = (t - t[i]) / 86_400_000_000
        d = haversine(lat[i], lon[i], lat, lon)
        take = np.where((m <= m[i]) & (dt_days > 0) & (dt_days <= T) & (d <= L))[0]
        for j in take:
            if assigned[j] is None:
                assigned[j] = pdf["id"][i]
    return {pdf["id"][k]: (assigned[k], assigned[k] == pdf["id"][k]) for k in range(len(pdf))}


def brute_dbscan(pdf, eps=10.0, min_points=8):
    ids = pdf["id"].tolist()
    lat, lon = pdf["latitude"].values, pdf["longitude"].values
    n = len(ids)
    nbrs = [np.where(haversine(lat[i], lon[i], lat, lon) <= eps)[0] for i in range(n)]
    core = [len(nb) >= min_points for nb in nbrs]
    label = [None] * n
    for i in range(n):
        if not core[i] or label[i] is not None:
            continue
        comp, stack = [], [i]
        label[i] = -1
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in nbrs[x]:
                if core[y] and label[y] is None:
                    label[y] = -1
                    stack.append(y)
        name = min(ids[x] for x in comp)
        for x in comp:
            label[x] = name
    out = {}
    for i in range(n):
        if core[i]:
            out[ids[i]] = (label[i], True)
            continue
        best = None
        for j in nbrs[i]:
            if core[j]:
                key = (haversine(lat[i], lon[i], lat[j], lon[j]), ids[j])
                if best is None or key < best[0]:
                    best = (key, label[j])
        out[ids[i]] = (best[1] if best else None, False)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicates_match_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in S.cross_network_duplicates(spark, base).collect()}
    assert got == brute_duplicates(load_points(spark, base))


def test_duplicates_are_transitive(spark, scratch):
    rows = [event("a", 1.0, minutes=0, lat=0.0), event("b", 1.0, minutes=0.2, lat=0.8), event("c", 1.0, minutes=0.4, lat=1.6)]
    rows.append(event("far", 1.0, minutes=0.1, lat=30.0))
    base = write_tables(spark, scratch, quake_events=rows)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in S.cross_network_duplicates(spark, base).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_declustering_matches_sequential(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r["id"]: (r["mainshock_id"], r["is_mainshock"]) for r in S.aftershock_declustering(spark, base).collect()}
    assert got == brute_declustering(load_points(spark, base))


def test_declustering_chain(spark, scratch):
    # b sits in a's window; c is in b's window but not a's, so c becomes a mainshock.
    rows = [
        event("a", 5.0, minutes=0, lat=0.0),
        event("b", 4.0, minutes=60, lat=0.3),
        event("c", 3.0, minutes=120, lat=0.6),
    ]
    base = write_tables(spark, scratch, quake_events=rows)
    got = {r["id"]: (r["mainshock_id"], r["is_mainshock"]) for r in S.aftershock_declustering(spark, base).collect()}
    assert got == brute_declustering(load_points(spark, base))


def test_dense_aftershocks_are_not_compared_with_each_other(spark, scratch, monkeypatch):
    rows = [event("main", 7.0, lat=0.0)] + [event(f"a{n:03}", 1.0 + n % 30 / 10, minutes=1 + n / 100, lat=0.01) for n in range(300)]
    base = write_tables(spark, scratch, quake_events=rows)
    pairs, written = [], S.written

    def counting(df, job):
        kept = written(df, job)
        pairs.append(kept.count() if kept.columns == ["i", "j"] else 0)
        return kept

    monkeypatch.setattr(S, "FIRST_BAND", 10)
    monkeypatch.setattr(S, "written", counting)
    got = {r["id"]: (r["mainshock_id"], r["is_mainshock"]) for r in S.aftershock_declustering(spark, base).collect()}
    assert got == brute_declustering(load_points(spark, base)) and sum(pairs) < 1000


def test_a_dense_swarm_without_a_large_event_lists_no_pairs(spark, scratch, monkeypatch):
    rows = [event(f"s{n:03}", 2.0 + n * 7 % 30 / 100, minutes=n / 100, lat=n % 10 / 1000) for n in range(300)]
    rows += [event(f"far{n}", 2.0, minutes=n, lat=40.0 + n) for n in range(5)]
    base = write_tables(spark, scratch, quake_events=rows)
    stored, written = [], S.written

    def counting(df, job):
        kept = written(df, job)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(S, "written", counting)
    got = {r["id"]: (r["mainshock_id"], r["is_mainshock"]) for r in S.aftershock_declustering(spark, base).collect()}
    assert got == brute_declustering(load_points(spark, base)) and max(stored) <= len(rows)


def test_close_pairs_are_found_without_broadcasting_cells(spark):
    rows = [("a", 0.0, 179.9, T0), ("b", 0.0, -179.9, T0 + timedelta(seconds=16)), ("c", 0.0, -179.9, T0 - timedelta(seconds=17))]
    points = spark.createDataFrame(rows, "id string, lat double, lon double, t timestamp")
    pairs = pairs_within(points, 100.0, "t", 16)
    assert [(r.a_id, r.b_id) for r in pairs.collect()] == [("a", "b")]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dbscan_matches_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    as_of = datetime(2026, 3, 23, tzinfo=timezone.utc)
    got = {r["id"]: (r["cluster_id"], r["is_core"]) for r in S.epicenter_clusters(spark, base, as_of=as_of).collect()}
    start, end = as_of - timedelta(days=30), as_of
    where = f"event_time >= timestamp'{start:%Y-%m-%d %H:%M:%S}' and event_time <= timestamp'{end:%Y-%m-%d %H:%M:%S}'"
    assert got == brute_dbscan(load_points(spark, base, where))


def test_dbscan_border_and_noise(spark, scratch):
    core = [event(f"c{i}", 1.0, minutes=i, lat=0.0 + i * 0.001, lon=0.0) for i in range(8)]
    rows = core + [event("border", 1.0, lat=0.095, lon=0.0), event("noise", 1.0, lat=5.0, lon=5.0)]
    base = write_tables(spark, scratch, quake_events=rows)
    got = {r["id"]: (r["cluster_id"], r["is_core"]) for r in S.epicenter_clusters(spark, base, as_of=T0 + timedelta(days=1)).collect()}
    assert got["border"] == ("c0", False) and got["noise"] == (None, False)
    assert all(got[f"c{i}"] == ("c0", True) for i in range(8))
