"""Boundary, tie, null and empty cases of the serving queries."""

from datetime import timedelta

from temblor.plans import serving

from .tables import T0, event, write_tables


def ids(df):
    return [r["id"] for r in df.orderBy("rank").collect()]


def test_latest_cuts_the_oldest_and_puts_null_first(spark, scratch):
    rows = [event(f"e{i:03d}", 1.0, minutes=i) for i in range(101)] + [event("nul", 1.0, minutes=None)]
    base = write_tables(spark, scratch, quake_events=rows)
    got = ids(serving.latest_events(spark, base))
    assert len(got) == 100 and got[0] == "nul" and "e000" not in got and "e001" not in got
    assert got[1] == "e100"


def test_recent_window_bounds(spark, scratch):
    as_of = T0 + timedelta(hours=24)
    rows = [
        event("exact", 1.0, minutes=0),
        ("older", 1.0, "x", T0 - timedelta(milliseconds=1), 0.0, 0.0, 0.0, T0),
        event("future", 1.0, minutes=60 * 48),
        event("nul", 1.0, minutes=None),
    ] + [event(f"r{i:03d}", 1.0, minutes=60 + i) for i in range(150)]
    base = write_tables(spark, scratch, quake_events=rows)
    got = ids(serving.recent_events(spark, base, as_of=as_of))
    assert got[0] == "future" and got[-1] == "exact" and len(got) == 152
    assert "older" not in got and "nul" not in got


def test_recent_rank_is_dense_across_partitions(spark, scratch):
    rows = [event(f"r{i:04d}", 1.0, minutes=i % 600) for i in range(3000)]
    base = write_tables(spark, scratch, quake_events=rows)
    ranked = serving.recent_events(spark, base, as_of=T0 + timedelta(hours=12)).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 3001))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r["event_time"].timestamp(), r["id"]) for r in by_rank]
    assert keys == sorted(keys)


def test_strong_threshold_nan_and_ties(spark, scratch):
    rows = [event("a399", 3.99), event("a400", 4.0), event("anul", None), event("anan", float("nan"))]
    rows += [event(f"t{i:03d}", 5.0) for i in range(101)]
    base = write_tables(spark, scratch, quake_events=rows)
    got = ids(serving.strong_events(spark, base))
    assert got[0] == "anan" and got[1:] == [f"t{i:03d}" for i in range(99)]


def test_strong_includes_exact_threshold(spark, scratch):
    base = write_tables(spark, scratch, quake_events=[event("a399", 3.99), event("a400", 4.0), event("anul", None)])
    assert ids(serving.strong_events(spark, base)) == ["a400"]


def test_stats_empty_table(spark, scratch):
    base = write_tables(spark, scratch)
    row = serving.event_stats(spark, base).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, None, None, None, None)


def test_stats_rounding_and_nulls(spark, scratch):
    base = write_tables(spark, scratch, quake_events=[event("a", 1.13), event("b", 1.14), event("c", None)])
    row = serving.event_stats(spark, base).first()
    assert row["total_earthquakes"] == 3 and row["avg_magnitude"] == 1.14
    assert row["max_magnitude"] == 1.14 and row["min_magnitude"] == 1.13


def test_stats_half_away_from_zero(spark, scratch):
    base = write_tables(spark, scratch, quake_events=[event("a", -1.005)])
    assert serving.event_stats(spark, base).first()["avg_magnitude"] == -1.01


def test_stats_nan(spark, scratch):
    base = write_tables(spark, scratch, quake_events=[event("a", 1.0), event("b", float("nan"))])
    row = serving.event_stats(spark, base).first()
    assert row["avg_magnitude"] != row["avg_magnitude"] and row["max_magnitude"] != row["max_magnitude"]
    assert row["min_magnitude"] == 1.0


def test_export_wire_format(spark, scratch):
    import json

    rows = [event("a", 1.13, minutes=1), event("b", 1.14, minutes=2), event("c", float("nan"), minutes=3)]
    base = write_tables(spark, scratch, quake_events=rows)
    out = serving.api_export_json(spark, base, as_of=T0 + timedelta(hours=1), out_dir=f"{scratch}/export")
    got = {(r["endpoint"], r["rank"]): r["body"] for r in out.collect()}
    latest = json.loads(got[("latest", 1)])
    assert list(latest) == sorted(latest) and latest["id"] == "c" and latest["magnitude"] != latest["magnitude"]
    assert latest["event_time"] == "Tue, 10 Mar 2026 00:03:00 GMT"
    stats = json.loads(got[("stats", 1)])
    assert stats["total_earthquakes"] == 3 and stats["latest_event"] == "Tue, 10 Mar 2026 00:03:00 GMT"
    assert {k for k, _ in got} == {"latest", "recent", "stats", "strong"}
    lines = spark.read.text(f"{scratch}/export/latest").count()
    assert lines == 3


def test_large_top_k_uses_distributed_rank(spark, scratch, monkeypatch):
    from temblor.operators import ranking

    monkeypatch.setattr(ranking, "TOP_K_IN_ONE_TASK", 10)
    rows = [event(f"e{i:03d}", 1.0, minutes=i) for i in range(50)]
    base = write_tables(spark, scratch, quake_events=rows)
    got = ids(serving.latest_events(spark, base, n=30))
    assert got == [f"e{i:03d}" for i in range(49, 19, -1)]
