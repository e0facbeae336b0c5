"""Stream jobs' final results, rebuilds and approximate queries against DuckDB."""

import bisect
import math
from datetime import datetime, timezone

import pytest

from temblor.plans import analytics, feed, lake, load, log
from temblor.plans import reference_sql as ref
from temblor.streaming import jobs as streams

from .helpers import assert_same_rows, duckdb_result, spark_rows

AS_OF = datetime(2026, 3, 24, 6, 0, tzinfo=timezone.utc)
AS_OF_SQL = "2026-03-24 06:00:00"
LOADED = ["id", "magnitude", "place", "event_time", "longitude", "latitude", "depth"]

STREAMS = {
    "stream_dedup_events": (streams.stream_dedup_events, ref.STREAM_DEDUP_EVENTS_SQL),
    "stream_hourly_event_counts": (streams.stream_hourly_event_counts, ref.STREAM_HOURLY_EVENT_COUNTS_SQL),
    "stream_arrival_windows": (streams.stream_arrival_windows, ref.STREAM_ARRIVAL_WINDOWS_SQL),
    "stream_strong_alerts": (streams.stream_strong_alerts, ref.STREAM_STRONG_ALERTS_SQL),
    "stream_consume": (streams.stream_consume, ref.MESSAGES_TO_LAKE_SQL),
    "stream_snapshot_ingest": (streams.stream_snapshot_ingest, ref.SNAPSHOT_ARCHIVE_SQL),
    "stream_running_stats": (streams.stream_running_stats, ref.STREAM_RUNNING_STATS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_result(spark, data_root, name, scale):
    job, sql = STREAMS[name]
    base = f"{data_root}/{scale}"
    cols, expected = duckdb_result(base, sql)
    assert_same_rows(spark_rows(job(spark, base), cols), expected)


@pytest.mark.parametrize("job", [load.load_run, streams.stream_incremental_load, streams.stream_restart_resume])
def test_loaded_table_without_created_at(spark, sf001, job):
    cols, expected = duckdb_result(sf001, ref.LOADED_EVENTS_SQL)
    assert_same_rows(spark_rows(job(spark, sf001), cols), expected)


@pytest.mark.parametrize(
    "job, sql",
    [
        (lake.lake_rebuild_events, ref.lake_rebuild_events_sql),
        (load.staging_merge_events, ref.staging_merge_events_sql),
        (feed.archive_replay_backfill, ref.archive_replay_backfill_sql),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilds_with_pinned_time(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    cols, expected = duckdb_result(base, sql(AS_OF_SQL))
    assert_same_rows(spark_rows(job(spark, base, as_of=AS_OF), cols), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_within_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, exact = duckdb_result(base, ref.EXACT_DISTINCT_IDS_DAILY_SQL)
    got = {r["arrival_date"]: r["distinct_ids"] for r in log.approx_distinct_ids_daily(spark, base).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= max(2, 0.05 * n), (day, got[day], n)


def _rank_ok(sorted_values, estimate, q):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, estimate) + 1
    hi = bisect.bisect_right(sorted_values, estimate)
    slack = max(1, 0.01 * n)
    return hi >= lo and lo - slack <= q * n + 0 and hi + slack >= q * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_rank_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, lags = duckdb_result(base, ref.FIRST_DELIVERY_LAGS_SQL)
    per_day = {}
    for day, lag in lags:
        per_day.setdefault(day, []).append(float(lag))
    rows = log.approx_lag_quantiles(spark, base).collect()
    assert {r["arrival_date"] for r in rows} == set(per_day)
    for r in rows:
        values = sorted(per_day[r["arrival_date"]])
        assert r["events"] == len(values)
        assert _rank_ok(values, r["p50_lag_s"], 0.5) and _rank_ok(values, r["p95_lag_s"], 0.95)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_magnitude_quantiles_rank_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, mags = duckdb_result(base, ref.REGION_MAGNITUDES_SQL)
    per_region = {}
    for region, m in mags:
        per_region.setdefault(region, []).append(m)
    rows = analytics.approx_magnitude_quantiles(spark, base).collect()
    assert {r["region"] for r in rows} == set(per_region)
    for r in rows:
        values = sorted(per_region[r["region"]])
        assert r["events"] == len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert not math.isnan(r[name]) and _rank_ok(values, r[name], q), (r["region"], name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_network_latency_rank_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, lags = duckdb_result(base, ref.NETWORK_FIRST_DELIVERY_LAGS_SQL)
    groups = {}
    for net, day, lag in lags:
        groups.setdefault((net, day), []).append(float(lag))
    rows = log.network_delivery_latency(spark, base).collect()
    assert {(r["network"], r["arrival_date"]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r["network"], r["arrival_date"])])
        assert r["events"] == len(values)
        assert _rank_ok(values, r["p50_lag_s"], 0.5) and _rank_ok(values, r["p95_lag_s"], 0.95)
        assert math.isclose(r["late_share"], sum(v > 3600 for v in values) / len(values))
