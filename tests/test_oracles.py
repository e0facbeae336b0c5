"""Spark results against DuckDB running each query's reference SQL on the same tables."""

import pytest

from temblor.plans import analytics, feed, lake, serving

from .helpers import assert_same_rows, duckdb_result, spark_rows

CASES = {
    "latest_events": (serving.latest_events, serving.LATEST_EVENTS_SQL),
    "strong_events": (serving.strong_events, serving.STRONG_EVENTS_SQL),
    "event_stats": (serving.event_stats, serving.EVENT_STATS_SQL),
    "batch_preview": (serving.batch_preview, serving.BATCH_PREVIEW_SQL),
    "snapshot_gaps": (feed.snapshot_gaps, feed.SNAPSHOT_GAPS_SQL),
    "lake_constraint_violations": (lake.lake_constraint_violations, lake.LAKE_CONSTRAINT_VIOLATIONS_SQL),
    "lake_to_staging": (lake.lake_to_staging, lake.LAKE_TO_STAGING_SQL),
    "grid_cell_counts": (analytics.grid_cell_counts, analytics.GRID_CELL_COUNTS_SQL),
    "depth_class_counts": (analytics.depth_class_counts, analytics.DEPTH_CLASS_COUNTS_SQL),
    "daily_event_counts": (analytics.daily_event_counts, analytics.DAILY_EVENT_COUNTS_SQL),
    "strongest_per_day": (analytics.strongest_per_day, analytics.STRONGEST_PER_DAY_SQL),
    "magnitude_histogram": (analytics.magnitude_histogram, analytics.MAGNITUDE_HISTOGRAM_SQL),
    "filter_magnitude": (serving.filter_magnitude, serving.FILTER_MAGNITUDE_SQL),
    "table_scan": (serving.table_scan, serving.TABLE_SCAN_SQL),
    "lake_scan": (lake.lake_scan, lake.LAKE_SCAN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, scale):
    job, sql = CASES[name]
    base = f"{data_root}/{scale}"
    cols, expected = duckdb_result(base, sql)
    actual = spark_rows(job(spark, base), cols)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recent_events_with_pinned_time(spark, data_root, scale):
    from datetime import datetime, timezone

    base = f"{data_root}/{scale}"
    cols, expected = duckdb_result(base, serving.recent_events_sql("2026-03-22 12:00:00"))
    as_of = datetime(2026, 3, 22, 12, tzinfo=timezone.utc)
    actual = spark_rows(serving.recent_events(spark, base, as_of=as_of), cols)
    assert len(expected) > 0
    assert_same_rows(actual, expected)
