"""Log and lake jobs against their reference SQL, run by DuckDB on the same tables."""

from datetime import datetime, timezone

import pytest

from temblor.plans import analytics, feed, lake, load, log
from temblor.plans import reference_sql as ref

from .helpers import assert_same_rows, duckdb_result, spark_rows

CASES = {
    "message_validate": (log.message_validate, ref.MESSAGE_VALIDATE_SQL),
    "messages_to_lake": (log.messages_to_lake, ref.MESSAGES_TO_LAKE_SQL),
    "reject_report": (log.reject_report, ref.REJECT_REPORT_SQL),
    "redelivery_stats": (log.redelivery_stats, ref.REDELIVERY_STATS_SQL),
    "late_events": (log.late_events, ref.LATE_EVENTS_SQL),
    "latest_version_table": (log.latest_version_table, ref.LATEST_VERSION_TABLE_SQL),
    "event_version_history": (log.event_version_history, ref.EVENT_VERSION_HISTORY_SQL),
    "lake_revisions": (lake.lake_revisions, ref.LAKE_REVISIONS_SQL),
    "table_lake_drift": (lake.table_lake_drift, ref.TABLE_LAKE_DRIFT_SQL),
    "lake_exact_dedup": (lake.lake_exact_dedup, ref.LAKE_EXACT_DEDUP_SQL),
    "lake_repartition_by_date": (lake.lake_repartition_by_date, ref.LAKE_REPARTITION_BY_DATE_SQL),
    "snapshot_scan": (feed.snapshot_scan, ref.SNAPSHOT_SCAN_SQL),
    "feature_flatten": (feed.feature_flatten, ref.FEATURE_FLATTEN_SQL),
    "feed_health_daily": (feed.feed_health_daily, ref.FEED_HEALTH_DAILY_SQL),
    "snapshot_archive": (feed.snapshot_archive, ref.SNAPSHOT_ARCHIVE_SQL),
    "ingest_run": (feed.ingest_run, ref.INGEST_RUN_SQL),
    "archive_log_mismatch": (feed.archive_log_mismatch, ref.ARCHIVE_LOG_MISMATCH_SQL),
    "run_counts": (load.run_counts, ref.RUN_COUNTS_SQL),
    "region_counts": (analytics.region_counts, ref.REGION_COUNTS_SQL),
    "activity_bursts": (analytics.activity_bursts, analytics.ACTIVITY_BURSTS_SQL),
    "completeness_magnitude": (analytics.completeness_magnitude, ref.COMPLETENESS_MAGNITUDE_SQL),
    "b_value_by_region": (analytics.b_value_by_region, ref.B_VALUE_BY_REGION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    base = f"{data_root}/{scale}"
    cols, expected = duckdb_result(base, sql)
    assert_same_rows(spark_rows(job(spark, base), cols), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_backlog(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    as_of = datetime(2026, 3, 25, 12, 30, tzinfo=timezone.utc)
    cols, expected = duckdb_result(base, ref.merge_backlog_sql(int(as_of.timestamp() * 1000)))
    assert_same_rows(spark_rows(lake.merge_backlog(spark, base, as_of=as_of), cols), expected)
