"""Reference SQL (DuckDB dialect) stating what the log and lake jobs return, over the
service's tables registered as views under their names. Tests run each statement and
compare it with the Spark job; message validation is written out independently here
(DuckDB's own JSON functions) so the downstream statements can build on it."""

from __future__ import annotations

_NUMERIC = (
    "CASE WHEN is_obj THEN CASE json_type(txt, '$.{k}') "
    "WHEN 'BIGINT' THEN json_extract(txt, '$.{k}')::DOUBLE "
    "WHEN 'UBIGINT' THEN json_extract(txt, '$.{k}')::DOUBLE "
    "WHEN 'DOUBLE' THEN json_extract(txt, '$.{k}')::DOUBLE "
    "WHEN 'VARCHAR' THEN try_cast(json_extract_string(txt, '$.{k}') AS DOUBLE) END END"
)
_TEXT = (
    "CASE WHEN is_obj THEN CASE json_type(txt, '$.{k}') WHEN 'NULL' THEN NULL "
    "WHEN 'VARCHAR' THEN json_extract_string(txt, '$.{k}') ELSE json_extract(txt, '$.{k}')::VARCHAR END END"
)
_KEYS = " AND ".join(
    f"json_exists(txt, '$.{k}')" for k in ("id", "magnitude", "place", "time", "longitude", "latitude", "depth")
)

# Every log row with its raw columns, reject_reason and typed fields (null on rejects).
JUDGED_LOG_SQL = f"""
WITH raw AS (
  SELECT *, try(decode(value)) AS raw_txt FROM feed_messages),
valid AS (
  SELECT *, CASE WHEN json_valid(raw_txt) THEN raw_txt END AS ok_txt FROM raw),
obj AS (
  SELECT *, CASE WHEN json_type(ok_txt) = 'OBJECT' THEN ok_txt END AS txt FROM valid),
flags AS (
  SELECT *, txt IS NOT NULL AS is_obj FROM obj),
fields AS (
  SELECT *,
    CASE WHEN is_obj THEN {_KEYS} END AS has_keys,
    {_TEXT.format(k="id")} AS _id,
    {_TEXT.format(k="place")} AS _place,
    {_NUMERIC.format(k="magnitude")} AS _magnitude,
    {_NUMERIC.format(k="time")} AS _t,
    {_NUMERIC.format(k="longitude")} AS _longitude,
    {_NUMERIC.format(k="latitude")} AS _latitude,
    {_NUMERIC.format(k="depth")} AS _depth
  FROM flags),
timed AS (
  SELECT *, CASE WHEN _t > -62135596800001 AND _t < 253402300800000 THEN trunc(_t)::BIGINT END AS _time
  FROM fields),
judged AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed' WHEN NOT has_keys THEN 'missing_key' WHEN _id IS NULL THEN 'null_id'
         WHEN length(_id) > 50 THEN 'id_too_long' WHEN _magnitude IS NULL THEN 'bad_magnitude'
         WHEN _time IS NULL THEN 'bad_time'
         WHEN _longitude IS NULL OR _latitude IS NULL OR _depth IS NULL THEN 'bad_coordinates'
         WHEN length(_place) > 255 THEN 'place_too_long' END AS reject_reason
  FROM timed)
SELECT message_id, publish_time, arrival_ms, value, reject_reason,
  CASE WHEN reject_reason IS NULL THEN _id END AS id,
  CASE WHEN reject_reason IS NULL THEN _magnitude END AS magnitude,
  CASE WHEN reject_reason IS NULL THEN _place END AS place,
  CASE WHEN reject_reason IS NULL THEN _time END AS time,
  CASE WHEN reject_reason IS NULL THEN _longitude END AS longitude,
  CASE WHEN reject_reason IS NULL THEN _latitude END AS latitude,
  CASE WHEN reject_reason IS NULL THEN _depth END AS depth,
  CASE WHEN reject_reason IS NULL THEN make_timestamp(_time * 1000) END AS event_time
FROM judged
"""

MESSAGE_VALIDATE_SQL = f"""
WITH judged_log AS ({JUDGED_LOG_SQL})
SELECT message_id, arrival_ms, reject_reason, id, magnitude, place, time, longitude, latitude, depth, event_time
FROM judged_log
"""

_LAKE_COLS = "id, magnitude, place, time, longitude, latitude, depth, event_time, arrival_ms"

MESSAGES_TO_LAKE_SQL = f"""
WITH judged_log AS ({JUDGED_LOG_SQL})
SELECT {_LAKE_COLS} FROM judged_log WHERE reject_reason IS NULL
"""

REJECT_REPORT_SQL = f"""
WITH judged_log AS ({JUDGED_LOG_SQL}),
dated AS (SELECT CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS arrival_date, * FROM judged_log),
totals AS (SELECT arrival_date, count(*) AS n FROM dated GROUP BY arrival_date)
SELECT d.arrival_date, reject_reason, count(*) AS rejected, count(DISTINCT message_id) AS messages,
       count(*) / any_value(t.n) AS share
FROM dated d JOIN totals t ON d.arrival_date = t.arrival_date
WHERE reject_reason IS NOT NULL
GROUP BY d.arrival_date, reject_reason
"""

REDELIVERY_STATS_SQL = f"""
WITH judged_log AS ({JUDGED_LOG_SQL}),
dated AS (SELECT CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS arrival_date, * FROM judged_log),
whole AS (
  SELECT arrival_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT arrival_date, message_id, publish_time, arrival_ms, value FROM dated)
  GROUP BY arrival_date),
daily AS (
  SELECT arrival_date, count(*) AS rows, count(DISTINCT message_id) AS messages,
         count(DISTINCT id) FILTER (WHERE reject_reason IS NULL) AS events,
         count(*) FILTER (WHERE reject_reason IS NULL) AS accepted
  FROM dated GROUP BY arrival_date)
SELECT d.arrival_date, d.rows, d.messages, d.rows - w.distinct_rows AS exact_copies, d.events,
       CASE WHEN d.events > 0 THEN d.accepted / d.events END AS deliveries_per_event
FROM daily d JOIN whole w ON d.arrival_date = w.arrival_date
"""

_DELIVERED = f"""
judged_log AS ({JUDGED_LOG_SQL}),
delivered AS (
  SELECT {_LAKE_COLS} FROM quake_lake
  UNION ALL
  SELECT {_LAKE_COLS} FROM judged_log WHERE reject_reason IS NULL)
"""

LATE_EVENTS_SQL = f"""
WITH {_DELIVERED},
arrived AS (SELECT * FROM delivered WHERE arrival_ms IS NOT NULL),
firsts AS (
  SELECT id, arrival_ms, event_time,
         row_number() OVER (PARTITION BY id ORDER BY arrival_ms, event_time) AS rn
  FROM arrived)
SELECT id, event_time, arrival_ms AS first_arrival_ms, arrival_ms - epoch_ms(event_time) AS lag_ms
FROM firsts
WHERE rn = 1 AND (arrival_ms - epoch_ms(event_time) > 3600000 OR arrival_ms - epoch_ms(event_time) < 0)
"""

_LATEST_ORDER = (
    "arrival_ms DESC NULLS LAST, magnitude DESC NULLS LAST, place DESC NULLS LAST, time DESC NULLS LAST, "
    "longitude DESC NULLS LAST, latitude DESC NULLS LAST, depth DESC NULLS LAST"
)

LATEST_VERSION_TABLE_SQL = f"""
WITH {_DELIVERED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_ORDER}) AS rn FROM delivered),
versions AS (
  SELECT id, count(DISTINCT (magnitude, place, longitude, latitude, depth)) AS versions
  FROM delivered GROUP BY id)
SELECT r.id, magnitude, place, event_time, longitude, latitude, depth, arrival_ms AS last_arrival_ms, v.versions
FROM ranked r JOIN versions v ON r.id = v.id
WHERE rn = 1
"""

EVENT_VERSION_HISTORY_SQL = f"""
WITH {_DELIVERED},
counts AS (SELECT id, count(*) AS n FROM delivered GROUP BY id),
chosen AS (SELECT id FROM counts ORDER BY n DESC, id LIMIT 1),
mine AS (SELECT d.* FROM delivered d JOIN chosen c ON d.id = c.id),
versions AS (
  SELECT magnitude, place, longitude, latitude, depth, min(arrival_ms) AS first_arrival_ms,
         max(arrival_ms) AS last_arrival_ms, count(*) AS deliveries
  FROM mine GROUP BY magnitude, place, longitude, latitude, depth)
SELECT CAST(row_number() OVER (ORDER BY first_arrival_ms NULLS FIRST, magnitude NULLS LAST, place NULLS LAST,
       longitude NULLS LAST, latitude NULLS LAST, depth NULLS LAST) AS INT) AS version_no,
       magnitude, place, longitude, latitude, depth, first_arrival_ms, last_arrival_ms, deliveries
FROM versions
"""

LAKE_REVISIONS_SQL = """
WITH ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY arrival_ms ASC NULLS FIRST, magnitude ASC NULLS LAST,
      place ASC NULLS LAST, time ASC NULLS LAST, longitude ASC NULLS LAST, latitude ASC NULLS LAST,
      depth ASC NULLS LAST) AS first_rn,
    row_number() OVER (PARTITION BY id ORDER BY arrival_ms DESC NULLS LAST, magnitude DESC NULLS FIRST,
      place DESC NULLS FIRST, time DESC NULLS FIRST, longitude DESC NULLS FIRST, latitude DESC NULLS FIRST,
      depth DESC NULLS FIRST) AS last_rn
  FROM quake_lake),
counts AS (
  SELECT id, count(DISTINCT (magnitude, place, longitude, latitude, depth)) AS versions, count(*) AS rows
  FROM quake_lake GROUP BY id)
SELECT c.id, c.versions, c.rows, f.magnitude AS first_magnitude, l.magnitude AS last_magnitude,
       f.place AS first_place, l.place AS last_place
FROM counts c
JOIN ordered f ON f.id = c.id AND f.first_rn = 1
JOIN ordered l ON l.id = c.id AND l.last_rn = 1
WHERE c.versions > 1
"""

TABLE_LAKE_DRIFT_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_ORDER}) AS rn FROM quake_lake)
SELECT e.id, e.magnitude AS stored_magnitude, l.magnitude AS lake_magnitude,
       e.place AS stored_place, l.place AS lake_place
FROM quake_events e JOIN latest l ON l.id = e.id AND l.rn = 1
WHERE e.magnitude IS DISTINCT FROM l.magnitude OR e.place IS DISTINCT FROM l.place
"""

LAKE_EXACT_DEDUP_SQL = f"SELECT DISTINCT {_LAKE_COLS} FROM quake_lake"

LAKE_REPARTITION_BY_DATE_SQL = f"SELECT {_LAKE_COLS}, CAST(event_time AS DATE) AS event_date FROM quake_lake"


def merge_backlog_sql(as_of_ms: int) -> str:
    """Pending merge set as of an instant given in epoch milliseconds."""
    return f"""
SELECT l.id, count(*) AS rows, min(arrival_ms) AS first_arrival_ms,
       CAST(floor(({as_of_ms} - min(arrival_ms)) / 3600000.0) AS BIGINT) AS waiting_hours
FROM quake_lake l
WHERE length(l.id) <= 50 AND (l.place IS NULL OR length(l.place) <= 255)
  AND NOT EXISTS (SELECT 1 FROM quake_events e WHERE e.id = l.id)
GROUP BY l.id
"""


def _feed_number(doc: str, path: str) -> str:
    return (
        f"CASE json_type({doc}, '{path}') WHEN 'BIGINT' THEN json_extract({doc}, '{path}')::DOUBLE "
        f"WHEN 'UBIGINT' THEN json_extract({doc}, '{path}')::DOUBLE "
        f"WHEN 'DOUBLE' THEN json_extract({doc}, '{path}')::DOUBLE "
        f"WHEN 'VARCHAR' THEN try_cast(json_extract_string({doc}, '{path}') AS DOUBLE) END"
    )


def _feed_text(doc: str, path: str) -> str:
    return (
        f"CASE json_type({doc}, '{path}') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"ELSE json_extract({doc}, '{path}')::VARCHAR END"
    )


# Every fetch with its outcome, feature count and declared count.
SNAPSHOT_SCAN_SQL = f"""
WITH valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS ok_body FROM feed_snapshots),
docs AS (SELECT *, CASE WHEN json_type(ok_body) = 'OBJECT' THEN ok_body END AS doc FROM valid)
SELECT fetch_id, feed, fetched_at,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN doc IS NULL THEN 'not_json'
       WHEN coalesce(json_type(doc, '$.features'), '') <> 'ARRAY' THEN 'no_features' ELSE 'ok' END AS outcome,
  CASE WHEN http_status = 200 AND json_type(doc, '$.features') = 'ARRAY'
       THEN CAST(json_array_length(doc, '$.features') AS INT) END AS feature_count,
  try_cast(trunc({_feed_number("doc", "$.metadata.count")}) AS INT) AS declared_count
FROM docs
"""

_SCANNED = f"""
valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS ok_body FROM feed_snapshots),
docs AS (SELECT *, CASE WHEN json_type(ok_body) = 'OBJECT' THEN ok_body END AS doc FROM valid),
scan AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_error' WHEN doc IS NULL THEN 'not_json'
         WHEN coalesce(json_type(doc, '$.features'), '') <> 'ARRAY' THEN 'no_features' ELSE 'ok' END AS outcome
  FROM docs)
"""

_FEATURES = f"""
{_SCANNED},
lists AS (SELECT fetch_id, fetched_at, json_extract(doc, '$.features[*]') AS l FROM scan WHERE outcome = 'ok'),
feats AS (SELECT fetch_id, fetched_at, unnest(l) AS f, CAST(generate_subscripts(l, 1) - 1 AS INT) AS position FROM lists),
flat AS (
  SELECT fetch_id, position, fetched_at,
    {_feed_text("f", "$.id")} AS id,
    {_feed_number("f", "$.properties.mag")} AS magnitude,
    {_feed_text("f", "$.properties.place")} AS place,
    CASE WHEN isfinite({_feed_number("f", "$.properties.time")})
         THEN trunc({_feed_number("f", "$.properties.time")})::BIGINT END AS time,
    {_feed_number("f", "$.geometry.coordinates[0]")} AS longitude,
    {_feed_number("f", "$.geometry.coordinates[1]")} AS latitude,
    {_feed_number("f", "$.geometry.coordinates[2]")} AS depth
  FROM feats)
"""

FEATURE_FLATTEN_SQL = f"""
WITH {_FEATURES}
SELECT fetch_id, position, fetched_at, id, magnitude, place, time, longitude, latitude, depth FROM flat
"""

FEED_HEALTH_DAILY_SQL = f"""
WITH {_SCANNED},
counted AS (
  SELECT *, CASE WHEN outcome = 'ok' THEN CAST(json_array_length(doc, '$.features') AS INT) END AS n FROM scan)
SELECT feed, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS fetches,
       count(*) FILTER (WHERE outcome <> 'ok') AS failed,
       count(*) FILTER (WHERE outcome = 'ok' AND n = 0) AS empty,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS features,
       max(n) AS max_features
FROM counted GROUP BY feed, CAST(fetched_at AS DATE)
"""

SNAPSHOT_ARCHIVE_SQL = f"""
WITH {_SCANNED}
SELECT 'raw/' || feed || '/feed_' || strftime(fetched_at, '%Y%m%d_%H%M%S') || '.json' AS snapshot_name,
       fetch_id, feed, fetched_at, CAST(fetched_at AS DATE) AS fetch_date,
       CASE WHEN json_type(doc, '$.features') = 'ARRAY' THEN CAST(json_array_length(doc, '$.features') AS INT) END
         AS feature_count,
       body
FROM scan WHERE outcome IN ('ok', 'no_features')
"""

INGEST_RUN_SQL = f"""
WITH {_SCANNED}
SELECT fetch_id, outcome IN ('ok', 'no_features') AS archived,
       CASE WHEN outcome = 'ok' THEN CAST(json_array_length(doc, '$.features') AS INT) ELSE 0 END AS published
FROM scan
"""

ARCHIVE_LOG_MISMATCH_SQL = f"""
WITH {_FEATURES},
judged_log AS ({JUDGED_LOG_SQL}),
delivered AS (
  SELECT id FROM quake_lake UNION ALL SELECT id FROM judged_log WHERE reject_reason IS NULL)
SELECT id, min(fetched_at) AS first_seen, count(DISTINCT fetch_id) AS snapshots
FROM flat
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM delivered WHERE id IS NOT NULL)
GROUP BY id
"""

RUN_COUNTS_SQL = f"""
WITH {_FEATURES},
judged_log AS ({JUDGED_LOG_SQL}),
saved AS (SELECT {_LAKE_COLS} FROM judged_log WHERE reject_reason IS NULL),
full_lake AS (SELECT {_LAKE_COLS} FROM quake_lake UNION ALL SELECT * FROM saved),
staged AS (
  SELECT DISTINCT id FROM full_lake
  WHERE length(id) <= 50 AND (place IS NULL OR length(place) <= 255))
SELECT 'published' AS stage, (SELECT count(*) FROM flat) AS n_rows
UNION ALL SELECT 'pulled', (SELECT count(*) FROM feed_messages)
UNION ALL SELECT 'saved', (SELECT count(*) FROM saved)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM feed_messages) - (SELECT count(*) FROM saved)
UNION ALL SELECT 'staged', (SELECT count(*) FROM staged)
UNION ALL SELECT 'inserted', (SELECT count(*) FROM staged s WHERE NOT EXISTS (SELECT 1 FROM quake_events e WHERE e.id = s.id))
"""

# Region of a place: text after the last comma, NFC, trimmed; empty or None -> NULL.
_REGION = "nullif(nullif(trim(nfc_normalize(string_split(place, ',')[-1])), ''), 'None')"

REGION_COUNTS_SQL = f"""
SELECT {_REGION} AS region, count(*) AS events,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE ELSE max(magnitude) END AS max_magnitude
FROM quake_events GROUP BY 1
"""

COMPLETENESS_MAGNITUDE_SQL = f"""
WITH binned AS (
  SELECT {_REGION} AS region, floor(CAST(round(magnitude * 100) AS BIGINT) / 10.0) / 10.0 AS bin
  FROM quake_events WHERE magnitude IS NOT NULL AND NOT isnan(magnitude)),
counts AS (SELECT region, bin, count(*) AS n FROM binned GROUP BY region, bin),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY n DESC, bin) AS rn,
         sum(n) OVER (PARTITION BY region) AS events
  FROM counts)
SELECT region, bin AS mc, n AS mc_events, CAST(events AS BIGINT) AS events FROM ranked WHERE rn = 1
"""

B_VALUE_BY_REGION_SQL = f"""
WITH kept AS (
  SELECT {_REGION} AS region, magnitude FROM quake_events
  WHERE magnitude IS NOT NULL AND NOT isnan(magnitude) AND magnitude >= 1.0),
per_region AS (SELECT region, count(*) AS n, avg(magnitude) AS mean_magnitude FROM kept GROUP BY region)
SELECT region, n, mean_magnitude, log10(exp(1)) / (mean_magnitude - (1.0 - 0.01 / 2)) AS b_value,
       log10(exp(1)) / (mean_magnitude - (1.0 - 0.01 / 2)) / sqrt(n) AS b_error
FROM per_region WHERE n >= 50
"""


_FIRST_ACCEPTED = f"""
judged_log AS ({JUDGED_LOG_SQL}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ms, message_id, magnitude NULLS LAST,
         place NULLS LAST, time NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, depth NULLS LAST) AS rn
  FROM judged_log WHERE reject_reason IS NULL)
"""

STREAM_DEDUP_EVENTS_SQL = f"""
WITH {_FIRST_ACCEPTED}
SELECT {_LAKE_COLS} FROM firsts WHERE rn = 1
"""

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
WITH {_FIRST_ACCEPTED}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE ELSE max(magnitude) END AS max_magnitude
FROM firsts WHERE rn = 1 GROUP BY 1
"""

STREAM_ARRIVAL_WINDOWS_SQL = f"""
WITH judged_log AS ({JUDGED_LOG_SQL})
SELECT make_timestamp((arrival_ms - arrival_ms % 900000) * 1000) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(DISTINCT id) FILTER (WHERE reject_reason IS NULL) AS events
FROM judged_log GROUP BY 1
"""

STREAM_STRONG_ALERTS_SQL = f"""
WITH judged_log AS ({JUDGED_LOG_SQL}),
strong AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ms, magnitude DESC, message_id, place NULLS LAST,
         time NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, depth NULLS LAST) AS rn
  FROM judged_log
  WHERE reject_reason IS NULL AND (magnitude >= 4.0 OR isnan(magnitude))
    AND NOT EXISTS (SELECT 1 FROM quake_events e WHERE e.id = judged_log.id))
SELECT id, magnitude, place, event_time, arrival_ms AS alert_arrival_ms FROM strong WHERE rn = 1
"""

_STAGED_FULL_LAKE = f"""
judged_log AS ({JUDGED_LOG_SQL}),
full_lake AS (
  SELECT {_LAKE_COLS} FROM quake_lake
  UNION ALL SELECT {_LAKE_COLS} FROM judged_log WHERE reject_reason IS NULL),
staged AS (
  SELECT id, magnitude, place, event_time, longitude, latitude, depth FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ms ASC NULLS FIRST, magnitude ASC NULLS LAST,
           place ASC NULLS LAST, time ASC NULLS LAST, longitude ASC NULLS LAST, latitude ASC NULLS LAST,
           depth ASC NULLS LAST) AS rn
    FROM full_lake WHERE length(id) <= 50 AND (place IS NULL OR length(place) <= 255))
  WHERE rn = 1)
"""

# The events table after a full load, without created_at (the time of the inserting run).
LOADED_EVENTS_SQL = f"""
WITH {_STAGED_FULL_LAKE}
SELECT id, magnitude, place, event_time, longitude, latitude, depth FROM quake_events
UNION ALL
SELECT * FROM staged s WHERE NOT EXISTS (SELECT 1 FROM quake_events e WHERE e.id = s.id)
"""

STREAM_RUNNING_STATS_SQL = f"""
WITH loaded AS ({LOADED_EVENTS_SQL})
SELECT count(*) AS total_earthquakes,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE
            ELSE try_cast(printf('%.15g', avg(magnitude)) AS DECIMAL(38,2))::DOUBLE END AS avg_magnitude,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE ELSE max(magnitude) END AS max_magnitude,
       min(magnitude) AS min_magnitude, max(event_time) AS latest_event
FROM loaded
"""


def lake_rebuild_events_sql(as_of: str) -> str:
    """The events table rebuilt from the full lake, stamped with ``as_of`` (a timestamp literal)."""
    return f"""
WITH {_STAGED_FULL_LAKE}
SELECT *, TIMESTAMP '{as_of}' AS created_at FROM staged
"""


def staging_merge_events_sql(as_of: str) -> str:
    """The events table after merging the staged lake, new rows stamped with ``as_of``."""
    return f"""
WITH staged AS (
  SELECT id, magnitude, place, event_time, longitude, latitude, depth FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ms ASC NULLS FIRST, magnitude ASC NULLS LAST,
           place ASC NULLS LAST, time ASC NULLS LAST, longitude ASC NULLS LAST, latitude ASC NULLS LAST,
           depth ASC NULLS LAST) AS rn
    FROM quake_lake WHERE length(id) <= 50 AND (place IS NULL OR length(place) <= 255))
  WHERE rn = 1)
SELECT id, magnitude, place, event_time, longitude, latitude, depth, created_at FROM quake_events
UNION ALL
SELECT *, TIMESTAMP '{as_of}' FROM staged s WHERE NOT EXISTS (SELECT 1 FROM quake_events e WHERE e.id = s.id)
"""


def archive_replay_backfill_sql(as_of: str) -> str:
    """The events table rebuilt from the archived snapshots alone, stamped with ``as_of``."""
    return f"""
WITH {_FEATURES},
accepted_features AS (
  SELECT * FROM flat
  WHERE id IS NOT NULL AND length(id) <= 50 AND magnitude IS NOT NULL
    AND time > -62135596800001 AND time < 253402300800000
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND depth IS NOT NULL
    AND (place IS NULL OR length(place) <= 255)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, position, magnitude NULLS LAST,
         place NULLS LAST, time NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, depth NULLS LAST) AS rn
  FROM accepted_features)
SELECT id, magnitude, place, make_timestamp(time * 1000) AS event_time, longitude, latitude, depth,
       TIMESTAMP '{as_of}' AS created_at
FROM ranked WHERE rn = 1
"""


# Exact figures behind the approximate queries (tests check the estimates against them).
EXACT_DISTINCT_IDS_DAILY_SQL = f"""
WITH {_DELIVERED}
SELECT CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS arrival_date, count(DISTINCT id) AS distinct_ids
FROM delivered WHERE arrival_ms IS NOT NULL GROUP BY 1
"""

FIRST_DELIVERY_LAGS_SQL = f"""
WITH {_DELIVERED},
firsts AS (
  SELECT id, arrival_ms, event_time, row_number() OVER (PARTITION BY id ORDER BY arrival_ms, event_time) AS rn
  FROM delivered WHERE arrival_ms IS NOT NULL)
SELECT CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS arrival_date,
       (arrival_ms - epoch_ms(event_time)) / 1000.0 AS lag_s
FROM firsts WHERE rn = 1
"""

REGION_MAGNITUDES_SQL = f"""
SELECT {_REGION} AS region, magnitude FROM quake_events WHERE magnitude IS NOT NULL AND NOT isnan(magnitude)
"""

NETWORK_FIRST_DELIVERY_LAGS_SQL = f"""
WITH {_DELIVERED},
firsts AS (
  SELECT id, arrival_ms, event_time, row_number() OVER (PARTITION BY id ORDER BY arrival_ms, event_time) AS rn
  FROM delivered WHERE arrival_ms IS NOT NULL)
SELECT lower(substr(id, 1, 2)) AS network, CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS arrival_date,
       (arrival_ms - epoch_ms(event_time)) / 1000.0 AS lag_s
FROM firsts WHERE rn = 1
"""
