"""Serving queries over the events table: the service's listings, summary and export."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import as_of_column, configure, resolve_as_of, run_dir, table_path
from ..functions.timefmt import http_date
from ..operators import listings
from ..operators.ranking import top_ranked
from ..schemas import EVENT_COLUMNS, LAKE_COLUMNS
from ..sources import merging, tables
from ..sources.stores import Stores

LATEST_EVENTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY event_time DESC NULLS FIRST, id) AS INT) AS rank
FROM quake_events
ORDER BY event_time DESC NULLS FIRST, id
LIMIT 100
"""

STRONG_EVENTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY magnitude DESC, id) AS INT) AS rank
FROM quake_events
WHERE magnitude >= 4.0 OR isnan(magnitude)
ORDER BY magnitude DESC, id
LIMIT 100
"""

EVENT_STATS_SQL = """
SELECT count(*) AS total_earthquakes,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE
            ELSE try_cast(printf('%.15g', avg(magnitude)) AS DECIMAL(38,2))::DOUBLE END AS avg_magnitude,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE ELSE max(magnitude) END AS max_magnitude,
       min(magnitude) AS min_magnitude,
       max(event_time) AS latest_event
FROM quake_events
"""

def recent_events_sql(as_of: str) -> str:
    """Events of the 24 hours before ``as_of`` (a timestamp literal), newest first."""
    return f"""
SELECT *, CAST(row_number() OVER (ORDER BY event_time DESC, id) AS INT) AS rank
FROM quake_events
WHERE event_time >= TIMESTAMPTZ '{as_of}+00' - INTERVAL 24 HOURS
"""


FILTER_MAGNITUDE_SQL = "SELECT * FROM quake_events WHERE magnitude >= 4.0 OR isnan(magnitude)"

TABLE_SCAN_SQL = "SELECT * FROM quake_events"

BATCH_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, magnitude NULLS LAST, place NULLS LAST,
       time NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, depth NULLS LAST,
       event_time NULLS LAST, arrival_ms NULLS LAST) AS INT) AS rank, *
FROM quake_lake
ORDER BY rank
LIMIT 20
"""


def grown_table(base_dir: str, stores_root: str) -> Stores:
    """The stores of ``stores_root`` over the events table of ``base_dir``."""
    return Stores(stores_root, events_base=table_path(base_dir, tables.EVENTS))


def events_table(spark: SparkSession, base_dir: str, stores_root: str | None = None, since: Column | None = None) -> DataFrame:
    """The events table of ``base_dir``, with what scheduled runs into ``stores_root`` added to it; all of it or from a time on."""
    if stores_root is not None:
        configure(spark)
        return grown_table(base_dir, stores_root).events.read(spark, since=since)
    given = tables.events(spark, base_dir)
    return given if since is None else given.where(F.col("event_time") >= since)


def latest_events(spark: SparkSession, base_dir: str, n: int = 100, stores_root: str | None = None) -> DataFrame:
    """The service's main listing: the n most recent events, with rank."""
    return listings.latest(events_table(spark, base_dir, stores_root), n).select(*EVENT_COLUMNS, "rank")


def recent_events(spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, stores_root: str | None = None) -> DataFrame:
    """Every event of the 24 hours before ``as_of`` (default: now), newest first."""
    as_of = resolve_as_of(as_of)
    events = events_table(spark, base_dir, stores_root, F.lit(as_of - timedelta(hours=listings.WINDOW_HOURS)).cast("timestamp"))
    return listings.recent(events, as_of_column(as_of)).select(*EVENT_COLUMNS, "rank")


def strong_events(spark: SparkSession, base_dir: str, threshold: float = 4.0, n: int = 100, stores_root: str | None = None) -> DataFrame:
    """The n largest events of magnitude ``threshold`` or more, with rank. With ``stores_root``, the default
    listing reads only the strongest events stored for each part of the table."""
    if stores_root is not None and threshold >= merging.STRONG and n <= merging.STRONGEST:
        events = merging.strong_candidates(configure(spark), grown_table(base_dir, stores_root))
    else:
        events = events_table(spark, base_dir, stores_root)
    return listings.strongest(events, threshold, n).select(*EVENT_COLUMNS, "rank")


def filter_magnitude(spark: SparkSession, base_dir: str, threshold: float = 4.0) -> DataFrame:
    """Every event of magnitude ``threshold`` or more (NaN included, nulls out), unranked."""
    return tables.events(spark, base_dir).where(F.col("magnitude") >= F.lit(threshold))


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events table as it stands, read fresh."""
    return tables.events(spark, base_dir)


def event_stats(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """One summary row over the events table; with ``stores_root``, from the sums stored for its parts."""
    if stores_root is not None:
        return merging.summary(configure(spark), grown_table(base_dir, stores_root))
    return listings.summary(tables.events(spark, base_dir))


def batch_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """A fixed sample for inspection: the first n lake rows in full column order."""
    lake = tables.lake(spark, base_dir)
    order = [F.col(c).asc_nulls_last() for c in LAKE_COLUMNS]
    return top_ranked(lake, order, n).select("rank", *LAKE_COLUMNS)


def _json_body(df: DataFrame, columns: list[str], timestamps: set[str], texts: set[str]) -> DataFrame:
    """Render each row as one JSON object in the service's wire format: keys sorted,
    nulls written, timestamps as HTTP dates, listed columns as strings."""
    fields = []
    for name in sorted(columns):
        col = F.col(name)
        if name in timestamps:
            col = http_date(col)
        elif name in texts:
            col = col.cast("string")
        fields.append(col.alias(name))
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("body"), "rank")


ENDPOINTS = ("latest", "recent", "strong", "stats")
NAN_FIELD = r'"(magnitude|longitude|latitude|depth|avg_magnitude|max_magnitude|min_magnitude)":"NaN"'


def export_bodies(events: DataFrame, as_of) -> DataFrame:
    """JSON bodies of the four endpoints: latest, recent, strong and stats."""
    ts = {"event_time", "created_at"}
    parts = {
        "latest": _json_body(listings.latest(events), EVENT_COLUMNS, ts, set()),
        "recent": _json_body(listings.recent(events, as_of), EVENT_COLUMNS, ts, set()),
        "strong": _json_body(listings.strongest(events), EVENT_COLUMNS, ts, set()),
    }
    stats = listings.summary(events).withColumn("rank", F.lit(1))
    # The mean goes out as a two-decimal string; a NaN mean stays the bare token NaN.
    mean = F.col("avg_magnitude")
    stats = stats.withColumn(
        "avg_magnitude", F.when(F.isnan(mean), F.lit("NaN")).otherwise(mean.cast("decimal(38,2)").cast("string"))
    )
    stats_body = _json_body(
        stats,
        ["total_earthquakes", "avg_magnitude", "max_magnitude", "min_magnitude", "latest_event"],
        {"latest_event"},
        set(),
    )
    parts["stats"] = stats_body
    out = None
    for endpoint, df in parts.items():
        # to_json quotes NaN; the wire format writes it as the bare token.
        body = F.regexp_replace("body", NAN_FIELD, r'"$1":NaN')
        df = df.select(F.lit(endpoint).alias("endpoint"), F.col("rank").cast("int"), body.alias("body"))
        out = df if out is None else out.unionByName(df)
    return out


def api_export_json(
    spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export the four serving results as JSON lines, one folder per endpoint (lines in
    rank order), and return the (endpoint, rank, body) rows."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "api_export")
    bodies = export_bodies(tables.events(spark, base_dir), as_of_column(as_of)).checkpoint(eager=True)
    for endpoint in ENDPOINTS:
        lines = bodies.where(F.col("endpoint") == endpoint).orderBy("rank").select("body")
        lines.write.mode("errorifexists").text(f"{out_dir}/{endpoint}")
    return bodies
