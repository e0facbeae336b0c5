"""Write small hand-built tables in the service's layout (a folder of <name>.parquet)."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from temblor.schemas import EVENTS, LAKE, MESSAGES, SNAPSHOTS

SCHEMAS = {"quake_events": EVENTS, "quake_lake": LAKE, "feed_messages": MESSAGES, "feed_snapshots": SNAPSHOTS, "feed_polls": SNAPSHOTS}
T0 = datetime(2026, 3, 10, tzinfo=timezone.utc)


def write_tables(spark, base_dir: str, **rows) -> str:
    """Write each named table; tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base_dir, f"{name}.parquet"))
    return base_dir


def event(id_, magnitude, minutes=0.0, place="5 km N of Alder, Testland", created=None, lat=10.0, lon=20.0, depth=5.0):
    t = None if minutes is None else T0 + timedelta(minutes=minutes)
    return (id_, magnitude, place, t, lon, lat, depth, created or T0)
