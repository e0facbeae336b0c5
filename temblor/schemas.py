"""Schemas of the feed, message, lake, staging and serving forms of an event."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "binary": BinaryType(),
}


def schema(*fields: tuple[str, str]) -> StructType:
    """A nullable StructType from (name, type) pairs."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


SNAPSHOTS = schema(
    ("fetch_id", "bigint"), ("feed", "string"), ("fetched_at", "timestamp"), ("http_status", "int"),
    ("body", "string"),
)
MESSAGES = schema(
    ("message_id", "bigint"), ("publish_time", "timestamp"), ("arrival_ms", "bigint"), ("value", "binary"),
)
LAKE = schema(
    ("id", "string"), ("magnitude", "double"), ("place", "string"), ("time", "bigint"),
    ("longitude", "double"), ("latitude", "double"), ("depth", "double"), ("event_time", "timestamp"),
    ("arrival_ms", "bigint"),
)
STAGING = schema(
    ("id", "string"), ("magnitude", "double"), ("place", "string"), ("event_time", "timestamp"),
    ("longitude", "double"), ("latitude", "double"), ("depth", "double"),
)
EVENTS = schema(
    ("id", "string"), ("magnitude", "double"), ("place", "string"), ("event_time", "timestamp"),
    ("longitude", "double"), ("latitude", "double"), ("depth", "double"), ("created_at", "timestamp"),
)
ARCHIVE = schema(
    ("snapshot_name", "string"), ("fetch_id", "bigint"), ("feed", "string"), ("fetched_at", "timestamp"),
    ("fetch_date", "date"), ("feature_count", "int"), ("body", "string"),
)
LOG = schema(("value", "binary"), ("arrival_ms", "bigint"))
QUARANTINE = schema(
    ("message_id", "bigint"), ("arrival_ms", "bigint"), ("value", "binary"), ("reject_reason", "string"),
)
POSITION = schema(("arrival_ms", "bigint"), ("message_id", "bigint"))
STAGE_COUNTS = schema(("run_id", "string"), ("as_of", "timestamp"), ("stage", "string"), ("n_rows", "bigint"))

LAKE_COLUMNS = LAKE.fieldNames()
STAGING_COLUMNS = STAGING.fieldNames()
EVENT_COLUMNS = EVENTS.fieldNames()
MESSAGE_FIELDS = ["id", "magnitude", "place", "time", "longitude", "latitude", "depth"]
# Fields whose changes make a new version of an event.
VERSION_FIELDS = ["magnitude", "place", "longitude", "latitude", "depth"]

# Limits of the serving table: its key and place columns are VARCHAR(50) and VARCHAR(255).
MAX_ID_CHARS = 50
MAX_PLACE_CHARS = 255
