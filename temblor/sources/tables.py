"""The tables of the service, read with their fixed schemas.

``feed_snapshots``: one row per fetch of a feed; ``feed_polls``: the same of feeds polled without a gap; ``feed_messages``: the message
log, one row per delivery; ``quake_lake``: typed history with duplicates;
``quake_events``: the serving table, one row per event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..config import configure, table_path
from .storage import read_parquet

SNAPSHOTS = "feed_snapshots"
POLLS = "feed_polls"
MESSAGES = "feed_messages"
LAKE = "quake_lake"
EVENTS = "quake_events"

_SCHEMAS = {
    SNAPSHOTS: schemas.SNAPSHOTS,
    POLLS: schemas.SNAPSHOTS,
    MESSAGES: schemas.MESSAGES,
    LAKE: schemas.LAKE,
    EVENTS: schemas.EVENTS,
}


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (a folder of ``<name>.parquet`` tables)."""
    configure(spark)
    return read_parquet(spark, table_path(base_dir, name), _SCHEMAS[name])


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, SNAPSHOTS)


def all_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches of all feeds, those polled without a gap included."""
    return snapshots(spark, base_dir).unionByName(read(spark, base_dir, POLLS))


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, MESSAGES)


def lake(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, LAKE)


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, EVENTS)
