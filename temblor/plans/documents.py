"""Jobs over the whole feed documents, which hold more than the seven fields that the pipeline keeps."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_values import as_number, as_text, field, json_object, truncated_long, truncated_millis, written
from ..operators.snapshots import OK, parse_snapshots
from ..operators.survivors import first_per_key
from ..sources import tables

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _string(value: Column) -> Column:
    """A JSON string as it is; anything else null."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def event_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each served event with its review status, magnitude type and quality measures, as the last fetch that
    listed it gave them. What that listing lacks is null, whatever older ones held; so is all of an unlisted event."""
    parsed = parse_snapshots(tables.all_fetches(spark, base_dir)).where(F.col("outcome") == OK)
    listed = parsed.select("fetched_at", "fetch_id", F.posexplode("features").alias("position", "feature"))
    of = lambda key: field(F.col("feature"), f"$.properties.{key}")
    details = listed.select(
        written(field(F.col("feature"), "$.id")).alias("id"),
        "fetch_id",
        "position",
        F.col("fetched_at").alias("listed_at"),
        _string(of("status")).alias("status"),
        _string(of("magType")).alias("mag_type"),
        truncated_long(as_number(of("nst"))).try_cast("int").alias("stations"),
        as_number(of("gap")).alias("azimuthal_gap"),
        as_number(of("rms")).alias("rms"),
        F.timestamp_millis(truncated_millis(as_number(of("updated")))).alias("updated"),
    )
    order = [F.col("listed_at").desc(), F.col("fetch_id").desc(), F.col("position").asc()]
    last = first_per_key(details.where("id is not null"), ["id"], order).drop("fetch_id", "position")
    return tables.events(spark, base_dir).select("id").distinct().join(last, "id", "left")


def json_paths(text: str) -> Counter:
    """How many values a JSON object holds per path and type, itself left out. Elements of an array share the path ``[]``."""
    # Numbers aren't needed, and very long ones are slow to read.
    found, todo = Counter(), [(None, json.loads(text, strict=False, parse_int=float, parse_float=float))]
    while todo:
        path, value = todo.pop()
        below = value.items() if isinstance(value, dict) else [("[]", v) for v in value]
        for key, child in below:
            at = key if path is None else path + key if isinstance(value, list) else f"{path}.{key}"
            found[at, _TYPES.get(type(child), "number")] += 1
            if isinstance(child, (dict, list)):
                todo.append((at, child))
    return found


def feed_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path in the fetched documents with the types found there: how many values, in how many fetches,
    and the first and last of these. A key that was never seen before has rows of its own.

    Documents nest to any depth, so a small function walks each one. It counts per document, and only the counts are shuffled.
    """
    whole = tables.snapshots(spark, base_dir).where((F.col("http_status") == 200) & json_object(F.col("body")).isNotNull())

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fetched_at, body in zip(batch["fetched_at"], batch["body"]):
                rows = [(path.encode("utf-8", "replace").decode(), kind, n, fetched_at) for (path, kind), n in json_paths(body).items()]
                yield pd.DataFrame(rows, columns=["path", "type", "n", "fetched_at"])

    found = whole.select("fetched_at", "body").mapInPandas(walk, "path string, type string, n bigint, fetched_at timestamp")
    return found.groupBy("path", "type").agg(
        F.sum("n").alias("values"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
