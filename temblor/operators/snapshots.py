"""Feed snapshots: classify each fetch, and explode a good body into its features.

A body is parsed once, into a VARIANT, and everything else (outcome, counts,
archive row, messages, typed features) is read from that one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import as_number, as_text, field, json_fields, json_object, keep_numbers, truncated_long, unmarked, written
from ..functions.timefmt import epoch_ms

OK = "ok"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
NO_FEATURES = "no_features"
#: Longer bodies are read feature by feature: Spark holds no single parsed value over 128 MiB.
WHOLE_BYTES = 32 << 20
FAILED_OUTCOMES = (HTTP_ERROR, NOT_JSON, NO_FEATURES)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``outcome``, ``feature_count``, ``declared_count`` and ``features`` (an array of
    VARIANT, set only for ok snapshots) to each snapshot row.

    outcome: http_error (status not 200), not_json (not a complete JSON object),
    no_features (no ``features`` array), else ok.
    """
    # Both steps come out of generators, below which no filter is pushed: each body is parsed once.
    body, is_long = keep_numbers(F.col("body"), "id"), F.octet_length("body") > WHOLE_BYTES
    doc = F.when(~is_long, json_object(body)).alias("_doc")
    parts = F.when(is_long, json_fields(body, "features array<string>, metadata struct<count: string>")).alias("_parts")
    parsed = snapshots.select("*", F.inline(F.array(F.struct(doc, parts))))
    features = F.coalesce(
        F.try_variant_get(F.col("_doc"), "$.features", "array<variant>"), F.transform("_parts.features", F.try_parse_json)
    )
    declared = F.coalesce(as_number(field(F.col("_doc"), "$.metadata.count")), as_number(F.col("_parts.metadata.count"))).try_cast("int")
    is_object = F.col("_doc").isNotNull() | F.col("_parts").isNotNull()
    found = F.struct(is_object.alias("_is_object"), features.alias("features"), declared.alias("declared_count"))
    parsed = parsed.select(*snapshots.columns, F.inline(F.array(found)))
    outcome = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(~F.col("_is_object"), F.lit(NOT_JSON))
        .when(F.col("features").isNull(), F.lit(NO_FEATURES))
        .otherwise(F.lit(OK))
    )
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("feature_count", F.when(F.col("outcome") == OK, F.size("features")).cast("int"))
        .drop("_is_object")
    )


def snapshot_name(feed: Column, fetched_at: Column) -> Column:
    """Archive name: ``raw/<feed>/feed_<UTC yyyyMMdd_HHmmss>.json``."""
    return F.concat(
        F.lit("raw/"), feed, F.lit("/feed_"), F.date_format(fetched_at, "yyyyMMdd_HHmmss"), F.lit(".json")
    )


def archive_rows(parsed: DataFrame) -> DataFrame:
    """Archive rows of snapshots with status 200 and a complete JSON object body.

    feature_count is the length of the top-level features array, null when the key is
    missing or not an array.
    """
    kept = parsed.where(F.col("outcome").isin(OK, NO_FEATURES))
    return kept.select(
        snapshot_name(F.col("feed"), F.col("fetched_at")).alias("snapshot_name"),
        "fetch_id",
        "feed",
        "fetched_at",
        F.to_date("fetched_at").alias("fetch_date"),
        "feature_count",
        "body",
    )


def explode_features(parsed: DataFrame) -> DataFrame:
    """One row per feature of each ok snapshot, with its 0-based ``position`` and the
    seven message fields still as VARIANT (SQL NULL when a key or element is missing). An id that
    is a bare number is a marked string, which keeps its digits."""
    rows = parsed.where(F.col("outcome") == OK).select(
        "fetch_id", "feed", "fetched_at", F.posexplode("features").alias("position", "feature")
    )
    return rows.select(
        "fetch_id",
        "feed",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        field(F.col("feature"), "$.id").alias("v_id"),
        field(F.col("feature"), "$.properties.mag").alias("v_magnitude"),
        field(F.col("feature"), "$.properties.place").alias("v_place"),
        field(F.col("feature"), "$.properties.time").alias("v_time"),
        _coordinate(0).alias("v_longitude"),
        _coordinate(1).alias("v_latitude"),
        _coordinate(2).alias("v_depth"),
    )


def _coordinate(i: int) -> Column:
    return field(F.col("feature"), f"$.geometry.coordinates[{i}]")


def typed_features(features: DataFrame, *more: str) -> DataFrame:
    """Type exploded features: ids and places as text, numbers from numbers or numeric
    strings, time truncated to whole milliseconds; anything else null. Columns named in ``more`` come first."""
    return features.select(
        *more,
        "fetch_id",
        "position",
        "fetched_at",
        written(F.col("v_id")).alias("id"),
        as_number(F.col("v_magnitude")).alias("magnitude"),
        as_text(F.col("v_place")).alias("place"),
        truncated_long(as_number(F.col("v_time"))).alias("time"),
        as_number(F.col("v_longitude")).alias("longitude"),
        as_number(F.col("v_latitude")).alias("latitude"),
        as_number(F.col("v_depth")).alias("depth"),
    )


def feature_messages(features: DataFrame) -> DataFrame:
    """Seven-field JSON messages of exploded features: values keep their JSON types, and
    missing ones are written as null. ``arrival_ms`` is the fetch time."""
    value = F.to_json(
        F.struct(
            unmarked(F.col("v_id")).alias("id"),
            F.col("v_magnitude").alias("magnitude"),
            F.col("v_place").alias("place"),
            F.col("v_time").alias("time"),
            F.col("v_longitude").alias("longitude"),
            F.col("v_latitude").alias("latitude"),
            F.col("v_depth").alias("depth"),
        ),
        {"ignoreNullFields": "false"},
    )
    return features.select(
        F.encode(value, "UTF-8").alias("value"),
        epoch_ms(F.col("fetched_at")).alias("arrival_ms"),
        "fetch_id",
        "position",
        "fetched_at",
    )
