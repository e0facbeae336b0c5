"""Message log: judge each message and type its fields, or encode typed rows.

Validation never fails a batch: every row gets typed fields or exactly one
reject reason, the first that applies in this order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import (
    as_text, field, keep_numbers, marked_object, number_of, parsed_with_mark, truncated_millis, without_mark,
)
from ..functions.text import code_points
from ..schemas import MAX_ID_CHARS, MAX_PLACE_CHARS, MESSAGE_FIELDS

MALFORMED = "malformed"
MISSING_KEY = "missing_key"
NULL_ID = "null_id"
ID_TOO_LONG = "id_too_long"
BAD_MAGNITUDE = "bad_magnitude"
BAD_TIME = "bad_time"
BAD_COORDINATES = "bad_coordinates"
PLACE_TOO_LONG = "place_too_long"
REJECT_REASONS = (
    MALFORMED, MISSING_KEY, NULL_ID, ID_TOO_LONG, BAD_MAGNITUDE, BAD_TIME, BAD_COORDINATES, PLACE_TOO_LONG,
)

TYPED_FIELDS = MESSAGE_FIELDS + ["event_time"]
NUMBER_FIELDS = ["magnitude", "longitude", "latitude", "depth"]


def judge_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reject_reason`` and the typed fields id, magnitude, place, time, longitude,
    latitude, depth and event_time to every row of ``messages``.

    Typed fields are null on rejected rows. Numbers may be JSON numbers or numeric
    strings (NaN included); time is truncated to whole milliseconds and must fall in
    years 1 to 9999. Ids and places keep their text exactly; a null place stays null.

    The text is parsed once per row, inside a generator (``inline`` of a one-element
    array), and the reason is produced by a second one: filters are not pushed below a
    generator, so a later ``reject_reason IS NULL`` filter reads a column instead of
    copying the parse and every check into itself.
    """
    text = F.try_validate_utf8(F.col(value_col).cast("string"))
    # Each costly step has a column of its own, since Spark works out an expression anew wherever it is mentioned.
    df = messages.select("*", keep_numbers(text, "id").alias("_text"))
    df = df.select("*", parsed_with_mark(F.col("_text")).alias("_both"))
    df = df.select("*", F.inline(F.array(F.struct(marked_object(F.col("_text"), F.col("_both")).alias("_doc")))))
    df = df.select(*messages.columns, "_doc", *[field(F.col("_doc"), f"$.{k}").alias(f"_json_{k}") for k in MESSAGE_FIELDS])
    df = df.select("*", *[as_text(F.col(f"_json_{k}")).alias(f"_text_{k}") for k in MESSAGE_FIELDS])
    numbers = [number_of(F.col(f"_text_{k}")).alias(f"_{k}") for k in NUMBER_FIELDS]
    df = df.select("*", number_of(F.col("_text_time")).alias("_number_time"), *numbers)
    df = df.select(
        "*",
        without_mark(F.col("_text_id")).alias("_id"),
        F.col("_text_place").alias("_place"),
        truncated_millis(F.col("_number_time")).alias("_time"),
        F.array(*[F.col(f"_json_{k}").isNull() for k in MESSAGE_FIELDS]).alias("_missing"),
    )
    reason = (
        F.when(F.col("_doc").isNull(), F.lit(MALFORMED))
        .when(F.array_contains("_missing", True), F.lit(MISSING_KEY))
        .when(F.col("_id").isNull(), F.lit(NULL_ID))
        .when(code_points(F.col("_id")) > MAX_ID_CHARS, F.lit(ID_TOO_LONG))
        .when(F.col("_magnitude").isNull(), F.lit(BAD_MAGNITUDE))
        .when(F.col("_time").isNull(), F.lit(BAD_TIME))
        .when(
            F.col("_longitude").isNull() | F.col("_latitude").isNull() | F.col("_depth").isNull(),
            F.lit(BAD_COORDINATES),
        )
        .when(code_points(F.col("_place")) > MAX_PLACE_CHARS, F.lit(PLACE_TOO_LONG))
    )
    # The reason also comes out of a generator, so filters on it read a plain column.
    df = df.select("*", F.inline(F.array(F.struct(reason.alias("reject_reason")))))
    ok = F.col("reject_reason").isNull()
    typed = [F.when(ok, F.col(f"_{k}")).alias(k) for k in MESSAGE_FIELDS]
    event_time = F.when(ok, F.timestamp_millis(F.col("_time"))).alias("event_time")
    return df.select(*messages.columns, "reject_reason", *typed, event_time)


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reject_reason").isNull())


def rejected(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reject_reason").isNotNull())


def lake_rows(judged: DataFrame) -> DataFrame:
    """Accepted messages in the lake's nine columns."""
    return accepted(judged).select(*MESSAGE_FIELDS, "event_time", "arrival_ms")


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Rejected messages with their raw value and reason."""
    return rejected(judged).select("message_id", "arrival_ms", "value", "reject_reason")


def encode_events(rows: DataFrame) -> DataFrame:
    """Seven-field UTF-8 JSON messages of typed event rows, nulls written as null and NaN
    as the string "NaN"; ``arrival_ms`` is copied."""
    value = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return rows.select(F.encode(value, "UTF-8").alias("value"), "arrival_ms")
