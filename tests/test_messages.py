"""Validation of log messages, one changed field at a time."""

import json

import pytest
from pyspark.sql import functions as F

from temblor.operators.messages import encode_events, judge_messages
from temblor.schemas import MESSAGES

BASE = {
    "id": "q1",
    "magnitude": 4.5,
    "place": "10 km N of Alder",
    "time": 1772323200123,
    "longitude": -120.5,
    "latitude": 36.25,
    "depth": 10.0,
}


def judged(spark, values):
    rows = [(i, None, 1000 + i, v) for i, v in enumerate(values)]
    return judge_messages(spark.createDataFrame(rows, MESSAGES)).orderBy("message_id").collect()


def message(**changes):
    doc = dict(BASE)
    for key, value in changes.items():
        if value is KeyError:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc).encode("utf-8")


@pytest.mark.parametrize(
    "changes, reason, field, value",
    [
        ({}, None, "magnitude", 4.5),
        ({"magnitude": 4}, None, "magnitude", 4.0),
        ({"magnitude": "4.5"}, None, "magnitude", 4.5),
        ({"time": 1772323200123.9}, None, "time", 1772323200123),
        ({"time": "1772323200123.9"}, None, "time", 1772323200123),
        ({"id": 17}, None, "id", "17"),
        ({"extra": 1}, None, "id", "q1"),
        ({"place": None}, None, "place", None),
        ({"id": None}, "null_id", "id", None),
        ({"magnitude": None}, "bad_magnitude", "magnitude", None),
        ({"magnitude": "abc"}, "bad_magnitude", "magnitude", None),
        ({"magnitude": True}, "bad_magnitude", "magnitude", None),
        ({"place": KeyError}, "missing_key", "place", None),
        ({"time": 1772323200123000}, "bad_time", "time", None),
        ({"time": "soon"}, "bad_time", "time", None),
        ({"depth": None}, "bad_coordinates", "depth", None),
        ({"longitude": "west"}, "bad_coordinates", "longitude", None),
        ({"id": "x" * 50, "place": "p" * 255}, None, "id", "x" * 50),
        ({"id": "x" * 51}, "id_too_long", "id", None),
        ({"place": "p" * 256}, "place_too_long", "place", None),
        ({"place": "Peña"}, None, "place", "Peña"),
    ],
)
def test_one_change(spark, changes, reason, field, value):
    (row,) = judged(spark, [message(**changes)])
    assert row["reject_reason"] == reason
    assert row[field] == value


def test_nan_magnitude_is_accepted(spark):
    (row,) = judged(spark, [message(magnitude="NaN")])
    assert row["reject_reason"] is None and row["magnitude"] != row["magnitude"]


def test_malformed_inputs(spark):
    # Made-up broken payloads: truncated JSON, a Latin-1 byte, an array, a bare number.
    bad = [b'{"id": "q1", "magnitude": 4', b'{"id": "Pe\xf1a"}', b"[1, 2]", b"503"]
    assert [r["reject_reason"] for r in judged(spark, bad)] == ["malformed"] * 4


def test_event_time_keeps_milliseconds(spark):
    (row,) = judged(spark, [message()])
    assert row["event_time"].isoformat().startswith("2026-03-01T00:00:00.123")


def test_first_reason_wins(spark):
    (row,) = judged(spark, [message(id=None, magnitude="abc", depth=None)])
    assert row["reject_reason"] == "null_id"


def test_typed_fields_null_on_rejects(spark):
    (row,) = judged(spark, [message(magnitude="abc")])
    assert all(row[c] is None for c in ("id", "place", "time", "longitude", "event_time"))


def test_encode_then_validate_round_trips(spark, sf001):
    from temblor.sources import tables

    lake = tables.lake(spark, sf001)
    encoded = encode_events(lake).withColumn("message_id", F.monotonically_increasing_id())
    back = judge_messages(encoded.withColumn("publish_time", F.lit(None).cast("timestamp")))
    mismatched = back.where(F.col("reject_reason").isNotNull() & ~F.col("reject_reason").isin("id_too_long", "place_too_long"))
    assert mismatched.count() == 0
    cols = ["id", "magnitude", "place", "time", "longitude", "latitude", "depth", "event_time", "arrival_ms"]
    accepted = back.where(F.col("reject_reason").isNull()).select(*cols)
    expected = lake.where((F.length("id") <= 50) & ((F.length("place") <= 255) | F.col("place").isNull()))
    assert accepted.exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(accepted).count() == 0


def test_nan_encodes_as_string(spark):
    rows = spark.createDataFrame(
        [("q", float("nan"), None, 1, 1.0, 2.0, 3.0, 7)],
        "id string, magnitude double, place string, time bigint, longitude double, latitude double, depth double, arrival_ms bigint",
    )
    value = json.loads(encode_events(rows).first()["value"].decode("utf-8"))
    assert value == {"id": "q", "magnitude": "NaN", "place": None, "time": 1, "longitude": 1, "latitude": 2, "depth": 3}


def test_accepted_plus_rejected_is_everything(spark, sf001):
    from temblor.sources import tables

    judged_log = judge_messages(tables.messages(spark, sf001))
    counts = judged_log.agg(
        F.count(F.lit(1)).alias("all"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("ok"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("bad"),
    ).first()
    assert counts["ok"] + counts["bad"] == counts["all"] and counts["bad"] > 0


def test_a_message_is_parsed_once(spark):
    plan = judge_messages(spark.createDataFrame([], MESSAGES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    # Each field once, and the two elements of the parsed text.
    assert plan.count("try_variant_get") == 9


@pytest.mark.parametrize("text, expected", [("17", "17"), ("1.50", "1.50"), ("-0", "-0"), ("1e5", "1e5"), ('"17"', "17"), ('"a\\"id\\": 3,"', 'a"id": 3,')])
def test_ids_keep_their_digits(spark, text, expected):
    value = message(id="?").decode().replace('"?"', text).encode()
    (row,) = judged(spark, [value])
    assert (row["reject_reason"], row["id"]) == (None, expected)
