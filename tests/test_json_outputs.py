"""JSON-valued outputs compared as parsed JSON."""

import json
import math

import pytest

from temblor.plans import feed, log
from temblor.sources import tables

from .helpers import duckdb_result

FEATURE_JSON_SQL = """
WITH valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS ok_body FROM feed_snapshots),
docs AS (SELECT *, CASE WHEN json_type(ok_body) = 'OBJECT' THEN ok_body END AS doc FROM valid),
ok AS (SELECT * FROM docs WHERE http_status = 200 AND json_type(doc, '$.features') = 'ARRAY'),
feats AS (SELECT fetched_at, unnest(json_extract(doc, '$.features[*]')) AS f FROM ok)
SELECT epoch_ms(fetched_at) AS arrival_ms,
       json_extract(f, '$.id')::VARCHAR, json_extract(f, '$.properties.mag')::VARCHAR,
       json_extract(f, '$.properties.place')::VARCHAR, json_extract(f, '$.properties.time')::VARCHAR,
       json_extract(f, '$.geometry.coordinates[0]')::VARCHAR, json_extract(f, '$.geometry.coordinates[1]')::VARCHAR,
       json_extract(f, '$.geometry.coordinates[2]')::VARCHAR
FROM feats
"""
KEYS = ["id", "magnitude", "place", "time", "longitude", "latitude", "depth"]


def canonical(doc: dict) -> str:
    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        return v

    return json.dumps({k: norm(doc[k]) for k in KEYS}, sort_keys=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_messages_keep_values_and_types(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    _, rows = duckdb_result(base, FEATURE_JSON_SQL)
    expected = sorted(
        (r[0], canonical({k: (None if v is None else json.loads(v)) for k, v in zip(KEYS, r[1:])})) for r in rows
    )
    got = sorted(
        (r["arrival_ms"], canonical(json.loads(bytes(r["value"]).decode("utf-8"))))
        for r in feed.snapshot_to_messages(spark, base).collect()
    )
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_encode_holds_the_lake_row(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    lake = tables.lake(spark, base).collect()

    def from_row(r):
        out = {}
        for k in KEYS:
            v = r[k]
            out[k] = "NaN" if isinstance(v, float) and math.isnan(v) else v
        return canonical(out)

    expected = sorted((r["arrival_ms"] or -1, from_row(r)) for r in lake)
    got = []
    for r in log.message_encode(spark, base).collect():
        doc = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(doc) == KEYS
        got.append((r["arrival_ms"] or -1, canonical(doc)))
    assert sorted(got) == expected
