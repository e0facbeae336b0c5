"""Slot maps edited again, archives with repeated header lines, and pairs that say nothing. All records are made up."""

import gzip
import io
from collections import Counter

from temblor.llm import preferences, shards, warc


def test_a_map_is_edited_again(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 700)) for i in range(3000)], "doc_id long, text string")
    where = lambda rows: {r.doc_id: r.shard for r in rows.collect()}
    first = where(shards.sharded(docs, f"{scratch}/map", 5))
    assert where(shards.sharded(docs, f"{scratch}/map", 5)) == first  # in balance: nothing moves
    heavy = docs.unionByName(spark.createDataFrame([(10_000 + i, "y" * 5000) for i in range(40)], docs.schema))
    rows = shards.sharded(heavy, f"{scratch}/map", 5).collect()
    assert shards.latest_version(spark, f"{scratch}/map") == 3
    moved = sum(r.shard != first[r.doc_id] for r in rows if r.doc_id in first)
    assert 0 < moved < 1000
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values())


def test_header_lines_are_copied_unchanged():
    head = (
        b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Concurrent-To: <urn:x:2>\r\n"
        b"WARC-Concurrent-To: <urn:x:3>\r\nx-odd:  two  spaces\r\nContent-Length: 5\r\n\r\n"
    )
    target = io.BytesIO()
    entries = list(warc.normalise(io.BytesIO(gzip.compress((head + b"hello\r\n\r\n") * 2)), target))
    members = [target.getvalue()[e["offset"] : e["offset"] + e["length"]] for e in entries]
    assert [gzip.decompress(m) for m in members] == [head + b"hello\r\n\r\n"] * 2


def test_pairs_without_a_difference_are_marked(spark):
    turn = [("user", "Hi"), ("assistant", "Hello")]
    kind = "array<struct<role:string,text:string>>"
    rows = [(1, turn, turn, "clash"), (2, turn, [turn[0], ("assistant", "Go away")], None), (3, None, None, None)]
    out = preferences.preference_examples(spark.createDataFrame(rows, f"pair int, chosen {kind}, rejected {kind}, prompt string"))
    assert {r.pair: r.is_preference for r in out.collect()} == {1: False, 2: True, 3: False}


def test_turns_are_grouped_in_order(spark):
    rows = [("a", 2, "assistant", "two"), ("a", 1, "user", "one"), ("a", 1, "user", "one"), (None, 1, "user", "lost"), ("b", None, None, None)]
    found = preferences.conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {"a": [("user", "one"), ("assistant", "two")], "b": [(None, None)]}
