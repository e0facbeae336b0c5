"""The insert-only merge into the events table, and an index that spares it most of the table.

Each slice of the table, and the given table under them, has an entry in the index:

- a Bloom filter of its ids: a small merge reads only parts that may hold one of its ids;
- its count, sums and extremes: the service's summary needs no event rows;
- its strongest events: so does the default listing of strong events.

A part without a complete entry, as after a crash, is read itself, so results never depend on the index.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .. import schemas
from ..functions.numbers import round_like_numeric
from ..operators.listings import strongest
from ..operators.serving import new_events
from ..operators.sizing import small_enough_to_broadcast
from .storage import read_parquet_or_empty
from .stores import BATCH, Store, Stores

#: Merges of more rows than this read the whole table: most parts would hold one of their ids.
FILTERED_ROWS = 100_000
#: A merge of fewer rows than this is broadcast; larger ones shuffle.
BROADCAST_ROWS = 1_000_000
#: The strongest events kept for each part: as many as the listing shows, from the magnitude on that it shows.
STRONGEST, STRONG = 100, 4.0
BASE = "base"
#: A filter has at least so many bits for an id, and an id sets so many of them: about 1 in 100,000 absent ids passes.
BITS, HASHES = 32, 8
BUCKET = 32768  # bits of one bitmap of Spark

_SUMS = (("n", "bigint"), ("n_magnitudes", "bigint"), ("sum_magnitude", "double"), ("max_magnitude", "double"), ("min_magnitude", "double"), ("latest_event", "timestamp"))
_ENTRY = StructType([*schemas.schema(("kind", "string"), ("n_bits", "bigint"), ("bucket", "bigint"), ("bits", "binary"), *_SUMS), StructField("event", schemas.EVENTS)])


def index(stores: Stores) -> Store:
    return Store(os.path.join(stores.root, "events_index"), _ENTRY)


def _bit(n_bits: Column, number: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(number)), n_bits)


def _sums(rows: DataFrame) -> DataFrame:
    magnitude = F.col("magnitude")
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.count(magnitude).alias("n_magnitudes"), F.sum(magnitude).alias("sum_magnitude"),
        F.max(magnitude).alias("max_magnitude"), F.min(magnitude).alias("min_magnitude"), F.max("event_time").alias("latest_event"),
    )


def _write_entry(spark: SparkSession, stores: Stores, rows: DataFrame, n: int, tag: str) -> None:
    n_bits = 1 << max(BUCKET.bit_length() - 1, (BITS * n).bit_length())
    at = rows.select(F.explode(F.array(*(_bit(F.lit(n_bits), k) for k in range(HASHES)))).alias("at"))
    bits = at.groupBy(F.expr(f"at div {BUCKET}").alias("bucket")).agg(F.bitmap_construct_agg(F.col("at") % BUCKET).alias("bits"))
    top = strongest(rows, STRONG, STRONGEST).select(F.struct(*schemas.EVENT_COLUMNS).alias("event"))
    entry = bits.select(F.lit("ids").alias("kind"), F.lit(n_bits).cast("bigint").alias("n_bits"), "bucket", "bits")
    for kind, part in (("sums", _sums(rows)), ("strongest", top)):
        entry = entry.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    index(stores).write_slice(entry, tag)


def cover_base(spark: SparkSession, stores: Stores) -> None:
    """Index the given table under the slices, once."""
    if stores.events_base is not None and not index(stores).is_complete(spark, BASE):
        given = Store(stores.events.path, schemas.EVENTS, base=stores.events_base).read_base(spark)
        _write_entry(spark, stores, given, given.count(), BASE)


def _parts(spark: SparkSession, stores: Stores) -> tuple[list[str], list[str]]:
    """(indexed, other) parts of the events table by tag; both lists grow with the number of merges."""
    tags = stores.events.slice_names(spark) + ([BASE] if stores.events_base is not None else [])
    known = set(index(stores).slice_names(spark))
    indexed = [t for t in tags if t in known and index(stores).is_complete(spark, t)]
    return indexed, [t for t in tags if t not in indexed]


def _entries(spark: SparkSession, stores: Stores, kind: str, tags: list[str]) -> DataFrame:
    rows = read_parquet_or_empty(spark, index(stores).path, index(stores).stored_schema)
    return rows.where((F.col("kind") == kind) & F.col(BATCH).isin(tags))


def parts_that_may_hold(spark: SparkSession, stores: Stores, ids: DataFrame) -> list[str]:
    """Tags of those parts of the events table that may hold one of ``ids`` (a column id, few rows)."""
    indexed, other = _parts(spark, stores)
    filters = _entries(spark, stores, "ids", indexed)
    sizes = [r.n_bits for r in filters.select("n_bits").distinct().collect()]
    if not sizes:
        return other
    asked = F.explode(F.array(*(F.struct(F.lit(s).cast("bigint").alias("n_bits"), _bit(F.lit(s), k).alias("at")) for s in sizes for k in range(HASHES))))
    bits = ids.select("id", asked.alias("b")).select("id", "b.n_bits", F.expr(f"b.at div {BUCKET}").alias("bucket"), (F.col("b.at") % BUCKET).alias("at"))
    byte = F.conv(F.hex(F.substring("bits", F.expr("int(at div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("at") % 8).cast("int")) == 1
    held = filters.join(F.broadcast(bits), ["n_bits", "bucket"]).where(is_set).groupBy(BATCH, "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == HASHES)
    return other + [r[BATCH] for r in held.select(BATCH).distinct().collect()]


def _rows_of(spark: SparkSession, stores: Stores, tags: list[str]) -> DataFrame:
    """The events of some parts; files of other parts aren't read."""
    rows = stores.events.read_slices(spark, [t for t in tags if t != BASE])
    return stores.events.read_base(spark).unionByName(rows) if BASE in tags else rows


def insert_new(spark: SparkSession, stores: Stores, staged: DataFrame, as_of: Column, tag: str) -> int:
    """Insert ``staged`` rows (one for each id) whose id the events table lacks, as slice ``tag``; returns how many.

    Never updates a row. Another run with the same tag replaces its slice, so nothing is inserted twice.
    """
    if index(stores).is_complete(spark, tag):  # what the entry says ends with the slice it was made for
        index(stores).write_slice(spark.createDataFrame([], _ENTRY), tag)
    # Kept for the checks and the write; losing it only means staging again.
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if small_enough_to_broadcast(staged, FILTERED_ROWS):
            cover_base(spark, stores)
            target = _rows_of(spark, stores, [t for t in parts_that_may_hold(spark, stores, staged.select("id")) if t != tag])
        else:
            target = stores.events.read(spark, exclude_tag=tag)
        inserted = stores.events.write_slice(new_events(staged, target, as_of, BROADCAST_ROWS), tag)
    finally:
        staged.unpersist()
    _write_entry(spark, stores, stores.events.read_slice(spark, tag), inserted, tag)
    return inserted


def summary(spark: SparkSession, stores: Stores) -> DataFrame:
    """The service's summary of the events table, from the index: one row, as :func:`listings.summary` gives."""
    indexed, other = _parts(spark, stores)
    names = [name for name, _ in _SUMS]
    parts = _entries(spark, stores, "sums", indexed).select(*names).unionByName(_sums(_rows_of(spark, stores, other)))
    total = F.sum("sum_magnitude") / F.nullif(F.sum("n_magnitudes"), F.lit(0))
    return parts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_earthquakes"), round_like_numeric(total).alias("avg_magnitude"),
        F.max("max_magnitude").alias("max_magnitude"), F.min("min_magnitude").alias("min_magnitude"), F.max("latest_event").alias("latest_event"),
    )


def strong_candidates(spark: SparkSession, stores: Stores) -> DataFrame:
    """Events among which the ``STRONGEST`` strongest from magnitude ``STRONG`` on are."""
    indexed, other = _parts(spark, stores)
    return _entries(spark, stores, "strongest", indexed).select("event.*").unionByName(_rows_of(spark, stores, other))
