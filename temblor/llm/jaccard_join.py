"""Documents linked by the overlap of their word shingles, and the groups these links form.

The join finds every pair of texts whose shingle sets have a Jaccard likeness of at
least ``percent`` / 100, yet never lists all pairs of a group:

1. Each text's shingles are ordered from rare to common. Two texts can only be alike
   if they share one of their first few, so only those become inverted lists. Rarity
   comes from a table of fixed size that counts the shingles of all texts.
2. The smallest member of a list is its hub. Texts alike share a list and so a hub. Members
   whose size, or a small sample of whose shingles, rules out all others under their hub are left out.
3. Each text is first compared with one text of the hub it shares most lists with. That already joins
   groups of copies, however large, with one comparison a copy.
4. Only hubs whose members still lie in several groups are searched again: members outside
   the largest group are compared with all members.

Comparisons are T-occurrence searches by DivideSkip over inverted lists of a bounded block.
Texts with equal sets count as one until the end, so exact copies cost nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import configure, table_path
from ..operators.components import connected_components
from ..sources.storage import written
from .words import mixed, shingle_sets

#: Counters of shingle frequency; more of them tell rare from common better in larger corpora.
COUNTERS = 1 << 22
#: Counters travel in parts of this many.
PART = 1 << 16
#: Bits of the filter that lets only texts with a possible partner travel.
FILTER_BITS = 1 << 24
#: Texts that one search task holds at most, on either side.
BLOCK = 2000
#: Inverted lists longer than this are probed, not merged.
LONG_LIST = 32


def _needed(n: int, percent: int) -> int:
    """The least overlap that a set of ``n`` has with any set alike."""
    return -(-percent * n // 100)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """A row per text (doc_id, row_key, n, set_id, sample), and each task's counters in parts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text").to_pylist(), words):
                np.add.at(counters, s % np.uint64(COUNTERS), 1)
                rows.append((len(s), _set_id(s), _sample(s).tobytes()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "row_key": batch.column("row_key"),
                    "n": pa.array([r[0] for r in rows], pa.int64()),
                    "set_id": pa.array([r[1] for r in rows], pa.int64()),
                    "sample": pa.array([r[2] for r in rows], pa.binary()),
                    "part": pa.nulls(len(rows), pa.int32()),
                    "counters": pa.nulls(len(rows), pa.binary()),
                }
            )
        parts = [(k, zlib.compress(x.tobytes(), 1)) for k, x in enumerate(np.split(counters, COUNTERS // PART)) if x.any()]
        yield pa.RecordBatch.from_pydict(
            {k: pa.nulls(len(parts), pa.int64()) for k in ("doc_id", "row_key", "n", "set_id")}
            | {"sample": pa.nulls(len(parts), pa.binary())}
            | {"part": pa.array([k for k, _ in parts], pa.int32()), "counters": pa.array([x for _, x in parts], pa.binary())}
        )

    schema = "doc_id long, row_key long, n long, set_id long, sample binary, part int, counters binary"
    return written(docs.mapInArrow(describe, schema), "jaccard-join")


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def _sample(shingles: np.ndarray) -> np.ndarray:
    """About a quarter of a set, chosen by value, in 16 bits each."""
    return np.sort((shingles[shingles >> np.uint64(62) == 0] >> np.uint64(20)).astype(np.uint16))


def _frequencies(described: DataFrame) -> np.ndarray:
    """How common each counter's shingles are in all texts, from 0 to 65,535 on a logarithmic scale."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counters").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(packed), np.uint32).astype(np.int64)
        # Scaled here, so that a quarter of the bytes is gathered.
        scaled = [(np.log2(x + 1) * 1024).astype(np.uint16).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "counters": pa.array(scaled, pa.binary())})

    parts = described.where("part is not null").select("part", "counters")
    scale = np.zeros(COUNTERS, np.uint16)
    for row in parts.repartition(COUNTERS // PART, "part").mapInArrow(add, "part int, counters binary").collect():
        scale[row.part * PART : (row.part + 1) * PART] = np.frombuffer(row.counters, np.uint16)
    return scale


def _postings(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(shingle, set_id, n) for the rarest shingles of each text, enough to share one with any text alike."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)  # a fixed size

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in the same task count once
        for batch in batches:
            rare, ids, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for s in shingle_sets(batch.column("text").to_pylist(), words):
                if len(s) and (set_id := _set_id(s)) not in seen:
                    seen.add(set_id)
                    by_rarity = np.argsort(shared.value[s % np.uint64(COUNTERS)], kind="stable")
                    rare.append(s[by_rarity[: len(s) - _needed(len(s), percent) + 1]])
                    ids.append(np.full(len(rare[-1]), set_id))
                    sizes.append(np.full(len(rare[-1]), len(s)))
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(rare).astype(np.int64), "set_id": np.concatenate(ids), "n": np.concatenate(sizes)})

    return docs.select("text").mapInArrow(post, "shingle long, set_id long, n long")


def _hubs(postings: DataFrame, percent: int) -> DataFrame:
    """(hub, set_id, shared): the hubs of each text's lists and how many lists it has with each."""
    hubs = postings.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last").drop("last")
    members = postings.join(hubs, "shingle").groupBy("hub", "set_id").agg(F.first("n").alias("n"), F.count("*").alias("shared"))
    # Only the distinct sizes under a hub are put in order, not its members. Asking for the most lists keeps
    # the columns of both uses of ``members`` the same, so that Spark computes them once.
    sizes = members.groupBy("hub", "n").agg(F.count("*").alias("of_size"), F.max("shared").alias("most"))
    by_size = Window.partitionBy("hub").orderBy("n")
    near = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    close = sizes.withColumn("near", near | (F.col("of_size") > 1)).where("near and most > 0").select("hub", "n")
    return members.join(close, ["hub", "n"]).select("hub", "set_id", "shared")


def _texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(set_id, text) for ``rows`` (row_key, set_id). A filter of fixed size keeps other texts from being shuffled."""
    bit = F.pmod("row_key", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    maps = rows.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        wanted[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    @F.pandas_udf("boolean")
    def may_be_wanted(keys: pd.Series) -> pd.Series:
        bits = np.mod(keys.to_numpy(), FILTER_BITS)
        return pd.Series((shared.value[bits // 8] >> (bits % 8).astype(np.uint8)) & 1 == 1)

    return docs.where(may_be_wanted("row_key")).join(rows, "row_key").select("set_id", "text")


def _overlaps(query: np.ndarray, tokens: np.ndarray, begins: np.ndarray, owners: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, overlap) of sets that share ``least`` elements or more with ``query``, by DivideSkip.

    List i holds owners[begins[i]:begins[i + 1]], sorted, for shingle tokens[i].
    """
    at = np.searchsorted(tokens, query)
    at = at[(at < len(tokens)) & (tokens[np.minimum(at, len(tokens) - 1)] == query)]
    lengths = begins[at + 1] - begins[at]
    by_length = at[np.argsort(lengths, kind="stable")]
    n_long = min(int((lengths > LONG_LIST).sum()), least - 1)
    short, long = by_length[: len(at) - n_long], by_length[len(at) - n_long :]
    runs = [owners[begins[i] : begins[i + 1]] for i in short]
    merged = np.sort(np.concatenate([owners[:0], *runs]), kind="stable")  # merges the sorted runs
    found, counts = np.unique(merged, return_counts=True)
    found, counts = found[counts >= least - n_long], counts[counts >= least - n_long]
    for i in long:
        members = owners[begins[i] : begins[i + 1]]
        place = np.searchsorted(members, found)
        counts = counts + (members[np.minimum(place, len(members) - 1)] == found)
    return found[counts >= least], counts[counts >= least]


def _inverted(sets: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, begins, owners): the inverted lists of those ``sets`` that ``rows`` names."""
    owners = np.repeat(rows, [len(sets[i]) for i in rows])
    elements = np.concatenate([sets[0][:0], *(sets[i] for i in rows)])
    order = np.lexsort((owners, elements))
    tokens, begins = np.unique(elements[order], return_index=True)
    return tokens, np.append(begins, len(order)), owners[order]


def _possible(table: pa.Table, percent: int) -> pa.Table:
    """The queries of a block that may have a text alike in it, going by samples of their sets.

    The rest of two sets shares no more than the smaller rest, which bounds their overlap from above.
    """
    samples = [np.unique(np.frombuffer(b, np.uint16)) for b in table.column("sample").to_pylist()]
    hubs, ids, n, is_query, is_data = (table.column(c).to_numpy() for c in ("hub", "set_id", "n", "query", "data"))
    rest = n - np.array([len(s) for s in samples])
    data = np.flatnonzero(is_data)
    lists = _inverted(samples, data)
    alive: set[int] = set()
    for q in np.flatnonzero(is_query):
        if int(ids[q]) in alive:
            continue
        least = _needed(int(n[q]), percent) - int(rest[q])
        found, overlap = _overlaps(samples[q], *lists, least) if least > 0 else (data, len(samples[q]))
        may = (100 + percent) * (overlap + np.minimum(rest[q], rest[found])) >= percent * (n[q] + n[found])
        near = found[may & (ids[found] != ids[q])]
        if len(near):
            alive.update((int(ids[q]), *ids[near].tolist()))
    return pa.table({"hub": pa.array([int(hubs[0])] * len(alive), pa.int64()), "set_id": pa.array(list(alive), pa.int64())})


def _search(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links (src, dst) between the groups of a block's queries and those of its other texts."""
    sets = list(shingle_sets(table.column("text").to_pylist(), words))
    groups, is_query, is_data = (table.column(c).to_numpy() for c in ("group", "query", "data"))
    sizes = np.array([len(s) for s in sets])
    lists = _inverted(sets, np.flatnonzero(is_data))
    root = {int(g): int(g) for g in groups}

    def top(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    links = []
    for q in np.flatnonzero(is_query):
        found, overlap = _overlaps(sets[q], *lists, _needed(int(sizes[q]), percent))
        alike = found[100 * overlap >= percent * (sizes[q] + sizes[found] - overlap)]
        for g in np.unique(groups[alike]).tolist():
            a, b = top(int(groups[q])), top(g)
            if a != b:  # one link joins two groups, more say nothing new
                root[a] = b
                links.append((int(groups[q]), g))
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def _each_block(of: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` (hub, set_id, group, query) dealt into blocks (hub, at, at_query).

    Every block of queries meets every block of texts, so that no task holds a whole large group.
    """
    sizes = members.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("query").alias("n_query")).where("n_query > 0")
    blocks = sizes.select("hub", F.ceil(F.col("n") / BLOCK).alias("of"), F.ceil(F.col("n_query") / BLOCK).alias("of_query"))
    dealt = members.join(blocks, "hub").withColumns({"at": F.pmod(F.xxhash64("set_id"), "of"), "at_query": F.pmod(F.xxhash64("set_id"), "of_query")})
    data = dealt.withColumn("at_query", _each_block("of_query")).withColumns({"query": F.col("query") & (F.col("of") * F.col("of_query") == 1), "data": F.lit(True)})
    queries = dealt.where("query and of * of_query > 1").withColumn("at", _each_block("of")).withColumn("data", F.lit(False))
    return data.unionByName(queries).select("hub", "at", "at_query", "set_id", "group", "query", "data")


def _linked(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) between the groups of queries and texts under the same hub."""

    def search(table: pa.Table) -> pa.Table:
        return _search(table, words, percent)

    return _dealt(members).join(texts, "set_id").groupBy("hub", "at", "at_query").applyInArrow(search, "src long, dst long")


def _with_partners(members: DataFrame, samples: DataFrame, percent: int) -> DataFrame:
    """Those ``members`` (hub, set_id, shared) that may have a text alike under their hub."""

    def search(table: pa.Table) -> pa.Table:
        return _possible(table, percent)

    asked = _dealt(members.select("hub", "set_id", F.col("set_id").alias("group"), F.lit(True).alias("query")))
    found = asked.join(samples, "set_id").groupBy("hub", "at", "at_query").applyInArrow(search, "hub long, set_id long")
    return members.join(found.distinct(), ["hub", "set_id"])


def row_key() -> Column:
    """Key of a row by its doc_id and text; either may be null."""
    return F.xxhash64("doc_id", "text")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links between texts alike.

    Returns a row per given row: doc_id, n_shingles and component_id, the smallest doc_id that
    links reach. Texts are lower-cased in A-Z and split at ASCII white space. Other columns
    are ignored. A null or blank text has no shingle and no link, so its component is its own
    doc_id. Rows that repeat a doc_id each keep a row. Rows without doc_id are grouped too, and
    have a null component only if no doc_id is in reach. An empty table gives an empty one.
    """
    labelled = link_rows(docs, words, percent)
    smallest = labelled.where("n > 0").groupBy(F.col("label").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, F.col("label") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def link_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """A row per given row: doc_id, row_key, n (its number of shingles) and label, which texts linked with each other share."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row_key"))
    described = _described(docs, words)
    rows = described.where("part is null").drop("part", "counters", "sample")
    postings = _postings(docs, words, percent, _frequencies(described))
    samples = described.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.first("sample").alias("sample"))
    members = written(_with_partners(written(_hubs(postings, percent), "jaccard-join"), samples, percent), "jaccard-join")
    sources = rows.where("n > 0").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    texts = written(_texts_of(docs, sources.join(members.select("set_id").distinct(), "set_id", "left_semi")), "jaccard-join")

    centres = members.groupBy("hub").agg(F.min("set_id").alias("centre"))
    others = members.join(centres, "hub").where("set_id <> centre")
    nearest = others.groupBy("set_id").agg(F.max_by(F.struct("hub", "centre"), F.struct("shared", "hub")).alias("to")).select("set_id", "to.*")
    asked = nearest.select(F.col("centre").alias("set_id"), "hub", F.lit(True).alias("query")).distinct()
    stars = nearest.select("set_id", "hub", F.lit(False).alias("query")).unionByName(asked).withColumn("group", F.col("set_id"))
    first = written(connected_components(_linked(stars, texts, words, percent)), "jaccard-join")

    grouped = members.join(first.withColumnRenamed("id", "set_id"), "set_id", "left").select("hub", "set_id", F.coalesce("component", "set_id").alias("group"))
    open_hubs = grouped.groupBy("hub").agg(F.mode("group", True).alias("main"), F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    again = grouped.join(open_hubs, "hub").select("hub", "set_id", "group", (F.col("group") != F.col("main")).alias("query"))
    second = connected_components(_linked(again, texts, words, percent))

    labels = first.join(second.select(F.col("id").alias("component"), F.col("component").alias("last")), "component", "full")
    labels = labels.select(F.coalesce("id", "component").alias("set_id"), F.coalesce("last", "component").alias("label"))
    return rows.join(labels, "set_id", "left").select("doc_id", "row_key", "n", F.coalesce("label", "set_id").alias("label"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their distinct shingles of four words."""
    configure(spark)
    return link_documents(spark.read.parquet(table_path(base_dir, "documents")), words=4, percent=85)
